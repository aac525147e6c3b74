"""Filter for rare, likely damaging variants and join them to their carriers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.keys import strip_chr
from raresift.functions.text import or_missing
from raresift.operators.joins import balanced_join, measured_join
from raresift.operators.ordered import interpolated_quantile, compute_value_ranks
from raresift.settings import (
    CASE,
    CONTROL,
    DEFAULT_SETTINGS,
    MAIN_PROFILE,
    Profile,
    Settings,
)

_COHORT_VARIANT_KEY = ("cohort", "index_x")


def is_relevant_feature(settings: Settings) -> Column:
    """Check whether an annotation's impact and feature type are eligible for prioritization."""
    return ~F.col("impact").isin(*settings.drop_impacts) & (
        F.col("feature_type") == settings.feature_type
    )


def prioritize(
    annotations: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    profile: Profile = MAIN_PROFILE,
) -> DataFrame:
    """Keep rare variants that damage a constrained transcript or whose gene is on enough lists.

    The ``chr`` prefix is stripped from ``index_x`` to match the carriers' join key.
    """
    is_rare = F.col("rare2") != settings.not_rare
    is_damaging = (F.col("pli_score") >= settings.pli) & (
        F.col("cadd_percent") >= settings.cadd
    )
    is_listed = F.col("sum_genes") >= settings.lists
    condition = is_relevant_feature(settings) & is_rare & (is_damaging | is_listed)
    if profile.control_drop_impacts:
        condition &= (F.col("cohort") != CONTROL) | ~F.col("impact").isin(
            *profile.control_drop_impacts
        )
    return annotations.filter(condition).withColumn(
        "index_x", strip_chr(F.col("index_x"))
    )


def prioritize_strict(
    scored: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the genic rows of per-sample score tables that pass all filters.

    The CADD threshold ``cadd_cut`` is the ``settings.cadd`` quantile of each sample's scores,
    computed before filtering. Rows with a null pLI, dosage or CADD score are dropped.
    """
    thresholds = (
        compute_value_ranks(scored, "cadd", ["sample_id"])
        .groupBy("sample_id")
        .agg(interpolated_quantile("cadd", 100 * settings.cadd).alias("cadd_cut"))
    )
    impact = F.col("impact")
    filtered = scored.filter(
        (F.col("element_type") == "genic")
        & (impact.isNull() | ~impact.isin(*settings.drop_impacts))
        & ~F.col("rare").eqNullSafe(settings.not_rare)
        & (F.col("pli") >= settings.pli)
        & (F.col("sum_genes") >= settings.lists)
        & (F.col("csq_count") >= settings.min_alt_count)
    )
    return balanced_join(filtered, thresholds, ["sample_id"]).filter(
        F.col("cadd") >= F.col("cadd_cut")
    )


def join_carriers(annotations: DataFrame, carriers: DataFrame) -> DataFrame:
    """Inner join annotations to carriers on cohort and variant."""
    return measured_join(carriers.drop("chrom"), annotations, _COHORT_VARIANT_KEY)


def _get_variant_genes(prioritized: DataFrame) -> DataFrame:
    return prioritized.select("cohort", "index_x", "chrom", "symbol").distinct()


def get_gene_hits(prioritized: DataFrame, carriers: DataFrame) -> DataFrame:
    """Join carrier rows to each gene (``chrom``, ``symbol``) that their variant affects.

    Annotations are deduplicated first, so a carrier row is repeated per gene, not per transcript.
    """
    return join_carriers(_get_variant_genes(prioritized), carriers)


def get_case_control_hits(prioritized: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return full calls for cases and :func:`get_gene_hits` for controls, in one carrier scan."""

    def deduplicate_controls(df: DataFrame) -> DataFrame:
        cases = df.filter(F.col("cohort") == CASE)
        control_genes = _get_variant_genes(df.filter(F.col("cohort") == CONTROL))
        return cases.unionByName(control_genes, allowMissingColumns=True)

    return measured_join(
        carriers.drop("chrom"),
        prioritized,
        _COHORT_VARIANT_KEY,
        shrink=deduplicate_controls,
    )


def filter_by_genes(effects: DataFrame, genes: DataFrame) -> DataFrame:
    """Keep the effect rows, raw or enriched, whose ``gene`` is in ``genes``."""
    listed_genes = genes.select(F.col("gene").alias("listed_gene")).distinct()
    join_condition = or_missing(F.col("gene")) == F.col("listed_gene")
    return balanced_join(effects, listed_genes, join_condition, "left_semi")


def join_candidate_genotypes(annotations: DataFrame, counts: DataFrame) -> DataFrame:
    """Join unfiltered annotations to allele counts on cohort and variant."""
    return join_carriers(
        annotations.withColumn("index_x", strip_chr(F.col("index_x"))), counts
    )
