"""Jobs that enrich, rank and inspect the cohorts' effect tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.keys import key_chrom, strip_chr
from raresift.functions.text import MISSING, or_missing
from raresift.operators import audits, gene_lists, intervals, severity, sketches
from raresift.operators.annotate import (
    DERIVED_COLUMNS,
    annotate,
    cadd_percentile,
    clean_effects,
)
from raresift.operators.csq import VCF_EFFECT_COLUMNS, explode_csq, project_annotations
from raresift.operators.gene_lists import (
    build_flag_column_names,
    get_gene_list_names,
    build_lowercase_flag_names,
)
from raresift.operators.prioritize import prioritize
from raresift.schemas import EFFECT_COLUMNS
from raresift.settings import (
    COHORTS,
    DEFAULT_SETTINGS,
    EXTENDED_GENE_LISTS,
    LEGACY_PROFILE,
    MAIN_PROFILE,
    VCF_PROFILE,
    Profile,
    Settings,
)
from raresift.sources.outputs import Lookup, Outputs, ProgressCallback
from raresift.sources.store import StoredTable, create_partitions_df
from raresift.sources.study import Source, Study
from raresift.sources.tsv import write_tsv
from raresift.workspace import checkpoint

ANNOTATION_COLUMNS = tuple("""
    cohort chrom index_x gene symbol feature feature_type consequence impact cadd_raw cadd_percent
    pli_score sum_genes rare1 rare2
    """.split())

_OPTIONAL_COLUMNS = ("max_af", "cadd_phred")


def get_annotation_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the enriched table that an annotation job stores in its output directory."""
    return StoredTable(spark, f"{out_dir}/annotated", by=("cohort", "chrom"))


def build_enriched_effects(
    study: Study,
    effects: DataFrame,
    profile: Profile = MAIN_PROFILE,
    settings: Settings = DEFAULT_SETTINGS,
    columns: Sequence[str] = ANNOTATION_COLUMNS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Build the enriched effect table, including at least ``columns``.

    With ``outputs``, the full table is stored and exported per cohort to ``annotated_tsv``.
    """
    if outputs:
        enriched = _store_enriched(study, effects, profile, settings, outputs)
        table = get_annotation_table(study.spark, outputs.folder)
        tsv_writer = partial(write_tsv, gather=False)
        outputs.export_stage(table, "annotated_tsv", write=tsv_writer, by=["cohort"])
        return enriched
    flag_columns = build_lowercase_flag_names(profile.gene_lists or ())
    gene_matrix = gene_lists.build_gene_list_matrix(
        study.gene_lists(), flag_columns, counted=profile.gene_lists
    )
    return annotate(effects, study.pli(), gene_matrix, profile, settings, columns)


def _store_enriched(
    study: Study,
    effects: DataFrame,
    profile: Profile,
    settings: Settings,
    outputs: Outputs,
) -> DataFrame:
    """Enrich and store the pending chromosomes, with all text columns and a flag per gene list."""
    entries = study.gene_lists()
    if profile.gene_lists is None:
        flag_columns = build_flag_column_names(
            get_gene_list_names(entries), reserved=(*effects.columns, *DERIVED_COLUMNS)
        )
    else:
        flag_columns = build_lowercase_flag_names(profile.gene_lists)
    gene_matrix = gene_lists.build_gene_list_matrix(
        entries, flag_columns, counted=profile.gene_lists
    )
    return outputs.save_stage(
        get_annotation_table(study.spark, outputs.folder),
        effects.withColumn(
            "chrom", key_chrom(strip_chr(or_missing(F.col("location"))))
        ),
        lambda df, pli, genes: annotate(
            df.drop("chrom"), pli, genes, profile, settings
        ),
        made_with=(profile, settings.rare1, settings.rare2, list(flag_columns)),
        lookups=[
            Lookup(study.pli(), "transcript", or_missing(F.col("feature"))),
            Lookup(gene_matrix, "ensid", or_missing(F.col("gene"))),
        ],
    )


def load_main_effects(study: Study) -> DataFrame:
    """Load all columns of the effect tables, filling absent optional columns with ``MISSING``."""
    effects = study.effects(spread=True)
    missing_columns = [
        name for name in _OPTIONAL_COLUMNS if name not in effects.columns
    ]
    return effects.withColumns(dict.fromkeys(missing_columns, F.lit(MISSING)))


def load_legacy_effects(study: Study) -> DataFrame:
    """Load the effect tables, requiring the 40 standard columns and ignoring any others."""
    return study.effects(spread=True).select("cohort", *EFFECT_COLUMNS)


def load_vcf_effects(study: Study) -> DataFrame:
    """Extract the effect tables from the annotated VCF files."""
    return project_annotations(explode_csq(study.cohort_sites()))


def annotate_variants(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    chromosomes: Sequence[str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    force: bool = False,
) -> DataFrame:
    """Enrich both cohorts' effect tables with pLI, gene lists, rarity and CADD percentile.

    Accepts any number of frequency columns and gene lists, and deduplicates rows.
    """
    study = Study(spark, source, chromosomes)
    columns = (*ANNOTATION_COLUMNS, *_OPTIONAL_COLUMNS)
    outputs = Outputs(study, out_dir, force)
    return build_enriched_effects(
        study, load_main_effects(study), MAIN_PROFILE, settings, columns, outputs
    ).select(*columns)


def legacy_annotate(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    chromosomes: Sequence[str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    force: bool = False,
) -> DataFrame:
    """Enrich the effect tables using the legacy profile.

    Uses 16 fixed frequency columns and five fixed gene lists, and keeps duplicate rows.
    """
    study = Study(spark, source, chromosomes)
    columns = (
        *ANNOTATION_COLUMNS,
        *build_lowercase_flag_names(LEGACY_PROFILE.gene_lists).values(),
    )
    outputs = Outputs(study, out_dir, force)
    return build_enriched_effects(
        study, load_legacy_effects(study), LEGACY_PROFILE, settings, columns, outputs
    ).select(*columns)


def vcf_annotate(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    chromosomes: Sequence[str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    force: bool = False,
) -> DataFrame:
    """Enrich annotated VCF files directly, using join keys that also match indel genotypes."""
    study = Study(spark, source, chromosomes)
    columns = ("record_id", "entry_no", *ANNOTATION_COLUMNS)
    outputs = Outputs(study, out_dir, force)
    return build_enriched_effects(
        study, load_vcf_effects(study), VCF_PROFILE, settings, columns, outputs
    ).select(*columns)


def vcf_to_annotation_table(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Flatten annotated VCF files into the 35-column effect table, one row per consequence entry."""
    study = Study(spark, source)
    effects = load_vcf_effects(study)
    if outputs := Outputs(study, out_dir):
        for cohort in COHORTS:
            cohort_effects = effects.filter(F.col("cohort") == cohort).select(
                *VCF_EFFECT_COLUMNS
            )
            outputs.export(cohort_effects, f"{cohort}_effects")
    return effects


def resume_annotation_run(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    *,
    chromosomes: Sequence[str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    force: bool = False,
    before_commit: ProgressCallback | None = None,
) -> DataFrame:
    """Resume an interrupted annotation run and report which partitions were written or skipped.

    Chromosomes are committed sequentially, from 1 to Y. ``before_commit`` is called for each.
    """
    study = Study(spark, source, chromosomes)
    last_run = get_annotation_table(spark, out_dir).run
    outputs = Outputs(study, out_dir, force, before_commit)
    _store_enriched(study, load_main_effects(study), MAIN_PROFILE, settings, outputs)
    table = get_annotation_table(spark, out_dir)
    written_partitions = create_partitions_df(
        spark, table.by, table.parts(after_run=last_run)
    )
    return (
        table.read()
        .groupBy(*table.by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("index_x").alias("n_variants"),
        )
        .join(
            written_partitions.withColumn("action", F.lit("written")),
            list(table.by),
            "left",
        )
        .fillna("skipped", ["action"])
        .select(*table.by, "action", "n_rows", "n_variants")
    )


def prioritize_variants(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep rare transcript annotations that damage a constrained gene or match the gene lists."""
    study = Study(spark, source)
    return prioritize(
        build_enriched_effects(study, load_main_effects(study), MAIN_PROFILE, settings),
        settings,
    )


def gene_list_matrix(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge the gene lists into a 0/1 membership matrix with one row per gene.

    The result has the seven standard lists; the exported file has every list in the input.
    """
    study = Study(spark, source)
    entries = study.gene_lists()
    if outputs := Outputs(study, out_dir):
        full_matrix = gene_lists.build_gene_list_matrix(
            entries, build_flag_column_names(get_gene_list_names(entries))
        )
        outputs.export(full_matrix.drop("sum_genes"), "gene_matrix")
    return gene_lists.build_gene_list_matrix(
        entries, build_lowercase_flag_names(EXTENDED_GENE_LISTS)
    )


def genome_wide_cadd_percentile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact CADD percentiles for each cohort, both genome-wide and per chromosome."""
    output_columns = ("cohort", "index_x", "feature", "cadd_raw")
    effects = Study(spark, source).effects(spread=True)
    cleaned = checkpoint(clean_effects(effects, columns=(*output_columns, "chrom")))
    ranked = cadd_percentile(
        cadd_percentile(cleaned), ["cohort"], "genome_percent", among=cleaned
    )
    return ranked.select(*output_columns, "cadd_percent", "genome_percent")


def approx_cadd_percentile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each CADD score's genome-wide percentile to within 0.01, without sorting."""
    effects = Study(spark, source).effects(spread=True)
    cleaned = clean_effects(effects, columns=("cohort", "index_x", "cadd_raw"))
    return sketches.approx_cadd_percentile(
        checkpoint(cleaned.select("cohort", "cadd_raw"))
    )


def worst_consequence_per_variant(spark: SparkSession, source: Source) -> DataFrame:
    """Reduce the effect table to each variant's most severe consequence over all its features."""
    study = Study(spark, source)
    terms = severity.consequence_terms(study.lookup_lines("terms"))
    return severity.get_worst_consequence_per_variant(study.effects(), terms)


def subset_sites(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Filter the effect table to a list of sites. The export includes all effect columns."""
    study = Study(spark, source)
    matched_effects = intervals.subset_sites(
        study.effects(), study.lookup_lines("sites")
    )
    if outputs := Outputs(study, out_dir):
        outputs.export(matched_effects.drop("site"), "effects_at_sites", by=["cohort"])
    output_columns = (
        "site cohort uploaded_variation location allele gene feature consequence impact"
    )
    return matched_effects.select(*output_columns.split())


def annotation_field_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid frequencies and scores, which enrichment would silently coerce to zero."""
    return audits.annotation_field_audit(Study(spark, source).effects(spread=True))
