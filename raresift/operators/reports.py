"""Summary reports of a cohort's calls, per gene, per sample and overall.

All reports count distinct values, so multiple features and duplicate calls do not inflate them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.labels import NEVER_OBSERVED, zygosity
from raresift.operators.joins import balanced_join
from raresift.operators.ordered import (
    interpolated_quantile,
    compute_value_ranks,
    with_descending_rank,
)
from raresift.workspace import checkpoint

BURDEN_PERCENTILES = (0, 95, 99, 100)
SHARING_VIEWS = ("all", "shared", "private")


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.unpivot([], metrics.columns, "metric", "value")


def compute_cohort_totals(calls: DataFrame) -> DataFrame:
    """Count distinct variants, never-observed variants, genes and transcripts in a single row."""
    never_observed = F.when(F.col("rare2") == NEVER_OBSERVED, F.col("index_x"))
    return calls.agg(
        F.count_distinct("index_x").alias("variants"),
        F.count_distinct(never_observed).alias("variants_nob"),
        F.count_distinct("gene").alias("genes"),
        F.count_distinct("feature").alias("transcripts"),
    )


def count_variants_by_impact(calls: DataFrame) -> DataFrame:
    """Count distinct variants per impact. A variant with several impacts counts under each."""
    return calls.groupBy("impact").agg(F.count_distinct("index_x").alias("n_variants"))


def compute_per_sample_stats(calls: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of site, gene and transcript counts per sample.

    Returns a single row. Only samples with at least one call are included.
    """
    metric_columns = {"sites": "index_x", "genes": "gene", "transcripts": "feature"}
    per_sample = calls.groupBy("sample_id").agg(
        *(
            F.count_distinct(column).alias(name)
            for name, column in metric_columns.items()
        )
    )
    return per_sample.agg(
        *(F.avg(name).alias(f"{name}_mean") for name in metric_columns),
        *(F.stddev_samp(name).alias(f"{name}_sd") for name in metric_columns),
    )


def build_summary_report(calls: DataFrame, label: str) -> DataFrame:
    """Union cohort totals, impact counts and per-sample stats as ``(label, metric, value)`` rows."""
    by_impact = count_variants_by_impact(calls).select(
        F.concat(F.lit("impact_"), "impact").alias("metric"),
        F.col("n_variants").alias("value"),
    )
    return (
        _unpivot_metrics(compute_cohort_totals(calls))
        .unionByName(by_impact)
        .unionByName(_unpivot_metrics(compute_per_sample_stats(calls)))
        .select(F.lit(label).alias("label"), "metric", "value")
    )


def multi_hit_genes(calls: DataFrame, by: str = "gene") -> DataFrame:
    """Find genes in which a sample has multiple HIGH or multiple MODERATE impact variants.

    Counts below two are returned as null.
    """

    def count_if_multiple(impact: str) -> Column:
        count = F.count_if(F.col("impact") == impact)
        return F.when(count > 1, count).alias(f"n_{impact.lower()}")

    return (
        calls.select("sample_id", by, "impact", "index_x")
        .distinct()
        .groupBy("sample_id", by)
        .agg(count_if_multiple("HIGH"), count_if_multiple("MODERATE"))
        .dropna(how="all", subset=["n_high", "n_moderate"])
    )


def compute_gene_burden(
    calls: DataFrame, by: str = "gene", impacts: Sequence[str] = ("HIGH", "MODERATE")
) -> DataFrame:
    """Count each gene's distinct variant-sample pairs per impact, with their sum as ``tot``."""
    impact = F.col("impact")
    return (
        calls.select(by, "impact", "index_x", "sample_id")
        .distinct()
        .groupBy(by)
        .agg(
            *(
                F.count_if(impact == name).alias(f"n_{name.lower()}")
                for name in impacts
            ),
            F.count_if(impact.isin(*impacts)).alias("tot"),
        )
    )


def compute_burden_quantiles(
    burden: DataFrame, percentiles: Sequence[int] = BURDEN_PERCENTILES
) -> DataFrame:
    """Compute exact interpolated quantiles of the gene burden, or null if there are no genes."""
    quantiles = F.array(
        *(
            F.struct(
                F.lit(p).alias("percent"),
                interpolated_quantile("tot", p).alias("quantile"),
            )
            for p in percentiles
        )
    )
    return (
        compute_value_ranks(burden, "tot")
        .agg(
            quantiles.alias("quantiles"),
            F.zeroifnull(F.max("n_total")).alias("n_genes"),
        )
        .select(F.inline("quantiles"), "n_genes")
    )


def rank_genes(calls: DataFrame, min_total: int = 20) -> DataFrame:
    """Rank the gene symbols with more than ``min_total`` calls; ties share a rank."""
    burden = compute_gene_burden(calls, "symbol", ("HIGH", "MODERATE", "LOW"))
    return with_descending_rank(
        checkpoint(burden.filter(F.col("tot") > min_total)), "tot", "gene_rank"
    )


def rank_recurrent_genes(calls: DataFrame) -> DataFrame:
    """Rank the gene symbols with more than one variant-sample pair, within each impact."""
    recurrent_genes = (
        calls.groupBy("impact", "symbol", "sample_id")
        .agg(F.count_distinct("index_x").alias("n_variants"))
        .groupBy("impact", "symbol")
        .agg(F.sum("n_variants").alias("n_pairs"), F.count("*").alias("n_samples"))
        .filter(F.col("n_pairs") > 1)
    )
    return with_descending_rank(
        checkpoint(recurrent_genes), "n_pairs", "gene_rank", ["impact"]
    )


def classify_zygosity(calls: DataFrame) -> DataFrame:
    """Add ``zygosity``: high or moderate impact, homozygous or heterozygous."""
    return calls.withColumn("zygosity", zygosity(F.col("impact"), F.col("alt_count")))


def compute_gene_sharing(calls: DataFrame, view: str = "all") -> DataFrame:
    """Count variants by sample and gene, for ``all``, ``shared`` or ``private`` genes.

    A gene is shared for a given impact if it has more than one call, even within one sample.
    """
    if view not in SHARING_VIEWS:
        raise ValueError(f"view must be one of {SHARING_VIEWS}, not {view!r}.")
    sample_gene_counts = (
        calls.select("index_x", "impact", "symbol", "sample_id", "alt_count")
        .distinct()
        .transform(classify_zygosity)
        .groupBy("sample_id", "symbol", "impact", "zygosity")
        .agg(F.count("*").alias("n_variants"))
    )
    gene_totals = (
        sample_gene_counts.groupBy("symbol", "impact")
        .agg(F.sum("n_variants").alias("gene_calls"))
        .withColumn(
            "sharing", F.when(F.col("gene_calls") > 1, "shared").otherwise("private")
        )
    )
    if view != "all":
        gene_totals = gene_totals.filter(F.col("sharing") == view)
    joined = balanced_join(sample_gene_counts, gene_totals, ["symbol", "impact"])
    return joined.select(*sample_gene_counts.columns, "gene_calls", "sharing")


def count_variants_by_sample_impact(calls: DataFrame) -> DataFrame:
    """Count distinct variants per sample and impact."""
    return calls.groupBy("sample_id", "impact").agg(
        F.count_distinct("index_x").alias("n_variants")
    )


def count_sample_genes_by_list_count(calls: DataFrame) -> DataFrame:
    """Count each sample's distinct genes, grouped by the number of gene lists they appear in."""
    return calls.groupBy("sample_id", "sum_genes").agg(
        F.count_distinct("gene").alias("n_genes")
    )


def split_consequence(calls: DataFrame) -> DataFrame:
    """Add ``most_severe`` and ``other``: the first two comma-separated consequence terms."""
    terms = F.split("consequence", ",")
    return calls.withColumns({"most_severe": F.get(terms, 0), "other": F.get(terms, 1)})


def count_variants_by_sample_consequence(calls: DataFrame) -> DataFrame:
    """Count distinct variants per sample, impact and first consequence term."""
    return (
        split_consequence(calls)
        .groupBy("sample_id", "impact", "most_severe")
        .agg(F.count_distinct("index_x").alias("n_variants"))
    )


def count_sample_genes_and_transcripts(calls: DataFrame) -> DataFrame:
    """Count distinct gene symbols and transcripts, returning two rows per sample."""
    return (
        calls.groupBy("sample_id")
        .agg(
            F.count_distinct("symbol").alias("genes"),
            F.count_distinct("feature").alias("transcripts"),
        )
        .unpivot("sample_id", ["genes", "transcripts"], "feature_type", "n")
    )


def build_score_profile(calls: DataFrame) -> DataFrame:
    """Return each sample's distinct combinations of pLI, CADD, gene list count and impact.

    ``cohort_points`` is the cohort-wide count of distinct combinations that contain no nulls.
    """
    score_columns = ("pli_score", "cadd_raw", "sum_genes", "impact")
    sample_scores = checkpoint(calls.select("sample_id", *score_columns).distinct())
    cohort_total = sample_scores.agg(F.count_distinct(*score_columns))
    return sample_scores.withColumn("cohort_points", cohort_total.scalar())
