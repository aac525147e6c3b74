"""Filter prioritized calls to produce the final variant list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresift.operators.joins import measured_join
from raresift.settings import DEFAULT_SETTINGS, Settings


def filter_background(
    calls: DataFrame, max_mean: float = DEFAULT_SETTINGS.max_mean
) -> DataFrame:
    """Drop low-impact calls and calls in genes whose background rate exceeds ``max_mean``."""
    return calls.filter((F.col("grand_mean") <= max_mean) & (F.col("impact") != "LOW"))


def cap_variants_per_gene(
    calls: DataFrame, max_variants: int = DEFAULT_SETTINGS.max_variants
) -> DataFrame:
    """Keep genes with at most ``max_variants`` distinct cohort variants, and add ``n_variants``.

    Genes with many variants are usually long or poorly mapped rather than causal.
    """
    eligible_genes = (
        calls.groupBy("symbol")
        .agg(F.count_distinct("index_x").alias("n_variants"))
        .filter(F.col("n_variants") <= max_variants)
    )
    calls = calls.drop("n_variants")
    return measured_join(calls, eligible_genes, ["symbol"]).select(
        *calls.columns, "n_variants"
    )


def curate(calls: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Apply the background filter and per-gene variant cap. Idempotent; scans ``calls`` twice."""
    return cap_variants_per_gene(
        filter_background(calls, settings.max_mean), settings.max_variants
    )
