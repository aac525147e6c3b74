"""Approximate aggregations with documented accuracy, computed from small mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresift.functions.text import nan_to_null
from raresift.operators.joins import measured_join

RANK_ACCURACY = 10_000

_NUM_PERCENTILE_CUTS = 200
_DISTINCT_SKETCH_BITS = 14


def approx_cadd_percentile(cleaned_effects: DataFrame) -> DataFrame:
    """Return the row count and genome-wide percentile (within 0.01) per cohort and distinct score.

    Avoids a sort by comparing each score with its cohort's 200 approximate quantiles.
    """
    probabilities_sql = ", ".join(
        f"{(n + 0.5) / _NUM_PERCENTILE_CUTS}d" for n in range(_NUM_PERCENTILE_CUTS)
    )
    cohort_quantiles = cleaned_effects.groupBy("cohort").agg(
        F.percentile_approx(
            "cadd_raw", F.expr(f"array({probabilities_sql})"), RANK_ACCURACY
        ).alias("cuts"),
        F.count("*").alias("n"),
    )
    fraction_below_sql = (
        f"size(filter(cuts, cut -> cut < cadd_raw)) / {_NUM_PERCENTILE_CUTS}"
    )
    score_counts = cleaned_effects.groupBy("cohort", "cadd_raw").agg(
        F.count("*").alias("n_rows")
    )
    return measured_join(score_counts, cohort_quantiles, ["cohort"]).selectExpr(
        *score_counts.columns,
        f"least({fraction_below_sql} * n / greatest(n - 1, 1), 1d) AS percent_estimate",
    )


def approx_score_quantiles(scores: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of each score set, with a rank error of at most 0.01%."""
    probabilities = F.expr(
        f"array({', '.join(f'{percent / 100}d' for percent in range(1, 100))})"
    )
    return (
        scores.filter(nan_to_null(F.col("score")).isNotNull())
        .groupBy("score_set")
        .agg(
            F.count("*").alias("n_scores"),
            F.percentile_approx("score", probabilities, RANK_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "score_set",
            "n_scores",
            F.posexplode("quantiles").alias("place", "quantile"),
        )
        .selectExpr("score_set", "place + 1 AS percent", "n_scores", "quantile")
    )


def approx_distinct_variants(carriers: DataFrame) -> DataFrame:
    """Estimate distinct variant counts per sample, cohort and study, with standard error under 1%.

    The input is scanned once to build a theta sketch per sample, and these are merged for the
    other levels. A sketch keeps the smallest hashes, so duplicates and row order have no effect.
    """
    sample_sketches = carriers.groupBy("cohort", "sample_id").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg("index_x", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    levels_sql = "stack(3, 'sample', sample_id, 'cohort', cohort, 'study', 'all') AS (level, group_id)"
    empty_study = carriers.sparkSession.sql(
        "SELECT 'study' AS level, 'all' AS group_id, 0L n_rows"
    )
    merged_sketch = F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    return (
        sample_sketches.selectExpr(levels_sql, "n_rows", "sketch")
        .unionByName(empty_study, allowMissingColumns=True)
        .groupBy("level", "group_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.theta_sketch_estimate(merged_sketch).alias("variants_estimate"),
        )
    )
