"""Gaussian kernel density estimates (KDE) as plot-ready tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raresift.operators.joins import balanced_join
from raresift.operators.ordered import interpolated_quantile, compute_value_ranks
from raresift.operators.reports import BURDEN_PERCENTILES
from raresift.workspace import checkpoint

GRID_POINTS = 512

_TAIL_BANDWIDTHS = 3
_MIN_DENSITY = 1e-300


def _curve_summaries(
    ranks: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each curve's size ``n``, ``lowest``, ``highest`` and Silverman's ``bandwidth``."""
    means = ranks.groupBy(*by).agg(
        F.expr("sum(value * n_equal) / sum(n_equal) AS mean")
    )
    iqr = interpolated_quantile("value", 75) - interpolated_quantile("value", 25)
    spread = F.expr(
        """CASE WHEN lowest = highest THEN coalesce(nullifzero(abs(lowest)), 1d)
                ELSE least(sd, nullifzero(iqr) / 1.34d) END"""
    )
    return (
        balanced_join(ranks, means, by)
        .groupBy(*by)
        .agg(
            F.sum("n_equal").alias("n"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.expr(
                "sqrt(try_divide(sum(n_equal * pow(value - mean, 2)), sum(n_equal) - 1)) AS sd"
            ),
            iqr.alias("iqr"),
            *extra_aggs,
        )
        .withColumn("bandwidth", 0.9 * spread * F.pow("n", -0.2))
    )


def _evaluate_kde(
    ranks: DataFrame,
    curves: DataFrame,
    by: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Sum one kernel per distinct value over the grid from ``first_x`` to ``last_x``.

    Kernels are aggregated map-side, so each task shuffles only one partial sum per grid point.
    """
    step = f"(last_x - first_x) / {GRID_POINTS - 1}"
    x = F.expr(
        f"if(point_no = {GRID_POINTS}, last_x, first_x + (point_no - 1) * ({step}))"
    )
    z = (F.col("x") - F.col("value")) / F.col("bandwidth")
    kernels = F.col("n_equal") * F.exp(-0.5 * z * z)
    scale = F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    return (
        balanced_join(ranks, curves.filter(F.col("n") >= 2), by)
        .withColumn("point_no", F.explode(F.sequence(F.lit(1), F.lit(GRID_POINTS))))
        .withColumn("x", x)
        .groupBy(*by, "point_no", *passthrough_columns)
        .agg(F.max("x").alias("x"), (F.sum(kernels) / F.max(scale)).alias("density"))
    )


def burden_density(
    burden: DataFrame, percentiles: Sequence[int] = BURDEN_PERCENTILES
) -> DataFrame:
    """Estimate the density of per-gene burden. ``band`` counts the quantiles at or below ``x``."""
    by = ["measure"]
    values = burden.select(
        F.lit("tot").alias("measure"), burden.tot.cast("double").alias("value")
    )
    ranks = checkpoint(compute_value_ranks(values, "value", by))
    quantiles = F.array(
        *(interpolated_quantile("value", percentile) for percentile in percentiles)
    )
    padding = _TAIL_BANDWIDTHS * F.col("bandwidth")
    curves = _curve_summaries(ranks, by, quantiles.alias("cuts")).withColumns(
        {"first_x": F.col("lowest") - padding, "last_x": F.col("highest") + padding}
    )
    band = F.size(F.filter("cuts", lambda quantile: quantile <= F.col("x")))
    return _evaluate_kde(ranks, curves, by, ["cuts"]).select(
        "point_no", "x", "density", band.alias("band")
    )


def score_density(
    calls: DataFrame, scores: Sequence[str] = ("cadd_raw", "pli_score")
) -> DataFrame:
    """Estimate each score's density per impact on one grid per score, without deduplicating."""
    by = ["score_name", "impact"]
    values = calls.unpivot("impact", list(scores), "score_name", "value")
    ranks = checkpoint(compute_value_ranks(values, "value", by))
    score_window = Window.partitionBy("score_name")
    curves = _curve_summaries(ranks, by).withColumns(
        {
            "first_x": F.min("lowest").over(score_window),
            "last_x": F.max("highest").over(score_window),
        }
    )
    density = F.col("density")
    return _evaluate_kde(ranks, curves, by).withColumn(
        "density", F.when(density >= _MIN_DENSITY, density).otherwise(0.0)
    )
