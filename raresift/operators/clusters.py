"""K-means clustering of samples by ancestry.

A single k-means run can converge to a poor local optimum, so multiple restarts run together. Each
step is one aggregation over the samples, and only the centroids are collected to the driver.
"""

import json
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from raresift.operators.ancestry import COMPONENTS
from raresift.settings import CASE, CONTROL

DEFAULT_N_CLUSTERS = 4

_N_RESTARTS = 64
_TRIAL_STEPS = 5
_MIN_IMPROVEMENT = 1e-12

Centres = list[list[float]]


def ancestry_clusters(components: DataFrame, k: int = DEFAULT_N_CLUSTERS) -> DataFrame:
    """Group the samples into ``k`` clusters and count each cluster's cases and controls.

    Returns fewer clusters if there are fewer than ``k`` distinct points. Results are deterministic.
    """
    points = components.withColumn("point", F.array(*COMPONENTS))
    runs = _starting_centres(points, k)
    for _ in range(_TRIAL_STEPS):
        runs, costs = _lloyd_step(points, runs)

    # Round the costs so that floating-point noise from summation order does not break ties.
    best_run, cost = min(zip(runs, costs), key=lambda run: float(f"{run[1]:.9e}"))
    while True:
        previous_cost = cost
        [best_run], [cost] = _lloyd_step(points, [best_run])
        if math.inf > cost >= previous_cost * (1 - _MIN_IMPROVEMENT):
            break

    assigned = _assign_clusters(points, [best_run])
    clusters = assigned.groupBy("cluster").agg(
        F.min("sample_id").alias("cluster_id"),
        F.count_if(F.col("cohort") == CASE).alias("cluster_cases"),
        F.count_if(F.col("cohort") == CONTROL).alias("cluster_controls"),
    )
    return (
        assigned.select("cluster", *components.columns)
        .join(clusters, "cluster")
        .drop("cluster")
    )


def _assign_clusters(points: DataFrame, runs: list[Centres]) -> DataFrame:
    """Assign each point to its nearest ``cluster`` per ``run``, with the squared ``distance``."""
    centres = F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")
    distances = """transform(centres, centre ->
        aggregate(zip_with(point, centre, (x, c) -> (x - c) * (x - c)), 0d, (a, b) -> a + b))"""
    return (
        points.select("*", F.posexplode(centres).alias("run", "centres"))
        .selectExpr("*", f"{distances} AS distances")
        .selectExpr(
            "*",
            "array_min(distances) AS distance",
            "array_position(distances, array_min(distances)) - 1 AS cluster",
        )
    )


def _starting_centres(points: DataFrame, k: int) -> list[Centres]:
    """Initialize centroids with k-means++, weighting each subsequent draw by squared distance."""
    runs: list[Centres] = [[] for _ in range(_N_RESTARTS)]
    for step in range(k):
        uniform = f"(pmod(xxhash64(sample_id, run, {step}), {2**40}) + 0.5d) / {2**40}"
        # Weighted sampling: the smallest exponential variate is chosen in proportion to its rate.
        sampling_key = F.expr(f"-ln({uniform}) / coalesce(distance, 1)")
        candidates = _assign_clusters(points, runs).filter(
            "distance IS NULL OR distance > 0"
        )
        for run, point in (
            candidates.groupBy("run").agg(F.min_by("point", sampling_key)).collect()
        ):
            runs[run].append(point)
    return runs


def _lloyd_step(
    points: DataFrame, runs: list[Centres]
) -> tuple[list[Centres], list[float]]:
    """Run one Lloyd iteration and return the updated centroids and each run's pre-update cost.

    An empty cluster is reseeded at the run's farthest point, and the run's cost is set to infinity.
    """
    updated_runs = [list(centres) for centres in runs]
    costs = [0.0] * len(runs)
    means = [F.avg(name) for name in COMPONENTS]
    farthest = F.max(F.struct("distance", "point"))
    clusters = (
        _assign_clusters(points, runs)
        .groupBy("run", "cluster")
        .agg(F.sum("distance"), farthest, *means)
    )
    outliers: list[dict[int, Row]] = [{} for _ in runs]
    for run, cluster, cost, outlier, *mean in clusters.collect():
        updated_runs[run][cluster], outliers[run][cluster] = mean, outlier
        costs[run] += cost
    for run, run_outliers in enumerate(outliers):
        if empty_clusters := set(range(len(runs[run]))) - run_outliers.keys():
            updated_runs[run][min(empty_clusters)], costs[run] = (
                max(run_outliers.values()).point,
                math.inf,
            )
    return updated_runs, costs
