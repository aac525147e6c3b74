"""Per-gene background carrier rates of prioritized variants, estimated by resampling controls.

Genes are keyed by ``chrom`` and ``symbol`` because chromosomes are analysed separately.
Iterations are stored as rows, so the large tables are scanned once for any number of draws.
"""

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raresift.operators.joins import measured_join
from raresift.settings import CONTROL, DEFAULT_SETTINGS, Settings
from raresift.workspace import checkpoint

GENE_KEY = ("chrom", "symbol")

_ITERATIONS_PER_BLOCK = 25


def shuffle_samples(samples: DataFrame, iterations: int, seed: int) -> DataFrame:
    """Assign each sample a rank, ``draw_no``, in one seeded permutation per ``iteration``.

    Samples are ordered by a hash of seed, iteration and sample ID, so the result is independent
    of row order and partitioning, and deterministic across task retries.
    """
    sort_key = F.md5(F.concat_ws(":", F.lit(seed), "iteration", "sample_id"))
    iteration_window = Window.partitionBy("first", "iteration").orderBy(
        sort_key, "sample_id"
    )
    # Shuffle the samples once per block of iterations, then explode them within each task.
    block_end = f"least(first + {_ITERATIONS_PER_BLOCK - 1}, {iterations})"
    return (
        samples.selectExpr(
            "sample_id",
            f"explode(sequence(1, {iterations}, {_ITERATIONS_PER_BLOCK})) AS first",
        )
        .repartition(samples.sparkSession.sparkContext.defaultParallelism, "first")
        .withColumn("iteration", F.expr(f"explode(sequence(first, {block_end}))"))
        .select(
            "iteration",
            F.row_number().over(iteration_window).alias("draw_no"),
            "sample_id",
        )
    )


def draw_controls(
    roster: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    iterations: int | None = None,
) -> DataFrame:
    """Sample ``draw_size`` controls without replacement, independently for each iteration."""
    controls = roster.filter(F.col("cohort") == CONTROL)
    n_controls = controls.count()
    if n_controls < settings.draw_size:
        raise ValueError(
            f"Cannot draw {settings.draw_size} controls: the roster lists only {n_controls}."
        )
    shuffled = shuffle_samples(
        controls, iterations or settings.iterations, settings.seed
    )
    return shuffled.filter(F.col("draw_no") <= settings.draw_size)


def _sampled_carriers(control_hits: DataFrame, draws: DataFrame) -> DataFrame:
    return (
        control_hits.select(*GENE_KEY, "sample_id").distinct().join(draws, "sample_id")
    )


def carrier_fractions(
    control_hits: DataFrame, draws: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and fraction of sampled carriers per gene and iteration, omitting zeros."""
    return (
        _sampled_carriers(control_hits, draws)
        .groupBy(*GENE_KEY, "iteration")
        .agg(F.count("*").alias("n_carriers"))
        .withColumn("fraction", F.col("n_carriers") / settings.draw_size)
    )


def control_background(
    control_hits: DataFrame, draws: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each gene's mean carrier fraction, ``grand_mean``, including empty iterations."""
    return (
        _sampled_carriers(control_hits, draws)
        .groupBy(*GENE_KEY)
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("iteration").alias("n_iterations"),
        )
        .withColumn(
            "grand_mean", F.col("hits") / (settings.draw_size * settings.iterations)
        )
    )


def background_wide(
    fractions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot to one row per gene, with a zero-filled ``Cycle_k`` per iteration and their mean."""
    cycles = range(1, settings.iterations + 1)
    return (
        fractions.groupBy(*GENE_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("iteration", "fraction"))).alias(
                "shares"
            ),
            (F.sum("n_carriers") / (settings.draw_size * settings.iterations)).alias(
                "grand_mean"
            ),
        )
        .selectExpr(
            *GENE_KEY,
            *(f"coalesce(shares[{k}], 0d) AS Cycle_{k}" for k in cycles),
            "grand_mean",
        )
    )


def genes_to_discard(
    background: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return genes whose background rate exceeds ``discard_mean``. The list is advisory only."""
    return background.filter(F.col("grand_mean") > settings.discard_mean).select(
        *GENE_KEY, "grand_mean"
    )


def join_background(calls: DataFrame, background: DataFrame) -> DataFrame:
    """Add ``grand_mean`` to each call, defaulting to 0 for genes with no sampled carriers."""
    joined = measured_join(
        calls, background.select(*GENE_KEY, "grand_mean"), GENE_KEY, "left"
    )
    return joined.fillna(0.0, ["grand_mean"])


def background_until_converged(
    control_hits: DataFrame,
    roster: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    tolerance: Fraction = Fraction(1, 100),
    max_doublings: int = 7,
) -> DataFrame:
    """Double the iteration count until no gene's rate changes by more than ``tolerance``.

    A rate depends only on how often each carrier was sampled, so one pass over the carriers gives
    the rates at every iteration limit. Only the maximum change per doubling is collected.
    """
    limits = [
        settings.iterations * 2**doubling for doubling in range(max_doublings + 1)
    ]
    draw_counts = (
        draw_controls(roster, settings, limits[-1])
        .groupBy("sample_id")
        .agg(
            *(
                F.count_if(F.col("iteration") <= limit).alias(f"hits_{limit}")
                for limit in limits
            )
        )
    )
    hits = checkpoint(
        control_hits.select(*GENE_KEY, "sample_id")
        .distinct()
        .join(draw_counts, "sample_id", "left")
        .groupBy(*GENE_KEY)
        .agg(
            *(
                F.zeroifnull(F.sum(f"hits_{limit}")).alias(f"hits_{limit}")
                for limit in limits
            )
        )
    )
    max_deltas = hits.selectExpr(
        *(
            f"coalesce(max(abs(hits_{limit} - 2 * hits_{prev})), 0)"
            for prev, limit in pairwise(limits)
        )
    ).first()
    converged_limits = [
        limit
        for limit, delta in zip(limits[1:], max_deltas)
        if Fraction(delta, settings.draw_size * limit) <= tolerance
    ]
    limit = converged_limits[0] if converged_limits else limits[-1]
    return hits.select(
        *GENE_KEY,
        (F.col(f"hits_{limit}") / (settings.draw_size * limit)).alias("grand_mean"),
        F.lit(limit).alias("iterations"),
        F.lit(bool(converged_limits)).alias("is_stable"),
    )
