"""Exact ranks, row numbers and quantiles without sorting a whole group in one task.

A standard window function sends each group to a single task. Here each group is split into
consecutive blocks that are processed in parallel, and only one summary row per block is combined.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raresift.operators.joins import balanced_join, measured_join
from raresift.workspace import checkpoint

_BLOCKS_PER_LOG_UNIT = 256
_ROW_BITS = 33


def with_preceding_aggregate(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value: str,
    name: str,
    *,
    by: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """Add column ``name`` with the sum, min or max of ``value`` over the group's preceding rows.

    The result is null for a group's first row. ``order`` must be unique within a group, and
    ``block`` must be non-decreasing in ``order``.
    """
    rows = df.withColumns({"_block": block, "_is_row": F.lit(True)})
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_prefixes = (
        rows.groupBy(*by, "_block")
        .agg(agg_func(value).alias(value))
        .withColumn(
            value,
            agg_func(value).over(preceding_frame.partitionBy(*by).orderBy("_block")),
        )
    )
    # Add the aggregate of all preceding blocks to each block as an extra row that sorts first.
    block_window = preceding_frame.partitionBy(*by, "_block").orderBy("_is_row", order)
    return (
        rows.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumn(name, agg_func(value).over(block_window))
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def bucketize_value(value: Column) -> Column:
    """Map a number of any sign or size to a log-scale block for :func:`with_preceding_aggregate`."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)


def compute_value_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return rank counts, with one row per group and distinct non-null ``value``.

    ``n_equal`` counts the group's rows with that value, ``n_below`` those with a lower value,
    and ``n_total`` all those with a non-null value.
    """
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count("*").alias("n_equal"))
        .withColumn("_block", bucketize_value(F.col(value)))
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy("_block")
    block_offsets = (
        counts.groupBy(*by, "_block")
        .agg(F.sum("n_equal").alias("n"))
        .select(
            *by,
            "_block",
            (F.sum("n").over(cumulative_window) - F.col("n")).alias("n_equal"),
            F.sum("n").over(group_window).alias("n_total"),
        )
    )
    # The offset row has a null value, so it sorts first in its block.
    block_window = Window.partitionBy(*by, "_block").orderBy(value)
    return (
        counts.unionByName(block_offsets, allowMissingColumns=True)
        .select(
            *by,
            value,
            "n_equal",
            (F.sum("n_equal").over(block_window) - F.col("n_equal")).alias("n_below"),
            F.max("n_total").over(block_window).alias("n_total"),
        )
        .filter(F.col(value).isNotNull())
    )


def compute_percent_ranks(
    df: DataFrame, value: str, name: str, by: Sequence[str]
) -> DataFrame:
    """Compute the percent rank of each distinct ``value`` in its group, to three decimal places.

    Thresholds are applied to the result, so it is rounded half up with integer arithmetic:
    rounding the floating-point quotient would get exact ties such as 1001/2000 wrong.
    """
    thousandths = F.expr(
        "(2000 * n_below + n_total - 1) div greatest(2 * (n_total - 1), 1)"
    )
    return compute_value_ranks(df, value, by).select(
        *by, value, (thousandths / 1000).alias(name)
    )


def with_descending_rank(
    df: DataFrame, value: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based rank in its group by descending ``value``, with gaps after ties."""
    rank = F.expr("n_total - n_below - n_equal + 1").alias(name)
    ranks = compute_value_ranks(df, value, by).select(*by, value, rank)
    return balanced_join(df, ranks, [*by, value], "left").select(*df.columns, name)


def interpolated_quantile(value: str, percent: float) -> Column:
    """Aggregate :func:`compute_value_ranks` rows into an exact, linearly interpolated quantile."""
    position = f"(n_total - 1) * {float(percent)!r}d / 100"
    lower = F.expr(f"max(if(n_below <= floor({position}), double(`{value}`), null))")
    upper = F.expr(f"max(if(n_below <= ceil({position}), double(`{value}`), null))")
    fraction = F.expr(f"max({position} % 1)")
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def with_row_number(
    df: DataFrame, name: str, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    sorted_df = _range_partition_and_sort(df, by, order)
    cumulative_count = F.sum("n").over(Window.partitionBy(*by).orderBy("_slice"))
    partition_offsets = (
        sorted_df.groupBy(*by, "_slice")
        .agg(F.count("*").alias("n"), F.max("_id").alias("last_id"))
        .select(*by, "_slice", (cumulative_count - F.col("last_id")).alias("_shift"))
    )
    return measured_join(sorted_df, partition_offsets, [*by, "_slice"]).select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(name)
    )


def with_running_sum(
    df: DataFrame,
    value: Column | str,
    name: str,
    by: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    sorted_df = _range_partition_and_sort(df, by, order)
    cumulative_sum = F.sum("n").over(Window.partitionBy(*by).orderBy("_slice"))
    partition_offsets = (
        sorted_df.groupBy(*by, "_slice")
        .agg(F.sum(value).alias("n"))
        .select(*by, "_slice", (cumulative_sum - F.col("n")).alias("_carried"))
    )
    partition_window = Window.partitionBy(*by, "_slice").orderBy("_id")
    return measured_join(sorted_df, partition_offsets, [*by, "_slice"]).select(
        *df.columns,
        (F.sum(value).over(partition_window) + F.col("_carried")).alias(name),
    )


def _range_partition_and_sort(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows, adding a monotonically increasing ``_id`` and the partition ID ``_slice``.

    Range partitioning on the full sort key keeps partitions balanced even when the leading
    columns are skewed. The checkpoint keeps each row's partition assignment stable.
    """
    return checkpoint(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumn("_id", F.monotonically_increasing_id())
    ).withColumn("_slice", F.shiftright("_id", _ROW_BITS))
