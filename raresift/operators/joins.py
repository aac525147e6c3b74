"""Join strategies that handle skewed join keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from raresift.workspace import checkpoint

MAX_BROADCAST_BYTES = 128 * 2**20

_BYTES_PER_FIELD = 16
_UNLIMITED_PARTITIONS = 2**24

_concurrent_plans = ContextVar("plans_at_once", default=1)


def balanced_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a skewed key across tasks.

    Spark broadcasts a side if it is small enough. Otherwise it splits skewed shuffle partitions,
    but only if no other operator relies on the join's partitioning: an aggregation on the same
    key, either producing ``lookup`` or following the join, silently disables skew join
    optimization. Clearing the output partitioning of ``lookup`` and the result keeps it enabled.
    """
    join_keys = on if isinstance(on, Column) else list(on)
    return _clear_output_partitioning(
        facts.join(_clear_output_partitioning(lookup), join_keys, how)
    )


def _clear_output_partitioning(df: DataFrame) -> DataFrame:
    # Coalescing to more partitions than already exist moves no data and merges no tasks.
    return df.coalesce(_UNLIMITED_PARTITIONS)


def disable_broadcast(exploded: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an exploded DataFrame, whose size Spark underestimates."""
    return exploded.hint("merge")


@contextmanager
def sharing_broadcasts(plans: int) -> Iterator[None]:
    """Divide the broadcast limit for this thread's joins by the number of concurrent ``plans``.

    All broadcast tables are built on the driver, so concurrent plans compete for its memory.
    """
    token = _concurrent_plans.set(plans)
    try:
        yield
    finally:
        _concurrent_plans.reset(token)


def measured_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    shrink: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join by broadcasting ``lookup`` if its measured size is small, to avoid shuffling ``facts``.

    Spark greatly overestimates the size of a table derived from large inputs, and runtime
    statistics arrive only after both sides are shuffled. So ``lookup`` is checkpointed and
    measured first. It is broadcast up to :data:`MAX_BROADCAST_BYTES`; above that, or if the
    session disables broadcasts, this falls back to :func:`balanced_join`. ``shrink`` may filter or
    aggregate ``lookup`` after it is measured.
    """
    lookup = checkpoint(lookup)
    threshold = facts.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    max_bytes = MAX_BROADCAST_BYTES // _concurrent_plans.get()
    if not threshold.startswith("-") and _size_in_bytes(lookup) <= max_bytes:
        return facts.join(F.broadcast(shrink(lookup)), list(on), how)
    return balanced_join(facts, shrink(lookup), on, how)


def join_dimension(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`measured_join`, but skip measuring if Spark would auto-broadcast."""
    estimated_bytes = int(
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    threshold = facts.sparkSession._jconf.autoBroadcastJoinThreshold()
    join_func = balanced_join if estimated_bytes <= threshold else measured_join
    return join_func(facts, lookup, on, how)


def _size_in_bytes(df: DataFrame) -> int:
    length_exprs = (
        f"zeroifnull(octet_length(string(`{field.name}`)))"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_size_expr = " + ".join(
        (f"{_BYTES_PER_FIELD * len(df.columns)}L", *length_exprs)
    )
    return df.selectExpr(f"zeroifnull(sum({row_size_expr}))").first()[0]
