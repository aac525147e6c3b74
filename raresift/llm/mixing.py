"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative size of its queue, itself included, divided by the source's target. Sorting by
finish time keeps the sources in their target proportions throughout, so the mix can be truncated
at any budget. All running sums are range-partitioned, so no source is confined to a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.llm.columns import ROW_KEY, reserve_columns, count_words, with_row_key
from raresift.operators.joins import measured_join
from raresift.operators.ordered import with_row_number, with_running_sum
from raresift.workspace import checkpoint, materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps sources to their weights; unlisted sources are excluded. A sequence of weights
    is instead assigned round-robin to the sources sorted by name, nulls last. ``budget`` is the
    size of the mix as a multiple of the corpus size. No document is sampled more than ``epochs``
    times; an exhausted source's shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.epochs < 1:
            raise ValueError(
                "A mix needs weights and a budget of at least 0, and an epoch."
            )


def build_schedule(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return one row per document and ``epoch``, with its mix ``position`` and amount ``taken``.

    ``size`` defaults to the word count. Entries within the budget are taken in full, the entry that
    crosses it in part, and later ones not at all. Each row also has its source's ``source_size``
    and ``target``, and its own ``finish`` time.

    A null or empty text has size 0, and null is treated as a separate source. Ties are broken by a
    seeded hash, so results are reproducible. Null ids and duplicate rows are scheduled like any
    others, empty input gives empty output, and other columns are ignored.
    """
    doc_sizes = materialize(
        with_row_key(docs, "source").select(
            "doc_id",
            *ROW_KEY,
            F.monotonically_increasing_id().alias("_serial"),
            _source_key(F.col("source")).alias("queue"),
            F.zeroifnull(count_words("text") if size is None else size)
            .cast("long")
            .alias("size"),
        ),
        "sizes",
    )
    targets, budget = _allocate_targets(doc_sizes, config)
    entries = doc_sizes.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.epochs - 1)))
    ).withColumn("draw", F.xxhash64(F.lit(config.seed), "epoch", *ROW_KEY))
    queue_order = ["epoch", "draw", "_serial"]
    queued = with_running_sum(entries, "size", "served", ["queue"], queue_order)
    finish_times = measured_join(checkpoint(queued), targets, ["queue"]).withColumn(
        "finish", F.coalesce(F.try_divide("served", "target"), F.lit(float("inf")))
    )
    merged = with_running_sum(
        finish_times, "size", "through", [], ["finish", "queue", *queue_order]
    )
    position = F.col("through") - F.col("size")
    return merged.withColumns(
        {
            "position": position,
            "taken": F.greatest(F.lit(0), F.least("size", budget - position)),
        }
    ).drop("queue", "draw", "served", "through")


def taken_per_document(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Sum the amount ``taken`` in :func:`build_schedule` over all epochs for each input row.

    Each row also has ``doc_id``, ``size``, ``source_size`` and ``target``.
    """
    group_cols = ("doc_id", "size", "source_size", "target")
    totals = (
        build_schedule(docs, config, size)
        .groupBy("_serial", *group_cols)
        .agg(F.sum("taken").alias("taken"))
    )
    return totals.drop("_serial")


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    position_col: str | None = None,
) -> DataFrame:
    """Return each row of ``docs`` once for every time :func:`build_schedule` samples it.

    If ``position_col`` is given, a column of that name holds the order of the mix. Texts are not
    truncated, so the last document may exceed the budget. Rows with the same id, text and source
    all take their other columns from one of those rows.
    """
    sampled = build_schedule(docs, config, size).filter("taken > 0")
    extra_cols = [F.col("position").alias(position_col)] if position_col else []
    docs, restore = reserve_columns(
        docs.drop(position_col) if position_col else docs, *ROW_KEY
    )
    distinct_docs = with_row_key(docs, "source").dropDuplicates(list(ROW_KEY))
    return restore(
        distinct_docs.join(sampled.select(*ROW_KEY, *extra_cols), list(ROW_KEY))
    )


def _source_key(source: Column) -> Column:
    """Return a non-null key that sorts by source name, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("~"))


def _with_weights(queues: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.array(*(_source_key(F.lit(source)) for source in weights))
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        return queues.withColumn(
            "weight", F.zeroifnull(F.try_element_at(weight_map, "queue"))
        )
    index = ((F.col("rank") - 1) % len(weights)).cast("int")
    ranked = with_row_number(queues, "rank", [], ["queue"])
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), index)
    )


def _allocate_targets(doc_sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, int]:
    """Allocate the budget by water-filling, returning each queue's target and their total.

    All queues get the same amount per unit of weight, except those that are exhausted first. Each
    iteration finds more exhausted queues and raises the level for the rest, until it finds none.
    """
    queues = checkpoint(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    )
    queues = checkpoint(_with_weights(queues, config.weights))
    weight = F.col("weight")
    capacity = F.col("source_size") * config.epochs
    level, n_exhausted = 0.0, -1
    while True:
        is_exhausted = weight * level > capacity
        totals = queues.agg(
            F.zeroifnull(F.sum("source_size") * config.budget).alias("budget"),
            F.count_if(is_exhausted).alias("n_dry"),
            F.zeroifnull(F.sum(F.when(is_exhausted, capacity))).alias("supplied"),
            F.sum(F.when(~is_exhausted, weight)).alias("open_weight"),
        ).first()
        if totals.n_dry <= n_exhausted or not totals.open_weight:
            break
        level = (totals.budget - totals.supplied) / totals.open_weight
        n_exhausted = totals.n_dry
    target = F.least(weight * level, capacity.cast("double")).alias("target")
    budget = int(totals.budget) if totals.open_weight else totals.supplied
    return queues.select("queue", "source_size", target), budget
