"""Incremental aggregation over keys whose values can be corrected at any time.

A correction may arrive days late and may lower a total, so no watermark can bound the state, and
a streaming aggregate cannot retract a value. Instead, the state store keeps each key's values,
each micro-batch emits the changed keys with their previous values, and only the deltas are added
to the totals. The totals record the last applied batch ID, so replays after a restart are
idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.schemas import create_empty_table
from raresift.sources.store import StoredTable
from raresift.streaming.arrivals import Pace, run_stream
from raresift.workspace import checkpoint

_BEFORE_FIRST_BATCH = -1


def append_batch_idempotent(
    table: StoredTable, batch_id: int, batch_df: DataFrame
) -> None:
    """Append a micro-batch to a table partitioned by ``batch``, unless its partition exists."""
    partition = (str(batch_id),)
    if partition not in table.parts():
        output_df = batch_df.withColumn("batch", F.lit(partition[0]))
        table.write(output_df, [partition], keep=table.parts(), gather=False)


def track_value_changes(
    stream: DataFrame,
    key_columns: Sequence[str],
    resolve_value: Callable[[Column], Column],
) -> DataFrame:
    """Emit the keys whose resolved ``value`` changes; ``previous`` is null for new keys.

    ``resolve_value`` is ``F.array_min`` or ``F.array_max``. A key's state holds one entry per
    distinct batch and value received, and a micro-batch only touches the state of its own keys.
    """
    # The batch timestamp is fixed at planning time and stays the same on replay.
    batch_timestamp = F.current_timestamp()
    previous_entries = F.filter(
        "deliveries", lambda entry: entry["batch"] != F.col("batch")
    )
    return (
        stream.withColumn("batch", batch_timestamp)
        .groupBy(*key_columns)
        .agg(F.collect_set(F.struct("batch", "value")).alias("deliveries"))
        .withColumn("batch", batch_timestamp)
        .select(
            *key_columns,
            resolve_value(F.col("deliveries.value")).alias("value"),
            resolve_value(previous_entries["value"]).alias("previous"),
        )
        .filter("previous IS NULL OR previous != value")
    )


def maintain_running_totals(
    stream: DataFrame,
    output_dir: str,
    name: str,
    by: Sequence[str],
    compute_deltas: Callable[[DataFrame, int], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
    pace: Pace,
) -> DataFrame:
    """Merge each micro-batch's deltas into the stored table ``name`` and return its final rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even replayed batches, since that is what commits their state.
        batch_df = checkpoint(batch_df)
        totals = StoredTable(batch_df.sparkSession, f"{output_dir}/{name}", by)
        if not totals.run or totals.notes["batch_id"] < batch_id:
            totals.merge(
                compute_deltas(batch_df, batch_id),
                aggregate,
                notes={"batch_id": batch_id},
            )

    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run_stream(writer, f"{output_dir}/{name}_progress", pace)
    # Initialize the empty table's schema if no file has ever arrived.
    process_batch(create_empty_table(spark, stream.schema.toDDL()), _BEFORE_FIRST_BATCH)
    return StoredTable(spark, f"{output_dir}/{name}").read()
