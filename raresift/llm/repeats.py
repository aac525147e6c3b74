"""Exact substring deduplication of a corpus (Lee et al., 2022) by suffix sorting.

A single suffix array would be eight times the size of the corpus. Instead, Spark builds the initial
buckets from the anchor q-gram of each suffix's leading window. Most buckets hold one occurrence and
need no further work. The rest are shuffled with their bytes into shards of bounded size, and a task
refines each shard's buckets to the full window length (:mod:`raresift.llm.suffixes`).

A bucket too large for one shard, typically from boilerplate, is salted across several. Each of
these deduplicates its windows, and the remaining ones are compared in another pass that uses longer
q-grams.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.llm import kernels, suffixes
from raresift.llm.columns import (
    ROW_KEY,
    join_on_row_key,
    span_gaps,
    let,
    merge_spans,
    null_to_empty,
    with_row_key,
)
from raresift.operators.joins import balanced_join, measured_join
from raresift.workspace import materialize

MIN_REPEAT_BYTES = 400
SHARD_BYTES = 2**20

# A span is the byte range [``start``, ``end``) of a document; ``data`` holds its bytes.
_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
_SHARD_SCHEMA = "shard long, n_parts long"

# Fraction by which the q-gram is shorter than the window, per pass. Later passes use the full window.
_ANCHOR_SLACK_BY_PASS = (3 / 4, 1 / 10)

_SORT_BATCH_BYTES = 2**16
_ORDINAL_BITS = 24


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed``, the maximal repeated byte ranges of each text, and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    elsewhere, in another row or the same one (overlaps included). All occurrences are removed, so
    no tie-breaking is needed, and duplicate rows count as repeats. ``kept`` is binary because a
    range may split a character. Hashes are used only for partitioning; bytes are compared exactly.

    Null text is treated as empty, long text is not truncated, null ids are allowed, and empty input
    gives empty output. Existing ``removed`` and ``kept`` columns are replaced.
    """
    spans = merge_spans(repeated_ranges(docs, min_bytes, shard_bytes), "removed")

    def concat_gaps(data: Column) -> Column:
        def slice_gap(gap: Column) -> Column:
            return F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        return F.array_join(
            F.transform(span_gaps(F.col("removed"), F.length(data)), slice_gap), ""
        )

    return (
        join_on_row_key(docs, spans)
        .withColumn("removed", F.coalesce("removed", F.array()))
        .withColumn(
            "kept",
            let(null_to_empty("text").cast("binary"), concat_gaps).cast("binary"),
        )
    )


def repeated_ranges(docs: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Return spans (row key, ``start``, ``end``) that cover all repeats and may overlap."""
    if not 0 < 8 * min_bytes <= shard_bytes <= SHARD_BYTES:
        raise ValueError(f"Need 0 < 8 * min_bytes <= shard_bytes <= {SHARD_BYTES}.")
    spans = (
        with_row_key(docs)
        .selectExpr(*ROW_KEY, "0L", "bigint(octet_length(text))", "binary(text)")
        .toDF(*_SPAN_COLUMNS, "data")
        .filter(F.col("end") >= min_bytes)
    )
    results = []
    for seed, slack in enumerate(chain(_ANCHOR_SLACK_BY_PASS, repeat(0))):
        make_anchors = partial(
            suffixes.Anchors, min_bytes, min_bytes - int(min_bytes * slack), seed
        )
        refined = materialize(
            _extract_snippets(
                _candidate_runs(spans, make_anchors, shard_bytes), spans, min_bytes
            )
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_refine_shards, min_bytes), f"{_SPAN_SCHEMA}, data binary"
            ),
            "refined",
        )
        results.append(refined.filter("data IS NULL").select(*_SPAN_COLUMNS))
        if (spans := refined.filter("data IS NOT NULL")).isEmpty():
            return reduce(DataFrame.union, results)


def _candidate_runs(
    spans: DataFrame, make_anchors: Callable[[], suffixes.Anchors], shard_bytes: int
) -> DataFrame:
    """Return the runs of windows with a repeated anchor, with their ``shard`` and ``n_parts``.

    A bucket's shard is derived from its lowest run id, and consecutive runs map to the same shard
    as far as their size allows. Two similar texts are therefore almost entirely co-located.
    """
    fields = "offset long, size long, anchor long, hits long, ordinal long"
    runs = materialize(
        spans.mapInArrow(
            partial(_anchor_runs, make_anchors), f"{_SPAN_SCHEMA}, {fields}"
        ),
        "anchors",
    )
    run_id = F.shiftleft(F.xxhash64(*_SPAN_COLUMNS), _ORDINAL_BITS).bitwiseXOR(
        F.col("ordinal")
    )
    fits_in_shard = f"bytes <= {shard_bytes}"
    shift_bits = f"4 * int(log(16, {shard_bytes} / bytes))"
    buckets = (
        runs.groupBy("anchor")
        .agg(F.sum("hits"), F.sum("size"), F.min(run_id))
        .toDF("anchor", "hits", "bytes", "leader")
        .filter("hits > 1")
        .selectExpr(
            "anchor",
            f"if({fits_in_shard}, xxhash64(leader >> {shift_bits}, {shift_bits}), anchor) AS shard",
            f"if({fits_in_shard}, 1, ceil(2 * bytes / {shard_bytes})) AS n_parts",
        )
    )
    run = F.struct("offset", "size", "shard", "n_parts").alias("run")
    return materialize(
        balanced_join(runs, buckets, ["anchor"]).select(*_SPAN_COLUMNS, run),
        "open-runs",
    )


def _anchor_runs(
    make_anchors: Callable[[], suffixes.Anchors], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchors = make_anchors()
    for batch in batches:
        for chunk in kernels.text_chunks(batch["data"]):
            runs = anchors.runs(*kernels.flatten_text_bytes(batch["data"][chunk]))
            row_indices = runs.pop("text")
            span_columns = {
                name: batch[name][chunk].take(row_indices) for name in _SPAN_COLUMNS
            }
            ordinal = kernels.ranges(0, np.bincount(row_indices))
            yield pa.record_batch({**span_columns, **runs, "ordinal": ordinal})


def _extract_snippets(runs: DataFrame, spans: DataFrame, width: int) -> DataFrame:
    """Slice each run out of its span, and salt the shard key of oversized buckets."""
    runs_by_span = runs.groupBy(*_SPAN_COLUMNS).agg(
        F.sort_array(F.collect_set("run")).alias("runs")
    )
    matched_spans = measured_join(
        spans, runs.select(*_SPAN_COLUMNS).distinct(), _SPAN_COLUMNS, "semi"
    )
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "n_parts")
    return (
        matched_spans.join(runs_by_span.hint("merge"), _SPAN_COLUMNS)
        .mapInArrow(
            partial(_slice_runs, width), f"{_SPAN_SCHEMA}, data binary, {_SHARD_SCHEMA}"
        )
        .withColumn("shard", F.xxhash64("shard", salt))
    )


def _slice_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Slice runs into snippets, merging contiguous runs assigned to the same shard."""
    for batch in batches:
        row_indices = batch["runs"].value_parent_indices().to_numpy()
        starts, sizes, shards, n_parts = (
            f.to_numpy() for f in batch["runs"].flatten().flatten()
        )
        cumulative_gaps = starts - kernels.lengths_to_offsets(sizes - width + 1)[:-1]
        first_runs, n_runs = kernels.runs(
            row_indices, cumulative_gaps, shards, np.cumsum(n_parts > 1)
        )
        merged_sizes = (starts + sizes)[first_runs + n_runs - 1] - starts[first_runs]
        for chunk in kernels.chunk_bounds(merged_sizes):
            indices = first_runs[chunk]
            columns = _subspan_columns(
                batch,
                row_indices[indices],
                starts[indices],
                merged_sizes[chunk],
                with_data=True,
            )
            yield pa.record_batch(
                {**columns, "shard": shards[indices], "n_parts": n_parts[indices]}
            )


def _subspan_columns(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    rel_starts: np.ndarray,
    sizes: np.ndarray,
    with_data: bool,
) -> dict[str, object]:
    """Build columns for subspans starting ``rel_starts`` bytes into the spans at ``row_indices``."""
    start = batch["start"].to_numpy()[row_indices] + rel_starts
    snippets = pa.nulls(len(row_indices), pa.binary())
    if with_data:
        data, offsets = kernels.flatten_text_bytes(batch["data"])
        snippet_bytes = data[kernels.ranges(offsets[row_indices] + rel_starts, sizes)]
        snippets = kernels.to_binary(snippet_bytes, kernels.lengths_to_offsets(sizes))
    keys = {name: batch[name].take(row_indices) for name in ROW_KEY}
    return {**keys, "start": start, "end": start + sizes, "data": snippets}


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup snippets sorted by shard into cache-sized batches without splitting a shard."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = np.append(kernels.run_starts(batch["shard"].to_numpy()), len(batch))
        sizes = kernels.segment_sums(pc.binary_length(batch["data"]).to_numpy(), bounds)
        chunks = kernels.chunk_bounds(sizes, _SORT_BATCH_BYTES)
        *complete, pending = (
            batch[bounds[chunk.start] : bounds[chunk.stop]] for chunk in chunks
        )
        yield from complete
    if pending is not None:
        yield pending


def _refine_shards(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed repeats with null ``data``, and spans for the next pass with their bytes."""
    for batch in _rebatch_by_shard(batches):
        # Identical snippets are already known to be repeats, so only the first needs sorting.
        encoded = batch["data"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        _, first_rows, n_copies = np.unique(
            codes, return_index=True, return_counts=True
        )
        duplicates = batch.select(_SPAN_COLUMNS).filter(n_copies[codes] > 1)
        results = [
            duplicates.append_column("data", pa.nulls(len(duplicates), pa.binary()))
        ]

        data, offsets = kernels.flatten_text_bytes(encoded.dictionary)
        n_windows = np.diff(offsets) - width + 1
        window_starts = kernels.ranges(offsets[:-1], n_windows)
        snippet_ids = kernels.segment_ids(n_windows)
        buckets = suffixes.bucket_pointers(data, width)[window_starts]
        repeated = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
        salted = np.flatnonzero(
            (batch["n_parts"].to_numpy() > 1)[first_rows][snippet_ids]
        )
        deferred = np.sort(salted[np.unique(buckets[salted], return_index=True)[1]])
        for selected in (repeated, deferred):
            run_starts, run_lengths = kernels.runs(
                selected - np.arange(len(selected)), snippet_ids[selected]
            )
            run_snippet_ids = snippet_ids[selected[run_starts]]
            rel_starts = window_starts[selected[run_starts]] - offsets[run_snippet_ids]
            sizes = run_lengths + width - 1
            columns = _subspan_columns(
                batch,
                first_rows[run_snippet_ids],
                rel_starts,
                sizes,
                with_data=selected is deferred,
            )
            results.append(pa.record_batch(columns, schema=results[0].schema))
        yield pa.concat_batches(results)
