"""Find the few hashed keys shared by multiple owners among billions of single-owner keys.

Postings, or (key, owner) pairs, are packed into binary values for the shuffle, so each costs a few
bytes instead of a Spark row. They are partitioned by key into groups of bounded size and sorted
with NumPy. Postings with shared keys are then repartitioned by owner.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from raresift.llm import kernels

POSTINGS_PER_GROUP = 2**20

PostingsFn = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]

_GROUPS_PER_TASK = 2
_HOT_KEY_THRESHOLD = 8
_HOT_KEY_MARKER = -1


def count_shared_keys(
    df: DataFrame,
    postings: PostingsFn,
    n_postings: int,
    key_type: type = np.uint64,
    merged: bool = False,
) -> DataFrame:
    """Count the shared keys per ``owner`` and ``bucket``, as ``n_keys``.

    ``postings`` yields arrays of 64-bit keys and their non-negative owners for each batch of
    ``df``, about ``n_postings`` in total. Keys with a single owner are dropped. Keys with the same
    owners usually share a bucket, so two near-duplicates produce only a row or two each. If
    ``merged`` is set, all keys share one bucket. A narrower ``key_type`` is cheaper and causes
    occasional hash collisions, but never misses a match.

    To avoid skew, keys that are hot within a batch are salted, and their original group receives
    only a marker. Group size therefore does not grow with the number of owners of a key, even if
    a third of all owners share it.
    """
    n_groups = max(math.ceil(n_postings / POSTINGS_PER_GROUP), 1)
    n_tasks = math.ceil(n_groups / _GROUPS_PER_TASK)

    def match_group(group: pa.Table) -> pa.Table:
        return _match_keys(group, key_type, merged, n_groups)

    return (
        df.mapInArrow(
            partial(_partition_postings, postings, key_type, n_groups),
            "group int, keys binary, owners binary",
        )
        .repartitionById(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(
            match_group, "group int, owners binary, buckets binary, counts binary"
        )
        .repartitionById(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(_sum_by_owner, "owner long, bucket long, n_keys long")
    )


def _pack_groups(group_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per group, with each column packed into a single binary value."""
    entries = np.sort(group_ids.astype(np.int64) << 32 | np.arange(len(group_ids)))
    order = entries & (2**32 - 1)
    group_ids = entries >> 32
    run_starts = kernels.run_starts(group_ids)
    offsets = np.append(run_starts, len(order))
    values = {
        name: kernels.to_binary(column[order], offsets)
        for name, column in columns.items()
    }
    return pa.record_batch({"group": group_ids[run_starts].astype(np.int32), **values})


def _hash_to_group(hashes: np.ndarray, n_groups: int) -> np.ndarray:
    return (hashes >> 32) * n_groups >> 32


def _partition_postings(
    postings: PostingsFn,
    key_type: type,
    n_groups: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for keys, owners in _coalesce_chunks(
        chunk for batch in batches for chunk in postings(batch)
    ):
        sorted_keys = np.sort(keys)
        hot_keys = np.unique(
            sorted_keys[_HOT_KEY_THRESHOLD:][
                sorted_keys[_HOT_KEY_THRESHOLD:] == sorted_keys[:-_HOT_KEY_THRESHOLD]
            ]
        )
        salt = kernels.mix64(owners).sum(keepdims=True)
        partition_keys = np.where(
            kernels.lookup_indices(hot_keys, keys) >= 0, keys + salt, keys
        )
        markers = np.full(2 * len(hot_keys), _HOT_KEY_MARKER)
        yield _pack_groups(
            _hash_to_group(
                np.concatenate((partition_keys, hot_keys, hot_keys + salt)), n_groups
            ),
            keys=np.concatenate((keys, hot_keys, hot_keys)).astype(key_type),
            owners=np.concatenate((owners, markers)),
        )


def _coalesce_chunks(
    chunks: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(chunk[0])) >= POSTINGS_PER_GROUP:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _match_keys(
    group: pa.Table, key_type: type, merged: bool, n_groups: int
) -> pa.Table:
    """Bucket each shared key by a hash of its owners, or by the key itself if it was salted."""
    keys, _ = kernels.from_binary(group["keys"], key_type)
    order = np.argsort(keys)
    keys = keys[order]
    owners = kernels.from_binary(group["owners"], np.int64)[0][order]
    _, run_lengths = kernels.runs(keys)
    is_repeated = np.repeat(run_lengths > 1, run_lengths)
    keys = keys[is_repeated]
    owners = owners[is_repeated]

    run_starts, run_lengths = kernels.runs(keys)
    min_owners = np.minimum.reduceat(owners, run_starts)
    max_owners = np.maximum.reduceat(owners, run_starts)
    owner_hashes = np.add.reduceat(kernels.mix64(owners + 1), run_starts)
    key_buckets = np.where(
        min_owners == _HOT_KEY_MARKER, keys[run_starts], owner_hashes
    )
    buckets = np.repeat(
        np.zeros_like(key_buckets) if merged else key_buckets, run_lengths
    )
    is_shared = np.repeat(min_owners != max_owners, run_lengths) & (
        owners != _HOT_KEY_MARKER
    )
    owners, buckets, counts = _sum_counts(owners[is_shared], buckets[is_shared], 1)
    group_ids = _hash_to_group(kernels.mix64(owners), n_groups)
    return pa.table(
        _pack_groups(group_ids, owners=owners, buckets=buckets, counts=counts)
    )


def _sum_by_owner(group: pa.Table) -> pa.Table:
    dtypes = {"owners": np.int64, "buckets": np.uint64, "counts": np.int64}
    owners, buckets, counts = _sum_counts(
        *(kernels.from_binary(group[name], dtypes[name])[0] for name in dtypes)
    )
    return pa.table(
        {"owner": owners, "bucket": buckets.view(np.int64), "n_keys": counts}
    )


def _sum_counts(
    owners: np.ndarray, buckets: np.ndarray, counts: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(kernels.mix64(owners) ^ buckets * kernels.GOLDEN_RATIO_64)
    owners, buckets = owners[order], buckets[order]
    run_starts = kernels.run_starts(owners, buckets)
    totals = np.add.reduceat(np.broadcast_to(counts, len(order))[order], run_starts)
    return owners[run_starts], buckets[run_starts], totals
