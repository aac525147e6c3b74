"""Assign families and select unrelated samples using the graph of long shared segments.

Both algorithms are iterative. Each task resolves what it can within its partition, so a long path
does not take one iteration per edge. Joins then remove the resolved part from the graph.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresift.functions.text import nan_to_null
from raresift.operators.graph import (
    connected_components,
    relabel_nodes,
    deduplicate_edges,
)
from raresift.operators.joins import balanced_join
from raresift.workspace import checkpoint

MIN_RELATIVE_CM = 10.0


def find_relative_pairs(
    segments: DataFrame, min_cm: float = MIN_RELATIVE_CM
) -> DataFrame:
    """Return the distinct sample pairs (``a < b``) that share a segment of at least ``min_cm``."""
    return deduplicate_edges(
        segments.filter(nan_to_null(F.col("cm")) >= min_cm), "id1", "id2"
    )


def _with_relative_counts(samples: DataFrame, pairs: DataFrame) -> DataFrame:
    counts = (
        pairs.select(F.explode(F.array("a", "b")).alias("sample_id"))
        .groupBy("sample_id")
        .agg(F.count("*").alias("n_relatives"))
    )
    return samples.join(counts, "sample_id", "left").fillna(0, ["n_relatives"])


def assign_families(segments: DataFrame, min_cm: float = MIN_RELATIVE_CM) -> DataFrame:
    """Group samples into families (connected components), identified by their lowest sample ID."""
    edges = checkpoint(find_relative_pairs(segments, min_cm))
    samples = segments.select(
        F.explode(F.array("id1", "id2")).alias("sample_id")
    ).distinct()
    members = _with_relative_counts(samples, edges).withColumn(
        "label", F.col("sample_id")
    )
    members = checkpoint(relabel_nodes(members, "label", connected_components(edges)))
    families = members.groupBy("label").agg(
        F.min("sample_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return balanced_join(members, families, ["label"]).select(
        "sample_id", "family_id", "family_size", "n_relatives"
    )


def select_unrelated_samples(
    segments: DataFrame, roster: DataFrame, min_cm: float = MIN_RELATIVE_CM
) -> DataFrame:
    """Select unrelated samples as a greedy maximal independent set.

    Samples with the fewest relatives have priority, and each is kept unless a relative is already
    kept. ``dropped_for`` identifies a dropped sample's highest-priority kept relative.
    """
    sample_ids = roster.select("sample_id")
    pairs = checkpoint(
        find_relative_pairs(segments, min_cm)
        .join(sample_ids.toDF("a"), "a", "left_semi")
        .join(sample_ids.toDF("b"), "b", "left_semi")
    )
    samples = checkpoint(
        _with_relative_counts(roster.select("sample_id", "cohort"), pairs)
    )
    priorities = samples.select("sample_id", F.struct("n_relatives", "sample_id"))
    directed_edges = checkpoint(
        pairs.join(priorities.toDF("a", "turn_a"), "a")
        .join(priorities.toDF("b", "turn_b"), "b")
        .selectExpr(
            "least(turn_a, turn_b) AS earlier", "greatest(turn_a, turn_b) AS later"
        )
    )

    # An edge is active until either endpoint is dropped. Samples that are never dropped are kept.
    active_edges = directed_edges
    dropped_by_pass = [directed_edges.select("earlier").limit(0)]
    while not active_edges.isEmpty():
        dropped = checkpoint(_run_pruning_pass(active_edges))
        remaining = balanced_join(active_edges, dropped, ["later"], "anti")
        active_edges = checkpoint(
            balanced_join(remaining, dropped.toDF("earlier"), ["earlier"], "anti")
        )
        dropped_by_pass.append(dropped)

    drop_reasons = (
        directed_edges.join(reduce(DataFrame.union, dropped_by_pass), "earlier", "anti")
        .groupBy(F.col("later.sample_id").alias("sample_id"))
        .agg(F.min("earlier")["sample_id"].alias("dropped_for"))
    )
    return samples.join(drop_reasons, "sample_id", "left").select(
        *samples.columns, F.col("dropped_for").isNull().alias("is_kept"), "dropped_for"
    )


def _run_pruning_pass(active_edges: DataFrame) -> DataFrame:
    """Run one pruning pass and return the dropped samples.

    Edges are range-partitioned by sample priority. The first partition is always fully resolved.
    """
    nodes_with_predecessors = active_edges.selectExpr(
        "later AS earlier", "true AS is_opposed"
    ).distinct()
    return (
        balanced_join(active_edges, nodes_with_predecessors, ["earlier"], "left")
        .repartitionByRange("later")
        .sortWithinPartitions("later")
        .select(
            "later.n_relatives", "later.sample_id", "earlier.sample_id", "is_opposed"
        )
        .toDF("n_relatives", "person", "rival", "is_opposed")
        .mapInArrow(_prune_relatives_in_partition, "n_relatives long, sample_id string")
        .select(F.struct("n_relatives", "sample_id").alias("later"))
    )


def _prune_relatives_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the samples that can be dropped based on one partition's edges.

    Each edge points from a higher-priority sample (``rival``) to a lower-priority one (``person``).
    Repeatedly drop samples with a kept predecessor and keep those whose predecessors are all dropped.
    """
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    encoded = pa.concat_arrays([edges["person"], edges["rival"]]).dictionary_encode()
    dst, src = encoded.indices.to_numpy().reshape(2, -1)
    src_order = np.argsort(src)
    offsets = np.searchsorted(src[src_order], np.arange(len(encoded.dictionary) + 1))
    successors = pa.LargeListArray.from_arrays(offsets, dst[src_order])

    in_degree = np.bincount(dst, minlength=len(encoded.dictionary))
    is_dropped = np.zeros(len(in_degree), bool)
    newly_kept = np.unique(
        src[edges["is_opposed"].is_null().to_numpy(zero_copy_only=False)]
    )
    while len(newly_kept):
        newly_dropped = np.unique(successors.take(newly_kept).values)
        newly_dropped = newly_dropped[~is_dropped[newly_dropped]]
        is_dropped[newly_dropped] = True
        candidates, n_removed_edges = np.unique(
            successors.take(newly_dropped).values, return_counts=True
        )
        in_degree[candidates] -= n_removed_edges
        newly_kept = candidates[in_degree[candidates] == 0]

    dst_nodes, first_rows = np.unique(dst, return_index=True)
    dropped = edges.take(first_rows[is_dropped[dst_nodes]])
    yield pa.record_batch(
        {"n_relatives": dropped["n_relatives"], "sample_id": dropped["person"]}
    )
