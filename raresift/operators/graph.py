"""Distributed connected components for graphs too large for one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresift.operators.joins import balanced_join
from raresift.workspace import checkpoint

EDGES_PER_TASK = 250_000


def deduplicate_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct undirected edges with ``a < b``, dropping self-loops."""
    endpoints = F.least(src_col, dst_col).alias("a"), F.greatest(
        src_col, dst_col
    ).alias("b")
    return df.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its component's representative, ``leader``.

    In each iteration, every node merges into the lowest-hashed node that any task finds it
    connected to. This randomized contraction takes a logarithmic number of iterations
    (Bögeholz, Brand and Todor, ICDE 2020). Edges are partitioned round-robin rather than by
    node, so high-degree nodes do not cause skew.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    edges = checkpoint(edges.select("a", "b"))
    components, seed = edges.toDF("node", "leader").limit(0), 0
    while n_edges := edges.count():
        n_tasks = math.ceil(n_edges / edges_per_task)
        leaders = checkpoint(
            edges.repartition(n_tasks)
            .withColumns(
                {
                    f"ticket_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
                    for endpoint in "ab"
                }
            )
            .mapInArrow(
                _find_local_components,
                f"node {node_type}, leader {node_type}, ticket long",
            )
            .groupBy("node")
            .agg(F.min_by("leader", "ticket").alias("leader"))
        )
        components = (
            checkpoint(relabel_nodes(components, "leader", leaders))
            if seed
            else leaders
        )
        if n_tasks == 1:
            break
        contracted = relabel_nodes(relabel_nodes(edges, "a", leaders), "b", leaders)
        edges, seed = checkpoint(deduplicate_edges(contracted, "a", "b")), seed + 1
    return components


def relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged."""
    joined = balanced_join(df, leaders.toDF(node_col, "_leader"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        *df.columns
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find one partition's components, using the node with the lowest hash as each leader."""
    if not (batches := list(batches)):
        return
    a, b, *hash_chunks = (
        column.chunks for column in pa.Table.from_batches(batches).columns
    )
    encoded = pa.concat_arrays(a + b).dictionary_encode()
    node_ids = encoded.indices.to_numpy()
    hashes = np.empty(len(encoded.dictionary), np.int64)
    hashes[node_ids] = np.concatenate(hash_chunks[0] + hash_chunks[1])
    hash_order = np.argsort(hashes)
    roots = _find_component_roots(
        *np.argsort(hash_order)[node_ids].reshape(2, -1), len(hashes)
    )
    nodes = encoded.dictionary.take(hash_order)
    yield pa.record_batch(
        {
            "node": nodes,
            "leader": nodes.take(roots),
            "ticket": hashes[hash_order][roots],
        }
    )


def _find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Find each node's root using vectorized union-find.

    Link each root to its lowest neighbour and compress paths until no edge connects two trees.
    """
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        crosses_trees = roots[a] != roots[b]
        a = roots[a[crosses_trees]]
        b = roots[b[crosses_trees]]
    return roots
