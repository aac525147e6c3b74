"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, and prune sets that share too few shingles with the rest of
   the corpus to have a match.
2. Compute PartEnum signatures for the remaining sets and drop the most frequent redundant ones.
   Sets that still share a signature form a bucket, and only sets in the same bucket are compared.
3. Compare each set with the centre of its buckets. This resolves most near-duplicate clusters,
   of any size, in linear time.
4. Split the unresolved buckets into blocks of bounded size, and compare the candidates of one
   block pair per task. Tasks emit only matching pairs (edges), never candidate pairs.

Shingles are 64-bit hashes. Nothing is sampled or capped, so no match is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raresift.llm import kernels
from raresift.llm.columns import ROW_KEY, reserve_columns, null_to_empty, with_row_key
from raresift.llm.partenum import PartEnum, Signatures
from raresift.llm.postings import count_shared_keys
from raresift.llm.shingles import Sets, shingle_sets
from raresift.operators.graph import connected_components
from raresift.operators.joins import balanced_join, measured_join
from raresift.operators.ordered import with_running_sum
from raresift.workspace import checkpoint, materialize

SHINGLE_WORDS = 5
SHINGLES_PER_BLOCK = 2**18

_SET_KEY = ["set_high", "set_low"]
_NODE_BITS = 53
_OWNER_SHIFT = 16


def jaccard_components(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    width: int = SHINGLE_WORDS,
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the lowest id in the row's connected component. Two documents are connected
    if their similarity is at least the scheme's threshold. Texts are never truncated; a null or
    blank text has no shingles and matches nothing. Each row is a document, so duplicate rows match
    each other. Null ids sort last. Empty input gives empty output, and other columns are ignored.
    """
    components = _with_component_representative(docs, scheme, width, block_size)
    return components.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: PartEnum = PartEnum(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the lowest id in each component found by :func:`jaccard_components`.

    All columns are preserved. Rows without words belong to no component and are always kept.
    """
    duplicates = checkpoint(
        _with_component_representative(docs, scheme, width, SHINGLES_PER_BLOCK)
        .filter("n_shingles > 0")
        .groupBy(*ROW_KEY, (F.struct(*ROW_KEY) == F.col("first.key")).alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    docs, restore = reserve_columns(docs, *ROW_KEY)
    keyed = with_row_key(docs)
    deduplicated = measured_join(keyed, duplicates.select(*ROW_KEY), ROW_KEY, "anti")
    if not (repeated_keys := duplicates.filter("is_first").select(*ROW_KEY)).isEmpty():
        exact_duplicates = measured_join(keyed, repeated_keys, ROW_KEY, "semi")
        deduplicated = deduplicated.union(
            exact_duplicates.dropDuplicates(list(ROW_KEY))
        )
    return restore(deduplicated)


def jaccard_pairs(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    width: int = SHINGLE_WORDS,
    block_size: int = SHINGLES_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a document-to-set mapping.

    The first table has ``a``, ``b`` and their ``similarity``, with each set identified by its
    lowest document id. The second maps each ``doc_id`` to that id, its ``representative``. The
    number of pairs can be quadratic in cluster size; :func:`jaccard_components` needs only some.
    """
    profiles = _shingle_set_profiles(docs, width)
    sets = _candidate_sets(docs, profiles, scheme, width)
    buckets = _signature_buckets(sets, scheme)
    assignments = _assign_centres(buckets).withColumn("is_linked", F.lit(False))
    edges = _compare_blocks(
        sets, buckets, assignments, scheme, block_size, spanning=False
    )
    for endpoint in "ab":
        ids = sets.select(
            F.col("node").alias(endpoint), F.col("doc_id").alias(f"id_{endpoint}")
        )
        edges = balanced_join(edges, ids, [endpoint])
    min_ids = (
        profiles.filter("n_shingles > 0")
        .groupBy(*_SET_KEY)
        .agg(F.min("doc_id").alias("lowest"))
    )
    return (
        edges.selectExpr(
            "least(id_a, id_b) AS a", "greatest(id_a, id_b) AS b", "similarity"
        ),
        balanced_join(profiles, min_ids, _SET_KEY, "left").selectExpr(
            "doc_id", "coalesce(lowest, doc_id) AS representative"
        ),
    )


def _with_component_representative(
    docs: DataFrame, scheme: PartEnum, width: int, block_size: int
) -> DataFrame:
    profiles = _shingle_set_profiles(docs, width)
    sets = _candidate_sets(docs, profiles, scheme, width)
    buckets = _signature_buckets(sets, scheme)
    assignments = materialize(
        _compare_with_centres(sets, _assign_centres(buckets), scheme), "centres"
    )
    centre_edges = assignments.filter("is_linked AND node != centre").select(
        "node", "centre"
    )
    block_edges = _compare_blocks(
        sets, buckets, assignments, scheme, block_size, spanning=True
    )
    components = connected_components(block_edges.select("a", "b").union(centre_edges))

    set_reps = (
        profiles.filter("n_shingles > 0")
        .groupBy(*_SET_KEY)
        .agg(F.min(_row_identity()).alias("own"))
    )
    members = components.join(
        sets.select("node", *_SET_KEY, _row_identity().alias("own")), "node"
    )
    component_reps = members.groupBy("leader").agg(F.min("own").alias("linked"))
    rep_lookup = balanced_join(members, component_reps, ["leader"]).select(
        *_SET_KEY, "linked"
    )
    return balanced_join(
        profiles, set_reps.join(rep_lookup, _SET_KEY, "left"), _SET_KEY, "left"
    ).withColumn("first", F.coalesce("linked", "own", _row_identity()))


def _row_identity() -> Column:
    """Return a struct that identifies a row and sorts by id, nulls last."""
    is_null = F.col("doc_id").isNull().alias("is_null")
    return F.struct(is_null, "doc_id", F.struct(*ROW_KEY).alias("key"))


def _shingle_set_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Compute the size and digest of each row's shingle set."""

    def compute_profiles(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, width)
        return pa.StructArray.from_arrays(
            [sets.sizes, *sets.digests()], ["n_shingles", *_SET_KEY]
        )

    profile_col = kernels.map_texts(
        compute_profiles, "n_shingles long, set_high long, set_low long", "text"
    )
    profiles = with_row_key(docs).select("doc_id", *ROW_KEY, profile_col.alias("set"))
    return materialize(profiles.select("doc_id", *ROW_KEY, "set.*"), "set-profiles")


def _candidate_sets(
    docs: DataFrame, profiles: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Return a ``node`` id and ``shingles`` for each distinct set with enough shared shingles.

    The high bits of a node id hold the fraction of its shingles that are unique to it. A bucket's
    lowest node is therefore its most typical, usually the original the others were copied from.
    """
    n_postings = profiles.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    texts = docs.select(null_to_empty("text").alias("text"))
    shared_counts = count_shared_keys(
        texts, partial(_shingle_postings, width), n_postings, np.uint32, merged=True
    ).selectExpr("owner", "n_keys AS n_shared")
    uniqueness = F.expr("255 * greatest(n_shingles - n_shared, 0) div n_shingles")
    candidates = materialize(
        profiles.groupBy(*_SET_KEY, "n_shingles")
        .agg(F.min(_row_identity()).alias("first"))
        .withColumn("owner", F.shiftrightunsigned("set_high", _OWNER_SHIFT))
        .join(shared_counts, "owner")
        .filter(f"n_shingles > 0 AND 100 * n_shared >= {scheme.percent} * n_shingles")
        .withColumn(
            "node",
            F.shiftleft(uniqueness, _NODE_BITS) + F.monotonically_increasing_id(),
        )
        .select("node", *_SET_KEY, "n_shingles", "n_shared", "first.key.*"),
        "candidates",
    )
    schema = "shingles array<long>, spare array<long>"
    set_col = kernels.map_texts(
        partial(_build_shingle_structs, scheme, width), schema, "text"
    )
    return materialize(
        measured_join(with_row_key(docs.select("doc_id", "text")), candidates, ROW_KEY)
        .dropDuplicates(["node"])
        .withColumn("set", set_col)
        .select(*candidates.columns, "doc_id", "set.*"),
        "candidate-sets",
    )


def _shingle_postings(
    width: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (shingle, owner) postings. Identical sets share an owner, so duplicates count once."""
    for chunk in kernels.text_chunks(batch["text"]):
        sets = shingle_sets(batch["text"][chunk], width)
        owners = (sets.digests()[0].view(np.uint64) >> _OWNER_SHIFT).view(np.int64)
        yield sets.elements, np.repeat(owners, sets.sizes)


def _signatures_by_band(
    sets: Sets, scheme: PartEnum
) -> Iterator[tuple[int, np.ndarray, Signatures]]:
    """Yield signatures for each set's size band (side 0), and the next if it may match (side 1)."""
    own_bands, upper_bands = scheme.bands(sets.sizes)
    yield 0, np.arange(len(own_bands)), scheme.signatures(sets, own_bands)
    boundary_rows = np.flatnonzero(upper_bands != own_bands)
    yield 1, boundary_rows, scheme.signatures(
        sets.take(boundary_rows), upper_bands[boundary_rows]
    )


def _build_shingle_structs(
    scheme: PartEnum, width: int, texts: pa.Array
) -> pa.StructArray:
    sets = shingle_sets(texts, width)
    spare_counts = np.zeros((len(texts), 2), np.int64)
    for side, rows, signatures in _signatures_by_band(sets, scheme):
        spare_counts[rows, side] = signatures.spare
    columns = (
        pa.ListArray.from_arrays(
            sets.offsets.astype(np.int32), sets.elements.view(np.int64)
        ),
        pa.ListArray.from_arrays(
            np.arange(0, spare_counts.size + 1, 2, np.int32), spare_counts.ravel()
        ),
    )
    return pa.StructArray.from_arrays(columns, ["shingles", "spare"])


def _as_sets(lists: pa.ListArray) -> Sets:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return Sets(lists.flatten().to_numpy().view(np.uint64), offsets - offsets[0])


def _signature_postings(
    scheme: PartEnum, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in kernels.chunk_bounds(8 * batch["shingles"].value_lengths().to_numpy()):
        nodes = batch["node"][chunk].to_numpy()
        for side, rows, signatures in _signatures_by_band(
            _as_sets(batch["shingles"][chunk]), scheme
        ):
            yield signatures.keys, np.repeat(2 * nodes[rows] + side, signatures.counts)


def _signature_buckets(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the non-redundant (``node``, ``bucket``) pairs, with each bucket's ``centre``.

    A node is also pruned from a bucket if its total shared shingles are too few to match even the
    smallest member. This avoids comparing heavily edited copies with their entire cluster.
    """
    n_postings = 2 * sets.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    postings_fn = partial(_signature_postings, scheme)
    owners = sets.select("*", F.posexplode("spare")).selectExpr(
        "2 * node + pos AS owner", "col AS spare", "n_shingles", "n_shared"
    )
    shared_counts = count_shared_keys(
        sets.select("node", "shingles"), postings_fn, n_postings
    )
    members = materialize(
        measured_join(shared_counts, owners, ["owner"]), "shared-signatures"
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("n_members"),
        F.min("n_shingles").alias("smallest"),
        F.shiftright(F.min("owner"), 1).alias("centre"),
    )
    frequency_window = Window.partitionBy("owner").orderBy(
        F.desc("n_members"), "bucket"
    )
    may_link = _is_similar(
        F.col("n_shared"), F.col("n_shingles") + F.col("smallest"), scheme
    )
    return materialize(
        balanced_join(members, bucket_stats, ["bucket"])
        .withColumn("may_link", may_link)
        .withColumn(
            "is_needed", F.sum("n_keys").over(frequency_window) > F.col("spare")
        )
        .filter("is_needed AND may_link")
        .select(F.shiftright("owner", 1).alias("node"), "bucket", "centre", "n_keys"),
        "buckets",
    )


def _is_similar(overlap: Column, total_size: Column, scheme: PartEnum) -> Column:
    return (100 + scheme.percent) * overlap >= scheme.percent * total_size


def _assign_centres(buckets: DataFrame) -> DataFrame:
    """Assign each node to the ``centre`` that the most of its signatures point to."""
    votes = buckets.groupBy("node", "centre").agg(F.sum("n_keys").alias("votes"))
    return votes.groupBy("node").agg(
        F.expr("min_by(centre, (-votes, centre)) AS centre")
    )


def _compare_with_centres(
    sets: DataFrame, centres: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Add ``is_linked``: whether the node is its own centre or is similar to its centre."""
    shingles = sets.select("node", "shingles").hint("merge")
    pairs = centres.filter("node != centre").join(shingles, "node")
    overlap = F.size(F.array_intersect("shingles", "other")).cast("long")
    is_linked = _is_similar(
        overlap, F.size("shingles").cast("long") + F.size("other"), scheme
    )
    return (
        balanced_join(pairs, shingles.toDF("centre", "other"), ["centre"])
        .select("node", "centre", is_linked.alias("is_linked"))
        .union(centres.filter("node = centre").withColumn("is_linked", F.lit(True)))
    )


def _compare_blocks(
    sets: DataFrame,
    buckets: DataFrame,
    assignments: DataFrame,
    scheme: PartEnum,
    block_size: int,
    spanning: bool,
) -> DataFrame:
    """Find the edges within buckets, skipping pairs already linked to the same centre.

    Nodes linked to one centre form a cluster (``clan``), and single-cluster buckets need no more
    comparisons. Nodes in the other buckets are sorted by centre, and centres by the lowest centre
    they share a bucket with (``hub``). The sorted nodes are split into full blocks, so a bucket
    spans few blocks even if boilerplate puts many clusters in it.
    """
    clusters = assignments.selectExpr(
        "node", "centre", "if(is_linked, centre, node) AS clan"
    )
    members = measured_join(buckets.select("node", "bucket"), clusters, ["node"])
    bucket_stats = members.groupBy("bucket").agg(
        _single_cluster_id(), F.min("centre").alias("hub")
    )
    members = materialize(
        balanced_join(
            members, bucket_stats.filter("clan IS NULL").drop("clan"), ["bucket"]
        ),
        "open-buckets",
    )
    hubs = members.groupBy("centre").agg(F.min("hub").alias("hub"))
    nodes = balanced_join(
        members.select("node", "centre", "clan").distinct(), hubs, ["centre"]
    )
    node_sizes = checkpoint(nodes.join(sets.select("node", "n_shingles"), "node"))
    running_sizes = with_running_sum(
        node_sizes, "n_shingles", "reach", [], ["hub", "centre", "clan", "node"]
    )
    blocks = checkpoint(
        running_sizes.selectExpr("node", "clan", f"reach div {block_size} AS block")
    )

    block_members = members.join(blocks.drop("clan"), "node")
    bucket_blocks = checkpoint(
        block_members.groupBy("bucket", "block").agg(_single_cluster_id())
    )
    block_pairs = (
        balanced_join(
            bucket_blocks,
            bucket_blocks.toDF("bucket", "other", "other_clan"),
            ["bucket"],
        )
        .filter("block <= other AND coalesce(clan != other_clan, true)")
        .select("block", "other")
        .distinct()
        .selectExpr(
            "xxhash64(block, other) AS tile",
            "array_distinct(array(block, other)) AS both",
        )
        .select("tile", F.explode("both").alias("block"))
    )
    node_buckets = members.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets")
    )
    block_contents = measured_join(
        sets.select("node", "shingles"), blocks, ["node"]
    ).join(node_buckets, "node")

    def compare_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_block_pair(block_pair, scheme.percent, spanning)

    return (
        balanced_join(block_contents.hint("merge"), block_pairs, ["block"])
        .groupBy("tile")
        .applyInArrow(compare_pair, "a long, b long, similarity double")
    )


def _single_cluster_id() -> Column:
    return F.expr("if(min(clan) = max(clan), min(clan), NULL) AS clan")


class _OverlapCounter:
    """Computes the intersection size of one set with each of several others."""

    def __init__(self, lists: pa.ChunkedArray) -> None:
        sets = _as_sets(lists.combine_chunks())
        distinct, codes = np.unique(sets.elements, return_inverse=True)
        self.sets = Sets(codes, sets.offsets)
        self._is_held = np.zeros(len(distinct), bool)

    def count(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_elements = self.sets.elements[
            self.sets.offsets[query] : self.sets.offsets[query + 1]
        ]
        self._is_held[query_elements] = True
        candidate_sets = self.sets.take(candidates)
        counts = kernels.segment_sums(
            self._is_held[candidate_sets.elements], candidate_sets.offsets
        )
        self._is_held[query_elements] = False
        return counts


def _compare_block_pair(block_pair: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Find edges across two blocks or within one. If ``spanning``, keep only a spanning forest."""
    nodes, blocks, clusters = (
        block_pair[name].to_numpy().copy() for name in ("node", "block", "clan")
    )
    shingles = _OverlapCounter(block_pair["shingles"])
    buckets = _OverlapCounter(block_pair["buckets"])
    sizes = shingles.sets.sizes
    sides = sorted(
        (np.flatnonzero(blocks == block) for block in np.unique(blocks)), key=len
    )
    edges = []
    for query in sides[0]:
        candidates = sides[1] if len(sides) == 2 else sides[0][query + 1 :]
        smaller, larger = (
            op(sizes[candidates], sizes[query]) for op in (np.minimum, np.maximum)
        )
        candidates = candidates[
            (clusters[candidates] != clusters[query])
            & (100 * smaller >= percent * larger)
        ]
        candidates = candidates[buckets.count(query, candidates) > 0]
        overlaps = shingles.count(query, candidates)
        union_sizes = sizes[query] + sizes[candidates] - overlaps
        matches = np.flatnonzero(100 * overlaps >= percent * union_sizes)
        if spanning and len(matches):
            merged_ids, first_indices = np.unique(
                clusters[candidates[matches]], return_index=True
            )
            matches, clusters[np.isin(clusters, merged_ids)] = (
                matches[first_indices],
                clusters[query],
            )
        endpoints = np.full(len(matches), nodes[query]), nodes[candidates[matches]]
        edges.append((*endpoints, overlaps[matches] / union_sizes[matches]))
    return pa.table(list(map(np.concatenate, zip(*edges))), ["a", "b", "similarity"])
