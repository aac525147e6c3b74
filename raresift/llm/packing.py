"""Pack pieces into training sequences by best-fit vector bin packing (Panigrahy et al., 2011).

A piece consumes three resources of a sequence: tokens, one document slot, and an attention cost
equal to its squared length. In decreasing order of length, each piece is assigned to the best
sequence with enough capacity in all three, or to a new sequence if none fits.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresift.llm.columns import reserve_columns
from raresift.workspace import materialize

PIECES_PER_SHARD = 8192

_SEQUENCE_BITS = 24


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic that selects a sequence for each piece.

    ``attention`` limits the sum of the squared piece lengths, as a fraction of ``tokens`` squared.
    With capacities normalised to 1 and weighted by ``weights``, the ``norm`` rule minimises the
    norm of the remaining capacity, and ``dot`` maximises its dot product with the piece's demand.
    """

    tokens: int = 4096
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("Every capacity must be positive.")
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"Unknown rule {self.rule!r}.")

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack pieces in the given order and return each one's sequence index and offset."""
        capacity = np.array(
            [self.tokens, self.documents, self.attention * self.tokens**2]
        )
        demands = np.stack((lengths, np.ones_like(lengths), lengths**2), axis=1)
        if (demands > capacity).any():
            raise ValueError(
                f"A piece of {lengths.max()} tokens fits no sequence; cut it shorter."
            )
        scale = np.array(self.weights) / capacity**2
        remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
        sequences, offsets = np.empty((2, len(lengths)), np.int64)
        n_open = 0
        for piece, demand in enumerate(demands):
            feasible = np.flatnonzero(
                (remaining[:, :n_open] >= demand[:, None]).all(axis=0)
            )
            if not len(feasible):
                best, n_open = n_open, n_open + 1
            elif self.rule == "norm":
                best = feasible[
                    np.argmin(scale @ (remaining[:, feasible] - demand[:, None]) ** 2)
                ]
            else:
                best = feasible[np.argmax(scale * demand @ remaining[:, feasible])]
            sequences[piece], offsets[piece] = best, self.tokens - remaining[0, best]
            remaining[:, best] -= demand
        return sequences, offsets


def pack(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    pieces_per_shard: int = PIECES_PER_SHARD,
    n_pieces: int | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to rows with a ``length``, keeping all columns.

    Pieces are hash-partitioned into shards that are packed independently. Each shard follows the
    corpus's length distribution, so sharding wastes about half a sequence per shard. The pieces are
    materialized first, to count them and keep the shard assignment stable. If they are read directly
    from files, and so have a deterministic order, pass an estimate of ``n_pieces`` to skip that.

    A null length counts as 0, and a piece that exceeds a capacity by itself raises an error. Ties
    go to the earlier row and the earlier sequence. Duplicate rows are each packed, empty input
    gives empty output, and existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    pieces, restore = reserve_columns(
        pieces.drop("sequence_id", "offset"), "_serial", "_shard"
    )
    numbered = pieces.withColumn("_serial", F.monotonically_increasing_id())
    if n_pieces is None:
        numbered = materialize(numbered, "pieces")
        n_pieces = numbered.count()
    n_shards = max(1, math.ceil(n_pieces / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("_serial", "ascending")])
        sequences, offsets = config.place(
            shard["length"].fill_null(0).to_numpy().astype(np.int64)
        )
        base_id = shard["_shard"][0].as_py() << _SEQUENCE_BITS
        packed = shard.drop_columns(["_serial", "_shard"])
        packed = packed.append_column("sequence_id", pa.array(base_id + sequences))
        return packed.append_column("offset", pa.array(offsets))

    schema = (
        numbered.drop("_serial").schema.add("sequence_id", "long").add("offset", "long")
    )
    return restore(
        numbered.withColumn("_shard", F.pmod(F.hash("_serial"), F.lit(n_shards)))
        .repartitionById(n_shards, "_shard")
        .groupBy("_shard")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
