"""PartEnum signatures for exact Jaccard joins (Arasu, Ganti and Kaushik, VLDB 2006).

Similar sets of similar size have a small Hamming distance. The element domain is split into enough
partitions that two such sets differ in at most ``slips`` elements in some of them. Each partition
is split into ``parts`` subpartitions, and a set gets one signature for every subset of
``parts - slips`` subpartitions: a hash of its elements in that subset. At least one subset contains
no differences, so similar sets always share a signature.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from raresift.llm import kernels
from raresift.llm.shingles import Sets


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets, each computed in one size band.

    Up to ``spare`` signatures can be pruned from a set, provided that all sets are pruned in the
    same order. The set still shares at least one signature with every similar set.
    """

    keys: np.ndarray
    counts: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for a Jaccard similarity of at least ``percent``.

    It uses ``surplus`` times as many partitions as the guarantee requires. This redundancy allows
    pruning empty signatures and those that many unrelated sets share because of boilerplate.
    """

    percent: int = 75
    parts: int = 3
    slips: int = 1
    surplus: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 <= self.slips < self.parts
            and self.surplus >= 1
        ):
            raise ValueError(
                "Need 0 < percent <= 100, 0 <= slips < parts and surplus >= 1."
            )

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the band upper bounds for each set size and for its largest possible match.

        The two bands are equal or adjacent, so two similar sets always share the larger set's band.
        """
        ratio = max(2, math.ceil(100 / self.percent))
        upper_bounds = ratio ** np.arange(int(math.log(2**50, ratio)))
        max_sizes = sizes * 100 // self.percent
        return (
            upper_bounds[np.searchsorted(upper_bounds, sizes)],
            upper_bounds[np.searchsorted(upper_bounds, max_sizes)],
        )

    def max_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between a set of each size and a similar set."""
        return sizes * (100 - self.percent) // self.percent

    def signatures(self, sets: Sets, bands: np.ndarray) -> Signatures:
        """Compute the signatures of each set in its given size band."""
        n_partitions = -(
            -self.surplus * (self.max_differences(bands) + 1) // (self.slips + 1)
        )
        offsets = kernels.lengths_to_offsets(n_partitions)
        set_ids = kernels.segment_ids(sets.sizes)
        high_bits = (sets.elements >> 32).view(np.int64)
        part_ids = (high_bits * (n_partitions * self.parts)[set_ids] >> 32) + offsets[
            set_ids
        ] * self.parts
        part_hashes = np.zeros(offsets[-1] * self.parts, np.uint64)
        np.add.at(part_hashes, part_ids, kernels.mix64(sets.elements))

        subsets = list(combinations(range(self.parts), self.parts - self.slips))
        columns = [
            sum(part_hashes[part :: self.parts] for part in subset)
            for subset in subsets
        ]
        subset_hashes = np.stack(columns, axis=1).ravel()
        n_total = n_partitions * len(subsets)
        is_nonempty = subset_hashes != 0
        n_nonempty = kernels.segment_sums(is_nonempty, offsets * len(subsets))

        # Empty signatures are needed only if the differences can affect every non-empty signature
        # of both sets.
        max_affected = math.comb(self.parts - 1, self.slips) * self.max_differences(
            sets.sizes
        )
        needs_empty = n_nonempty <= max_affected
        is_used = is_nonempty | np.repeat(needs_empty, n_total)
        subset_ids = kernels.ranges(bands << 32, n_total)[is_used]
        return Signatures(
            keys=subset_hashes[is_used] + kernels.mix64(subset_ids),
            counts=np.where(needs_empty, n_total, n_nonempty),
            spare=np.maximum(n_nonempty - max_affected - 1, 0),
        )
