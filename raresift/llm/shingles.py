"""Compute word shingle sets for a batch of texts, as sorted 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from raresift.llm import kernels


@dataclass(frozen=True)
class Sets:
    """Sets of hashes, stored as a flat array with offsets."""

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        elements = self.elements[kernels.ranges(self.offsets[indices], sizes)]
        return Sets(elements, kernels.lengths_to_offsets(sizes))

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit hash of each set as two 64-bit halves."""
        halves = self.elements, kernels.mix64(self.elements)
        return tuple(
            kernels.segment_sums(half, self.offsets).view(np.int64) for half in halves
        )


def shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Return the distinct ``width``-word shingle hashes of each text, after ASCII lower-casing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = kernels.find_words(pc.ascii_lower(texts))
    counts = words.counts
    # Zero-pad each text so that a short one still fills a shingle.
    text_starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    padded[kernels.ranges(text_starts, counts)] = words.hashes()
    n_windows = np.maximum(counts - width + 1, counts > 0)
    hashes = kernels.hash_windows(padded, width)[kernels.ranges(text_starts, n_windows)]
    offsets = kernels.lengths_to_offsets(n_windows)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    unique_indices = kernels.run_starts(hashes, kernels.segment_ids(n_windows))
    return Sets(hashes[unique_indices], np.searchsorted(unique_indices, offsets))
