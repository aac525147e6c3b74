"""Single-task suffix sorting by bucket-pointer refinement (Schuermann and Stoye, 2007)."""

import numpy as np

from raresift.llm import kernels

POSITION_BITS = 21
MAX_BYTES = 2**POSITION_BITS - 1
Q = 5

_POSITION_MASK = np.uint64(MAX_BYTES)
_BLOCK_SIZE = 2**15


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the 1-based suffix array position at which each suffix's bucket starts.

    Two suffixes of at least ``depth`` bytes share a bucket if and only if their first ``depth``
    bytes match. Suffixes are initially bucketed by q-gram. A bucket with a common prefix of
    ``prefix_len`` bytes is then sorted by the bucket pointers up to ``prefix_len`` positions ahead.
    Each step reuses the pointers refined by the previous one, so ``prefix_len`` doubles. Singleton
    buckets are already sorted and are skipped.
    """
    n = len(data)
    if n > MAX_BYTES:
        raise ValueError(
            f"{n} bytes are more than the {MAX_BYTES} that can be sorted at once."
        )
    pointers = np.repeat(np.array([1, 0], np.uint32), (n, depth))
    unsorted, prefix_len = np.arange(n), min(Q, depth)
    keys = kernels.read_uint64_le(data, unsorted).byteswap() >> (64 - 8 * prefix_len)
    while True:
        unsorted = _split_buckets(keys, unsorted, pointers)
        if prefix_len == depth or not len(unsorted):
            return pointers[:n]
        offset = min(prefix_len, depth - prefix_len)
        keys = (
            pointers[unsorted].astype(np.uint64) << POSITION_BITS
            | pointers[unsorted + offset]
        )
        prefix_len += offset


def _split_buckets(
    keys: np.ndarray, suffixes: np.ndarray, pointers: np.ndarray
) -> np.ndarray:
    """Sort suffixes by key, update ``pointers`` in place, and return the suffixes still tied.

    The keys must preserve the existing bucket order.
    """
    entries = np.sort(keys << POSITION_BITS | suffixes.view(np.uint64))
    suffixes = (entries & _POSITION_MASK).view(np.int64)
    keys = entries >> POSITION_BITS
    starts, sizes = kernels.runs(keys)
    old_pointers = pointers[suffixes[starts]]
    first_subbuckets, n_subbuckets = kernels.runs(old_pointers)
    pointers[suffixes] = np.repeat(
        old_pointers + starts - np.repeat(starts[first_subbuckets], n_subbuckets), sizes
    )
    return suffixes[np.repeat(sizes > 1, sizes)]


class Anchors:
    """Assigns each ``width``-byte window an anchor: the hash of its ``gram_size``-byte minimizer.

    Equal windows have equal anchors, and adjacent windows usually share one (Roberts et al.,
    2004). Suffixes can therefore be partitioned by anchor in long runs instead of individually.
    """

    def __init__(self, width: int, gram_size: int, seed: int = 0) -> None:
        self._width, self._gram = width, gram_size
        base = int(kernels.GOLDEN_RATIO_64) + 8 * seed
        self._powers, self._inverses = (
            np.cumprod(np.full(_BLOCK_SIZE + width, factor, np.uint64))
            for factor in (base, pow(base, -1, 2**64))
        )
        self._places = np.arange(_BLOCK_SIZE + width, dtype=np.uint64)
        self._place_mask = np.uint64(2 ** (_BLOCK_SIZE + width).bit_length() - 1)

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Return the runs of consecutive windows that share an anchor, each up to a block long.

        Every text must contain at least one window. Each run has its ``text`` index, its byte
        ``offset`` and ``size`` within that text, its ``anchor``, and ``hits``, the number of
        positions at which that anchor is selected.
        """
        n_windows = len(data) - self._width + 1
        last_starts = offsets[1:] - self._width
        is_boundary = np.zeros(n_windows + 1, bool)
        is_boundary[offsets[:-1]] = is_boundary[last_starts + 1] = True
        blocks = [
            self._block(data, block_start, is_boundary)
            for block_start in range(0, n_windows, _BLOCK_SIZE)
        ]
        starts, positions, anchors = map(np.concatenate, zip(*blocks))
        ends = np.append(starts[1:], n_windows)
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts <= last_starts[text_ids]
        starts, ends, positions, anchors, text_ids = (
            column[in_bounds] for column in (starts, ends, positions, anchors, text_ids)
        )
        run_starts, run_lengths = kernels.runs(
            text_ids, anchors, (starts - offsets[text_ids]) // _BLOCK_SIZE
        )
        return {
            "text": text_ids[run_starts],
            "offset": starts[run_starts] - offsets[text_ids[run_starts]],
            "size": ends[run_starts + run_lengths - 1]
            - starts[run_starts]
            + self._width
            - 1,
            "anchor": anchors[run_starts].view(np.int64),
            "hits": np.add.reduceat(np.diff(positions, prepend=-1) != 0, run_starts),
        }

    def _block(
        self, data: np.ndarray, block_start: int, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first window, position and hash of each new anchor in a cache-sized block."""
        block = data[block_start : block_start + _BLOCK_SIZE + self._width - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
        hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        hashes *= self._inverses[: len(hashes)]
        minimizers = (
            hashes * kernels.GOLDEN_RATIO_64
        ) & ~self._place_mask | self._places[: len(hashes)]
        n_covered = 1
        grams_per_window = self._width - self._gram + 1
        while step := min(n_covered, grams_per_window - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        is_run_start = is_boundary[block_start : block_start + len(minimizers)].copy()
        is_run_start[kernels.run_starts(minimizers)] = True
        starts = np.flatnonzero(is_run_start)
        positions = (minimizers[starts] & self._place_mask).view(np.int64)
        return block_start + starts, block_start + positions, hashes[positions]
