"""Vectorised NumPy kernels for processing batches of texts within Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from raresift.llm.columns import null_to_empty

CHUNK_BYTES = 2**20
_FILTER_BITS = 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. Sums of hashes wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of rows that differ from the previous row in any column, plus row 0."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = run_starts(*columns)
    return starts, np.diff(starts, append=len(columns[0]))


def lookup_indices(sorted_keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in ``sorted_keys``, or -1. A bitmap filter avoids most searches."""
    bitmap = np.zeros(2**_FILTER_BITS, bool)
    bitmap[sorted_keys >> 64 - _FILTER_BITS] = True
    hits = np.flatnonzero(bitmap[(hashes >> 64 - _FILTER_BITS).view(np.int64)])
    positions = np.searchsorted(sorted_keys, hashes[hits], "right") - 1
    indices = np.full(len(hashes), -1, np.int32)
    indices[hits] = np.where(sorted_keys[positions] == hashes[hits], positions, -1)
    return indices


def chunk_bounds(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive chunks, none of which exceeds ``limit`` by more than one row."""
    for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes, so memory use is independent of Spark's batch size."""
    return chunk_bounds(pc.binary_length(texts).to_numpy(), limit)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offset of each text."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment as binary, which Spark transfers far faster than numeric arrays."""
    buffers = pa.py_buffer(offsets.astype(np.int64) * values.itemsize), pa.py_buffer(
        values
    )
    large_binary = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    )
    return large_binary.cast(pa.binary())


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_binary` back into values and offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data, offsets = flatten_text_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def read_uint64_le(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte position, zero-padding past the end of the data."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[positions]


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``, reading eight bytes at a time."""
    hashes = mix64(
        read_uint64_le(data, starts) & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    long_slices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_slices] - 1) // 8
    block_offsets = 8 * ranges(1, n_extra_blocks)
    slice_ids = np.repeat(long_slices, n_extra_blocks)
    blocks = read_uint64_le(data, starts[slice_ids] + block_offsets)
    blocks &= LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - block_offsets, 8)]
    hashes[long_slices] += segment_sums(
        mix64(blocks + mix64(block_offsets)), lengths_to_offsets(n_extra_blocks)
    )
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, zero-padding past the end."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
    return mix64(combined)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & (data - np.uint8(9) > 4)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as slices of ``data``, where each text ends in a newline."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.lengths)


def find_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space
) -> Words:
    """Split texts into words: maximal runs of bytes that satisfy ``is_word_byte``."""
    data, text_offsets = flatten_text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[::2].copy()
    offsets = np.searchsorted(starts, text_offsets)
    return Words(data, text_offsets, starts, boundaries[1::2] - starts, offsets)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF, treating null as empty."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in text_chunks(texts)])

    # Mark the UDF nondeterministic, or Spark evaluates it again when filtering on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        null_to_empty(text)
    )
