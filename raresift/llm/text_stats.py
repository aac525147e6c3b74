"""Per-document text statistics for the quality rules, computed in a single pass over the text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from raresift.llm import kernels

REPEAT_WINDOW = 8

_SHORT_WORD_BYTES = 3
_LEAD_BYTES = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(b for b in range(0x80) if not bytes([b]).isspace())
    + _LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!",
}
_WORD_COUNTS = (
    "n_words n_short_words n_plain_words n_echoes n_dup_lines n_repeat_words".split()
)


def text_stats(text: Column | str) -> Column:
    """Return a struct of counts, all 0 for null text. Words are split on ASCII whitespace.

    - ``n_words``: total words. Of these, ``n_short_words`` have at most three bytes,
      ``n_plain_words`` start with a letter, and ``n_echoes`` repeat the previous word.
    - ``word_chars``: code points in words. Of these, ``n_symbols`` counts ``#*$%&|<>``,
      ``n_letters`` counts ASCII letters and all non-ASCII characters, ``n_capitals`` counts A-Z,
      and ``n_exclamations`` counts ``!``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an eight-word window that occurs more than once.

    Lines and windows are compared by their 64-bit hashes.
    """
    schema = ", ".join(f"{name} long" for name in (*_WORD_COUNTS, *_COUNTED_BYTES))
    return kernels.map_texts(_compute_text_stats, schema, text)


def _compute_text_stats(texts: pa.Array) -> pa.StructArray:
    words = kernels.find_words(texts)
    doc_indices = kernels.segment_ids(words.counts)
    hashes = words.hashes() + kernels.mix64(doc_indices)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = hashes[1:] == hashes[:-1]
    bin_indices = np.repeat(256 * np.arange(len(texts)), np.diff(words.text_offsets))
    bin_indices += words.data
    histogram = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    is_letter = np.isin(np.arange(256), list(_COUNTED_BYTES["n_letters"]))
    counts = (
        words.counts,
        kernels.segment_sums(words.lengths <= _SHORT_WORD_BYTES, words.offsets),
        kernels.segment_sums(is_letter[words.data[words.starts]], words.offsets),
        kernels.segment_sums(repeats_previous, words.offsets),
        _count_duplicate_lines(words, doc_indices),
        kernels.segment_sums(_in_repeated_window(hashes, words), words.offsets),
        *(
            histogram[:, list(byte_values)].sum(axis=1)
            for byte_values in _COUNTED_BYTES.values()
        ),
    )
    return pa.StructArray.from_arrays(counts, [*_WORD_COUNTS, *_COUNTED_BYTES])


def _count_duplicate_lines(words: kernels.Words, doc_indices: np.ndarray) -> np.ndarray:
    offsets = np.concatenate(([0], np.flatnonzero(words.data == ord("\n")) + 1))
    first_word = np.searchsorted(words.starts, offsets)
    non_blank = np.flatnonzero(np.diff(first_word))
    line_doc_indices = doc_indices[first_word[non_blank]]
    hashes = kernels.hash_slices(
        words.data, offsets[non_blank], np.diff(offsets)[non_blank]
    )
    _, first_occurrences = np.unique(
        hashes + kernels.mix64(line_doc_indices), return_index=True
    )
    return np.bincount(
        np.delete(line_doc_indices, first_occurrences), minlength=len(words.counts)
    )


def _in_repeated_window(hashes: np.ndarray, words: kernels.Words) -> np.ndarray:
    starts = kernels.ranges(
        words.offsets[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    window_hashes = kernels.hash_windows(hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    _, run_lengths = kernels.runs(window_hashes[order])
    repeated_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    coverage_deltas = np.zeros(len(hashes) + 1, np.int32)
    coverage_deltas[repeated_starts] += 1
    coverage_deltas[repeated_starts + REPEAT_WINDOW] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0
