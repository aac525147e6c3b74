"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from raresift.llm import kernels
from raresift.llm.columns import null_to_empty

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_CHUNK_BYTES = 4 * 2**20
_ENCODE_BYTES = 2**16
_WORD_CACHE_BYTES = 16 * 2**20
_WORDS_PER_LINE = 128

# Words unaffected by normalization or splitting, and punctuation that never merges with a letter.
_PLAIN_WORD = "^[a-zß-öø-ÿ]+$"
_PUNCTUATION_AFTER_LETTER = "([a-zß-öø-ÿ])([.,;:!?#$%&*])"

Encoder = Callable[[pa.Array], pa.ListArray]


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_tokens: int = 4096,
    word_wise: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of up to ``max_tokens``.

    Returns one row per piece, with its zero-based ``piece`` index, its ``start`` and ``length``
    in tokens within the document, and its ``ids`` packed as little-endian uint32 values.

    Set ``word_wise`` for a byte-level BPE tokenizer that uses an end-of-word suffix, lowercases,
    drops whitespace and splits letters from punctuation. Each task then caches word encodings,
    which is many times faster.

    Null or empty text yields one piece containing only ``end_id``, and long text is never
    truncated. Rows with null ids and duplicate rows get their own pieces. Empty input yields no
    rows. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts = docs.select(
        docs["doc_id"].cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, shared, end_id, max_tokens, word_wise), PIECE_SCHEMA
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, encoding in small chunks to limit memory use."""
    parts = [pa.array([], pa.list_(pa.uint32()))]
    for chunk in kernels.text_chunks(texts, _ENCODE_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        offsets = kernels.lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        ).astype(np.int32)
        parts.append(
            pa.ListArray.from_arrays(offsets, np.fromiter(chain(*ids), np.uint32))
        )
    return pa.concat_arrays(parts)


def _encode_by_word(encode: Encoder, texts: pa.Array) -> pa.ListArray:
    """Encode each distinct word once, then reassemble the token ids of each text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    word_tokens = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(word_lists.offsets), word_tokens.values
    )


class _CachedWordEncoder:
    """Encodes texts word by word, caching the first words seen, which tend to be most frequent."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Disable the model's own cache: it only sees new words and would outlive the task.
        tokenizer.model._resize_cache(0)
        self._tokenizer = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        whitespace_split = pre_tokenizers.WhitespaceSplit()
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [whitespace_split, byte_level]
        )
        suffix = tokenizer.model.end_of_word_suffix
        word_end_ids = [
            i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)
        ]
        self._ends_word = np.isin(np.arange(tokenizer.get_vocab_size()), word_end_ids)
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = pa.array([], pa.string())
        self._ids = _encode(tokenizer, self._words)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_word(self._encode_written, texts)

    def _encode_written(self, words: pa.Array) -> pa.ListArray:
        """Normalize and encode words, so ``Word``, ``word`` and ``word,`` share a cache entry."""
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(words), _PUNCTUATION_AFTER_LETTER, r"\1 \2"
        )
        # Special tokens are matched on the raw text, so don't normalize words that may contain one.
        for token in self._specials:
            normalized = pc.if_else(
                pc.match_substring(words, token, ignore_case=True), words, normalized
            )
        return _encode_by_word(self._look_up, normalized)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        n_cached = len(self._words)
        ids = pa.concat_arrays(
            [self._ids, self._encode_new(dict_array.dictionary[n_cached:])]
        )
        if dict_array.dictionary.nbytes + ids.nbytes <= _WORD_CACHE_BYTES:
            self._words, self._ids = dict_array.dictionary, ids
        return ids.take(dict_array.indices[n_cached:])

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words.

        Plain words skip normalization: they are batched into lines for the model, and the
        resulting ids are split at end-of-word tokens.
        """
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = words.filter(is_plain)
        offsets = np.append(
            np.arange(0, len(plain), _WORDS_PER_LINE), len(plain)
        ).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(offsets, plain), " ")
        ids = _encode(self._bare, lines).values
        word_offsets = np.flatnonzero(
            np.append(True, self._ends_word[ids.to_numpy()])
        ).astype(np.int32)
        non_plain_ids = _encode(self._tokenizer, words.filter(~is_plain))
        all_ids = pa.concat_arrays(
            [non_plain_ids, pa.ListArray.from_arrays(word_offsets, ids)]
        )
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))


def _tokenize_batches(
    shared: Broadcast,
    end_id: int,
    max_tokens: int,
    word_wise: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Each Spark task has one core, so a tokenizer thread pool would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = None
    for batch in batches:
        if encode is None:
            tokenizer = shared.value
            encode = (
                _CachedWordEncoder(tokenizer)
                if word_wise
                else partial(_encode, tokenizer)
            )
        for chunk in kernels.text_chunks(batch["text"], _CHUNK_BYTES):
            encoded = encode(batch["text"][chunk])
            pa.default_memory_pool().release_unused()
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                "<u4"
            )
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // max_tokens)
            doc_indices = kernels.segment_ids(n_pieces)
            piece_indices = kernels.ranges(0, n_pieces)
            lengths = np.minimum(
                n_tokens[doc_indices] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": kernels.to_binary(ids, kernels.lengths_to_offsets(lengths)),
                }
            )
