"""Tests for tokenization and best-fit vector bin packing."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from raresift.llm import jobs
from raresift.llm.packing import PackingConfig, assemble_sequences, pack
from raresift.llm.tokens import split_into_pieces
from tests.llm.corpus import documents, load_table_rows, make_edge_case_documents
from tests.support import data_dir, make_df, rows


def tokenizer_file(name=jobs.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(docs, name=jobs.TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text, *_ in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def collect_sequences(packed):
    """Return the piece lengths of each sequence, asserting that the pieces are contiguous."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length or 0)
    return list(lengths_by_sequence.values())


def test_plan_packs_all_pieces_with_high_utilization(spark):
    plan = jobs.packing_plan(spark, data_dir("sf0.01")).toArrow()
    pieces = reference_pieces(
        (doc["doc_id"], doc["text"]) for doc in load_table_rows("documents")
    )
    expected = sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert rows(plan, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    token_counts = [sum(lengths) for lengths in collect_sequences(plan)]
    assert max(token_counts) <= 4096
    assert len(token_counts) <= 1.005 * sum(token_counts) / 4096 + 1


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer_on_edge_cases(spark, name):
    docs = [
        *make_edge_case_documents(),
        (1, "ΟΔΟΣ it's<|endoftext|> \u0301a\x1cb\x85c 12\x0c3"),
    ]
    docs.append(
        (2, "<|ENDOFTEXT|> A,<|StartOfText|>b. Word,<|endoftext|>It<|EndOfText|>")
    )
    pieces = split_into_pieces(
        documents(spark, docs),
        tokenizer_file(name),
        end_id=1,
        word_wise=name == jobs.TOKENIZER,
    )
    assert Counter(rows(pieces)) == Counter(reference_pieces(docs, name))


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    packed = pack(jobs.token_pieces(documents(spark, make_edge_case_documents())))
    assembled = dict(rows(assemble_sequences(packed), "sequence_id", "ids"))
    for sequence_id, offset, token_ids in rows(packed, "sequence_id", "offset", "ids"):
        assert assembled[sequence_id][4 * offset :].startswith(token_ids)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_respects_all_capacity_limits_across_shards(spark, rule):
    lengths = [
        *np.random.default_rng(1).integers(1, 61, 600).tolist(),
        *[2] * 300,
        0,
        None,
    ]
    config = PackingConfig(
        tokens=100, documents=4, attention=0.4, weights=(1, 1, 1), rule=rule
    )
    pieces = make_df(
        spark, "length long, offset string", [(n, "mine") for n in lengths]
    )
    sequences = collect_sequences(pack(pieces, config, pieces_per_shard=200))
    assert sorted(sum(sequences, [])) == sorted(n or 0 for n in lengths)
    assert max(map(sum, sequences)) <= 100
    assert max(map(len, sequences)) == 4
    assert max(sum(n * n for n in lengths) for lengths in sequences) <= 4000


def test_norm_and_dot_rules_choose_different_sequences():
    lengths = np.array([80, 60, 15])
    assert PackingConfig(tokens=100, rule="norm").place(lengths)[0].tolist() == [
        0,
        1,
        0,
    ]
    assert PackingConfig(tokens=100, rule="dot").place(lengths)[0].tolist() == [0, 1, 1]


def test_raises_when_piece_exceeds_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        PackingConfig(tokens=100, attention=0.5).place(np.array([80]))


def test_empty_input(spark):
    assert pack(jobs.token_pieces(documents(spark, []))).collect() == []
