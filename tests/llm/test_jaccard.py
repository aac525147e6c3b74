"""Tests for PartEnum signatures and the exact Jaccard similarity join."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from raresift.llm import jaccard, jobs
from raresift.llm.partenum import PartEnum
from raresift.llm.shingles import Sets
from tests.llm.corpus import (
    documents,
    replace_random_words,
    load_table_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import data_dir, rows


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def is_similar(a, b):
    return (
        bool(a) and 3 * len(a) <= 4 * len(b) and 7 * len(a & b) >= 3 * (len(a) + len(b))
    )


def reference_components(docs):
    sets, labels = [shingles(doc[1]) for doc in docs], list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if labels[a] != labels[b] and is_similar(sets[a], sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for doc, shingle_set, label in zip(docs, sets, labels):
        ids = [
            d[0]
            for d, other_label in zip(docs, labels)
            if other_label == label and d[0] is not None
        ]
        yield doc[0], len(shingle_set), min(ids, default=None)


def make_adversarial_documents():
    """Generate near-threshold clusters, a long chain, boilerplate, and pairs exactly at the threshold."""
    rng = random.Random(1)
    chain_words = generate_text(600, 1).split()
    boilerplate = generate_text(30, 2)
    texts = [
        replace_random_words(generate_text(120, 3), rng.randrange(1, 6), n)
        for n in range(120)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 500, 12)]
    texts += [
        f"{boilerplate} {generate_text(rng.randrange(1, 14), n)}"
        for n in range(100, 180)
    ]
    texts += [
        generate_text(4 + size * n, n + 200) for n in range(1, 30) for size in (3, 4)
    ]
    texts += [
        generate_text(3 + size * n, n + 300) for n in range(1, 30) for size in (3, 4)
    ]
    texts += [
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        *[generate_text(50, 4)] * 40,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(surplus=1), PartEnum(40, 4, 2, 2), PartEnum(100, 1, 0, 1)],
)
def test_signature_overlap_of_similar_sets_exceeds_spare_count(scheme):
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 60), *range(60, 2000, 37)] * 3:
        elements = rng.integers(0, 2**64, union_size, dtype=np.uint64)
        n_different = union_size * (100 - scheme.percent) // 100
        n_left_only = rng.choice([0, rng.integers(n_different + 1)])
        a = elements[: union_size - n_different + n_left_only]
        b = elements[n_left_only:]
        sets = Sets(np.concatenate((a, b)), np.array([0, len(a), len(a) + len(b)]))
        base_bands, upper_bands = scheme.bands(sets.sizes)
        assert all(base_bands.max() in bands for bands in zip(base_bands, upper_bands))
        signatures = scheme.signatures(sets, np.full(2, base_bands.max()))
        assert (
            len(np.intersect1d(*np.split(signatures.keys, signatures.counts[:1])))
            > signatures.spare.max()
        )


def test_near_duplicate_groups_match_brute_force(spark):
    docs = [(doc["doc_id"], doc["text"]) for doc in load_table_rows("documents")]
    actual = rows(jobs.near_duplicate_groups(spark, data_dir("sf0.01")))
    assert actual == sorted(reference_components(docs))


def test_components_match_brute_force_on_edge_cases_with_small_blocks(spark):
    docs = (
        make_adversarial_documents()
        + make_edge_case_documents()
        + [(None, generate_text(50, 4))]
    )
    actual = jaccard.jaccard_components(documents(spark, docs), block_size=2000)
    assert Counter(rows(actual)) == Counter(reference_components(docs))


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    docs = make_adversarial_documents()
    canonical_ids = {shingles(text): doc_id for doc_id, text in reversed(docs)}
    expected = [
        sorted((canonical_ids[a], canonical_ids[b]))
        for a, b in combinations(canonical_ids, 2)
        if is_similar(a, b)
    ]
    pairs, members = jaccard.jaccard_pairs(documents(spark, docs), block_size=3000)
    assert rows(pairs, "a", "b") == sorted(map(tuple, expected))
    assert rows(members) == [
        (doc_id, canonical_ids[shingles(text)]) for doc_id, text in docs
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    distinct = list(dict.fromkeys(make_edge_case_documents()))
    duplicates = [
        (2000, replace_random_words(generate_text(90, 1005), 1, 1), "web"),
        (None, generate_text(30, 1006), "web"),
    ]
    deduplicated = jaccard.drop_near_duplicates(
        documents(spark, make_edge_case_documents() + duplicates)
    )
    assert rows(deduplicated) == rows(documents(spark, distinct))


def test_empty_input(spark):
    assert jaccard.jaccard_components(documents(spark, [])).collect() == []
