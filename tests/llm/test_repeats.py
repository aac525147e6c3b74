"""Tests for suffix sorting and exact substring deduplication."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis.strategies import integers, lists, sampled_from

from raresift.llm import jobs, suffixes
from raresift.llm.repeats import remove_repeats
from tests.llm.corpus import (
    documents,
    replace_random_words,
    load_table_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import data_dir, rows


def reference_removal(texts, width):
    """Yield the removed spans and remaining bytes of each text, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    for data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                removal_mask[i : i + width] = True
        boundaries = np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
        yield boundaries.reshape(-1, 2).tolist(), np.frombuffer(data, np.uint8)[
            ~removal_mask
        ].tobytes()


def assert_matches_reference(spark, docs, width, **options):
    actual = remove_repeats(documents(spark, docs), width, **options).collect()
    assert len(actual) == len(docs)
    for row, (spans, remaining) in zip(
        actual, reference_removal([row.text for row in actual], width)
    ):
        assert ([list(span) for span in row.removed], row.kept) == (spans, remaining)


@settings(deadline=None, database=None)
@for_all(lists(sampled_from([0, 1, 255]), min_size=1), integers(1, 30))
def test_bucket_pointers_order_suffixes_by_prefix(values, depth):
    pointers = suffixes.bucket_pointers(np.array(values, np.uint8), depth)
    window_starts = range(len(values) - depth + 1)
    pairs = sorted({(tuple(values[i : i + depth]), pointers[i]) for i in window_starts})
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_report_matches_brute_force(spark):
    docs = load_table_rows("documents", "sf0.001")
    expected = []
    for doc, (spans, remaining) in zip(
        docs, reference_removal([doc["text"] for doc in docs], 400)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc["doc_id"], size, size - len(remaining), len(spans), digest)
        )
    assert rows(jobs.repeat_report(spark, data_dir("sf0.001"))) == sorted(expected)


def test_span_boundaries_are_exact_on_edge_cases(spark):
    passage = generate_text(200, 1)
    texts = [
        f"é{passage[:398]}é",
        f"è{passage[:398]}è",
        f"1{passage[500:899]}é",
        f"2{passage[500:899]}è",
        passage[950:1150],
        passage[1150:1350],
        passage[950:1350],
        "a" * 400,
        "b" * 401,
        "xyz" * 300,
        generate_text(60_000, 1009)[32_500:33_100],
    ]
    assert_matches_reference(
        spark, [*enumerate(texts), *make_edge_case_documents()], 400
    )


@pytest.mark.parametrize("width", [3, 48])
def test_splits_buckets_exceeding_shard_size(spark, width):
    rng = random.Random(width)
    base_text = generate_text(80, 1)
    boilerplate = generate_text(14, 2)
    texts = (
        [replace_random_words(base_text, 3, n) for n in range(40)]
        + [base_text] * 30
        + ["a" * 900, "ab" * 500]
    )
    texts += [
        generate_text(9, n)
        + boilerplate[: rng.randrange(20, 80)]
        + generate_text(9, -n)
        for n in range(10, 160)
    ]
    texts += ["".join(rng.choices("ab", weights=(12, 1), k=300)) for _ in range(20)]
    assert_matches_reference(
        spark, [*enumerate(texts), *[(7, boilerplate * 2)] * 9], width, shard_bytes=600
    )


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
