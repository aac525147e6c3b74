"""Tests for bottom-k sketches."""

import pytest
from pyspark.sql import functions as F

from raresift.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    from_fingerprint,
    to_fingerprint,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import make_df, rows


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_similarities(spark, bottom_k, pairs):
    left, right = F.col("x"), F.col("y")
    return (
        make_df(spark, "a string, b string", pairs)
        .withColumns({"x": bottom_k.sketch("a"), "y": bottom_k.sketch("b")})
        .select(
            bottom_k.resemblance(left, right),
            bottom_k.containment(left, right),
            bottom_k.distinct_count(left),
        )
        .collect()
    )


@pytest.mark.parametrize(("n_words", "error"), [(60, 1e-12), (9000, 0.12)])
def test_estimates_are_exact_for_short_texts_and_within_tolerance_for_long_texts(
    spark, n_words, error
):
    text = generate_text(n_words, 1)
    others = [
        text.upper(),
        replace_random_words(text, n_words // 20, 1),
        f"{text} {generate_text(n_words, 2)}",
        "no",
    ]
    for other, actual in zip(
        others, estimate_similarities(spark, BottomK(256), [(text, o) for o in others])
    ):
        a, b = shingles(text), shingles(other)
        assert actual[:2] == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=error
        )
        assert actual[2] == pytest.approx(len(a), rel=1.5 * error)


def test_empty_and_short_texts(spark):
    actual = estimate_similarities(
        spark, BottomK(), [(None, " "), ("", "a"), ("a b", "A\tb"), ("a b", "a b c")]
    )
    assert list(map(tuple, actual)) == [(1, 1, 0), (0, 1, 0), (1, 1, 1), (0, 0, 1)]


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    bottom_k = BottomK()
    words = generate_text(10_000, 1).split()
    chunks = [(1, " ".join(words[i : i + 1004])) for i in range(0, 10_000, 1000)]
    docs = fingerprint_documents(
        documents(spark, [*chunks, *chunks, (2, " ".join(words)), (3, "")])
    )
    merged = dict(rows(bottom_k.merge_groups(docs, ["doc_id"])))
    assert merged[1] == merged[2] and len(merged[1]) == bottom_k.k
    assert merged[3] == []


def test_sketch_serialization_round_trips_on_edge_cases(spark):
    docs = fingerprint_documents(documents(spark, make_edge_case_documents()))
    actual = docs.withColumn(
        "read_back", from_fingerprint(to_fingerprint("sketch"))
    ).collect()
    assert len(actual) == len(make_edge_case_documents())
    for row in actual:
        assert row.read_back == row.sketch == sorted(row.sketch)
        assert len(row.sketch) == min(128, len(shingles(row.text)))


def test_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
