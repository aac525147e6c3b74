"""Tests for text quality statistics and the label model."""

from collections import Counter

import numpy as np
import pytest

from raresift.llm import jobs, quality
from tests.llm.corpus import (
    documents,
    load_table_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import data_dir, make_df, rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_report_has_exact_counts_and_agrees_with_held_out_labels(spark):
    report = jobs.quality_report(spark, data_dir("sf0.01")).toArrow()
    expected = [
        (doc["doc_id"], *reference_counts(doc["text"]))
        for doc in load_table_rows("documents")
    ]
    assert rows(report, "doc_id", *COUNT_COLUMNS) == sorted(expected)
    predictions = dict(rows(report, "doc_id", "kept"))
    for label, min_recall in ((1, 0.97), (0, 0.9)):
        ids = [
            row["doc_id"]
            for row in load_table_rows("labels")
            if row["quality"] == label
        ]
        assert np.mean([predictions[doc_id] == label for doc_id in ids]) >= min_recall


def test_counts_match_reference_on_edge_cases(spark):
    texts = [
        "a\n \n \na\na\r\n a\na",
        "x " * 9,
        "x " * 8,
        f"{generate_text(8, 1)} # {generate_text(8, 1)} <b>",
    ]
    docs = [*enumerate(texts), *make_edge_case_documents()]
    assessed = quality.assess_quality(documents(spark, docs))
    actual = rows(assessed.select("doc_id", "stats.*"), "doc_id", *COUNT_COLUMNS)
    assert Counter(actual) == Counter(
        (doc[0], *reference_counts(doc[1])) for doc in docs
    )
    assert assessed.filter("if(base_failed, kept, stats.n_words < 20)").isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.98, 0.9, 0.7, 0.95, 0.85])
    accuracy_on_bad = np.array([0.6, 0.9, 0.7, 0.5, 0.8])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((20_000, 5)) < np.where(
        true_labels == 1, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((20_000, 5)) < 0.8
    )
    model = quality.fit_label_model(
        make_df(spark, "votes array<int>", zip(votes.tolist())), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_label_model_is_robust_to_an_uninformative_rule(spark):
    good_docs = [(n, generate_text(60 + n, n)) for n in range(200)]
    bad_docs = [
        (n, generate_text(n - 100, n).upper().replace(" ", "!!# "))
        for n in range(200, 240)
    ]
    rules = {**quality.RULES, "coin": lambda stats: stats["n_words"] % 2 * 2 - 1}
    assessed = quality.assess_quality(documents(spark, good_docs + bad_docs), rules)
    assert rows(assessed.filter("kept"), "doc_id") == [(n,) for n in range(200)]


def test_empty_input(spark):
    assert quality.assess_quality(documents(spark, [])).collect() == []
