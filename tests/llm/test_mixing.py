"""Tests for source mixing with weighted fair queueing."""

from collections import Counter

import pytest

from raresift.llm import jobs
from raresift.llm.mixing import (
    MixConfig,
    mix_documents,
    build_schedule,
    taken_per_document,
)
from raresift.workspace import configured
from tests.llm.corpus import (
    documents,
    load_table_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import data_dir, rows


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    remaining_budget = 1.5 * sum(sizes.values())
    while True:
        unit_share = remaining_budget / sum(weights.values())
        if not (
            capped := [
                source
                for source in weights
                if weights[source] * unit_share > 2 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * unit_share for source, weight in weights.items()
            }
        for source in capped:
            targets[source], remaining_budget = (
                2 * sizes[source],
                remaining_budget - 2 * sizes[source],
            )
            del weights[source]


def test_plan_meets_source_targets(spark):
    source_by_doc_id = {}
    sizes = Counter()
    sampled_words = Counter()
    for doc in load_table_rows("documents"):
        source_by_doc_id[doc["doc_id"]] = doc["source"]
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_targets(sizes)
    plan = jobs.mixing_plan(spark, data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in plan) == sorted(source_by_doc_id)
    for row in plan:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[source] += row.taken
    assert sampled_words.total() == int(1.5 * sizes.total())
    assert all(
        abs(sampled_words[s] - targets[s]) <= max(row.size for row in plan)
        for s in sizes
    )


def test_each_schedule_window_matches_target_proportions(spark):
    docs = documents(
        spark, [(n, generate_text(10, n), "abc"[n % 3]) for n in range(300)]
    )
    schedule = build_schedule(
        docs, MixConfig({"a": 3, "b": 1}, budget=0.8, epochs=2)
    ).filter("taken > 0")
    schedule_rows = rows(schedule, "position", "doc_id", "epoch")
    assert [position for position, *_ in schedule_rows] == list(range(0, 2400, 10))
    for start in range(0, 240, 20):
        assert Counter(
            doc_id % 3 for _, doc_id, _ in schedule_rows[start : start + 20]
        ) == {0: 15, 1: 5}
    source_a_epochs = [epoch for _, doc_id, epoch in schedule_rows if doc_id % 3 == 0]
    assert source_a_epochs == [0] * 100 + [1] * 80


def test_plan_redistributes_excess_budget_and_is_deterministic_on_edge_cases(spark):
    docs = documents(spark, make_edge_case_documents())
    sizes = Counter()
    for _, text, source in make_edge_case_documents():
        sizes[source] += len(split_words(text))
    plan = rows(taken_per_document(docs, jobs.MIX))
    assert len(plan) == len(make_edge_case_documents())
    assert {row[2:4] for row in plan} == {
        (sizes[s], t) for s, t in reference_targets(sizes).items()
    }
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(taken_per_document(docs.repartition(7), jobs.MIX)) == plan


def test_upsampling_repeats_whole_documents_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_documents())
    mixed = mix_documents(docs, MixConfig([1], budget=5, epochs=2))
    assert rows(mixed) == rows(docs.union(docs).filter(r"text RLIKE '[^\\s]'"))


def test_empty_input(spark):
    assert taken_per_document(documents(spark, []), jobs.MIX).collect() == []
