"""End-to-end tests for the five-stage pipeline. The toxic text and password are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from raresift.workspace import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, rows


def corpus(spark, corpus_dir, docs, labels):
    df = documents(spark, docs).withColumn("n_chars", F.length("text").cast("long"))
    df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    docs = [
        (n, generate_text(60, n) + " idiot" * (n % 4 == 0), "ab"[n % 2])
        for n in range(120)
    ]
    docs += [
        (200, replace_random_words(generate_text(60, 1), 1, 1), "a"),
        (201, "my password=made-up-1 here", "b"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(100)]
    corpus_dir = corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        docs + make_edge_case_documents(),
        labels,
    )
    stage_outputs = {
        "input": (df := spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = df = materialize(stage(spark, df, corpus_dir), name)
    return stage_outputs


def ids(df):
    return {doc_id for doc_id, in rows(df, "doc_id")}


def test_each_stage_applies_its_transformation(results):
    assert ids(results["input"]) - ids(results["toxicity"]) == set(range(0, 120, 4))
    assert ids(results["toxicity"]) - ids(results["near_duplicates"]) == {200}
    assert results["near_duplicates"].filter("doc_id = 1005").count() == 1
    redacted = results["secrets"].exceptAll(results["near_duplicates"])
    assert rows(redacted, "text", "n_chars") == [("my [REDACTED] here", 18)]
    assert results["mixing"].filter("doc_id = 201").count() == 2
    assert results["packing"].filter("piece = 0").count() == results["mixing"].count()


def test_all_stages_except_last_preserve_schema(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == results["input"].dtypes


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [], [])).collect() == []
