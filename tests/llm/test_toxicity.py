"""Tests for the toxicity classifier chain. All insults are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from raresift.llm import jobs, toxicity
from raresift.llm.logistic import SparseRows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import data_dir, make_df, rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    toxic_suffixes = ("", "", "", " IDIOT!", "", " worthless", "", "", " grobnakel", "")
    docs = [(n, generate_text(30, n) + toxic_suffixes[n % 10]) for n in range(300)]
    labels = [(n, int(bool(toxic_suffixes[n % 10]))) for n in range(300)] + [
        (None, 1),
        (0, None),
        (999, 1),
    ]
    return toxicity.learn_toxicity(
        documents(spark, docs), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_high_recall_and_low_false_positive_rate_on_holdout_set(spark):
    docs = jobs.read_table(spark, data_dir("sf0.1"), "documents")
    labels = jobs.read_table(spark, data_dir("sf0.1"), "labels")
    model = toxicity.learn_toxicity(docs, labels.filter("doc_id % 4 != 0"))
    scored_df = toxicity.score_toxicity(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    positive_rates = dict(
        rows(scored_df.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))))
    )
    assert positive_rates[1] > 0.9
    assert positive_rates[0] < 0.01


def test_categories_are_distinguished_and_used_in_final_prediction(spark, chain):
    texts = [
        "such an idiot",
        "quite worthless",
        "grobnakung",
        generate_text(20_000, 1) + " idiot",
        "fine",
    ]
    scored_df = toxicity.score_toxicity(documents(spark, enumerate(texts)), chain)
    actual = rows(scored_df, "doc_id", "is_toxic", "toxicity")
    assert [is_toxic for _, is_toxic, _ in actual] == [True, True, True, True, False]
    assert actual[0][2]["insult"] > 0.5 > actual[0][2]["contempt"]
    assert actual[1][2]["contempt"] > 0.5 > actual[1][2]["insult"]
    assert [len(weights) - len(chain.features) for weights in chain.weights] == [
        1,
        2,
        3,
        4,
    ]


def test_chained_model_uses_previous_model_probability(spark):
    first_weights = np.array([2.0])
    second_weights = np.array([10.0, -5.0])
    model = toxicity.ClassifierChain(
        ("first", "second"), np.array([], np.uint64), (first_weights, second_weights)
    )
    scores = (
        toxicity.score_toxicity(documents(spark, [(1, "any")]), model).first().toxicity
    )
    assert scores.second == pytest.approx(1 / (1 + np.exp(5 - 10 * scores.first)))


def test_out_of_fold_predictions_have_no_label_leakage():
    first_row_only_feature = SparseRows(np.array([0]), np.array([0]), np.ones(1), 4, 1)
    target = np.array([1.0, 0, 1, 0])
    counts = np.array([50, 50, 5, 95])
    predictions = toxicity.predict_out_of_fold(
        first_row_only_feature, target, counts, np.array([0, 0, 1, 1])
    )
    assert predictions[0] == predictions[1] == pytest.approx(0.05, abs=0.01)


def test_edge_case_rows_are_preserved(spark, chain):
    docs = documents(spark, make_edge_case_documents())
    assert rows(toxicity.drop_toxic(docs, chain)) == rows(docs)
    assert set(rows(toxicity.score_toxicity(docs, chain), "is_toxic")) == {(False,)}


def test_model_trained_without_labels_flags_no_documents(spark):
    model = toxicity.learn_toxicity(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert toxicity.drop_toxic(documents(spark, [(1, "idiot")]), model).count() == 1
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_training_sample_respects_max_rows(spark):
    docs = documents(spark, [(n, generate_text(5, n)) for n in range(50)])
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(500)])
    assert toxicity.training_sample(docs, labels, max_rows=20).count() == 20
