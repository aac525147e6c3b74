"""Tests that approximate results match exact results within their stated error bounds."""

import numpy as np
import pytest

from raresift.operators import sketches
from raresift.plans import annotation, scores
from raresift.plans.annotation_sql import GENOME_WIDE_CADD_PERCENTILE
from tests.support import data_dir, make_df, rows, run_sql


@pytest.fixture(params=["typical", "odd"])
def study(request, odd_study):
    return odd_study if request.param == "odd" else data_dir("sf0.01")


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, study):
    exact = rows(
        run_sql(
            study,
            f"""SELECT cohort, cadd_raw, count(*), min(genome_percent)
                FROM ({GENOME_WIDE_CADD_PERCENTILE}) GROUP BY ALL""",
        )
    )
    actual = rows(annotation.approx_cadd_percentile(spark, study))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], abs=0.01
    )
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))


def test_approx_percentiles_handle_tiny_cohorts(spark):
    df = make_df(
        spark, "cohort string, cadd_raw double", [("a", 1.0), ("b", 1.0), ("b", 2.0)]
    )
    assert [row[3] for row in rows(sketches.approx_cadd_percentile(df))] == [0, 0, 1]


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, study):
    query = "SELECT score_set, list(score) FROM allele_scores WHERE NOT isnan(score) GROUP BY ALL"
    scores_by_set = {
        name: np.array(values) for name, values in rows(run_sql(study, query))
    }
    actual = rows(scores.approx_score_quantiles(spark, study))
    assert [row[:3] for row in actual] == [
        (name, pct, len(scores_by_set[name]))
        for name in scores_by_set
        for pct in range(1, 100)
    ]
    for name, pct, n, quantile in actual:
        target_rank = n * pct / 100
        tolerance = 0.001 * n + 1
        assert quantile in scores_by_set[name]
        assert (scores_by_set[name] < quantile).sum() <= target_rank + tolerance
        assert (scores_by_set[name] <= quantile).sum() >= target_rank - tolerance


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    carriers = spark.range(150_000).selectExpr(
        "if(id < 3, 'case', 'control') AS cohort",
        "CASE WHEN id < 3 THEN 'a' WHEN id % 2 = 0 THEN 'b' ELSE 'c' END AS sample_id",
        "string(id div 2) AS index_x",
    )
    exact = {
        "a": 2,
        "b": 74_998,
        "c": 74_999,
        "case": 2,
        "control": 74_999,
        "all": 75_000,
    }

    def estimate(df):
        return dict(
            rows(sketches.approx_distinct_variants(df), "group_id", "variants_estimate")
        )

    assert estimate(carriers) == pytest.approx(exact, rel=0.05)
    assert estimate(carriers.union(carriers).repartition(3)) == estimate(
        carriers.coalesce(1)
    )
    assert rows(sketches.approx_distinct_variants(carriers.limit(0))) == [
        ("study", "all", 0, 0)
    ]
