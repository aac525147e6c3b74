"""Test ranks, running aggregates and quantiles against brute force.

The input is skewed: about half the rows share one value.
"""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from raresift.operators import ordered
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    skewed = [
        rng.choice([0.0, rng.gauss(0, 10 ** rng.randrange(-3, 9))]) for _ in range(600)
    ]
    return {"many": [*skewed, -0.0, 1e300, -1e300], "lone": [4.0], "tied": [2.5, 2.5]}


@pytest.fixture(scope="module")
def values(spark, groups):
    records = [(name, value) for name in groups for value in groups[name]]
    return make_df(spark, "g string, v double", [*records, ("lone", None)]).repartition(
        5
    )


def test_value_ranks_count_equal_and_lower_rows(values, groups):
    expected = {
        (
            name,
            value + 0.0,
            group.count(value),
            sum(other < value for other in group),
            len(group),
        )
        for name, group in groups.items()
        for value in group
    }
    assert set(rows(ordered.compute_value_ranks(values, "v", ["g"]))) == expected


def test_interpolated_quantiles_match_numpy(values, groups):
    percents = [0, 25, 50, 95, 99.5, 100]
    quantiles = F.array(
        *(ordered.interpolated_quantile("v", percent) for percent in percents)
    )
    result = dict(
        ordered.compute_value_ranks(values, "v", ["g"])
        .groupBy("g")
        .agg(quantiles)
        .collect()
    )
    for name, group in groups.items():
        assert result[name] == pytest.approx(np.percentile(group, percents))


def test_percent_rank_rounds_half_up(spark):
    df = spark.range(2001).selectExpr("'g' AS g", "id AS v")
    ranks = dict(
        rows(ordered.compute_percent_ranks(df, "v", "share", ["g"]), "v", "share")
    )
    assert [ranks[v] for v in (0, 1, 999, 1001, 2000)] == [0.0, 0.001, 0.5, 0.501, 1.0]


def test_tied_rows_share_the_top_rank(spark):
    totals = make_df(spark, "n long", [(5,), (9,), (9,), (1,)])
    assert rows(ordered.with_descending_rank(totals, "n", "rank")) == [
        (1, 4),
        (5, 3),
        (9, 1),
        (9, 1),
    ]


@pytest.mark.parametrize(("aggregate", "step"), [(F.sum, int.__add__), (F.max, max)])
def test_running_aggregates_accumulate_across_blocks(spark, aggregate, step):
    amounts = random.Random(2).choices(range(-50, 50), k=200)
    records = [(group, *row) for group in (1, 2) for row in enumerate(amounts)]
    df = make_df(spark, "g int, i int, n long", records)
    result = ordered.with_preceding_aggregate(
        df, aggregate, "n", "s", by=["g"], order="i", block=F.expr("i div 7")
    )
    assert [row[-1] for row in rows(result)] == [
        None,
        *accumulate(amounts[:-1], step),
    ] * 2


def test_row_numbers_are_consecutive_with_skewed_sort_key(spark):
    df = spark.range(3000).selectExpr(
        "id % 3 = 0 AS g", "if(id % 2 = 0, 7, id % 50) AS pos", "id"
    )
    numbered = rows(ordered.with_row_number(df, "n", ["g"], ["pos", "id"]))
    assert [row[-1] for row in numbered] == [*range(1, 2001), *range(1, 1001)]
