"""Compare family assignment and unrelated sample selection with sequential implementations."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from raresift.operators.relatives import assign_families, select_unrelated_samples
from raresift.workspace import configured
from tests.support import make_df, rows

NAMES = [f"p{n:03}" for n in range(160)]


@pytest.fixture(scope="module")
def links():
    rng = random.Random(5)
    chain_edges = [(a, b, 10.0) for a, b in pairwise(NAMES[:60])]
    star_edges = [(name, NAMES[60], 30.0) for name in NAMES[61:90]]
    random_edges = [
        (
            *rng.choices(NAMES[85:150], k=2),
            rng.choice([12.0, 12.0, 9.9, None, math.nan]),
        )
        for _ in range(150)
    ]
    return [
        *chain_edges,
        *chain_edges[:5],
        *star_edges,
        *random_edges,
        ("outsider", NAMES[0], 50.0),
    ]


@pytest.fixture(autouse=True, params=["true", "false"], ids=["one task", "many tasks"])
def tasks(request, spark):
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": request.param}
    ):
        yield


def find_relatives(links, sample_ids):
    relatives = defaultdict(set)
    for a, b, cm in links:
        if a != b and cm is not None and cm >= 10 and {a, b} <= sample_ids:
            relatives[a].add(b)
            relatives[b].add(a)
    return relatives


def test_families_are_connected_components(spark, links):
    sample_ids = {name for link in links for name in link[:2]}
    relatives = find_relatives(links, sample_ids)
    expected = []
    for name in sorted(sample_ids):
        family = {name}
        while (
            frontier := set().union(*(relatives[member] for member in family)) - family
        ):
            family |= frontier
        expected.append((name, min(family), len(family), len(relatives[name])))

    edges_df = make_df(spark, "id1 string, id2 string, cm double", links)
    assert rows(assign_families(edges_df)) == expected


def test_unrelated_samples_are_selected_greedily(spark, links):
    relatives = find_relatives(links, set(NAMES))
    selected, expected = [], []
    for name in sorted(NAMES, key=lambda name: (len(relatives[name]), name)):
        excluded_by = next(
            (other for other in selected if other in relatives[name]), None
        )
        selected += [name] if excluded_by is None else []
        expected.append(
            (name, None, len(relatives[name]), excluded_by is None, excluded_by)
        )

    edges_df = make_df(spark, "id1 string, id2 string, cm double", links)
    roster_df = make_df(spark, "roster", [(name,) for name in NAMES])
    assert rows(select_unrelated_samples(edges_df, roster_df)) == sorted(expected)
