"""Test connected components and running sums across multiple partitions."""

import random
from collections import defaultdict
from itertools import accumulate

from raresift.operators.graph import connected_components
from raresift.operators.ordered import with_running_sum
from raresift.workspace import configured
from tests.support import make_df, rows


def test_finds_chain_and_star_components_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2)]
    )
    graph = make_df(spark, "a long, b long", random.Random(1).sample(edges, len(edges)))
    components = defaultdict(list)
    for node, component_id in rows(connected_components(graph, edges_per_task=60)):
        components[component_id].append(node)
    assert sorted(components.values()) == [
        [-2, -1],
        list(range(301)),
        list(range(1000, 1200)),
    ]


def test_running_sums_accumulate_across_partitions(spark):
    records = [("hot" if n % 4 else "cold", n, n % 7) for n in range(200)]
    df = make_df(spark, "kind string, n int, value long", records)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = rows(with_running_sum(df, "value", "total", ["kind"], ["n"]))
    for kind in ("hot", "cold"):
        group_rows = [row for row in result if row[0] == kind]
        assert [row[3] for row in group_rows] == list(
            accumulate(row[2] for row in group_rows)
        )
