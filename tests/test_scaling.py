"""Tests for physical plan properties that jobs need to scale to large, skewed input."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from raresift.operators import joins
from raresift.plans import annotation, case_control, counts, genotypes, scores
from raresift.plans.case_control_sql import CASE_CONTROL_CALLS
from raresift.sources.store import MAX_CONCURRENT_COMMITS, StoredTable
from raresift.workspace import configured, new_scratch_path, get_shared_folder
from tests.support import data_dir

# These settings make Spark plan and partition small tables as it would large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of):
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 0, id % 999) AS key", "hash(id) AS x"
    )
    lookup_df = spark.range(5000).groupBy((F.col("id") % 999).alias("key")).count()
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = joins.balanced_join(facts_df, lookup_df, ["key"], "left")
        totals_df = joined_df.groupBy("key").sum("x", "count")
        totals_df.collect()
        assert "skew=true" in plan_of(totals_df)


def test_annotation_uses_skew_join(spark, plan_of):
    low_skew_factor_conf = {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    with configured(spark, LARGE_SCALE_CONF | low_skew_factor_conf):
        annotated_df = annotation.annotate_variants(spark, data_dir("sf0.01"))
        annotated_df.collect()
        assert "skew=true" in plan_of(annotated_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**3, False)])
def test_only_a_small_lookup_is_broadcast(
    spark, plan_of, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_df = (
        spark.range(10**7).filter("id < 100").withColumn("name", F.lit("some text"))
    )
    joined_df = joins.measured_join(spark.range(10**9), lookup_df, ["id"])
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    ("commits", "is_broadcast"), [(1, True), (MAX_CONCURRENT_COMMITS, False)]
)
def test_concurrent_commits_share_the_broadcast_limit(
    spark, plan_of, monkeypatch, tmp_path, commits, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    joined_dfs = []

    def build_partitions(partitions):
        joined_dfs.append(joins.measured_join(spark.range(10**9), lookup_df, ["id"]))
        return spark.range(1).withColumn("part", F.lit(partitions[0][0]))

    lookup_df = spark.range(10**7).filter("id < 100")
    table = StoredTable(spark, tmp_path, ["part"])
    table.write_in_turn([[(str(n),)] for n in range(commits)], build_partitions)
    assert ["BroadcastHashJoin" in plan_of(df) for df in joined_dfs] == [
        is_broadcast
    ] * commits


@pytest.mark.parametrize(
    "job",
    [
        annotation.annotate_variants,
        case_control.draw_controls,
        genotypes.extract_allele_counts,
        scores.range_lookup,
    ],
)
def test_plans_have_no_nested_loop_joins_or_row_wise_udfs(
    spark, plan_of, monkeypatch, job
):
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df)
    )
    plans.append(plan_of(job(spark, data_dir("sf0.001"))))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, plan_of):
    plan = plan_of(counts.load_carriers(spark, data_dir("sf0.001"), chromosomes=["7"]))
    assert "In(chrom, [7,chr7])" in plan
    scanned_columns = re.findall(
        r"[<,]([a-z]\w*):", "".join(re.findall("ReadSchema: .*", plan))
    )
    assert scanned_columns == [
        "sample_id",
        "chrom",
        "pos",
        "counts",
        "sample_id",
        "cohort",
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
