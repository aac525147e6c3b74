"""Tests for stored table overwrites, merges and recovery from interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from raresift.functions.keys import CHROMOSOMES
from raresift.sources.outputs import Outputs
from raresift.sources.store import StoredTable, split_into_ranges
from raresift.sources.study import Study
from tests.support import list_all_paths, make_df, rows

SCHEMA = "key string, chrom string, n int"


def highest(df):
    return df.groupBy("key", "chrom").agg(F.max("n").alias("n"))


def test_edge_case_partition_values_round_trip(spark, tmp_path):
    values = sorted(["01", "1", "", "a/b", "x=y", "*", "50%", "HLA:1 ü", "{a,b}"])
    input_df = make_df(spark, SCHEMA, [("k", value, 1) for value in values])
    StoredTable(spark, tmp_path, ["chrom"]).write(input_df)
    table = StoredTable(spark, tmp_path)
    assert table.parts() == {(value,) for value in values}
    assert rows(table.read()) == [("k", value, 1) for value in values]
    assert rows(table.read([("01",)])) == [("k", "01", 1)]


def test_merge_rewrites_only_affected_partitions_and_deletes_no_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["chrom"])
    table.merge(
        make_df(spark, SCHEMA, [("a", "1", 1), ("b", "1", 5), ("c", "2", 1)]), highest
    )
    unaffected_dirs = table.folders([("2",)])
    paths_before = list_all_paths(tmp_path)

    table.merge(
        make_df(spark, SCHEMA, [("a", "1", 2), ("b", "1", 2), ("d", "3", 1)]), highest
    )
    assert rows(table.read(), "key", "n") == [("a", 2), ("b", 5), ("c", 1), ("d", 1)]
    assert table.folders([("2",)]) == unaffected_dirs
    assert paths_before < list_all_paths(tmp_path)


@pytest.mark.parametrize("by", [[], ["chrom"]])
def test_merging_empty_batch_leaves_rows_unchanged(spark, tmp_path, by):
    table = StoredTable(spark, tmp_path, by)
    for batch in ([("a", "1", 1)], []):
        table.merge(make_df(spark, SCHEMA, batch), highest)
    assert rows(table.read()) == [("a", "1", 1)]


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path):
    StoredTable(spark, tmp_path).write(make_df(spark, SCHEMA, [("old", "1", 1)]))

    def write_then_fail(path):
        make_df(spark, SCHEMA, [("lost", "1", 1)]).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        StoredTable(spark, tmp_path).publish(write_then_fail)
    table = StoredTable(spark, tmp_path)
    assert rows(table.read(), "key") == [("old",)]

    table.write(make_df(spark, SCHEMA, [("new", "1", 1)]))
    assert rows(table.read(), "key") == [("new",)]
    assert [Path(run).name for run in table.unused_runs()] == [
        "run=00000001",
        "run=00000002",
    ]


def test_empty_table_preserves_schema(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["chrom"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(make_df(spark, SCHEMA, []), parts=[("1",)])
    assert table.parts() == {("1",)}
    assert table.read().columns == ["key", "chrom", "n"] and table.read().isEmpty()


@pytest.mark.parametrize("count", [1, 3, 50])
def test_split_into_ranges_includes_each_row_exactly_once(spark, count):
    batches = split_into_ranges(spark.range(-3, 8).toDF("n"), F.col("n"), count)
    assert [row.n for batch in batches for row in batch.collect()] == list(range(-3, 8))


@pytest.fixture
def by_chromosome(spark):
    return make_df(spark, SCHEMA, [("k", chrom, 1) for chrom in "1234"])


def test_failed_stage_resumes_after_last_committed_chromosome(spark, tmp_path):
    inputs = make_df(
        spark, SCHEMA, [("k", chrom, 1) for chrom in ["", "Un", *CHROMOSOMES]]
    )
    outputs = Outputs(Study(spark, tmp_path), tmp_path)
    processed = []

    def fail_on_chr12(df):
        return df.withColumn("n", F.expr("if(chrom = '12', raise_error('stopped'), n)"))

    def build(df, side_input_df):
        assert rows(df) == rows(side_input_df)
        processed.append({chrom for (chrom,) in rows(df, "chrom")})
        return df

    with pytest.raises(Exception, match="stopped"):
        outputs.save_stage(outputs.table("stage", ["chrom"]), inputs, fail_on_chr12)
    assert outputs.table("stage").parts() == set(zip(CHROMOSOMES[:11]))
    resumed = outputs.save_stage(
        outputs.table("stage", ["chrom"]), inputs, build, beside=[inputs]
    )
    assert sorted(map(sorted, processed)) == sorted(
        [["", "Un"], *([c] for c in CHROMOSOMES[11:])]
    )
    assert rows(resumed) == rows(inputs)


def test_stage_not_partitioned_by_chromosome_commits_in_sample_batches(spark, tmp_path):
    inputs = make_df(spark, SCHEMA, [(f"s{n}", "1", n) for n in range(40)])
    commits = []
    outputs = Outputs(Study(spark, tmp_path), tmp_path, before_commit=commits.append)
    stored_df = outputs.save_stage(outputs.table("stage", ["key"]), inputs, highest)
    assert rows(stored_df) == rows(inputs)
    assert [len(partitions) for partitions in commits] == [16, 16, 8]


def test_stage_recomputes_only_partitions_changed_upstream(
    spark, by_chromosome, tmp_path
):
    outputs = Outputs(Study(spark, tmp_path), tmp_path)
    source = outputs.table("first", ["key", "chrom"])
    target = outputs.table("second", ["chrom"])
    source.write(by_chromosome)
    outputs.save_stage(target, source.read(), highest, after=source)

    source.write(make_df(spark, SCHEMA, [("k", "3", 9)]), keep=source.parts())
    resumed = outputs.save_stage(target, source.read(), highest, after=source)
    assert [n for *_, n in rows(resumed)] == [1, 1, 9, 1]
    assert target.parts(after_run=4) == {("3",)}
