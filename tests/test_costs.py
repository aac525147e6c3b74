"""Tests for how much data jobs shuffle, collect and write, using synthetic rows."""

import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from raresift.operators.annotate import distinct_rows, stored_distinct_rows
from raresift.plans import annotation, annotation_sql, counts, results
from raresift.sources.counts import read_sample_counts
from raresift.sources.ordered_files import write_ordered_lines
from raresift.sources.store import StoredTable
from raresift.workspace import configured
from tests.odd_study import make_edge_case_tables
from tests.support import (
    assert_tables_equal,
    costs,
    read_current_files,
    make_df,
    make_timestamp,
    rows,
    run_sql,
    write_tables,
)


def test_long_lines_are_sorted_without_collecting_to_driver(spark, tmp_path):
    line_col = F.expr("(id % 7) || repeat('x', 20000) || id").alias("line")
    lines_df = spark.range(0, 500, 1, 4).select(
        (F.col("id") % 3).alias("pos"), line_col
    )
    with costs(spark) as metrics:
        write_ordered_lines(lines_df, f"{tmp_path}/out", [], ["pos", "line"])
    output_lines = (tmp_path / "out/lines.txt").read_text().splitlines()
    assert output_lines == [text for _, text in sorted(lines_df.collect())]
    assert 0 < metrics["collected_bytes"] < 10**6


def test_lookup_tables_are_filtered_per_chromosome(spark, monkeypatch, tmp_path):
    chrom_genes = [
        ("1", "a"),
        ("1", "b"),
        ("2", "b"),
        ("MT", "c"),
        ("GL1", "c"),
        ("GL1", None),
    ]
    common_fields = {
        "cohort": "case",
        "allele": "A",
        "consequence": "missense_variant",
        "impact": "HIGH",
    }
    tables_dir = write_tables(
        tmp_path / "tables",
        vep_rows=[
            common_fields | {"location": f"{c}:5", "gene": g, "feature": g}
            for c, g in chrom_genes
        ],
        pli_scores=[(name, name, 0.5) for name in "-abcd"],
        gene_lists=[(name, "DDD") for name in "-abcd"],
    )
    captured_keys = []
    original_annotate = annotation.annotate

    def annotate_spy(effects, pli, genes, *settings):
        lookup_keys = (rows(pli, "transcript"), rows(genes, "ensid"))
        captured_keys.append(
            ["".join(key for (key,) in key_rows) for key_rows in lookup_keys]
        )
        return original_annotate(effects, pli, genes, *settings)

    monkeypatch.setattr(annotation, "annotate", annotate_spy)
    annotated_df = annotation.annotate_variants(spark, tables_dir, tmp_path / "out")
    assert_tables_equal(
        annotated_df, run_sql(tables_dir, annotation_sql.ANNOTATE_VARIANTS)
    )
    assert sorted(captured_keys) == [["-c", "-c"], ["ab", "ab"], ["b", "b"]]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_rows_are_deduplicated_by_hash(spark, threshold):
    records = [("a", 1.0, "x"), ("a", 1.0, "x"), ("a", 1.0, "y"), ("b", -0.0, "x")]
    df = make_df(spark, "name string, score double, other string", records)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for deduplicate in (distinct_rows, stored_distinct_rows):
            actual = rows(deduplicate(df, ["name", "score"]))
            assert repr(actual) == "[('a', 1.0), ('a', 1.0), ('b', 0.0)]"


def test_exported_annotations_are_shuffled_once_and_gzipped(spark, tmp_path):
    study = make_edge_case_tables()
    rng = random.Random(1)
    payload_bytes = 20_000
    study["vep_rows"] = [
        {
            "cohort": "case",
            "location": f"1:{n}",
            "codons": rng.randbytes(payload_bytes // 2).hex(),
        }
        for n in range(200)
    ]
    with costs(spark) as metrics:
        results.export_study_calls(
            spark, write_tables(tmp_path / "tables", **study), tmp_path
        )
    files = read_current_files(spark, tmp_path / "case_annotations")[()]
    assert sum(len(lines) - 1 for lines in files) == 200
    assert {path.suffix for path in tmp_path.glob("case_annotations/*/part-*")} == {
        ".gz"
    }
    assert 0 < metrics["shuffled_bytes"] < 1.5 * 200 * payload_bytes


def test_merging_counts_shuffles_each_row_once(spark, tmp_path):
    def make_batch(positions, day):
        schema = (
            "variant_key string, sample_id string, alt_count int, written_at timestamp"
        )
        return make_df(
            spark,
            schema,
            [(f"1:{n}:/A", "s", day, make_timestamp(day)) for n in positions],
        )

    table = counts.count_store(spark, tmp_path)
    counts.merge_counts(table, make_batch(range(1000), 1))
    with costs(spark) as metrics:
        counts.merge_counts(table, make_batch(range(900, 1900), 2))
    assert rows(table.read().groupBy("alt_count").count()) == [(1, 900), (2, 1000)]
    assert 2000 <= metrics["shuffled_rows"] < 2100


def test_commits_do_not_leak_shuffle_files_or_spark_config(spark, tmp_path):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in block_manager.localDirsString()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def build_batch(partitions):
        return (
            spark.range(1000).repartition(3).withColumn("part", F.lit(partitions[0][0]))
        )

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    StoredTable(spark, tmp_path, ["part"]).write_in_turn(
        [[(name,)] for name in "abc"], build_batch
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before
    assert {value for _, value in spark.conf.getAll.items() - conf_before.items()} <= {
        "false"
    }
