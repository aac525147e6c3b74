"""Tests that streaming matches batch results regardless of arrival order, restarts and replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from raresift import StudyFiles
from raresift.sources.store import StoredTable
from raresift.sources.vcf import HEADER
from raresift.streaming import jobs, jobs_sql
from raresift.streaming.arrivals import Pace
from tests.odd_study import CONTROLS, make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    rows,
    run_sql,
    write_tables,
    write_text,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


class StreamingStudyFixture:
    """A test study in which one table's rows arrive out of order, split across three files."""

    def __init__(self, folder, table):
        tables = make_edge_case_tables()
        self.tables = write_tables(folder, **tables)
        self._table = table
        self._folder = folder / f"{table}.parquet"
        self._folder.unlink()
        self._folder.mkdir()
        # Controls must arrive first because the control background is fixed at stream startup.
        records = sorted(tables[table], key=lambda row: next(iter(row)) not in CONTROLS)
        first_end = len(records) // 2
        second_end = len(records) * 3 // 4
        self._waiting = [
            records[:first_end],
            records[first_end:second_end],
            records[second_end:],
        ]

    def deliver(self, num_files):
        for _ in range(num_files):
            records = self._waiting.pop(0)
            filename = f"{len(self._waiting)}.parquet"
            pq.write_table(
                make_arrow_table(self._table, records), self._folder / filename
            )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_case_calls, "allele_counts"),
        (jobs.stream_gene_carriers, "allele_counts"),
        (jobs.stream_cohort_allele_totals, "allele_counts"),
        (jobs.stream_call_intake, "vcf_records"),
    ],
)
def test_stream_matches_batch_result_after_each_run(spark, tmp_path, job, table):
    study = StreamingStudyFixture(tmp_path / "tables", table)
    for num_files in (1, 2):
        study.deliver(num_files)
        result = job(spark, study.tables, tmp_path / "out", pace=ONE_FILE_PER_BATCH)
        assert_tables_equal(
            result, run_sql(study.tables, getattr(jobs_sql, job.__name__.upper()))
        )


@pytest.mark.parametrize("totals_were_stored", [False, True])
def test_batch_replay_is_idempotent(spark, tmp_path, monkeypatch, totals_were_stored):
    study = StreamingStudyFixture(tmp_path / "tables", "vcf_records")
    out_dir = tmp_path / "out"
    study.deliver(2)
    original_merge = StoredTable.merge

    def fail_on_second_batch(table, *args, notes):
        if notes["batch_id"] == 0 or totals_were_stored:
            original_merge(table, *args, notes=notes)
        if notes["batch_id"] == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "merge", fail_on_second_batch)
        jobs.stream_call_intake(spark, study.tables, out_dir, pace=ONE_FILE_PER_BATCH)

    intake_df = jobs.stream_call_intake(
        spark, study.tables, out_dir, pace=ONE_FILE_PER_BATCH
    )
    assert_tables_equal(intake_df, run_sql(study.tables, jobs_sql.STREAM_CALL_INTAKE))
    passed = rows(StoredTable(spark, out_dir / "passed_calls").read().drop("batch"))
    assert (
        len(passed)
        == len(set(passed))
        == sum(n for (n,) in rows(intake_df, "n_passed"))
    )


def test_correction_lowers_totals_and_late_data_does_not_overwrite_newer_records(
    spark, tmp_path
):
    in_dir = tmp_path / "inbox"
    in_dir.mkdir()
    files = StudyFiles(
        count_lines=in_dir, case_roster=write_text(tmp_path / "cases.txt", "a", "b")
    )

    def compute_totals():
        return rows(jobs.stream_cohort_allele_totals(spark, files, tmp_path / "out"))

    assert compute_totals() == []
    for sample in "ab":
        write_text(
            in_dir / f"{sample}.chr1.frq.count", "CHROM\tPOS", "chr1\t5\t2\t2\tG:0\tA:2"
        )
    assert compute_totals() == [("case", "1:5:/A", 2, 2, 2, 4)]
    write_text(in_dir / "corrected/a.chr1.frq.count", "1\t5\t2\t2\tG:2\tA:0")
    assert compute_totals() == [("case", "1:5:/A", 2, 1, 1, 2)]

    lines = [f"1\t{pos}\t2\t2\tG:1\tA:1" for pos in (5, 6)]
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        write_text(in_dir / "late/b.chr1.frq.count", *lines),
        (one_year_ago, one_year_ago),
    )
    assert compute_totals() == [
        ("case", "1:5:/A", 2, 1, 1, 2),
        ("case", "1:6:/A", 1, 1, 0, 1),
    ]


def test_single_site_batch_rewrites_one_totals_partition(spark, tmp_path):
    in_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    files = StudyFiles(
        count_lines=in_dir, case_roster=write_text(tmp_path / "cases.txt", "a", "b")
    )
    for sample, positions in (("a", (5, 10**8, 2 * 10**8)), ("b", (10**8,))):
        write_text(
            in_dir / f"{sample}.count",
            *(f"1\t{pos}\t2\t2\tG:1\tA:1" for pos in positions),
        )
        totals_df = jobs.stream_cohort_allele_totals(spark, files, out_dir)
    assert rows(totals_df, "n_carriers") == [(1,), (1,), (2,)]
    assert StoredTable(spark, out_dir / "allele_totals").parts(after_run=1) == {
        ("1", "2")
    }


def test_calls_from_redelivered_vcf_are_deduplicated(spark, tmp_path):
    records = [
        f"chr1\t{pos}\t.\tA\tC\t{qual}\t.\t.\tGT\t0/1"
        for pos, qual in [(5, 50), (6, 20)]
    ]
    for name in ("first.vcf", "again.vcf.gz"):
        write_text(tmp_path / "inbox" / name, f"{HEADER}\tS1", *records)
    files = StudyFiles(sample_vcfs=tmp_path / "inbox")
    intake_df = jobs.stream_call_intake(spark, files, pace=ONE_FILE_PER_BATCH)
    assert rows(intake_df, "sample_id", "n_calls", "n_passed") == [("S1", 2, 1)]


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path):
    in_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    in_dir.mkdir()
    files = StudyFiles(
        count_lines=in_dir, case_roster=write_text(tmp_path / "cases.txt", "a")
    )
    trigger = Pace(poll_every="200 milliseconds")

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition() and not future.done() and time.monotonic() < deadline:
            time.sleep(0.2)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            jobs.stream_cohort_allele_totals, spark, files, out_dir, pace=trigger
        )
        wait_until(lambda: spark.streams.active)
        [query] = spark.streams.active
        try:
            os.rename(
                write_text(tmp_path / "a.count", "1\t5\t2\t2\tG:1\tA:1"),
                in_dir / "a.count",
            )
            wait_until(
                lambda: any(
                    progress["numInputRows"] for progress in query.recentProgress
                )
            )
        finally:
            query.stop()
        assert rows(future.result()) == [("case", "1:5:/A", 1, 1, 0, 1)]
