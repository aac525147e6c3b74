"""Helpers for building small inputs and comparing results."""

import gzip
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raresift.schemas import TABLES
from raresift.sources.store import StoredTable


def data_dir(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in March 2026."""
    return datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def make_arrow_table(schema: str, records: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts; ``schema`` is DDL or a study table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts; ``schema`` is DDL or a study table name."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_tables(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write every study table to ``folder`` as Parquet; unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_text(path: Path, *lines: str) -> str:
    """Write lines to a text file, gzip-compressed if the path ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def read_current_files(
    spark: SparkSession, folder: Path
) -> dict[tuple[str, ...], list[list[str]]]:
    """Return the lines of each current file in a job's output, keyed by partition."""

    def read_lines(path: Path) -> list[str]:
        content = path.read_bytes()
        return (
            (gzip.decompress(content) if path.suffix == ".gz" else content)
            .decode()
            .splitlines()
        )

    table = StoredTable(spark, folder)
    return {
        partition: [
            read_lines(p)
            for f in table.folders([partition])
            for p in sorted(Path(f).glob("[!._]*"))
        ]
        for partition in table.parts()
    }


def list_all_paths(folder: Path) -> set[Path]:
    """List paths under ``folder`` recursively, to detect whether a run added or removed any."""
    return set(folder.rglob("*"))


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's shuffle write and result size metrics."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().nextJobId())
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled_rows=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
                collected_bytes=stage.resultSize(),
            )


def rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    table = table.select(list(columns)) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple | list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (
        (0,)
        if value is None
        else (1, round(value, 8) if isinstance(value, float) else value)
    )


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the study tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _is_close(a: object, b: object) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-14)
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return False
