"""Versioned output tables that support resumable writes, upserts and safe overwrites.

Every write goes to a new ``run=N`` folder and is committed by a manifest that maps each partition,
such as a chromosome or a sample, to its current folder. Readers use the latest manifest, so they
never see a partial write, and a merge can read the table that it overwrites. Superseded files stay
on disk until the user removes them. A table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raresift.operators.joins import sharing_broadcasts
from raresift.sources.filesystem import Folder
from raresift.workspace import checkpoint, freeing_shuffles

Partition = tuple[str, ...]

MANIFEST = "_manifest.json"
MAX_CONCURRENT_COMMITS = 6

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def count_rows_by_partition(df: DataFrame, by: Sequence[str]) -> dict[Partition, int]:
    """Return the row count of each partition of ``df``."""
    rows = df.groupBy(*by).count().collect()
    return {
        tuple(value or "" for value in part): row_count for *part, row_count in rows
    }


def create_partitions_df(
    spark: SparkSession, by: Sequence[str], parts: Collection[Partition]
) -> DataFrame:
    """Create a DataFrame with one row per partition."""
    schema = pa.schema([(name, pa.string()) for name in by])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(by, p)) for p in parts], schema)
    )


def filter_partitions(
    df: DataFrame, by: Sequence[str], parts: Collection[Partition]
) -> DataFrame:
    """Filter ``df`` to the partitions in ``parts``."""
    if len(by) == 1:
        return df.filter(F.col(by[0]).isin([value for (value,) in parts]))
    filtered_df = df.join(
        create_partitions_df(df.sparkSession, by, parts), list(by), "left_semi"
    )
    return filtered_df.select(*df.columns)


def split_into_ranges(df: DataFrame, order: Column, n_ranges: int) -> list[DataFrame]:
    """Split ``df`` into ``n_ranges`` contiguous, equal-width ranges of an integer column."""
    if n_ranges <= 1:
        return [df]
    min_val, max_val = df.agg(F.min(order), F.max(order)).first()
    if min_val is None:
        return [df]
    bounds = [
        min_val + (max_val + 1 - min_val) * i // n_ranges for i in range(n_ranges + 1)
    ]
    return [
        df.filter((order >= low) & (order < high)) for low, high in pairwise(bounds)
    ]


class StoredTable:
    """A table stored in a folder, partitioned by the string columns ``by``."""

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str] = ()) -> None:
        self.spark = spark
        self.by = tuple(by)
        self._folder = Folder(spark, path)
        manifests = self._folder.find(f"run=*/{MANIFEST}")
        self._manifest = (
            json.loads(self._folder.read_text(manifests[-1])) if manifests else {}
        )

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    @property
    def run(self) -> int:
        """The latest committed run number, or 0 if there is none."""
        return self._manifest.get("run", 0)

    @property
    def notes(self) -> dict:
        """Metadata that the last writer recorded about its input."""
        return self._manifest.get("notes", {})

    def parts(self, after_run: int = 0) -> set[Partition]:
        """Return the committed partitions, optionally only those newer than ``after_run``."""
        return {
            part for part, entry in self._entries().items() if entry["run"] > after_run
        }

    def folders(self, parts: Collection[Partition] | None = None) -> list[str]:
        """Return the current data folders of ``parts``, or of all partitions by default."""
        return [
            f"{self.path}/{entry['folder']}"
            for part, entry in self._entries().items()
            if entry["folder"] and (parts is None or part in parts)
        ]

    def roots(self, parts: Collection[Partition] | None = None) -> list[str]:
        """Return :meth:`folders`, or just the last run's folder if it holds exactly those rows."""
        folders = self.folders(parts)
        is_single_run = self.parts(after_run=self.run - 1) == self.parts()
        if folders and is_single_run and len(folders) == len(self.folders()):
            return [f"{self.path}/{_run_name(self.run)}"]
        return folders

    def unused_runs(self) -> list[str]:
        """Return superseded or uncommitted run folders, safe to delete while the table is idle."""
        live_runs = {self.run} | {entry["run"] for entry in self._entries().values()}
        return [
            f"{self.path}/{_run_name(run)}"
            for run in self._runs()
            if run not in live_runs
        ]

    def read(self, parts: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot saved by :meth:`write`, pruning unrequested partitions."""
        if "schema" not in self._manifest:
            raise FileNotFoundError(f"{self.path} holds no finished table.")
        schema = StructType.fromJson(self._manifest["schema"])
        folders = self.roots(parts)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        # Spark reads empty-string partition values back as null.
        return df.select(*schema.names).fillna("", self._manifest["by"])

    def write(
        self,
        df: DataFrame,
        parts: Collection[Partition] = (),
        *,
        keep: Collection[Partition] = (),
        order: Sequence[str] = (),
        gather: bool = True,
        notes: dict | None = None,
    ) -> None:
        """Write ``df`` as Parquet, replacing the table's current rows.

        Args:
            parts: Partitions to mark as complete even if ``df`` has no rows for them.
            keep: Existing partitions to retain unless this write overwrites them.
            order: Columns to sort each file by, so that readers can skip row groups.
            gather: Whether to rebalance each partition into as few files as its size allows.
            notes: Metadata about this run's input, recorded for later runs.
        """
        write_files = self._parquet_writer(df, order, gather)
        self.publish(write_files, parts, keep=keep, notes=notes, schema=df.schema)

    def write_in_turn(
        self,
        commits: Sequence[Collection[Partition]],
        build: Callable[[Collection[Partition]], DataFrame],
        *,
        keep: Collection[Partition] = (),
        notes: dict | None = None,
        before_commit: Callable[[Collection[Partition]], None] | None = None,
    ) -> None:
        """Write ``build(parts)`` for each batch of partitions in ``commits``.

        Batches are written concurrently so that straggler tasks leave no executor idle, but are
        committed strictly in order: after an interruption, the table holds a prefix of them. Each
        frees its shuffle files once written, so they do not accumulate across stages.
        """

        def write_run(run: int, parts: Collection[Partition]) -> StructType:
            concurrency = min(len(commits), MAX_CONCURRENT_COMMITS)
            with sharing_broadcasts(concurrency), freeing_shuffles(self.spark):
                df = build(parts)
                self._parquet_writer(df)(f"{self.path}/{_run_name(run)}")
            return df.schema

        runs = dict(enumerate(commits, self._next_run()))
        pool = ThreadPoolExecutor(MAX_CONCURRENT_COMMITS)
        try:
            for run, schema in zip(runs, pool.map(write_run, runs, commits)):
                if before_commit:
                    before_commit(runs[run])
                self._commit(run, runs[run], keep, notes, schema)
                keep = self.parts()
        finally:
            pool.shutdown(cancel_futures=True)

    def merge(
        self,
        updates: DataFrame,
        reduce_by_key: Callable[[DataFrame], DataFrame],
        *,
        order: Sequence[str] = (),
        gather: bool = True,
        notes: dict | None = None,
    ) -> None:
        """Upsert ``updates`` into the table, rewriting only the affected partitions.

        ``reduce_by_key`` combines rows with duplicate keys into one row per key. If it already
        co-locates each partition's rows, ``gather`` can be disabled to skip the rebalance.
        """
        df = reduce_by_key(updates)
        affected_parts = ()
        if self.run:
            df = checkpoint(updates if set(updates.dtypes) == set(df.dtypes) else df)
            affected_parts = count_rows_by_partition(df, self.by)
            df = reduce_by_key(self.read(affected_parts).unionByName(df))
        self.write(
            df,
            affected_parts,
            keep=self.parts(),
            order=order,
            gather=gather,
            notes=notes,
        )

    def publish(
        self,
        write_files: Callable[[str], None],
        parts: Collection[Partition] = (),
        *,
        keep: Collection[Partition] = (),
        notes: dict | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Write a new run with ``write_files`` and commit it, retaining the ``keep`` partitions."""
        run = self._next_run()
        write_files(f"{self.path}/{_run_name(run)}")
        self._commit(run, parts, keep, notes, schema)

    def _parquet_writer(
        self, df: DataFrame, order: Sequence[str] = (), gather: bool = True
    ) -> Callable[[str], None]:
        output_df = df.hint("rebalance", *self.by) if gather else df
        if order:
            output_df = output_df.sortWithinPartitions(*self.by, *order)
        return output_df.write.partitionBy(*self.by).parquet

    def _next_run(self) -> int:
        return max(self._runs(), default=0) + 1

    def _commit(
        self,
        run: int,
        parts: Collection[Partition],
        keep: Collection[Partition],
        notes: dict | None,
        schema: StructType | None,
    ) -> None:
        written_folders = dict.fromkeys(parts)
        for folder in self._folder.find(_run_name(run) + "/*=*" * len(self.by)):
            written_folders[_parse_partition_path(folder)] = folder
        entries = {
            part: entry for part, entry in self._entries().items() if part in keep
        }
        for part, folder in written_folders.items():
            entries[part] = {"part": part, "run": run, "folder": folder}

        manifest = {"run": run, "by": list(self.by), "notes": notes or {}}
        manifest["parts"] = [entries[part] for part in sorted(entries)]
        if schema is not None:
            manifest["schema"] = schema.jsonValue()
        self._folder.write_text(f"{_run_name(run)}/{MANIFEST}", json.dumps(manifest))
        self._manifest = manifest

    def _entries(self) -> dict[Partition, dict]:
        return {
            tuple(entry["part"]): entry for entry in self._manifest.get("parts", ())
        }

    def _runs(self) -> list[int]:
        return [int(name.removeprefix("run=")) for name in self._folder.find("run=*")]


def _run_name(run: int) -> str:
    return f"run={run:08d}"


def _parse_partition_path(folder: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple("" if value == _HIVE_DEFAULT_PARTITION else value for value in values)
