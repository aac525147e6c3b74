"""Streaming file sources for a study and the shared runner for streaming queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from raresift.operators.calls import single_sample_calls
from raresift.operators.normalize import VARIANT
from raresift.schemas import TABLES
from raresift.sources.counts import COUNT_FILE_GLOB, parse_frq_counts
from raresift.sources.lines import Paths, path_list, split_tabs, with_file_metadata
from raresift.sources.study import RAW_ORIGIN, Study
from raresift.sources.tsv import union_by_name
from raresift.sources.vcf import FIELDS

# Prevent files from being split across tasks, as :func:`read_call_stream` requires for text input.
WHOLE_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        poll_every: Interval, such as ``"5 minutes"``, at which to poll for files until stopped.
            If unset, the job processes all available files and exits.
    """

    files_per_batch: int = 1000
    poll_every: str | None = None


def _create_stream_reader(study: Study, pace: Pace) -> DataStreamReader:
    # With the default maxFileAge, Spark would ignore new files with a week-old modification time.
    options = {"maxFilesPerTrigger": pace.files_per_batch, "maxFileAge": "36500d"}
    return study.spark.readStream.options(**options)


def read_table_stream(study: Study, name: str, pace: Pace) -> DataFrame:
    """Read a Parquet table as a file stream."""
    if study.files.tables is None:
        raise ValueError(f"No input for {name}: give its files or a folder of tables.")
    # Use a glob so that the path can match either a single file or a directory.
    path = f"{study.files.tables}/{{{name}.parquet}}"
    return _create_stream_reader(study, pace).schema(TABLES[name]).parquet(path)


def read_line_stream(
    study: Study, paths: Paths, pace: Pace, name_glob: str = "*"
) -> DataFrame:
    """Read text files as a stream of lines."""
    reader = _create_stream_reader(study, pace).options(
        recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    return union_by_name(
        [with_file_metadata(reader.text(path)) for path in path_list(paths)]
    )


def read_count_line_stream(study: Study, pace: Pace) -> DataFrame:
    """Stream the samples' allele count lines, which have a variable number of fields."""
    if study.files.count_lines:
        lines = read_line_stream(study, study.files.count_lines, pace, COUNT_FILE_GLOB)
        return parse_frq_counts(lines)
    return read_table_stream(study, "allele_counts", pace)


def read_call_stream(study: Study, pace: Pace) -> DataFrame:
    """Stream the ``sample_id``, variant and ``qual`` of the samples' raw calls."""
    if study.files.sample_vcfs:
        lines = read_line_stream(study, study.files.sample_vcfs, pace)
        fields_df = split_tabs(lines, (*FIELDS, "call")).drop(
            "rsid", "filters", "info", "format_keys"
        )
        calls = (
            fields_df.mapInArrow(
                _assign_sample_ids, f"{fields_df.schema.toDDL()}, sample_id string"
            )
            .withColumn("pos", F.col("pos").try_cast("long"))
            .dropna(subset=["pos", "call"])
        )
    else:
        records = read_table_stream(study, "vcf_records", pace)
        calls = single_sample_calls(records.filter(F.col("origin") == RAW_ORIGIN))
    return calls.select("sample_id", *VARIANT, "qual", "written_at")


def _assign_sample_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each record the first sample ID in its file's header.

    The header and records of a file must be read by the same task.
    """
    sample_by_file: dict[str, str] = {}
    for batch in batches:
        headers = batch.filter(pc.equal(batch["chrom"], "#CHROM"))
        sample_by_file |= zip(headers["file"].to_pylist(), headers["call"].to_pylist())
        records = batch.filter(pc.match_substring_regex(batch["chrom"], "^[^#]"))
        file_indexes = pc.index_in(
            records["file"], pa.array(list(sample_by_file), pa.string())
        )
        if file_indexes.null_count:
            raise ValueError(
                f"{records['file'].filter(file_indexes.is_null())[0]} has no #CHROM line."
            )
        sample_ids = pa.array(list(sample_by_file.values()), pa.string())
        yield records.append_column("sample_id", sample_ids.take(file_indexes))


def run_stream(writer: DataStreamWriter, checkpoint_dir: str, pace: Pace) -> None:
    """Run a streaming query, resuming from the checkpoint in ``checkpoint_dir``."""
    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
