"""Write a single sorted text file of any size per group, for tools outside Spark."""

import gzip
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.sources.filesystem import Folder
from raresift.workspace import temporary_folder

# A gzip member under 16 MiB ends with a zero byte: the most significant byte of its length.
_BLOCK_BYTES = 2**20
_SAMPLED_CHARS = 128


def write_ordered_lines(
    lines: DataFrame,
    path: str,
    by: Sequence[str],
    order: Sequence[str],
    headers: DataFrame | None = None,
    name: str = "lines.txt",
) -> None:
    """Write the ``line`` column as one sorted file per group, preceded by the group's ``header``.

    Each file is written to its group's folder as ``name``, a format string that may reference the
    ``by`` columns. It is gzipped if the name ends with ``.gz``.

    Large groups are range-partitioned to sort, compress and write in parallel, and the file system
    concatenates the part files. If it cannot, the encoded bytes are copied instead: from the part
    files for ungrouped output, or in parallel, with one task per group, for grouped output.
    """
    df = lines.select(
        *dict.fromkeys((*by, *order, "line")), F.lit(True).alias("_is_body")
    )
    if headers is not None:
        df = df.unionByName(
            headers.selectExpr(*by, "header AS line"), allowMissingColumns=True
        )
    sort_key = [*by, "_is_body", *order]
    sorted_df = (
        df.repartitionByRange(*_range_key(sort_key))
        .sortWithinPartitions(*sort_key)
        .select(
            *by,
            F.xxhash64(F.lit(0), *by).alias("_group"),
            F.monotonically_increasing_id().alias("_place"),
            F.concat_ws("", "line", F.lit("\n")).cast("binary").alias("_bytes"),
        )
    )
    is_gzipped = name.endswith(".gz")
    blocks = sorted_df.mapInArrow(
        partial(_lines_to_blocks, is_gzipped), sorted_df.schema
    )
    spark = lines.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(f"{path} already exists.")
    with temporary_folder(spark, "ordered-parts") as staging_path:
        staging = Folder(spark, staging_path)
        if not by or folder.can_concat(staging):
            for partition_dirs, files in _write_part_files(
                blocks, staging, by, is_gzipped
            ).items():
                folder.join(staging, files, _file_name(partition_dirs, name))
            folder.write_text("_SUCCESS", "")
            return
    # An explicit partition count keeps many small files from being coalesced into a single task.
    by_group = blocks.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *by
    )
    for partition_dirs, [part_file] in _write_part_files(
        by_group, folder, by, is_gzipped
    ).items():
        folder.rename(part_file, _file_name(partition_dirs, name))


def _range_key(sort_key: Sequence[str]) -> Sequence[Column | str]:
    """Truncate the sort key at a ``line`` prefix, since Spark collects thousands of range keys."""
    if "line" not in sort_key:
        return sort_key
    return [*sort_key[: sort_key.index("line")], F.substring("line", 1, _SAMPLED_CHARS)]


def _write_part_files(
    blocks: DataFrame, folder: Folder, by: Sequence[str], is_gzipped: bool
) -> dict[tuple[str, ...], list[str]]:
    """Write each task's blocks and return the part files per group folder, in task order."""
    # The writer would otherwise sort by the partition columns only.
    sorted_df = blocks.sortWithinPartitions(*by, "_place") if by else blocks
    (
        sorted_df.select(*by, F.col("_bytes").cast("string"))
        .write.partitionBy(*by)
        .option("maxRecordsPerFile", 0)
        .text(folder.path, lineSep="\0" if is_gzipped else "\n")
    )
    part_files = folder.find("*=*/" * len(by) + "part-*")
    files_by_group = {}
    for part_file in sorted(
        part_files, key=lambda path: int(path.split("/")[-1].split("-")[1])
    ):
        files_by_group.setdefault(tuple(part_file.split("/")[:-1]), []).append(
            part_file
        )
    return files_by_group


def _lines_to_blocks(
    is_gzipped: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into blocks, dropping the last byte, which the writer's lineSep restores."""
    for batch in batches:
        lines = batch["_bytes"]
        groups = batch["_group"].to_numpy()
        block_ids = (
            np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64)
            // _BLOCK_BYTES
        )
        splits = (
            np.flatnonzero(
                (groups[1:] != groups[:-1]) | (block_ids[1:] != block_ids[:-1])
            )
            + 1
        )
        offsets = np.concatenate(([0], splits, [len(batch)])).astype(np.int32)
        blocks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), b""
        ).to_pylist()
        payloads = [
            (_gzip_block(block) if is_gzipped else block)[:-1] for block in blocks
        ]
        first_rows = batch.drop_columns(["_bytes"]).take(offsets[:-1])
        yield first_rows.append_column("_bytes", pa.array(payloads, pa.binary()))


def _gzip_block(block: bytes) -> bytes:
    bounds = pairwise(range(0, len(block) + 2 * _BLOCK_BYTES, 2 * _BLOCK_BYTES))
    return b"".join(
        gzip.compress(block[start:end], 6, mtime=0) for start, end in bounds
    )


def _file_name(partition_dirs: Sequence[str], name: str) -> str:
    file_name = name.format_map(
        dict(segment.split("=", 1) for segment in partition_dirs)
    )
    # Spark would skip a file whose name begins with a dot or an underscore.
    return "/".join((*partition_dirs, file_name.lstrip("._")))
