"""Read plain or gzipped text files as DataFrames of lines, recording line order in columns."""

import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from raresift.operators.joins import measured_join
from raresift.sources.store import StoredTable

Paths = str | os.PathLike | Sequence[str | os.PathLike]

_GLOB_CHARACTERS = re.compile(r"[*?\[{]")
_CHROMOSOME_NAMES = r"\d\d?|[XYM]|MT"

# Suffixes after the sample ID in a file name: an optional chromosome, then the extensions.
_EXTENSIONS = (
    r"(?i:(?:\.(?:sorted|vep|frq|count|fastq|fq|sam|vcf|jsonl?|tsv|txt|gz))+)\z"
)
NAMED_CHROMOSOME = rf"\.chr(?:{_CHROMOSOME_NAMES})[._]"
ANY_CHROMOSOME = rf"\.(?:chr)?(?:{_CHROMOSOME_NAMES})[._]"

FILE_PATH = "_metadata.file_path"

# The low bits of monotonically_increasing_id() hold the row number within a task.
_IDS_PER_TASK = 2**33
_IDS_PER_SPLIT = 2**36


def path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list of strings."""
    return [
        os.fspath(p)
        for p in ([paths] if isinstance(paths, str | os.PathLike) else paths)
    ]


def input_paths(spark: SparkSession, paths: Paths) -> list[str]:
    """Resolve input paths, expanding an earlier job's output folder to its current data."""
    resolved = []
    for path in path_list(paths):
        _check_extension(path)
        table = None if _GLOB_CHARACTERS.search(path) else StoredTable(spark, path)
        resolved.extend(table.roots() if table and table.run else [path])
    return resolved


def _check_extension(path: str) -> None:
    if path.endswith(".bgz"):
        raise ValueError(
            f"Spark would not decompress {path}; give it the extension .gz."
        )


def load_files(
    spark: SparkSession, reader: DataFrameReader, paths: Paths, name_glob: str = "*"
) -> DataFrame:
    """Recursively load the files matching ``name_glob``, raising if none are found."""
    resolved = input_paths(spark, paths)
    df = reader.options(recursiveFileLookup=True, pathGlobFilter=name_glob).load(
        resolved
    )
    files = df.inputFiles()
    if resolved and not files:
        raise FileNotFoundError(f"{paths} holds no file named {name_glob}.")
    for path in files:
        _check_extension(path)
    return df


def extract_sample_id(path: Column, suffix_pattern: str = ANY_CHROMOSOME) -> Column:
    """Extract the sample ID from a ``sample_id=`` folder, falling back to the file name.

    The name is truncated at the last match of ``suffix_pattern``, or else at its known extensions.
    Other dots are preserved, so ``FAM1.mother.sam`` and ``FAM1.child.sam`` get distinct IDs.
    """
    from_dir = F.substring_index(F.substring_index(path, "sample_id=", -1), "/", 1)
    pattern = rf"^(?:.+(?={suffix_pattern})|.+?(?={_EXTENSIONS})|.*)"
    from_name = F.regexp_extract(F.substring_index(path, "/", -1), pattern, 0)
    return _unescape(
        F.when(path.contains("sample_id="), _unescape(from_dir)).otherwise(from_name)
    )


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def is_chromosome_file(chromosomes: Sequence[str]) -> Column:
    """Build a scan predicate that prunes files named after other chromosomes."""

    def path_matches(names: str) -> Column:
        file_name_pattern = rf"chr(?:{names})(?:_counts)?\.|\.(?:{names})_counts\."
        pattern = rf"chrom=(?:chr)?(?:{names})/|(?:{file_name_pattern})[^/]*\z"
        return F.col(FILE_PATH).rlike(pattern)

    selected_pattern = "|".join(
        re.escape(name.removeprefix("chr")) for name in chromosomes
    )
    return path_matches(selected_pattern) | ~path_matches(_CHROMOSOME_NAMES)


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Select each line of a text scan or stream with its file, split offset and modified time."""
    return df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_modification_time AS written_at",
        "value AS line",
    )


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List each ``file`` and its ``length`` in bytes without opening it."""
    files = load_files(spark, spark.read.format("binaryFile"), paths)
    return files.select(F.col(FILE_PATH).alias("file"), "length")


def read_lines(
    spark: SparkSession,
    paths: Paths,
    name_glob: str = "*",
    chromosomes: Sequence[str] | None = None,
    is_wanted: Column | None = None,
) -> DataFrame:
    """Read all lines of the files, in no particular order.

    Files named after chromosomes outside ``chromosomes``, or whose :data:`FILE_PATH` fails the
    ``is_wanted`` predicate, are pruned without being opened.
    """
    df = load_files(spark, spark.read.format("text"), paths, name_glob)
    if chromosomes is not None:
        df = df.filter(is_chromosome_file(chromosomes))
    return with_file_metadata(df if is_wanted is None else df.filter(is_wanted))


def ordered_lines(spark: SparkSession, paths: Paths, **selection: object) -> DataFrame:
    """Read lines as in :func:`read_lines`, adding a ``line_id`` in file name and line order.

    Each ID combines the split's rank with the line's position in that split. IDs have gaps, but
    need no extra pass over the data and are stable across scans and file selections.
    """
    split_bytes = _split_bytes(spark)
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    split_offset = F.zeroifnull(
        F.expr(f"sum(length div {split_bytes} + 1)").over(preceding_files)
    )
    files = list_files(spark, paths).select("file", split_offset.alias("first_split"))
    return measured_join(
        _read_lines_with_position(spark, paths, **selection), files, ["file"]
    ).selectExpr(
        "file",
        "written_at",
        f"(first_split + split_start div {split_bytes}) * {_IDS_PER_SPLIT} + place AS line_id",
        "line",
    )


def numbered_lines(spark: SparkSession, paths: Paths, **selection: object) -> DataFrame:
    """Read lines as in :func:`read_lines`, adding a per-file ``line_no`` and a global ``line_id``.

    Files are ordered by name. Unlike :func:`ordered_lines`, the numbering is consecutive, which
    takes an extra pass to count lines per split. The lines are neither persisted nor sorted.
    """
    lines = _read_lines_with_position(spark, paths, **selection)
    split_keys = ["file", "split_start"]
    last_no = F.sum("count").over(Window.partitionBy("file").orderBy("split_start"))
    last_id = F.sum("count").over(Window.orderBy(*split_keys))
    splits = (
        lines.groupBy(*split_keys)
        .count()
        .withColumns({"last_no": last_no, "last_id": last_id})
    )
    return measured_join(lines, splits, split_keys).selectExpr(
        "file",
        "written_at",
        "last_no - count + place AS line_no",
        "last_id - count + place AS line_id",
        "line",
    )


def _split_bytes(spark: SparkSession) -> int:
    return spark._jconf.filesMaxPartitionBytes()


def _read_lines_with_position(
    spark: SparkSession, paths: Paths, **selection: object
) -> DataFrame:
    """Read lines with ``place``, their deterministic 1-based position within the split.

    Spark splits and bin-packs files based on the available cores, which can vary. A scan uses the
    config of the session that created it, so this one runs in a separate session with fixed-size
    splits and one task per split. The union rebinds the result to the caller's session.
    """
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    for name in ("maxPartitionBytes", "openCostInBytes"):
        scan_session.conf.set(f"spark.sql.files.{name}", str(_split_bytes(spark)))
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    partition_offset = F.spark_partition_id().cast("long") * _IDS_PER_TASK
    position = F.monotonically_increasing_id() - partition_offset + 1
    lines = read_lines(scan_session, paths, **selection).withColumn("place", position)
    return spark.createDataFrame([], lines.schema).limit(0).union(lines)


def split_tabs(
    lines: DataFrame, names: Sequence[str], keep_rest: bool = False
) -> DataFrame:
    """Replace ``line`` with its tab-separated fields, named in order. Missing fields are null.

    Extra fields are dropped, or left in the last column if ``keep_rest`` is set.
    """
    other_columns = [name for name in lines.columns if name not in ("line", *names)]
    fields = F.split("line", "\t", len(names) if keep_rest else -1)
    return lines.withColumn("_fields", fields).selectExpr(
        *other_columns,
        *(f"get(_fields, {index}) AS `{name}`" for index, name in enumerate(names)),
    )
