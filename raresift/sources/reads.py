"""I/O for sequencing reads: unaligned reads in FASTQ files and alignments in SAM files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.operators.joins import measured_join
from raresift.sources.headers import (
    DECLARATION_COLUMNS,
    DeclarationProvider,
    merge_header_lines,
    parse_sam_declarations,
)
from raresift.sources.lines import (
    FILE_PATH,
    NAMED_CHROMOSOME,
    Paths,
    numbered_lines,
    ordered_lines,
    read_lines,
    extract_sample_id,
    split_tabs,
)
from raresift.sources.ordered_files import write_ordered_lines
from raresift.workspace import checkpoint

SAM_FIELDS = tuple(
    "qname flag rname pos mapq cigar rnext pnext tlen seq qual tags".split()
)
CONTIG_LINE = "@SQ\tSN:%s\tLN:%d"
READ_GROUP_LINE = "@RG\tID:%1$s\tSM:%1$s"

_SAM_NUMBERS = {
    "flag": "int",
    "pos": "long",
    "mapq": "int",
    "pnext": "long",
    "tlen": "long",
}
_SORTED_LINE = "@HD\tVN:1.6\tSO:coordinate"

# Suffix that sequencers append to the sample ID in file names, as in S_R1 or S_S3_L002_R2_001.
_LANE_AND_MATE_SUFFIX = r"(?:(?:_S\d+)?_L\d{3})?[._]R[12](?:_\d{3})?\z"
_LANE = r"(?:lane=|_L)(\d{1,9})(?:/|_R[12][^/]*\z)"
_NEVER_MATCH = "(?!)"


def _parse_read_groups(lines: DataFrame) -> DataFrame:
    """Return ``file``, ``read_group`` and ``sample_id`` for each ``@RG`` line with a sample."""

    def extract_tag(tag: str) -> Column:
        return F.regexp_extract("line", rf"\t{tag}:([^\t]*)", 1)

    return (
        lines.filter(F.col("line").startswith("@RG\t") & (extract_tag("SM") != ""))
        .groupBy("file", extract_tag("ID").alias("read_group"))
        .agg(F.min(extract_tag("SM")).alias("sample_id"))
    )


def sample_id_from_file_name(path_col: str = "file") -> Column:
    """Extract the sample ID from a file name. A bare number is part of the ID, as in ``F.1``."""
    return extract_sample_id(F.col(path_col), NAMED_CHROMOSOME)


def parse_sam(lines: DataFrame) -> DataFrame:
    """Parse alignments from ordered lines, leaving the optional fields unsplit in ``tags``.

    A read's sample ID comes from its file's ``@RG`` lines. If they declare several samples, it is
    resolved by read group; if they declare none, it falls back to the file name.
    """
    samples = (
        _parse_read_groups(lines)
        .groupBy("file")
        .agg(
            F.expr("map_from_entries(collect_list((read_group, sample_id))) AS groups")
        )
        .withColumn("named", F.array_distinct(F.map_values("groups")))
    )
    read_group = F.regexp_extract("tags", r"(?:^|\t)RG:Z:([^\t]*)", 1)
    error_msg = F.format_string(
        "%s has several samples, but read %s has none.", "file", "qname"
    )
    sample = (
        F.when(F.col("named").isNull(), sample_id_from_file_name())
        .when(F.size("named") == 1, F.get("named", 0))
        .otherwise(
            F.coalesce(F.try_element_at("groups", read_group), F.raise_error(error_msg))
        )
    )
    records = lines.filter(~F.col("line").startswith("@") & (F.col("line") != ""))
    return (
        measured_join(
            split_tabs(records, SAM_FIELDS, keep_rest=True), samples, ["file"], "left"
        )
        .select(
            F.col("line_id").alias("read_id"), sample.alias("sample_id"), *SAM_FIELDS
        )
        .withColumns(
            {name: F.col(name).try_cast(dtype) for name, dtype in _SAM_NUMBERS.items()}
        )
    )


def read_alignments(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read alignments from SAM files; ``read_id`` follows file and line order."""
    return parse_sam(ordered_lines(spark, paths))


def parse_sample_declarations(lines: DataFrame) -> DataFrame:
    """Parse header declarations from ordered lines for each ``sample_id`` in their file."""
    samples = _parse_read_groups(lines).select("file", "sample_id").distinct()
    sample_tag = F.regexp_extract("line", r"^@RG.*\tSM:([^\t]*)", 1)
    return (
        parse_sam_declarations(lines.withColumnRenamed("line_id", "place"))
        .join(samples, "file", "left")
        .filter((sample_tag == "") | (sample_tag == F.col("sample_id")))
        .select(
            F.coalesce("sample_id", sample_id_from_file_name()).alias("sample_id"),
            *DECLARATION_COLUMNS,
        )
    )


def write_sam(
    alignments: DataFrame,
    path: str,
    by: Sequence[str] = ("sample_id",),
    get_declarations: DeclarationProvider | None = None,
) -> None:
    """Write each sample's alignments as one gzipped SAM file, ordered by ``sort_rank``.

    Samples without a declared read group get a default one named after the sample.
    """
    lines = alignments.select(
        *by, "sort_rank", F.concat_ws("\t", *SAM_FIELDS).alias("line")
    )
    files = checkpoint(alignments.select(*by).distinct())
    if get_declarations:
        declared = merge_header_lines(
            get_declarations(files.select("sample_id").distinct()), ["sample_id"]
        )
        files = files.join(declared, "sample_id", "left")
    else:
        files = files.withColumn("declared", F.lit(None).cast("array<string>"))
    has_group = F.exists("declared", lambda line: line.rlike(r"^@RG.*\tSM:"))
    default_group = F.when(has_group, None).otherwise(
        F.format_string(READ_GROUP_LINE, "sample_id")
    )
    header = F.concat_ws("\n", F.lit(_SORTED_LINE), "declared", default_group).alias(
        "header"
    )
    headers = checkpoint(files.select(*by, header))
    write_ordered_lines(lines, path, by, ["sort_rank"], headers, "{sample_id}.sam.gz")


def _fastq_sample(path_col: str) -> Column:
    return F.regexp_replace(
        extract_sample_id(F.col(path_col), _NEVER_MATCH), _LANE_AND_MATE_SUFFIX, ""
    )


def read_fastq(
    spark: SparkSession, paths: Paths, samples: Sequence[str] | None = None
) -> DataFrame:
    """Read one row per four-line FASTQ record, unmodified, taking sample and lane from the path."""

    def get_record_line(position: int) -> Column:
        return F.expr(f"max(if(line_no - 4 * record_no = {position}, line, null))")

    file_filter = None if samples is None else _fastq_sample(FILE_PATH).isin(*samples)
    sample = _fastq_sample("file")
    lane = F.coalesce(F.regexp_extract("file", _LANE, 1).try_cast("int"), F.lit(1))
    return (
        numbered_lines(spark, paths, is_wanted=file_filter)
        .filter(F.col("line") != "")
        .withColumn("record_no", F.expr("(line_no - 1) div 4"))
        .groupBy("file", "record_no")
        .agg(
            F.min("line_id").alias("fastq_id"),
            F.regexp_extract(get_record_line(1), r"(?s)^@(.*)", 1).alias("qname"),
            get_record_line(2).alias("seq"),
            get_record_line(4).alias("qual"),
        )
        .select(
            "fastq_id",
            sample.alias("sample_id"),
            lane.alias("lane"),
            "qname",
            "seq",
            "qual",
        )
    )


def read_paired_fastq(
    spark: SparkSession,
    r1_paths: Paths,
    r2_paths: Paths,
    samples: Sequence[str] | None = None,
) -> DataFrame:
    """Read paired-end FASTQ files, adding a ``mate`` column. Each lane needs an R1 and R2 file."""
    n_r1, n_r2 = (
        len(read_lines(spark, paths).inputFiles()) for paths in (r1_paths, r2_paths)
    )
    if n_r1 != n_r2:
        raise ValueError(
            f"Read files come in pairs, but there are {n_r1} of first "
            f"and {n_r2} of second reads."
        )
    r1_reads, r2_reads = (
        read_fastq(spark, paths, samples).withColumns(
            {"fastq_id": F.col("fastq_id") * 2 + mate, "mate": F.lit(mate)}
        )
        for mate, paths in enumerate((r1_paths, r2_paths), start=1)
    )
    columns = ("fastq_id", "sample_id", "lane", "mate", "qname", "seq", "qual")
    return r1_reads.unionByName(r2_reads).select(*columns)
