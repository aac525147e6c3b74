"""Read and write per-sample allele counts as ``.frq.count`` files or derived three-column TSVs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.keys import contig_sort_key, key_position
from raresift.sources.lines import (
    Paths,
    is_chromosome_file,
    read_lines,
    extract_sample_id,
    split_tabs,
)
from raresift.sources.ordered_files import write_ordered_lines
from raresift.sources.tsv import NULL_TEXT, read_by_position, write_single_tsv

COUNT_FILE_GLOB = "*.{count,count.gz,txt,txt.gz}"
COUNT_FILE_HEADER = "CHROM\tPOS\tN_ALLELES\tN_CHR\t{ALLELE:COUNT}"

# Maps internal column names to the header names in the three-column files.
SAMPLE_COUNT_COLUMN_MAP = {
    "variant_key": "key",
    "sample_id": "ID",
    "alt_count": "ALTcount",
}


def parse_frq_counts(lines: DataFrame) -> DataFrame:
    """Parse lines into four fixed fields, keeping the variable-length remainder in ``counts``."""
    line = F.col("line")
    tab_delimited = F.regexp_replace(
        line, r"^\s*" + r"(\S+)\s+" * 4, "$1\t$2\t$3\t$4\t"
    )
    return (
        lines.withColumn(
            "line", F.when(line.contains(" "), tab_delimited).otherwise(line)
        )
        .transform(
            split_tabs, ("chrom", "pos", "n_alleles", "n_chr", "counts"), keep_rest=True
        )
        .select(
            extract_sample_id(F.col("file")).alias("sample_id"),
            "chrom",
            F.col("pos").try_cast("long"),
            F.col("n_alleles").try_cast("int"),
            F.col("n_chr").try_cast("int"),
            "counts",
            "written_at",
        )
        .dropna(subset=["pos"])
    )


def read_frq_counts(
    spark: SparkSession, paths: Paths, chromosomes: Sequence[str] | None = None
) -> DataFrame:
    """Read ``.frq.count`` files named by sample, skipping their ``CHROM`` header lines."""
    return parse_frq_counts(read_lines(spark, paths, COUNT_FILE_GLOB, chromosomes))


def write_frq_counts(counts: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write ``alleles`` and ``copies`` to one ``.frq.count`` file per group, sorted by position."""
    allele_counts = F.zip_with(
        "alleles", "copies", lambda allele, n: F.concat_ws(":", allele, n)
    )
    line = F.concat_ws("\t", "chrom", "pos", "n_alleles", "n_chr", allele_counts)
    lines = counts.select(
        *by, contig_sort_key(F.col("chrom")).alias("contig"), "pos", line.alias("line")
    )
    headers = (
        counts.select(*by).distinct().withColumn("header", F.lit(COUNT_FILE_HEADER))
    )
    name_template = ".".join(f"{{{column}}}" for column in by) + ".frq.count"
    write_ordered_lines(
        lines, path, by, ["contig", "pos", "line"], headers, name_template
    )


def read_sample_counts(
    spark: SparkSession, paths: Paths, chromosomes: Sequence[str] | None = None
) -> DataFrame:
    """Read variant key, sample and count from ``<sample>.<chrom>_counts.tsv`` files with headers.

    Counts may be formatted as ``1.0``, and rows with an ``NA`` count are skipped. Any other row
    without a key, sample and integer count raises an error, since skipping it could lose a carrier.
    """
    schema = ", ".join(f"{name} string" for name in SAMPLE_COUNT_COLUMN_MAP)
    counts = read_by_position(spark, paths, schema, "*.{tsv,tsv.gz,tsv.bgz}")
    if chromosomes is not None:
        counts = counts.filter(is_chromosome_file(chromosomes))
    raw_count = F.coalesce("alt_count", F.lit(""))
    count = raw_count.try_cast("double").try_cast("int")
    is_valid = (raw_count.try_cast("double") == count) & F.concat(
        "variant_key", "sample_id"
    ).isNotNull()
    error_message = F.concat_ws(
        " ", F.lit("Bad count line in"), "_metadata.file_path", *counts.columns
    )
    return counts.filter(
        ~raw_count.isin(NULL_TEXT, "alt_count", SAMPLE_COUNT_COLUMN_MAP["alt_count"])
    ).select(
        "variant_key",
        "sample_id",
        F.when(is_valid, count)
        .otherwise(F.raise_error(error_message))
        .alias("alt_count"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )


def write_sample_counts(counts: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write one ``<sample>.<chrom>_counts.tsv`` for each ``sample_id`` and ``chrom``."""
    output_cols = (
        F.col(name).alias(header) for name, header in SAMPLE_COUNT_COLUMN_MAP.items()
    )
    sort_cols = [key_position(F.col("key"))]
    name_template = "{sample_id}.{chrom}_counts.tsv"
    write_single_tsv(
        counts.select(*by, *output_cols), path, by, name=name_template, order=sort_cols
    )
