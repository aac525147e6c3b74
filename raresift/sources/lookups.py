"""Readers for rosters, gene evidence, score files, shared segments and other lookup data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.text import finite_decimal, whole_number
from raresift.sources.lines import (
    Paths,
    input_paths,
    numbered_lines,
    ordered_lines,
    read_lines,
    split_tabs,
)
from raresift.sources.tsv import read_by_position, read_tsv_tree, cast_columns

SCORE_SETS = ("cadd", "fathmm_noncoding", "fathmm_coding")

_SEGMENT_FIELDS = """
    id1 string, hapid1 int, id2 string, hapid2 int, chrom string, start_pos long, end_pos long,
    lod double, cm double"""


def read_roster(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one ``sample_id`` per line, dropping blanks and duplicates."""
    ids = read_lines(spark, paths).select(F.trim("line").alias("sample_id"))
    return ids.filter(F.col("sample_id") != "").distinct()


def read_categories(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each sample's clinical category from a headerless table."""
    return read_by_position(
        spark, paths, "sample_id string, category string"
    ).distinct()


def read_segments(spark: SparkSession, paths: Paths, kind: str) -> DataFrame:
    """Read headerless identity-by-descent segments: ``hbd`` in one sample, ``ibd`` between two."""
    return read_by_position(spark, paths, _SEGMENT_FIELDS).withColumn(
        "kind", F.lit(kind)
    )


def read_pli(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a constraint table and return the maximum ``pLI`` per ``transcript``."""
    raw_df = read_tsv_tree(spark, paths, "transcript")
    scores = cast_columns(raw_df, {"transcript": "string", "pli": "string"})
    return scores.groupBy("transcript").agg(
        F.max(finite_decimal(F.col("pli"))).alias("pli")
    )


def read_gene_lists(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read gene IDs and list names by column position, ignoring the names in the header row."""
    entries = read_by_position(
        spark, paths, "ensid string, gene_type string", header=True
    )
    return entries.dropna(subset=["gene_type"])


def read_gene_matrix(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read gene IDs with one 0/1 column per list and unpivot to ``(ensid, gene_type)`` rows."""
    matrix = spark.read.options(sep="\t", header=True, quote="").csv(
        input_paths(spark, paths)
    )
    names = [name.strip() for name in matrix.columns[1:]]
    flag_columns = [f"`{name}`" for name in names if name != "sum_genes"]
    return (
        matrix.toDF("ensid", *names)
        .unpivot("ensid", flag_columns, "gene_type", "flag")
        .filter(F.col("flag").try_cast("double") > 0)
        .drop("flag")
    )


def read_candidate_genes(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the ``Gene`` column of a candidate gene list with a header row."""
    return read_tsv_tree(spark, paths, "gene").select("gene")


def read_lookup_lines(spark: SparkSession, paths: Paths, file_name: str) -> DataFrame:
    """Read numbered lines from an order-sensitive file, such as the consequence terms."""
    return numbered_lines(spark, paths).select(
        "line_id", F.lit(file_name).alias("file_name"), F.col("line").alias("line_text")
    )


def read_score_table(spark: SparkSession, paths: Paths, score_set: str) -> DataFrame:
    """Read six-field CADD or five-field FATHMM-XF files; ``line_id`` is in file and line order."""
    return parse_scores(ordered_lines(spark, paths), score_set)


def parse_scores(lines: DataFrame, score_set: str) -> DataFrame:
    """Parse scores from ordered lines. Lines without a position are skipped as headers."""
    return (
        lines.select("line_id", F.lit(score_set).alias("score_set"), "line")
        .transform(split_tabs, ("chrom", "pos", "ref", "alt", "score", "phred"))
        .withColumns(
            {
                "pos": whole_number(F.col("pos")),
                "score": finite_decimal(F.col("score")),
                "phred": finite_decimal(F.col("phred")),
            }
        )
        .dropna(subset=["pos", "alt"])
    )


def read_regions(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read BED regions, numbered by line. Lines missing a start or end are skipped as headers."""
    return (
        numbered_lines(spark, paths)
        .filter(~F.col("line").startswith("#"))
        .selectExpr("line_id AS region_id", "line")
        .transform(split_tabs, ("chrom", "bed_start", "bed_end", "region_name"))
        .withColumns(
            {name: whole_number(F.col(name)) for name in ("bed_start", "bed_end")}
        )
        .dropna(subset=["bed_start", "bed_end"])
    )


def read_contigs(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read contig names and lengths from the first two columns of a genome index."""
    fields = split_tabs(numbered_lines(spark, paths), ("chrom", "n_bases"))
    return fields.selectExpr(
        "chrom", "int(line_id) AS contig_no", "try_cast(n_bases AS long) AS n_bases"
    ).dropna()
