"""Readers for VEP tabular and JSON output, and for the result files derived from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.keys import key_chrom, strip_chr
from raresift.functions.labels import NEVER_OBSERVED
from raresift.schemas import CALL_TYPES, SCORED_TYPES
from raresift.settings import CORE_GENE_LISTS
from raresift.sources.lines import FILE_PATH, Paths, ordered_lines, extract_sample_id
from raresift.sources.tsv import read_tsv_tree, cast_columns

# Maps legacy column names in call files to internal names.
LEGACY_CALL_COLUMN_MAP = {
    "ID": "sample_id",
    "ALTcount": "alt_count",
    "pLIscore": "pli_score",
    "caddPercent": "cadd_percent",
    "sumGene": "sum_genes",
    "sumGenes": "sum_genes",
    "rare01": "rare1",
    "rare05": "rare2",
    "GrandMean": "grand_mean",
}

# Columns of an exported call table, in order. The gene list flags follow the pLI score.
EXPORTED_EFFECT_COLUMNS = """
    Uploaded_variation Location Allele Gene Feature Feature_type Consequence cDNA_position
    CDS_position Protein_position Amino_acids Codons Existing_variation IMPACT SYMBOL STRAND SIFT
    PolyPhen EXON MAX_AF CADD_RAW CADD_PHRED pLIscore
""".split()
EXPORTED_LABEL_COLUMNS = "sumGenes index_x rare1 rare2 caddPercent".split()
EXPORTED_CARRIER_NAMES = "ID ALTcount GrandMean".split()

# Maps legacy column names in per-sample score files to internal names.
LEGACY_SCORED_NAMES = {
    "sample": "sample_id",
    "type": "element_type",
    "csqCount": "csq_count",
    "id": "rsid",
    "soScore": "so_score",
    "sumGene": "sum_genes",
    "fathmm-xf": "fathmm_noncoding",
    "fathmm-xfCoding": "fathmm_coding",
}

_TSV_GLOB = "*.{tsv,tsv.gz}"


def read_vep_table(
    spark: SparkSession, paths: Paths, chromosomes: Sequence[str] | None = None
) -> DataFrame:
    """Read VEP tables as string columns with lowercased header names.

    The ``##`` preamble and the header's leading ``#`` are optional.
    """
    return read_tsv_tree(
        spark, paths, "uploaded_variation", chromosomes=chromosomes
    ).drop("file")


def read_vep_json(
    spark: SparkSession, paths: Paths, samples: Sequence[str] | None = None
) -> DataFrame:
    """Read JSON Lines files named by sample, keeping each document as an unparsed string."""
    sample_filter = (
        None if samples is None else extract_sample_id(F.col(FILE_PATH)).isin(*samples)
    )
    return (
        ordered_lines(spark, paths, is_wanted=sample_filter)
        .filter(F.trim("line") != "")
        .select("line_id", extract_sample_id(F.col("file")), "line")
        .toDF("doc_id", "sample_id", "doc")
    )


def read_calls(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read prioritized call files (e.g. one per chromosome) with current or legacy column names."""
    raw_df = read_tsv_tree(spark, paths, "index_x", older_names=LEGACY_CALL_COLUMN_MAP)
    return cast_columns(
        _with_fallback(raw_df, "chrom", key_chrom(strip_chr(F.col("index_x")))),
        CALL_TYPES,
        optional=("rare1", "cadd_percent"),
    )


def read_sample_tables(
    spark: SparkSession, paths: Paths, chromosomes: Sequence[str] | None = None
) -> DataFrame:
    """Recursively read per-sample variant tables as string columns, filling in ``sample_id``."""
    raw_df = read_tsv_tree(
        spark,
        paths,
        "index_x",
        older_names=LEGACY_SCORED_NAMES,
        name_glob=_TSV_GLOB,
        chromosomes=chromosomes,
    )
    return _with_fallback(raw_df, "sample_id", extract_sample_id(F.col("file"))).drop(
        "file"
    )


def read_scored_tables(
    spark: SparkSession, paths: Paths, chromosomes: Sequence[str] | None = None
) -> DataFrame:
    """Read and cast per-sample score files. ``sum_genes`` defaults to the gene list flag total."""
    raw_df = read_sample_tables(spark, paths, chromosomes)
    flag_cols = [
        name.lower() for name in CORE_GENE_LISTS if name.lower() in raw_df.columns
    ]
    scored = cast_columns(
        _with_fallback(raw_df, "sum_genes", gene_list_count(flag_cols).cast("string")),
        SCORED_TYPES,
        optional=("fathmm_noncoding", "fathmm_coding"),
    )
    rare = F.col("rare")
    return scored.withColumn(
        "rare", F.when(rare == NEVER_OBSERVED, rare).otherwise(F.lower(rare))
    )


def alias_to_exported_names(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the columns of ``df`` aliased to the exported ``names``, with matching casing."""
    return [df[LEGACY_CALL_COLUMN_MAP.get(name, name)].alias(name) for name in names]


def gene_list_count(flag_cols: Sequence[str]) -> Column:
    """Sum a row's 0/1 gene list flags, treating nulls as 0."""
    return sum(
        (F.zeroifnull(F.col(name).try_cast("double")) for name in flag_cols), F.lit(0)
    )


def _with_fallback(df: DataFrame, name: str, fallback: Column) -> DataFrame:
    return df.withColumn(
        name, F.coalesce(name, fallback) if name in df.columns else fallback
    )
