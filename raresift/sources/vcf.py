"""Read and write single- and multi-sample Variant Call Format (VCF) files, plain or gzipped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.genotypes import NO_CALL
from raresift.functions.keys import contig_sort_key
from raresift.operators.calls import cohort_sample_ids
from raresift.operators.csq import CSQ_FIELDS, reorder_csq_fields, csq_field_indexes
from raresift.operators.joins import measured_join
from raresift.sources.headers import (
    DECLARATION_COLUMNS,
    DeclarationProvider,
    parse_vcf_header_lines,
    merge_header_lines,
    parse_vcf_declarations,
)
from raresift.sources.lines import Paths, ordered_lines, split_tabs
from raresift.sources.ordered_files import write_ordered_lines
from raresift.workspace import checkpoint

FIELDS = (
    "chrom",
    "pos",
    "rsid",
    "ref",
    "alt",
    "qual",
    "filters",
    "info",
    "format_keys",
)

# Added to every output header, unless the input already declares the same field.
STANDARD_DECLARATIONS = (
    '##INFO=<ID=NS,Number=1,Type=Integer,Description="Samples with data">',
    '##INFO=<ID=DP,Number=1,Type=Integer,Description="Total read depth">',
    '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">',
    '##FORMAT=<ID=DP,Number=1,Type=Integer,Description="Read depth">',
    '##FORMAT=<ID=GL,Number=G,Type=Float,Description="Log10 genotype likelihoods">',
)
VERSION_LINE = "##fileformat=VCFv4.2"
COLUMN_LINE = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"
CONTIG_LINE = "##contig=<ID=%s,length=%d>"
HEADER = "\n".join((VERSION_LINE, *STANDARD_DECLARATIONS, COLUMN_LINE))

_APPENDED_LINE_OFFSET = 2**62
_CSQ_DECLARATION = r'^##INFO=<ID=CSQ,.*Format: ?([^"]+)"'


def parse_vcf(lines: DataFrame, origin: str) -> DataFrame:
    """Parse each data line into a record using the header of its source file.

    Sample IDs come from the header. If it declares a nonstandard CSQ layout, the CSQ fields are
    reordered to the standard layout so that values are not assigned to the wrong field.
    """
    line = F.col("line")
    sample_columns = F.get(F.split(line, "\t", len(FIELDS) + 1), len(FIELDS))
    sample_names = F.when(line.startswith("#CHROM"), sample_columns)
    csq_format = F.lower(F.regexp_extract(line, _CSQ_DECLARATION, 1))
    headers = (
        lines.filter(line.startswith("#"))
        .groupBy("file")
        .agg(
            F.split(F.min(sample_names), "\t").alias("names"),
            F.bool_or(line.startswith("#CHROM")).alias("is_headed"),
            F.max(F.when(~csq_format.isin("", "|".join(CSQ_FIELDS)), csq_format)).alias(
                "csq"
            ),
        )
        .withColumn("csq_places", csq_field_indexes(F.split("csq", r"\|")))
    )
    records = split_tabs(
        lines.filter(~line.startswith("#")), (*FIELDS, "calls"), keep_rest=True
    )
    samples = F.transform(
        F.split("calls", "\t"),
        lambda call, index: F.struct(
            F.get("names", index).alias("sample_id"), call.alias("call_text")
        ),
    )
    missing_header_error = F.raise_error(
        F.concat("file", F.lit(" is no VCF file: it has no #CHROM line."))
    )
    pos = F.when(F.col("is_headed"), F.col("pos").try_cast("long")).otherwise(
        missing_header_error
    )
    return (
        measured_join(records, headers, ["file"], "left")
        .withColumn("info", reorder_csq_fields(F.col("info"), F.col("csq_places")))
        .withColumn("pos", pos)
        .select(
            F.col("line_id").alias("record_id"),
            F.lit(origin).alias("origin"),
            *FIELDS,
            samples.alias("samples"),
            "written_at",
        )
        .dropna(subset=["pos", "alt"])
    )


def read_vcf(spark: SparkSession, paths: Paths, origin: str = "sample") -> DataFrame:
    """Read VCF records; ``record_id`` follows file and line order."""
    return parse_vcf(ordered_lines(spark, paths), origin)


def sample_declarations(lines: DataFrame) -> DataFrame:
    """Extract header declarations from ordered lines, keyed by each file's first ``sample_id``."""
    first_sample = F.get(F.split("line", "\t", len(FIELDS) + 2), len(FIELDS)).alias(
        "sample_id"
    )
    file_samples = lines.filter(F.col("line").startswith("#CHROM")).select(
        "file", first_sample
    )
    declarations = parse_vcf_declarations(lines.withColumnRenamed("line_id", "place"))
    return declarations.join(file_samples, "file").select(
        "sample_id", *DECLARATION_COLUMNS
    )


def write_vcf(
    sites: DataFrame,
    path: str,
    by: Sequence[str],
    partitions: DataFrame,
    declarations: DataFrame | None = None,
) -> None:
    """Write one gzipped VCF per partition, sorted by contig and position.

    ``sites`` holds the sample columns in a ``calls`` array, plus any of the fixed fields.
    ``partitions`` has one row per output file, with the sample column names in ``sample_ids``.
    ``declarations`` is joined to the partitions on its columns outside ``DECLARATION_COLUMNS``.
    """

    def format_field(name: str) -> Column:
        default = F.lit("GT" if name == "format_keys" else ".")
        return (
            F.coalesce(F.col(name).cast("string"), default)
            if name in sites.columns
            else default
        )

    lines = sites.select(
        *by,
        contig_sort_key(F.col("chrom")).alias("contig"),
        "pos",
        F.concat_ws("\t", *map(format_field, FIELDS), "calls").alias("line"),
    )
    standard_lines = partitions.select(
        *by, F.posexplode(F.lit(list(STANDARD_DECLARATIONS)))
    ).selectExpr(*by, f"{_APPENDED_LINE_OFFSET} + pos AS place", "col AS line")
    all_declarations = parse_vcf_header_lines(standard_lines)
    if declarations is not None:
        join_keys = [
            name for name in declarations.columns if name not in DECLARATION_COLUMNS
        ]
        all_declarations = all_declarations.unionByName(
            partitions.select(*by).join(declarations, join_keys)
        )
    column_header = F.concat_ws("\t", F.lit(COLUMN_LINE), "sample_ids")
    header = F.concat_ws("\n", F.lit(VERSION_LINE), "declared", column_header).alias(
        "header"
    )
    headers = checkpoint(
        partitions.join(merge_header_lines(all_declarations, by), list(by)).select(
            *by, header
        )
    )
    name = ".".join(f"{{{column}}}" for column in by) + ".vcf.gz"
    write_ordered_lines(lines, path, by, ["contig", "pos", "line"], headers, name)


def write_sample_vcfs(
    calls: DataFrame,
    path: str,
    by: Sequence[str],
    get_declarations: DeclarationProvider | None = None,
) -> None:
    """Write calls with a ``call_text`` as single-sample VCFs; ``by`` must include ``sample_id``.

    Rows with a null position are not written as calls, but their samples still get a file.
    """
    partitions = checkpoint(calls.select(*by).distinct()).withColumn(
        "sample_ids", F.array("sample_id")
    )
    call = F.when(F.col("call_text") != "", F.col("call_text")).otherwise(NO_CALL)
    sites = calls.dropna(subset="pos").withColumn("calls", F.array(call))
    write_vcf(
        sites,
        path,
        by,
        partitions,
        get_declarations
        and get_declarations(partitions.select("sample_id").distinct()),
    )


def write_cohort_vcfs(
    merged_sites: DataFrame,
    path: str,
    by: Sequence[str],
    roster: DataFrame,
    get_declarations: DeclarationProvider,
) -> None:
    """Write merged sites with their ``genotypes``; ``by`` must include ``cohort``.

    Each cohort's headers merge the declarations of its samples that have calls.
    """
    partitions = checkpoint(
        merged_sites.select(*by).distinct().join(cohort_sample_ids(roster), "cohort")
    )
    called_samples = merged_sites.select(
        "cohort", F.explode("calls.sample_id").alias("sample_id")
    ).distinct()
    declarations = (
        get_declarations(called_samples.select("sample_id"))
        .join(called_samples, "sample_id")
        .groupBy("cohort", "line_type", "name", "n_bases", "line")
        .agg(F.min("place").alias("place"))
    )
    write_vcf(
        merged_sites.withColumn("calls", F.col("genotypes")),
        path,
        by,
        partitions,
        declarations,
    )
