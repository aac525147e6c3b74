"""Parse VCF and SAM header declarations into a DataFrame kept alongside the records.

Each declaration has a ``line_type`` (e.g. ``contig``, ``INFO`` or ``SQ``), a ``name``, a contig
length (``n_bases``), its position in the input (``place``), and the header ``line`` itself.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.text import whole_number

DECLARATION_COLUMNS = ("line_type", "name", "n_bases", "place", "line")

# Takes a DataFrame of distinct ``sample_id`` values and returns each sample's declarations.
DeclarationProvider = Callable[[DataFrame], DataFrame]


def parse_vcf_declarations(lines: DataFrame) -> DataFrame:
    """Parse the ``##`` headers, except ``##fileformat``, from ``place`` and ``line`` rows.

    The ``chr`` prefix is stripped from contig names to match the records.
    """
    header_lines = lines.filter(
        "startswith(line, '##') AND NOT startswith(line, '##fileformat=')"
    )
    normalized_line = F.regexp_replace("line", r"^(##contig=<(?:.*,)?ID=)chr", "$1")
    return parse_vcf_header_lines(header_lines.withColumn("line", normalized_line))


def parse_vcf_header_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_type``, ``name`` and ``n_bases`` to VCF header lines without normalizing them."""
    return _with_declaration_fields(
        lines, "^##([^=]*)", "[<,]ID=([^,>]*)", r"^##contig=.*[<,]length=(\d+)"
    )


def parse_sam_declarations(lines: DataFrame) -> DataFrame:
    """Parse the ``@`` headers, except ``@HD`` (sort order), from ``place`` and ``line`` rows."""
    header_lines = lines.filter("startswith(line, '@') AND NOT startswith(line, '@HD')")
    return _with_declaration_fields(
        header_lines, r"^@(\w*)", r"\t(?:SN|ID):([^\t]*)", r"^@SQ.*\tLN:(\d+)"
    )


def format_contig_lines(contigs: DataFrame, template: str) -> DataFrame:
    """Return ``place`` and ``line`` per contig, formatting ``template`` with name and length."""
    line = F.format_string(template, "chrom", "n_bases")
    return contigs.select(
        F.col("contig_no").cast("long").alias("place"), line.alias("line")
    )


def replicate_declarations(df: DataFrame, declarations: DataFrame) -> DataFrame:
    """Replicate a single header's ``declarations`` for every row of ``df``."""
    collected = declarations.agg(
        F.collect_list(F.struct(*DECLARATION_COLUMNS))
    ).scalar()
    return df.withColumn("_shared", collected).select(*df.columns, F.inline("_shared"))


def merge_header_lines(declarations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each group's deduplicated header lines into ``declared``, in input order.

    For each type and name, keep the first declaration or, for contigs, the longest.
    """
    preferred_line = F.min_by(
        "line", F.struct(-F.zeroifnull("n_bases"), "place", "line")
    )
    return (
        declarations.groupBy(*by, "line_type", "name")
        .agg(
            F.struct(F.min("place").alias("place"), preferred_line.alias("line")).alias(
                "entry"
            )
        )
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list("entry"))["line"].alias("declared"))
    )


def _with_declaration_fields(
    lines: DataFrame, line_type: str, name: str, n_bases: str
) -> DataFrame:
    def extract(pattern: str) -> Column:
        return F.regexp_extract("line", pattern, 1)

    return lines.withColumns(
        {
            "line_type": extract(line_type),
            "name": F.when(F.col("line").rlike(name), extract(name)).otherwise(
                F.col("line")
            ),
            "n_bases": whole_number(extract(n_bases)),
        }
    )
