"""Read and write FASTA genome sequences as ``(chrom, tile_start, seq)`` tiles.

A record named ``chrom:start-end`` covers that region; all other records start at position 1.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raresift.functions.keys import contig_sort_key
from raresift.functions.text import whole_number
from raresift.operators.genome import split_tiles, with_contiguous_region_start
from raresift.operators.ordered import with_preceding_aggregate
from raresift.sources.lines import Paths, numbered_lines
from raresift.sources.ordered_files import write_ordered_lines
from raresift.workspace import checkpoint

_LINE_BLOCK_BITS = 16
_RECORD_NAME = r"^>\s*(\S+?)(?::(\d{1,18})-\d+)?(?:\s|\z)"


def read_genome_tiles(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one tile per sequence line of any width, without loading whole records into one task."""
    window_kwargs = {
        "by": ["file"],
        "order": "line_no",
        "block": F.shiftright("line_no", _LINE_BLOCK_BITS),
    }
    is_header = F.col("line").startswith(">")
    lines = numbered_lines(spark, paths).select(
        "file", "line_no", F.trim("line").alias("line")
    )
    with_lengths = lines.withColumn(
        "n_bases", F.when(is_header, 0).otherwise(F.length("line"))
    )
    with_offsets = checkpoint(
        with_preceding_aggregate(
            with_lengths, F.sum, "n_bases", "offset", **window_kwargs
        )
    )

    header = F.struct("line_no", "line", F.zeroifnull("offset").alias("offset"))
    with_headers = with_offsets.withColumn("opens", F.when(is_header, header))
    record_start = whole_number(F.regexp_extract("record.line", _RECORD_NAME, 2))
    tile_start = (
        F.coalesce(record_start, F.lit(1)) + F.col("offset") - F.col("record.offset")
    )
    return (
        with_preceding_aggregate(
            with_headers, F.max, "opens", "record", **window_kwargs
        )
        .filter((F.col("n_bases") > 0) & F.col("record").isNotNull())
        .select(
            F.regexp_extract("record.line", _RECORD_NAME, 1).alias("chrom"),
            tile_start.alias("tile_start"),
            F.col("line").alias("seq"),
        )
    )


def infer_contigs(tiles: DataFrame) -> DataFrame:
    """Infer the contigs of an unindexed genome, using each contig's last position as its length."""
    contig_lengths = tiles.groupBy("chrom").agg(
        F.expr("max(tile_start + length(seq) - 1) AS n_bases")
    )
    contig_no = F.row_number().over(Window.orderBy(contig_sort_key(F.col("chrom"))))
    return contig_lengths.select("chrom", contig_no.alias("contig_no"), "n_bases")


def write_fasta(tiles: DataFrame, path: str, line_width: int = 60) -> None:
    """Write one FASTA file per chromosome, with one record per contiguous region."""
    region_keys = ("chrom", "stretch_start")
    bases = F.concat_ws(
        "", F.sort_array(F.collect_list(F.struct("offset", "piece")))["piece"]
    )
    lines = checkpoint(
        split_tiles(
            with_contiguous_region_start(tiles), line_width, F.col("stretch_start")
        )
        .groupBy(*region_keys, "cell_start")
        .agg(bases.alias("line"))
    )
    region_end = F.max(F.col("cell_start") + F.length("line") - 1)
    header = F.format_string(">%s:%d-%d", *region_keys, region_end).alias("line")
    records = lines.unionByName(
        lines.groupBy(*region_keys).agg(header), allowMissingColumns=True
    )
    sort_cols = ["stretch_start", "cell_start"]
    write_ordered_lines(records, path, ["chrom"], sort_cols, name="{chrom}.fa")
