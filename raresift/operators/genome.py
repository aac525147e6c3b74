"""Split the genome into aligned, fixed-width windows and look up sequences in them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.keys import strip_chr
from raresift.operators.joins import balanced_join
from raresift.operators.ordered import with_preceding_aggregate

WINDOW_WIDTH = 1000
GAP = "."

_POSITION_BLOCK_BITS = 20


def split_tiles(tiles: DataFrame, width: int, origin: Column) -> DataFrame:
    """Split tiles into grid cells of ``width`` positions, aligned to ``origin``.

    Each ``piece`` starts ``offset`` positions into the grid cell at ``cell_start``.
    """
    first_cell = F.col("tile_start") - F.pmod(F.col("tile_start") - origin, width)
    cells = F.sequence(first_cell, F.expr("tile_start + length(seq) - 1"), F.lit(width))
    segment = f"string(substr(seq, int(cell_start + offset - tile_start) + 1, {width} - offset))"
    return (
        tiles.filter(F.col("seq") != "")
        # Slicing binary takes constant time, whereas slicing a string scans from the start.
        .withColumn("seq", F.col("seq").cast("binary"))
        .withColumn("cell_start", F.explode(cells))
        .withColumn("offset", F.expr("int(greatest(tile_start - cell_start, 0))"))
        .withColumn("piece", F.expr(segment))
        .drop("seq", "tile_start")
    )


def with_contiguous_region_start(tiles: DataFrame) -> DataFrame:
    """Add ``stretch_start``, the start position of the contiguous region containing each tile."""
    tiles = tiles.filter(F.col("seq") != "")
    tile_ends = tiles.selectExpr(
        "chrom", "tile_start + length(seq) AS tile_start", "true AS follows"
    )
    with_starts = tiles.join(tile_ends, ["chrom", "tile_start"], "left").withColumn(
        "opens", F.when(F.col("follows").isNull(), F.col("tile_start"))
    )
    block = F.shiftright("tile_start", _POSITION_BLOCK_BITS)
    forward_filled = with_preceding_aggregate(
        with_starts,
        F.max,
        "opens",
        "opened",
        by=["chrom"],
        order="tile_start",
        block=block,
    )
    return forward_filled.select(
        *tiles.columns, F.coalesce("opens", "opened").alias("stretch_start")
    )


def build_genome_windows(
    tiles: DataFrame, width: int = WINDOW_WIDTH, fill_char: str = "N"
) -> DataFrame:
    """Build uppercase sequence windows starting at positions 1, ``width`` + 1 and so on.

    Positions not covered by a tile are filled with ``fill_char``; ``n_held`` counts covered ones.
    """
    window_seq = F.aggregate(
        "pieces",
        F.repeat(F.lit(fill_char), width),
        lambda acc, segment: F.overlay(acc, segment["piece"], segment["offset"] + 1),
    )
    return (
        split_tiles(tiles, width, F.lit(1))
        .withColumn("chrom", strip_chr(F.col("chrom")))
        .groupBy("chrom", F.col("cell_start").alias("window_start"))
        .agg(
            F.collect_list(F.struct("offset", "piece")).alias("pieces"),
            F.sum(F.length("piece")).cast("int").alias("n_held"),
        )
        .select("chrom", "window_start", F.upper(window_seq).alias("seq"), "n_held")
    )


def build_lookup_windows(tiles: DataFrame) -> DataFrame:
    """Build windows for :func:`fetch_sequence`, with gaps distinct from reference ``N`` bases."""
    return build_genome_windows(tiles, WINDOW_WIDTH, GAP).selectExpr(
        "chrom", "window_start", "seq AS window_seq"
    )


def fetch_sequence(
    regions: DataFrame, windows: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Fetch the ``bases`` on ``chrom`` from ``fetch_from`` to ``fetch_to``, with ``GAP`` for gaps.

    ``key_columns`` must uniquely identify a region. Each region joins only to the windows it spans.
    """
    first_window = f"fetch_from - pmod(fetch_from - 1, {WINDOW_WIDTH})"
    region_windows = regions.withColumn(
        "window_start",
        F.expr(f"explode(sequence({first_window}, fetch_to, {WINDOW_WIDTH}))"),
    )
    segment = F.expr(f"""substr(
                left(coalesce(window_seq, repeat('{GAP}', {WINDOW_WIDTH})),
                     int(fetch_to - window_start + 1)),
                int(greatest(fetch_from - window_start, 0)) + 1)""")
    segments = F.sort_array(
        F.collect_list(F.struct("window_start", segment.alias("piece")))
    )
    return (
        balanced_join(region_windows, windows, ["chrom", "window_start"], "left")
        .groupBy(*key_columns)
        .agg(F.concat_ws("", segments["piece"]).alias("bases"))
    )
