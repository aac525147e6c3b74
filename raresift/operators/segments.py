"""Operators for runs of homozygosity (ROH) and pairwise identity-by-descent (IBD) segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.keys import AUTOSOMES, key_position, strip_chr
from raresift.functions.labels import ROH_CLASSES, roh_class_order
from raresift.operators.intervals import covering_intervals
from raresift.operators.joins import balanced_join
from raresift.operators.ordered import with_preceding_aggregate
from raresift.workspace import checkpoint

MEGABASE = 1_000_000

# The inbreeding coefficient is the fraction of AUTOSOME_BASES covered by runs above this length.
MIN_FROH_RUN_LENGTH = 1_500_000
AUTOSOME_BASES = 3_000_000_000

_POSITION_BLOCK_BITS = 16


def _segment_length() -> Column:
    return F.col("end_pos") - F.col("start_pos")


def classify_segments(segments: DataFrame) -> DataFrame:
    """Add ``len_mb``, and the length class as ``roh_class`` and ``class_order``."""
    class_order = roh_class_order(_segment_length())
    return segments.withColumns(
        {
            "len_mb": _segment_length() / MEGABASE,
            "roh_class": F.element_at(F.lit(list(ROH_CLASSES)), class_order),
            "class_order": class_order,
        }
    )


def join_sample_category(
    segments: DataFrame, roster: DataFrame, on: str = "id1"
) -> DataFrame:
    """Add ``sample_id`` and ``category`` for the sample in ``on``, dropping unmatched segments."""
    return segments.join(
        roster.select("sample_id", "category"), F.col(on) == F.col("sample_id")
    )


def _filter_by_category(
    segments: DataFrame, roster: DataFrame, category: str, on: str
) -> DataFrame:
    category_samples = roster.filter(F.col("category") == category).select(
        F.col("sample_id").alias(on)
    )
    return segments.join(category_samples, on, "left_semi")


def compute_roh_totals(roh_segments: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the ROH count and total length per roster sample. Overlaps are not merged."""
    return (
        join_sample_category(roh_segments, roster)
        .groupBy("sample_id", "category")
        .agg(
            F.count("*").alias("n_segments"), F.sum(_segment_length()).alias("total_bp")
        )
        .withColumn("total_mb", F.col("total_bp") / MEGABASE)
    )


def compute_roh_by_class(
    roh_segments: DataFrame, roster: DataFrame, category: str
) -> DataFrame:
    """Compute the ROH count and total length per length class for each sample in ``category``."""
    return (
        classify_segments(_filter_by_category(roh_segments, roster, category, "id1"))
        .groupBy(F.col("id1").alias("sample_id"), "roh_class", "class_order")
        .agg(
            F.count("*").alias("n_segments"),
            (F.sum(_segment_length()) / MEGABASE).alias("sum_mb"),
        )
    )


def filter_ibd_pairs(
    ibd_segments: DataFrame, roster: DataFrame, category: str
) -> DataFrame:
    """Return the IBD segments whose samples both belong to ``category``."""
    filtered = _filter_by_category(
        _filter_by_category(ibd_segments, roster, category, "id1"),
        roster,
        category,
        "id2",
    )
    pair_id = F.concat_ws("_", "id1", "hapid1", "id2", "hapid2")
    return classify_segments(filtered).select(
        pair_id.alias("pair"), "chrom", "len_mb", "lod"
    )


def compute_inbreeding_coefficient(
    roh_segments: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compute ``froh``, the fraction of the autosomes in long runs, for every roster sample.

    Overlapping runs are merged.
    """
    chrom = strip_chr(F.col("chrom"))
    long_runs = (
        roh_segments.filter(
            chrom.isin(*AUTOSOMES) & (_segment_length() > MIN_FROH_RUN_LENGTH)
        )
        .groupBy(F.col("id1").alias("sample_id"), chrom.alias("chrom"), "start_pos")
        .agg(F.max("end_pos").alias("end_pos"))
    )
    with_preceding_max_end = with_preceding_aggregate(
        long_runs,
        F.max,
        "end_pos",
        "reached",
        by=["sample_id", "chrom"],
        order="start_pos",
        block=F.shiftright("start_pos", _POSITION_BLOCK_BITS),
    )
    merged_totals = with_preceding_max_end.groupBy("sample_id").agg(
        F.expr("count_if(reached IS NULL OR reached < start_pos) AS n_runs"),
        F.expr("sum(greatest(end_pos - greatest(start_pos, reached), 0)) AS roh_bp"),
    )
    return (
        roster.select("sample_id", "category")
        .join(merged_totals, "sample_id", "left")
        .fillna(0, ["n_runs", "roh_bp"])
        .withColumn("froh", F.col("roh_bp") / AUTOSOME_BASES)
    )


def _get_distinct_intervals(segments: DataFrame, *sample_columns: Column) -> DataFrame:
    return segments.select(
        *sample_columns,
        strip_chr(F.col("chrom")).alias("chrom"),
        F.col("start_pos").alias("lows"),
        F.col("end_pos").alias("ups"),
    ).distinct()


def find_homozygous_calls_in_roh(
    calls: DataFrame, roh_segments: DataFrame
) -> DataFrame:
    """Find homozygous calls within an ROH of the same sample, with the longest such run's length."""
    homozygous_calls = (
        calls.filter(F.col("alt_count") == 2)
        .select("sample_id", "chrom", "index_x", "symbol")
        .distinct()
        .withColumn("pos", key_position(F.col("index_x")))
    )
    intervals = _get_distinct_intervals(roh_segments, F.col("id1").alias("sample_id"))
    return covering_intervals(
        homozygous_calls, intervals, ["sample_id", "chrom"]
    ).selectExpr(
        "sample_id", "index_x", "symbol", "n_intervals AS n_runs", "longest_bp"
    )


def find_ibd_shared_variants(calls: DataFrame, ibd_segments: DataFrame) -> DataFrame:
    """Find variants that two samples both carry within an IBD segment that they share.

    Sample pairs come from the segments, which avoids a self-join on carriers of common variants.
    """
    sample_variants = checkpoint(
        calls.select("sample_id", "chrom", "index_x").distinct()
    )
    variants_a = sample_variants.withColumnRenamed("sample_id", "sample_a").withColumn(
        "pos", key_position(F.col("index_x"))
    )
    variants_b = sample_variants.select(F.col("sample_id").alias("sample_b"), "index_x")
    intervals = _get_distinct_intervals(
        ibd_segments.filter(F.col("id1") != F.col("id2")),
        F.least("id1", "id2").alias("sample_a"),
        F.greatest("id1", "id2").alias("sample_b"),
    )
    sample_ids = sample_variants.select("sample_id").distinct()
    for join_key in ("sample_a", "sample_b"):
        intervals = balanced_join(
            intervals, sample_ids.toDF(join_key), [join_key], "left_semi"
        )
    variants_in_ibd = covering_intervals(
        variants_a, intervals, ["sample_a", "chrom"], per=["sample_b"]
    )
    return variants_in_ibd.join(
        variants_b, ["index_x", "sample_b"], "left_semi"
    ).selectExpr(
        "index_x", "sample_a", "sample_b", "n_intervals AS n_segments", "longest_bp"
    )
