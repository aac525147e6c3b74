"""Lookups against genome-wide deleteriousness score tables, which are too large to broadcast."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.keys import (
    effect_key,
    key_chrom,
    key_position,
    strip_chr,
    variant_key,
)
from raresift.functions.text import nan_to_null
from raresift.operators.annotate import split_variant_key
from raresift.operators.intervals import range_lookup
from raresift.operators.joins import balanced_join, join_dimension
from raresift.workspace import checkpoint

SCORE_KEY = ("score_set", "chrom", "pos", "alt")

# Reads the given score sets at a DataFrame's ``chrom`` and ``pos``. May return extra rows.
ScoreReader = Callable[[Sequence[str], DataFrame], DataFrame]


def clean_scores(scores: DataFrame) -> DataFrame:
    """Strip the ``chr`` prefix and replace NaN scores with null."""
    return scores.withColumns(
        {
            "chrom": strip_chr(F.col("chrom")),
            "score": nan_to_null(F.col("score")),
            "phred": nan_to_null(F.col("phred")),
        }
    )


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate cleaned scores to the latest row per allele and score set.

    The latest row is kept even if its score is null, which retracts any earlier score.
    """
    return (
        scores.groupBy(*SCORE_KEY)
        .agg(
            F.max_by(F.struct("ref", "score", "phred", "line_id"), "line_id").alias(
                "latest"
            )
        )
        .select(*SCORE_KEY, "latest.*")
    )


def lookup_scores(
    positions: DataFrame, read: ScoreReader, score_sets: Sequence[str]
) -> DataFrame:
    """Return the latest score per set and CADD ``phred`` for each allele at distinct ``positions``.

    Most score rows match no requested position. They are filtered out on read, with no shuffle
    if the positions are small enough to broadcast. All score sets then share one aggregation.
    """

    def get_latest_value(column: str, score_set: str) -> Column:
        return F.max_by(
            column, F.when(F.col("score_set") == score_set, F.col("line_id"))
        )

    scores = clean_scores(read(score_sets, positions))
    return (
        join_dimension(scores, positions, ["chrom", "pos"], "left_semi")
        .groupBy("chrom", "pos", "alt")
        .agg(
            *(get_latest_value("score", name) for name in score_sets),
            get_latest_value("phred", "cadd")
        )
        .toDF("chrom", "pos", "alt", *score_sets, "phred")
    )


def join_allele_scores(
    df: DataFrame, read: ScoreReader, score_sets: Sequence[str]
) -> DataFrame:
    """Add a column per score set with the latest score for ``index_x``, or null if unmatched.

    ``df`` is scanned multiple times.
    """
    key = F.col("index_x")
    positions = df.select(
        key_chrom(key).alias("chrom"), key_position(key).alias("pos")
    ).distinct()
    scores = lookup_scores(positions, read, score_sets).select(
        variant_key(F.col("chrom"), F.col("pos"), F.col("alt")).alias("index_x"),
        *score_sets
    )
    return balanced_join(df, scores, ["index_x"], "left").select(
        *df.columns, *score_sets
    )


def score_alleles(sites: DataFrame, read: ScoreReader) -> DataFrame:
    """Explode merged ``sites`` to one row per cohort and alternate allele, and join all scores."""
    alts = F.array_except(F.split("alt", ","), F.lit(["", "."]))
    alleles = checkpoint(
        sites.select(
            "cohort", "chrom", "pos", "ref", F.explode(alts).alias("alt")
        ).distinct()
    )
    cadd_set, *fathmm_sets = score_sets = ("cadd", "fathmm_coding", "fathmm_noncoding")
    scores = lookup_scores(alleles.select("chrom", "pos").distinct(), read, score_sets)
    return balanced_join(alleles, scores, ["chrom", "pos", "alt"], "left").select(
        *alleles.columns, cadd_set, F.col("phred").alias("cadd_phred"), *fathmm_sets
    )


def join_fathmm_scores(effects: DataFrame, read: ScoreReader) -> DataFrame:
    """Add ``index_x`` and the non-coding ``fathmm_score`` (0 if missing) to every effect row."""
    keyed = effects.withColumn("index_x", effect_key())
    scored = join_allele_scores(keyed, read, ["fathmm_noncoding"])
    return scored.withColumnRenamed("fathmm_noncoding", "fathmm_score").fillna(
        0.0, "fathmm_score"
    )


def lookup_sharded_cadd_scores(
    variants: DataFrame, shard_ranges: DataFrame, read: ScoreReader
) -> DataFrame:
    """Add each variant's ``chrom``, ``pos``, score ``shard`` and ``cadd``.

    Variants outside all shard ranges are not looked up. ``variants`` is scanned multiple times.
    """
    with_positions = split_variant_key(variants.drop("cadd", "shard")).drop("alt")
    sharded = checkpoint(
        range_lookup(with_positions, shard_ranges, "pos", "pos").drop("lows", "ups")
    )
    keys = sharded.filter("shard IS NOT NULL").select("index_x").distinct()
    scored = balanced_join(
        sharded, join_allele_scores(keys, read, ["cadd"]), ["index_x"], "left"
    )
    return scored.select(*sharded.columns, "cadd")
