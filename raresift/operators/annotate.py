"""Clean and annotate effect tables, which have one row per cohort, variant allele and feature."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresift.functions.keys import (
    key_allele,
    key_chrom,
    key_position,
    location_key,
    strip_chr,
)
from raresift.functions.labels import rarity_label
from raresift.functions.text import MISSING, finite_decimal, nan_to_null
from raresift.operators.gene_lists import join_gene_lists
from raresift.operators.joins import balanced_join, join_dimension, measured_join
from raresift.operators.ordered import compute_percent_ranks
from raresift.settings import DEFAULT_SETTINGS, MAIN_PROFILE, Profile, Settings
from raresift.workspace import checkpoint

DERIVED_COLUMNS = (
    "chrom",
    "index_x",
    "rare1",
    "rare2",
    "pli_score",
    "sum_genes",
    "cadd_percent",
)

_JOIN_COLUMNS = {"cohort", "chrom", "gene", "feature", "cadd_raw"}


def frequency_columns(df: DataFrame) -> list[str]:
    """Return all population frequency columns: names with an underscore-delimited ``af`` part."""
    return [name for name in df.columns if "af" in name.lower().split("_")]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the frequency and CADD columns."""
    return frequency_columns(df) + [
        name for name in df.columns if name.startswith("cadd_")
    ]


def fill_missing(effects: DataFrame) -> DataFrame:
    """Parse frequencies and CADD scores, defaulting to 0; fill null or empty strings with ``-``."""
    numeric_cols = numeric_columns(effects)
    # A single array transform keeps the generated code small for any number of populations.
    parsed_values = F.transform(
        F.array(*numeric_cols),
        lambda text: F.when(text.isin(MISSING, "0"), 0.0).otherwise(
            finite_decimal(text)
        ),
    )

    def build_fill_expr(name: str, dtype: str) -> str:
        if name in numeric_cols:
            return f"coalesce(_numbers[{numeric_cols.index(name)}], 0d) AS `{name}`"
        if dtype == "string":
            return f"CASE WHEN `{name}` != '' THEN `{name}` ELSE '{MISSING}' END AS `{name}`"
        return f"`{name}`"

    return effects.withColumn("_numbers", parsed_values).selectExpr(
        *(build_fill_expr(name, dtype) for name, dtype in effects.dtypes)
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate ``df`` on all of its columns, then select ``columns``.

    The unselected columns must not contain nulls and are shuffled as a 128-bit fingerprint. It
    only needs to distinguish the few rows that match on every selected column.
    """
    return _select_with_fingerprint(df, columns).distinct().select(*columns)


def stored_distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`distinct_rows`, via a checkpoint, for wide rows with few duplicates.

    Shuffles one hash per row, then compares only the rows whose hash occurs more than once.
    """
    keyed = _select_with_fingerprint(df, columns)
    # distinct() normalizes -0.0 to 0.0, so do the same for the rows that bypass it.
    normalized_doubles = {
        name: keyed[f"`{name}`"] + 0.0
        for name, dtype in keyed.dtypes
        if dtype == "double"
    }
    hashed = checkpoint(
        keyed.withColumns(normalized_doubles).selectExpr("*", "xxhash64(*) AS _hash")
    )
    duplicate_hashes = (
        hashed.groupBy("_hash")
        .agg(F.count("*").alias("_sharers"))
        .filter("_sharers > 1")
    )
    flagged = measured_join(hashed, duplicate_hashes, ["_hash"], "left")
    deduplicated = flagged.filter("_sharers IS NOT NULL").distinct()
    return flagged.filter("_sharers IS NULL").union(deduplicated).select(*columns)


def _select_with_fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    other_cols = [name for name in df.columns if name not in columns]
    fingerprint = (
        F.xxhash64(F.lit(seed), *other_cols).alias(f"_half_{seed}") for seed in (1, 2)
    )
    return df.select(*columns, *fingerprint)


def add_variant_key(effects: DataFrame) -> DataFrame:
    """Add the unnormalized variant key ``index_x``, and ``chrom`` without its ``chr`` prefix."""
    location = F.col("location")
    return effects.withColumns(
        {
            "chrom": key_chrom(strip_chr(location)),
            "index_x": location_key(location, F.col("allele")),
        }
    )


def split_variant_key(df: DataFrame) -> DataFrame:
    """Parse ``chrom``, ``pos`` and ``alt`` from ``index_x``."""
    key = F.col("index_x")
    return df.withColumns(
        {"chrom": key_chrom(key), "pos": key_position(key), "alt": key_allele(key)}
    )


def classify_rarity(
    effects: DataFrame,
    frequency_cols: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``rare1`` and ``rare2`` labels based on the maximum of the numeric ``frequency_cols``."""
    zero = F.lit(0.0)
    max_frequency = F.greatest(zero, zero, *frequency_cols)
    never_observed = max_frequency == F.least(zero, zero, *frequency_cols)
    return effects.withColumns(
        {
            "rare1": rarity_label(never_observed, max_frequency, settings.rare1),
            "rare2": rarity_label(never_observed, max_frequency, settings.rare2),
        }
    )


def join_pli(
    df: DataFrame,
    pli: DataFrame,
    transcript: str = "feature",
    name: str = "pli_score",
    fill: float | None = 0.0,
) -> DataFrame:
    """Add each transcript's loss-of-function intolerance (pLI) score, or ``fill`` if missing."""
    scores = pli.select(
        F.col("transcript").alias(transcript), nan_to_null(pli.pli).alias(name)
    )
    return join_dimension(df, scores, [transcript]).select(
        *df.columns, F.coalesce(name, F.lit(fill)).alias(name)
    )


def cadd_percentile(
    effects: DataFrame,
    by: Sequence[str] = ("cohort", "chrom"),
    name: str = "cadd_percent",
    among: DataFrame | None = None,
) -> DataFrame:
    """Add the exact percentile of ``cadd_raw`` within its group.

    ``among`` optionally supplies the same rows in a form that is cheaper to rescan.
    """
    ranks = compute_percent_ranks(
        effects if among is None else among, "cadd_raw", name, by
    )
    return balanced_join(effects, ranks, [*by, "cadd_raw"], "left").select(
        *effects.columns, name
    )


def clean_effects(
    effects: DataFrame,
    profile: Profile = MAIN_PROFILE,
    settings: Settings = DEFAULT_SETTINGS,
    columns: Collection[str] | None = None,
    deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame] = distinct_rows,
) -> DataFrame:
    """Apply the cleaning steps that need no lookup table, then select ``columns``.

    By default, keeps all columns except the tested frequencies, which the rarity labels replace.
    """
    tested_cols = [
        c for c in frequency_columns(effects) if c not in profile.untested_frequencies
    ]
    cleaned = add_variant_key(
        classify_rarity(fill_missing(effects), tested_cols, settings)
    )
    output_cols = [
        c
        for c in cleaned.columns
        if (c not in tested_cols if columns is None else c in columns)
    ]
    return (
        deduplicate(cleaned, output_cols)
        if profile.drop_repeats
        else cleaned.select(*output_cols)
    )


def annotate(
    effects: DataFrame,
    pli: DataFrame,
    gene_matrix: DataFrame,
    profile: Profile = MAIN_PROFILE,
    settings: Settings = DEFAULT_SETTINGS,
    columns: Sequence[str] | None = None,
    *,
    is_bulky: bool = False,
) -> DataFrame:
    """Clean an effect table and add pLI scores, gene lists and the CADD percentile.

    Ranking reads the cleaned rows twice, so they are checkpointed. Pass the output ``columns`` to
    prune unneeded ones from the checkpoint. Set ``is_bulky`` for large, wide inputs, such as all
    columns of a whole study, to replace a full-row shuffle with two extra lightweight steps.
    """
    required_cols = columns and _JOIN_COLUMNS.union(columns)
    is_checkpointed = is_bulky and profile.drop_repeats
    deduplicate = stored_distinct_rows if is_checkpointed else distinct_rows
    cleaned = clean_effects(effects, profile, settings, required_cols, deduplicate)
    if columns is None or "cadd_percent" in columns:
        cleaned = cadd_percentile(cleaned if is_checkpointed else checkpoint(cleaned))
    enriched = join_gene_lists(join_pli(cleaned, pli), gene_matrix)
    return enriched if columns is None else enriched.select(*columns)
