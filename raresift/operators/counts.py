"""Parse variable-length per-sample allele count lines and identify variant carriers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.keys import key_chrom, strip_chr, variant_key
from raresift.functions.text import split_fields
from raresift.settings import COHORTS

_ENTRY_PATTERN = r"[^ \t:]++:\d{1,9}"
_FIRST_ALT_ENTRY_PATTERN = rf"\A[ \t]*+[^ \t]++[ \t]++({_ENTRY_PATTERN})(?![^ \t])"


def cohort_members(roster: DataFrame) -> DataFrame:
    """Return the ``sample_id`` and ``cohort`` of all cases and controls."""
    return roster.filter(F.col("cohort").isin(*COHORTS)).select("sample_id", "cohort")


def roster_digest(roster: DataFrame) -> str:
    """Return a short fingerprint that changes whenever cohort membership changes."""
    members = cohort_members(roster)
    size, digest = members.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64(*members.columns)))
    ).first()
    return f"{size} samples ({digest})"


def alt_counts(lines: DataFrame) -> DataFrame:
    """Parse the key and count of each line's first alternate allele, skipping lines without one."""
    # The pattern matches at most once, so exploding its matches both filters and parses.
    entry = F.explode(
        F.regexp_extract_all("counts", F.lit(_FIRST_ALT_ENTRY_PATTERN), 1)
    )
    return lines.withColumn("entry", entry).select(
        _entry_key(), "sample_id", _entry_count(), "written_at"
    )


def all_alt_counts(lines: DataFrame) -> DataFrame:
    """Parse the key, index and count of every well-formed alternate allele on each line."""
    entries = lines.select(
        "*", F.posexplode(split_fields(F.col("counts"))).alias("alt_no", "entry")
    )
    return entries.filter(
        (F.col("alt_no") > 0) & F.col("entry").rlike(rf"\A{_ENTRY_PATTERN}\z")
    ).select(_entry_key(), "sample_id", "alt_no", _entry_count(), "written_at")


def _entry_key() -> Column:
    allele = F.substring_index("entry", ":", 1)
    return variant_key(F.col("chrom"), F.col("pos"), allele).alias("variant_key")


def _entry_count() -> Column:
    return F.substring_index("entry", ":", -1).try_cast("int").alias("alt_count")


def with_join_keys(counts: DataFrame) -> DataFrame:
    """Replace ``variant_key`` with ``index_x`` and ``chrom``, both without the ``chr`` prefix."""
    key = strip_chr(F.col("variant_key"))
    return counts.withColumns({"index_x": key, "chrom": key_chrom(key)}).drop(
        "variant_key"
    )


def filter_carriers(
    counts: DataFrame, roster: DataFrame, min_alt_count: int = 1
) -> DataFrame:
    """Keep case and control counts of at least ``min_alt_count`` and add their cohort."""
    carriers = with_join_keys(counts.filter(F.col("alt_count") >= min_alt_count))
    return carriers.join(cohort_members(roster), "sample_id")


def latest_counts(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the latest count per sample and variant, breaking ties by highest count.

    ``within`` lists columns that are functionally dependent on the sample and kept in the output.
    Each output partition is sorted by ``chrom``, the ``within`` columns and ``index_x``.
    """
    return (
        counts.groupBy("chrom", *within, "index_x", "sample_id")
        .agg(F.max(F.struct("written_at", "alt_count")).alias("latest"))
        .select(
            "chrom",
            "sample_id",
            "index_x",
            "latest.alt_count",
            "latest.written_at",
            *within,
        )
    )
