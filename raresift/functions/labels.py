"""Labels for rarity, impact, zygosity and runs of homozygosity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEVER_OBSERVED = "NOB"

# Impact classes of the effect predictor, from least to most severe.
IMPACTS = ("MODIFIER", "LOW", "MODERATE", "HIGH")

# Run of homozygosity (ROH) classes, and the maximum length in bases for the first two.
ROH_CLASSES = ("short", "intermediate", "long")
SHORT_ROH_MAX = 500_000
INTERMEDIATE_ROH_MAX = 5_000_000


def rarity_label(
    never_observed: Column, max_frequency: Column, threshold: float
) -> Column:
    """Return ``NOB`` if never observed, ``true`` at or below the threshold, else ``false``."""
    return (
        F.when(never_observed, NEVER_OBSERVED)
        .when(max_frequency <= threshold, "true")
        .otherwise("false")
    )


def impact_rank(impact: Column) -> Column:
    """Rank an impact from 1 (MODIFIER) to 4 (HIGH); null for any other value."""
    return F.nullifzero(F.array_position(F.lit(list(IMPACTS)), impact)).cast("int")


def zygosity(impact: Column, alt_count: Column) -> Column:
    """Classify a call by impact and zygosity for the sample-by-gene map."""
    return (
        F.when((impact == "HIGH") & (alt_count == 2), "highHom")
        .when((impact == "HIGH") & (alt_count == 1), "highHet")
        .when((impact == "MODERATE") & (alt_count == 2), "ModHom")
        .otherwise("ModHet")
    )


def roh_class_order(length: Column) -> Column:
    """Return the 1-based index into :data:`ROH_CLASSES` for a run of the given length."""
    return (
        F.when(length <= SHORT_ROH_MAX, 1)
        .when(length <= INTERMEDIATE_ROH_MAX, 2)
        .otherwise(3)
    )
