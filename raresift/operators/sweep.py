"""Parameter sweep over the filter thresholds, evaluating many combinations in a single pass."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.keys import strip_chr
from raresift.operators.prioritize import is_relevant_feature, join_carriers
from raresift.settings import DEFAULT_SETTINGS, Settings

THRESHOLD_COLUMNS = ("af_percent", "pli_percent", "cadd_min_percent", "min_lists")

_MASK_BITS = 63

# Maps each metric to the key columns of its distinct count.
_DISTINCT_COUNT_KEYS = {
    "n_variants": ["index_x"],
    "n_genes": ["gene"],
    "n_samples": ["sample_id"],
    "n_calls": ["index_x", "sample_id"],
}


def sweep_thresholds(
    annotations: DataFrame,
    carriers: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    pli_percents: Sequence[int] = (50, 70, 90),
    cadd_percents: Sequence[int] = (50, 70, 90),
    list_counts: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Count the carried variants, genes, samples and calls under each combination of thresholds.

    Both rarity thresholds are evaluated. Each annotation gets a bitmask of the combinations it
    passes, so it is joined to its carriers only once per batch of 63 combinations.
    """
    rarity_columns = {
        round(100 * settings.rare1): "rare1",
        round(100 * settings.rare2): "rare2",
    }
    combinations = product(rarity_columns, pli_percents, cadd_percents, list_counts)
    batch_results = (
        _sweep_combinations(annotations, carriers, settings, rarity_columns, batch)
        for batch in batched(combinations, _MASK_BITS)
    )
    return reduce(DataFrame.union, batch_results)


def _sweep_combinations(
    annotations: DataFrame,
    carriers: DataFrame,
    settings: Settings,
    rarity_columns: dict[int, str],
    combinations: Sequence[tuple[int, ...]],
) -> DataFrame:
    grid = [
        dict(zip(THRESHOLD_COLUMNS, values), bit=bit)
        for bit, values in enumerate(combinations)
    ]

    def build_mask(threshold: str, predicate: Callable[[int], Column]) -> Column:
        """Build a bitmask of the combinations whose ``threshold`` value the row passes."""
        masks = dict.fromkeys((row[threshold] for row in grid), 0)
        for row in grid:
            masks[row[threshold]] |= 1 << row["bit"]
        return sum(
            predicate(value).cast("long") * mask for value, mask in masks.items()
        )

    rarity_mask = build_mask(
        "af_percent",
        lambda percent: F.col(rarity_columns[percent]) != settings.not_rare,
    )
    pli_mask = build_mask(
        "pli_percent", lambda percent: F.col("pli_score") >= percent / 100
    )
    cadd_mask = build_mask(
        "cadd_min_percent", lambda percent: F.col("cadd_percent") >= percent / 100
    )
    gene_list_mask = build_mask("min_lists", lambda count: F.col("sum_genes") >= count)
    mask = (
        pli_mask.bitwiseAND(cadd_mask).bitwiseOR(gene_list_mask).bitwiseAND(rarity_mask)
    )
    passing_variants = (
        annotations.filter(is_relevant_feature(settings))
        .groupBy("cohort", strip_chr(F.col("index_x")).alias("index_x"), "gene")
        .agg(F.bit_or(mask).alias("mask"))
        .filter("mask != 0")
    )

    totals = _count_per_bit(join_carriers(passing_variants, carriers), len(grid))
    schema = pa.schema([(name, pa.int32()) for name in (*THRESHOLD_COLUMNS, "bit")])
    thresholds = annotations.sparkSession.createDataFrame(
        pa.Table.from_pylist(grid, schema)
    )
    return thresholds.join(totals, "bit", "left").drop("bit").fillna(0)


def _count_per_bit(calls: DataFrame, n_bits: int) -> DataFrame:
    """Count distinct variants, genes, samples and calls with each ``mask`` bit set in any row."""
    keys = ("index_x", "gene", "sample_id")
    grouping_label = F.concat_ws(
        ",", *(F.when(F.grouping(key) == 0, key) for key in keys)
    )
    return (
        calls.groupingSets(list(_DISTINCT_COUNT_KEYS.values()), *keys)
        .agg(grouping_label.alias("kind"), F.bit_or("mask").alias("mask"))
        .groupBy("mask")
        .agg(
            *(
                F.count_if(F.col("kind") == ",".join(by)).alias(name)
                for name, by in _DISTINCT_COUNT_KEYS.items()
            )
        )
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(n_bits - 1))))
        .filter("getbit(mask, bit) = 1")
        .groupBy("bit")
        .agg(*(F.sum(name).alias(name) for name in _DISTINCT_COUNT_KEYS))
    )
