"""Gene-level association tests for excess variant burden in cases versus controls."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raresift.operators.background import GENE_KEY, shuffle_samples
from raresift.operators.counts import cohort_members
from raresift.operators.joins import balanced_join
from raresift.operators.ordered import with_preceding_aggregate, compute_value_ranks
from raresift.settings import CASE, CONTROL, DEFAULT_SETTINGS
from raresift.workspace import checkpoint

PERMUTATIONS = 1000

_LOADS_PER_STEP = 256
_RANK_BLOCK_BITS = 12


def cohort_sizes(roster: DataFrame) -> tuple[int, int]:
    """Return the number of cases and the number of controls."""
    cohort = F.col("cohort")
    return tuple(
        roster.agg(F.count_if(cohort == CASE), F.count_if(cohort == CONTROL)).first()
    )


def gene_burden_test(hits: DataFrame, roster: DataFrame) -> DataFrame:
    """Run a one-sided Fisher exact test on carriers per gene, with Benjamini-Hochberg q-values.

    Genes with the same carrier counts share a p-value, so it is computed only once.
    """
    count_columns = ["case_carriers", "control_carriers"]
    cohort = F.col("cohort")
    genes = checkpoint(
        hits.select(*GENE_KEY, "cohort", "sample_id")
        .distinct()
        .groupBy(*GENE_KEY)
        .agg(F.count_if(cohort == CASE), F.count_if(cohort == CONTROL))
        .toDF(*GENE_KEY, *count_columns)
    )
    results = balanced_join(
        genes, _hypergeometric_upper_tails(genes, *cohort_sizes(roster)), count_columns
    )
    return with_q_value(checkpoint(results.select(*genes.columns, "p_value")))


def with_q_value(results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg adjustment of ``p_value``. Tied p-values get the same q-value."""
    scaled = compute_value_ranks(results, "p_value").selectExpr(
        "p_value",
        "-n_below AS from_top",
        "p_value * n_total / (n_below + n_equal) AS scaled",
    )
    block = F.shiftright("from_top", _RANK_BLOCK_BITS)
    running_min = with_preceding_aggregate(
        checkpoint(scaled),
        F.min,
        "scaled",
        "above",
        by=[],
        order="from_top",
        block=block,
    )
    q_values = running_min.selectExpr("p_value", "least(scaled, above) AS q_value")
    return balanced_join(results, q_values, ["p_value"]).select(
        *results.columns, "q_value"
    )


def _hypergeometric_upper_tails(
    genes: DataFrame, n_cases: int, n_controls: int
) -> DataFrame:
    """Compute the hypergeometric ``p_value`` for every split of each observed carrier total.

    Consecutive terms differ by a simple ratio, so summing the log ratios avoids factorials.
    """
    total_window = Window.partitionBy("n")
    log_ratio = F.expr(
        f"ln(try_divide(({n_cases} - k + 1d) * (n - k + 1), k * ({n_controls} - n + k)))"
    )
    splits = (
        f"explode(sequence(greatest(0, n - {n_controls}), least(n, {n_cases}))) AS k"
    )
    return (
        genes.selectExpr("case_carriers + control_carriers AS n")
        .distinct()
        .selectExpr("n", splits)
        .withColumn(
            "log_weight", F.sum(F.zeroifnull(log_ratio)).over(total_window.orderBy("k"))
        )
        .withColumn(
            "weight",
            F.exp(F.col("log_weight") - F.max("log_weight").over(total_window)),
        )
        .withColumn("tail", F.sum("weight").over(total_window.orderBy(F.desc("k"))))
        .select(
            "k",
            F.col("n") - F.col("k"),
            F.col("tail") / F.max("tail").over(total_window),
        )
        .toDF("case_carriers", "control_carriers", "p_value")
    )


def burden_permutation_test(
    hits: DataFrame,
    roster: DataFrame,
    permutations: int = PERMUTATIONS,
    seed: int = DEFAULT_SETTINGS.seed,
) -> DataFrame:
    """Estimate per gene how often permuted labels give at least the observed case allele load.

    Each sample's labels across all permutations are packed into one bitmask, which avoids
    exploding rows by permutation. Each gene has at most one row per sample.
    """
    loads = (
        hits.groupBy(*GENE_KEY, "cohort", "sample_id", "index_x")
        .agg(F.max("alt_count").alias("alt_count"))
        .groupBy(*GENE_KEY, "cohort", "sample_id")
        .agg(F.sum("alt_count").alias("load"))
    )
    gene_window = Window.partitionBy(*GENE_KEY).orderBy("sample_id")
    case_load = F.sum(F.when(F.col("cohort") == CASE, F.col("load")).otherwise(0))
    labeled_loads = (
        loads.join(_shuffled_labels(roster, permutations, seed), "sample_id")
        .withColumns(
            {
                "case_load": case_load.over(gene_window),
                "ends_gene": F.lead("sample_id").over(gene_window).isNull(),
            }
        )
        .sortWithinPartitions(*GENE_KEY, "sample_id")
        .drop("cohort", "sample_id")
    )
    return labeled_loads.mapInArrow(
        lambda batches: _count_extremes(batches, permutations),
        "chrom string, symbol string, case_load long, n_extreme long",
    ).withColumn("p_value", (F.col("n_extreme") + 1) / (permutations + 1))


def _shuffled_labels(roster: DataFrame, permutations: int, seed: int) -> DataFrame:
    """Pack each sample's ``labels`` into 64-bit words, one bit per permutation (1 = case)."""
    n_cases, _ = cohort_sizes(roster)
    case_bit = f"if(draw_no <= {n_cases}, shiftleft(1L, (iteration - 1) % 64), 0)"
    return (
        shuffle_samples(cohort_members(roster), permutations, seed)
        .groupBy("sample_id", F.expr("(iteration - 1) div 64 AS word_no"))
        .agg(F.expr(f"bit_or({case_bit}) AS word"))
        .groupBy("sample_id")
        .agg(F.expr("sort_array(collect_list(struct(word_no, word))).word AS labels"))
    )


def _count_extremes(
    batches: Iterator[pa.RecordBatch], permutations: int
) -> Iterator[pa.RecordBatch]:
    """Stream gene-sorted batches and count permutations that reach each gene's observed load."""
    partial_sums = np.zeros(permutations)
    for batch in batches:
        for start in range(0, len(batch), _LOADS_PER_STEP):
            chunk = batch.slice(start, _LOADS_PER_STEP)
            words = (
                chunk["labels"]
                .flatten()
                .to_numpy()
                .astype("<i8")
                .reshape(len(chunk), -1)
            )
            is_case = np.unpackbits(
                words.view(np.uint8), 1, permutations, bitorder="little"
            )
            is_gene_end = chunk["ends_gene"].to_numpy(zero_copy_only=False)

            # One row per gene ending in this chunk, plus one for a gene continuing into the next.
            loads = np.zeros((is_gene_end.sum() + 1, len(chunk)))
            loads[is_gene_end.cumsum() - is_gene_end, np.arange(len(chunk))] = chunk[
                "load"
            ]
            permuted_loads = loads @ is_case.astype(float)
            permuted_loads[0] += partial_sums
            partial_sums = permuted_loads[-1]

            genes = chunk.select([*GENE_KEY, "case_load"]).filter(chunk["ends_gene"])
            n_extreme = (
                permuted_loads[:-1] >= genes["case_load"].to_numpy()[:, None]
            ).sum(axis=1)
            yield genes.append_column("n_extreme", pa.array(n_extreme))
