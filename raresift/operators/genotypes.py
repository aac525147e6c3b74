"""Per-sample genotypes and per-site genotype aggregates from VCF records.

Each record contains all of its samples, so nothing here shuffles genotypes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.genotypes import (
    allele_indexes,
    alt_alleles,
    consequence_dosage,
    count_occurrences,
    format_key_index,
    extract_genotype,
    is_diploid_call,
    likelihood_index,
    parse_likelihoods,
    index_of,
    site_alleles,
)
from raresift.functions.keys import variant_key
from raresift.functions.text import whole_number
from raresift.operators.counts import cohort_members
from raresift.operators.csq import csq_entries, entry_allele
from raresift.workspace import checkpoint

EM_STEPS = 25

_MIN_FREQUENCY = 1e-9


def _count_alt_alleles() -> Column:
    return F.array_size(alt_alleles(F.col("alt")))


def _with_alleles(sites: DataFrame) -> DataFrame:
    return sites.withColumn("alleles", site_alleles(F.col("ref"), F.col("alt")))


def _with_first_csq_allele(sites: DataFrame) -> DataFrame:
    return sites.withColumn(
        "csq_allele", entry_allele(F.get(csq_entries(F.col("info")), 0))
    )


def explode_sample_genotypes(sites: DataFrame) -> DataFrame:
    """Explode each record into one typed row per sample, keeping the record's other columns."""
    format_keys = F.col("format_keys")
    call_text = F.col("sample.call_text")
    gt = F.col("gt")
    format_values = F.split(call_text, ":")
    record_cols = {
        "n_alts": _count_alt_alleles(),
        "depth_place": format_key_index(format_keys, "DP"),
        "gl_place": format_key_index(format_keys, "GL"),
    }
    return (
        sites.withColumns(record_cols)
        .select("*", F.posexplode("samples").alias("sample_no", "sample"))
        .withColumns(
            {
                "gt": extract_genotype(call_text),
                "depth": F.get(format_values, "depth_place"),
                "gl": F.get(format_values, "gl_place"),
            }
        )
        .withColumns(
            {
                "sample_no": F.col("sample_no") + 1,
                "sample_id": F.col("sample.sample_id"),
                "is_phased": gt.contains("|"),
                "allele_indexes": allele_indexes(gt, F.col("n_alts")),
                "depth": whole_number(F.col("depth"), max_digits=9).cast("int"),
                "gl": parse_likelihoods(F.col("gl")),
            }
        )
        .drop("samples", "sample", *record_cols)
    )


def _get_diploid_genotypes(sites: DataFrame) -> DataFrame:
    return explode_sample_genotypes(sites).filter(
        is_diploid_call(F.col("allele_indexes"))
    )


def _get_roster_genotypes(sites: DataFrame, roster: DataFrame) -> DataFrame:
    members = cohort_members(roster).withColumnRenamed("cohort", "origin")
    return explode_sample_genotypes(sites).join(
        members, ["sample_id", "origin"], "left_semi"
    )


def count_sample_alleles(sites: DataFrame, roster: DataFrame) -> DataFrame:
    """Count each roster sample's ``copies`` of every allele at each site in its cohort's files."""
    indexes = F.col("allele_indexes")
    return _get_roster_genotypes(_with_alleles(sites), roster).select(
        "record_id",
        "sample_no",
        "sample_id",
        "chrom",
        "pos",
        F.array_size("alleles").alias("n_alleles"),
        F.array_size(F.array_compact(indexes)).alias("n_chr"),
        "alleles",
        F.transform(
            "alleles", lambda _, index: count_occurrences(indexes, index)
        ).alias("copies"),
    )


def compute_sample_quality(sites: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute call rate, zygosity, Ti/Tv, singleton count and depth for each case and control.

    All metrics except the site count use diploid calls only. A singleton is an alternate allele
    with exactly one copy across the cohort's called samples.
    """
    calls = checkpoint(
        _get_roster_genotypes(_with_alleles(sites), roster)
        .withColumn("held", F.sort_array(F.array_compact("allele_indexes")))
        .withColumn("held", F.when(F.size("held") == 2, F.col("held")))
        .selectExpr(
            "record_id",
            "sample_id",
            "held[0] AS low",
            "held[1] AS high",
            "if(held IS NULL, NULL, depth) AS depth",
            """transform(array_except(held, array(0)), n -> struct(
                   n AS alt_no, upper(alleles[0] || '>' || alleles[n]) AS change)) AS carried""",
        )
    )

    def count_substitutions(base_pairs: str) -> Column:
        substitutions = [
            f"{a}>{b}" for pair in base_pairs.split() for a, b in (pair, pair[::-1])
        ]
        matching_alts = F.filter(
            "carried", lambda alt: alt["change"].isin(substitutions)
        )
        return F.sum(F.array_size(matching_alts))

    sample_stats = calls.groupBy("sample_id").agg(
        F.count("*").alias("n_sites"),
        F.count("low").alias("n_called"),
        F.expr("count_if(low != high) AS n_het"),
        F.expr("count_if(low = high AND low > 0) AS n_hom_alt"),
        count_substitutions("AG CT").alias("n_transitions"),
        count_substitutions("AC AT CG GT").alias("n_transversions"),
        F.avg("depth").alias("mean_depth"),
    )
    singletons = (
        calls.selectExpr(
            "record_id", "sample_id", "low = high AS is_double", "inline(carried)"
        )
        .groupBy("record_id", "alt_no")
        .agg(
            F.expr("sum(1 + int(is_double)) AS copies"),
            F.min("sample_id").alias("sample_id"),
        )
        .filter("copies = 1")
        .groupBy("sample_id")
        .agg(F.count("*").alias("n_singletons"))
    )
    report = cohort_members(roster).join(sample_stats, "sample_id", "left")
    report = report.join(singletons, "sample_id", "left")
    return report.fillna(
        0, [name for name in report.columns if name.startswith("n_")]
    ).selectExpr(
        *"sample_id cohort n_sites n_called".split(),
        "try_divide(n_called, n_sites) AS call_rate",
        *"n_het n_hom_alt n_transitions n_transversions".split(),
        "try_divide(n_transitions, n_transversions) AS ti_tv",
        *"n_singletons mean_depth".split(),
    )


def count_first_alt_alleles(sites: DataFrame, roster: DataFrame) -> DataFrame:
    """Count each roster sample's copies of the first ALT, by variant key, in its cohort's files."""
    key = variant_key(F.col("chrom"), F.col("pos"), F.substring_index("alt", ",", 1))
    keyed_sites = sites.filter(_count_alt_alleles() > 0).withColumn("variant_key", key)
    return _get_roster_genotypes(keyed_sites, roster).select(
        "variant_key",
        "sample_id",
        count_occurrences(F.col("allele_indexes"), 1).alias("alt_count"),
    )


def compute_biallelic_likelihoods(sites: DataFrame) -> DataFrame:
    """Return each called sample's dosages and genotype likelihood at annotated biallelic sites."""
    annotated = _with_first_csq_allele(sites.filter(_count_alt_alleles() == 1)).dropna(
        subset=["csq_allele"]
    )
    alt_count = F.col("alt_count")
    return (
        _get_diploid_genotypes(annotated)
        .withColumn("alt_count", count_occurrences(F.col("allele_indexes"), 1))
        .select(
            "record_id",
            "sample_no",
            "sample_id",
            "csq_allele",
            "alt_count",
            consequence_dosage(F.col("csq_allele"), F.col("alt"), alt_count).alias(
                "csq_count"
            ),
            F.get("gl", alt_count).alias("likelihood"),
        )
    )


def compute_multiallelic_likelihoods(sites: DataFrame, order: str = "vcf") -> DataFrame:
    """Return each called sample's dosage and likelihood per CSQ allele at multiallelic sites.

    Both are null if the consequence allele is not one of the site's alleles.
    """
    csq_alleles = F.array_distinct(
        F.transform(csq_entries(F.col("info")), entry_allele)
    )
    per_allele = (
        _with_alleles(sites.filter(_count_alt_alleles() > 1))
        .withColumn("csq_allele", F.explode(F.array_remove(csq_alleles, "")))
        .withColumn("csq_index", index_of(F.col("alleles"), F.col("csq_allele")))
    )
    indexes = F.col("allele_indexes")
    csq_index = F.col("csq_index")
    likelihood = F.get("gl", likelihood_index(indexes, F.array_size("alleles"), order))
    return _get_diploid_genotypes(per_allele).select(
        "record_id",
        "sample_no",
        "csq_allele",
        "sample_id",
        count_occurrences(indexes, csq_index).alias("csq_count"),
        F.when(csq_index.isNotNull(), likelihood).alias("likelihood"),
    )


def _with_distinct_calls(sites: DataFrame, call_texts: Column) -> DataFrame:
    """Add ``calls``, an array of each distinct call ``text`` at a site and its sample count ``n``.

    Most samples at a site share a few calls, so deduplicating avoids parsing them repeatedly.
    """
    run_starts_sql = (
        "transform(texts, (text, n) -> if(n = 0 OR text != texts[n - 1], n, null))"
    )
    calls_sql = """transform(starts, (start, run) ->
        struct(texts[start] AS text, coalesce(get(starts, run + 1), size(texts)) - start AS n))"""
    return (
        sites.withColumn(
            "texts", F.sort_array(F.coalesce(F.array_compact(call_texts), F.array()))
        )
        .withColumn("starts", F.array_compact(F.expr(run_starts_sql)))
        .withColumn("calls", F.expr(calls_sql))
    )


def _with_genotype_counts(sites: DataFrame) -> DataFrame:
    """Add ``tally``, the distinct diploid genotypes with their ``indexes`` and sample count ``n``."""
    genotypes = F.transform(
        "samples.call_text", lambda call: F.substring_index(call, ":", 1)
    )
    genotype_counts = F.transform(
        "calls",
        lambda call: call.withField(
            "indexes", allele_indexes(call["text"], _count_alt_alleles())
        ),
    )
    return _with_distinct_calls(sites, genotypes).withColumn(
        "tally",
        F.filter(genotype_counts, lambda entry: is_diploid_call(entry["indexes"])),
    )


def _sum_over_called_samples(sample_expr: str) -> Column:
    """Sum a SQL expression of ``t.indexes`` over a site's called samples."""
    return F.expr(f"aggregate(tally, 0, (total, t) -> total + t.n * ({sample_expr}))")


def _count_allele_copies(allele_index: str) -> Column:
    return _sum_over_called_samples(
        f"2 - size(array_remove(t.indexes, {allele_index}))"
    )


def count_cohort_alleles(sites: DataFrame) -> DataFrame:
    """Compute REF, total ALT, minor and CSQ allele counts over each site's called samples."""
    csq_index = index_of(F.col("alleles"), F.col("csq_allele"))
    return (
        _with_genotype_counts(_with_first_csq_allele(_with_alleles(sites)))
        .withColumn("csq_index", csq_index)
        .withColumns(
            {
                "n_called": _sum_over_called_samples("1"),
                "ref_count": _count_allele_copies("0"),
            }
        )
        .withColumn("alt_count", 2 * F.col("n_called") - F.col("ref_count"))
        .select(
            "record_id",
            "csq_allele",
            "n_called",
            "ref_count",
            "alt_count",
            F.least("ref_count", "alt_count").alias("minor_count"),
            F.when(
                F.col("csq_index").isNotNull(), _count_allele_copies("csq_index")
            ).alias("csq_count"),
        )
    )


def compute_cohort_allele_freqs(sites: DataFrame) -> DataFrame:
    """Return :func:`count_cohort_alleles` plus allele frequencies (null if no sample is called)."""
    freq_to_count_col = {
        "ref_freq": "ref_count",
        "alt_freq": "alt_count",
        "maf": "minor_count",
        "csq_freq": "csq_count",
    }
    allele_number = 2 * F.col("n_called")
    return count_cohort_alleles(sites).withColumns(
        {
            name: F.try_divide(count, allele_number)
            for name, count in freq_to_count_col.items()
        }
    )


def compute_site_heterozygosity(sites: DataFrame) -> DataFrame:
    """Compute the fraction of called samples that are heterozygous at each site."""
    return (
        _with_genotype_counts(sites)
        .select(
            "record_id",
            F.col("origin").alias("cohort"),
            "chrom",
            "pos",
            _sum_over_called_samples("1").alias("n_called"),
            _sum_over_called_samples("int(t.indexes[0] != t.indexes[1])").alias(
                "n_het"
            ),
        )
        .withColumn("heterozygosity", F.try_divide("n_het", "n_called"))
    )


def estimate_allele_frequencies(sites: DataFrame, steps: int = EM_STEPS) -> DataFrame:
    """Estimate the ALT frequency of biallelic sites by expectation maximization (EM).

    Each sample contributes its three genotype likelihoods. If any are missing, its called
    genotype is treated as certain instead.
    """
    gl_index = format_key_index(F.col("format_keys"), "GL")

    def parse_call(call_text: Column) -> Column:
        gl = parse_likelihoods(F.get(F.split(call_text, ":"), gl_index))
        indexes = allele_indexes(extract_genotype(call_text), F.lit(1))
        return F.struct(gl.alias("gl"), indexes.alias("indexes"))

    def get_log_likelihoods(call: Column) -> Column:
        gl = call["gl"]
        alt_count = count_occurrences(call["indexes"], 1)
        hard_call_gl = F.transform(
            F.lit([0, 1, 2]), lambda n: F.when(n == alt_count, 0.0).otherwise(-math.inf)
        )
        has_complete_gl = (F.array_size(gl) == 3) & F.forall(gl, F.isnotnull)
        return F.when(has_complete_gl, gl).when(
            is_diploid_call(call["indexes"]), hard_call_gl
        )

    weighted_likelihoods = F.zip_with(
        F.transform(F.transform("calls.text", parse_call), get_log_likelihoods),
        "calls.n",
        lambda log_likelihoods, n: F.array_append(log_likelihoods, n.cast("double")),
    )
    return (
        _with_distinct_calls(
            sites.filter(_count_alt_alleles() == 1), F.col("samples.call_text")
        )
        .select("record_id", F.array_compact(weighted_likelihoods).alias("evidence"))
        .mapInArrow(
            lambda batches: (_run_em_batch(batch, steps) for batch in batches),
            "record_id long, n_samples int, alt_freq double",
        )
    )


def _run_em_batch(sites: pa.RecordBatch, steps: int) -> pa.RecordBatch:
    """Run the EM iterations, vectorized over a batch of sites.

    Each element of a site's ``evidence`` holds three log10 likelihoods and a sample count.
    """
    evidence = sites["evidence"].flatten().flatten().to_numpy().reshape(-1, 4).T.copy()
    hom_ref, het, hom_alt = 10.0 ** (evidence[:3] - evidence[:3].max(axis=0))
    site_index = np.repeat(np.arange(len(sites)), sites["evidence"].value_lengths())
    n_samples = np.bincount(site_index, evidence[3], len(sites))

    frequency = np.full(len(sites), 0.5)
    for _ in range(steps):
        p = frequency[site_index]
        het_weight = het * 2 * p * (1 - p)
        hom_alt_weight = hom_alt * p * p
        dosage = (het_weight + 2 * hom_alt_weight) / (
            hom_ref * (1 - p) ** 2 + het_weight + hom_alt_weight
        )
        frequency = np.bincount(
            site_index, evidence[3] * dosage, len(sites)
        ) / np.maximum(2 * n_samples, 1)

    alt_freq = pa.array(frequency * (frequency >= _MIN_FREQUENCY), mask=n_samples == 0)
    return pa.record_batch(
        [sites["record_id"], n_samples.astype(np.int32), alt_freq],
        ["record_id", "n_samples", "alt_freq"],
    )
