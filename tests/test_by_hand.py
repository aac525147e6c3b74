"""Tests for reports, audits and statistics, using synthetic rows and hand-computed results."""

import hashlib

import numpy as np
import pytest

from raresift.operators import (
    association,
    audits,
    density,
    gene_lists,
    genotypes,
    reports,
    segments,
    severity,
    sweep,
)
from raresift.operators.counts import all_alt_counts
from tests.support import make_df, rows

CALLS_SCHEMA = """sample_id string, index_x string, gene string, symbol string, feature string,
    consequence string, impact string, sum_genes int, alt_count int, cadd_raw double"""
CARRIERS_SCHEMA = (
    "cohort string, sample_id string, chrom string, index_x string, alt_count int"
)
MB = 1_000_000


@pytest.fixture
def calls(spark):
    records = [
        ("a", "1:5:/A", "G1", "S", "T1", "stop,splice", "HIGH", 2, 2, 1.0),
        ("a", "1:5:/A", "G1", "S", "T2", "swap", "MODERATE", 2, 2, 1.0),
        ("a", "1:9:/C", "G2", "S", "T3", "stop", "HIGH", 2, 1, 1.0),
        ("b", "1:5:/A", "G1", "S", "T1", "stop,splice", "HIGH", 2, 1, 1.0),
        ("b", "1:70:/G", "G3", "R", "T4", "stop", "HIGH", 0, 2, 4.0),
    ]
    return make_df(spark, CALLS_SCHEMA, records).selectExpr(
        "*", "'1' AS chrom", "0.9d AS pli_score"
    )


def shared(spark, *records):
    """Build a descent segments DataFrame from (sample 1, sample 2, chrom, start, end) tuples."""
    return make_df(
        spark,
        "descent_segments",
        [(a, 1, b, 2, *interval) for a, b, *interval in records],
    )


def reference_kde(grid, values):
    quartiles = np.percentile(values, [25, 75])
    bandwidth = (
        0.9
        * min(np.std(values, ddof=1), np.ptp(quartiles) / 1.34)
        * len(values) ** -0.2
    )
    z = (np.array(grid)[:, None] - values) / bandwidth
    return bandwidth, np.exp(-z * z / 2).mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)


def test_per_sample_reports(calls):
    assert rows(reports.count_variants_by_sample_impact(calls)) == [
        ("a", "HIGH", 2),
        ("a", "MODERATE", 1),
        ("b", "HIGH", 2),
    ]
    assert rows(reports.count_sample_genes_by_list_count(calls)) == [
        ("a", 2, 2),
        ("b", 0, 1),
        ("b", 2, 1),
    ]
    assert rows(reports.count_variants_by_sample_consequence(calls)) == [
        ("a", "HIGH", "stop", 2),
        ("a", "MODERATE", "swap", 1),
        ("b", "HIGH", "stop", 2),
    ]
    assert [n for *_, n in rows(reports.count_sample_genes_and_transcripts(calls))] == [
        1,
        3,
        2,
        2,
    ]
    points = rows(reports.build_score_profile(calls), "sample_id", "cohort_points")
    assert points == [("a", 3), ("a", 3), ("b", 3), ("b", 3)]
    assert rows(reports.multi_hit_genes(calls)) == []
    assert rows(reports.multi_hit_genes(calls, by="symbol")) == [("a", "S", 2, None)]


def test_densities_match_reference_gaussian_kde(spark, calls):
    totals = [1, 1, 2, 3, 8]
    burden = make_df(spark, "tot long", zip(totals))
    _, grid, densities, bands = zip(*rows(density.burden_density(burden)))
    bandwidth, expected = reference_kde(grid, totals)
    assert grid == pytest.approx(np.linspace(1 - 3 * bandwidth, 8 + 3 * bandwidth, 512))
    assert densities == pytest.approx(expected)
    assert list(bands) == np.searchsorted([1, 7, 7.8, 8], grid, "right").tolist()

    high_impact_df = density.score_density(calls).filter(
        "score_name = 'cadd_raw' AND impact = 'HIGH'"
    )
    grid, densities = zip(*rows(high_impact_df, "x", "density"))
    assert grid == pytest.approx(np.linspace(1, 4, 512))
    assert densities == pytest.approx(reference_kde(grid, [1, 1, 1, 4])[1])


def test_counts_permutations_with_at_least_the_observed_case_burden(spark):
    burdens = {"a": 2, "b": 1, "c": 1, "d": 0, "e": 0}
    cohorts = ["case"] * 2 + ["control"] * 3
    roster = list(zip(burdens, cohorts))
    carriers = [
        (cohort, sample, "1", "1:5:/A", burdens[sample])
        for sample, cohort in roster[:3]
    ]
    hits = make_df(spark, CARRIERS_SCHEMA, carriers).selectExpr("*", "'S' AS symbol")

    def compute_permuted_burden(iteration):
        order = sorted(
            burdens,
            key=lambda sample: hashlib.md5(
                f"42:{iteration}:{sample}".encode()
            ).digest(),
        )
        return burdens[order[0]] + burdens[order[1]]

    extreme_count = sum(
        compute_permuted_burden(iteration) >= 3 for iteration in range(1, 100)
    )
    result_df = association.burden_permutation_test(
        hits, make_df(spark, "roster", roster), 99
    )
    assert rows(result_df) == [("1", "S", 3, extreme_count, (extreme_count + 1) / 100)]


def test_sweep_supports_any_number_of_threshold_combinations(spark):
    annotation = spark.sql(
        """SELECT 'case' cohort, 'chr1:5:/A' index_x, 'G' gene, 'HIGH' impact, 0.7d pli_score,
                  'Transcript' feature_type, 0.5d cadd_percent, 1 sum_genes, 'false' rare1,
                  'true' rare2"""
    )
    carriers = make_df(
        spark, CARRIERS_SCHEMA, [("case", sample, "1", "1:5:/A", 1) for sample in "aab"]
    )
    actual = rows(
        sweep.sweep_thresholds(annotation, carriers, pli_percents=range(50, 100, 10))
    )
    assert len(actual) == 90
    for af, pli, cadd, min_lists, *counts in actual:
        passes = af == 5 and (min_lists == 1 or pli <= 70 and cadd == 50)
        assert counts == ([1, 1, 2, 2] if passes else [0] * 4)


def test_runs_of_homozygosity(spark, calls):
    roh_df = shared(
        spark,
        ("a", "a", "chr1", 5, 2 * MB),
        ("a", "a", "1", 2 * MB, 8 * MB),
        ("a", "a", "1", 1, 5),
        ("a", "a", "X", 0, 5 * MB),
        ("b", "b", "1", 1, 69),
    )
    roster = make_df(spark, "roster", [("a", "case", "LOSS"), ("b", "case", None)])
    inbreeding = segments.compute_inbreeding_coefficient(roh_df, roster)
    assert rows(inbreeding, "sample_id", "n_runs", "roh_bp") == [
        ("a", 1, 8 * MB - 5),
        ("b", 0, 0),
    ]
    assert rows(segments.compute_roh_by_class(roh_df, roster, "LOSS")) == [
        ("a", "intermediate", 2, 2, pytest.approx(6.999995)),
        ("a", "long", 3, 1, 6.0),
        ("a", "short", 1, 1, pytest.approx(4e-6)),
    ]
    calls_in_roh = segments.find_homozygous_calls_in_roh(calls, roh_df)
    assert rows(calls_in_roh) == [("a", "1:5:/A", "S", 2, 2 * MB - 5)]


def test_variants_shared_by_descent(spark, calls):
    ibd_segments = [
        ("b", "a", "chr1", 5, 80),
        ("a", "b", "1", 5, 80),
        ("a", "b", "2", 1, 99),
    ]
    result_df = segments.find_ibd_shared_variants(calls, shared(spark, *ibd_segments))
    assert rows(result_df) == [("1:5:/A", "a", "b", 1, 75)]


def test_profile_concordance_is_reported_per_call(spark):
    schema = "sample_id string, index_x string, grand_mean double"
    main_df = make_df(
        spark, schema, [("a", "v", 0.2), ("a", "v", 0.1), ("a", "w", 0.0)]
    )
    legacy_df = make_df(spark, schema, [("a", "v", 0.3), ("b", "v", 0.3)])
    assert rows(audits.profile_concordance(main_df, legacy_df)) == [
        ("a", "v", "both", 0.1, 0.3),
        ("a", "w", "main_only", 0.0, None),
        ("b", "v", "legacy_only", None, 0.3),
    ]


def test_audits_and_most_severe_consequence(spark):
    columns = ("location", "feature", "consequence", "af")
    records = [
        ("chr1:5", "T1", "swap,stop", " NA"),
        ("1:5", "T2", "stop", "0.1,0.2"),
        ("1:5", "T3", "swap", "1.5"),
        ("1:7-8", "T1", "unlisted", "1e-3"),
    ]
    common_fields = {"cohort": "case", "allele": "A"}
    effects = make_df(
        spark,
        "vep_rows",
        [common_fields | dict(zip(columns, record)) for record in records],
    )
    audit_df = audits.annotation_field_audit(effects).filter("column_name = 'af'")
    assert rows(audit_df) == [("case", "af", 4, 1, 1, 1, 1)]

    carriers = make_df(
        spark,
        CARRIERS_SCHEMA,
        [("case", "a", "1", key, 1) for key in ("1:5:/A", "1:6:/CA")],
    )
    assert rows(audits.unmatched_variant_audit(effects, carriers)) == [
        ("case", "1:6:/CA", "no_annotation", 0, 1),
        ("case", "1:7-8:/A", "no_carrier", 1, 0),
    ]

    lines = [
        "SO term\td\ta\tn\tIMPACT",
        "stop\td\ta\tn\tHIGH",
        "swap\td\ta\tn\tMODERATE",
    ]
    terms = make_df(
        spark, "lookup_lines", [(n, "terms.tsv", line) for n, line in enumerate(lines)]
    )
    most_severe_df = severity.get_worst_consequence_per_variant(
        effects, severity.consequence_terms(terms)
    )
    assert rows(most_severe_df) == [("case", "1:5:/A", "stop", 1, 4, 2)]


def test_malformed_allele_does_not_shift_later_allele_indexes(spark):
    counts_df = make_df(
        spark, "allele_counts", [("a", "chr1", 5, 4, 2, " G:0\tA:1  broken T:0")]
    )
    assert rows(all_alt_counts(counts_df).drop("written_at")) == [
        ("chr1:5:/A", "a", 1, 1),
        ("chr1:5:/T", "a", 3, 0),
    ]


def test_likelihoods_and_sample_quality(spark):
    def make_vcf_record(record_id, alt, *calls):
        samples = [
            {"sample_id": sample, "call_text": call}
            for sample, call in zip("ab", calls)
        ]
        return (
            record_id,
            "case",
            "1",
            5,
            ".",
            "A",
            alt,
            ".",
            ".",
            "CSQ=A|x",
            "GT:DP:GL",
            samples,
        )

    records = [
        make_vcf_record(1, "g", "1/1:10:-9,-3,0", "./.:99"),
        make_vcf_record(2, "C,G", "1/2:20", "0/2"),
    ]
    sites = make_df(spark, "vcf_records", records)
    assert rows(genotypes.compute_biallelic_likelihoods(sites)) == [
        (1, 1, "a", "A", 2, 0, 0.0)
    ]
    roster = make_df(spark, "roster", [("a", "case"), ("b", "case"), ("c", "control")])
    assert rows(genotypes.compute_sample_quality(sites, roster)) == [
        ("a", "case", 2, 2, 1.0, 1, 1, 2, 1, 2.0, 1, 15.0),
        ("b", "case", 2, 1, 0.5, 1, 0, 1, 0, None, 0, None),
        ("c", "control", 0, 0, None, 0, 0, 0, 0, None, 0, None),
    ]


def test_gene_list_matrix_supports_over_1000_lists(spark):
    entries = make_df(spark, "gene_lists", [("G", f"list{n}") for n in range(1001)])
    flag_columns = gene_lists.build_flag_column_names(
        gene_lists.get_gene_list_names(entries)
    )
    assert rows(gene_lists.build_gene_list_matrix(entries, flag_columns)) == [
        ("G", *[1] * 1001, 1001)
    ]
