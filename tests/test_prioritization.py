"""Test enrichment, filtering, control background rates and curation at threshold boundaries."""

import hashlib
from dataclasses import replace
from fractions import Fraction

import pytest

from raresift.operators import annotate, association, background, curate, reports
from raresift.operators.gene_lists import build_flag_column_names
from raresift.operators.prioritize import prioritize
from raresift.plans.case_control import case_control_calls
from raresift.plans.case_control_sql import CASE_CONTROL_CALLS
from raresift.settings import (
    DEFAULT_SETTINGS,
    LEGACY_PROFILE,
    MAIN_PROFILE,
    VCF_PROFILE,
    Settings,
)
from tests.support import assert_tables_equal, make_df, rows, run_sql

CALLS_SCHEMA = (
    "sample_id string, index_x string, symbol string, feature string, impact string"
)
HITS_SCHEMA = "chrom string, symbol string, sample_id string, cohort string"


def test_rarity_thresholds_are_inclusive(spark):
    frequencies = ["-", "0", "1e-05", "0.01", "0.05", "0.051"]
    effects = make_df(spark, "n int, afr_af string", list(enumerate(frequencies)))
    labelled = annotate.classify_rarity(annotate.fill_missing(effects), ["afr_af"])
    _, _, rare1, rare2 = zip(*rows(labelled))
    assert rare1 == ("NOB", "NOB", "true", "true", "false", "false")
    assert rare2 == ("NOB", "NOB", "true", "true", "true", "false")


@pytest.mark.parametrize(
    ("profile", "expected"),
    [(MAIN_PROFILE, ["false"] * 2), (LEGACY_PROFILE, ["NOB"] * 3)],
)
def test_profile_controls_deduplication_and_frequency_columns(spark, profile, expected):
    row = {"location": "1:5", "allele": "A", "af": "0.5"}
    equivalent_row = row | {"af": "5e-1", "exon": ""}
    distinct_row = row | {"exon": "1/2"}
    effects = make_df(spark, "vep_rows", [row, equivalent_row, distinct_row])
    cleaned = annotate.clean_effects(effects, profile, columns=["rare2"])
    assert [label for (label,) in rows(cleaned)] == expected


def test_missing_scores_rank_as_zero(spark):
    scores = [("case", "1", text) for text in ["-1", "-", "0", "2", "10"]] + [
        ("case", "2", "9")
    ]
    effects = make_df(spark, "cohort string, chrom string, cadd_raw string", scores)
    ranked = annotate.cadd_percentile(annotate.fill_missing(effects))
    assert [row[-1] for row in rows(ranked)] == [0, 0.25, 0.25, 0.75, 1, 0]


def test_gene_list_column_names_are_sanitized_and_unique():
    names = build_flag_column_names(["DDD", "ddd", "A.b", "gene"], reserved=["gene"])
    assert names == {"DDD": "DDD", "ddd": "ddd_", "A.b": "A_b", "gene": "gene_"}


@pytest.mark.parametrize(
    ("profile", "kept"), [(MAIN_PROFILE, "12567"), (VCF_PROFILE, "1256")]
)
def test_filter_thresholds(spark, profile, kept):
    annotations = make_df(
        spark,
        """index_x string, cohort string, impact string, rare2 string, pli_score double,
           cadd_percent double, sum_genes int, feature_type string""",
        [
            ("chr1", "case", "HIGH", "true", 0.7, 0.5, 0, "Transcript"),
            ("2", "case", "HIGH", "NOB", 0.0, 0.0, 2, "Transcript"),
            ("3", "case", "HIGH", "true", 0.9, 0.499, 1, "Transcript"),
            ("4", "case", "HIGH", "false", 1.0, 1.0, 5, "Transcript"),
            ("5", "case", "LOW", "true", 1.0, 1.0, 5, "Transcript"),
            ("6", "control", "HIGH", "true", 1.0, 1.0, 5, "Transcript"),
            ("7", "control", "LOW", "true", 1.0, 1.0, 5, "Transcript"),
            ("8", "case", "MODIFIER", "true", 1.0, 1.0, 5, "Transcript"),
            ("9", "case", "HIGH", "true", 1.0, 1.0, 5, "MotifFeature"),
        ],
    )
    assert rows(prioritize(annotations, profile=profile), "index_x") == [
        (key,) for key in kept
    ]


def test_control_sampling_follows_seeded_hash_order(spark):
    names = [f"c{n}" for n in range(9)]
    roster = make_df(
        spark, "roster", [(name, "control") for name in names] + [("a", "case")]
    )
    draws = background.draw_controls(
        roster, Settings(draw_size=3, iterations=4, seed=5)
    )

    def get_expected_draw(iteration):
        return sorted(
            names, key=lambda n: hashlib.md5(f"5:{iteration}:{n}".encode()).digest()
        )[:3]

    assert rows(draws) == [
        (i, *row) for i in range(1, 5) for row in enumerate(get_expected_draw(i), 1)
    ]
    with pytest.raises(
        ValueError, match="Cannot draw 10 controls: the roster lists only 9"
    ):
        background.draw_controls(roster)


def test_iteration_without_carriers_counts_as_zero(spark):
    settings = Settings(draw_size=2, iterations=2)
    draws = make_df(spark, "iteration int, sample_id string", zip([1, 1, 2, 2], "abcd"))
    hits = make_df(spark, HITS_SCHEMA, [("1", "G", "a")] * 3)
    assert rows(background.control_background(hits, draws, settings)) == [
        ("1", "G", 1, 1, 0.25)
    ]
    wide = background.background_wide(
        background.carrier_fractions(hits, draws, settings), settings
    )
    assert wide.columns == ["chrom", "symbol", "Cycle_1", "Cycle_2", "grand_mean"]
    assert rows(wide) == [("1", "G", 0.5, 0.0, 0.25)]


def test_resampling_reports_non_convergence(spark):
    roster = make_df(spark, "roster", [(f"c{n}", "control") for n in range(30)])
    hits = make_df(spark, HITS_SCHEMA, [("1", f"G{n}", f"c{n}") for n in range(30)])
    settings = replace(DEFAULT_SETTINGS, iterations=5)
    rates = background.background_until_converged(
        hits, roster, settings, Fraction(0), max_doublings=2
    )
    assert set(rows(rates, "iterations", "is_stable")) == {(20, False)}
    assert sum(rate for (rate,) in rows(rates, "grand_mean")) == pytest.approx(1)


def test_discard_list_and_curation_use_separate_thresholds(spark):
    rates = [("1", "G", rate, "HIGH") for rate in (0.05, 0.051, 0.5, 0.501)]
    genes = make_df(
        spark, "chrom string, symbol string, grand_mean double, impact string", rates
    )
    assert rows(background.genes_to_discard(genes), "grand_mean") == [(0.501,)]
    assert rows(curate.filter_background(genes), "grand_mean") == [(0.05,)]


def test_per_gene_cap_counts_distinct_variants(spark):
    sizes = {"five": 5, "six": 6}
    variants = [(f"v{n}", gene) for gene in sizes for n in range(sizes[gene])]
    records = [
        ("s", *variant, transcript) for variant in variants for transcript in "abc"
    ]
    capped = curate.cap_variants_per_gene(make_df(spark, CALLS_SCHEMA, records))
    assert rows(capped, "symbol", "n_variants") == [("five", 5)] * 15
    assert_tables_equal(curate.cap_variants_per_gene(capped), capped)


def test_gene_with_two_variants_in_one_sample_is_recurrent_and_shared(spark):
    records = [("s", "v1", "G", "t", "HIGH", 2), ("s", "v2", "G", "t", "HIGH", 1)]
    records.append(("s", "v1", "G", "u", "MODERATE", 2))
    calls = make_df(spark, f"{CALLS_SCHEMA}, alt_count int", records)
    assert rows(reports.rank_recurrent_genes(calls)) == [("HIGH", "G", 2, 1, 1)]
    assert rows(reports.count_variants_by_impact(calls)) == [
        ("HIGH", 2),
        ("MODERATE", 1),
    ]
    assert rows(reports.multi_hit_genes(calls, by="symbol")) == [("s", "G", 2, None)]
    assert rows(reports.compute_gene_sharing(calls, "shared"), "zygosity") == [
        ("highHet",),
        ("highHom",),
    ]
    assert rows(reports.compute_gene_sharing(calls, "private"), "zygosity") == [
        ("ModHom",)
    ]


def test_ranks_genes_above_threshold_with_ties(spark):
    sizes = {"top": 22, "tied": 22, "last": 21, "unlisted": 20}
    records = [
        (f"s{n}", "v", gene, "t", "LOW") for gene in sizes for n in range(sizes[gene])
    ]
    ranked = reports.rank_genes(make_df(spark, CALLS_SCHEMA, records * 2))
    assert rows(ranked, "gene_rank", "symbol") == [(1, "tied"), (1, "top"), (3, "last")]


def test_fisher_exact_test_matches_known_values(spark):
    samples = [
        (f"{cohort}{n}", cohort) for cohort in ("case", "control") for n in range(4)
    ]
    carriers = {"all": samples[:4], "three": samples[1:5], "none": samples[4:]}
    records = [("1", gene, *sample) for gene in carriers for sample in carriers[gene]]
    hits = make_df(spark, HITS_SCHEMA, records)
    result = association.gene_burden_test(hits, make_df(spark, "roster", samples))
    assert {
        gene: (p, q) for gene, p, q in rows(result, "symbol", "p_value", "q_value")
    } == {
        "all": pytest.approx((1 / 70, 3 / 70)),
        "three": pytest.approx((17 / 70, 17 / 70 * 3 / 2)),
        "none": (1.0, 1.0),
    }


def test_single_chromosome_run_matches_filtered_full_result(spark, odd_study):
    expected = run_sql(odd_study, f"FROM ({CASE_CONTROL_CALLS}) WHERE chrom = '1'")
    assert expected.num_rows > 100
    assert_tables_equal(
        case_control_calls(spark, odd_study, chromosomes=["chr1"]), expected
    )
