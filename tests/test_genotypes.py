"""Test per-site genotype statistics against hand-computed values."""

import pytest

from raresift.operators import genotypes
from tests.support import make_df, rows


@pytest.fixture
def site(spark):
    def make_site_df(*calls, alt="A", csq="A"):
        samples = [
            {"sample_id": f"s{n}", "call_text": call} for n, call in enumerate(calls)
        ]
        record = (
            1,
            "case",
            "1",
            5,
            ".",
            "G",
            alt,
            ".",
            ".",
            f"CSQ={csq}|x",
            "GT:GL",
            samples,
        )
        return make_df(spark, "vcf_records", [record])

    return make_site_df


def test_only_diploid_calls_count_towards_frequencies(site):
    site_df = site("0/0", "1|0", "1/1", "./.", "./1", "1", None)
    assert rows(genotypes.compute_cohort_allele_freqs(site_df)) == [
        (1, "A", 3, 3, 3, 3, 3, *[0.5] * 4)
    ]
    assert rows(genotypes.compute_site_heterozygosity(site_df), "heterozygosity") == [
        (1 / 3,)
    ]


def test_frequencies_are_null_without_calls_or_matching_allele(site):
    columns = ("n_called", "csq_count", "maf", "csq_freq")
    uncalled = site("./.")
    unmatched = site("0/1", csq="-")
    assert rows(genotypes.compute_cohort_allele_freqs(uncalled), *columns) == [
        (0, 0, None, None)
    ]
    assert rows(genotypes.compute_cohort_allele_freqs(unmatched), *columns) == [
        (1, None, 0.5, None)
    ]


def test_allele_counts_include_partial_calls(spark, site):
    roster = make_df(
        spark, "roster", [("s0", "case"), ("s1", "case"), ("s2", "control")]
    )
    counts = genotypes.count_sample_alleles(
        site("1/2", "./2", "1/1", alt="A,C"), roster
    )
    assert rows(counts, "n_chr", "copies") == [(1, [0, 0, 1]), (2, [0, 1, 1])]


@pytest.mark.parametrize(("order", "likelihood"), [("vcf", -2.0), ("row_major", -3.0)])
def test_selects_likelihood_of_called_genotype(site, order, likelihood):
    result = genotypes.compute_multiallelic_likelihoods(
        site("1/1:0,-1,-2,-3,-4,-5", alt="A,C"), order
    )
    assert rows(result, "csq_count", "likelihood") == [(2, likelihood)]


def test_uninformative_likelihoods_do_not_bias_frequency_estimate(site):
    site_df = site("0/0", "0/0", "0/1", "0/0:-900,-400,-900", "1/1:-1,-1,-1", "./.")
    [(_, n_samples, frequency)] = rows(genotypes.estimate_allele_frequencies(site_df))
    assert (n_samples, frequency) == (5, pytest.approx(2 / 8))
