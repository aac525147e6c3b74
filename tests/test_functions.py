"""Test column expressions against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from raresift.functions import alleles, genotypes, keys, labels, reads, text
from tests.support import make_df


@pytest.fixture
def check(spark):
    def assert_outputs(function, expected, input_type="string"):
        input_df = make_df(spark, f"x {input_type}", [(value,) for value in expected])
        assert dict(input_df.select("x", function(F.col("x"))).collect()) == expected

    return assert_outputs


def test_parses_only_finite_decimals(check):
    accepted = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1e-05": 1e-5,
        "2E+2": 200.0,
    }
    rejected = [
        "",
        "-",
        ".",
        "NA",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1,2",
        "1\n",
        "\t1",
        None,
    ]
    check(text.finite_decimal, accepted | dict.fromkeys(rejected))


def test_whole_number_accepts_only_ascii_digits(check):
    rejected = dict.fromkeys(["9" * 19, "+1", "٣"])
    check(text.whole_number, {"007": 7, "9" * 18: 10**18 - 1} | rejected)


def test_strip_chr_removes_one_lowercase_prefix(check):
    check(
        keys.strip_chr,
        {"chr1": "1", "chrchr1": "chr1", "Chr1": "Chr1", "h1": "h1", "chr": ""},
    )


def test_parses_variant_key_fields(check):
    check(keys.key_chrom, {"chr7:120:/AT": "chr7"})
    check(keys.key_position, {"7:120:/AT": 120, "7:120-121:/-": None})
    check(keys.key_allele, {"7:120:/AT": "AT", "7:120:/<DUP:TANDEM>": "<DUP:TANDEM>"})


def test_contigs_sort_in_karyotype_order(spark):
    expected = ["1", "chr2", "10", "chr22", "X", "chrY", "02", "GL1", "chrM", "*"]
    df = make_df(spark, "x string", [(name,) for name in sorted(expected)])
    assert [
        row.x for row in df.orderBy(keys.contig_sort_key(F.col("x"))).collect()
    ] == expected


def test_parses_genotype_into_allele_indexes(check):
    expected = {
        "0/0": [0, 0],
        "2|1": [2, 1],
        "./1": [None, 1],
        "3/0": [None, 0],
        "1": [1],
    }
    check(
        lambda gt: genotypes.allele_indexes(gt, F.lit(2)),
        expected | {"+1/ 1": [None, None]},
    )


@pytest.mark.parametrize(
    ("order", "places"),
    [("vcf", [0, 1, 1, 2, 3, 4, 5]), ("row_major", [0, 1, 1, 3, 2, 4, 5])],
)
def test_likelihood_index_for_each_ordering(check, order, places):
    def get_index(gt):
        return genotypes.likelihood_index(
            genotypes.allele_indexes(gt, F.lit(2)), F.lit(3), order
        )

    check(
        get_index, dict(zip(["0/0", "0/1", "1|0", "1/1", "0/2", "1/2", "2/2"], places))
    )


def test_dosage_counts_ref_unless_consequence_allele_is_alt(check):
    check(
        lambda csq: genotypes.consequence_dosage(csq, F.lit("A"), F.lit(2)),
        {"A": 2, "G": 0},
    )


def test_allele_common_prefix_and_suffix_lengths(check):
    def get_common_lengths(allele_list):
        values = F.split(allele_list, ",")
        limit = alleles.shortest_length(values)
        return F.array(
            alleles.common_prefix_length(values, limit),
            alleles.common_suffix_length(values, limit),
        )

    check(
        get_common_lengths,
        {"A,C": [0, 0], "ACA,A": [1, 1], "GATTACA,GATCACA,GAACA": [2, 3]},
    )


def test_cigar_lengths_and_validation(check):
    check(
        lambda c: reads.cigar_total(c, reads.GENOME_OPS), {"3S10M2I5M4D1=": 20, "5S": 0}
    )
    check(reads.leading_clip, {"2H13S5M4S": 15, "5M": 0})
    check(reads.trailing_clip, {"2H5M14S3H": 17, "5S5M": 0})
    check(reads.is_cigar, {"1M" * 20_000: True, "*": False, "5": False, "M5": False})


def test_quality_sum_excludes_low_quality_bases(check):
    check(lambda qual: reads.quality_sum(qual, 15), {"/0I": 55, "*": 0, "": 0})


def test_roh_class_upper_bounds_are_inclusive(check):
    check(
        labels.roh_class_order,
        {500_000: 1, 500_001: 2, 5_000_000: 2, 5_000_001: 3},
        "long",
    )


def test_impact_ranks(check):
    check(
        labels.impact_rank,
        {"HIGH": 4, "MODERATE": 3, "LOW": 2, "MODIFIER": 1, "high": None},
    )
