"""Column expressions for parsing VCF sample columns, such as ``0/1:23:-45.2,0,-50.1``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from raresift.functions.text import finite_decimal

NO_CALL = "./."
REFERENCE_CALL = "0/0"
LIKELIHOOD_ORDERS = ("vcf", "row_major")


def alt_alleles(alt: Column) -> Column:
    """Split comma-separated alternate alleles into an array, which is empty for ``.``."""
    return F.when(alt != ".", F.split(alt, ",")).otherwise(F.array())


def site_alleles(ref: Column, alt: Column) -> Column:
    """Return REF followed by the alternate alleles, matching genotype allele indexes."""
    return F.concat(F.array(ref), alt_alleles(alt))


def count_occurrences(values: Column, value: Column | int | str) -> Column:
    """Count the array elements equal to ``value``."""
    return F.array_size(values) - F.array_size(F.array_remove(values, value))


def index_of(values: Column, value: Column | str) -> Column:
    """Return the 0-based index of the first element equal to ``value``, or null if not found."""
    return (F.nullifzero(F.array_position(values, value)) - 1).cast("int")


def extract_genotype(call: Column) -> Column:
    """Return the call's first field unchanged, or ``./.`` if it is missing."""
    return F.coalesce(
        F.nullif(F.substring_index(call, ":", 1), F.lit("")), F.lit(NO_CALL)
    )


def split_genotype(genotype: Column) -> Column:
    """Split a phased or unphased genotype into allele index strings."""
    return F.split(F.replace(genotype, F.lit("|"), F.lit("/")), "/")


def allele_indexes(genotype: Column, n_alts: Column) -> Column:
    """Parse the genotype's allele indexes, with null for any that is invalid for the site."""

    def parse_index(token: Column) -> Column:
        index = token.try_cast("int")
        return F.when(token.rlike(r"\A\d+\z") & (index <= n_alts), index)

    # Fast path: most calls in a cohort are reference calls and need no parsing.
    return F.when(genotype == REFERENCE_CALL, F.lit([0, 0])).otherwise(
        F.transform(split_genotype(genotype), parse_index)
    )


def is_diploid_call(indexes: Column) -> Column:
    """Check whether exactly two alleles were called; false for haploid and half-missing calls."""
    return (F.array_size(indexes) == 2) & (
        F.get(indexes, 0) + F.get(indexes, 1)
    ).isNotNull()


def format_key_index(format_keys: Column, key: str) -> Column:
    """Return the index of ``key`` in the FORMAT keys, whose order varies between records."""
    return index_of(F.split(format_keys, ":"), key)


def parse_likelihoods(text: Column) -> Column:
    """Parse a GL field into an array with null for invalid entries; null if GL is missing."""
    return F.when(~text.isin("", "."), F.transform(F.split(text, ","), finite_decimal))


def likelihood_index(indexes: Column, n_alleles: Column, order: str = "vcf") -> Column:
    """Return the index of a diploid genotype in the GL array.

    The ``vcf`` order is 0/0, 0/1, 1/1, 0/2; ``row_major`` is 0/0, 0/1, 0/2, 1/1.
    """
    if order not in LIKELIHOOD_ORDERS:
        raise ValueError(f"order must be one of {LIKELIHOOD_ORDERS}, not {order!r}.")
    low = F.array_min(indexes)
    high = F.array_max(indexes)
    if order == "vcf":
        return F.shiftright(high * (high + 1), 1) + low
    return low * n_alleles - F.shiftright(low * (low + 1), 1) + high


def consequence_dosage(
    csq_allele: Column, alt: Column, alt_count: Column, ploidy: int = 2
) -> Column:
    """Return the consequence allele's dosage: the ALT count if it is ALT, else the REF count."""
    return F.when(csq_allele == alt, alt_count).otherwise(ploidy - alt_count)
