"""Column expressions for comparing allele sequences."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_base_sequence(allele: Column) -> Column:
    """Check whether an upper-case allele is a base sequence, not ``<DEL>``, ``*`` or a list."""
    return allele.rlike(r"\A[ACGTN]+\z")


def reverse_complement(bases: Column) -> Column:
    """Return the reverse complement of an upper-case base sequence."""
    return F.reverse(F.translate(bases, "ACGT", "TGCA"))


def shortest_length(alleles: Column) -> Column:
    """Return the length of the shortest allele."""
    return F.array_min(F.transform(alleles, lambda allele: F.length(allele)))


def common_prefix_length(alleles: Column, limit: Column) -> Column:
    """Return the length of the alleles' longest common prefix, capped at ``limit``."""
    first = alleles[0]
    return _binary_search_length(
        limit, lambda n: F.forall(alleles, lambda a: a.startswith(F.left(first, n)))
    )


def common_suffix_length(alleles: Column, limit: Column) -> Column:
    """Return the length of the alleles' longest common suffix, capped at ``limit``."""
    return _binary_search_length(limit, lambda n: has_common_suffix(alleles, n))


def has_common_suffix(alleles: Column, length: Column) -> Column:
    """Check whether all alleles end in the same ``length`` bases."""
    return F.forall(
        alleles, lambda allele: allele.endswith(F.right(alleles[0], length))
    )


def _binary_search_length(
    limit: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest length up to ``limit`` that satisfies ``predicate``."""

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when((candidate <= limit) & predicate(candidate), candidate).otherwise(
            acc
        )

    return F.aggregate(
        F.sequence(F.length(F.bin(limit)) - 1, F.lit(0)), F.lit(0), try_set_bit
    )
