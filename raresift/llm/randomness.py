"""Statistical tests of whether a token was drawn at random from the alphabet of its encoding.

These are the classical tests (Knuth, The Art of Computer Programming, section 3.3.2), with their
usual normal and chi-squared approximations. A low p-value is evidence against randomness.
"""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raresift.llm.columns import let

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_DIGITS = string.digits

# Common encodings for secret keys, ordered by ascending alphabet size.
ALPHABETS = {
    "hex": _DIGITS + "abcdef",
    "hex_upper": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "base36_upper": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64_url": _UPPER + _LOWER + _DIGITS + "-_",
}
TESTS = ("p_symbols", "p_classes", "p_runs", "p_serial")

_MIN_P_VALUE = 1e-300
_STEPS_PER_DECADE = 100
_DECADES = 30


def infer_encoding(token: Column) -> Column:
    """Return the name of the first encoding in :data:`ALPHABETS` that matches the token, or null.

    Single-case alphabets also require a digit; otherwise every plain word would match one.
    """
    has_digit = token.rlike("[0-9]")
    candidates = []
    for name, alphabet in ALPHABETS.items():
        in_alphabet = F.translate(token, alphabet, "") == ""
        is_single_case = alphabet in (alphabet.lower(), alphabet.upper())
        candidates.append(
            F.when(in_alphabet & has_digit if is_single_case else in_alphabet, name)
        )
    return F.coalesce(*candidates)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values for :data:`TESTS`. The token must have at least two symbols.

    - ``p_symbols``: chi-squared test that all symbols of the alphabet are equally frequent.
    - ``p_classes``: the same for digits, uppercase and the rest; effective on short tokens too.
    - ``p_runs``: runs test on the lower and upper halves of the alphabet.
    - ``p_serial``: serial correlation test on the alphabet indices of adjacent symbols.
    """

    def run_tests(alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet).cast("double")
        return let(
            F.transform(
                F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
            ),
            lambda codes: F.struct(
                _symbol_uniformity(codes, alphabet_size).alias("p_symbols"),
                _class_uniformity(token, alphabet).alias("p_classes"),
                _runs(codes, alphabet_size).alias("p_runs"),
                _serial_correlation(codes, alphabet_size).alias("p_serial"),
            ),
        )

    alphabets = F.map_from_arrays(
        F.lit(list(ALPHABETS)), F.lit(list(ALPHABETS.values()))
    )
    return F.when(
        encoding.isNotNull(), let(F.try_element_at(alphabets, encoding), run_tests)
    )


def combined_p(tests: Column) -> Column:
    """Combine the p-values using Fisher's method. Return null if ``tests`` is null."""

    def tail_probability(half_statistic: Column) -> Column:
        terms = (half_statistic**n / math.factorial(n) for n in range(len(TESTS)))
        return F.least(F.exp(-half_statistic) * sum(terms), F.lit(1.0))

    neg_log_p_sum = sum(
        -F.log(F.greatest(tests[name], F.lit(_MIN_P_VALUE))) for name in TESTS
    )
    return F.when(tests.isNotNull(), let(neg_log_p_sum, tail_probability))


def drop_fdr_rejected(df: DataFrame, by: Sequence[str], rate: float) -> DataFrame:
    """Drop rows whose ``p`` is rejected by the Benjamini-Hochberg procedure within their group.

    The p-values are rounded up into fine logarithmic bins, which preserves the FDR guarantee and
    leaves at most 3,000 counts per group. The cutoffs are broadcast, so there must be few groups.
    """
    neg_log10_p = -F.log10(F.greatest(F.col("p"), F.lit(10.0**-_DECADES)))
    binned = df.withColumn("_step", F.floor(neg_log10_p * _STEPS_PER_DECADE))
    group_window = Window.partitionBy(*by)
    rank = F.sum("count").over(group_window.orderBy(F.desc("_step")))
    p = F.pow(10, -F.col("_step") / _STEPS_PER_DECADE)
    cutoffs = (
        binned.groupBy(*by, "_step")
        .count()
        .withColumn("is_low", p <= rate * rank / F.sum("count").over(group_window))
        .groupBy(*by)
        .agg(F.min(F.when(F.col("is_low"), F.col("_step"))).alias("_cutoff"))
    )
    return (
        binned.join(F.broadcast(cutoffs), list(by))
        .filter("_cutoff IS NULL OR _step < _cutoff")
        .select(*df.columns)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _adjacent_pairs(codes: Column) -> tuple[Column, Column]:
    return F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1)


def _symbol_uniformity(codes: Column, alphabet_size: Column) -> Column:
    def count_pairs(acc: Column, code: Column) -> Column:
        n_equal = F.when(code == acc["code"], acc["equal"] + 1).otherwise(0.0)
        return F.struct(
            code.alias("code"), n_equal.alias("equal"), (acc["n"] + n_equal).alias("n")
        )

    initial = F.struct(
        F.lit(-1).alias("code"), F.lit(0.0).alias("equal"), F.lit(0.0).alias("n")
    )
    equal_pairs = F.aggregate(F.sort_array(codes), initial, count_pairs)["n"]
    n = F.size(codes)
    return _chi_squared_tail(
        alphabet_size * (n + 2 * equal_pairs) / n - n, alphabet_size - 1
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    statistic, n_classes = F.lit(0.0), F.lit(0)
    for char_class in (_DIGITS, _UPPER, _LOWER + "+/-_"):
        observed = F.length(token) - F.length(F.translate(token, char_class, ""))
        fraction = 1 - F.length(F.translate(alphabet, char_class, "")) / F.length(
            alphabet
        )
        expected = F.length(token) * fraction
        statistic += F.zeroifnull(F.try_divide((observed - expected) ** 2, expected))
        n_classes += (fraction > 0).cast("int")
    return _chi_squared_tail(statistic, n_classes - 1)


def _runs(codes: Column, alphabet_size: Column) -> Column:
    def crosses_midpoint(code: Column, next_code: Column) -> Column:
        return ((code < alphabet_size / 2) != (next_code < alphabet_size / 2)).cast(
            "int"
        )

    n_pairs = F.size(codes) - 1
    n_crossings = _array_sum(F.zip_with(*_adjacent_pairs(codes), crosses_midpoint))
    return 2 * _normal_tail(F.abs(2 * n_crossings - n_pairs) / F.sqrt(n_pairs))


def _serial_correlation(codes: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = F.zip_with(*_adjacent_pairs(codes), lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_tail(
        F.abs(_array_sum(products)) / variance / F.sqrt(F.size(codes) - 1)
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper-tail probability (Wilson-Hilferty cube-root approximation)."""

    def to_z_score(dof: Column) -> Column:
        variance = 2 / (9 * dof)
        return (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)

    return _normal_tail(let(degrees_of_freedom, to_z_score))


def _normal_tail(z: Column) -> Column:
    """Return the standard normal upper-tail probability.

    Uses the Borjesson-Sundberg approximation, accurate to 0.3% even in the far tail.
    """

    def upper_tail(x: Column) -> Column:
        density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        return F.when(x >= 0, F.least(tail_prob, F.lit(0.5))).otherwise(1 - tail_prob)

    return let(z, upper_tail)
