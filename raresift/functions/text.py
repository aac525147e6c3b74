"""Strict parsers for text fields. Invalid input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "-"

_DECIMAL = r"^ *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"


def finite_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces.

    Unlike a cast, this rejects ``NaN``, ``inf``, ``1d``, hexadecimal and overflowing values.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)


def whole_number(text: Column, max_digits: int = 18) -> Column:
    """Parse one to ``max_digits`` ASCII digits as a long."""
    return F.when(text.rlike(rf"^\d{{1,{max_digits}}}\z"), text.try_cast("long"))


def or_missing(text: Column) -> Column:
    """Replace null or empty text with the effect tables' missing-value marker."""
    return F.when(text != "", text).otherwise(MISSING)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, because Spark treats NaN as greater than any threshold."""
    return F.when(~F.isnan(number), number)


def split_fields(text: Column) -> Column:
    """Split text into fields delimited by one or more spaces or tabs."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t]+"), 0)
