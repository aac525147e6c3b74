"""Column expressions for the flags, CIGAR strings and base qualities of SAM alignments."""

from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSENT = "*"
QUALITY_OFFSET = 33

# CIGAR operations that consume the read, the reference, and both.
READ_OPS = "MIS=X"
GENOME_OPS = "MDN=X"
ALIGNED_OPS = "M=X"


class Flag(IntFlag):
    """SAM flag bits."""

    PAIRED = 1
    PROPER_PAIR = 2
    UNMAPPED = 4
    MATE_UNMAPPED = 8
    REVERSE = 16
    MATE_REVERSE = 32
    FIRST = 64
    SECOND = 128
    SECONDARY = 256
    DUPLICATE = 1024
    SUPPLEMENTARY = 2048


def has_flag(bits: Flag) -> Column:
    """Check whether any of ``bits`` is set in the ``flag`` column."""
    return F.expr(f"(flag & {bits.value}) != 0")


def flag_if(condition: Column, bit: Flag) -> Column:
    """Return the value of ``bit`` if the condition is true, else 0."""
    return F.when(condition, bit.value).otherwise(0)


def is_cigar(cigar: Column) -> Column:
    """Check whether the string is a sequence of CIGAR length and operation pairs."""
    return cigar.rlike(r"\A(?:\d++[MIDNSHP=X])++\z")


def cigar_total(cigar: Column, ops: str) -> Column:
    """Sum the lengths of the CIGAR elements whose operation is in ``ops``."""
    lengths = F.regexp_extract_all(cigar, F.lit(rf"(\d++)[{ops}]"), 1).try_cast(
        "array<long>"
    )
    return F.aggregate(lengths, F.lit(0).cast("long"), F.try_add)


def leading_clip(cigar: Column) -> Column:
    """Count the soft- and hard-clipped bases at the left end."""
    return cigar_total(F.regexp_extract(cigar, r"\A(?:\d++[SH])++", 0), "SH")


def trailing_clip(cigar: Column) -> Column:
    """Count the soft- and hard-clipped bases at the right end."""
    return cigar_total(F.regexp_extract(cigar, r"(?:\d++[SH])++\z", 0), "SH")


def cigar_items(cigar: Column) -> Column:
    """Parse each element's ``op``, ``length``, and 0-based ``read_offset``/``genome_offset``."""

    def append_item(acc: Column, item: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))

        def next_offset(field: str, ops: str) -> Column:
            consumed = F.when(previous["op"].isin(*ops), previous["length"]).otherwise(
                0
            )
            return F.coalesce(previous[field] + consumed, F.lit(0)).alias(field)

        parsed_item = F.struct(
            F.right(item, F.lit(1)).alias("op"),
            F.left(item, F.length(item) - 1).try_cast("int").alias("length"),
            next_offset("read_offset", READ_OPS),
            next_offset("genome_offset", GENOME_OPS),
        )
        return F.concat(acc, F.array(parsed_item))

    schema = (
        "array<struct<op: string, length: int, read_offset: int, genome_offset: long>>"
    )
    items = F.regexp_extract_all(cigar, F.lit(r"\d++\D"), 0)
    return F.aggregate(items, F.array().cast(schema), append_item)


def base_quality(qual: Column, pos: Column) -> Column:
    """Return the base quality at 1-based ``pos``, or null if the read has no qualities."""
    return F.when(
        qual != ABSENT, F.ascii(F.substr(qual, pos, F.lit(1))) - QUALITY_OFFSET
    )


def quality_sum(qual: Column, min_quality: int) -> Column:
    """Sum the base qualities of at least ``min_quality``; 0 if the read has no qualities."""

    def add_quality(total: Column, character: Column) -> Column:
        quality = F.ascii(character) - QUALITY_OFFSET
        return F.when(quality >= min_quality, total + quality).otherwise(total)

    zero = F.lit(0).cast("long")
    return F.when(qual == ABSENT, zero).otherwise(
        F.aggregate(F.split(qual, ""), zero, add_quality)
    )
