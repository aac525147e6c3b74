"""Chromosome names and variant keys, which have the form ``chrom:pos:/alt``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AUTOSOMES = tuple(str(number) for number in range(1, 23))
CHROMOSOMES = (*AUTOSOMES, "X", "Y")
UNPLACED = "*"
POSITION_BIN_BITS = 25


def strip_chr(text: Column) -> Column:
    """Strip one leading ``chr`` prefix so that keys from different files match."""
    return F.substr(text, F.when(text.startswith("chr"), 4).otherwise(1))


def location_key(location: Column, allele: Column) -> Column:
    """Build the key for an allele at a ``chrom:pos`` or ``chrom:start-end`` location."""
    return F.concat_ws(":/", location, allele)


def variant_key(chrom: Column, pos: Column, alt: Column) -> Column:
    """Build the key for an allele at a position. REF is not part of the key."""
    return location_key(F.concat_ws(":", chrom, pos), alt)


def effect_key() -> Column:
    """Build the key for an effect table row, without the ``chr`` prefix."""
    return location_key(strip_chr(F.col("location")), F.col("allele"))


def key_chrom(key: Column) -> Column:
    """Extract the chromosome from a key or location without normalizing it."""
    return F.substring_index(key, ":", 1)


def key_position(key: Column) -> Column:
    """Extract the position from a key; null if its location is a range."""
    return F.split_part(key, F.lit(":"), F.lit(2)).try_cast("long")


def key_allele(key: Column) -> Column:
    """Extract the alternate allele from a key."""
    return F.regexp_extract(key, "(?s):/(.*)", 1)


def position_bin(pos: Column) -> Column:
    """Return the id of the position's bin (about 33 Mb), used to partition stored tables."""
    return F.zeroifnull(F.shiftright(pos, POSITION_BIN_BITS)).cast("string")


def contig_sort_key(name: Column) -> Column:
    """Build a sort key that orders 1 to 22, X, Y, other contigs by name, then unplaced reads."""
    contig = strip_chr(name)
    chrom_index = F.array_position(F.split(F.lit(",".join(CHROMOSOMES)), ","), contig)
    rank = F.when(chrom_index > 0, chrom_index).otherwise(
        (contig == UNPLACED).cast("long") + (len(CHROMOSOMES) + 1)
    )
    return F.concat(F.lpad(rank.cast("string"), 2, "0"), contig)
