"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles.
Sketches are mergeable, and a merged sketch is a uniform sample of the union of the underlying sets.
This is enough to estimate resemblance, containment and the number of distinct shingles, with an
error of about ``1 / sqrt(k)``. All estimates are exact if the union has fewer than ``k`` shingles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raresift.llm.columns import WORD_PATTERN, let, null_to_empty

_HASH_BITS = 48
_DIGITS = _HASH_BITS // 4
_SHINGLES_PER_PART = 4096


@dataclass(frozen=True)
class BottomK:
    """Column expressions for bottom-``k`` sketches over shingles of ``width`` words."""

    k: int = 128
    width: int = 5

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text, ignoring case and whitespace differences.

        A text with fewer than ``width`` words is one shingle. Null, empty or blank text yields an
        empty sketch. Long texts are sketched in chunks, which are then merged.
        """
        words = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0
        )
        return let(F.transform(words, lambda word: F.xxhash64(word)), self._of_words)

    def _of_words(self, word_hashes: Column) -> Column:
        last_start = F.greatest(F.size(word_hashes) - self.width, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            hashed = F.xxhash64(
                *(F.get(word_hashes, start + i) for i in range(self.width))
            )
            return F.shiftrightunsigned(hashed, 64 - _HASH_BITS)

        def sketch_chunk(chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + _SHINGLES_PER_PART - 1, last_start)
            )
            return self._lowest(F.transform(starts, hash_shingle))

        sketches = F.transform(
            F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_PART)), sketch_chunk
        )
        return F.when(
            F.size(word_hashes) > 0, self._lowest(F.flatten(sketches))
        ).otherwise(F.array())

    def _lowest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a sketch of the union of their sets."""
        return self._lowest(F.concat(*sketches))

    def merge_groups(
        self, df: DataFrame, by: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in each group. Tasks shuffle only their ``k`` smallest hashes."""
        rank = F.dense_rank().over(
            Window.partitionBy(*by).orderBy(F.asc_nulls_last("_hash"))
        )
        return (
            df.select(*by, F.explode_outer(sketch_col).alias("_hash"))
            .withColumn("_rank", rank)
            .filter(F.col("_rank") <= self.k)
            .groupBy(*by)
            .agg(F.sort_array(F.collect_set("_hash")).alias(sketch_col))
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity; 1 if both sketches are empty."""
        return let(
            self.merge(left, right),
            lambda union: _size_ratio(
                F.array_intersect(F.array_intersect(left, right), union), union
            ),
        )

    def containment(self, query: Column, target: Column) -> Column:
        """Estimate the fraction of the shingles in ``query`` that also occur in ``target``.

        Returns 1 if ``query`` is empty, and null if its set is so much smaller that none of its
        hashes falls within the range covered by the ``target`` sketch.
        """
        limit = F.coalesce(F.get(target, self.k - 1), F.lit(2**_HASH_BITS))
        in_range = let(
            limit, lambda max_hash: F.filter(query, lambda value: value <= max_hash)
        )
        fraction = F.try_divide(
            F.size(F.array_intersect(query, target)), F.size(in_range)
        )
        return F.when(F.size(query) == 0, 1.0).otherwise(fraction)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        estimate = (self.k - 1) * 2.0**_HASH_BITS / (F.get(sketch, self.k - 1) + 1)
        return F.coalesce(estimate, F.size(sketch).cast("double"))


def _size_ratio(subset: Column, superset: Column) -> Column:
    return F.coalesce(F.try_divide(F.size(subset), F.size(superset)), F.lit(1.0))


def to_fingerprint(sketch: Column | str) -> Column:
    """Serialize a sketch to a string with twelve hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), _DIGITS, "0")), ""
    )


def from_fingerprint(fingerprint: Column | str) -> Column:
    """Deserialize a sketch from the output of :func:`to_fingerprint`."""
    values = F.regexp_extract_all(fingerprint, F.lit(f".{{{_DIGITS}}}"), 0)
    return F.transform(values, lambda digits: F.conv(digits, 16, 10).cast("long"))


def fingerprint_documents(docs: DataFrame, bottom_k: BottomK = BottomK()) -> DataFrame:
    """Add each text's ``sketch`` and its estimated ``n_shingles``, without a shuffle.

    Equal texts get equal sketches; see :meth:`BottomK.sketch` for null, empty and long texts. Null
    ids, duplicate rows and empty tables pass through. Existing output columns are overwritten.
    """
    sketched = docs.withColumn("sketch", bottom_k.sketch("text"))
    return sketched.withColumn("n_shingles", bottom_k.distinct_count(F.col("sketch")))
