"""Column expressions shared by the text operators."""

import uuid
from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raresift.operators.joins import measured_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("_row_id", "_row_hash")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def count_words(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace; 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def slice_text(text: Column, ranges: Column) -> Column:
    """Extract a substring of ``text`` for each ``[start, end)`` code point range in an array.

    Slicing a fixed-width encoding takes linear time; ``substring`` rescans the text for each range.
    """

    def extract(utf32: Column, span: Column) -> Column:
        chunk = F.substring(
            utf32, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), chunk), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(ranges, lambda r: extract(utf32, r)),
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the ranges before, between and after sorted, disjoint ``spans``, up to ``length``."""
    return F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], length.cast("long")),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def merge_spans(spans: DataFrame, name: str) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` spans into a sorted array per row key."""
    span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(span_window))
        .groupBy(*ROW_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name))
    )


def reserve_columns(
    df: DataFrame, *names: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Reserve ``names`` for temp columns. The callback drops them and restores the originals."""
    renames = {
        name: f"{name}_{uuid.uuid4().hex}"
        for name in df.columns
        if name.lower() in names
    }
    inverse = {temp_name: name for name, temp_name in renames.items()}
    return df.withColumnsRenamed(renames), lambda out: out.drop(
        *names
    ).withColumnsRenamed(inverse)


def with_row_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add :data:`ROW_KEY`, which distinguishes documents even with null or duplicate ids."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.xxhash64(
        "doc_id", "text", *extra_cols
    )
    return docs.withColumns(dict(zip(ROW_KEY, key)))


def join_on_row_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``annotations``, which must have at most one row per row key.

    The joined columns replace columns of the same name and are null for unmatched documents.
    """
    docs, restore = reserve_columns(docs, *ROW_KEY)
    keyed = with_row_key(docs.drop(*annotations.columns))
    return restore(measured_join(keyed, annotations, ROW_KEY, "left"))
