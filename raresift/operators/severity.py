"""Severity ranking of consequence terms, based on their order in the term file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raresift.functions.keys import effect_key
from raresift.functions.labels import impact_rank
from raresift.functions.text import or_missing

_HEADER_TERM = "SO term"
_IMPACT_FIELD_INDEX = 4


def consequence_terms(lines: DataFrame) -> DataFrame:
    """Parse the term file into ``term``, ``so_score`` and ``impact_rank``.

    The file has one line per ontology term, most severe first. ``so_score`` is the number of
    term lines that follow. Duplicate terms resolve to their last occurrence.
    """
    fields = F.split("line_text", "\t")
    reverse_line_window = Window.partitionBy("file_name").orderBy(F.desc("line_id"))
    return (
        lines.withColumn("term", F.trim(fields[0]))
        .filter(~F.col("term").isin("", _HEADER_TERM))
        .select(
            "term",
            (F.row_number().over(reverse_line_window) - 1).alias("so_score"),
            impact_rank(F.trim(F.get(fields, _IMPACT_FIELD_INDEX))).alias(
                "impact_rank"
            ),
        )
        .groupBy("term")
        .agg(
            F.min("so_score").alias("so_score"),
            F.min_by("impact_rank", "so_score").alias("impact_rank"),
        )
    )


def join_consequence_rank(
    df: DataFrame, terms: DataFrame, term_column: str = "term"
) -> DataFrame:
    """Add ``so_score`` and ``impact_rank``. Rows with no match in ``terms`` are dropped."""
    return df.join(terms.withColumnRenamed("term", term_column), term_column)


def get_worst_consequence_per_variant(
    effects: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return the most severe known term per cohort and variant, with its distinct feature count."""
    exploded_terms = effects.select(
        "cohort",
        effect_key().alias("index_x"),
        or_missing(F.col("feature")).alias("feature"),
        F.explode(F.split("consequence", ",")).alias("term"),
    )
    severity_columns = ("term", "so_score", "impact_rank")
    return (
        join_consequence_rank(exploded_terms, terms)
        .groupBy("cohort", "index_x", *severity_columns)
        .agg(F.count_distinct("feature").alias("n_features"))
        .groupBy("cohort", "index_x")
        .agg(
            F.max_by(F.struct(*severity_columns, "n_features"), "so_score").alias(
                "worst"
            )
        )
        .select("cohort", "index_x", "worst.*")
    )
