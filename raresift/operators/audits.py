"""Data quality audits for silently dropped data and discrepancies between profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresift.functions.keys import effect_key
from raresift.functions.text import MISSING, finite_decimal
from raresift.operators.annotate import frequency_columns, numeric_columns


def annotation_field_audit(effects: DataFrame) -> DataFrame:
    """Count missing, malformed, out-of-range and valid values per cohort and numeric column."""
    name = F.col("column_name")
    text = F.trim("text")
    number = F.col("number")
    is_missing = text.isNull() | text.isin("", MISSING, "NA")
    is_out_of_range = (
        name.isin(frequency_columns(effects)) & ~number.between(0, 1)
    ) | ((name == "cadd_phred") & (number < 0))
    return (
        effects.unpivot("cohort", numeric_columns(effects), "column_name", "text")
        .withColumn("number", F.when(~is_missing, finite_decimal(text)))
        .groupBy("cohort", "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_missing).alias("n_missing"),
            F.count(number).alias("n_numbers"),
            F.count_if(is_out_of_range).alias("n_out_of_range"),
        )
        .selectExpr(
            "cohort",
            "column_name",
            "n_rows",
            "n_missing",
            "n_rows - n_missing - n_numbers AS n_malformed",
            "n_out_of_range",
            "n_numbers - n_out_of_range AS n_valid",
        )
    )


def unmatched_variant_audit(effects: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return each cohort's variants that have annotations but no carriers, or vice versa."""
    annotated = effects.select(
        "cohort", effect_key().alias("index_x"), F.lit(1).alias("n_rows")
    )
    carrier_keys = carriers.select("cohort", "index_x", "sample_id")
    return (
        annotated.unionByName(carrier_keys, allowMissingColumns=True)
        .groupBy("cohort", "index_x")
        .agg(
            F.count("n_rows").alias("n_annotations"),
            F.count_distinct("sample_id").alias("n_carriers"),
        )
        .filter("n_annotations = 0 OR n_carriers = 0")
        .selectExpr(
            "cohort",
            "index_x",
            "if(n_carriers = 0, 'no_carrier', 'no_annotation') AS problem",
            "n_annotations",
            "n_carriers",
        )
    )


def profile_concordance(main_calls: DataFrame, legacy_calls: DataFrame) -> DataFrame:
    """Report which profiles called each sample-variant pair, with their background rates."""
    rate_columns = ("main_grand_mean", "legacy_grand_mean")
    main_rates, legacy_rates = (
        calls.select("sample_id", "index_x", F.col("grand_mean").alias(column))
        for calls, column in zip((main_calls, legacy_calls), rate_columns)
    )
    found_in = """CASE WHEN legacy_grand_mean IS NULL THEN 'main_only'
                       WHEN main_grand_mean IS NULL THEN 'legacy_only' ELSE 'both' END"""
    return (
        main_rates.unionByName(legacy_rates, allowMissingColumns=True)
        .groupBy("sample_id", "index_x")
        .agg(*(F.min(column).alias(column) for column in rate_columns))
        .selectExpr("sample_id", "index_x", f"{found_in} AS found_in", *rate_columns)
    )
