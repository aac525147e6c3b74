"""Structured Streaming jobs.

Each job stores its output and checkpoint in ``out_dir``. Rerunning with the same directory
processes only new files. Results do not depend on arrival order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.keys import key_position, position_bin, strip_chr
from raresift.operators import background
from raresift.operators.calls import MIN_QUAL, passes_quality
from raresift.operators.counts import alt_counts, filter_carriers
from raresift.operators.normalize import VARIANT
from raresift.operators.prioritize import get_gene_hits, join_carriers
from raresift.plans.annotation import prioritize_variants
from raresift.plans.counts import load_study_carriers
from raresift.schemas import CALL_TYPES
from raresift.settings import CASE, CONTROL, DEFAULT_SETTINGS, Settings
from raresift.sources.store import StoredTable
from raresift.sources.study import Source, Study
from raresift.streaming.arrivals import (
    WHOLE_FILE_CONF,
    Pace,
    read_call_stream,
    read_count_line_stream,
    run_stream,
)
from raresift.streaming.incremental import (
    append_batch_idempotent,
    track_value_changes,
    maintain_running_totals,
)
from raresift.workspace import checkpoint, configured, new_scratch_path

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _case_annotations(study: Study, settings: Settings) -> DataFrame:
    """Return prioritized case annotations joined with each gene's control background rates."""
    study.require("case_effects", "control_effects")
    control_draws = background.draw_controls(study.roster(), settings)
    prioritized = checkpoint(
        prioritize_variants(study.spark, study.files, settings=settings)
    )
    carriers = load_study_carriers(study, settings.min_alt_count)
    control_hits = get_gene_hits(prioritized, carriers).filter(
        F.col("cohort") == CONTROL
    )
    rates = background.control_background(control_hits, control_draws, settings)
    return background.join_background(
        prioritized.filter(F.col("cohort") == CASE), rates
    )


def stream_case_calls(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit each case's prioritized calls as its count files arrive.

    Annotations and control background are persisted on the first run and never refreshed. Calls
    are appended to ``case_calls``.
    """
    study = Study(spark, source)
    output_dir = out_dir or new_scratch_path(spark, "case-calls")
    static_table = StoredTable(spark, f"{output_dir}/case_annotations")
    if not static_table.run:
        static_table.write(_case_annotations(study, settings))

    counts = alt_counts(read_count_line_stream(study, pace))
    carriers = filter_carriers(counts, study.roster(), settings.min_alt_count)
    calls = join_carriers(static_table.read(), carriers).select(
        *CALL_TYPES, "written_at"
    )
    sink = f"{output_dir}/case_calls"
    run_stream(
        calls.writeStream.format("parquet").option("path", sink),
        f"{sink}_progress",
        pace,
    )
    return spark.read.schema(calls.schema).parquet(sink)


def stream_gene_carriers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain running counts of distinct carriers and variants per gene and cohort.

    Prioritized variants are persisted on the first run and never refreshed. The counts in
    ``gene_carriers`` are updated after each micro-batch.
    """
    study = Study(spark, source)
    output_dir = out_dir or new_scratch_path(spark, "gene-carriers")
    gene_key = ("chrom", "cohort", "symbol")
    static_table = StoredTable(spark, f"{output_dir}/prioritized_genes")
    if not static_table.run:
        prioritized = prioritize_variants(spark, source, settings=settings)
        static_table.write(prioritized.select(*gene_key, "index_x").distinct())
    counts = alt_counts(read_count_line_stream(study, pace))
    carriers = filter_carriers(counts, study.roster(), settings.min_alt_count)
    members = join_carriers(static_table.read(), carriers).selectExpr(
        *gene_key,
        "stack(2, true, sample_id, false, index_x) AS (is_carrier, member)",
        "written_at AS value",
    )
    first_seen = track_value_changes(
        members, (*gene_key, "is_carrier", "member"), F.array_min
    )

    def compute_deltas(changes: DataFrame, batch_id: int) -> DataFrame:
        return changes.selectExpr(
            *gene_key,
            "bigint(previous IS NULL AND is_carrier) AS n_carriers",
            "bigint(previous IS NULL AND NOT is_carrier) AS n_variants",
            "value AS first_seen",
        )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("cohort", "chrom", "symbol").agg(
            F.sum("n_carriers").alias("n_carriers"),
            F.sum("n_variants").alias("n_variants"),
            F.min("first_seen").alias("first_seen"),
        )

    return maintain_running_totals(
        first_seen,
        output_dir,
        "gene_carriers",
        ["chrom"],
        compute_deltas,
        aggregate,
        pace,
    )


def _to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Emit a row with ``sign`` 1 for each new value and a retraction (-1) for any previous value."""
    signed = changes.selectExpr(
        "*", "stack(2, 1L, value, -1L, previous) AS (sign, signed)"
    )
    return signed.filter("signed IS NOT NULL")


def stream_cohort_allele_totals(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain allele totals per variant and cohort as new and corrected counts arrive.

    A sample's latest count replaces its earlier ones. The totals in ``allele_totals`` are
    updated after each micro-batch.
    """
    study = Study(spark, source)
    output_dir = out_dir or new_scratch_path(spark, "allele-totals")
    variant_key = ("chrom", "cohort", "index_x")
    counts = filter_carriers(
        alt_counts(read_count_line_stream(study, pace)), study.roster(), 0
    )
    timestamped_counts = counts.withColumn("value", F.struct("written_at", "alt_count"))
    latest_counts = track_value_changes(
        timestamped_counts, ("sample_id", *variant_key), F.array_max
    )
    measures = {
        "n_samples": "1",
        "n_carriers": "int(signed.alt_count >= 1)",
        "n_homozygous": "int(signed.alt_count = 2)",
        "alt_total": "signed.alt_count",
    }

    def compute_deltas(changes: DataFrame, batch_id: int) -> DataFrame:
        return _to_signed_deltas(changes).selectExpr(
            *variant_key,
            *(f"sign * {expr} AS {name}" for name, expr in measures.items()),
        )

    def aggregate(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*variant_key).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return totals.withColumn(
            "stretch", position_bin(key_position(F.col("index_x")))
        )

    partition_cols = ["chrom", "stretch"]
    return maintain_running_totals(
        latest_counts,
        output_dir,
        "allele_totals",
        partition_cols,
        compute_deltas,
        aggregate,
        pace,
    ).drop(*partition_cols)


def stream_call_intake(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    min_qual: float = MIN_QUAL,
    pace: Pace = Pace(),
) -> DataFrame:
    """Filter incoming raw calls by quality and count ingested calls per sample and hour.

    A redelivered call counts once, in the UTC hour in which it was first written. Each passing
    call is appended once to ``passed_calls``, and running counts are maintained in ``intake``.
    """
    study = Study(spark, source)
    output_dir = out_dir or new_scratch_path(spark, "call-intake")
    call_key = ("sample_id", *VARIANT, "qual")
    calls = read_call_stream(study, pace).withColumns(
        {"chrom": strip_chr(F.col("chrom")), "value": F.unix_micros("written_at")}
    )
    first_written = track_value_changes(calls, call_key, F.array_min)
    is_passing = passes_quality(F.col("qual"), min_qual)

    def compute_deltas(changes: DataFrame, batch_id: int) -> DataFrame:
        passed_table = StoredTable(
            changes.sparkSession, f"{output_dir}/passed_calls", by=["batch"]
        )
        append_batch_idempotent(
            passed_table,
            batch_id,
            changes.filter(F.isnull("previous") & is_passing).select(*call_key),
        )
        return _to_signed_deltas(changes).select(
            "sample_id",
            F.expr(
                f"timestamp_micros(signed - pmod(signed, {_MICROS_PER_HOUR})) AS hour_start"
            ),
            F.col("sign").alias("n_calls"),
            (F.col("sign") * is_passing.cast("int")).alias("n_passed"),
        )

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("sample_id", "hour_start")
            .agg(F.sum("n_calls").alias("n_calls"), F.sum("n_passed").alias("n_passed"))
            .filter("n_calls != 0 OR n_passed != 0")
            .withColumn(
                "day", F.expr(f"string(unix_micros(hour_start) div {_MICROS_PER_DAY})")
            )
        )

    with configured(spark, WHOLE_FILE_CONF if study.files.sample_vcfs else {}):
        intake = maintain_running_totals(
            first_written,
            output_dir,
            "intake",
            ["day"],
            compute_deltas,
            aggregate,
            pace,
        )
    return intake.drop("day")
