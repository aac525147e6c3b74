"""Jobs that process the per-sample allele count files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.keys import key_chrom
from raresift.operators import audits, counts, sketches
from raresift.sources.counts import read_sample_counts, write_sample_counts
from raresift.sources.outputs import Outputs
from raresift.sources.store import StoredTable, split_into_ranges
from raresift.sources.study import Source, Study
from raresift.workspace import new_scratch_path

COUNT_COLUMNS = ("variant_key", "sample_id", "alt_count")
CARRIER_COLUMNS = ("cohort", "sample_id", "chrom", "index_x", "alt_count")
SAMPLE_BUCKETS = 8


def count_store(spark: SparkSession, folder: str) -> StoredTable:
    """Return the current counts table that :func:`upsert_sample_counts` maintains in ``folder``."""
    return StoredTable(spark, f"{folder}/current_counts", by=["chrom", "bucket"])


def merge_counts(
    table: StoredTable, incoming_counts: DataFrame, buckets: int = SAMPLE_BUCKETS
) -> None:
    """Upsert timestamped counts into a :func:`count_store`.

    The first merge sets the number of buckets; later merges ignore ``buckets``.
    """
    buckets = table.notes.get("buckets", buckets)
    bucket = F.pmod(F.xxhash64("sample_id"), F.lit(buckets)).cast("string")
    # Deduplication and the partitioned write share a single shuffle and sort.
    table.merge(
        counts.with_join_keys(incoming_counts).withColumn("bucket", bucket),
        lambda df: counts.latest_counts(df.repartition(*table.by), within=["bucket"]),
        order=["index_x"],
        gather=False,
        notes={"buckets": buckets},
    )


def load_study_counts(study: Study) -> DataFrame:
    """Load first-ALT counts, preferring a stored table or three-column files when available."""
    if study.files.count_store:
        stored_counts = study.on_chromosomes(
            count_store(study.spark, study.files.count_store).read()
        )
        keyed_counts = stored_counts.withColumn(
            "variant_key", F.expr("'chr' || index_x")
        )
        return keyed_counts.select(*COUNT_COLUMNS, "written_at")
    if study.files.sample_counts:
        sample_counts = read_sample_counts(
            study.spark, study.files.sample_counts, study.chromosomes
        )
        return study.on_chromosomes(sample_counts, key_chrom(F.col("variant_key")))
    return counts.alt_counts(study.count_lines())


def load_study_carriers(study: Study, min_alt_count: int = 1) -> DataFrame:
    """Load allele counts of at least ``min_alt_count`` for the samples in the roster."""
    carriers = counts.filter_carriers(
        load_study_counts(study), study.roster(), min_alt_count
    )
    return carriers.select(*CARRIER_COLUMNS)


def alt_counts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse variable-length count lines into variant key, sample ID and first-ALT count.

    If ``out_dir`` is set, rows are written to ``sample_counts`` as ``<sample>.<chrom>_counts.tsv``.
    """
    study = Study(spark, source)
    sample_counts = counts.alt_counts(study.count_lines()).select(*COUNT_COLUMNS)
    if outputs := Outputs(study, out_dir):
        counts_with_chrom = sample_counts.withColumn(
            "chrom", key_chrom(F.col("variant_key"))
        )
        outputs.export(
            counts_with_chrom,
            "sample_counts",
            ["sample_id", "chrom"],
            write_sample_counts,
        )
    return sample_counts


def all_alt_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse count lines for every alternate allele, preserving carriers at multi-allelic sites."""
    return counts.all_alt_counts(Study(spark, source).count_lines()).drop("written_at")


def load_carriers(
    spark: SparkSession,
    source: Source,
    *,
    chromosomes: Sequence[str] | None = None,
    min_alt_count: int = 1,
) -> DataFrame:
    """List the variants that each case and control carries, with annotation join keys.

    A ``min_alt_count`` of 2 selects homozygotes.
    """
    return load_study_carriers(Study(spark, source, chromosomes), min_alt_count)


def upsert_sample_counts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    deliveries: int = 2,
    buckets: int = SAMPLE_BUCKETS,
) -> DataFrame:
    """Upsert count files into a stored table of each sample's current counts.

    The latest count is kept, so out-of-order, repeated and interrupted merges are safe. The input
    is committed in ``deliveries`` batches by ``written_at``, so a failure loses only one batch.

    The table is partitioned by chromosome and sample bucket, so a sample's files rewrite only its
    bucket. Set ``buckets`` to about one per few dozen samples. Other jobs read the table as the
    study's ``count_store``.
    """
    table = count_store(spark, out_dir or new_scratch_path(spark, "counts"))
    incoming_counts = load_study_counts(Study(spark, source))
    for batch in split_into_ranges(
        incoming_counts, F.unix_micros("written_at"), deliveries
    ):
        merge_counts(table, batch, buckets)
    return table.read().drop(*table.by)


def approx_distinct_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct variants carried per sample, per cohort and study-wide."""
    return sketches.approx_distinct_variants(load_study_carriers(Study(spark, source)))


def unmatched_variant_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report variants, often indels, dropped because annotation and carrier join keys differ."""
    study = Study(spark, source)
    return audits.unmatched_variant_audit(study.effects(), load_study_carriers(study))
