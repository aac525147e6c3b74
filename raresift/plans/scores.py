"""Jobs that load and query genome-wide deleteriousness scores."""

from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.keys import key_chrom, position_bin, strip_chr
from raresift.operators import intervals, scores, sketches
from raresift.operators.documents import flatten_vep_variants
from raresift.plans.calls import merge_cohort_calls
from raresift.sources.effects import read_sample_tables
from raresift.sources.lines import numbered_lines, read_lines
from raresift.sources.lookups import SCORE_SETS, parse_scores
from raresift.sources.outputs import Outputs
from raresift.sources.store import StoredTable, split_into_ranges
from raresift.sources.study import Source, Study, score_store
from raresift.workspace import checkpoint, new_scratch_path

# A line ID encodes the release, the file's ingestion order and the line number within the file.
_FILES_PER_RELEASE = 2**16
_LINES_PER_FILE = 2**36


def upsert_allele_scores(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    deliveries: int = 2,
    release: int = 0,
) -> DataFrame:
    """Upsert score files into a single stored lookup table.

    The table is partitioned by score set, chromosome and position bin, so upserts and lookups can
    prune partitions. Pass ``out_dir`` to other jobs as the study's ``score_store``.

    Table input is committed in ``deliveries`` batches, so a failure loses at most one batch. Text
    files are committed one at a time. A higher ``release`` takes precedence regardless of ingestion
    order. Within a release, files are ranked by first ingestion and later files take precedence.
    Replaying a file is a no-op.
    """
    study = Study(spark, source)
    table = score_store(spark, out_dir or new_scratch_path(spark, "scores"))
    file_ranks = dict(table.notes.get("ranks", {}))

    def upsert_batch(lines: DataFrame) -> None:
        cleaned = scores.clean_scores(lines)
        table.merge(
            cleaned,
            _get_latest_scores_with_bin,
            order=["pos"],
            notes={"ranks": file_ranks},
        )

    score_files = [
        (score_set, file)
        for score_set in SCORE_SETS
        if (paths := getattr(study.files, score_set))
        for file in sorted(read_lines(spark, paths).inputFiles())
    ]
    for score_set, file in score_files:
        rank = release * _FILES_PER_RELEASE + len(file_ranks)
        line_id_offset = (
            file_ranks.setdefault(f"{release} {score_set} {file}", rank)
            * _LINES_PER_FILE
        )
        lines = parse_scores(numbered_lines(spark, unquote(file)), score_set)
        upsert_batch(lines.withColumn("line_id", F.col("line_id") + line_id_offset))
    for batch in (
        []
        if score_files
        else split_into_ranges(study.scores(), F.col("line_id"), deliveries)
    ):
        upsert_batch(batch)
    return table.read().drop("stretch")


def _get_latest_scores_with_bin(lines: DataFrame) -> DataFrame:
    return scores.get_latest_scores(lines).withColumn(
        "stretch", position_bin(F.col("pos"))
    )


def score_cohort_variants(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    merged_dir: str | None = None,
    chromosomes: Sequence[str] | None = None,
) -> DataFrame:
    """Score the merged cohorts' alleles, reading only the required score table partitions.

    Variants are read from ``merged_dir``, an output directory of ``merge_cohort_calls``, or from
    the raw calls if it is not set. If the study has no ``score_store``, one is first built in the
    output directory. The result is written to ``scored_variants``, partitioned by chromosome.
    """
    output_path = out_dir or new_scratch_path(spark, "scored-variants")
    files = Study(spark, source).files
    if not files.score_store:
        if not score_store(spark, output_path).run:
            upsert_allele_scores(spark, files, output_path, deliveries=1)
        files = replace(files, score_store=output_path)
    study = Study(spark, files, chromosomes)
    if merged_dir:
        sites = study.on_chromosomes(StoredTable(spark, f"{merged_dir}/merged").read())
    else:
        sites = merge_cohort_calls(spark, files, chromosomes=chromosomes)
    table = StoredTable(spark, f"{output_path}/scored_variants", by=["chrom"])
    retained_partitions = table.parts() if study.is_selection else ()
    table.write(
        scores.score_alleles(sites, study.scores),
        keep=retained_partitions,
        order=["pos"],
    )
    return study.on_chromosomes(table.read())


def approx_score_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate percentiles per score set, for choosing deleteriousness thresholds."""
    return sketches.approx_score_quantiles(Study(spark, source).scores())


def attach_fathmm_scores(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Add the non-coding FATHMM score to every row of the effect table."""
    study = Study(spark, source)
    scored = scores.join_fathmm_scores(study.effects(), study.scores)
    if outputs := Outputs(study, out_dir):
        outputs.export(scored, "effects_with_fathmm", by=["cohort"])
    return scored.select("cohort", "index_x", "gene", "feature", "fathmm_score")


def range_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Find the indexed interval that fully contains each annotated position or range."""
    study = Study(spark, source)
    locations = intervals.split_location(study.effects().select("location").distinct())
    ranges = intervals.parse_ranges(study.lookup_lines("ranges"))
    joined = intervals.range_lookup(checkpoint(locations), ranges, "first", "last")
    return joined.select("location", "shard", "lows", "ups")


def sharded_cadd_lookup(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    chromosomes: Sequence[str] | None = None,
) -> DataFrame:
    """Add CADD scores to per-sample variant tables by looking up each variant's score shard.

    Variants are read from the study's ``sample_tables`` if configured, and otherwise from its
    JSON annotations. If ``out_dir`` is set, the scored tables are written to ``cadd_scored``.
    """
    study = Study(spark, source, chromosomes)
    variant_key = F.col("index_x")
    if study.files.sample_tables:
        sample_tables = read_sample_tables(
            spark, study.files.sample_tables, study.chromosomes
        )
        variants = sample_tables.withColumn(
            "index_x", strip_chr(variant_key)
        ).distinct()
    else:
        variants = flatten_vep_variants(study.documents()).select(
            "sample_id", "index_x"
        )
    scored = scores.lookup_sharded_cadd_scores(
        checkpoint(study.on_chromosomes(variants, key_chrom(variant_key))),
        intervals.parse_ranges(study.lookup_lines("ranges")),
        study.scores,
    )
    if outputs := Outputs(study, out_dir):
        outputs.export(scored, "cadd_scored", by=["sample_id", "chrom"])
    return scored.select("sample_id", "index_x", "chrom", "pos", "shard", "cadd")
