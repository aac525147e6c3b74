"""Jobs that process per-sample VEP JSON annotations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.keys import key_chrom
from raresift.operators.annotate import join_pli
from raresift.operators.documents import (
    VARIANT_COLUMNS,
    flatten_vep_variants,
    explode_most_severe_features,
    unreadable_documents,
)
from raresift.operators.gene_lists import (
    build_gene_list_matrix,
    join_gene_lists,
    build_lowercase_flag_names,
)
from raresift.operators.prioritize import prioritize_strict
from raresift.operators.scores import join_allele_scores
from raresift.operators.severity import consequence_terms, join_consequence_rank
from raresift.schemas import SCORED_TYPES
from raresift.settings import CORE_GENE_LISTS, DEFAULT_SETTINGS, Settings
from raresift.sources.effects import read_scored_tables
from raresift.sources.lookups import SCORE_SETS
from raresift.sources.outputs import Outputs
from raresift.sources.study import Source, Study
from raresift.workspace import checkpoint


def json_variants(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flatten JSON annotations to one row per sample and allele, with genotype, rsID and rarity.

    If ``out_dir`` is set, the rows are written to ``variants``, partitioned by sample, and
    skipped documents to ``unreadable_documents``.
    """
    study = Study(spark, source)
    documents = study.documents()
    variants = flatten_vep_variants(documents, settings.rare2).select(*VARIANT_COLUMNS)
    if outputs := Outputs(study, out_dir):
        outputs.export(unreadable_documents(documents), "unreadable_documents")
        outputs.export(variants, "variants", by=["sample_id"])
    return variants


def json_most_severe_features(spark: SparkSession, source: Source) -> DataFrame:
    """List the transcripts or regions annotated with each variant's most severe consequence."""
    features = explode_most_severe_features(
        flatten_vep_variants(Study(spark, source).documents())
    )
    feature_columns = (
        "element_id",
        "element_type",
        "csq_allele",
        "impact",
        "gene_id",
        "gene_symbol",
    )
    return features.select("sample_id", "index_x", *feature_columns, "csq_count")


def json_annotate(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    samples: Sequence[str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enrich JSON annotations with severity, gene lists, pLI and three deleteriousness scores.

    ``settings.rare2`` is the rarity threshold. If ``out_dir`` is set, the rows are written to
    ``scored``, partitioned by sample and chromosome, and skipped documents to
    ``unreadable_documents``.
    """
    study = Study(spark, source, samples=samples)
    documents = study.documents()
    features = explode_most_severe_features(
        flatten_vep_variants(documents, settings.rare2)
    )
    terms = consequence_terms(study.lookup_lines("terms"))
    ranked = checkpoint(
        join_consequence_rank(features, terms, "most_severe_consequence")
    )
    flag_names = build_lowercase_flag_names(CORE_GENE_LISTS)
    gene_matrix = build_gene_list_matrix(
        study.gene_lists(), flag_names, counted=CORE_GENE_LISTS
    )
    scored = (
        ranked.transform(join_allele_scores, study.scores, SCORE_SETS)
        .transform(join_gene_lists, gene_matrix, gene="gene_id")
        .transform(
            join_pli, study.pli(), transcript="element_id", name="pli", fill=None
        )
    )
    if outputs := Outputs(study, out_dir):
        outputs.export(unreadable_documents(documents), "unreadable_documents")
        scored_with_chrom = scored.withColumn("chrom", key_chrom(F.col("index_x")))
        outputs.export(scored_with_chrom, "scored", by=["sample_id", "chrom"])
    return scored.select(*SCORED_TYPES)


def json_strict_filter(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    samples: Sequence[str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return genic variants that pass all filters, including the per-sample CADD quantile cutoff.

    Scored rows are read from the study's ``sample_tables`` if available, and otherwise computed
    from its JSON annotations. If ``out_dir`` is set, the result is written to ``filtered``,
    partitioned by sample.
    """
    study = Study(spark, source, samples=samples)
    if study.files.sample_tables:
        scored = study.of_samples(read_scored_tables(spark, study.files.sample_tables))
    else:
        scored = json_annotate(spark, source, samples=samples, settings=settings)
    filtered = prioritize_strict(checkpoint(scored), settings)
    if outputs := Outputs(study, out_dir):
        outputs.export(filtered, "filtered", by=["sample_id"])
    return filtered
