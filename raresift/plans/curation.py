"""Jobs that build the curated variant list and the tables for its reports and charts.

Each job reads the study's ``calls`` files if available, and otherwise runs the case-control
analysis first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from raresift.operators import density, reports
from raresift.operators.curate import curate
from raresift.plans.case_control import case_control_calls
from raresift.settings import DEFAULT_SETTINGS, Settings
from raresift.sources.effects import read_calls
from raresift.sources.filesystem import Folder
from raresift.sources.outputs import Outputs
from raresift.sources.study import Source, Study
from raresift.workspace import checkpoint


def study_calls(study: Study, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the prioritized calls for all chromosomes, read from files or computed."""
    files = study.files
    if files.calls:
        return read_calls(study.spark, files.calls)
    if not (files.tables or files.case_effects):
        raise ValueError(
            "No calls to curate: give the call files, or the inputs to compute them."
        )
    return case_control_calls(study.spark, files, settings=settings)


def curate_calls(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    label: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Filter out low-impact calls and genes with a high control burden or too many variants.

    If ``out_dir`` is set, the curated calls are written to ``<label>.curated``.
    """
    outputs = Outputs(Study(spark, source), out_dir)
    if outputs and not label:
        raise ValueError("Give a label to name the curated files after.")
    curated = curate(study_calls(Study(spark, source), settings), settings)
    if outputs:
        outputs.export(curated, f"{label}.curated")
    return curated


def cohort_summary_report(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    label: str = "cohort",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count curated variants, genes and transcripts, with per-sample mean and standard deviation.

    If ``out_dir`` is set, the report (only a few rows) is written to ``<label>.output.txt``.
    """

    def write_report(report: DataFrame, path: str, by: Sequence[str]) -> None:
        rows = report.selectExpr(
            "label", "metric", "coalesce(string(value), 'NA')"
        ).collect()
        text = "".join("\t".join(row) + "\n" for row in sorted(rows))
        Folder(spark, path).write_text(f"{label}.output.txt", text)

    curated = checkpoint(curate_calls(spark, source, settings=settings))
    report = reports.build_summary_report(curated, label)
    if outputs := Outputs(Study(spark, source), out_dir):
        outputs.export(report, f"{label}.summary", write=write_report)
    return report


def multi_hit_genes(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    by: str = "gene",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find genes in which one case carries multiple curated variants of the same impact.

    ``by`` selects the grouping column: ``gene`` (gene ID) or ``symbol`` (gene symbol).
    """
    genes = reports.multi_hit_genes(curate_calls(spark, source, settings=settings), by)
    if outputs := Outputs(Study(spark, source), out_dir):
        outputs.export(genes, "multi_hit_genes")
    return genes


def gene_burden(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct curated (variant, case) pairs per gene, by impact."""
    return reports.compute_gene_burden(curate_calls(spark, source, settings=settings))


def burden_quantiles(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact quantiles of per-gene burden to identify genes with excess variants."""
    return reports.compute_burden_quantiles(
        gene_burden(spark, source, settings=settings)
    )


def burden_density(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a kernel density estimate of per-gene burden, with quantile bands."""
    return density.burden_density(gene_burden(spark, source, settings=settings))


def score_density(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute kernel density estimates of the curated calls' CADD and pLI scores, per impact."""
    return density.score_density(curate_calls(spark, source, settings=settings))


def recurrent_genes(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank genes with more than one curated (variant, case) pair, per impact."""
    return reports.rank_recurrent_genes(curate_calls(spark, source, settings=settings))


def gene_sharing(
    spark: SparkSession,
    source: Source,
    *,
    view: str = "all",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count curated variants by sample, gene and zygosity, for all, shared or private genes."""
    return reports.compute_gene_sharing(
        curate_calls(spark, source, settings=settings), view
    )


def rank_genes(
    spark: SparkSession,
    source: Source,
    *,
    min_total: int = 20,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank genes by the number of prioritized calls in cases, before curation."""
    return reports.rank_genes(study_calls(Study(spark, source), settings), min_total)


def sample_impact_counts(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each case's curated variants per impact."""
    return reports.count_variants_by_sample_impact(
        curate_calls(spark, source, settings=settings)
    )


def sample_gene_list_counts(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each case's curated genes by the number of gene lists they appear in."""
    return reports.count_sample_genes_by_list_count(
        curate_calls(spark, source, settings=settings)
    )


def sample_consequence_counts(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each case's curated variants per impact and first consequence term."""
    return reports.count_variants_by_sample_consequence(
        curate_calls(spark, source, settings=settings)
    )


def sample_genes_transcripts(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the affected genes and transcripts per case, in long format."""
    return reports.count_sample_genes_and_transcripts(
        curate_calls(spark, source, settings=settings)
    )


def score_profile(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each case's distinct combinations of pLI, CADD score, gene list count and impact."""
    return reports.build_score_profile(curate_calls(spark, source, settings=settings))
