"""Main analysis: compare prioritized case calls against a background of resampled controls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.keys import key_chrom
from raresift.operators import association, audits, background, prioritize, sweep
from raresift.operators.counts import filter_carriers, roster_digest
from raresift.operators.genotypes import count_first_alt_alleles
from raresift.plans.annotation import (
    get_annotation_table,
    build_enriched_effects,
    load_legacy_effects,
    load_main_effects,
    prioritize_variants,
    load_vcf_effects,
)
from raresift.plans.counts import load_study_carriers
from raresift.schemas import CALL_TYPES
from raresift.settings import (
    CASE,
    CONTROL,
    DEFAULT_SETTINGS,
    LEGACY_PROFILE,
    MAIN_PROFILE,
    VCF_PROFILE,
    Profile,
    Settings,
)
from raresift.sources.outputs import Outputs
from raresift.sources.study import Source, Study
from raresift.workspace import checkpoint


def run_case_control(
    study: Study,
    annotations: DataFrame,
    carriers: DataFrame,
    draws: DataFrame,
    profile: Profile,
    settings: Settings,
    outputs: Outputs,
) -> DataFrame:
    """Prioritize enriched annotations, join them to carriers and add the control background.

    If ``outputs`` is enabled, the joined rows are stored in ``hits``, partitioned by chromosome,
    and the ``control_genes``, ``genes_to_discard`` and ``calls`` files are derived from them.
    """

    def find_hits(annotations_df: DataFrame, carriers_df: DataFrame) -> DataFrame:
        return prioritize.get_case_control_hits(
            prioritize.prioritize(annotations_df, settings, profile), carriers_df
        )

    def compute_background_rates(hits: DataFrame) -> DataFrame:
        return background.control_background(
            _filter_by_cohort(hits, CONTROL), draws, settings
        )

    def build_control_genes(hits: DataFrame) -> DataFrame:
        fractions = background.carrier_fractions(
            _filter_by_cohort(hits, CONTROL), draws, settings
        )
        return background.background_wide(fractions, settings)

    def build_discard_list(hits: DataFrame) -> DataFrame:
        return background.genes_to_discard(compute_background_rates(hits), settings)

    def build_calls(hits: DataFrame) -> DataFrame:
        case_calls = background.join_background(
            _filter_by_cohort(hits, CASE).drop("cohort"), compute_background_rates(hits)
        )
        return case_calls.select(
            *CALL_TYPES,
            *(name for name in case_calls.columns if name not in CALL_TYPES),
        )

    if not outputs:
        return build_calls(checkpoint(find_hits(annotations, carriers))).select(
            *CALL_TYPES
        )
    stage = outputs.table("hits", by=["chrom"])
    stage_params = (profile, settings, roster_digest(study.roster()))
    annotation_table = get_annotation_table(study.spark, outputs.folder)
    hits = outputs.save_stage(
        stage, annotations, find_hits, stage_params, annotation_table, [carriers]
    )
    outputs.export_stage(stage, "control_genes", build_control_genes)
    outputs.export_stage(stage, "genes_to_discard", build_discard_list)
    outputs.export_stage(stage, "calls", build_calls)
    return build_calls(hits).select(*CALL_TYPES)


def _filter_by_cohort(df: DataFrame, cohort: str) -> DataFrame:
    return df.filter(F.col("cohort") == cohort)


def _read_stored_annotations(study: Study, annotated_dir: str) -> DataFrame:
    stage = get_annotation_table(study.spark, annotated_dir)
    if {cohort for cohort, _ in stage.parts()} == {CASE}:
        raise ValueError(
            f"{stage.path} holds no controls, so there would be no background."
        )
    return study.on_chromosomes(stage.read())


def case_control_calls(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    chromosomes: Sequence[str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    force: bool = False,
) -> DataFrame:
    """List each case's rare, probably damaging variants with the gene's control background rate.

    Returns one row per variant, feature and case allele count record. ``grand_mean`` is the mean
    fraction of sampled controls that carry any prioritized variant in the same gene.

    If ``out_dir`` is set, the annotated tables, control gene table, discard list and calls are
    written there. A restart skips completed chromosomes unless ``force`` is set.
    """
    study = Study(spark, source, chromosomes)
    study.require("case_effects", "control_effects")
    outputs = Outputs(study, out_dir, force)
    draws = background.draw_controls(study.roster(), settings)
    annotations = build_enriched_effects(
        study, load_main_effects(study), MAIN_PROFILE, settings, outputs=outputs
    )
    carriers = load_study_carriers(study, settings.min_alt_count)
    return run_case_control(
        study, annotations, carriers, draws, MAIN_PROFILE, settings, outputs
    )


def legacy_case_control(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    annotated_dir: str | None = None,
    chromosomes: Sequence[str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List prioritized case calls using the legacy enrichment rules.

    ``annotated_dir`` is the output directory of ``legacy_annotate``; if set, its stored tables
    are reused as is. A rerun overwrites the files in ``out_dir``.
    """
    study = Study(spark, source, chromosomes)
    draws = background.draw_controls(study.roster(), settings)
    if annotated_dir:
        annotations = _read_stored_annotations(study, annotated_dir)
    else:
        study.require("case_effects", "control_effects")
        annotations = build_enriched_effects(
            study, load_legacy_effects(study), LEGACY_PROFILE, settings
        )
    carriers = load_study_carriers(study, settings.min_alt_count)
    outputs = Outputs(study, out_dir, force=True)
    return run_case_control(
        study, annotations, carriers, draws, LEGACY_PROFILE, settings, outputs
    )


def vcf_case_control(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    annotated_dir: str | None = None,
    chromosomes: Sequence[str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List prioritized case calls using the annotations and genotypes in the VCF files.

    Low-impact variants are excluded from the control background. ``annotated_dir`` is the
    output directory of ``vcf_annotate``. A rerun overwrites the files in ``out_dir``.
    """
    study = Study(spark, source, chromosomes)
    study.require("case_vcfs", "control_vcfs")
    roster = study.roster()
    draws = background.draw_controls(roster, settings)
    if annotated_dir:
        annotations = _read_stored_annotations(study, annotated_dir)
    else:
        annotations = build_enriched_effects(
            study, load_vcf_effects(study), VCF_PROFILE, settings
        )
    counts = count_first_alt_alleles(study.cohort_sites(), roster)
    carriers = filter_carriers(counts, roster, settings.min_alt_count)
    outputs = Outputs(study, out_dir, force=True)
    return run_case_control(
        study, annotations, carriers, draws, VCF_PROFILE, settings, outputs
    )


def draw_controls(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Draw a new, reproducible sample of controls without replacement for each iteration."""
    return background.draw_controls(Study(spark, source).roster(), settings)


def _load_control_hits(study: Study, settings: Settings) -> DataFrame:
    study.require("control_effects")
    annotations = build_enriched_effects(
        study,
        _filter_by_cohort(load_main_effects(study), CONTROL),
        MAIN_PROFILE,
        settings,
    )
    carriers = _filter_by_cohort(
        load_study_carriers(study, settings.min_alt_count), CONTROL
    )
    return prioritize.get_gene_hits(
        prioritize.prioritize(annotations, settings), carriers
    )


def carrier_fractions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the fraction of sampled controls with a prioritized variant by iteration and gene."""
    study = Study(spark, source)
    draws = background.draw_controls(study.roster(), settings)
    fractions = background.carrier_fractions(
        _load_control_hits(study, settings), draws, settings
    )
    if outputs := Outputs(study, out_dir):
        outputs.export(background.background_wide(fractions, settings), "control_genes")
    return fractions


def background_wide(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot control carrier fractions to a row per gene, a column per iteration and their mean."""
    return background.background_wide(
        carrier_fractions(spark, source, settings=settings), settings
    )


def control_background(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each gene's background rate as the mean carrier fraction in sampled controls."""
    study = Study(spark, source)
    draws = background.draw_controls(study.roster(), settings)
    return background.control_background(
        _load_control_hits(study, settings), draws, settings
    )


def genes_to_discard(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the genes in which most sampled controls carry a prioritized variant."""
    rates = control_background(spark, source, settings=settings)
    genes = background.genes_to_discard(rates, settings)
    if outputs := Outputs(Study(spark, source), out_dir):
        outputs.export(genes, "genes_to_discard")
    return genes


def background_until_stable(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resample controls until every gene's background rate converges."""
    study = Study(spark, source)
    hits = _load_control_hits(study, settings)
    return background.background_until_converged(hits, study.roster(), settings)


def _load_gene_hits(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    study = Study(spark, source)
    study.require("case_effects", "control_effects")
    carriers = load_study_carriers(study, settings.min_alt_count)
    return prioritize.get_gene_hits(
        prioritize_variants(spark, source, settings=settings), carriers
    )


def gene_burden_test(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test each gene for carrier enrichment in cases versus controls, with FDR correction."""
    roster = Study(spark, source).roster()
    return association.gene_burden_test(
        _load_gene_hits(spark, source, settings), roster
    )


def burden_permutation_test(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    permutations: int = association.PERMUTATIONS,
) -> DataFrame:
    """Test each gene for an excess of prioritized alleles in cases by permuting cohort labels."""
    hits = _load_gene_hits(spark, source, settings)
    roster = Study(spark, source).roster()
    return association.burden_permutation_test(
        hits, roster, permutations, settings.seed
    )


def threshold_sweep(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the variants, genes and cases that pass each combination of thresholds."""
    study = Study(spark, source)
    annotations = build_enriched_effects(
        study, _filter_by_cohort(load_main_effects(study), CASE), MAIN_PROFILE, settings
    )
    carriers = _filter_by_cohort(
        load_study_carriers(study, settings.min_alt_count), CASE
    )
    return sweep.sweep_thresholds(annotations, carriers, settings)


def profile_concordance(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the main and legacy profiles call by call to show the effect of switching."""
    study = Study(spark, source)
    study.require("case_effects", "control_effects")
    draws = background.draw_controls(study.roster(), settings)
    carriers = load_study_carriers(study, settings.min_alt_count)

    def build_gene_calls(effects: DataFrame, profile: Profile) -> DataFrame:
        prioritized = prioritize.prioritize(
            build_enriched_effects(study, effects, profile, settings), settings
        )
        hits = checkpoint(prioritize.get_gene_hits(prioritized, carriers))
        rates = background.control_background(
            _filter_by_cohort(hits, CONTROL), draws, settings
        )
        return background.join_background(_filter_by_cohort(hits, CASE), rates)

    return audits.profile_concordance(
        build_gene_calls(load_main_effects(study), MAIN_PROFILE),
        build_gene_calls(load_legacy_effects(study), LEGACY_PROFILE),
    )


def candidate_gene_genotypes(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    annotated_dir: str | None = None,
    chromosomes: Sequence[str] | None = None,
    min_alt_count: int = 0,
) -> DataFrame:
    """List every candidate gene annotation with each sample's allele count, including zeros.

    ``annotated_dir`` is the output directory of an annotation job; if set, its tables are reused.
    """
    study = Study(spark, source, chromosomes)
    annotation_columns = "index_x gene symbol feature consequence impact rare2 cadd_raw pli_score".split()
    candidates = study.candidate_genes()
    if annotated_dir:
        stored_annotations = study.on_chromosomes(
            get_annotation_table(spark, annotated_dir).read()
        )
        annotations = prioritize.filter_by_genes(stored_annotations, candidates)
    else:
        # The output has no percentile column, so other genes can be filtered out before enrichment.
        effects = prioritize.filter_by_genes(study.effects(), candidates)
        annotations = build_enriched_effects(
            study, effects, columns=("cohort", *annotation_columns)
        )
    counts = load_study_carriers(study, min_alt_count)
    genotypes = prioritize.join_candidate_genotypes(annotations, counts)
    if outputs := Outputs(study, out_dir):
        genotypes_with_chrom = genotypes.withColumn(
            "chrom", key_chrom(F.col("index_x"))
        )
        outputs.export(genotypes_with_chrom, "candidate_genotypes", by=["chrom"])
    return genotypes.select("cohort", "sample_id", *annotation_columns, "alt_count")
