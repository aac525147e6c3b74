"""Jobs that export the study's calls for downstream scripts and refresh them with new counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.keys import contig_sort_key, key_chrom, key_position
from raresift.operators import background
from raresift.operators.annotate import DERIVED_COLUMNS, annotate
from raresift.operators.counts import cohort_members
from raresift.operators.gene_lists import (
    build_flag_column_names,
    build_gene_list_matrix,
    get_gene_list_names,
)
from raresift.operators.prioritize import (
    get_case_control_hits,
    get_gene_hits,
    prioritize,
)
from raresift.plans.annotation import load_main_effects, prioritize_variants
from raresift.plans.calls import NEW_SINCE
from raresift.plans.counts import (
    CARRIER_COLUMNS,
    count_store,
    merge_counts,
    load_study_carriers,
    load_study_counts,
)
from raresift.settings import (
    CASE,
    COHORTS,
    CONTROL,
    DEFAULT_SETTINGS,
    EXTENDED_GENE_LISTS,
    MAIN_PROFILE,
    Settings,
)
from raresift.sources.effects import (
    EXPORTED_CARRIER_NAMES,
    EXPORTED_EFFECT_COLUMNS,
    EXPORTED_LABEL_COLUMNS,
    LEGACY_CALL_COLUMN_MAP,
    alias_to_exported_names,
)
from raresift.sources.outputs import Outputs
from raresift.sources.study import Source, Study
from raresift.sources.tsv import write_single_tsv, write_tsv
from raresift.workspace import checkpoint, materialize, new_scratch_path

_CALL = ["sample_id", "index_x", "symbol"]


def export_study_calls(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the fully annotated calls with legacy column names.

    If ``out_dir`` is set, write them to ``study_calls`` as a single file in genomic order, along
    with ``gene_background``, ``discard_list`` and the gzipped ``case_annotations`` and
    ``control_annotations``. The files use the legacy column casing and have a column for every
    gene list. The returned DataFrame has lowercase names and only the seven standard lists.
    """
    study = Study(spark, source)
    study.require("case_effects", "control_effects")
    outputs = Outputs(study, out_dir)
    effects = load_main_effects(study)
    gene_lists = study.gene_lists()
    reserved_names = (
        *effects.columns,
        *DERIVED_COLUMNS,
        *LEGACY_CALL_COLUMN_MAP,
        *LEGACY_CALL_COLUMN_MAP.values(),
    )
    flag_map = build_flag_column_names(
        dict.fromkeys((*EXTENDED_GENE_LISTS, *get_gene_list_names(gene_lists))),
        reserved_names,
    )
    gene_matrix = build_gene_list_matrix(gene_lists, flag_map)
    annotations = annotate(
        effects, study.pli(), gene_matrix, MAIN_PROFILE, settings, is_bulky=True
    )
    if outputs:
        annotations = materialize(annotations, "annotations")

    carriers = load_study_carriers(study, settings.min_alt_count)
    hits = checkpoint(
        get_case_control_hits(prioritize(annotations, settings), carriers)
    )
    control_hits = hits.filter(F.col("cohort") == CONTROL)
    draws = background.draw_controls(study.roster(), settings)
    background_rates = background.control_background(control_hits, draws, settings)
    calls = background.join_background(
        hits.filter(F.col("cohort") == CASE), background_rates
    )

    def select_export_columns(
        df: DataFrame, flag_cols: Sequence[str], *extra_cols: str
    ) -> DataFrame:
        names = (
            *EXPORTED_EFFECT_COLUMNS,
            *flag_cols,
            *EXPORTED_LABEL_COLUMNS,
            *extra_cols,
        )
        return df.select(*alias_to_exported_names(df, names))

    if outputs:
        flag_cols = list(flag_map.values())
        variant_key = F.col("index_x")
        genomic_order = contig_sort_key(key_chrom(variant_key)), key_position(
            variant_key
        )
        write_calls = partial(write_single_tsv, name="calls.tsv", order=genomic_order)
        outputs.export(
            select_export_columns(calls, flag_cols, *EXPORTED_CARRIER_NAMES),
            "study_calls",
            write=write_calls,
        )
        write_annotations = partial(write_tsv, gather=False, gzipped=True)
        for cohort in COHORTS:
            cohort_df = annotations.filter(F.col("cohort") == cohort)
            outputs.export(
                select_export_columns(cohort_df, flag_cols),
                f"{cohort}_annotations",
                write=write_annotations,
            )
        gene_column_map = {"symbol": "SYMBOL", "grand_mean": "GrandMean"}
        fractions = background.carrier_fractions(control_hits, draws, settings)
        for name, genes in (
            ("gene_background", background.background_wide(fractions, settings)),
            ("discard_list", background.genes_to_discard(background_rates, settings)),
        ):
            outputs.export(genes.withColumnsRenamed(gene_column_map), name)
    result = select_export_columns(calls, EXTENDED_GENE_LISTS, *EXPORTED_CARRIER_NAMES)
    return result.toDF(*map(str.lower, result.columns))


def refresh_case_calls(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    new_since: str = NEW_SINCE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the calls with new and corrected counts, and return a change report.

    Counts written since ``new_since`` are upserted into the stored count table, then the calls and
    control background are recomputed from that table and the stored annotations. If the output
    directory has no calls yet, a baseline is built from the earlier counts. Each call is labeled
    ``added``, ``withdrawn``, ``changed`` or ``kept``. The report is also written to
    ``call_changes``.
    """
    study = Study(spark, source)
    outputs = Outputs(study, out_dir or new_scratch_path(spark, "refresh"))
    counts_table = count_store(spark, outputs.folder)
    genes_table = outputs.table("prioritized_genes")
    calls_table = outputs.table("current_calls")
    background_table = outputs.table("current_background")
    if not genes_table.run:
        study.require("case_effects", "control_effects")
        prioritized = prioritize_variants(spark, source, settings=settings)
        variant_genes = prioritized.select(
            "cohort", "index_x", "chrom", "symbol"
        ).distinct()
        genes_table.write(variant_genes, notes={"made_with": repr(settings)})
    if genes_table.notes["made_with"] != repr(settings):
        raise ValueError(
            f"{genes_table.path} was made with {genes_table.notes['made_with']}."
        )
    draws = checkpoint(background.draw_controls(study.roster(), settings))

    def process_batch(count_batch: DataFrame) -> DataFrame:
        merge_counts(counts_table, count_batch)
        carrier_counts = counts_table.read().filter(
            F.col("alt_count") >= settings.min_alt_count
        )
        carriers = carrier_counts.join(cohort_members(study.roster()), "sample_id")
        hits = checkpoint(
            get_gene_hits(genes_table.read(), carriers.select(*CARRIER_COLUMNS))
        )
        control_hits = hits.filter(F.col("cohort") == CONTROL)
        background_table.write(
            background.control_background(control_hits, draws, settings)
        )
        case_calls = background.join_background(
            hits.filter(F.col("cohort") == CASE), background_table.read()
        )
        calls_table.write(case_calls.select(*_CALL, "alt_count", "grand_mean"))
        return calls_table.read()

    counts = load_study_counts(study)
    is_new = F.col("written_at") >= F.to_timestamp(F.lit(new_since))
    previous_calls = (
        calls_table.read() if calls_table.run else process_batch(counts.filter(~is_new))
    )
    changes = _compare_calls(previous_calls, process_batch(counts.filter(is_new)))
    outputs.export(changes, "call_changes")
    return changes


def _compare_calls(before: DataFrame, after: DataFrame) -> DataFrame:
    change_sql = """CASE WHEN old_alt_count IS NULL THEN 'added'
                     WHEN alt_count IS NULL THEN 'withdrawn'
                     WHEN old_alt_count = alt_count AND old_grand_mean = grand_mean THEN 'kept'
                     ELSE 'changed' END"""
    old_calls = before.toDF(*_CALL, "old_alt_count", "old_grand_mean")
    return old_calls.join(after, _CALL, "full").withColumn("change", F.expr(change_sql))
