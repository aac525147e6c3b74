"""DuckDB SQL equivalents of the call export and refresh jobs, run against the study's tables."""

from raresift.plans.annotation_sql import (
    ENRICHED_EFFECTS,
    PRIORITIZE_VARIANTS,
    prioritize_sql,
)
from raresift.plans.case_control_sql import calls
from raresift.plans.counts_sql import TIMESTAMPED_COHORT_COUNTS, LOAD_CARRIERS

_DETAIL_COLUMNS = "cdna_position, cds_position, protein_position, amino_acids, codons, existing_variation"
_GENE_LIST_COLUMNS = "embryodev, ddd, lethal, essential, misc, ddr, candidate"
_EXTRA_COLUMNS = f""", uploaded_variation, location, allele, feature_type, {_DETAIL_COLUMNS}, strand, sift,
    polyphen, exon, max_af, cadd_phred, {_GENE_LIST_COLUMNS}"""

EXPORT_STUDY_CALLS = f"""
SELECT uploaded_variation, location, allele, gene, feature, feature_type, consequence, {_DETAIL_COLUMNS},
       impact, symbol, strand, sift, polyphen, exon, max_af, cadd_raw, cadd_phred,
       pli_score AS pliscore, {_GENE_LIST_COLUMNS}, sum_genes AS sumgenes, index_x, rare1, rare2,
       cadd_percent AS caddpercent, sample_id AS id, alt_count AS altcount, grand_mean AS grandmean
FROM ({calls(prioritize_sql(ENRICHED_EFFECTS, "*"), LOAD_CARRIERS, _EXTRA_COLUMNS)})
"""


def _calls_as_of_sql(as_of: str) -> str:
    carriers_sql = f"""
    FROM ({TIMESTAMPED_COHORT_COUNTS}) WHERE written_at < TIMESTAMPTZ '{as_of}'
    QUALIFY alt_count >= 1 AND row_number() OVER (
        PARTITION BY sample_id, index_x ORDER BY written_at DESC, alt_count DESC) = 1"""
    return f"""SELECT DISTINCT sample_id, index_x, symbol, alt_count, grand_mean
               FROM ({calls(PRIORITIZE_VARIANTS, carriers_sql)})"""


REFRESH_CASE_CALLS = f"""
SELECT sample_id, index_x, symbol, o.alt_count AS old_alt_count, o.grand_mean AS old_grand_mean,
       n.alt_count, n.grand_mean,
       CASE WHEN o.alt_count IS NULL THEN 'added' WHEN n.alt_count IS NULL THEN 'withdrawn'
            WHEN o.alt_count != n.alt_count OR o.grand_mean != n.grand_mean THEN 'changed'
            ELSE 'kept' END AS change
FROM ({_calls_as_of_sql("2026-03-08 00:00:00+00")}) o
FULL JOIN ({_calls_as_of_sql("infinity")}) n USING (sample_id, index_x, symbol)
"""
