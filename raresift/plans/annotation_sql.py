"""Expected results of the annotation jobs, as DuckDB SQL over the study tables."""

from collections.abc import Sequence

from raresift.operators.csq import CSQ_FIELDS, VCF_EFFECT_COLUMNS
from raresift.plans.common_sql import (
    dash_if_empty_sql,
    parse_decimal_sql,
    strip_chr_sql,
    percent_rank_sql,
)
from raresift.schemas import EFFECT_COLUMNS, EFFECT_TEXT_COLUMNS

_OUTPUT_COLUMNS = """cohort, chrom, index_x, gene, symbol, feature, feature_type, consequence, impact,
    cadd_raw, cadd_percent, pli_score, sum_genes, rare1, rare2"""

GENE_LIST_MATRIX = """
SELECT ensid,
       max(gene_type = 'EmbryoDev')::INT AS embryodev, max(gene_type = 'DDD')::INT AS ddd,
       max(gene_type = 'Lethal')::INT AS lethal, max(gene_type = 'Essential')::INT AS essential,
       max(gene_type = 'Misc')::INT AS misc, max(gene_type = 'DDR')::INT AS ddr,
       max(gene_type = 'Candidate')::INT AS candidate, count(DISTINCT gene_type)::INT AS sum_genes
FROM gene_lists WHERE ensid IS NOT NULL GROUP BY ensid
"""


def _enrich_sql(
    relation: str,
    columns: Sequence[str],
    excluded_af_columns: str,
    gene_list_sum: str,
    select_clause: str,
) -> str:
    cleaned_columns = ", ".join(
        f"{dash_if_empty_sql(c) if c in EFFECT_TEXT_COLUMNS else f'coalesce({parse_decimal_sql(c)}, 0)'} AS {c}"
        for c in columns
    )
    af_columns = [
        c for c in columns if c.endswith("af") and c not in excluded_af_columns.split()
    ]

    def rarity_flag_sql(af_threshold: float) -> str:
        return f"""CASE WHEN {" AND ".join(f"{c} = 0" for c in af_columns)} THEN 'NOB'
                        WHEN {" AND ".join(f"{c} <= {af_threshold}" for c in af_columns)} THEN 'true'
                        ELSE 'false' END"""

    return f"""
SELECT e.*, {strip_chr_sql("split_part(location, ':', 1)")} AS chrom,
       location || ':/' || allele AS index_x,
       {percent_rank_sql("cohort, " + strip_chr_sql("split_part(location, ':', 1)"))} AS cadd_percent,
       CASE WHEN NOT isnan(p.pli) THEN p.pli ELSE 0 END AS pli_score,
       coalesce({gene_list_sum}, 0) AS sum_genes, {rarity_flag_sql(0.01)} AS rare1, {rarity_flag_sql(0.05)} AS rare2,
       coalesce(m.embryodev, 0) AS embryodev, coalesce(m.ddd, 0) AS ddd,
       coalesce(m.lethal, 0) AS lethal, coalesce(m.essential, 0) AS essential,
       coalesce(m.misc, 0) AS misc, coalesce(m.ddr, 0) AS ddr,
       coalesce(m.candidate, 0) AS candidate
FROM ({select_clause} * REPLACE ({cleaned_columns}) FROM {relation}) e
LEFT JOIN pli_scores p ON p.transcript = e.feature
LEFT JOIN ({GENE_LIST_MATRIX}) m ON m.ensid = e.gene
"""


_CORE_GENE_LIST_SUM = "m.embryodev + m.ddd + m.lethal + m.essential + m.misc"

ENRICHED_EFFECTS = _enrich_sql(
    "vep_rows", EFFECT_COLUMNS, "max_af", "m.sum_genes", "SELECT DISTINCT"
)

ANNOTATE_VARIANTS = (
    f"SELECT {_OUTPUT_COLUMNS}, max_af, cadd_phred FROM ({ENRICHED_EFFECTS})"
)

LEGACY_ANNOTATE = f"""
SELECT {_OUTPUT_COLUMNS}, embryodev, ddd, lethal, essential, misc
FROM ({_enrich_sql("vep_rows", EFFECT_COLUMNS, "af gnomad_af max_af", _CORE_GENE_LIST_SUM, "SELECT")})
"""

CSQ_VALUE = (
    "list_filter(string_split(info, ';'), lambda i: starts_with(i, 'CSQ='))[1][5:]"
)

_CSQ_COLUMNS = ", ".join(
    dash_if_empty_sql(f"fields[{CSQ_FIELDS.index(name) + 1}]") + f" AS {name}"
    for name in VCF_EFFECT_COLUMNS[3:]
)

VCF_TO_ANNOTATION_TABLE = f"""
WITH records AS (
    SELECT record_id, origin, chrom, pos, ref, alt, string_split(alt, ',') AS alts,
           string_split({CSQ_VALUE}, ',') AS entries
    FROM vcf_records WHERE origin IN ('case', 'control')
), entries AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry,
           generate_subscripts(entries, 1) AS entry_no,
           CASE WHEN list_unique([a[1] FOR a IN [ref] || alts]) = 1
                     AND list_unique([length(a) FOR a IN [ref] || alts]) > 1
                THEN [{dash_if_empty_sql("a[2:]")} FOR a IN alts] ELSE alts END AS compared
    FROM records
), matched AS (
    SELECT *, string_split(entry, '|') AS fields,
           CASE WHEN len(alts) = 1 THEN alt
                ELSE alts[list_position(compared, {dash_if_empty_sql("split_part(entry, '|', 1)")})]
           END AS allele
    FROM entries WHERE entry != ''
)
SELECT record_id, entry_no::INT AS entry_no, origin AS cohort,
       chrom || '_' || pos || '_' || ref || '/' || alt AS uploaded_variation,
       chrom || ':' || pos AS location, allele, {_CSQ_COLUMNS}
FROM matched WHERE allele IS NOT NULL
"""

_VCF_ENRICHED = _enrich_sql(
    f"({VCF_TO_ANNOTATION_TABLE})",
    VCF_EFFECT_COLUMNS,
    "gnomad_af",
    f"{_CORE_GENE_LIST_SUM} + m.ddr + m.candidate",
    "SELECT",
)

VCF_ANNOTATE = f"SELECT record_id, entry_no, {_OUTPUT_COLUMNS} FROM ({_VCF_ENRICHED})"


def prioritize_sql(annotations: str, columns: str = _OUTPUT_COLUMNS) -> str:
    """Build SQL that filters enriched annotations to the prioritized rows."""
    return f"""
SELECT * REPLACE ({strip_chr_sql("index_x")} AS index_x) FROM (SELECT {columns} FROM ({annotations}))
WHERE impact != 'MODIFIER' AND feature_type = 'Transcript' AND rare2 != 'false'
  AND (sum_genes >= 2 OR pli_score >= 0.7 AND cadd_percent >= 0.5)
"""


PRIORITIZE_VARIANTS = prioritize_sql(ANNOTATE_VARIANTS)

GENOME_WIDE_CADD_PERCENTILE = f"""
SELECT cohort, index_x, feature, cadd_raw, cadd_percent, {percent_rank_sql("cohort")} AS genome_percent
FROM ({ANNOTATE_VARIANTS})
"""

CONSEQUENCE_TERMS = """
WITH term_lines AS (
    SELECT line_id, trim(split_part(line_text, chr(9), 1), ' ') AS term,
           trim(split_part(line_text, chr(9), 5), ' ') AS impact
    FROM lookup_lines WHERE file_name = 'terms.tsv' AND term NOT IN ('', 'SO term')
)
SELECT term,
       (SELECT count(*) FROM term_lines later WHERE later.line_id > t.line_id)::INT AS so_score,
       CASE impact WHEN 'HIGH' THEN 4 WHEN 'MODERATE' THEN 3 WHEN 'LOW' THEN 2
                   WHEN 'MODIFIER' THEN 1 END AS impact_rank
FROM term_lines t QUALIFY line_id = max(line_id) OVER (PARTITION BY term)
"""

WORST_CONSEQUENCE_PER_VARIANT = f"""
SELECT cohort, index_x, term, so_score, impact_rank, count(DISTINCT feature) AS n_features
FROM (SELECT cohort, {strip_chr_sql("location")} || ':/' || allele AS index_x,
             {dash_if_empty_sql("feature")} AS feature, unnest(string_split(consequence, ',')) AS term
      FROM vep_rows)
JOIN ({CONSEQUENCE_TERMS}) USING (term)
GROUP BY cohort, index_x, term, so_score, impact_rank
QUALIFY so_score = max(so_score) OVER (PARTITION BY cohort, index_x)
"""


def _site_key_sql(expr: str) -> str:
    trimmed = f"trim({expr}, ' ')"
    return f"split_part({strip_chr_sql(trimmed)}, '-', 1)"


SUBSET_SITES = f"""
SELECT {_site_key_sql("location")} AS site, cohort, uploaded_variation, location, allele, gene, feature,
       consequence, impact
FROM vep_rows
WHERE site != ''
  AND site IN (SELECT {_site_key_sql("line_text")} FROM lookup_lines WHERE file_name = 'sites.txt')
"""

ANNOTATION_FIELD_AUDIT = f"""
WITH classed AS (
    SELECT cohort, column_name, {parse_decimal_sql("text")} AS number,
           CASE WHEN coalesce(trim(text, ' '), '') IN ('', '-', 'NA') THEN 'missing'
                WHEN number IS NULL THEN 'malformed'
                WHEN column_name != 'cadd_raw' AND number < 0 THEN 'out'
                WHEN column_name LIKE '%af' AND number > 1 THEN 'out'
                ELSE 'valid' END AS class
    FROM vep_rows UNPIVOT INCLUDE NULLS (
        text FOR column_name IN ({", ".join(EFFECT_COLUMNS[len(EFFECT_TEXT_COLUMNS) :])}))
)
SELECT cohort, column_name, count(*) AS n_rows,
       count(*) FILTER (class = 'missing') AS n_missing,
       count(*) FILTER (class = 'malformed') AS n_malformed,
       count(*) FILTER (class = 'out') AS n_out_of_range,
       count(*) FILTER (class = 'valid') AS n_valid
FROM classed GROUP BY ALL
"""
