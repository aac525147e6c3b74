"""DuckDB SQL equivalents of the JSON annotation jobs, run against the study's tables."""

from raresift.plans.annotation_sql import CONSEQUENCE_TERMS, GENE_LIST_MATRIX
from raresift.plans.common_sql import strip_chr_sql

_LATEST_DOCUMENTS = rf"""
WITH readable AS MATERIALIZED (SELECT * FROM vep_json WHERE json_valid(doc)),
lines AS (
    SELECT *, regexp_split_to_array(trim(doc ->> 'input', ' ' || chr(9)), '[ \t]+') AS fields
    FROM readable
), alleles AS (
    SELECT *, unnest(string_split(fields[5], ',')) AS alt,
           generate_subscripts(string_split(fields[5], ','), 1) AS alt_no
    FROM lines WHERE len(fields) >= 10 AND regexp_full_match(fields[2], '[0-9]{{1,18}}')
), winners AS (
    SELECT *, {strip_chr_sql("fields[1]")} || ':' || fields[2] || ':/' || alt AS index_x,
           split_part(fields[10], ':', 1) AS genotype,
           regexp_split_to_array(genotype, '[/|]') AS pieces,
           from_json(doc -> '$.colocated_variants[0].frequencies',
                     '"MAP(VARCHAR, MAP(VARCHAR, DOUBLE))"') AS frequencies
    FROM alleles
    QUALIFY row_number() OVER (PARTITION BY sample_id, index_x ORDER BY doc_id DESC, alt_no) = 1
)
SELECT sample_id, index_x, doc_id, genotype,
       CASE WHEN NOT list_contains(pieces, '.')
            THEN len([p FOR p IN pieces IF p = alt_no::VARCHAR])::INT END AS alt_count,
       doc ->> 'most_severe_consequence' AS most_severe_consequence,
       doc ->> '$.colocated_variants[0].id' AS rsid,
       try_cast(doc ->> '$.colocated_variants[0].start' AS BIGINT) AS start_pos,
       if(map_contains(frequencies, alt), alt, map_keys(frequencies)[-1]) AS freq_allele,
       coalesce((list_max(map_values(frequencies[freq_allele])) <= 0.05)::VARCHAR, 'NOB') AS rare,
       doc, alt
FROM winners
"""

JSON_VARIANTS = f"SELECT * EXCLUDE (doc, alt) FROM ({_LATEST_DOCUMENTS})"

JSON_MOST_SEVERE_FEATURES = f"""
WITH kinds AS (
    SELECT *, list_filter(
        [('transcript_consequences', 'genic', 'transcript_id'),
         ('regulatory_feature_consequences', 'regulatory', 'regulatory_feature_id'),
         ('intergenic_consequences', 'intergenic', NULL)],
        lambda kind: json_type(doc, '$.' || kind[1]) = 'ARRAY')[1] AS kind
    FROM ({_LATEST_DOCUMENTS})
), entries AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.' || kind[1])::JSON[] AS entries FROM kinds)
)
SELECT sample_id, index_x,
       if(kind[2] = 'intergenic', 'intergenic', entry ->> kind[3]) AS element_id,
       kind[2] AS element_type, entry ->> 'variant_allele' AS csq_allele,
       entry ->> 'impact' AS impact,
       if(kind[2] = 'genic', entry ->> 'gene_id', NULL) AS gene_id,
       if(kind[2] = 'genic', entry ->> 'gene_symbol', NULL) AS gene_symbol, alt_count AS csq_count
FROM entries
WHERE csq_allele = alt AND element_id IS NOT NULL
  AND list_contains(entry ->> '$.consequence_terms[*]', most_severe_consequence)
QUALIFY place = max(place) OVER (PARTITION BY sample_id, index_x, element_id)
"""

LATEST_SCORES = f"""
SELECT score_set, {strip_chr_sql("s.chrom")} AS chrom, pos, alt, ref,
       if(isnan(score), NULL, score) AS score, if(isnan(phred), NULL, phred) AS phred, line_id
FROM allele_scores s
QUALIFY line_id = max(line_id) OVER (PARTITION BY score_set, {strip_chr_sql("s.chrom")}, pos, alt)
"""


def scores_by_key_sql(score_set: str) -> str:
    """Build a query for the latest score per variant key, in a column named after ``score_set``."""
    return f"""
SELECT chrom || ':' || pos || ':/' || alt AS index_x, score AS {score_set}
FROM ({LATEST_SCORES}) WHERE score_set = '{score_set}'
"""


JSON_ANNOTATE = f"""
WITH features AS MATERIALIZED ({JSON_MOST_SEVERE_FEATURES}),
variants AS MATERIALIZED ({JSON_VARIANTS})
SELECT sample_id, index_x, element_id, element_type, gene_id, gene_symbol, impact, csq_count,
       most_severe_consequence, rsid, rare, so_score,
       coalesce(embryodev + ddd + lethal + essential + misc, 0) AS sum_genes,
       if(isnan(pli), NULL, pli) AS pli, cadd, fathmm_noncoding, fathmm_coding
FROM features JOIN variants USING (sample_id, index_x)
JOIN ({CONSEQUENCE_TERMS}) ON term = most_severe_consequence
LEFT JOIN ({GENE_LIST_MATRIX}) ON ensid = gene_id
LEFT JOIN pli_scores ON transcript = element_id
LEFT JOIN ({scores_by_key_sql("cadd")}) USING (index_x)
LEFT JOIN ({scores_by_key_sql("fathmm_noncoding")}) USING (index_x)
LEFT JOIN ({scores_by_key_sql("fathmm_coding")}) USING (index_x)
"""

JSON_STRICT_FILTER = f"""
SELECT * FROM (SELECT *, median(cadd) OVER (PARTITION BY sample_id) AS cadd_cut
               FROM ({JSON_ANNOTATE}))
WHERE element_type = 'genic' AND impact IS DISTINCT FROM 'MODIFIER' AND rare != 'false'
  AND pli >= 0.7 AND sum_genes >= 2 AND csq_count >= 1 AND cadd >= cadd_cut
"""
