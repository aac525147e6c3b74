"""DuckDB SQL equivalents of the score jobs, run against the study's tables."""

from raresift.plans.calls_sql import MERGE_COHORT_CALLS
from raresift.plans.common_sql import strip_chr_sql
from raresift.plans.documents_sql import JSON_VARIANTS, LATEST_SCORES, scores_by_key_sql

UPSERT_ALLELE_SCORES = LATEST_SCORES

ATTACH_FATHMM_SCORES = f"""
SELECT cohort, index_x, gene, feature, coalesce(fathmm_noncoding, 0) AS fathmm_score
FROM (SELECT *, {strip_chr_sql("location")} || ':/' || allele AS index_x FROM vep_rows)
LEFT JOIN ({scores_by_key_sql("fathmm_noncoding")}) USING (index_x)
"""

_RANGES = f"""
SELECT line_id, {strip_chr_sql("f[1]")} AS range_chrom, try_cast(f[2] AS BIGINT) AS lows,
       try_cast(f[3] AS BIGINT) AS ups, f[4] AS shard
FROM (SELECT line_id, [trim(field, ' ') FOR field IN string_split(line_text, chr(9))] AS f
      FROM lookup_lines WHERE file_name = 'ranges.tsv')
WHERE len(f) >= 4 AND regexp_full_match(f[2], '[0-9]{{1,18}}')
  AND regexp_full_match(f[3], '[0-9]{{1,18}}')
"""

RANGE_LOOKUP = f"""
WITH places AS (
    SELECT DISTINCT location, {strip_chr_sql("split_part(location, ':', 1)")} AS chrom,
           CASE WHEN regexp_full_match(location, '[^:]*:[0-9]{{1,18}}(-[0-9]{{1,18}})?')
                THEN string_split(split_part(location, ':', 2), '-')::BIGINT[] END AS numbers
    FROM vep_rows
)
SELECT location, shard, lows, ups
FROM places LEFT JOIN ({_RANGES})
  ON chrom = range_chrom AND lows <= list_min(numbers) AND list_max(numbers) <= ups
QUALIFY row_number() OVER (PARTITION BY location ORDER BY ups, line_id DESC) = 1
"""

SHARDED_CADD_LOOKUP = f"""
SELECT sample_id, index_x, chrom, pos, shard, if(shard IS NULL, NULL, cadd) AS cadd
FROM (SELECT *, split_part(index_x, ':', 1) AS chrom,
             try_cast(split_part(index_x, ':', 2) AS BIGINT) AS pos FROM ({JSON_VARIANTS}))
LEFT JOIN ({_RANGES}) ON chrom = range_chrom AND pos BETWEEN lows AND ups
LEFT JOIN ({scores_by_key_sql("cadd")}) USING (index_x)
QUALIFY row_number() OVER (PARTITION BY sample_id, index_x ORDER BY ups, line_id DESC) = 1
"""

SCORE_COHORT_VARIANTS = f"""
SELECT cohort, chrom, pos, v.ref, alt,
       max(score) FILTER (score_set = 'cadd') AS cadd,
       max(phred) FILTER (score_set = 'cadd') AS cadd_phred,
       max(score) FILTER (score_set = 'fathmm_coding') AS fathmm_coding,
       max(score) FILTER (score_set = 'fathmm_noncoding') AS fathmm_noncoding
FROM (SELECT cohort, chrom, pos, ref, unnest(string_split(alt, ',')) AS alt
      FROM ({MERGE_COHORT_CALLS})) v
LEFT JOIN ({LATEST_SCORES}) USING (chrom, pos, alt)
WHERE alt NOT IN ('', '.') GROUP BY ALL
"""
