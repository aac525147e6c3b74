"""Expected results of the call preparation jobs, as DuckDB SQL over the study tables."""

from raresift.plans.common_sql import parse_decimal_sql, strip_chr_sql

_REFERENCE_BASES = f"""
SELECT {strip_chr_sql("chrom")} AS chrom, tile_start + i AS pos, upper(seq[i + 1]) AS base
FROM (SELECT *, unnest(range(length(seq))) AS i FROM genome_tiles)
"""

LOAD_GENOME = f"""
WITH bases AS MATERIALIZED ({_REFERENCE_BASES}), positions AS (
    SELECT *, window_start + unnest(range(1000)) AS pos
    FROM (SELECT DISTINCT chrom, (pos - 1) // 1000 * 1000 + 1 AS window_start FROM bases)
)
SELECT chrom, window_start, string_agg(coalesce(base, 'N'), '' ORDER BY pos) AS seq,
       count(base)::INT AS n_held
FROM positions LEFT JOIN bases USING (chrom, pos) GROUP BY ALL
"""

FILTER_QUALITY = f"""
SELECT record_id, chrom, pos, ref, alt, number AS qual
FROM (SELECT *, {parse_decimal_sql("qual")} AS number FROM vcf_records)
WHERE origin = 'sample' AND number > 20
"""

_RAW_RECORDS = f"""
SELECT record_id, {strip_chr_sql("chrom")} AS chrom, pos, upper(ref) AS ref, upper(alt) AS alt
FROM vcf_records WHERE origin = 'sample'
"""


def _common_affix_length_sql(side: str) -> str:
    """Build SQL that binary-searches for the common prefix or suffix length of ``haplotypes``."""
    return f"""list_reduce([1::BIGINT << bit FOR bit IN range(30, -1, -1)], lambda n, step:
        CASE WHEN n + step >= shortest THEN n
             WHEN list_unique([{side}(h, n + step) FOR h IN haplotypes]) = 1 THEN n + step
             ELSE n END, 0)"""


# Apply each variant to its entire contiguous reference segment, then trim the resulting haplotypes.
NORMALIZE_VARIANTS = f"""
WITH raw AS MATERIALIZED ({_RAW_RECORDS}), stretches AS (
    SELECT chrom AS stretch_chrom, min(pos) AS first, max(pos) AS last,
           string_agg(base, '' ORDER BY pos) AS seq
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY chrom ORDER BY pos) AS run
          FROM ({_REFERENCE_BASES}))
    GROUP BY chrom, run
), judged AS MATERIALIZED (
    SELECT *, CASE WHEN NOT regexp_full_match(ref || ' ' || alt, '[ACGTN]+ [ACGTN]+(,[ACGTN]+)*')
                        OR list_contains(string_split(alt, ','), ref) THEN 'skipped'
                   WHEN seq IS NULL THEN 'no_genome'
                   WHEN substr(seq, pos - first + 1, length(ref)) != ref THEN 'mismatch'
                   ELSE 'ok' END AS status
    FROM (SELECT DISTINCT chrom, pos, ref, alt FROM raw)
    LEFT JOIN stretches ON chrom = stretch_chrom AND first <= pos AND pos + length(ref) - 1 <= last
), applied AS (
    SELECT *, [left(seq, pos - first) || a || substr(seq, pos - first + 1 + length(ref))
               FOR a IN [ref] || string_split(alt, ',')] AS haplotypes
    FROM judged WHERE status = 'ok'
), measured AS (
    SELECT *, {_common_affix_length_sql("right")} AS tail, {_common_affix_length_sql("left")} AS prefix
    FROM (SELECT *, list_min([length(h) FOR h IN haplotypes]) AS shortest FROM applied)
), trimmed AS (
    SELECT chrom, pos, ref, alt, first + head AS new_pos,
           [h[head + 1:length(h) - tail] FOR h IN haplotypes] AS alleles
    FROM (SELECT *, least(prefix, shortest - 1 - tail) AS head FROM measured)
)
SELECT record_id, chrom, coalesce(new_pos, pos) AS pos, coalesce(alleles[1], ref) AS ref,
       coalesce(array_to_string(alleles[2:], ','), alt) AS alt, status
FROM raw JOIN judged USING (chrom, pos, ref, alt) LEFT JOIN trimmed USING (chrom, pos, ref, alt)
"""


def _decompose_sql(records: str) -> str:
    return f"""
WITH marked AS MATERIALIZED (
    SELECT *, ref != alt AND length(ref) = length(alt) AND length(ref) >= 2
              AND regexp_full_match(ref || alt, '[ACGTN]+') AS was_split
    FROM ({records})
)
SELECT * FROM marked WHERE NOT was_split
UNION ALL
SELECT * EXCLUDE (i) REPLACE (pos + i AS pos, ref[i + 1] AS ref, alt[i + 1] AS alt)
FROM (SELECT *, unnest(range(length(ref))) AS i FROM marked WHERE was_split) b
WHERE b.ref[i + 1] != b.alt[i + 1]
"""


DECOMPOSE_BLOCKS = _decompose_sql(_RAW_RECORDS)

CLEAN_SAMPLE_CALLS = f"""
SELECT record_id, sample_id, chrom, pos, ref, alt, qual, gt, status
FROM ({_decompose_sql(NORMALIZE_VARIANTS)})
JOIN (SELECT record_id, samples[1].sample_id AS sample_id, {parse_decimal_sql("qual")} AS qual,
             coalesce(nullif(split_part(samples[1].call_text, ':', 1), ''), './.') AS gt
      FROM vcf_records) USING (record_id)
WHERE qual > 20 AND sample_id IS NOT NULL
"""

_MERGED_GENOTYPES = f"""
WITH counted AS MATERIALIZED (
    SELECT *, bool_or(is_old) OVER site AS has_old, bool_or(NOT is_old) OVER site AS has_new
    FROM ({CLEAN_SAMPLE_CALLS}) JOIN roster USING (sample_id)
    JOIN (SELECT record_id, epoch(written_at) < epoch(TIMESTAMP '2026-03-08') AS is_old
          FROM vcf_records) USING (record_id)
    WHERE cohort IN ('case', 'control')
    WINDOW site AS (PARTITION BY cohort, chrom, pos, ref, alt)
    QUALIFY record_id = min(record_id) OVER (PARTITION BY sample_id, chrom, pos, ref, alt)
)
SELECT cohort, chrom, pos, ref, alt, sample_id, qual, coalesce(gt, '0/0') AS gt, has_old, has_new
FROM (SELECT DISTINCT cohort, chrom, pos, ref, alt FROM counted) JOIN roster USING (cohort)
LEFT JOIN counted USING (cohort, chrom, pos, ref, alt, sample_id)
"""

MERGE_NEW_CALLS = f"""
SELECT cohort, chrom, pos, ref, alt, max(qual) AS qual, count(qual) AS n_present,
       list(gt ORDER BY sample_id) AS genotypes,
       CASE WHEN NOT bool_or(has_new) THEN 'kept' WHEN NOT bool_or(has_old) THEN 'inserted'
            ELSE 'updated' END AS change
FROM ({_MERGED_GENOTYPES}) GROUP BY cohort, chrom, pos, ref, alt
"""

MERGE_COHORT_CALLS = f"SELECT * EXCLUDE (change) FROM ({MERGE_NEW_CALLS})"

CALLS_TO_SAMPLE_COUNTS = f"""
SELECT cohort, sample_id, chrom, pos, ref, alt,
       chrom || ':' || pos || ':/' || split_part(alt, ',', 1) AS variant_key,
       len([p FOR p IN regexp_split_to_array(gt, '[/|]') IF p = '1'])::INT AS alt_count
FROM ({_MERGED_GENOTYPES}) WHERE alt != '.'
"""
