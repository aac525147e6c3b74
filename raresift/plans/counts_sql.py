"""Expected results of the allele count jobs, as DuckDB SQL over the study tables."""

from raresift.plans.common_sql import strip_chr_sql

_COUNT_ENTRIES = r"""
SELECT chrom || ':' || pos || ':/' || split_part(entry, ':', 1) AS variant_key, sample_id,
       (place - 1)::INT AS alt_no, try_cast(split_part(entry, ':', 2) AS INT) AS alt_count,
       written_at
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
      FROM (SELECT *, regexp_split_to_array(trim(counts, ' ' || chr(9)), '[ \t]+') AS entries
            FROM allele_counts))
WHERE place > 1 AND regexp_full_match(entry, '[^:]+:[0-9]{1,9}')
"""

ALL_ALT_COUNTS = f"SELECT * EXCLUDE (written_at) FROM ({_COUNT_ENTRIES})"

ALT_COUNTS = (
    f"SELECT variant_key, sample_id, alt_count FROM ({_COUNT_ENTRIES}) WHERE alt_no = 1"
)

TIMESTAMPED_COHORT_COUNTS = f"""
SELECT cohort, sample_id, split_part({strip_chr_sql("variant_key")}, ':', 1) AS chrom,
       {strip_chr_sql("variant_key")} AS index_x, alt_count, written_at
FROM ({_COUNT_ENTRIES}) JOIN roster USING (sample_id)
WHERE alt_no = 1 AND cohort IN ('case', 'control')
"""

LOAD_CARRIERS = f"SELECT * EXCLUDE (written_at) FROM ({TIMESTAMPED_COHORT_COUNTS}) WHERE alt_count >= 1"

UPSERT_SAMPLE_COUNTS = f"""
SELECT sample_id, {strip_chr_sql("variant_key")} AS index_x, alt_count, written_at
FROM ({_COUNT_ENTRIES}) WHERE alt_no = 1
QUALIFY row_number() OVER (
    PARTITION BY sample_id, index_x ORDER BY written_at DESC, alt_count DESC) = 1
"""

UNMATCHED_VARIANT_AUDIT = f"""
SELECT cohort, index_x, if(n_carriers IS NULL, 'no_carrier', 'no_annotation') AS problem,
       coalesce(n_annotations, 0) AS n_annotations, coalesce(n_carriers, 0) AS n_carriers
FROM (SELECT cohort, {strip_chr_sql("location")} || ':/' || allele AS index_x, count(*) AS n_annotations
      FROM vep_rows GROUP BY ALL) a
FULL JOIN (SELECT cohort, index_x, count(DISTINCT sample_id) AS n_carriers
           FROM ({LOAD_CARRIERS}) GROUP BY ALL) c USING (cohort, index_x)
WHERE a.n_annotations IS NULL OR c.n_carriers IS NULL
"""
