"""DuckDB reference queries for the streaming jobs' results once all files have been processed."""

from raresift.plans.annotation_sql import PRIORITIZE_VARIANTS
from raresift.plans.case_control_sql import calls
from raresift.plans.common_sql import parse_decimal_sql, strip_chr_sql
from raresift.plans.counts_sql import TIMESTAMPED_COHORT_COUNTS, UPSERT_SAMPLE_COUNTS

_DATED_CARRIERS = f"SELECT * FROM ({TIMESTAMPED_COHORT_COUNTS}) WHERE alt_count >= 1"

STREAM_CASE_CALLS = calls(PRIORITIZE_VARIANTS, _DATED_CARRIERS, ", written_at")

STREAM_GENE_CARRIERS = f"""
SELECT cohort, a.chrom, symbol, count(DISTINCT sample_id) AS n_carriers,
       count(DISTINCT index_x) AS n_variants, min(written_at) AS first_seen
FROM ({PRIORITIZE_VARIANTS}) a JOIN ({_DATED_CARRIERS}) USING (cohort, index_x) GROUP BY ALL
"""

STREAM_COHORT_ALLELE_TOTALS = f"""
SELECT cohort, index_x, count(*) AS n_samples, count(*) FILTER (alt_count >= 1) AS n_carriers,
       count(*) FILTER (alt_count = 2) AS n_homozygous, sum(alt_count)::BIGINT AS alt_total
FROM ({UPSERT_SAMPLE_COUNTS}) JOIN roster USING (sample_id)
WHERE cohort IN ('case', 'control') GROUP BY ALL
"""

STREAM_CALL_INTAKE = f"""
SELECT sample_id, to_timestamp(floor(epoch(first_written) / 3600) * 3600) AS hour_start,
       count(*) AS n_calls, count(*) FILTER ({parse_decimal_sql("qual")} > 20) AS n_passed
FROM (SELECT samples[1].sample_id AS sample_id, {strip_chr_sql("chrom")} AS contig, pos, ref, alt, qual,
             min(written_at) AS first_written
      FROM vcf_records WHERE origin = 'sample' AND sample_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""
