"""DuckDB SQL equivalents of the identity-by-descent jobs, run against the study's tables."""

from raresift.plans.case_control_sql import CASE_CONTROL_CALLS
from raresift.plans.common_sql import strip_chr_sql
from raresift.plans.curation_sql import CURATE_CALLS

ROH_TOTALS = """
SELECT sample_id, category, count(*) AS n_segments, sum(end_pos - start_pos)::BIGINT AS total_bp,
       total_bp / 1e6 AS total_mb
FROM descent_segments JOIN roster ON id1 = sample_id WHERE kind = 'hbd' GROUP BY 1, 2
"""

CLASSIFY_SEGMENTS = """
SELECT sample_id, category, chrom, start_pos, end_pos, (end_pos - start_pos) / 1e6 AS len_mb,
       CASE WHEN len_mb <= 0.5 THEN 'short' WHEN len_mb > 5 THEN 'long' ELSE 'intermediate' END
           AS roh_class
FROM descent_segments JOIN roster ON id1 = sample_id WHERE kind = 'hbd'
"""

ROH_BY_CLASS = """
SELECT sample_id, ['short', 'intermediate', 'long'][class_order] AS roh_class, class_order,
       count(*) AS n_segments, sum(bases) / 1e6 AS sum_mb
FROM (SELECT sample_id, end_pos - start_pos AS bases,
             1 + (bases > 500000)::INT + (bases > 5000000)::INT AS class_order
      FROM descent_segments JOIN roster ON id1 = sample_id
      WHERE kind = 'hbd' AND category = 'EARLY ARREST')
GROUP BY ALL
"""

IBD_PAIRS = """
SELECT concat_ws('_', id1, hapid1, id2, hapid2) AS pair, chrom,
       (end_pos - start_pos) / 1e6 AS len_mb, lod
FROM descent_segments JOIN roster a ON id1 = a.sample_id JOIN roster b ON id2 = b.sample_id
WHERE kind = 'ibd' AND a.category = 'EARLY ARREST' AND b.category = 'EARLY ARREST'
"""

INBREEDING_COEFFICIENT = f"""
WITH long_runs AS (
    SELECT DISTINCT id1 AS sample_id, {strip_chr_sql("chrom")} AS contig, start_pos, end_pos
    FROM descent_segments
    WHERE kind = 'hbd' AND end_pos - start_pos > 1500000
      AND regexp_full_match(contig, '[1-9]|1[0-9]|2[0-2]')
), marked AS (
    SELECT *, coalesce(start_pos > max(end_pos) OVER (
        PARTITION BY sample_id, contig ORDER BY start_pos, end_pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM long_runs
), merged AS (
    SELECT sample_id, max(end_pos) - min(start_pos) AS bases
    FROM (SELECT *, sum(opens::INT) OVER (
              PARTITION BY sample_id, contig ORDER BY start_pos, end_pos) AS run FROM marked)
    GROUP BY sample_id, contig, run
)
SELECT sample_id, category, count(bases) AS n_runs, coalesce(sum(bases), 0)::BIGINT AS roh_bp,
       roh_bp / 3e9 AS froh
FROM roster LEFT JOIN merged USING (sample_id) GROUP BY 1, 2
"""

_INSIDE_SEGMENT = f"""{strip_chr_sql("s.chrom")} = c.chrom
    AND try_cast(split_part(index_x, ':', 2) AS BIGINT) BETWEEN start_pos AND end_pos"""

HOMOZYGOUS_CALLS_IN_ROH = f"""
SELECT sample_id, index_x, symbol, count(DISTINCT (start_pos, end_pos)) AS n_runs,
       max(end_pos - start_pos) AS longest_bp
FROM ({CASE_CONTROL_CALLS}) c JOIN descent_segments s ON id1 = sample_id AND {_INSIDE_SEGMENT}
WHERE kind = 'hbd' AND alt_count = 2 GROUP BY ALL
"""

IBD_SHARED_VARIANTS = f"""
WITH carried AS MATERIALIZED (SELECT DISTINCT chrom, index_x, sample_id FROM ({CURATE_CALLS})),
pairs AS (
    SELECT chrom, index_x, a.sample_id AS sample_a, b.sample_id AS sample_b
    FROM carried a JOIN carried b USING (chrom, index_x) WHERE a.sample_id < b.sample_id
)
SELECT index_x, sample_a, sample_b, count(DISTINCT (start_pos, end_pos)) AS n_segments,
       max(end_pos - start_pos) AS longest_bp
FROM pairs c JOIN descent_segments s
  ON least(id1, id2) = sample_a AND greatest(id1, id2) = sample_b AND {_INSIDE_SEGMENT}
WHERE kind = 'ibd' GROUP BY ALL
"""

IBD_FAMILIES = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([id1, id2]) AS sample_id, unnest([id2, id1]) AS other,
           coalesce(id1 != id2 AND cm >= 10 AND NOT isnan(cm), false) AS is_relative
    FROM descent_segments WHERE kind = 'ibd'
), reached(family_id, sample_id) AS (
    SELECT sample_id, sample_id FROM links
    UNION
    SELECT family_id, other FROM reached JOIN links USING (sample_id)
    WHERE is_relative AND other > family_id
)
SELECT sample_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, n_relatives
FROM (SELECT sample_id, min(family_id) AS family_id FROM reached GROUP BY sample_id)
JOIN (SELECT sample_id, count(DISTINCT other) FILTER (is_relative) AS n_relatives
      FROM links GROUP BY sample_id) USING (sample_id)
"""
