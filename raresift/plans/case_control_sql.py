"""Expected results of the case/control jobs, as DuckDB SQL over the study tables."""

from raresift.plans.annotation_sql import (
    ANNOTATE_VARIANTS,
    LEGACY_ANNOTATE,
    PRIORITIZE_VARIANTS,
    VCF_ANNOTATE,
    prioritize_sql,
)
from raresift.plans.common_sql import strip_chr_sql
from raresift.plans.counts_sql import TIMESTAMPED_COHORT_COUNTS, LOAD_CARRIERS
from raresift.plans.genotypes_sql import EXTRACT_ALLELE_COUNTS


def _shuffle_samples_sql(cohorts: str, iterations: int) -> str:
    return f"""
SELECT iteration::INT AS iteration,
       (row_number() OVER (
           PARTITION BY iteration ORDER BY md5('42:' || iteration || ':' || sample_id), sample_id
       ))::INT AS draw_no, sample_id
FROM (SELECT sample_id, unnest(generate_series(1, {iterations})) AS iteration
      FROM roster WHERE cohort IN ({cohorts}))
"""


def _draw_controls_sql(iterations: int) -> str:
    return f"SELECT * FROM ({_shuffle_samples_sql(repr('control'), iterations)}) WHERE draw_no <= 10"


DRAW_CONTROLS = _draw_controls_sql(100)


def _gene_carriers_sql(
    annotations: str = PRIORITIZE_VARIANTS, carriers: str = LOAD_CARRIERS
) -> str:
    return f"""
SELECT DISTINCT cohort, a.chrom, symbol, sample_id
FROM ({annotations}) a JOIN ({carriers}) USING (cohort, index_x)
"""


def _carrier_fractions_sql(gene_carriers: str) -> str:
    return f"""
SELECT chrom, symbol, iteration, count(*) AS n_carriers, count(*) / 10 AS fraction
FROM ({gene_carriers}) JOIN ({DRAW_CONTROLS}) USING (sample_id) GROUP BY ALL
"""


def _background_sql(fractions: str) -> str:
    return f"""
SELECT chrom, symbol, sum(n_carriers)::BIGINT AS hits, count(*) AS n_iterations,
       sum(n_carriers) / 1000 AS grand_mean
FROM ({fractions}) GROUP BY ALL
"""


def calls(annotations: str, carriers: str, extra_columns: str = "") -> str:
    """Build SQL for the case calls from prioritized annotations and carrier rows."""
    return f"""
WITH annotations AS MATERIALIZED ({annotations}), carriers AS MATERIALIZED ({carriers}),
background AS ({_background_sql(_carrier_fractions_sql(_gene_carriers_sql("FROM annotations", "FROM carriers")))})
SELECT sample_id, a.chrom, index_x, gene, a.symbol, feature, consequence, impact, cadd_raw,
       cadd_percent, pli_score, sum_genes, rare1, rare2, alt_count,
       coalesce(grand_mean, 0) AS grand_mean {extra_columns}
FROM annotations a JOIN carriers USING (cohort, index_x)
LEFT JOIN background b ON b.chrom = a.chrom AND b.symbol = a.symbol
WHERE cohort = 'case'
"""


CARRIER_FRACTIONS = _carrier_fractions_sql(_gene_carriers_sql())

CONTROL_BACKGROUND = _background_sql(CARRIER_FRACTIONS)

BACKGROUND_WIDE = f"""
SELECT chrom, symbol,
       {", ".join(f"sum(if(iteration = {k}, fraction, 0)) AS Cycle_{k}" for k in range(1, 101))},
       sum(n_carriers) / 1000 AS grand_mean
FROM ({CARRIER_FRACTIONS}) GROUP BY ALL
"""

GENES_TO_DISCARD = f"""
SELECT chrom, symbol, grand_mean FROM ({CONTROL_BACKGROUND}) WHERE hits > 500
"""

CASE_CONTROL_CALLS = calls(PRIORITIZE_VARIANTS, LOAD_CARRIERS)

LEGACY_CASE_CONTROL = calls(prioritize_sql(LEGACY_ANNOTATE), LOAD_CARRIERS)

VCF_CASE_CONTROL = calls(
    f"SELECT * FROM ({prioritize_sql(VCF_ANNOTATE)}) WHERE cohort = 'case' OR impact != 'LOW'",
    f"""SELECT cohort, sample_id, {strip_chr_sql("chrom")} || ':' || pos || ':/' || alleles[2] AS index_x,
               copies[2] AS alt_count
        FROM ({EXTRACT_ALLELE_COUNTS}) JOIN roster USING (sample_id) WHERE copies[2] >= 1""",
)

BACKGROUND_UNTIL_STABLE = f"""
WITH weights AS (
    SELECT sample_id, k, count(*) FILTER (iteration <= k) AS now,
           count(*) FILTER (iteration <= k // 2) AS before
    FROM (SELECT *, unnest([200, 400, 800, 1600, 3200, 6400, 12800]) AS k
          FROM roster LEFT JOIN ({_draw_controls_sql(12800)}) USING (sample_id) WHERE cohort = 'control')
    GROUP BY ALL
), rates AS MATERIALIZED (
    SELECT chrom, symbol, k, sum(now) AS now, sum(before) AS before
    FROM ({_gene_carriers_sql()}) JOIN weights USING (sample_id) GROUP BY ALL
), settled AS (
    SELECT k FROM rates GROUP BY k HAVING bool_and(100 * abs(now - 2 * before) <= 10 * k)
)
SELECT chrom, symbol, now / (10 * k) AS grand_mean, k AS iterations,
       EXISTS (FROM settled) AS is_stable
FROM rates WHERE k = (SELECT coalesce(min(k), 12800) FROM settled)
"""

_N_CASES = "(SELECT count(*) FROM roster WHERE cohort = 'case')"
_N_CONTROLS = "(SELECT count(*) FROM roster WHERE cohort = 'control')"


def _log_choose_sql(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


GENE_BURDEN_TEST = f"""
WITH genes AS (
    SELECT chrom, symbol, count(*) FILTER (cohort = 'case') AS case_carriers,
           count(*) FILTER (cohort = 'control') AS control_carriers, count(*) AS n,
           {_N_CASES} AS cases, {_N_CONTROLS} AS controls
    FROM ({_gene_carriers_sql()}) GROUP BY chrom, symbol
), tested AS (
    SELECT chrom, symbol, case_carriers, control_carriers,
           least(1, sum(exp({_log_choose_sql("cases", "k")} + {_log_choose_sql("controls", "n - k")}
                            - {_log_choose_sql("cases + controls", "n")}))) AS p_value
    FROM (SELECT *, unnest(generate_series(case_carriers, least(n, cases))) AS k FROM genes)
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY p_value) AS number, count(*) OVER () AS m FROM tested
)
SELECT * EXCLUDE (number, m),
       least(1, min(p_value * m / number) OVER (ORDER BY number DESC)) AS q_value
FROM numbered
"""

BURDEN_PERMUTATION_TEST = f"""
WITH loads AS MATERIALIZED (
    SELECT chrom, symbol, cohort, sample_id, sum(highest) AS load
    FROM (SELECT a.chrom, symbol, cohort, sample_id, index_x, max(alt_count) AS highest
          FROM ({PRIORITIZE_VARIANTS}) a JOIN ({LOAD_CARRIERS}) USING (cohort, index_x)
          GROUP BY ALL)
    GROUP BY ALL
), observed AS (
    SELECT chrom, symbol, sum(if(cohort = 'case', load, 0))::BIGINT AS case_load
    FROM loads GROUP BY ALL
), shuffled AS (
    SELECT chrom, symbol, iteration, sum(load) AS load
    FROM loads JOIN ({_shuffle_samples_sql("'case', 'control'", 1000)}) USING (sample_id)
    WHERE draw_no <= {_N_CASES} GROUP BY ALL
)
SELECT chrom, symbol, case_load,
       if(case_load = 0, 1000, count(*) FILTER (load >= case_load)) AS n_extreme,
       (n_extreme + 1) / 1001 AS p_value
FROM observed LEFT JOIN shuffled USING (chrom, symbol) GROUP BY chrom, symbol, case_load
"""

THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT *, unnest([1, 2, 3]) AS min_lists
    FROM (SELECT *, unnest([50, 70, 90]) AS cadd_min_percent
          FROM (SELECT *, unnest([50, 70, 90]) AS pli_percent
                FROM (SELECT unnest([1, 5]) AS af_percent)))
), pairs AS (
    SELECT a.* REPLACE (c.index_x AS index_x), sample_id
    FROM ({ANNOTATE_VARIANTS}) a JOIN ({LOAD_CARRIERS}) c ON {strip_chr_sql("a.index_x")} = c.index_x
    WHERE a.cohort = 'case' AND c.cohort = 'case'
      AND impact != 'MODIFIER' AND feature_type = 'Transcript'
)
SELECT grid.*, count(DISTINCT index_x) AS n_variants, count(DISTINCT gene) AS n_genes,
       count(DISTINCT sample_id) AS n_samples,
       count(DISTINCT (sample_id, index_x)) FILTER (sample_id IS NOT NULL) AS n_calls
FROM grid LEFT JOIN pairs
  ON if(af_percent = 1, rare1, rare2) != 'false'
 AND (sum_genes >= min_lists
      OR pli_score >= pli_percent / 100 AND cadd_percent >= cadd_min_percent / 100)
GROUP BY ALL
"""

PROFILE_CONCORDANCE = f"""
SELECT sample_id, index_x,
       CASE WHEN m.rate IS NULL THEN 'legacy_only' WHEN l.rate IS NULL THEN 'main_only'
            ELSE 'both' END AS found_in,
       m.rate AS main_grand_mean, l.rate AS legacy_grand_mean
FROM (SELECT sample_id, index_x, min(grand_mean) AS rate FROM ({CASE_CONTROL_CALLS}) GROUP BY ALL) m
FULL JOIN (SELECT sample_id, index_x, min(grand_mean) AS rate
           FROM ({LEGACY_CASE_CONTROL}) GROUP BY ALL) l USING (sample_id, index_x)
"""

CANDIDATE_GENE_GENOTYPES = f"""
SELECT a.cohort, sample_id, c.index_x, gene, symbol, feature, consequence, impact, rare2, cadd_raw,
       pli_score, alt_count
FROM ({ANNOTATE_VARIANTS}) a
JOIN ({TIMESTAMPED_COHORT_COUNTS}) c ON a.cohort = c.cohort AND {strip_chr_sql("a.index_x")} = c.index_x
WHERE gene IN (SELECT ensid FROM gene_lists WHERE gene_type = 'Candidate')
"""
