"""DuckDB SQL equivalents of the curation and report jobs, run against the study's tables."""

from raresift.plans.case_control_sql import CASE_CONTROL_CALLS

CURATE_CALLS = f"""
SELECT *, count(DISTINCT index_x) OVER (PARTITION BY symbol) AS n_variants
FROM ({CASE_CONTROL_CALLS}) WHERE grand_mean <= 0.05 AND impact != 'LOW'
QUALIFY n_variants <= 5
"""

_CURATED_CTE = f"WITH curated AS MATERIALIZED ({CURATE_CALLS})"

COHORT_SUMMARY_REPORT = f"""
{_CURATED_CTE}, samples AS (
    UNPIVOT (SELECT count(DISTINCT index_x) AS sites, count(DISTINCT gene) AS genes,
                    count(DISTINCT feature) AS transcripts FROM curated GROUP BY sample_id)
    ON sites, genes, transcripts INTO NAME measure VALUE n
), measures AS (
    SELECT * FROM (SELECT unnest(['sites', 'genes', 'transcripts']) AS measure)
    LEFT JOIN samples USING (measure)
), metrics(metric, value) AS (
    SELECT 'variants', count(DISTINCT index_x)::DOUBLE FROM curated
    UNION ALL SELECT 'variants_nob', count(DISTINCT index_x) FROM curated WHERE rare2 = 'NOB'
    UNION ALL SELECT 'genes', count(DISTINCT gene) FROM curated
    UNION ALL SELECT 'transcripts', count(DISTINCT feature) FROM curated
    UNION ALL SELECT 'impact_' || impact, count(DISTINCT index_x) FROM curated GROUP BY impact
    UNION ALL SELECT measure || '_mean', avg(n) FROM measures GROUP BY measure
    UNION ALL SELECT measure || '_sd', stddev_samp(n) FROM measures GROUP BY measure
)
SELECT 'cohort' AS label, metric, value FROM metrics
"""

MULTI_HIT_GENES = f"""
{_CURATED_CTE}
SELECT sample_id, gene, max(n) FILTER (impact = 'HIGH') AS n_high,
       max(n) FILTER (impact = 'MODERATE') AS n_moderate
FROM (SELECT sample_id, gene, impact, count(DISTINCT index_x) AS n FROM curated GROUP BY ALL)
WHERE n > 1 AND impact IN ('HIGH', 'MODERATE') GROUP BY ALL
"""


def _count_pairs_sql(impact: str) -> str:
    return f"count(DISTINCT (index_x, sample_id)) FILTER (impact = '{impact}')"


GENE_BURDEN = f"""
{_CURATED_CTE}
SELECT gene, {_count_pairs_sql("HIGH")} AS n_high, {_count_pairs_sql("MODERATE")} AS n_moderate,
       n_high + n_moderate AS tot
FROM curated GROUP BY gene
"""

BURDEN_QUANTILES = f"""
SELECT unnest([0, 95, 99, 100]) AS percent, unnest(quantiles) AS quantile, n_genes
FROM (SELECT quantile_cont(tot::DOUBLE, [0, 0.95, 0.99, 1]) AS quantiles, count(*) AS n_genes
      FROM ({GENE_BURDEN}))
"""

_BANDWIDTH = """
0.9 * pow(count(*), -0.2) * CASE
    WHEN min(v) = max(v) THEN coalesce(nullif(abs(min(v)), 0), 1)
    WHEN quantile_cont(v, 0.75) - quantile_cont(v, 0.25) < 1e-12 THEN stddev_samp(v)
    ELSE least(stddev_samp(v), (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / 1.34) END
"""

_DENSITY = (
    "list_avg([exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi())) FOR v IN vs])"
)

BURDEN_DENSITY = f"""
WITH curve AS (
    SELECT list(v) AS vs, {_BANDWIDTH} AS h, min(v) - 3 * h AS low, max(v) + 3 * h AS high,
           quantile_cont(v, [0, 0.95, 0.99, 1]) AS cuts
    FROM (SELECT tot::DOUBLE AS v FROM ({GENE_BURDEN})) HAVING count(*) >= 2
), grid AS (
    SELECT *, low + (high - low) * (point_no - 1) / 511 AS x
    FROM (SELECT *, unnest(generate_series(1, 512))::INT AS point_no FROM curve)
)
SELECT point_no, x, {_DENSITY} AS density, len([c FOR c IN cuts IF c <= x])::INT AS band FROM grid
"""

SCORE_DENSITY = f"""
{_CURATED_CTE}, curves AS (
    SELECT score_name, impact, list(v) AS vs, {_BANDWIDTH} AS h,
           min(min(v)) OVER (PARTITION BY score_name) AS low,
           max(max(v)) OVER (PARTITION BY score_name) AS high
    FROM (UNPIVOT curated ON cadd_raw, pli_score INTO NAME score_name VALUE v)
    GROUP BY score_name, impact
), grid AS (
    SELECT *, low + (high - low) * (point_no - 1) / 511 AS x
    FROM (SELECT *, unnest(generate_series(1, 512))::INT AS point_no FROM curves WHERE len(vs) >= 2)
)
SELECT score_name, impact, point_no, x, if(mean < 1e-300, 0, mean) AS density
FROM (SELECT *, {_DENSITY} AS mean FROM grid)
"""

RECURRENT_GENES = f"""
{_CURATED_CTE}
SELECT impact, symbol, count(DISTINCT (index_x, sample_id)) AS n_pairs,
       count(DISTINCT sample_id) AS n_samples,
       rank() OVER (PARTITION BY impact ORDER BY n_pairs DESC) AS gene_rank
FROM curated GROUP BY impact, symbol HAVING n_pairs > 1
"""

GENE_SHARING = f"""
{_CURATED_CTE}, combinations AS (
    SELECT *, count(*) OVER (PARTITION BY impact, symbol) AS gene_calls
    FROM (SELECT DISTINCT index_x, impact, symbol, sample_id, alt_count FROM curated)
)
SELECT sample_id, symbol, impact,
       CASE impact || ' ' || alt_count WHEN 'HIGH 2' THEN 'highHom' WHEN 'HIGH 1' THEN 'highHet'
            WHEN 'MODERATE 2' THEN 'ModHom' ELSE 'ModHet' END AS zygosity,
       count(*) AS n_variants, gene_calls, if(gene_calls > 1, 'shared', 'private') AS sharing
FROM combinations GROUP BY ALL
"""

RANK_GENES = f"""
SELECT *, rank() OVER (ORDER BY tot DESC) AS gene_rank
FROM (SELECT symbol, {_count_pairs_sql("HIGH")} AS n_high, {_count_pairs_sql("MODERATE")} AS n_moderate,
             {_count_pairs_sql("LOW")} AS n_low, n_high + n_moderate + n_low AS tot
      FROM ({CASE_CONTROL_CALLS}) GROUP BY symbol)
WHERE tot > 20
"""

SAMPLE_IMPACT_COUNTS = f"""
{_CURATED_CTE} SELECT sample_id, impact, count(DISTINCT index_x) AS n_variants FROM curated GROUP BY ALL
"""

SAMPLE_GENE_LIST_COUNTS = f"""
{_CURATED_CTE} SELECT sample_id, sum_genes, count(DISTINCT gene) AS n_genes FROM curated GROUP BY ALL
"""

SAMPLE_CONSEQUENCE_COUNTS = f"""
{_CURATED_CTE}
SELECT sample_id, impact, split_part(consequence, ',', 1) AS most_severe,
       count(DISTINCT index_x) AS n_variants
FROM curated GROUP BY ALL
"""

SAMPLE_GENES_TRANSCRIPTS = f"""
{_CURATED_CTE}
SELECT sample_id, 'genes' AS feature_type, count(DISTINCT symbol) AS n FROM curated GROUP BY 1
UNION ALL SELECT sample_id, 'transcripts', count(DISTINCT feature) FROM curated GROUP BY 1
"""

SCORE_PROFILE = f"""
{_CURATED_CTE}
SELECT DISTINCT sample_id, pli_score, cadd_raw, sum_genes, impact,
       (SELECT count(DISTINCT (pli_score, cadd_raw, sum_genes, impact)) FROM curated)
           AS cohort_points
FROM curated
"""
