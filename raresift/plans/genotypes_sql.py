"""DuckDB SQL equivalents of the genotype jobs, run against the study's tables."""

from raresift.plans.annotation_sql import CSQ_VALUE
from raresift.plans.common_sql import parse_decimal_sql

_ALTS = "if(alt = '.', [], string_split(alt, ','))"

LOAD_VCF_GENOTYPES = f"""
WITH columns AS (
    SELECT record_id, origin, len({_ALTS}) AS n_alts, string_split(format_keys, ':') AS keys,
           unnest(samples) AS one, generate_subscripts(samples, 1)::INT AS sample_no
    FROM vcf_records
), texts AS (
    SELECT *, string_split(one.call_text, ':') AS parts,
           coalesce(nullif(parts[1], ''), './.') AS gt,
           parts[list_position(keys, 'DP')] AS depth_text,
           parts[list_position(keys, 'GL')] AS gl_text
    FROM columns
)
SELECT record_id, sample_no, origin, one.sample_id, gt, contains(gt, '|') AS is_phased,
       [CASE WHEN regexp_full_match(p, '[0-9]+') AND try_cast(p AS INT) <= n_alts
             THEN try_cast(p AS INT) END FOR p IN regexp_split_to_array(gt, '[/|]')]
           AS allele_indexes,
       CASE WHEN regexp_full_match(depth_text, '[0-9]{{1,9}}') THEN depth_text::INT END AS depth,
       CASE WHEN gl_text NOT IN ('', '.')
            THEN [{parse_decimal_sql("v")} FOR v IN string_split(gl_text, ',')] END AS gl
FROM texts
"""

_SITES = f"""
SELECT record_id, origin AS cohort, chrom, pos, alt, [ref] || {_ALTS} AS alleles,
       {CSQ_VALUE} AS csq, regexp_extract(csq, '^[^|,]*') AS csq_allele
FROM vcf_records WHERE origin IN ('case', 'control')
"""

_CALLED_GENOTYPES = f"""
SELECT *, least(allele_indexes[1], allele_indexes[2]) AS j,
       greatest(allele_indexes[1], allele_indexes[2]) AS k
FROM ({LOAD_VCF_GENOTYPES}) WHERE len(allele_indexes) = 2 AND list_count(allele_indexes) = 2
"""

EXTRACT_ALLELE_COUNTS = f"""
SELECT record_id, sample_no, sample_id, chrom, pos, len(alleles)::INT AS n_alleles,
       list_sum(copies)::INT AS n_chr, alleles, copies
FROM (SELECT *, [len([i FOR i IN allele_indexes IF i = n])::INT FOR n IN range(len(alleles))]
                    AS copies
      FROM ({LOAD_VCF_GENOTYPES}) JOIN ({_SITES}) USING (record_id)
      JOIN roster USING (sample_id, cohort))
"""

COHORT_ALLELE_FREQUENCIES = f"""
WITH counted AS (
    SELECT record_id, csq_allele, list_position(alleles, csq_allele) - 1 AS csq_index,
           count(j)::INT AS n_called,
           (count(*) FILTER (j = 0) + count(*) FILTER (k = 0))::INT AS ref_count,
           (count(*) FILTER (j > 0) + count(*) FILTER (k > 0))::INT AS alt_count,
           (count(*) FILTER (j + 1 = list_position(alleles, csq_allele))
            + count(*) FILTER (k + 1 = list_position(alleles, csq_allele)))::INT AS copies
    FROM ({_SITES}) LEFT JOIN ({_CALLED_GENOTYPES}) USING (record_id) GROUP BY 1, 2, 3
)
SELECT record_id, csq_allele, n_called, ref_count, alt_count,
       least(ref_count, alt_count) AS minor_count,
       CASE WHEN csq_index IS NOT NULL THEN copies END AS csq_count,
       ref_count / nullif(2 * n_called, 0) AS ref_freq,
       alt_count / nullif(2 * n_called, 0) AS alt_freq,
       minor_count / nullif(2 * n_called, 0) AS maf,
       csq_count / nullif(2 * n_called, 0) AS csq_freq
FROM counted
"""

SITE_HETEROZYGOSITY = f"""
SELECT record_id, cohort, chrom, pos, count(j)::INT AS n_called,
       (count(*) FILTER (j != k))::INT AS n_het, n_het / nullif(n_called, 0) AS heterozygosity
FROM ({_SITES}) LEFT JOIN ({_CALLED_GENOTYPES}) USING (record_id) GROUP BY 1, 2, 3, 4
"""

BIALLELIC_LIKELIHOODS = f"""
SELECT record_id, sample_no, sample_id, csq_allele, j + k AS alt_count,
       if(csq_allele = alt, j + k, 2 - j - k) AS csq_count, gl[j + k + 1] AS likelihood
FROM ({_SITES}) JOIN ({_CALLED_GENOTYPES}) USING (record_id)
WHERE len(alleles) = 2 AND csq_allele IS NOT NULL
"""

MULTIALLELIC_LIKELIHOODS = f"""
WITH named AS (
    SELECT DISTINCT record_id, alleles,
           split_part(unnest(string_split(csq, ',')), '|', 1) AS csq_allele
    FROM ({_SITES}) WHERE len(alleles) > 2
), numbered AS (
    SELECT *, list_position(alleles, csq_allele) - 1 AS number FROM named WHERE csq_allele != ''
)
SELECT record_id, sample_no, csq_allele, sample_id,
       (j = number)::INT + (k = number)::INT AS csq_count,
       CASE WHEN number IS NOT NULL THEN gl[k * (k + 1) // 2 + j + 1] END AS likelihood
FROM numbered JOIN ({_CALLED_GENOTYPES}) USING (record_id)
"""

EM_ALLELE_FREQUENCIES = f"""
WITH RECURSIVE sites AS (SELECT record_id FROM ({_SITES}) WHERE len(alleles) = 2),
evidence AS MATERIALIZED (
    SELECT record_id, l[1] AS l0, l[2] AS l1, l[3] AS l2
    FROM (SELECT record_id,
                 CASE WHEN len(gl) = 3 AND list_count(gl) = 3
                      THEN [pow(10, v - list_max(gl)) FOR v IN gl]
                      WHEN len(allele_indexes) = 2 AND list_count(allele_indexes) = 2
                      THEN [(n = list_sum(allele_indexes))::DOUBLE FOR n IN [0, 1, 2]] END AS l
          FROM sites JOIN ({LOAD_VCF_GENOTYPES}) USING (record_id))
    WHERE l IS NOT NULL
), estimates(record_id, step, p, n_samples) AS (
    SELECT record_id, 0, 0.5::DOUBLE, 0::BIGINT FROM sites
    UNION ALL
    SELECT record_id, step + 1,
           avg((2 * p * (1 - p) * l1 + 2 * p * p * l2)
               / ((1 - p) * (1 - p) * l0 + 2 * p * (1 - p) * l1 + p * p * l2)) / 2, count(*)
    FROM estimates JOIN evidence USING (record_id) WHERE step < 25 GROUP BY record_id, step
)
SELECT record_id, coalesce(n_samples, 0)::INT AS n_samples, if(p < 1e-9, 0, p) AS alt_freq
FROM sites LEFT JOIN (SELECT * FROM estimates WHERE step = 25) USING (record_id)
"""

SAMPLE_QUALITY_REPORT = f"""
WITH counted AS (
    SELECT c.*, g.depth
    FROM ({EXTRACT_ALLELE_COUNTS}) c JOIN ({LOAD_VCF_GENOTYPES}) g USING (record_id, sample_no)
), per_site AS (
    SELECT sample_id, count(*) AS n_sites, count(*) FILTER (n_chr = 2) AS n_called,
           count(*) FILTER (n_chr = 2 AND list_max(copies) = 1) AS n_het,
           count(*) FILTER (n_chr = 2 AND list_max(copies[2:]) = 2) AS n_hom_alt,
           avg(depth) FILTER (n_chr = 2) AS mean_depth
    FROM counted GROUP BY ALL
), carried AS (
    SELECT sample_id, list_sort([upper(alleles[1]), upper(alleles[n])]) AS pair,
           sum(copies[n]) OVER (PARTITION BY record_id, n) AS total
    FROM (SELECT *, generate_subscripts(alleles, 1) AS n FROM counted WHERE n_chr = 2)
    WHERE n > 1 AND copies[n] > 0
), per_allele AS (
    SELECT sample_id, count(*) FILTER (pair IN (['A', 'G'], ['C', 'T'])) AS ti,
           count(*) FILTER (pair IN (['A', 'C'], ['A', 'T'], ['C', 'G'], ['G', 'T'])) AS tv,
           count(*) FILTER (total = 1) AS n_singletons
    FROM carried GROUP BY ALL
)
SELECT sample_id, cohort, coalesce(n_sites, 0) AS n_sites, coalesce(n_called, 0) AS n_called,
       n_called / n_sites AS call_rate, coalesce(n_het, 0) AS n_het,
       coalesce(n_hom_alt, 0) AS n_hom_alt, coalesce(ti, 0) AS n_transitions,
       coalesce(tv, 0) AS n_transversions, ti / nullif(tv, 0) AS ti_tv,
       coalesce(n_singletons, 0) AS n_singletons, mean_depth
FROM roster LEFT JOIN per_site USING (sample_id) LEFT JOIN per_allele USING (sample_id)
WHERE cohort IN ('case', 'control')
"""
