"""DuckDB SQL equivalents of the alignment jobs, run against the study's tables."""

from raresift.plans.calls_sql import CLEAN_SAMPLE_CALLS
from raresift.plans.common_sql import strip_chr_sql


def _cigar_length_sql(ops: str, cigar: str = "cigar") -> str:
    lengths = f"regexp_extract_all({cigar}, '([0-9]+)[{ops}]', 1)"
    return f"coalesce(list_sum(try_cast({lengths} AS BIGINT[])), 0)::BIGINT"


LOAD_ALIGNMENTS = f"""
SELECT read_id, sample_id,
       (qual = '*' OR length(qual) = length(seq))
       AND (flag & 4 != 0
            OR rname != '*' AND pos >= 1 AND regexp_full_match(cigar, '([0-9]+[MIDNSHP=X])+')
               AND (seq = '*' OR length(seq) = {_cigar_length_sql("MIS=X")})) AS is_valid,
       flag & 4 = 0 AS is_mapped, flag & 2304 = 0 AS is_primary, flag & 16 != 0 AS is_reverse,
       CASE WHEN is_valid AND is_mapped THEN pos - 1 + {_cigar_length_sql("MDN=X")} END AS end_pos,
       CASE WHEN end_pos IS NULL THEN NULL
            WHEN is_reverse THEN end_pos + {_cigar_length_sql("SH", "regexp_extract(cigar, '[0-9SH]*$')")}
            ELSE pos - {_cigar_length_sql("SH", "regexp_extract(cigar, '^[0-9SH]*')")} END AS five_prime,
       CASE WHEN is_valid AND is_mapped THEN coalesce(list_sum(
           [ascii(c) - 33 FOR c IN string_split(qual, '') IF ascii(c) >= 48]), 0)::BIGINT
       END AS base_score
FROM alignments
"""

MARK_DUPLICATES = f"""
WITH valid AS MATERIALIZED (
    SELECT * FROM ({LOAD_ALIGNMENTS}) JOIN alignments USING (read_id, sample_id) WHERE is_valid
), reads AS (
    SELECT *, (rname, five_prime, is_reverse) AS own_end,
           count(*) OVER name = 2 AND bool_and(flag & 9 = 1) OVER name AS is_paired,
           list_sort(list(own_end) OVER name) AS ends, sum(base_score) OVER name AS pair_score
    FROM valid WHERE is_mapped AND is_primary WINDOW name AS (PARTITION BY sample_id, qname)
), verdicts AS (
    SELECT read_id, CASE
        WHEN is_paired THEN rank() OVER (
            PARTITION BY sample_id, is_paired, ends ORDER BY pair_score DESC, qname)
        ELSE row_number() OVER (
            PARTITION BY sample_id, own_end
            ORDER BY is_paired DESC, base_score DESC, qname, read_id)
        END > 1 AS is_duplicate
    FROM reads
)
SELECT read_id, sample_id, qname, coalesce(is_duplicate, false) AS is_duplicate
FROM valid LEFT JOIN verdicts USING (read_id)
"""

PREPARE_ALIGNMENTS = f"""
SELECT read_id, sample_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY
           list_position([n::VARCHAR FOR n IN range(1, 23)] || ['X', 'Y'], contig) NULLS LAST,
           contig = '*', contig, pos, read_id) AS sort_rank,
       qname, ((flag & ~1024) + if(is_duplicate, 1024, 0))::INT AS flag, rname, pos, cigar
FROM (SELECT *, {strip_chr_sql("rname")} AS contig FROM alignments)
JOIN ({MARK_DUPLICATES}) USING (read_id, sample_id, qname)
"""

_BASES_CTE = f"""
WITH reads AS (
    SELECT *, regexp_extract_all(cigar, '[0-9]+.') AS items
    FROM alignments JOIN ({MARK_DUPLICATES}) USING (read_id, sample_id, qname)
    WHERE NOT is_duplicate AND flag & 2308 = 0 AND seq != '*'
), steps AS (
    SELECT * EXCLUDE (letters), unnest(letters) AS op, generate_subscripts(letters, 1) AS step
    FROM (SELECT read_id, sample_id, {strip_chr_sql("rname")} AS chrom, pos, seq, qual,
                 flatten([repeat([item[-1]], item[:-2]::BIGINT) FOR item IN items]) AS letters
          FROM reads)
), walked AS (
    SELECT * REPLACE (pos - 1 + count(*) FILTER (contains('MDN=X', op)) OVER so_far AS pos),
           count(*) FILTER (contains('MIS=X', op)) OVER so_far AS place
    FROM steps WINDOW so_far AS (PARTITION BY read_id ORDER BY step)
), bases AS (
    SELECT sample_id, chrom, pos, upper(seq[place]) AS base FROM walked
    WHERE contains('M=X', op) AND (qual = '*' OR ascii(qual[place]) - 33 >= 3)
)"""

CALL_READ_SUPPORT = f"""
{_BASES_CTE}, sites AS (
    SELECT DISTINCT sample_id, chrom, pos, ref, alt FROM ({CLEAN_SAMPLE_CALLS})
    WHERE ref IN ('A', 'C', 'G', 'T') AND alt IN ('A', 'C', 'G', 'T')
      AND sample_id IN (SELECT sample_id FROM alignments)
)
SELECT sites.*, count(base) AS depth, count(*) FILTER (base = ref) AS ref_reads,
       count(*) FILTER (base = alt) AS alt_reads
FROM sites LEFT JOIN bases USING (sample_id, chrom, pos) GROUP BY ALL
"""

CAPTURE_COVERAGE = f"""
{_BASES_CTE}, depths AS (
    SELECT sample_id, chrom, pos, count(*) AS depth FROM bases GROUP BY ALL
), regions AS (
    SELECT sample_id, region_id, {strip_chr_sql("chrom")} AS chrom, bed_start, bed_end,
           greatest(bed_end - bed_start, 0) AS n_positions
    FROM capture_regions, (SELECT DISTINCT sample_id FROM alignments)
)
SELECT r.sample_id, region_id, r.chrom, n_positions, coalesce(sum(depth), 0)::BIGINT AS depth_sum,
       coalesce(max(depth), 0) AS max_depth, depth_sum / nullif(n_positions, 0) AS mean_depth,
       count(depth) AS n_1x, count(*) FILTER (depth >= 10) AS n_10x,
       count(*) FILTER (depth >= 20) AS n_20x
FROM regions r LEFT JOIN depths d
  ON d.sample_id = r.sample_id AND d.chrom = r.chrom AND pos > bed_start AND pos <= bed_end
GROUP BY r.sample_id, region_id, r.chrom, n_positions
"""

LOAD_READ_PAIRS = r"""
WITH named AS (
    SELECT *, regexp_replace(regexp_extract(qname, '^[^ \t]*'), '/[12]$', '') AS pair_name,
           coalesce(pair_name != '' AND mate IN (1, 2) AND regexp_full_match(seq, '[ACGTNacgtn]+')
                    AND length(qual) = length(seq) AND regexp_full_match(qual, '[!-~]+'), false)
               AS is_sound
    FROM fastq_reads
), firsts AS (
    SELECT *, min(fastq_id) FILTER (is_sound AND mate = 1) OVER fragment AS one,
           min(fastq_id) FILTER (is_sound AND mate = 2) OVER fragment AS two
    FROM named WINDOW fragment AS (PARTITION BY sample_id, lane, pair_name)
)
SELECT fastq_id, sample_id, lane, mate, pair_name,
       CASE WHEN NOT is_sound THEN 'malformed'
            WHEN fastq_id != if(mate = 1, one, two) THEN 'repeated'
            WHEN one IS NULL OR two IS NULL THEN 'orphan' ELSE 'paired' END AS status,
       CASE WHEN status = 'paired' THEN if(mate = 1, two, one) END AS mate_id
FROM firsts
"""
