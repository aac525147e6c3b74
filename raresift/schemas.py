"""Schemas for a study's tables. Readers use these instead of schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Descriptive columns in the tab-separated output of the Variant Effect Predictor (VEP).
EFFECT_TEXT_COLUMNS = tuple("""
    uploaded_variation location allele gene feature feature_type consequence cdna_position
    cds_position protein_position amino_acids codons existing_variation impact symbol strand
    sift polyphen exon
    """.split())

# VEP population frequencies: 1000 Genomes, the Exome Sequencing Project, gnomAD and their maximum.
EFFECT_FREQUENCY_COLUMNS = tuple("""
    af afr_af amr_af asn_af eur_af eas_af sas_af aa_af ea_af gnomad_af gnomad_afr_af
    gnomad_amr_af gnomad_asj_af gnomad_eas_af gnomad_fin_af gnomad_nfe_af gnomad_oth_af
    gnomad_sas_af max_af
    """.split())

EFFECT_COLUMNS = (
    *EFFECT_TEXT_COLUMNS,
    *EFFECT_FREQUENCY_COLUMNS,
    "cadd_raw",
    "cadd_phred",
)

TABLES = {
    "alignments": """
        read_id long, sample_id string, qname string, flag int, rname string, pos long, mapq int,
        cigar string, rnext string, pnext long, tlen long, seq string, qual string, tags string""",
    "allele_counts": """
        sample_id string, chrom string, pos long, n_alleles int, n_chr int, counts string,
        written_at timestamp""",
    "allele_scores": """
        line_id long, score_set string, chrom string, pos long, ref string, alt string,
        score double, phred double""",
    "capture_regions": """
        region_id long, chrom string, bed_start long, bed_end long, region_name string""",
    "contigs": "chrom string, contig_no int, n_bases long",
    "descent_segments": """
        id1 string, hapid1 int, id2 string, hapid2 int, chrom string, start_pos long,
        end_pos long, lod double, cm double, kind string""",
    "fastq_reads": """
        fastq_id long, sample_id string, lane int, mate int, qname string, seq string,
        qual string""",
    "gene_lists": "ensid string, gene_type string",
    "genome_tiles": "chrom string, tile_start long, seq string",
    "lookup_lines": "line_id long, file_name string, line_text string",
    "pli_scores": "transcript string, symbol string, pli double",
    "roster": "sample_id string, cohort string, category string",
    "vcf_records": """
        record_id long, origin string, chrom string, pos long, rsid string, ref string,
        alt string, qual string, filters string, info string, format_keys string,
        samples array<struct<sample_id: string, call_text: string>>, written_at timestamp""",
    "vep_json": "doc_id long, sample_id string, doc string",
    "vep_rows": ", ".join(f"{name} string" for name in ("cohort", *EFFECT_COLUMNS)),
}

# Prioritized calls: one row per variant, feature and case carrier.
CALL_TYPES = {
    "sample_id": "string",
    "chrom": "string",
    "index_x": "string",
    "gene": "string",
    "symbol": "string",
    "feature": "string",
    "consequence": "string",
    "impact": "string",
    "cadd_raw": "double",
    "cadd_percent": "double",
    "pli_score": "double",
    "sum_genes": "int",
    "rare1": "string",
    "rare2": "string",
    "alt_count": "int",
    "grand_mean": "double",
}

# Per-sample scored tables: one row per variant and transcript or region.
SCORED_TYPES = {
    "sample_id": "string",
    "index_x": "string",
    "element_id": "string",
    "element_type": "string",
    "gene_id": "string",
    "gene_symbol": "string",
    "impact": "string",
    "csq_count": "int",
    "most_severe_consequence": "string",
    "rsid": "string",
    "rare": "string",
    "so_score": "int",
    "sum_genes": "int",
    "pli": "double",
    "cadd": "double",
    "fathmm_noncoding": "double",
    "fathmm_coding": "double",
}


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string."""
    return (
        spark.range(0)
        .select(F.from_json(F.lit("{}"), schema).alias("row"))
        .select("row.*")
    )
