"""Convert a study's text files to Parquet tables for faster reads in downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from raresift.schemas import TABLES, create_empty_table
from raresift.sources.lookups import SCORE_SETS
from raresift.sources.study import LOOKUP_FILES, Study, StudyFiles
from raresift.sources.tsv import union_by_name


def save_tables(spark: SparkSession, files: StudyFiles, out_dir: str) -> list[str]:
    """Write each table with inputs configured in ``files`` as Parquet and return the table names.

    ``out_dir`` can then be passed to jobs as their source. Fails if a table already exists there.
    """
    study = Study(spark, files)

    def filter_configured(*inputs: str) -> list[str]:
        return [name for name in inputs if getattr(files, name)]

    def read_segments() -> DataFrame:
        return union_by_name(
            [study.segments(kind) for kind in filter_configured("hbd", "ibd")]
        )

    def read_lookup_lines() -> DataFrame:
        return union_by_name(
            [study.lookup_lines(kind) for kind in filter_configured(*LOOKUP_FILES)]
        )

    table_sources = {
        "alignments": (study.alignments, filter_configured("alignments")),
        "allele_counts": (study.count_lines, filter_configured("count_lines")),
        "allele_scores": (study.scores, filter_configured(*SCORE_SETS)),
        "capture_regions": (study.capture_regions, filter_configured("targets")),
        "contigs": (study.contigs, filter_configured("contigs", "genome")),
        "descent_segments": (read_segments, filter_configured("hbd", "ibd")),
        "fastq_reads": (
            study.fastq_reads,
            filter_configured("first_reads", "second_reads"),
        ),
        "gene_lists": (
            study.gene_lists,
            filter_configured("gene_lists", "gene_matrix"),
        ),
        "genome_tiles": (study.genome, filter_configured("genome")),
        "lookup_lines": (read_lookup_lines, filter_configured(*LOOKUP_FILES)),
        "pli_scores": (study.pli, filter_configured("pli")),
        "roster": (
            study.roster,
            filter_configured("case_roster", "control_roster", "categories"),
        ),
        "vcf_records": (
            study.vcf_records,
            filter_configured("sample_vcfs", "case_vcfs", "control_vcfs"),
        ),
        "vep_json": (study.documents, filter_configured("documents")),
        "vep_rows": (
            study.effects,
            filter_configured("case_effects", "control_effects"),
        ),
    }
    readers = {
        name: reader for name, (reader, inputs) in table_sources.items() if inputs
    }
    for name, reader in readers.items():
        df = union_by_name([create_empty_table(spark, TABLES[name]), reader()])
        df.write.parquet(f"{out_dir}/{name}.parquet")
    return list(readers)
