"""Load study inputs from a directory of Parquet tables or from tool-generated text files."""

import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raresift.functions.keys import position_bin
from raresift.schemas import EFFECT_COLUMNS, TABLES, create_empty_table
from raresift.settings import CANDIDATE_LIST, CASE, COHORTS, CONTROL
from raresift.sources import counts, effects, fasta, headers, lookups, reads, vcf
from raresift.sources.filesystem import Folder
from raresift.sources.lines import FILE_PATH, Paths, list_files, ordered_lines
from raresift.sources.store import StoredTable, count_rows_by_partition
from raresift.sources.tsv import union_by_name

RAW_ORIGIN = "sample"
SCORE_PARTITION_COLUMNS = ("score_set", "chrom", "stretch")

# File name of each small text file in the lookup_lines table.
LOOKUP_FILES = {"terms": "terms.tsv", "ranges": "ranges.tsv", "sites": "sites.txt"}

_RECORD_IDS_PER_ORIGIN = 2**61
_EFFECT_TABLE_COLUMNS = ("cohort", *EFFECT_COLUMNS)

# Input splits per core below which repartitioning before parsing is worth the shuffle.
_SHORT_ROW_FACTOR = 0.5
_LONG_ROW_FACTOR = 2
_ROWS_PER_CHUNK = 64


@dataclass(frozen=True)
class StudyFiles:
    """Input paths for a study. Each may be a file, a directory, a glob or a list of these.

    A job reads only the inputs it needs. Any input without files falls back to the ``tables``
    directory, whether it is a whole table or a single cohort or score set.

    Attributes:
        tables: Directory with one ``<name>.parquet`` per table.
        first_reads, second_reads: Paired FASTQ files, named by sample and lane.
        alignments: SAM files. The sample ID comes from ``@RG``, falling back to the file name.
        genome: FASTA files.
        contigs: Genome index, with each contig's name and length.
        targets: BED file of the capture regions in which variants are called.
        sample_vcfs: Raw single-sample output of the variant caller.
        case_vcfs, control_vcfs: Each cohort's merged, annotated VCF files.
        case_effects, control_effects: Each cohort's variant effect tables.
        documents: JSON annotations, one document per line, named by sample.
        count_lines: Allele count files with a variable number of fields, named by sample.
        sample_counts: Three-column count files, named by sample and chromosome.
        count_store: Output directory of ``upsert_sample_counts``, used instead of
            ``count_lines`` and ``sample_counts``.
        case_roster, control_roster: One sample ID per line.
        categories: Sample ID and clinical category.
        pli: Constraint score per transcript.
        gene_lists, gene_matrix: Gene lists as separate files, or as one 0/1 matrix.
        candidates: Candidate genes.
        cadd, fathmm_noncoding, fathmm_coding: Genome-wide score files.
        score_store: Output directory of ``upsert_allele_scores``, used instead of the score files.
        terms: Consequence terms, most severe first.
        ranges: Index of the score shards.
        sites: One ``chrom:pos`` per line.
        hbd, ibd: Homozygous-by-descent (one sample) and identical-by-descent (pair) segments.
        calls: Prioritized calls from an earlier run.
        sample_tables: Per-sample variant or score tables from an earlier run.
    """

    tables: str | os.PathLike | None = None
    first_reads: Paths | None = None
    second_reads: Paths | None = None
    alignments: Paths | None = None
    genome: Paths | None = None
    contigs: Paths | None = None
    targets: Paths | None = None
    sample_vcfs: Paths | None = None
    case_vcfs: Paths | None = None
    control_vcfs: Paths | None = None
    case_effects: Paths | None = None
    control_effects: Paths | None = None
    documents: Paths | None = None
    count_lines: Paths | None = None
    sample_counts: Paths | None = None
    count_store: str | os.PathLike | None = None
    case_roster: Paths | None = None
    control_roster: Paths | None = None
    categories: Paths | None = None
    pli: Paths | None = None
    gene_lists: Paths | None = None
    gene_matrix: Paths | None = None
    candidates: Paths | None = None
    cadd: Paths | None = None
    fathmm_noncoding: Paths | None = None
    fathmm_coding: Paths | None = None
    score_store: str | os.PathLike | None = None
    terms: Paths | None = None
    ranges: Paths | None = None
    sites: Paths | None = None
    hbd: Paths | None = None
    ibd: Paths | None = None
    calls: Paths | None = None
    sample_tables: Paths | None = None


Source = str | os.PathLike | StudyFiles


def score_store(spark: SparkSession, output_dir: str | os.PathLike) -> StoredTable:
    """Return the genome-wide score table written by ``upsert_allele_scores`` to ``output_dir``."""
    return StoredTable(spark, f"{output_dir}/allele_scores", SCORE_PARTITION_COLUMNS)


class Study:
    """Expose each input as a DataFrame with the same schema regardless of its storage format.

    ``chromosomes`` and ``samples`` filter the inputs that jobs process by partition. A file named
    after another chromosome or sample is assumed to contain only that data and is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        chromosomes: Sequence[str] | None = None,
        samples: Sequence[str] | None = None,
    ) -> None:
        if isinstance(chromosomes, str) or isinstance(samples, str):
            raise TypeError("Give chromosomes and samples as lists of names.")
        self.spark = spark
        self.files = (
            source if isinstance(source, StudyFiles) else StudyFiles(tables=source)
        )
        self.chromosomes = chromosomes and [
            name.removeprefix("chr") for name in chromosomes
        ]
        self.samples = samples

    @property
    def is_selection(self) -> bool:
        """Whether a chromosome or sample filter is set."""
        return self.chromosomes is not None or self.samples is not None

    def require(self, *inputs: str) -> None:
        """Raise ``ValueError`` if an input has no files and there is no ``tables`` fallback."""
        missing_inputs = [name for name in inputs if not getattr(self.files, name)]
        if missing_inputs and self.files.tables is None:
            raise ValueError(
                f"No input for {', '.join(missing_inputs)}: give files or tables."
            )

    def table(
        self,
        name: str,
        min_splits_per_core: float = 0,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read a Parquet table with its standard schema plus ``extra_columns``, given as DDL.

        A table with fewer than ``min_splits_per_core`` is repartitioned evenly so that parsing
        uses all cores. Large tables are never shuffled for this.
        """
        schema = ", ".join((TABLES[name], *extra_columns))
        df = self.spark.read.schema(schema).parquet(self._table_path(name))
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            min_splits_per_core
            and df.select().rdd.getNumPartitions() < min_splits_per_core * num_cores
        ):
            return df.repartition(
                num_cores, F.expr(f"_metadata.row_index div {_ROWS_PER_CHUNK}")
            )
        return df

    def _table_path(self, name: str) -> str:
        if self.files.tables is None:
            raise ValueError(
                f"No input for {name}: give its files or a folder of tables."
            )
        return f"{self.files.tables}/{name}.parquet"

    def _has_table(self, name: str) -> bool:
        tables_dir = self.files.tables
        return tables_dir is not None and bool(
            Folder(self.spark, tables_dir).find(f"{name}.parquet")
        )

    def _by_kind(
        self,
        paths_by_kind: Mapping[str, Paths | None],
        read_files: Callable[[Paths, str], DataFrame],
        read_table: Callable[[], DataFrame],
        kind_column: str,
    ) -> DataFrame:
        """Union each kind's files, falling back to the table for kinds without files."""
        dfs = [
            read_files(paths, kind) for kind, paths in paths_by_kind.items() if paths
        ]
        missing_kinds = [kind for kind, paths in paths_by_kind.items() if not paths]
        if not dfs:
            return read_table()
        if missing_kinds and self.files.tables is not None:
            dfs.append(read_table().filter(F.col(kind_column).isin(missing_kinds)))
        return union_by_name(dfs)

    def on_chromosomes(self, df: DataFrame, chrom: Column | None = None) -> DataFrame:
        """Filter to the selected chromosomes, with or without the ``chr`` prefix."""
        if self.chromosomes is None:
            return df
        chrom_names = [
            prefix + name for name in self.chromosomes for prefix in ("", "chr")
        ]
        return df.filter((F.col("chrom") if chrom is None else chrom).isin(chrom_names))

    def of_samples(self, df: DataFrame) -> DataFrame:
        """Filter to the selected samples."""
        return (
            df
            if self.samples is None
            else df.filter(F.col("sample_id").isin(*self.samples))
        )

    def effects(self, spread: bool = False) -> DataFrame:
        """Read both cohorts' variant effect tables, with all available columns as strings."""

        def read_files(paths: Paths, cohort: str) -> DataFrame:
            df = effects.read_vep_table(self.spark, paths, self.chromosomes)
            return df.select(F.lit(cohort).alias("cohort"), "*")

        def read_table() -> DataFrame:
            stored_dtypes = self.spark.read.parquet(self._table_path("vep_rows")).dtypes
            extra_dtypes = {
                n.lower(): dtype
                for n, dtype in stored_dtypes
                if n.lower() not in _EFFECT_TABLE_COLUMNS
            }
            extra_columns = [
                f"`{name}` {dtype}" for name, dtype in extra_dtypes.items()
            ]
            df = self.table(
                "vep_rows", _SHORT_ROW_FACTOR if spread else 0, extra_columns
            )
            return df.withColumns(
                {name: df[f"`{name}`"].cast("string") for name in extra_dtypes}
            )

        paths_by_cohort = {
            CASE: self.files.case_effects,
            CONTROL: self.files.control_effects,
        }
        df = self._by_kind(paths_by_cohort, read_files, read_table, "cohort")
        if self.chromosomes is None:
            return df
        if "location" not in df.columns:
            return create_empty_table(self.spark, TABLES["vep_rows"])
        # Prefix filters are pushed down to Parquet, unlike filters on a function of the location.
        chrom_names = [
            prefix + name for name in self.chromosomes for prefix in ("", "chr")
        ]
        is_selected = F.col("location").isin(chrom_names)
        for name in chrom_names:
            is_selected |= F.col("location").startswith(f"{name}:")
        return df.filter(is_selected)

    def _may_hold_samples(self, paths: Paths) -> Column | None:
        """Build a file-pruning predicate for formats that store the sample ID in the header.

        A file is skipped if it is in an unselected sample's ``sample_id=`` directory or is named
        after an unselected roster sample. Other names are inconclusive, so those files are read.
        """
        if self.samples is None:
            return None
        path = F.col(FILE_PATH)
        file_sample_id = reads.sample_id_from_file_name(FILE_PATH)
        has_sample_id = path.contains("sample_id=")
        if (
            self._has_table("roster")
            or self.files.case_roster
            or self.files.control_roster
        ):
            file_samples = list_files(self.spark, paths).select(
                reads.sample_id_from_file_name().alias("sample_id")
            )
            matched_rows = (
                self.roster()
                .join(file_samples, "sample_id", "semi")
                .select("sample_id")
                .collect()
            )
            has_sample_id |= file_sample_id.isin(
                [row.sample_id for row in matched_rows]
            )
        return file_sample_id.isin(*self.samples) | ~has_sample_id

    @cached_property
    def _sample_vcf_lines(self) -> DataFrame:
        paths = self.files.sample_vcfs
        file_filter = self._may_hold_samples(paths)
        return ordered_lines(
            self.spark, paths, chromosomes=self.chromosomes, is_wanted=file_filter
        )

    @cached_property
    def _sam_lines(self) -> DataFrame:
        paths = self.files.alignments
        return ordered_lines(self.spark, paths, is_wanted=self._may_hold_samples(paths))

    def vcf_records(self, origins: Sequence[str] = (RAW_ORIGIN, *COHORTS)) -> DataFrame:
        """Read the VCF records for the given origins."""
        paths_by_origin = {
            RAW_ORIGIN: self.files.sample_vcfs,
            CASE: self.files.case_vcfs,
            CONTROL: self.files.control_vcfs,
        }

        def read_files(paths: Paths, origin: str) -> DataFrame:
            if origin == RAW_ORIGIN:
                return vcf.parse_vcf(self._sample_vcf_lines, origin)
            lines = ordered_lines(self.spark, paths, chromosomes=self.chromosomes)
            record_id = (
                F.col("record_id")
                + list(paths_by_origin).index(origin) * _RECORD_IDS_PER_ORIGIN
            )
            return vcf.parse_vcf(lines, origin).withColumn("record_id", record_id)

        min_splits_per_core = (
            _SHORT_ROW_FACTOR if set(origins) == {RAW_ORIGIN} else _LONG_ROW_FACTOR
        )
        read_table = partial(self.table, "vcf_records", min_splits_per_core)
        records = self._by_kind(
            {o: paths_by_origin[o] for o in origins}, read_files, read_table, "origin"
        )
        return self.on_chromosomes(records.filter(F.col("origin").isin(*origins)))

    def vcf_declarations(self, samples: DataFrame) -> DataFrame:
        """Return the samples' raw VCF header declarations, or genome contigs if no VCFs are set."""
        if self.files.sample_vcfs:
            return vcf.sample_declarations(self._sample_vcf_lines).join(
                samples, "sample_id"
            )
        contig_lines = headers.format_contig_lines(self.contigs(), vcf.CONTIG_LINE)
        return headers.replicate_declarations(
            samples, headers.parse_vcf_declarations(contig_lines)
        )

    def sam_declarations(self, samples: DataFrame) -> DataFrame:
        """Return the samples' SAM header declarations, or genome contigs if no SAMs are set."""
        if self.files.alignments:
            return reads.parse_sample_declarations(self._sam_lines).join(
                samples, "sample_id"
            )
        contig_lines = headers.format_contig_lines(self.contigs(), reads.CONTIG_LINE)
        return headers.replicate_declarations(
            samples, headers.parse_sam_declarations(contig_lines)
        )

    def contigs(self) -> DataFrame:
        """Read contigs from the genome index, FASTA files or table, in that order of preference.

        Return an empty DataFrame if none is available.
        """
        if self.files.contigs:
            return lookups.read_contigs(self.spark, self.files.contigs)
        if self.files.genome:
            return fasta.infer_contigs(self.genome())
        if self._has_table("contigs"):
            return self.table("contigs")
        return create_empty_table(self.spark, TABLES["contigs"])

    def fastq_reads(self) -> DataFrame:
        """Load the unaligned paired-end reads."""
        r1_paths = self.files.first_reads
        r2_paths = self.files.second_reads
        if r1_paths or r2_paths:
            return reads.read_paired_fastq(
                self.spark, r1_paths or [], r2_paths or [], self.samples
            )
        return self.of_samples(self.table("fastq_reads", _SHORT_ROW_FACTOR))

    def capture_regions(self) -> DataFrame:
        """Read the capture kit's target regions, in BED coordinates."""
        if self.files.targets:
            return lookups.read_regions(self.spark, self.files.targets)
        return self.table("capture_regions")

    def raw_calls(self) -> DataFrame:
        """Read the variant caller's single-sample records."""
        return self.vcf_records([RAW_ORIGIN])

    def cohort_sites(self) -> DataFrame:
        """Read the cohorts' merged, annotated VCF records."""
        return self.vcf_records(COHORTS)

    def documents(self) -> DataFrame:
        """Read the samples' JSON annotations as unparsed strings."""
        if self.files.documents:
            return effects.read_vep_json(self.spark, self.files.documents, self.samples)
        return self.of_samples(self.table("vep_json", _LONG_ROW_FACTOR))

    def count_lines(self) -> DataFrame:
        """Read the samples' allele count lines, which have a variable number of fields."""
        if self.files.count_lines:
            lines = counts.read_frq_counts(
                self.spark, self.files.count_lines, self.chromosomes
            )
            return self.on_chromosomes(lines)
        return self.on_chromosomes(self.table("allele_counts", _SHORT_ROW_FACTOR))

    def alignments(self) -> DataFrame:
        """Read the samples' SAM records."""
        if self.files.alignments:
            return self.of_samples(reads.parse_sam(self._sam_lines))
        return self.of_samples(self.table("alignments", _SHORT_ROW_FACTOR))

    @cached_property
    def _fasta_tiles(self) -> DataFrame:
        return fasta.read_genome_tiles(self.spark, self.files.genome)

    def genome(self) -> DataFrame:
        """Read the genome as non-overlapping tiles."""
        return self._fasta_tiles if self.files.genome else self.table("genome_tiles")

    def scores(
        self,
        score_sets: Sequence[str] = lookups.SCORE_SETS,
        positions: DataFrame | None = None,
    ) -> DataFrame:
        """Read the genome-wide score records.

        A stored table is pruned to the partitions covering ``chrom`` and ``pos`` in ``positions``.
        """
        if self.files.score_store:
            store = score_store(self.spark, self.files.score_store)
            partitions = {
                partition for partition in store.parts() if partition[0] in score_sets
            }
            if positions is not None:
                binned_df = positions.withColumn("stretch", position_bin(F.col("pos")))
                required_bins = count_rows_by_partition(
                    binned_df, SCORE_PARTITION_COLUMNS[1:]
                )
                partitions = {
                    partition
                    for partition in partitions
                    if partition[1:] in required_bins
                }
            stored_df = self.on_chromosomes(store.read(partitions).drop("stretch"))
            return stored_df.withColumn("chrom", F.expr("'chr' || chrom"))
        scores_df = self._by_kind(
            {name: getattr(self.files, name) for name in score_sets},
            partial(lookups.read_score_table, self.spark),
            partial(self.table, "allele_scores"),
            "score_set",
        )
        return self.on_chromosomes(
            scores_df.filter(F.col("score_set").isin(*score_sets))
        )

    def segments(self, kind: str) -> DataFrame:
        """Read the ``hbd`` or ``ibd`` segments."""
        if paths := getattr(self.files, kind):
            return lookups.read_segments(self.spark, paths, kind)
        return self.table("descent_segments").filter(F.col("kind") == kind)

    def roster(self) -> DataFrame:
        """Return one row per sample, with ``cohort`` and ``category`` where known."""
        paths_by_cohort = {
            CASE: self.files.case_roster,
            CONTROL: self.files.control_roster,
        }
        dfs = [
            lookups.read_roster(self.spark, paths).withColumn("cohort", F.lit(cohort))
            for cohort, paths in paths_by_cohort.items()
            if paths
        ]
        if self.files.categories:
            dfs.append(lookups.read_categories(self.spark, self.files.categories))
        if not dfs:
            return self.table("roster")
        if self._has_table("roster"):
            missing_cohorts = [
                cohort for cohort, paths in paths_by_cohort.items() if not paths
            ]
            cohort = F.when(F.col("cohort").isin(missing_cohorts), F.col("cohort"))
            stored_df = self.table("roster").withColumn("cohort", cohort)
            dfs.append(
                stored_df.drop("category") if self.files.categories else stored_df
            )
        entries = union_by_name(
            [create_empty_table(self.spark, TABLES["roster"]), *dfs]
        )
        return entries.groupBy("sample_id").agg(
            _require_single_value("cohort"), _require_single_value("category")
        )

    def pli(self) -> DataFrame:
        """Read each transcript's loss-of-function intolerance (pLI) score."""
        if self.files.pli:
            return lookups.read_pli(self.spark, self.files.pli)
        return self.table("pli_scores")

    def gene_lists(self) -> DataFrame:
        """Read the ``(ensid, gene_type)`` entries of all gene lists."""
        if self.files.gene_lists:
            return lookups.read_gene_lists(self.spark, self.files.gene_lists)
        if self.files.gene_matrix:
            return lookups.read_gene_matrix(self.spark, self.files.gene_matrix)
        return self.table("gene_lists")

    def candidate_genes(self) -> DataFrame:
        """Read candidate genes from their own file, falling back to the candidate gene list."""
        if self.files.candidates:
            return lookups.read_candidate_genes(self.spark, self.files.candidates)
        entries = self.gene_lists().filter(F.col("gene_type") == CANDIDATE_LIST)
        return entries.select(F.col("ensid").alias("gene"))

    def lookup_lines(self, kind: str) -> DataFrame:
        """Read the numbered lines of the ``terms``, ``ranges`` or ``sites`` file."""
        if paths := getattr(self.files, kind):
            return lookups.read_lookup_lines(self.spark, paths, LOOKUP_FILES[kind])
        return self.table("lookup_lines").filter(
            F.col("file_name") == LOOKUP_FILES[kind]
        )


def _require_single_value(name: str) -> Column:
    conflict_error = F.raise_error(
        F.concat("sample_id", F.lit(f" is listed with more than one {name}."))
    )
    return (
        F.when(F.min(name) != F.max(name), conflict_error)
        .otherwise(F.max(name))
        .alias(name)
    )
