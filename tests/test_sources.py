"""Tests for the text format readers and writers, using small synthetic files."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from raresift import StudyFiles
from raresift.operators.csq import CSQ_FORMAT, explode_csq
from raresift.operators.genome import build_genome_windows
from raresift.sources import counts, effects, fasta, lines, lookups, reads, tsv, vcf
from raresift.sources.convert import save_tables
from raresift.sources.ordered_files import write_ordered_lines
from raresift.sources.study import Study
from raresift.workspace import configured
from tests.support import assert_tables_equal, make_df, rows, write_text

VCF_HEADER = "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path):
    sizes = {"a.txt": 700, "b.txt.gz": 300, "c.txt": 5}
    for name, count in sizes.items():
        write_text(tmp_path / name, *(f"{name} {n}" for n in range(1, count + 1)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = rows(
            lines.numbered_lines(spark, tmp_path), "line_id", "line_no", "line"
        )
    expected = [
        (n, f"{name} {n}") for name, count in sizes.items() for n in range(1, count + 1)
    ]
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 1)]


def test_line_ids_follow_file_order_and_are_stable_across_scan_settings(
    spark, tmp_path
):
    sizes = {"a b.txt": 700, "b.txt.gz": 300, **{f"c{n}%.txt": n for n in range(10)}}
    for name, count in sizes.items():
        write_text(tmp_path / name, *(f"{name} {n}" for n in range(count)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        ordered_df = lines.ordered_lines(spark, tmp_path)
        actual = rows(ordered_df, "line_id", "line")
    assert [line for _, line in actual] == [
        f"{f} {n}" for f in sizes for n in range(sizes[f])
    ]
    assert len(dict(actual)) == len(actual)
    with configured(spark, {"spark.sql.files.openCostInBytes": "1"}):
        rescanned = rows(
            ordered_df.filter("endswith(line, '7')").coalesce(1), "line_id", "line"
        )
    assert rescanned == [row for row in actual if row[1].endswith("7")]


@pytest.mark.parametrize("read", [lines.ordered_lines, lines.numbered_lines])
def test_line_readers_scan_source_files_directly(spark, tmp_path, read):
    write_text(tmp_path / "a.txt", "one", "two")
    assert [Path(path).name for path in read(spark, tmp_path).inputFiles()] == ["a.txt"]


def test_read_vcf_rejects_bgz_extension(spark):
    with pytest.raises(ValueError, match=r"extension \.gz"):
        vcf.read_vcf(spark, "cohort.vcf.bgz")


def test_vep_tables_are_parsed_with_per_file_headers(spark, tmp_path):
    preamble = "## Uploaded_variation : id"
    write_text(tmp_path / "a.tsv", preamble, "#Uploaded_variation\t AF ", 'v1\t"1')
    write_text(
        tmp_path / "b.tsv.gz",
        "NEW_AF\tUploaded_variation\tAF",
        "0.2\tv2\t-",
        "",
        "0.3\tv3",
    )
    vep_df = effects.read_vep_table(spark, tmp_path)
    assert vep_df.columns == ["uploaded_variation", "af", "new_af"]
    assert rows(vep_df) == [("v1", '"1', None), ("v2", "-", "0.2"), ("v3", None, "0.3")]

    write_text(tmp_path / "c.tsv", "v4\t0.1")
    with pytest.raises(ValueError, match="has no header"):
        effects.read_vep_table(spark, tmp_path)
    with pytest.raises(
        ValueError, match="No header with the column uploaded_variation"
    ):
        effects.read_vep_table(spark, tmp_path / "c.tsv")


def test_tsv_is_written_unquoted_with_na_for_null(spark, tmp_path):
    schema = "a string, b string, c string, d double, e array<int>"
    tsv.write_tsv(
        make_df(spark, schema, [('"x" y\tz ', "", None, 0.5, [1, None])]),
        f"{tmp_path}/t",
    )
    [output_file] = tmp_path.glob("t/*.tsv")
    assert output_file.read_text() == 'a\tb\tc\td\te\n"x" y z \t\tNA\t0.5\t1,NA\n'


def test_vcf_sample_ids_come_from_per_file_headers(spark, tmp_path):
    site = "1\t5\t.\tA\tC\t30\t.\tDP=2"
    write_text(
        tmp_path / "a.vcf", f"{VCF_HEADER}\tFORMAT\tS1\tS2", f"{site}\tGT\t0/1\t1/1", ""
    )
    write_text(
        tmp_path / "b.vcf.gz", f"{VCF_HEADER}\tFORMAT\tS3", f"{site}\tGT:DP\t./.:4"
    )
    write_text(tmp_path / "c.vcf", VCF_HEADER, site)
    records_df = vcf.read_vcf(spark, tmp_path).select(
        "record_id", "samples.sample_id", "samples.call_text"
    )
    assert [row[1:] for row in rows(records_df)] == [
        (["S1", "S2"], ["0/1", "1/1"]),
        (["S3"], ["./.:4"]),
        (None, None),
    ]


def test_csq_entries_are_parsed_with_per_file_format(spark, tmp_path):
    def write_annotated_vcf(name, csq_format, entries):
        csq_header = (
            f'##INFO=<ID=CSQ,Number=.,Type=String,Description="Format: {csq_format}">'
        )
        site = f"1\t5\t.\tA\tC\t30\t.\tCSQ={entries};DP=2"
        write_text(
            tmp_path / name, csq_header, VCF_HEADER, site, "1\t6\t.\tA\tC\t30\t.\t."
        )

    write_annotated_vcf("own.vcf", "Allele|CADD_RAW|NEW|Gene", "C|1.5|x|G1,C|2")
    write_annotated_vcf(
        "standard.vcf", "|".join(CSQ_FORMAT.split()), "C|stop|HIGH|S|G2"
    )
    csq_df = explode_csq(vcf.read_vcf(spark, tmp_path, "case"))
    assert rows(csq_df, "gene", "impact", "cadd_raw") == [
        ("-", "-", "2"),
        ("G1", "-", "1.5"),
        ("G2", "HIGH", "-"),
    ]


def test_group_sorted_by_multiple_tasks_is_written_as_one_file(spark, tmp_path):
    loci = [(chrom, pos) for chrom in ("2", "10", "X") for pos in range(1, 16)]
    records = [("big", *locus, "A", "C", ["0/1"]) for locus in loci]
    schema = "cohort string, chrom string, pos long, ref string, alt string, calls array<string>"
    sites_df = make_df(
        spark, schema, random.Random(1).sample(records, len(records))
    ).repartition(4)
    cohorts = [("big", ["S"]), ("none", ["T"])]
    cohorts_df = make_df(spark, "cohort string, sample_ids array<string>", cohorts)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        vcf.write_vcf(sites_df, f"{tmp_path}/v", ["cohort"], cohorts_df)

    assert sorted(path.name for path in tmp_path.glob("v/*/[!.]*")) == [
        "big.vcf.gz",
        "none.vcf.gz",
    ]
    assert (tmp_path / "v/cohort=big/big.vcf.gz").read_bytes().count(
        b"\x1f\x8b\x08"
    ) == 8
    vcf_df = vcf.read_vcf(spark, tmp_path).select(
        "record_id", "chrom", "pos", "samples.sample_id"
    )
    assert [row[1:] for row in rows(vcf_df)] == [(*locus, ["S"]) for locus in loci]


@pytest.mark.parametrize("name", ["all.txt", "all.txt.gz"])
def test_blank_and_very_long_lines_are_written_exactly(spark, tmp_path, name):
    lengths = [0, 3, 20 * 2**20, 0, 5]
    df = make_df(spark, "n int, length int", enumerate(lengths)).selectExpr(
        "n", "repeat('é', length div 2) AS line"
    )
    write_ordered_lines(df, f"{tmp_path}/t", [], ["n"], name=name)
    content = (tmp_path / "t" / name).read_bytes()
    content = gzip.decompress(content) if name.endswith(".gz") else content
    assert [len(line) for line in content.decode().split("\n")] == [
        n // 2 for n in (*lengths, 0)
    ]


@pytest.fixture
def concatenating_files(spark):
    """Use Hadoop's RawLocalFileSystem, which has no checksums and supports concat."""
    conf = spark._jsc.hadoopConfiguration()
    settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for setting in settings.items():
        conf.set(*setting)
    yield
    for name in settings:
        conf.unset(name)


def assert_many_tasks_write_one_file(spark, out_dir, by):
    df = spark.range(5000, numPartitions=3).selectExpr(
        "-id AS n", "string(id) AS line", "1 AS g"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(out_dir))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_ordered_lines(df, str(out_dir), by, ["n"], name="all.gz")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    [out_file] = (path for path in out_dir.rglob("[!._]*") if path.is_file())
    assert list(map(int, gzip.decompress(out_file.read_bytes()).split())) == [
        *range(4999, -1, -1)
    ]
    tracker = spark.sparkContext.statusTracker()
    stage_ids = list(
        tracker.getJobInfo(max(tracker.getJobIdsForGroup(str(out_dir)))).stageIds
    )
    assert len(stage_ids) == 2 and tracker.getStageInfo(max(stage_ids)).numTasks > 1


def test_single_file_is_written_in_parallel_from_range_partitions(spark, tmp_path):
    assert_many_tasks_write_one_file(spark, tmp_path / "t", [])


@pytest.mark.parametrize("by", [[], ["g"]])
def test_filesystem_concatenates_range_partition_files(
    spark, tmp_path, concatenating_files, by
):
    assert_many_tasks_write_one_file(spark, tmp_path / "t", by)


def test_read_vcf_rejects_bgz_in_directory_and_missing_header(spark, tmp_path):
    site = "1\t5\t.\tA\tC\t30\t.\t."
    write_text(tmp_path / "blocked/S1.vcf.bgz", VCF_HEADER, site)
    with pytest.raises(ValueError, match=r"extension \.gz"):
        vcf.read_vcf(spark, tmp_path / "blocked")
    with pytest.raises(Exception, match="has no #CHROM line"):
        vcf.read_vcf(spark, write_text(tmp_path / "bare.vcf", site)).collect()


def test_sample_counts_accept_whole_number_decimals_and_reject_fractions(
    spark, tmp_path
):
    valid_lines = [
        "key\tID\tALTcount",
        "1:5:/A\tS\t1.0",
        "1:6:/A\tS\tNA",
        "key\tID\tALTcount",
    ]
    path = write_text(tmp_path / "S.1_counts.tsv", *valid_lines)
    assert rows(counts.read_sample_counts(spark, path).drop("written_at")) == [
        ("1:5:/A", "S", 1)
    ]
    path = write_text(tmp_path / "T.1_counts.tsv", *valid_lines, "1:7:/A\tT\t0.5")
    with pytest.raises(Exception, match="Bad count line in .* 1:7:/A T 0.5"):
        counts.read_sample_counts(spark, path).collect()


def test_sample_ids_containing_dots_remain_distinct(spark, tmp_path):
    read = "r\t0\t1\t5\t60\t2M\t*\t0\t0\tAC\tII"
    for sample_id in ("FAM1.mother", "FAM1.2"):
        write_text(tmp_path / f"sam/{sample_id}.sorted.sam", read)
    write_text(tmp_path / "sam/lane7.sam", "@RG\tID:a\tSM:named", read)
    write_text(
        tmp_path / "sam/pool.sam",
        "@RG\tID:a\tSM:x",
        "@RG\tID:b\tSM:y",
        f"{read}\tRG:Z:b",
    )
    actual = rows(reads.read_alignments(spark, tmp_path / "sam"), "sample_id")
    assert actual == [("FAM1.2",), ("FAM1.mother",), ("named",), ("y",)]

    for name in ("FAM1.mother.json", "FAM1.child.chr2.vep.json.gz"):
        write_text(tmp_path / "json" / name, "{}")
    actual = rows(effects.read_vep_json(spark, tmp_path / "json"), "sample_id")
    assert actual == [("FAM1.child",), ("FAM1.mother",)]


def test_input_files_are_pruned_by_sample_and_chromosome(spark, tmp_path):
    write_text(tmp_path / "json/a.json", "{}")
    write_text(
        tmp_path / "vep/cases.chr1.tsv", "Uploaded_variation\tLocation", "v\tchr1:5"
    )
    write_text(tmp_path / "vcf/cases.chr1.vcf", VCF_HEADER, "1\t5\t.\tA\tC\t30\t.\t.")
    for name in ("json/b.json.gz", "vep/cases.chr2.tsv.gz", "vcf/cases.chr2.vcf.gz"):
        (tmp_path / name).write_text(
            "made up: this is not gzip, so reading it would fail"
        )
    files = StudyFiles(
        documents=tmp_path / "json",
        case_effects=tmp_path / "vep",
        case_vcfs=tmp_path / "vcf",
    )
    study = Study(spark, files, chromosomes=["1"], samples=["a"])
    for df in (study.documents(), study.effects(), study.cohort_sites()):
        assert df.count() == 1


def test_fastq_sam_and_vcf_files_are_pruned_by_sample(spark, tmp_path):
    read = "r\t0\t1\t5\t60\t1M\t*\t0\t0\tA\tI"
    call = "1\t5\t.\tA\tC\t30\t.\t.\tGT\t0/1"
    for name in ("a", "rerun"):
        write_text(tmp_path / f"sam/{name}.sam", "@RG\tID:1\tSM:a", read)
        write_text(tmp_path / f"vcf/{name}.vcf", f"{VCF_HEADER}\tFORMAT\ta", call)
    for mate in "12":
        write_text(tmp_path / f"{mate}/a_R{mate}.fq", "@r", "A", "+", "I")
    (tmp_path / "vcf/sample_id=c").mkdir()
    for name in (
        "sam/b.sam",
        "vcf/b.chr1.vcf",
        "vcf/sample_id=c/x.vcf",
        "1/b_R1.fq",
        "2/b_R2.fq",
    ):
        (tmp_path / f"{name}.gz").write_text(
            "made up: this is not gzip, so reading it would fail"
        )
    files = StudyFiles(
        first_reads=tmp_path / "1",
        second_reads=tmp_path / "2",
        alignments=tmp_path / "sam",
        sample_vcfs=tmp_path / "vcf",
        case_roster=write_text(tmp_path / "cases.txt", "a", "b"),
    )
    study = Study(spark, files, samples=["a"])
    for df in (study.fastq_reads(), study.alignments(), study.raw_calls()):
        assert df.count() == 2


def test_variable_length_count_lines_preserve_all_fields(spark, tmp_path):
    write_text(
        tmp_path / "P 1.2+a.chr22_counts.frq.count",
        counts.COUNT_FILE_HEADER,
        "chr22\t10\t3\t0\tC:0\tA:0\tG:0",
        "chr22 20  2 2 C:1 T:1",
        "chr22\t30\t2",
    )
    write_text(tmp_path / "P 1.2+a.chr22.log", "kept 2 of 3 sites")
    assert rows(
        counts.read_frq_counts(spark, tmp_path), "sample_id", "pos", "counts"
    ) == [
        ("P 1.2+a", 10, "C:0\tA:0\tG:0"),
        ("P 1.2+a", 20, "C:1 T:1"),
        ("P 1.2+a", 30, None),
    ]


def test_count_files_are_pruned_by_chromosome(spark, tmp_path):
    for chrom in ("chr2", "chr22", "chr12"):
        write_text(
            tmp_path / f"S.{chrom}_counts.tsv",
            "key\tID\tALTcount",
            f"{chrom}:5:/A\tS\t1",
        )
    write_text(tmp_path / "T_counts.tsv", "key\tID\tALTcount", "2:5:/A\tT\t2")
    counts_df = counts.read_sample_counts(spark, tmp_path, ["2"]).drop("written_at")
    assert rows(counts_df) == [("2:5:/A", "T", 2), ("chr2:5:/A", "S", 1)]
    with pytest.raises(FileNotFoundError, match="holds no file named"):
        counts.read_frq_counts(spark, tmp_path)


def test_fastq_mates_and_lanes_share_one_sample_id(spark, tmp_path):
    for template in ("P.7_R{}.fastq", "P.7_S3_L002_R{}_001.fastq.gz"):
        for mate in (1, 2):
            write_text(
                tmp_path / template.format(mate), f"@r/{mate} x", "acg", "+", "@+I"
            )
    reads_df = reads.read_paired_fastq(spark, tmp_path / "*_R1*", tmp_path / "*_R2*")
    assert rows(reads_df.drop("fastq_id")) == [
        ("P.7", lane, mate, f"r/{mate} x", "acg", "@+I")
        for lane in (1, 2)
        for mate in (1, 2)
    ]


def test_sam_reader_preserves_optional_fields(spark, tmp_path):
    read = "r1\t99\tchr1\t5\t60\t2M\t=\t9\t6\tAC\t@I"
    path = write_text(
        tmp_path / "S1.sam", "@HD\tVN:1.6", f"{read}\tNM:i:0\tRG:Z:x", read
    )
    actual = rows(
        reads.read_alignments(spark, path),
        "read_id",
        "sample_id",
        "flag",
        "qual",
        "tags",
    )
    assert actual == [(2, "S1", 99, "@I", "NM:i:0\tRG:Z:x"), (3, "S1", 99, "@I", None)]


@pytest.mark.parametrize("line_width", [60, 7])
def test_genome_round_trips_through_fasta_at_any_line_width(
    spark, odd_study, tmp_path, line_width
):
    tiles = Study(spark, odd_study).genome()
    fasta.write_fasta(tiles, f"{tmp_path}/g", line_width)
    fasta_lines = [
        line for path in tmp_path.glob("g/*/*.fa") for line in path.read_text().split()
    ]
    assert sum(line.startswith(">") for line in fasta_lines) == 4
    assert (
        max(len(line) for line in fasta_lines if not line.startswith(">")) == line_width
    )
    assert ">chrX:40-43" in fasta_lines
    assert_tables_equal(
        build_genome_windows(fasta.read_genome_tiles(spark, tmp_path)),
        build_genome_windows(tiles),
    )


def test_score_readers_skip_header_lines(spark, tmp_path):
    header = "## v1\n#Chrom\tPos\tRef\tAlt"
    cadd = write_text(tmp_path / "cadd.tsv.gz", header, "1\t5\tA\tC\t-0.5\t3")
    fathmm = write_text(
        tmp_path / "fathmm.tsv", "chr\tpos\tref\talt\tscore", "chr1\t5\tA\tC\t0.25"
    )
    assert rows(Study(spark, StudyFiles(cadd=cadd, fathmm_coding=fathmm)).scores()) == [
        (2, "fathmm_coding", "chr1", 5, "A", "C", 0.25, None),
        (3, "cadd", "1", 5, "A", "C", -0.5, 3.0),
    ]


def test_reads_pli_gene_list_and_gene_matrix_files(spark, tmp_path):
    pli = write_text(
        tmp_path / "pli.tsv", "gene\ttranscript \tpLI", "A\tT1\t0.9", "B\tT2\tNA"
    )
    assert rows(lookups.read_pli(spark, pli)) == [("T1", 0.9), ("T2", None)]

    gene_lists = [
        write_text(tmp_path / f"{name}.txt", "any\tnames", f"G1\t{name}")
        for name in "AB"
    ]
    matrix = write_text(
        tmp_path / "matrix.tsv", "ensID\tA\t B", "G1\t1\t1.0", "G2\t0\t"
    )
    assert rows(lookups.read_gene_lists(spark, gene_lists)) == [
        ("G1", "A"),
        ("G1", "B"),
    ]
    assert rows(lookups.read_gene_matrix(spark, matrix)) == [("G1", "A"), ("G1", "B")]


def test_rosters_and_categories_merge_to_one_row_per_sample(spark, tmp_path):
    files = StudyFiles(
        case_roster=write_text(tmp_path / "cases.txt", "a", "", "b ", "a"),
        categories=write_text(tmp_path / "categories.tsv", "a\tEARLY ", "c\tLATE"),
    )
    assert rows(Study(spark, files).roster()) == [
        ("a", "case", "EARLY "),
        ("b", "case", None),
        ("c", None, "LATE"),
    ]
    overlapping = StudyFiles(
        case_roster=files.case_roster, control_roster=Path(files.case_roster)
    )
    with pytest.raises(SparkRuntimeException, match="listed with more than one cohort"):
        Study(spark, overlapping).roster().collect()


def test_text_to_table_conversion_preserves_rows(spark, tmp_path):
    files = StudyFiles(
        case_roster=write_text(tmp_path / "cases.txt", "a"),
        hbd=write_text(tmp_path / "x.hbd", "a\t1\ta\t2\tchr1\t100\t900\t4.5\t0.6"),
        case_effects=write_text(
            tmp_path / "effects.tsv", "Uploaded_variation\tAF", "v1\t0.1"
        ),
    )
    assert save_tables(spark, files, tmp_path / "t") == [
        "descent_segments",
        "roster",
        "vep_rows",
    ]
    text_study = Study(spark, files)
    table_study = Study(spark, tmp_path / "t")
    assert_tables_equal(table_study.roster(), text_study.roster())
    assert_tables_equal(table_study.segments("hbd"), text_study.segments("hbd"))
    assert rows(table_study.effects(), "cohort", "af", "gene") == [
        ("case", "0.1", None)
    ]

    extra_column_file = write_text(
        tmp_path / "wider.tsv", "Uploaded_variation\tNEW_AF", "v1\t0.1"
    )
    save_tables(spark, StudyFiles(case_effects=extra_column_file), tmp_path / "u")
    assert rows(Study(spark, tmp_path / "u").effects(), "af", "new_af") == [
        (None, "0.1")
    ]


def test_missing_input_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="No input for pli_scores"):
        Study(spark, StudyFiles()).pli()
