"""Test job output files, resume and rerun behaviour, and job chaining."""

from dataclasses import replace

import pytest

from raresift import Settings, StudyFiles
from raresift.plans import (
    annotation,
    annotation_sql,
    case_control,
    case_control_sql,
    counts,
    counts_sql,
    curation,
    descent,
    documents,
    documents_sql,
    genotypes,
    results,
    scores,
    scores_sql,
)
from raresift.sources.effects import read_calls
from raresift.sources.lookups import SCORE_SETS
from raresift.sources.reads import read_alignments
from raresift.sources.study import Study
from raresift.sources.tsv import write_tsv
from raresift.sources.vcf import COLUMN_LINE, HEADER
from tests.odd_study import make_edge_case_tables
from tests.support import (
    list_all_paths,
    assert_tables_equal,
    read_current_files,
    rows,
    run_sql,
    write_tables,
    write_text,
)


def read_header(spark, directory):
    files = (
        file
        for files in read_current_files(spark, directory).values()
        for file in files
    )
    return next(files)[0].split("\t")


def read_data_rows(spark, directory):
    files = (
        file
        for files in read_current_files(spark, directory).values()
        for file in files
    )
    return [line.split("\t") for file in files for line in file[1:]]


def test_case_control_calls_resumes_by_chromosome(spark, odd_study, tmp_path):
    case_control.case_control_calls(spark, odd_study, tmp_path, chromosomes=["1"])
    assert set(read_current_files(spark, tmp_path / "calls")) == {("1",)}

    result = case_control.case_control_calls(spark, odd_study, tmp_path)
    expected = run_sql(odd_study, case_control_sql.CASE_CONTROL_CALLS)
    assert_tables_equal(result, expected)
    assert_tables_equal(read_calls(spark, tmp_path / "calls"), expected)
    assert len(list(tmp_path.glob("hits/*/chrom=1"))) == 1
    annotated_header = read_header(spark, tmp_path / "annotated_tsv")
    assert {"codons", "DDD", "ddd_", "gene_", "A_b_"} < set(annotated_header)
    assert read_header(spark, tmp_path / "control_genes")[-2:] == [
        "Cycle_100",
        "grand_mean",
    ]

    paths_before = list_all_paths(tmp_path)
    case_control.case_control_calls(spark, odd_study, tmp_path)
    assert list_all_paths(tmp_path) == paths_before
    with pytest.raises(ValueError, match="was made with"):
        case_control.case_control_calls(
            spark, odd_study, tmp_path, settings=Settings(pli=0.9)
        )


def test_annotation_run_reports_written_and_skipped_partitions(
    spark, odd_study, tmp_path
):
    def run_and_get_actions(**options):
        report = annotation.resume_annotation_run(spark, odd_study, tmp_path, **options)
        return {
            (chrom == "1", action) for chrom, action in rows(report, "chrom", "action")
        }

    annotation.annotate_variants(spark, odd_study, tmp_path, chromosomes=["1"])
    # Simulate an interrupted write with a corrupt Parquet file.
    write_text(
        tmp_path / "annotated/run=00000002/cohort=case/chrom=12/part-0.parquet",
        "cut short",
    )
    assert run_and_get_actions() == {(True, "skipped"), (False, "written")}
    assert run_and_get_actions() == {(True, "skipped"), (False, "skipped")}
    stored = annotation.annotate_variants(spark, odd_study, tmp_path)
    assert_tables_equal(stored, run_sql(odd_study, annotation_sql.ANNOTATE_VARIANTS))
    assert run_and_get_actions(force=True) == {(True, "written"), (False, "written")}


def test_filters_stored_annotations_without_source_effects(spark, odd_study, tmp_path):
    annotated_dir = tmp_path / "annotated"
    out_dir = tmp_path / "out"
    annotation.legacy_annotate(spark, odd_study, annotated_dir)
    without_effects = write_tables(
        tmp_path / "tables", **make_edge_case_tables() | {"vep_rows": []}
    )

    for settings in (Settings(lists=1, discard_mean=0), Settings()):
        case_control.legacy_case_control(
            spark,
            without_effects,
            out_dir,
            annotated_dir=annotated_dir,
            settings=settings,
        )
        assert bool(read_data_rows(spark, out_dir / "genes_to_discard")) == (
            settings.discard_mean == 0
        )
    expected = run_sql(odd_study, case_control_sql.LEGACY_CASE_CONTROL)
    assert_tables_equal(read_calls(spark, out_dir / "calls"), expected)

    candidates = write_text(
        tmp_path / "candidates.tsv", "Gene\tSYMBOL", "G3\tSG3", "G3\tSG3"
    )
    files = StudyFiles(tables=without_effects, candidates=candidates)
    result = case_control.candidate_gene_genotypes(
        spark, files, out_dir, annotated_dir=annotated_dir
    )
    assert set(rows(result, "gene")) == {("G3",)}
    assert len(read_data_rows(spark, out_dir / "candidate_genotypes")) == result.count()


def test_curates_and_summarizes_legacy_call_files(spark, tmp_path):
    header = "index_x Gene SYMBOL Feature Consequence IMPACT CADD_RAW pLIscore ID ALTcount GrandMean"
    lines = {
        "chr1.tsv": [
            f"{header} rare05 sumGene",
            "1:5:/A G S T stop HIGH 2.5 0.9 P1 1 0.05 NOB 2.0",
            "1:6:/A G S T stop HIGH NA 0.9 P1 2 0.05 true 2.0",
        ],
        "chr2.tsv": [
            f"sumGenes rare2 {header}",
            "0 true 2:5:/C H R U swap MODERATE 1 1 P2 1 0.06",
        ],
    }
    paths = [
        write_text(tmp_path / n, *(t.replace(" ", "\t") for t in lines[n]))
        for n in lines
    ]
    files = StudyFiles(calls=paths)
    out_dir = tmp_path / "out"

    curated = curation.curate_calls(spark, files, out_dir, label="trial")
    assert rows(curated, "rare2", "sum_genes", "cadd_raw") == [
        ("NOB", 2, 2.5),
        ("true", 2, None),
    ]
    assert len(read_data_rows(spark, out_dir / "trial.curated")) == 2
    curation.multi_hit_genes(spark, files, out_dir)
    assert read_data_rows(spark, out_dir / "multi_hit_genes") == [
        ["P1", "G", "2", "NA"]
    ]
    curation.cohort_summary_report(spark, files, out_dir, label="trial")
    [report] = out_dir.rglob("trial.output.txt")
    assert "trial\tvariants_nob\t1.0\n" in report.read_text()
    assert "trial\tsites_sd\tNA\n" in report.read_text()

    with pytest.raises(ValueError, match="Give a label"):
        curation.curate_calls(spark, files, out_dir)
    with pytest.raises(ValueError, match="No calls to curate"):
        curation.curate_calls(spark, StudyFiles())
    with pytest.raises(ValueError, match="lack the columns"):
        keys_only_path = write_text(tmp_path / "keys.tsv", "index_x", "1:5:/A")
        curation.curate_calls(spark, StudyFiles(calls=keys_only_path))


def test_exported_lookups_and_effect_tables_round_trip(spark, odd_study, tmp_path):
    matrix = annotation.gene_list_matrix(spark, odd_study, tmp_path)
    reloaded = annotation.gene_list_matrix(
        spark, StudyFiles(gene_matrix=tmp_path / "gene_matrix")
    )
    assert_tables_equal(reloaded, matrix)

    effects = annotation.vcf_to_annotation_table(spark, odd_study, tmp_path)
    assert read_header(spark, tmp_path / "case_effects") == effects.columns[3:]
    files = StudyFiles(tables=odd_study, case_effects=tmp_path / "case_effects")
    n_case_rows = effects.filter("cohort = 'case'").count()
    annotated = annotation.annotate_variants(spark, files)
    assert 0 < annotated.filter("cohort = 'case'").count() <= n_case_rows
    scores.attach_fathmm_scores(spark, files, tmp_path)
    cohorts = [
        row[0] for row in read_data_rows(spark, tmp_path / "effects_with_fathmm")
    ]
    assert cohorts.count("case") == n_case_rows < len(cohorts)

    subset = annotation.subset_sites(spark, odd_study, tmp_path)
    field_counts = [
        len(row) for row in read_data_rows(spark, tmp_path / "effects_at_sites")
    ]
    assert field_counts == [41] * subset.count()


def test_loads_carriers_from_extracted_count_files(spark, tmp_path):
    lines = [
        "chr1\t5\t.\tA\tC,G\t.\t.\t.\tGT\t1/2\t./.",
        "chr2\t9\t.\tT\tTA\t.\t.\t.\tGT\t0/0\t1|1",
    ]
    files = StudyFiles(
        case_vcfs=write_text(tmp_path / "cases.vcf.gz", f"{HEADER}\tP1\tP:2", *lines),
        case_roster=write_text(tmp_path / "cases.txt", "P1", "P:2"),
    )
    genotypes.extract_allele_counts(spark, files, tmp_path)
    [count_file] = read_current_files(spark, tmp_path / "allele_counts")["P1", "chr1"]
    assert count_file[1:] == ["chr1\t5\t3\t2\tA:0\tC:1\tG:1"]

    counts.alt_counts(
        spark, StudyFiles(count_lines=tmp_path / "allele_counts"), tmp_path
    )
    reformatted = replace(files, sample_counts=tmp_path / "sample_counts")
    assert len(read_current_files(spark, tmp_path / "sample_counts")) == 4
    assert rows(counts.load_carriers(spark, reformatted, min_alt_count=2)) == [
        ("case", "P:2", "2", "2:9:/TA", 2)
    ]
    chr1_carriers = counts.load_carriers(spark, reformatted, chromosomes=["1"])
    assert rows(chr1_carriers, "sample_id") == [("P1",)]


def test_count_upserts_are_order_independent_and_idempotent(spark, odd_study, tmp_path):
    records = make_edge_case_tables()["allele_counts"]
    first, second = (
        write_tables(tmp_path / str(n), allele_counts=records[n::2]) for n in (0, 1)
    )
    for batch_dir in (second, first, second):
        stored = counts.upsert_sample_counts(
            spark, batch_dir, tmp_path / "out", deliveries=1
        )
    assert_tables_equal(stored, run_sql(odd_study, counts_sql.UPSERT_SAMPLE_COUNTS))


def test_score_upsert_updates_and_inserts_rows(spark, tmp_path):
    releases = [
        ["1\t5\tA\tC\t1\t10", "1\t6\tA\tC\t2\t20"],
        ["chr1\t6\tG\tC\tNA\t5", "2\t1\tA\tT\t3\t3"],
    ]
    for index, lines in enumerate(releases):
        files = StudyFiles(cadd=write_text(tmp_path / f"cadd{index}.tsv", *lines))
        stored = scores.upsert_allele_scores(
            spark, files, tmp_path / "out", deliveries=1
        )
    assert rows(stored, "chrom", "pos", "score") == [
        ("1", 5, 1.0),
        ("1", 6, None),
        ("2", 1, 3.0),
    ]


def test_replayed_or_late_files_do_not_overwrite_newer_scores(spark, tmp_path):
    def upsert_score(score, **options):
        files = StudyFiles(
            cadd=write_text(tmp_path / f"{score}.tsv", f"1\t5\tA\tC\t{score}\t1")
        )
        return (
            scores.upsert_allele_scores(spark, files, tmp_path / "out", **options)
            .first()
            .score
        )

    assert [upsert_score(1), upsert_score(9), upsert_score(1)] == [1, 9, 9]
    assert [upsert_score(7, release=2), upsert_score(3, release=1)] == [7, 7]


def test_score_lookups_prune_unrelated_partitions(spark, odd_study, tmp_path):
    distant_rows = [(9999, name, "1", 10**8, "A", "C", 1.0, 1.0) for name in SCORE_SETS]
    input_dir = write_tables(
        tmp_path / "lines",
        allele_scores=make_edge_case_tables()["allele_scores"] + distant_rows,
    )
    scores.upsert_allele_scores(spark, input_dir, tmp_path / "out", deliveries=1)
    unrelated_paths = list(
        tmp_path.glob("out/allele_scores/*/*/chrom=1/stretch=2/*.parquet")
    )
    assert len(unrelated_paths) == len(SCORE_SETS)
    for path in unrelated_paths:
        path.write_text("made up: this is not Parquet, so reading it would fail")

    without_scores = write_tables(
        tmp_path / "tables", **make_edge_case_tables() | {"allele_scores": []}
    )
    files = StudyFiles(tables=without_scores, score_store=tmp_path / "out")
    for job, query in (
        (scores.attach_fathmm_scores, scores_sql.ATTACH_FATHMM_SCORES),
        (scores.sharded_cadd_lookup, scores_sql.SHARDED_CADD_LOOKUP),
        (scores.score_cohort_variants, scores_sql.SCORE_COHORT_VARIANTS),
        (documents.json_strict_filter, documents_sql.JSON_STRICT_FILTER),
    ):
        assert_tables_equal(job(spark, files), run_sql(odd_study, query))


def test_single_site_upsert_rewrites_one_count_bucket(spark, odd_study, tmp_path):
    counts.upsert_sample_counts(spark, odd_study, tmp_path, deliveries=1)
    late_file = write_text(tmp_path / "case1.1_counts.tsv", "1:999:/A\tcase1\t2")
    counts.upsert_sample_counts(
        spark, StudyFiles(sample_counts=late_file), tmp_path, deliveries=1
    )
    assert len(counts.count_store(spark, tmp_path).parts(after_run=1)) == 1
    carriers = counts.load_carriers(
        spark, StudyFiles(tables=odd_study, count_store=tmp_path)
    )
    assert ("case", "case1", "1", "1:999:/A", 2) in rows(carriers)


def test_control_effects_fall_back_to_tables_or_raise(spark, odd_study, tmp_path):
    cases = Study(spark, odd_study).effects().filter("cohort = 'case'").drop("cohort")
    write_tsv(cases, f"{tmp_path}/cases", null="")
    files = StudyFiles(tables=odd_study, case_effects=tmp_path / "cases")
    chr1_calls = case_control.legacy_case_control(spark, files, chromosomes=["chr1"])
    query = f"FROM ({case_control_sql.LEGACY_CASE_CONTROL}) WHERE chrom = '1'"
    expected = run_sql(odd_study, query)
    assert rows(chr1_calls, "index_x", "grand_mean") == rows(
        expected, "index_x", "grand_mean"
    )
    with pytest.raises(ValueError, match="No input for control_effects"):
        case_control.case_control_calls(spark, replace(files, tables=None))


def test_rarity_uses_any_column_with_af_in_name(spark, odd_study, tmp_path):
    header = "Uploaded_variation Location Allele Gene SYMBOL Feature Feature_type Consequence IMPACT"
    lines = (
        f"{header} CADD_RAW gnomADg_AF_nfe",
        "v 1:5 A G S T Transcript stop HIGH 1 0.4",
    )
    effects = write_text(
        tmp_path / "cases.tsv", *(line.replace(" ", "\t") for line in lines)
    )
    annotated = annotation.annotate_variants(
        spark, StudyFiles(odd_study, case_effects=effects)
    )
    assert rows(annotated.filter("cohort = 'case'"), "rare2") == [("false",)]


def test_exports_calls_as_single_file_with_legacy_column_names(
    spark, odd_study, tmp_path
):
    exported = results.export_study_calls(spark, odd_study, tmp_path)
    [[calls_file]] = read_current_files(spark, tmp_path / "study_calls").values()
    header = calls_file[0].split("\t")
    assert (
        header[:2] + header[-3:]
        == "Uploaded_variation Location ID ALTcount GrandMean".split()
    )
    assert [
        name.lower() for name in header if name.lower() in exported.columns
    ] == exported.columns
    assert "A_b_" in header and len(calls_file) == exported.count() + 1
    assert read_header(spark, tmp_path / "control_annotations") == header[:-3]
    assert {"SYMBOL", "GrandMean"} < set(
        read_header(spark, tmp_path / "gene_background")
    )
    expected = run_sql(odd_study, case_control_sql.CASE_CONTROL_CALLS)
    assert_tables_equal(
        read_calls(spark, tmp_path / "study_calls").drop("chrom"),
        expected.drop("chrom"),
    )


def test_replayed_batch_leaves_calls_unchanged(spark, odd_study, tmp_path):
    initial = results.refresh_case_calls(spark, odd_study, tmp_path)
    assert len(read_data_rows(spark, tmp_path / "call_changes")) == initial.count()
    without_effects = write_tables(
        tmp_path / "tables", **make_edge_case_tables() | {"vep_rows": []}
    )
    replayed = results.refresh_case_calls(spark, without_effects, tmp_path)
    assert (
        rows(replayed, "change")
        == [("kept",)] * initial.filter("change != 'withdrawn'").count()
    )


def test_vcf_case_control_filters_stored_annotations(spark, odd_study, tmp_path):
    annotation.vcf_annotate(spark, odd_study, tmp_path)
    result = case_control.vcf_case_control(spark, odd_study, annotated_dir=tmp_path)
    assert_tables_equal(result, run_sql(odd_study, case_control_sql.VCF_CASE_CONTROL))


def test_writes_gene_tables_and_json_variants(spark, odd_study, tmp_path):
    genes = case_control.carrier_fractions(spark, odd_study, tmp_path).select(
        "chrom", "symbol"
    )
    case_control.genes_to_discard(
        spark, odd_study, tmp_path, settings=Settings(discard_mean=0)
    )
    for name in ("control_genes", "genes_to_discard"):
        assert {
            tuple(row[:2]) for row in read_data_rows(spark, tmp_path / name)
        } == set(rows(genes))
    variants = documents.json_variants(spark, odd_study, tmp_path)
    assert len(read_data_rows(spark, tmp_path / "variants")) == variants.count()


def test_strict_filter_and_sharded_lookup_read_scored_sample_files(
    spark, odd_study, tmp_path
):
    scored = documents.json_annotate(spark, odd_study, tmp_path)
    errors = {
        row[2] for row in read_data_rows(spark, tmp_path / "unreadable_documents")
    }
    assert errors == {"invalid JSON", "fewer than ten input fields", "invalid position"}

    files = StudyFiles(tables=odd_study, sample_tables=tmp_path / "scored")
    filtered = documents.json_strict_filter(spark, files, tmp_path)
    assert_tables_equal(filtered, run_sql(odd_study, documents_sql.JSON_STRICT_FILTER))
    assert len(read_data_rows(spark, tmp_path / "filtered")) == filtered.count()

    input_paths = list_all_paths(tmp_path / "scored")
    duplicated_files = replace(files, sample_tables=[tmp_path / "scored"] * 2)
    scores.sharded_cadd_lookup(spark, duplicated_files, tmp_path, chromosomes=["12"])
    chr12_scored = scored.filter("index_x LIKE '12:%'")
    assert len(read_data_rows(spark, tmp_path / "cadd_scored")) == chr12_scored.count()
    assert list_all_paths(tmp_path / "scored") == input_paths


def test_segment_reports_read_headerless_files(spark, tmp_path):
    files = StudyFiles(
        hbd=write_text(tmp_path / "x.hbd", "a\t1\ta\t2\tchr1\t100\t600100\t4.5\t0.6"),
        ibd=write_text(tmp_path / "x.ibd", "b\t2\ta\t1\tchr2\t0\t2500000\tNA\t3"),
        categories=write_text(tmp_path / "categories.tsv", "a\tLOSS", "b\tLOSS"),
    )
    assert rows(descent.roh_totals(spark, files)) == [("a", "LOSS", 1, 600_000, 0.6)]
    pairs = descent.ibd_pairs(spark, files, category="LOSS")
    assert rows(pairs) == [("b_2_a_1", "chr2", 2.5, None)]
