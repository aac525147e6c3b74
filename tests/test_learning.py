"""Test sample similarity and ancestry against exact results, and models on held-out variants."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from raresift.operators import ancestry, models, similarity
from raresift.operators.clusters import ancestry_clusters
from raresift.plans import learning
from raresift.plans.annotation_sql import VCF_ANNOTATE
from raresift.plans.common_sql import parse_decimal_sql, strip_chr_sql
from raresift.plans.counts import load_carriers
from raresift.plans.counts_sql import LOAD_CARRIERS
from tests.support import (
    assert_tables_equal,
    data_dir,
    make_df,
    rows,
    run_sql,
    write_tables,
)

CARRIERS_SCHEMA = "sample_id string, index_x string, alt_count int, cohort string"
POINTS_SCHEMA = "sample_id string, cohort string, pc1 double, pc2 double, pc3 double"


@pytest.fixture(params=["typical", "odd"])
def study(request, odd_study):
    return odd_study if request.param == "odd" else data_dir("sf0.01")


def assert_similar_pairs(result, sample_variants):
    sets = defaultdict(set)
    for sample, variant in sample_variants:
        sets[sample].add(variant)
    jaccard = {
        (a, b, len(sets[a]), len(sets[b])): len(sets[a] & sets[b])
        / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    estimates = {row[:4]: row[4] for row in rows(result)}
    assert {pair for pair in jaccard if jaccard[pair] >= 0.8} <= set(estimates)
    for pair, estimate in estimates.items():
        assert jaccard[pair] >= 0.6
        assert estimate == pytest.approx(
            jaccard[pair], abs=0.05 if max(pair[2:]) > 4096 else 0
        )


def test_near_duplicates_match_brute_force_jaccard(spark, study):
    sample_variants = rows(run_sql(study, LOAD_CARRIERS), "sample_id", "index_x")
    assert_similar_pairs(learning.near_duplicate_samples(spark, study), sample_variants)


def test_near_duplicates_with_identical_small_and_borderline_sets(spark):
    sets = {f"shifted{n}": range(n, 90 + n) for n in range(0, 40, 5)}
    sets |= {f"copy{n}": range(500, 560) for n in range(12)}
    sets |= {
        "four": range(900, 904),
        "five": range(900, 905),
        "one": [999],
        "same": [999, 999],
    }
    sets |= {f"large{n}": range(10_000 + n, 30_000 + n) for n in (0, 2200, 5100)}
    sample_variants = [(name, str(variant)) for name in sets for variant in sets[name]]
    result = similarity.find_near_duplicate_samples(
        make_df(spark, CARRIERS_SCHEMA, sample_variants)
    )
    assert_similar_pairs(result, sample_variants)


def standardized_dosages(study):
    carriers = run_sql(study, LOAD_CARRIERS).to_pandas()
    dosages = carriers.pivot_table(
        "alt_count", "sample_id", "index_x", "max", fill_value=0
    )
    dosages = dosages.to_numpy().clip(max=2)
    alt_counts, n = dosages.sum(axis=0), len(dosages)
    common_dosages = dosages[:, (10 * alt_counts >= n) & (10 * alt_counts <= 19 * n)]
    p = common_dosages.mean(axis=0) / 2
    return (common_dosages - 2 * p) / np.sqrt(2 * p * (1 - p))


def test_pca_matches_numpy_svd(spark, study):
    matrix = standardized_dosages(study)
    u, sigma, _ = np.linalg.svd(matrix, full_matrices=False)
    result = rows(ancestry.ancestry_components(load_carriers(spark, study)))
    scores = np.array([row[3:] for row in result])
    assert {row[2] for row in result} == {matrix.shape[1]}
    assert scores.mean(axis=0) == pytest.approx(0, abs=1e-8)
    assert (scores**2).sum(axis=0) == pytest.approx(sigma[:3] ** 2, rel=1e-4)
    assert abs(u[:, :3].T @ scores) / sigma[:3] == pytest.approx(np.eye(3), abs=0.005)


def test_pca_does_not_collect_per_sample_rows_to_driver(spark, monkeypatch):
    dosages = np.random.default_rng(2).binomial(2, 0.4, (6000, 12))
    records = [
        (f"s{s:04d}", str(v), int(dosages[s, v]), "case")
        for s, v in np.argwhere(dosages)
    ]
    carriers = make_df(spark, CARRIERS_SCHEMA, records)
    row_counts = []

    def track_row_counts(action):
        def wrapper(df):
            row_counts.append(len(collected := action(df)))
            return collected

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(carriers), name, track_row_counts(getattr(type(carriers), name))
        )
    components = ancestry.ancestry_components(carriers)
    assert max(row_counts) < len(dosages)

    p = dosages.mean(axis=0) / 2
    u, sigma, _ = np.linalg.svd((dosages - 2 * p) / np.sqrt(2 * p * (1 - p)), False)
    scores = np.array([row[3:] for row in rows(components)])
    assert abs(scores) == pytest.approx(abs(u * sigma)[:, :3], abs=1e-5)


def test_pca_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError, match="did not converge"):
        ancestry.ancestry_components(
            load_carriers(spark, data_dir("sf0.001")), max_passes=1
        )


def test_reinitializes_empty_cluster_centroids(spark, monkeypatch):
    centroids = [[0.0, 0, 0], [1e3, 0, 0], [2e3, 0, 0], [3e3, 0, 0]]
    monkeypatch.setattr(
        "raresift.operators.clusters._starting_centres", lambda *_: [centroids]
    )
    points = [(f"s{n}", "case", n // 2, n % 2 / 100, 0) for n in range(8)]
    schema = "sample_id string, cohort string, pc1 double, pc2 double, pc3 double"
    assert (
        len(set(rows(ancestry_clusters(make_df(spark, schema, points)), "cluster_id")))
        == 4
    )


def test_shared_common_variants_produce_few_candidate_pairs(spark):
    rng = np.random.default_rng(1)
    is_carrier = rng.random((120, 2000)) < 0.62
    is_carrier[110:] = is_carrier[:10] & (rng.random((10, 2000)) < 0.83)
    records = [
        (f"s{sample:03d}", str(variant)) for sample, variant in np.argwhere(is_carrier)
    ]
    schema = "sample_id string, index_x string"
    sketches = similarity.build_sample_sketches(make_df(spark, schema, records))
    pairs = set(rows(similarity.find_candidate_pairs(sketches)))
    assert {(f"s{n:03d}", f"s{n + 110}") for n in range(10)} <= pairs
    assert len(pairs) < 0.1 * 120 * 119 / 2


def test_components_beyond_matrix_rank_are_zero(spark):
    carriers = make_df(
        spark, CARRIERS_SCHEMA, [("a", "v", 1, "case"), ("b", "w", 7, "control")]
    )
    result = rows(ancestry.ancestry_components(carriers))
    assert result[0][3] == pytest.approx(-result[1][3]) and result[0][3] != 0
    assert [row[4:] for row in result] == [(0, 0), (0, 0)]


def within_cluster_sum_of_squares(points, labels):
    clusters = (points[labels == label] for label in set(labels.tolist()))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_clustering_matches_brute_force_optimum(spark):
    points = np.random.default_rng(6).normal(size=(8, 3))
    records = [(f"s{n}", "case", *point) for n, point in enumerate(points.tolist())]
    result = rows(ancestry_clusters(make_df(spark, POINTS_SCHEMA, records)))
    assignments = (np.array([0, *labels]) for labels in product(range(4), repeat=7))
    assert within_cluster_sum_of_squares(
        points, np.array([row[5] for row in result])
    ) == pytest.approx(
        min(within_cluster_sum_of_squares(points, labels) for labels in assignments)
    )


def test_assigns_each_sample_to_nearest_centroid(spark, study):
    result = learning.ancestry_clusters(spark, study).toPandas()
    clusters = result.groupby("cluster_id")
    means = clusters[["pc1", "pc2", "pc3"]].mean()
    distances = (
        (result[means.columns].to_numpy()[:, None] - means.to_numpy()) ** 2
    ).sum(axis=2)
    assert len(means) == 4
    assert list(means.index[distances.argmin(axis=1)]) == list(result.cluster_id)
    assert list(clusters.sample_id.min()) == list(means.index)
    case_counts = clusters.cohort.transform(lambda cohorts: (cohorts == "case").sum())
    assert list(case_counts) == list(result.cluster_cases)


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    records = [
        ("a", "case", 1, 0, 0),
        ("b", "control", 1, 0, 0),
        ("c", "case", 2, 0, 0),
    ]
    result = rows(ancestry_clusters(make_df(spark, POINTS_SCHEMA, records)))
    assert [row[5:] for row in result] == [("a", 1, 1), ("a", 1, 1), ("c", 1, 0)]


def area_under_curve(scores, labels):
    pathogenic, benign = (scores[labels == label].to_numpy() for label in (1, 0))
    return (np.sign(pathogenic[:, None] - benign).mean() + 1) / 2


def test_pathogenicity_model_meets_baseline_auc_and_reloads(spark, tmp_path):
    tables = data_dir("sf0.1")
    scored = learning.pathogenicity_model(spark, tables, tmp_path)
    held_out = scored.where("is_held_out AND label IS NOT NULL").toPandas()
    assert held_out.label.value_counts().min() >= 50
    assert area_under_curve(held_out.probability, held_out.label) >= (
        area_under_curve(held_out.max_cadd, held_out.label) - 0.01
    )
    assert_tables_equal(
        learning.pathogenicity_model(spark, tables, model_dir=tmp_path), scored
    )


def test_predicts_probability_for_every_annotated_variant(spark, study):
    scored = learning.pathogenicity_model(spark, study).toArrow()
    expected_sql = f"""SELECT {strip_chr_sql("v.index_x")} AS index_x, max(cadd_raw) AS max_cadd
                   FROM ({VCF_ANNOTATE}) v GROUP BY ALL"""
    assert_tables_equal(
        scored.select(["index_x", "max_cadd"]), run_sql(study, expected_sql)
    )
    for key, is_held_out, probability in rows(
        scored, "index_x", "is_held_out", "probability"
    ):
        assert is_held_out == (hashlib.md5(key.encode()).hexdigest()[0] in "0123")
        assert 0 <= probability <= 1


def test_conflicting_labels_and_missing_class_return_null(spark):
    labels = zip(
        ["1:1", "1:2", "1:2", "1:3"],
        ["x&likely_pathogenic", "pathogenic", "benign", "-"],
    )
    effects = [
        {"location": locus, "allele": "A", "exon": label} for locus, label in labels
    ]
    effects_df = make_df(spark, "vep_rows", effects).withColumnRenamed(
        "exon", "clin_sig"
    )
    lookups = make_df(spark, "pli_scores", []), make_df(
        spark, "ensid string, sum_genes int", []
    )
    features = models.build_pathogenicity_features(effects_df, *lookups)
    scored = models.score_pathogenicity(
        features, models.fit_pathogenicity_model(features)
    )
    assert [(row[1], row[4]) for row in rows(scored)] == [
        (1, None),
        (None, None),
        (None, None),
    ]


def test_imputation_mse_does_not_exceed_impact_mean_baseline(spark):
    tables = data_dir("sf0.01")
    variants = run_sql(
        tables,
        f"""SELECT {strip_chr_sql("location")} || ':/' || allele AS index_x,
                   max({parse_decimal_sql("cadd_raw")}) AS observed,
                   string_agg(DISTINCT impact ORDER BY impact) AS impacts
            FROM vep_rows GROUP BY ALL""",
    )
    imputed = learning.impute_cadd_scores(spark, tables).toArrow()
    assert_tables_equal(
        imputed.select(["index_x", "observed"]), variants.drop_columns("impacts")
    )

    result = imputed.join(variants.drop_columns("observed"), "index_x").to_pandas()
    assert np.isfinite(result.predicted).all()
    training, held_out = (
        result[result.is_held_out == flag].dropna() for flag in (False, True)
    )
    baseline = held_out.impacts.map(training.groupby("impacts")["observed"].mean())
    mse = [
        ((pred - held_out.observed) ** 2).mean()
        for pred in (held_out.predicted, baseline)
    ]
    assert len(held_out) >= 200 and mse[0] <= mse[1]


def test_held_out_scores_do_not_leak_into_model(spark):
    def fit_and_predict(held_out_score):
        rng, effects = random.Random(8), []
        for pos in range(80):
            is_held_out = hashlib.md5(f"1:{pos}:/A".encode()).hexdigest()[0] in "0123"
            score = held_out_score if is_held_out else str(rng.random())
            effect = {
                "location": f"1:{pos}",
                "allele": "A",
                "impact": rng.choice(["HIGH", "LOW"]),
            }
            effects.append(effect | {"cadd_raw": score, "cadd_phred": score})
        return models.impute_cadd_scores(make_df(spark, "vep_rows", effects)).drop(
            "observed"
        )

    assert_tables_equal(fit_and_predict("99"), fit_and_predict("-"))


@pytest.mark.parametrize(
    "job",
    [
        learning.near_duplicate_samples,
        learning.ancestry_clusters,
        learning.pathogenicity_model,
        learning.impute_cadd_scores,
    ],
)
def test_empty_study_returns_no_rows(spark, tmp_path, job):
    assert rows(job(spark, write_tables(tmp_path))) == []
