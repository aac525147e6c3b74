"""Study-wide machine learning jobs: duplicate sample detection, ancestry and variant scoring."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from raresift.operators import ancestry, clusters, models, similarity
from raresift.operators.csq import VCF_EFFECT_COLUMNS, explode_csq
from raresift.operators.gene_lists import build_gene_list_matrix
from raresift.plans.counts import load_study_carriers
from raresift.settings import VCF_PROFILE
from raresift.sources.outputs import Outputs
from raresift.sources.store import StoredTable
from raresift.sources.study import Source, Study
from raresift.workspace import new_scratch_path

_MODEL_NAME = "pathogenicity_model"


def near_duplicate_samples(spark: SparkSession, source: Source) -> DataFrame:
    """Find individuals sequenced twice, within or across cohorts, based on shared variants."""
    return similarity.find_near_duplicate_samples(
        load_study_carriers(Study(spark, source))
    )


def ancestry_components(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ancestry principal components to check for case-control population stratification."""
    return ancestry.ancestry_components(load_study_carriers(Study(spark, source)))


def ancestry_clusters(
    spark: SparkSession,
    source: Source,
    *,
    n_clusters: int = clusters.DEFAULT_N_CLUSTERS,
) -> DataFrame:
    """Cluster samples by ancestry so that controls can be matched to cases."""
    components = ancestry_components(spark, source).drop("n_variants")
    return clusters.ancestry_clusters(components, n_clusters)


def pathogenicity_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a pathogenicity classifier on clinically labelled variants and score all variants.

    The fitted model and the scores are written to ``out_dir``. Pass that directory as
    ``model_dir`` in a later run to score other variants without retraining.
    """
    study = Study(spark, source)
    csq_entries = explode_csq(study.cohort_sites()).select(
        *VCF_EFFECT_COLUMNS, "clin_sig"
    )
    gene_matrix = build_gene_list_matrix(
        study.gene_lists(), flags={}, counted=VCF_PROFILE.gene_lists
    )
    features = models.build_pathogenicity_features(
        csq_entries, study.pli(), gene_matrix
    )

    if model_dir:
        model = _load_model(spark, model_dir)
    elif model := models.fit_pathogenicity_model(features):
        save_dir = out_dir or new_scratch_path(spark, "model")
        StoredTable(spark, f"{save_dir}/{_MODEL_NAME}").publish(model.save)
    scored = models.score_pathogenicity(features, model)
    if outputs := Outputs(study, out_dir):
        outputs.export(scored, "pathogenicity_scores")
    return scored


def _load_model(spark: SparkSession, model_dir: str) -> LogisticRegressionModel:
    model_paths = StoredTable(spark, f"{model_dir}/{_MODEL_NAME}").folders()
    if not model_paths:
        raise FileNotFoundError(f"{model_dir} holds no fitted model.")
    return LogisticRegressionModel.load(model_paths[0])


def impute_cadd_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Impute CADD scores for indels and other variants that would otherwise rank as zero."""
    return models.impute_cadd_scores(Study(spark, source).effects(spread=True))
