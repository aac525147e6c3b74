"""Models that train on a subset of variants and score all of them.

A quarter of the variants, chosen by a hash of the variant key, is held out of training so that
accuracy can be evaluated directly on the output.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.functions.keys import effect_key
from raresift.functions.labels import IMPACTS
from raresift.functions.text import finite_decimal
from raresift.operators.annotate import fill_missing, frequency_columns, join_pli
from raresift.operators.gene_lists import join_gene_lists
from raresift.operators.joins import measured_join
from raresift.workspace import checkpoint

# Clinical significance labels for the positive (pathogenic) and negative (benign) classes.
PATHOGENIC_LABELS = ("pathogenic", "likely_pathogenic")
BENIGN_LABELS = ("benign", "likely_benign")

_UNSEEN_FREQUENCY = 1e-5
_MAX_SCORE = 100.0


def _is_holdout() -> Column:
    return F.md5("index_x") < "4"


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _build_feature_aggregates(cleaned: DataFrame) -> list[Column]:
    """Build per-variant aggregates for impact, SIFT/PolyPhen, frequency and allele length."""
    features = [F.max(F.col("impact") == impact).cast("double") for impact in IMPACTS]
    for prediction_col in ("sift", "polyphen"):
        score_text = F.regexp_extract(prediction_col, r"\(([01](?:\.\d+)?)\)", 1)
        score = F.when(score_text != "", score_text.try_cast("double"))
        features += [F.zeroifnull(F.avg(score)), (F.count(score) > 0).cast("double")]
    frequency = F.greatest(F.lit(0.0), F.lit(0.0), *frequency_columns(cleaned))
    return [
        *features,
        F.log10(_clip(F.max(frequency), _UNSEEN_FREQUENCY, 1.0)),
        F.max(F.col("allele").isin(*"ACGT")).cast("double"),
    ]


def _has_label(labels: Sequence[str]) -> Column:
    return F.bool_or(F.arrays_overlap(F.split("clin_sig", "&"), F.lit(list(labels))))


def build_pathogenicity_features(
    entries: DataFrame, pli: DataFrame, gene_matrix: DataFrame
) -> DataFrame:
    """Aggregate exploded CSQ entries into features (``evidence``) and a ``label`` per variant.

    The label is null if the variant's clinical significance is missing or conflicting.
    """
    cleaned = join_gene_lists(join_pli(fill_missing(entries), pli), gene_matrix)
    is_pathogenic = _has_label(PATHOGENIC_LABELS)
    is_benign = _has_label(BENIGN_LABELS)
    scores = (
        _clip(F.max(name), -_MAX_SCORE, _MAX_SCORE)
        for name in ("cadd_raw", "cadd_phred", "pli_score", "sum_genes")
    )
    is_cadd_missing = F.bool_and(F.col("cadd_raw") == 0).cast("double")
    return checkpoint(
        cleaned.groupBy(effect_key().alias("index_x"))
        .agg(
            F.when(is_pathogenic != is_benign, is_pathogenic.cast("int")).alias(
                "label"
            ),
            F.max("cadd_raw").alias("max_cadd"),
            F.array(
                *scores, is_cadd_missing, *_build_feature_aggregates(cleaned)
            ).alias("evidence"),
        )
        .withColumn("is_held_out", _is_holdout())
    )


def fit_pathogenicity_model(variants: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on labelled training variants; return None if a class is absent."""
    training = variants.filter("label IS NOT NULL AND NOT is_held_out")
    if training.select("label").distinct().count() < 2:
        return None
    regression = LogisticRegression(regParam=0.02, maxIter=50, tol=1e-4)
    return regression.fit(training.withColumn("features", array_to_vector("evidence")))


def score_pathogenicity(
    variants: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Predict each variant's ``probability`` of being pathogenic (null if ``model`` is None)."""
    if model is None:
        scored = variants.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(
            variants.withColumn("features", array_to_vector("evidence"))
        )
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.select("index_x", "label", "is_held_out", "max_cadd", "probability")


def impute_cadd_scores(effects: DataFrame) -> DataFrame:
    """Predict every variant's raw CADD score from its other annotations.

    Uses ridge regression with a target-encoded feature: the mean score of the training variants
    that have the same impacts.
    """
    keyed_effects = effects.withColumns(
        {"index_x": effect_key(), "observed": finite_decimal(F.col("cadd_raw"))}
    )
    cleaned = fill_missing(keyed_effects.drop("cadd_raw", "cadd_phred"))
    variants = checkpoint(
        cleaned.groupBy("index_x")
        .agg(
            F.max("observed").alias("observed"),
            F.array(*_build_feature_aggregates(cleaned)).alias("evidence"),
        )
        .withColumns(
            {
                "is_held_out": _is_holdout(),
                "impacts": F.slice("evidence", 1, len(IMPACTS)),
            }
        )
    )
    is_training = F.expr("observed IS NOT NULL AND NOT is_held_out")
    output_cols = ("index_x", "observed", "is_held_out", "predicted")
    overall_mean = variants.filter(is_training).agg(F.avg("observed")).first()[0]
    if overall_mean is None:
        return variants.withColumn("predicted", F.lit(None).cast("double")).select(
            *output_cols
        )

    means = (
        variants.filter(is_training)
        .groupBy("impacts")
        .agg(F.avg("observed").alias("mean"))
    )
    features = array_to_vector(
        F.array_append("evidence", F.coalesce("mean", F.lit(overall_mean)))
    )
    featurized = measured_join(variants, means, ["impacts"], "left").withColumn(
        "features", features
    )
    regression = LinearRegression(
        labelCol="observed", predictionCol="predicted", regParam=0.005, solver="normal"
    )
    return (
        regression.fit(featurized.filter(is_training))
        .transform(featurized)
        .select(*output_cols)
    )
