"""Toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted in sequence, each by a logistic regression over word features and the
probabilities of the preceding categories. Training uses out-of-fold probabilities, so they come
from models that have not seen the document, just as they do at inference time.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresift.llm import kernels
from raresift.llm.columns import null_to_empty
from raresift.llm.logistic import SparseRows, fit_logistic, sigmoid
from raresift.operators.joins import balanced_join
from raresift.workspace import materialize

# Common English keywords used to assign categories to documents labelled toxic.
CATEGORY_WORDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "dumb",
        "fool",
        "loser",
        "clown",
        "imbecile",
    ),
    "contempt": (
        "disgusting",
        "pathetic",
        "worthless",
        "trash",
        "scum",
        "filth",
        "hate",
    ),
    "threat": ("kill", "murder", "hurt", "shoot", "stab", "die"),
}
MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 2048

# Assumes a false negative (keeping a toxic document) costs three times as much as a false positive.
THRESHOLD = 0.25

_STEM_BYTES = (4, 5, 6)
_MIN_TOXIC_DOCUMENTS = 2
_MIN_CHI_SQUARED = 25.0


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category has weights for the features, preceding categories and bias."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of each category for a chunk of texts."""
        rows = _feature_rows(self.features, texts)
        probabilities = []
        for weights in self.weights:
            probabilities.append(sigmoid(rows.margins(weights)))
            rows = rows.with_column(probabilities[-1])
        return pa.StructArray.from_arrays(probabilities, self.categories)


def training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``text`` and ``toxic``.

    Null labels are ignored, and conflicting labels for an id resolve to toxic. Texts are
    deduplicated so that a frequently repeated text does not bias the model towards its words.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    matched_labels = balanced_join(
        doc_labels.dropna(), docs.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    return materialize(
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic")),
        "labelled-texts",
    )


def with_categories(
    examples: DataFrame, category_words: Mapping[str, Sequence[str]] = CATEGORY_WORDS
) -> DataFrame:
    """Add a label per category, true for ``toxic`` examples that contain one of its keywords."""
    tokens = F.split(F.lower(null_to_empty("text")), r"[^\p{L}]+")
    return examples.withColumns(
        {
            category: F.col("toxic") & F.arrays_overlap(tokens, F.lit(list(keywords)))
            for category, keywords in category_words.items()
        }
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 5,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
) -> ClassifierChain:
    """Fit a classifier chain to ``examples``, which have ``text`` and a boolean per category.

    Spark selects the ``max_features`` most predictive words and stems, then groups examples with
    the same features, labels and fold. At most ``max_rows`` groups are collected to the driver to
    fit the weights. Null labels are treated as false. A category with no positive examples gets a
    probability near 0 for every text.
    """
    label_cols = [
        F.coalesce(F.col(name).cast("boolean"), F.lit(False)) for name in categories
    ]
    examples = examples.select(
        null_to_empty("text").alias("text"), F.array(*label_cols).alias("flags")
    )
    features = _select_features(examples, max_features)
    active_features = kernels.map_texts(
        partial(_feature_lists, features), "array<int>", "text"
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(folds))
    grouped = (
        examples.select(active_features.alias("present"), "flags", fold.alias("fold"))
        .groupBy("present", "flags", "fold")
        .count()
        .orderBy(F.xxhash64("present", "flags", "fold"))
        .limit(max_rows)
        .toArrow()
    )
    feature_lists = grouped["present"].combine_chunks()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    col_indices = feature_lists.flatten().to_numpy()
    rows = SparseRows(
        row_indices,
        col_indices,
        np.ones(len(row_indices)),
        len(feature_lists),
        len(features),
    )
    targets = pc.list_flatten(grouped["flags"]).to_numpy().reshape(-1, len(categories))
    fold_ids = grouped["fold"].to_numpy()
    counts = grouped["count"].to_numpy()

    weights = []
    for target in targets.T.astype(float):
        weights.append(fit_logistic(rows, target, counts))
        if len(weights) < len(categories):
            rows = rows.with_column(predict_out_of_fold(rows, target, counts, fold_ids))
    return ClassifierChain(tuple(categories), features, tuple(weights))


def predict_out_of_fold(
    rows: SparseRows, target: np.ndarray, counts: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each row's probability using a model fitted with that row's fold held out."""
    probabilities = np.zeros(rows.n_rows)
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        weights = fit_logistic(rows, target, counts * ~held_out)
        probabilities[held_out] = sigmoid(rows.margins(weights))[held_out]
    return probabilities


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ClassifierChain:
    """Train a chain from ``toxic`` labels that predicts the default categories, then ``toxic``."""
    examples = with_categories(training_sample(docs, labels, max_rows))
    return fit_chain(examples, [*CATEGORY_WORDS, "toxic"], max_rows=max_rows)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``toxicity`` struct of per-category probabilities and an ``is_toxic`` flag.

    ``is_toxic`` is true if the last category's probability is strictly above ``threshold``. Texts
    are scored without truncation or a shuffle. Null or empty text is scored as having no features.
    Rows are scored independently, so null ids, duplicate rows and empty inputs pass through.
    Existing columns with either name are overwritten.
    """
    scored = docs.withColumn("toxicity", _predict_probabilities(chain))
    return scored.withColumn(
        "is_toxic", F.col("toxicity")[chain.categories[-1]] > threshold
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` would flag, leaving the columns unchanged."""
    return docs.filter(_predict_probabilities(chain)[chain.categories[-1]] <= threshold)


def _predict_probabilities(chain: ClassifierChain) -> Column:
    schema = ", ".join(f"`{name}` double" for name in chain.categories)
    return kernels.map_texts(chain.predict, schema, "text")


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data - np.uint8(ord("a")) < 26) | (data >= 128)


def _word_features(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each word's document index, and hash arrays for whole words and each stem length."""
    words = kernels.find_words(pc.utf8_lower(texts), _is_letter)
    prefixes = kernels.read_uint64_le(words.data, words.starts)
    prefixes &= kernels.LOW_BYTE_MASKS[np.minimum(words.lengths, 8)]
    stem_hashes = [
        ((prefixes & kernels.LOW_BYTE_MASKS[n]) << 8 | n) * kernels.GOLDEN_RATIO_64
        for n in _STEM_BYTES
    ]
    return kernels.segment_ids(words.counts), [words.hashes(), *stem_hashes]


def _feature_rows(features: np.ndarray, texts: pa.Array) -> SparseRows:
    """Build a sparse binary document-feature matrix. ``features`` must be sorted."""
    doc_indices, hash_arrays = _word_features(texts)
    width, flat_indices = max(len(features), 1), []
    for hashes in hash_arrays:
        feature_indices = kernels.lookup_indices(features, hashes)
        matches = np.flatnonzero(feature_indices >= 0)
        flat_indices.append(doc_indices[matches] * width + feature_indices[matches])
    rows, columns = np.divmod(np.unique(np.concatenate(flat_indices)), width)
    return SparseRows(rows, columns, np.ones(len(rows)), len(texts), len(features))


def _feature_lists(features: np.ndarray, texts: pa.Array) -> pa.ListArray:
    matrix = _feature_rows(features, texts)
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), matrix.columns.astype(np.int32)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per chunk, overall and among toxic documents."""
    for batch in batches:
        for chunk in kernels.text_chunks(batch["text"], 4 * kernels.CHUNK_BYTES):
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)
            doc_indices, hash_arrays = _word_features(batch["text"][chunk])
            for hashes in hash_arrays:
                features, feature_indices = np.unique(hashes, return_inverse=True)
                pair_keys = np.sort(feature_indices * len(is_toxic) + doc_indices)
                pair_features, pair_docs = np.divmod(
                    pair_keys[kernels.run_starts(pair_keys)], len(is_toxic)
                )
                n_docs = np.bincount(pair_features)
                n_toxic = np.bincount(pair_features, is_toxic[pair_docs])
                yield pa.record_batch(
                    [
                        features.view(np.int64),
                        n_docs.astype(float),
                        n_toxic.astype(float),
                    ],
                    ["feature", "n", "n_toxic"],
                )


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most overrepresented in toxic examples, by chi-squared score."""
    examples = examples.select("text", F.array_contains("flags", True).alias("toxic"))
    base_rate = examples.agg((F.count_if("toxic") + 0.5) / (F.count("*") + 1)).first()[
        0
    ]
    excess = F.col("n_toxic") - F.col("n") * base_rate
    top_features = (
        examples.mapInArrow(_count_features, "feature long, n double, n_toxic double")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .withColumn(
            "chi_squared",
            excess * F.abs(excess) / (F.col("n") * base_rate * (1 - base_rate)),
        )
        .filter(
            f"n_toxic >= {_MIN_TOXIC_DOCUMENTS} AND chi_squared >= {_MIN_CHI_SQUARED}"
        )
        .orderBy(F.desc("chi_squared"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))
