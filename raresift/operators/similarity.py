"""Near-duplicate sample detection: uses variant overlap to find individuals sequenced twice."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresift.operators.joins import balanced_join, disable_broadcast
from raresift.workspace import checkpoint

MIN_SIMILARITY = 0.7

# With these LSH parameters, a pair with similarity 0.8 is missed with probability below 1e-7.
# Samples that only share common variants (similarity 0.45) become candidates 5% of the time.
_NUM_BANDS = 150
_HASHES_PER_BAND = 10
_SIGNATURE_LENGTH = _NUM_BANDS * _HASHES_PER_BAND

# The similarity is exact for up to 4096 variants, with a standard error of about 0.01 above that.
_SKETCH_BITS = 12


def find_near_duplicate_samples(carriers: DataFrame) -> DataFrame:
    """Find sample pairs with nearly identical variant sets, by Jaccard similarity.

    Pairs at 0.8 or above are reported, and pairs below 0.6 are not. The input is scanned once to
    build fixed-size sketches per sample. MinHash locality-sensitive hashing (LSH) then generates
    candidate pairs, avoiding both a cross join of samples and a self-join on the variant key.
    """
    sketches = checkpoint(build_sample_sketches(carriers))
    sketches_a, sketches_b = (
        sketches.drop("signature").toDF(
            f"sample_{side}", f"n_variants_{side}", f"sketch_{side}"
        )
        for side in "ab"
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _SKETCH_BITS + 1)
    )
    return (
        find_candidate_pairs(sketches)
        .join(sketches_a, "sample_a")
        .join(sketches_b, "sample_b")
        .withColumn(
            "similarity_estimate", F.least(intersection_size / union_size, F.lit(1.0))
        )
        .filter(F.col("similarity_estimate") >= MIN_SIMILARITY)
        .select(
            "sample_a",
            "sample_b",
            "n_variants_a",
            "n_variants_b",
            "similarity_estimate",
        )
    )


def build_sample_sketches(carriers: DataFrame) -> DataFrame:
    """Compute each sample's ``n_variants``, MinHash ``signature`` and theta ``sketch``.

    Uses one permutation hashing (Li, Owen and Zhang, 2012): each variant is hashed once into a
    single signature bin, and each bin keeps its minimum hash.
    """
    variants = checkpoint(
        carriers.select("sample_id", "index_x").distinct()
    ).withColumn("code", F.xxhash64("index_x"))
    bin_index = F.pmod("code", F.lit(_SIGNATURE_LENGTH))
    sketch = F.theta_sketch_agg("code", _SKETCH_BITS)
    minima = variants.groupBy("sample_id", bin_index).agg(F.min("code").alias("low"))
    signature = F.arrow_udf(_densify_signatures, "array<long>")(F.collect_list("low"))
    return (
        variants.groupBy("sample_id")
        .agg(F.count("*").alias("n_variants"), sketch.alias("sketch"))
        .join(
            minima.groupBy("sample_id").agg(signature.alias("signature")), "sample_id"
        )
    )


def _densify_signatures(minima: pa.Array) -> pa.Array:
    """Fill each empty bin from a non-empty one by seeded random priority (Shrivastava, 2017)."""
    bin_priorities = np.random.default_rng(0).random(
        (_SIGNATURE_LENGTH, _SIGNATURE_LENGTH), np.float32
    )
    signatures = np.empty((len(minima), _SIGNATURE_LENGTH), np.int64)
    for signature, hashes in zip(signatures, minima.to_numpy(zero_copy_only=False)):
        filled_bins = hashes % _SIGNATURE_LENGTH
        empty_bins = np.setdiff1d(np.arange(_SIGNATURE_LENGTH), filled_bins)
        signature[filled_bins] = hashes
        signature[empty_bins] = hashes[
            bin_priorities[np.ix_(empty_bins, filled_bins)].argmin(axis=1)
        ]
    return pa.FixedSizeListArray.from_arrays(
        signatures.ravel(), _SIGNATURE_LENGTH
    ).cast(pa.list_(pa.int64()))


def find_candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Find sample pairs with similar variant counts whose signatures match on at least one band.

    Each band has one row per sample. Only duplicate samples produce large LSH buckets, and their
    pairs belong in the result anyway.
    """
    bands = sketches.selectExpr(
        "sample_id",
        "n_variants",
        f"""explode(transform(sequence(0, {_NUM_BANDS - 1}), n ->
                xxhash64(n, slice(signature, n * {_HASHES_PER_BAND} + 1, {_HASHES_PER_BAND}))))""",
    )
    bands_a, bands_b = (
        bands.toDF(f"sample_{side}", f"n_{side}", "band") for side in "ab"
    )
    return (
        balanced_join(bands_a, disable_broadcast(bands_b), ["band"])
        .filter(
            f"sample_a < sample_b AND least(n_a, n_b) >= {MIN_SIMILARITY} * greatest(n_a, n_b)"
        )
        .select("sample_a", "sample_b")
        .distinct()
    )
