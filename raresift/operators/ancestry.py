"""Ancestry estimation by principal component analysis (PCA) of common variants.

The dosages, basis and scores all stay distributed. Only the inner products of the basis columns
are collected to the driver, and their size is independent of the sample and variant counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresift.operators.joins import balanced_join
from raresift.workspace import checkpoint, materialize

COMPONENTS = ("pc1", "pc2", "pc3")

MAX_PASSES = 200

_BLOCK_SIZE = 32
_BLOCKS_BEFORE_RESTART = 8
_RESIDUAL_TOLERANCE = 1e-6
_ROUNDING_NOISE = 1e-14


def ancestry_components(carriers: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Project each carrier onto the top three principal components of the standardized dosages.

    Uses variants with an allele frequency from 0.05 to 0.95 and reports their count in
    ``n_variants``. Raises ``ArithmeticError`` if the components have not converged after
    ``max_passes`` passes over the variants.
    """
    dosages = checkpoint(
        carriers.groupBy("index_x", "sample_id", "cohort").agg(
            F.least(F.max("alt_count"), F.lit(2)).alias("dosage")
        )
    )
    samples = materialize(
        dosages.select("sample_id", "cohort").distinct(), "ancestry-samples"
    )
    n_samples = samples.count()
    af = F.col("copies") / (2 * max(n_samples, 1))
    common_variants = checkpoint(
        dosages.groupBy("index_x")
        .agg(F.sum("dosage").alias("copies"))
        .filter((10 * F.col("copies")).between(n_samples, 19 * n_samples))
        .withColumn("variant", F.monotonically_increasing_id())
    )
    n_variants = common_variants.count()
    scores = samples.withColumn("row", F.array().cast("array<double>"))
    if n_variants and n_samples > 1:
        entries = balanced_join(dosages, common_variants, ["index_x"]).select(
            "variant",
            "sample_id",
            (F.col("dosage") / F.sqrt(2 * af * (1 - af))).alias("entry"),
        )
        scores = _leading_scores(
            materialize(entries, "ancestry-entries"), samples, max_passes
        )

    pc_cols = (
        F.zeroifnull(F.get("row", i)).alias(name) for i, name in enumerate(COMPONENTS)
    )
    n_variants_col = F.lit(n_variants).cast("long").alias("n_variants")
    return _normalize_signs(
        scores.select("sample_id", "cohort", n_variants_col, *pc_cols)
    )


def _normalize_signs(scores: DataFrame) -> DataFrame:
    """Set the sign of each component so that its largest-magnitude score is positive."""
    signs = scores.selectExpr(
        *(
            f"min_by(sign({pc}), struct(-round(abs({pc}), 6), sample_id))"
            for pc in COMPONENTS
        )
    ).first()
    # Round off floating-point noise from summation order so identical samples get equal scores.
    return scores.withColumns(
        {
            pc: F.round(F.col(pc) * (sign or 1), 8) + 0.0
            for pc, sign in zip(COMPONENTS, signs)
        }
    )


def _leading_scores(
    entries: DataFrame, samples: DataFrame, max_passes: int
) -> DataFrame:
    """Compute PC scores by block Krylov iteration on the sample Gram matrix.

    Each sample's scores are returned in ``row``. Each pass extends the basis with the residuals of
    the top Ritz vectors, until the leading ones converge. ``state_df`` has one row per sample and
    holds a column of ones, the basis and its product with the Gram matrix. The driver-side arrays
    hold only coefficients for linear combinations of those columns.
    """
    k = len(COMPONENTS)
    random_init = f"transform(sequence(1, {_BLOCK_SIZE}), i -> xxhash64(sample_id, i) / pow(2, 63))"
    state_df = samples.withColumn("row", F.expr(f"array_prepend({random_init}, 1d)"))
    inner = _inner_products(state_df, 1 + _BLOCK_SIZE)
    block = _orthonormalize(_centred_columns(inner), inner, inner[0, 0] * _BLOCK_SIZE)
    basis = product = block[:, :0]
    for _ in range(max_passes):
        state_coeffs = np.hstack((np.eye(len(inner), 1), basis, block, product))
        product_df = _gram_product(
            entries, _multiply_rows(state_df, block), block.shape[1]
        )
        row_expr = (
            f"concat(row, coalesce(image, array_repeat(0d, {block.shape[1]}))) AS row"
        )
        joined = _multiply_rows(state_df, state_coeffs).join(
            product_df, "sample_id", "left"
        )
        state_df = materialize(
            joined.selectExpr(*samples.columns, row_expr), "ancestry-basis"
        )
        inner = _inner_products(state_df, state_coeffs.shape[1] + block.shape[1])

        basis, product = np.hsplit(_centred_columns(inner), 2)
        ortho_transform = _orthonormalize(
            np.eye(basis.shape[1]), basis.T @ inner @ basis, len(inner)
        )
        basis = basis @ ortho_transform
        product = product @ ortho_transform
        eigvals, eigvecs = np.linalg.eigh(basis.T @ inner @ product)
        eigvals = eigvals[::-1][:_BLOCK_SIZE]
        eigvecs = eigvecs[:, ::-1][:, :_BLOCK_SIZE]
        ritz_vectors = basis @ eigvecs
        ritz_products = product @ eigvecs
        residuals = (ritz_products - ritz_vectors * eigvals) / max(eigvals[0], 1)
        if np.diag(residuals.T @ inner @ residuals)[:k].max() <= _RESIDUAL_TOLERANCE**2:
            break
        block = _orthonormalize(residuals, inner, 1)
        if basis.shape[1] + block.shape[1] > _BLOCK_SIZE * _BLOCKS_BEFORE_RESTART:
            basis, product = ritz_vectors, ritz_products
    else:
        raise ArithmeticError(
            f"The components did not converge in {max_passes} passes."
        )

    within_rank = eigvals[:k] > 1e-10 * max(eigvals[0], 1)
    score_coeffs = (
        ritz_products[:, :k]
        * within_rank
        / np.sqrt(np.where(within_rank, eigvals[:k], 1))
    )
    return _multiply_rows(state_df, score_coeffs)


def _centred_columns(inner: np.ndarray) -> np.ndarray:
    """Return coefficients that mean-centre each column after the first, which must be all ones."""
    return np.vstack((-inner[0, 1:] / inner[0, 0], np.eye(len(inner) - 1)))


def _orthonormalize(columns: np.ndarray, inner: np.ndarray, scale: float) -> np.ndarray:
    """Return an orthonormal basis for the span of ``columns`` under the inner product ``inner``.

    Directions whose squared norm is within rounding error, relative to ``scale``, are dropped.
    """
    eigvals, eigvecs = np.linalg.eigh(columns.T @ inner @ columns)
    above_tolerance = eigvals > _ROUNDING_NOISE * scale
    return columns @ eigvecs[:, above_tolerance] / np.sqrt(eigvals[above_tolerance])


def _gram_product(entries: DataFrame, basis: DataFrame, width: int) -> DataFrame:
    """Compute ``X @ X.T @ basis`` for a centred ``basis``, with each sample's row in ``image``.

    The standardized matrix X is left uncentred to keep it sparse, so the result is correct up to
    an offset shared by all samples.
    """
    sums = F.expr(f"array({', '.join(f'sum(entry * row[{i}])' for i in range(width))})")
    by_sample = balanced_join(entries, basis.select("sample_id", "row"), ["sample_id"])
    loadings = by_sample.groupBy("variant").agg(sums.alias("row"))
    by_variant = balanced_join(entries, loadings, ["variant"])
    return by_variant.groupBy("sample_id").agg(sums.alias("image"))


def _multiply_rows(df: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Right-multiply each ``row`` vector by ``coefficients``. ``row`` must be the last column."""
    input_width, output_width = coefficients.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                batch["row"].flatten().to_numpy().reshape(-1, input_width)
                @ coefficients
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * output_width
            rows = pa.ListArray.from_arrays(offsets, values.ravel())
            yield batch.drop_columns(["row"]).append_column("row", rows)

    return df.mapInArrow(multiply, "sample_id string, cohort string, row array<double>")


def _inner_products(df: DataFrame, width: int) -> np.ndarray:
    """Compute ``A.T @ A``, where A is the ``width``-column matrix of ``row`` vectors in ``df``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = batch["row"].flatten().to_numpy().reshape(-1, width)
            total += rows.T @ rows
        flat_indices = np.flatnonzero(np.triu(total))
        yield pa.record_batch({"cell": flat_indices, "value": total.flat[flat_indices]})

    cell_sums = (
        df.select("row")
        .mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    upper = np.zeros((width, width))
    upper.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return upper + np.triu(upper, 1).T
