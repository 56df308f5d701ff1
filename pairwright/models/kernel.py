"""An approximate RBF kernel support vector machine (SVM) that scales linearly with the row count.

An exact SVM needs the full pairwise kernel matrix. Here the margin is a weighted sum of kernel values
against a fixed number of landmark rows (Williams and Seeger, "Using the Nyström method to speed up kernel
machines", 2001), and the weights are fitted on all rows. Tasks compute kernel values on the fly and return
only partial sums, so nothing wider than the input features is ever materialised.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.losses import sigmoid
from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.functions.vectors import (
    unpack_upper_triangle,
    to_matrix,
    pack_upper_triangle,
)
from pairwright.models.linear import NO_FOLD, calibrate_margins
from pairwright.models.scoring import validate_and_count_rows
from pairwright.operators.passes import CachedBatches
from pairwright.operators.quasi_newton import minimise, minimise_preconditioned
from pairwright.operators.sampling import bounded_sample
from pairwright.operators.splits import N_FOLDS, with_folds

DEFAULT_LANDMARKS = 1_024
# The hinge loss is smoothed over a margin interval of this width, which changes it by at most width / 8.
HINGE_SMOOTHING_WIDTH = 0.2

_TOLERANCE = 2e-6
# Tolerance for the warm start, which is then refined on the full dataset.
_COARSE_TOLERANCE = 1e-3
# Oversampling factor for landmark selection. The same sample is used to precondition the optimiser.
_SAMPLE_PER_LANDMARK = 4
_ROWS_PER_CHUNK = 1_024
# Inputs are quantised to multiples of this step. Distances are then exact in double precision, so identical
# rows get identical margins regardless of their position in a matrix product.
_GRID = 2.0**-14


@dataclass(frozen=True)
class RadialKernel:
    """The RBF kernel ``exp(-gamma * d**2)``, where d is the distance to each of the ``landmarks``."""

    landmarks: np.ndarray
    gamma: float

    def values(self, inputs: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Return the kernel matrix, with one row per row of ``inputs`` and one column per landmark."""
        x, z = (
            (np.rint(matrix / _GRID) * _GRID).astype(dtype)
            for matrix in (inputs, self.landmarks)
        )
        exponents = x @ (2 * z.T)
        exponents -= (x * x).sum(axis=1)[:, None]
        exponents -= (z * z).sum(axis=1)
        exponents *= self.gamma
        return np.exp(exponents, out=exponents)

    def basis(self) -> np.ndarray:
        """Return the matrix that maps ``values`` to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.values(self.landmarks))
        # Drop negligible eigenvalues, since near-duplicate landmarks add no independent direction.
        is_significant = eigenvalues > 1e-7 * eigenvalues[-1]
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])

    def margin(self, coefficients: np.ndarray, model_index: Column) -> Column:
        """Return each row's margin using ``coefficients[model_index]``: landmark weights, then the intercept."""

        @F.arrow_udf("double")
        def kernel_margin(vectors: pa.Array, model_indices: pa.Array) -> pa.Array:
            inputs = to_matrix(vectors)
            margins = np.empty(len(vectors))
            for row_slice in _iter_row_slices(len(inputs)):
                row_coefs = coefficients[model_indices.to_numpy()[row_slice]]
                margins[row_slice] = (
                    self.values(inputs[row_slice]) * row_coefs[:, :-1]
                ).sum(axis=1) + row_coefs[:, -1]
            return pa.array(margins)

        return kernel_margin(vector_to_array("inputs"), model_index)


class KernelScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds the kernel SVM ``margin`` and its sigmoid-calibrated ``probability``."""

    landmarks = Param(
        Params._dummy(), "landmarks", "the rows to which the kernel is taken"
    )
    gamma = Param(Params._dummy(), "gamma", "the factor of the squared distance")
    coefficients = Param(
        Params._dummy(), "coefficients", "the landmarks' weights, then the intercept"
    )
    calibration = Param(
        Params._dummy(), "calibration", "slope and intercept of the sigmoid"
    )

    def __init__(self, **values):
        super().__init__()
        self._set(**values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kernel = RadialKernel(
            np.array(self.getOrDefault(self.landmarks)), self.getOrDefault(self.gamma)
        )
        margin = kernel.margin(
            np.array([self.getOrDefault(self.coefficients)]), F.lit(0)
        )
        slope, intercept = self.getOrDefault(self.calibration)
        scored_df = dataset.withColumn("margin", margin)
        return scored_df.withColumn(
            "probability", sigmoid(slope * F.col("margin") + intercept)
        )


def fit_kernel_svm(
    train: DataFrame,
    c: float = 1.0,
    gamma: float | None = None,
    n_landmarks: int = DEFAULT_LANDMARKS,
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Fit an SVM by minimising ``c`` times the total hinge loss plus half the squared norm in kernel space.

    ``gamma`` defaults to 1 over the number of non-constant features, which suits standardised features.
    Probabilities are calibrated on out-of-fold margins.
    """
    n = validate_and_count_rows(train)
    folds_df = with_folds(train).select("id", "is_duplicate", "fold", "inputs")
    if gamma is None:
        stddevs = folds_df.select(Summarizer.std(F.col("inputs"))).first()[0]
        gamma = 1 / max(1, int(stddevs.numNonzeros()))
    array_df = folds_df.withColumn("inputs", vector_to_array("inputs"))
    sample_table = bounded_sample(
        array_df, "id", _SAMPLE_PER_LANDMARK * n_landmarks, seed
    ).toArrow()
    sample = np.random.default_rng(seed).permutation(
        np.unique(to_matrix(sample_table["inputs"]), axis=0)
    )
    kernel = RadialKernel(sample[:n_landmarks], gamma)

    train_sizes = {NO_FOLD: n} | dict.fromkeys(range(N_FOLDS), n - n / N_FOLDS)
    coefs = _fit_coefficients(
        array_df,
        n,
        kernel,
        sample,
        {fold: 1 / (c * size) for fold, size in train_sizes.items()},
    )
    calibration = calibrate_margins(folds_df, kernel.margin(coefs[1:], F.col("fold")))
    scorer_params = {
        "landmarks": kernel.landmarks.tolist(),
        "coefficients": coefs[0].tolist(),
    }
    return PipelineModel(
        [KernelScorer(**scorer_params, gamma=gamma, calibration=list(calibration))]
    )


def _fit_coefficients(
    df: DataFrame,
    n_rows: int,
    kernel: RadialKernel,
    sample: np.ndarray,
    alphas: dict[int, float],
) -> np.ndarray:
    """For each held-out fold, fit the coefficients that minimise the mean loss plus ``alpha * norm**2 / 2``.

    Features are centred, decorrelated and scaled using the sample, so the optimiser converges in far fewer
    passes. Large datasets save further passes by warm-starting from a subsample's optimum and
    preconditioning with the Hessian at that point. Neither technique changes the optimum.
    """
    basis = kernel.basis()
    held_out_folds = np.array(list(alphas))
    features = kernel.values(sample) @ basis
    centre = features.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        (features - centre).T @ (features - centre) / len(sample)
    )
    scales = 1 / np.sqrt(np.maximum(variances, 0) + 2 * max(alphas.values()) + 1e-9)
    whitening = eigenvectors * scales
    to_coefficients = np.block(
        [[basis @ whitening, np.zeros((len(basis), 1))], [-centre @ whitening, 1]]
    )
    penalties = np.outer(list(alphas.values()), np.append(scales**2, 0))
    landmarks_bc = df.sparkSession.sparkContext.broadcast(kernel.landmarks)
    gamma = kernel.gamma

    def evaluate(
        data: CachedBatches, model_indices: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        coefficients = points @ to_coefficients.T
        folds = held_out_folds[model_indices]

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return _hinge_sums(
                batches, RadialKernel(landmarks_bc.value, gamma), coefficients, folds
            )

        sums = data.sum(sum_partition).reshape(len(points), -1)
        means = sums[:, 1:] / np.maximum(sums[:, :1], 1)
        l2_gradients = penalties[model_indices] * points
        return (
            means[:, 0] + (l2_gradients * points).sum(axis=1) / 2,
            means[:, 1:] @ to_coefficients + l2_gradients,
        )

    def compute_hessian(data: CachedBatches, point: np.ndarray) -> np.ndarray:
        coefficients = to_coefficients @ point
        total = data.sum(
            lambda batches: _hinge_hessian(
                batches, RadialKernel(landmarks_bc.value, gamma), coefficients
            )
        )
        mean_hessian = unpack_upper_triangle(total / n_rows, len(coefficients))
        return to_coefficients.T @ mean_hessian @ to_coefficients + np.diag(
            penalties[0]
        )

    points = np.zeros_like(penalties)
    with CachedBatches.of(df) as full_data:
        if subsample := full_data.thinned(n_rows):
            with subsample:
                points[:] = minimise(
                    partial(evaluate, subsample), points[:1], _COARSE_TOLERANCE
                )
            points = minimise_preconditioned(
                partial(evaluate, full_data),
                points,
                compute_hessian(full_data, points[0]),
                _TOLERANCE,
            )
        else:
            points = minimise(partial(evaluate, full_data), points, _TOLERANCE)
    return points @ to_coefficients.T


def _hinge_sums(
    batches: Iterator[pa.RecordBatch],
    kernel: RadialKernel,
    coefficients: np.ndarray,
    held_out_folds: np.ndarray,
) -> np.ndarray:
    """Return each model's row count, loss sum and gradient sum, excluding its held-out fold."""
    sums = np.zeros((len(coefficients), 2 + coefficients.shape[1]))
    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in _iter_row_slices(len(batch))):
            kernel_matrix = kernel.values(
                to_matrix(chunk["inputs"]), np.float32
            ).astype(np.float64)
            signed_labels = 2.0 * chunk["is_duplicate"].to_numpy() - 1
            is_train = chunk["fold"].to_numpy() != held_out_folds[:, None]
            margins = coefficients[:, :-1] @ kernel_matrix.T + coefficients[:, -1:]
            violations = 1 + HINGE_SMOOTHING_WIDTH / 2 - signed_labels * margins
            slopes = np.clip(violations / HINGE_SMOOTHING_WIDTH, 0, 1) * is_train
            losses = slopes * (violations - slopes * HINGE_SMOOTHING_WIDTH / 2)
            margin_grads = -slopes * signed_labels
            sums += np.column_stack(
                [
                    is_train.sum(1),
                    losses.sum(1),
                    margin_grads @ kernel_matrix,
                    margin_grads.sum(1),
                ]
            )
    return sums


def _hinge_hessian(
    batches: Iterator[pa.RecordBatch], kernel: RadialKernel, coefficients: np.ndarray
) -> np.ndarray:
    """Return one model's summed Hessian as a packed upper triangle. Only rows in the smoothed region contribute."""
    hessian = np.zeros((len(coefficients), len(coefficients)))
    for batch in batches:
        active_rows = [np.empty((0, len(kernel.landmarks)))]
        for chunk in (batch[row_slice] for row_slice in _iter_row_slices(len(batch))):
            kernel_matrix = kernel.values(to_matrix(chunk["inputs"]), np.float32)
            signed_labels = 2.0 * chunk["is_duplicate"].to_numpy() - 1
            margins = kernel_matrix @ coefficients[:-1] + coefficients[-1]
            active_rows.append(
                kernel_matrix[
                    np.abs(margins - signed_labels) < HINGE_SMOOTHING_WIDTH / 2
                ]
            )
        design_matrix = np.pad(
            np.vstack(active_rows), ((0, 0), (0, 1)), constant_values=1
        )
        hessian += design_matrix.T @ design_matrix
    return pack_upper_triangle(hessian) / HINGE_SMOOTHING_WIDTH


def _iter_row_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, n_rows, _ROWS_PER_CHUNK)
    )
