"""Linear classifiers: regularised logistic regression and linear SVM.

Spark ML's quasi-Newton solvers need hundreds of passes over the data per model, because lexical
features are ill-conditioned and the hinge loss is not smooth. This module aggregates Hessians instead,
so all hyperparameter settings and folds converge together in ten to forty passes. The cost of a pass is
quadratic in the number of features, so for wide inputs use Spark ML's solvers with ``solver="spark_ml"``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.losses import sigmoid
from pairwright.functions.vectors import (
    array_literal,
    dot,
    unpack_upper_triangle,
    to_matrix,
    pack_upper_triangle,
)
from pairwright.models.scoring import ESTIMATOR_COLUMNS, validate_and_count_rows
from pairwright.operators.calibration import fit_sigmoids
from pairwright.operators.newton import ConvergenceError, minimise
from pairwright.operators.partitioning import (
    run_concurrently,
    coalesce_small_partitions,
)
from pairwright.operators.passes import CachedBatches
from pairwright.operators.splits import N_FOLDS, with_folds

NO_FOLD = -1
NEWTON, SPARK_ML = "newton", "spark_ml"
# Elastic net mixing ratio (the L1 fraction) for each penalty type.
L1_RATIOS = {"l2": 0.0, "elasticnet": 0.5, "l1": 1.0}

# Maximum total number of Hessian entries across the problems batched into one pass.
_HESSIAN_ENTRIES_PER_PASS = 2_000_000
# Tolerance for the warm start, which is then refined on the full dataset.
_COARSE_TOLERANCE = 1e-3


class LinearScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, a calibrated sigmoid of the linear margin, and optionally the ``margin``."""

    coefficients = Param(
        Params._dummy(), "coefficients", "the weights, then the intercept"
    )
    calibration = Param(
        Params._dummy(), "calibration", "slope and intercept of the sigmoid"
    )
    keeps_margin = Param(Params._dummy(), "keeps_margin", "whether to add the margin")

    def __init__(self, coefficients=(), calibration=(1.0, 0.0), keeps_margin=False):
        super().__init__()
        self._set(
            coefficients=[float(value) for value in coefficients],
            calibration=list(calibration),
            keeps_margin=keeps_margin,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slope, intercept = self.getOrDefault(self.calibration)
        scored = dataset.withColumn(
            "margin", _margin(array_literal(self.getOrDefault(self.coefficients)))
        )
        scored = scored.withColumn(
            "probability", sigmoid(slope * F.col("margin") + intercept)
        )
        return scored if self.getOrDefault(self.keeps_margin) else scored.drop("margin")


@dataclass(frozen=True)
class SoftHinge:
    """Smoothed hinge loss ``softness * ln(1 + exp((gap - margin) / softness))`` of the label-signed margin.

    Optimisation stops when a step improves the objective by less than ``tolerance``.
    """

    gap: float
    softness: float
    tolerance: float


LOG_LOSS = (SoftHinge(gap=0.0, softness=1.0, tolerance=1e-12),)
# Each stage is warm-started from the previous optimum. The last differs from the hinge loss by at
# most 0.014, and only near the hinge point.
HINGE_LOSS = (
    *(
        SoftHinge(gap=1.0, softness=softness, tolerance=1e-5)
        for softness in (0.5, 0.16, 0.05)
    ),
    SoftHinge(gap=1.0, softness=0.02, tolerance=1e-8),
)


@dataclass(frozen=True)
class LinearProblem:
    """Objective: mean loss on the training folds plus ``alpha * (l1_ratio * L1 + (1 - l1_ratio) * L2 / 2)``.

    The penalty applies to the weights on the original feature scale and excludes the intercept.
    """

    alpha: float
    l1_ratio: float = 0.0
    held_out_fold: int = NO_FOLD


def fit_logistic_regression(
    train: DataFrame, c: float = 1.0, penalty: str = "l2", solver: str = NEWTON
) -> PipelineModel:
    """Minimise ``c`` times the summed log loss plus a penalty, by default half the squared L2 norm."""
    if penalty not in L1_RATIOS:
        raise ValueError(
            f"unknown penalty {penalty!r}; choose from {sorted(L1_RATIOS)}"
        )
    problem = LinearProblem(
        1 / (c * validate_and_count_rows(train)), L1_RATIOS[penalty]
    )
    (coefficients,) = get_solver(solver)(
        train.withColumn("fold", F.lit(0)), [problem], LOG_LOSS
    )
    return PipelineModel([LinearScorer(coefficients)])


def fit_linear_svm(
    train: DataFrame, c: float = 1.0, solver: str = NEWTON
) -> PipelineModel:
    """Minimise ``c`` times the summed hinge loss plus half the squared norm of the weights.

    Predictions use the sign of the margin, and probabilities come from ``calibrate``.
    """
    n = validate_and_count_rows(train)
    folded = with_folds(train)
    train_sizes = {NO_FOLD: n} | dict.fromkeys(range(N_FOLDS), n - n / N_FOLDS)
    problems = [
        LinearProblem(1 / (c * size), held_out_fold=fold)
        for fold, size in train_sizes.items()
    ]
    coefficients, *fold_coefficients = get_solver(solver)(folded, problems, HINGE_LOSS)
    return PipelineModel(
        [
            LinearScorer(
                coefficients, calibrate(folded, fold_coefficients), keeps_margin=True
            )
        ]
    )


def calibrate(
    folded: DataFrame, fold_coefficients: Sequence[np.ndarray]
) -> tuple[float, float]:
    """Fit a calibration sigmoid to ``held_out_margin`` and return its slope and intercept."""
    return calibrate_margins(folded, held_out_margin(fold_coefficients))


def calibrate_margins(df: DataFrame, margin: Column) -> tuple[float, float]:
    """Fit a calibration sigmoid to out-of-fold margins and return its slope and intercept.

    In-sample margins would be overconfident. If all margins are equal, the model
    encodes only the class prior and needs no calibration.
    """
    margins = df.select("is_duplicate", margin.alias("margin"))
    fitted = fit_sigmoids(margins.withColumn("model", F.lit(0)), ["model"]).first()
    return (fitted.slope, fitted.intercept) if fitted else (1.0, 0.0)


def held_out_margin(fold_coefficients: Sequence[np.ndarray]) -> Column:
    """Compute each row's out-of-fold margin, using the coefficients fitted without its ``fold``."""
    coefficients = np.array(fold_coefficients)

    @F.arrow_udf("double")
    def fold_margin(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        terms = coefficients[folds.to_numpy()]
        terms[:, :-1] *= to_matrix(vectors)
        # cumsum adds left to right, which matches the scorer's floating-point rounding.
        return pa.array(terms.cumsum(axis=1)[:, -1])

    return fold_margin(vector_to_array("inputs"), "fold")


def solve_linear(
    folded: DataFrame,
    problems: Sequence[LinearProblem],
    losses: Sequence[SoftHinge] = LOG_LOSS,
) -> np.ndarray:
    """Return one row per problem: the optimal weights under the last loss, followed by the intercept.

    Large datasets are warm-started on a sample. The final solution always uses all rows.
    """
    summary = Summarizer.metrics("count", "mean", "std").summary(F.col("inputs"))
    n_rows, *moments = folded.select(summary).first()[0]
    mean, std = (vector.toArray() for vector in moments)
    scale = np.where(std > 0, std, 1.0)
    df = folded.select(
        "is_duplicate", "fold", vector_to_array("inputs").alias("inputs")
    )

    # Optimise on standardised inputs, with the penalties rescaled to match.
    def build_design(inputs: pa.Array) -> np.ndarray:
        return np.column_stack(
            [(to_matrix(inputs) - mean) / scale, np.ones(len(inputs))]
        )

    penalty_scale = np.append(1 / scale, 0.0)
    l1 = np.outer([p.alpha * p.l1_ratio for p in problems], penalty_scale)
    l2 = np.outer([p.alpha * (1 - p.l1_ratio) for p in problems], penalty_scale**2)
    held_out = np.array([p.held_out_fold for p in problems])
    chunk_size = max(1, _HESSIAN_ENTRIES_PER_PASS // len(penalty_scale) ** 2)

    def evaluate(
        data: CachedBatches, loss: SoftHinge, indices: np.ndarray, coefs: np.ndarray
    ):
        chunks = [
            slice(start, start + chunk_size)
            for start in range(0, len(indices), chunk_size)
        ]
        results = [
            _compute_loss_derivatives(
                data, build_design, loss, coefs[s], held_out[indices[s]]
            )
            for s in chunks
        ]
        return tuple(np.concatenate(values) for values in zip(*results, strict=True))

    def optimise(
        data: CachedBatches, stages: Sequence[SoftHinge], coefs: np.ndarray
    ) -> np.ndarray:
        for loss in stages:
            coefs = minimise(
                partial(evaluate, data, loss), coefs, l1, l2, loss.tolerance
            )
        return coefs

    solutions, initial = None, np.zeros_like(l1)
    with CachedBatches.of(coalesce_small_partitions(df, n_rows)) as full_data:
        if sample := full_data.thinned(n_rows):
            # A sample that misses a rare class can give a warm start that fails to converge.
            with sample, suppress(ConvergenceError):
                warm_start = optimise(
                    sample,
                    [replace(loss, tolerance=_COARSE_TOLERANCE) for loss in losses],
                    initial,
                )
                solutions = optimise(full_data, losses[-1:], warm_start)
        if solutions is None:
            solutions = optimise(full_data, losses, initial)
    weights = solutions[:, :-1] / scale
    return np.column_stack([weights, solutions[:, -1] - weights @ mean])


def solve_with_spark_ml(
    folded: DataFrame, problems: Sequence[LinearProblem], losses: Sequence[SoftHinge]
) -> np.ndarray:
    """Like ``solve_linear``, but takes many more passes, each linear in the number of features."""

    def solve(problem: LinearProblem) -> np.ndarray:
        params = {
            **ESTIMATOR_COLUMNS,
            "regParam": problem.alpha,
            "standardization": False,
        }
        if losses == HINGE_LOSS:
            estimator = LinearSVC(**params, maxIter=200)
        else:
            estimator = LogisticRegression(
                **params, elasticNetParam=problem.l1_ratio, maxIter=1000
            )
        model = estimator.fit(folded.filter(F.col("fold") != problem.held_out_fold))
        return np.append(model.coefficients.toArray(), model.intercept)

    return np.array(run_concurrently(folded.sparkSession, solve, problems))


def get_solver(name: str) -> Callable[..., np.ndarray]:
    """Return ``solve_linear`` for ``newton`` or ``solve_with_spark_ml`` for ``spark_ml``."""
    if name not in (NEWTON, SPARK_ML):
        raise ValueError(f"unknown solver {name!r}; choose {NEWTON!r} or {SPARK_ML!r}")
    return solve_linear if name == NEWTON else solve_with_spark_ml


def _margin(coefficients: Column) -> Column:
    return dot(F.array_append(vector_to_array("inputs"), 1.0), coefficients)


def _compute_loss_derivatives(
    data: CachedBatches,
    build_design: Callable[[pa.Array], np.ndarray],
    loss: SoftHinge,
    coefs: np.ndarray,
    held_out: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the mean loss, gradient and Hessian per coefficient vector, excluding its held-out fold."""
    n_problems, dim = coefs.shape

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return the row count and the summed loss, gradient and Hessian for each problem."""
        sums = np.zeros((n_problems, 2 + dim))
        hessians = np.zeros((n_problems, dim, dim))
        for batch in batches:
            inputs = build_design(batch["inputs"])
            labels = batch["is_duplicate"].to_numpy()
            is_train = batch["fold"].to_numpy() != held_out[:, None]
            z = (coefs @ inputs.T - loss.gap * (2 * labels - 1)) / loss.softness
            softplus = np.logaddexp(0, z)
            probs = np.exp(z - softplus)
            losses = loss.softness * (softplus - labels * z) * is_train
            residuals = (probs - labels) * is_train
            sums += np.column_stack(
                [is_train.sum(axis=1), losses.sum(axis=1), residuals @ inputs]
            )
            for hessian, curvature in zip(
                hessians, probs * (1 - probs) * is_train / loss.softness, strict=True
            ):
                # Skip rows far from the hinge point: their curvature is lost to floating-point rounding.
                active_rows = np.flatnonzero(
                    curvature > np.finfo(float).eps * curvature.max()
                )
                x = inputs.take(active_rows, axis=0)
                x *= np.sqrt(curvature.take(active_rows))[:, None]
                hessian += x.T @ x
        return np.hstack([sums, pack_upper_triangle(hessians)])

    sums = data.sum(sum_batches).reshape(n_problems, -1)
    means = sums[:, 1:] / sums[:, :1]
    return (
        means[:, 0],
        means[:, 1 : 1 + dim],
        unpack_upper_triangle(means[:, 1 + dim :], dim),
    )
