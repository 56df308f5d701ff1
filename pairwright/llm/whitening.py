"""Whiten embeddings using shifted CholeskyQR (Fukaya et al., 2020).

Forming a covariance matrix squares the condition number, which loses low-variance directions.
Instead, each pass aggregates the Gram matrix of rows that earlier passes have already orthogonalised by
triangular solves, and computes its Cholesky factor. A small diagonal shift prevents breakdown while the
Gram matrix is nearly singular. The product of the factors is the R of a QR decomposition of the centred
rows, and its singular vectors are the components. Executors only return d x d matrices, where d is the
embedding dimension.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.vectors import from_matrix, to_matrix
from pairwright.operators.reduction import sum_over_partitions
from pairwright.sources.storage import stage_table

# Full-rank input needs at most three passes; rank-deficient input is shifted on every pass.
MAX_PASSES = 4

_MACHINE_EPSILON = np.finfo(float).eps
# Singular values below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Centre:
    """A mean stored as a reference row plus an ``offset``, to preserve precision when the mean is large."""

    origin: np.ndarray
    offset: np.ndarray

    def subtract(self, vectors: pa.Array) -> np.ndarray:
        """Return the mean-centred vectors as a matrix. Runs on executors."""
        return (
            to_matrix(vectors).reshape(len(vectors), len(self.origin))
            - self.origin
            - self.offset
        )


@dataclass(frozen=True)
class Whitening:
    """Unit-norm ``components`` (rows) and their descending population ``variances``, fitted on ``n`` vectors."""

    n: int
    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def width(self) -> int:
        """The dimension of the input vectors."""
        return self.components.shape[1]

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: pa.Array) -> np.ndarray:
        """Return the whitened vectors as a matrix. Runs on executors."""
        return self.centre.subtract(vectors) @ (
            self.components.T / np.sqrt(self.variances)
        )


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Stage the distinct valid ``embedding`` values for multi-pass fitting, so duplicates add no weight.

    A vector is invalid if it is null, contains a null or non-finite element, or does not have the most
    common dimension. Ties between dimensions are broken in favour of the larger.
    """
    vector = F.col("embedding")
    distinct_df = stage_table(df.select(vector).filter(is_finite(vector)).distinct())
    dim_counts = distinct_df.groupBy(F.size(vector).alias("width")).count()
    most_common = dim_counts.orderBy(F.desc("count"), F.desc("width")).first()
    return (
        distinct_df.filter(F.size(vector) == most_common.width)
        if most_common
        else distinct_df
    )


def fit_whitening(vectors: DataFrame, n_components: int | None = None) -> Whitening:
    """Fit a whitening transform on the full output of ``deduplicate_vectors``, keeping at most ``n_components``.

    Zero-variance directions cannot be whitened and are dropped, so fewer than two vectors give no components.
    Each component's largest-magnitude element is positive; tied variances get an arbitrary orthogonal basis.
    """
    n_rows, min_vector = vectors.agg(F.count("*"), F.min("embedding")).first()
    origin = np.array(min_vector or [], float)
    centre = Centre(origin, np.zeros_like(origin))
    if n_rows < 2:
        return Whitening(n_rows, centre, np.empty((0, len(origin))), np.empty(0), 0.0)
    offset = (
        _sum_over_batches(
            vectors, lambda batch: centre.subtract(batch).sum(axis=0), origin.shape
        )
        / n_rows
    )
    centre = Centre(origin, offset)

    _, singular_values, components = np.linalg.svd(
        compute_r_factor(vectors, centre, n_rows)
    )
    components *= np.sign(
        np.take_along_axis(components, np.abs(components).argmax(1, keepdims=True), 1)
    )
    top_indices = np.flatnonzero(
        singular_values > _RANK_TOLERANCE * singular_values[0]
    )[:n_components]
    variances = singular_values**2 / n_rows
    return Whitening(
        n_rows,
        centre,
        components[top_indices],
        variances[top_indices],
        float(variances.sum()),
    )


def compute_r_factor(vectors: DataFrame, centre: Centre, n_rows: int) -> np.ndarray:
    """Compute the upper triangular factor R of the QR decomposition of the ``n_rows`` centred vectors."""
    factors, identity = [], np.eye(len(centre.origin))
    for _ in range(MAX_PASSES):
        gram = _compute_gram_matrix(
            vectors,
            lambda batch: _solve_triangular_factors(centre.subtract(batch), factors),
            len(identity),
        )
        shift = (
            11
            * len(gram)
            * (math.sqrt(n_rows) + len(gram) + 1)
            * _MACHINE_EPSILON
            * np.linalg.norm(gram, 2)
        )
        needs_shift = not factors or np.linalg.eigvalsh(gram)[0] <= shift
        factors.append(
            np.linalg.cholesky(gram + needs_shift * shift * identity, upper=True)
        )
        # An unshifted pass over nearly orthonormal columns makes them orthonormal to machine precision.
        if not needs_shift and np.linalg.norm(gram - identity, 2) < 0.5:
            break
    return reduce(np.matmul, reversed(factors))


def with_whitened(df: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``: the centred ``embedding`` projected onto each component and scaled to unit variance.

    The result is null if the vector is null, contains a null or non-finite element, or does not match the
    model's dimension. All rows (including duplicates) and columns are preserved, but an existing
    ``whitened`` is overwritten. Empty input gives empty output.
    """

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        indices = pa.array(np.cumsum(~is_null) - 1, mask=is_null)
        return from_matrix(model.apply(vectors.drop_null())).take(indices)

    vector = F.col("embedding")
    is_valid = is_finite(vector) & (F.size(vector) == model.width)
    return df.withColumn("whitened", whiten(F.when(is_valid, vector)))


def measure_whitening_error(vectors: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute deviation of the training vectors' whitened covariance from the identity."""
    k = len(model.variances)
    return (
        float(
            np.abs(
                _compute_gram_matrix(vectors, model.apply, k) / model.n - np.eye(k)
            ).max()
        )
        if k
        else 0.0
    )


def exact_squared_deviation(vector: Column, vectors: DataFrame, n_rows: int) -> Column:
    """Return ``n_rows**2`` times the squared distance from the mean of the ``n_rows`` integer ``vectors``.

    The result is an exact integer, or null if it overflows 64 bits.
    """

    def square_deviation(x: Column, mean: Column) -> Column:
        deviation = F.try_subtract(
            F.try_multiply(F.try_subtract(x, mean[0]), F.lit(n_rows)), mean[1]
        )
        return F.try_multiply(deviation, deviation)

    exploded_df = vectors.select(F.posexplode("embedding"))
    sums = (
        exploded_df.groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28,0)")))
        .collect()
    )
    # Store each mean as a quotient and remainder, so intermediate values overflow only if the result does.
    means_json = json.dumps([divmod(int(total), n_rows) for _, total in sorted(sums)])
    squares = F.zip_with(
        vector, F.from_json(F.lit(means_json), "array<array<long>>"), square_deviation
    )
    return F.aggregate(squares, F.lit(0).cast("long"), F.try_add)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite numbers. The result is never null."""
    values = F.array_append(vector.cast("array<double>"), 0.0)
    # NaN sorts above infinity, and array_contains returns null if there is no match and any element is null.
    return F.coalesce(
        (F.array_max(values) < math.inf) & ~F.array_contains(values, -math.inf),
        F.lit(False),
    )


def _solve_triangular_factors(
    matrix: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    """Right-divide the matrix by each upper triangular factor, using substitution instead of an inverse."""
    columns = matrix.T.copy()
    for factor in factors:
        for j, column in enumerate(columns):
            column -= factor[:j, j] @ columns[:j]
            column /= factor[j, j]
    return columns.T


def _compute_gram_matrix(
    vectors: DataFrame, transform: Callable[[pa.Array], np.ndarray], dim: int
) -> np.ndarray:
    def compute_batch_gram(batch: pa.Array) -> np.ndarray:
        matrix = transform(batch)
        return matrix.T @ matrix

    return _sum_over_batches(vectors, compute_batch_gram, (dim, dim))


def _sum_over_batches(
    vectors: DataFrame, batch_fn: Callable[[pa.Array], np.ndarray], shape: tuple
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((batch_fn(batch["embedding"]) for batch in batches), np.zeros(shape))

    return sum_over_partitions(vectors, sum_partition).reshape(shape)
