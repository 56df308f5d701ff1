"""Vector arithmetic on array columns. Results are in double precision."""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_NORM = 1e-12


def is_valid_vector(vector: Column, dim: int) -> Column:
    """Check that a float vector has exactly ``dim`` values, all finite. Never returns null."""
    infinity = F.lit(float("inf")).cast("float")
    # NaN sorts above infinity, and array_contains returns null if there is no match and any element is null.
    is_finite = (F.array_max(vector) < infinity) & ~F.array_contains(vector, -infinity)
    return F.coalesce((F.size(vector) == dim) & is_finite, F.lit(False))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def cosine(left: Column, right: Column, norm_product: Column | None = None) -> Column:
    """Return the cosine similarity: 0 if either vector is all zeros, null if either is null.

    ``norm_product`` is the precomputed product of the two norms, if available.
    """
    similarity = F.try_divide(
        dot(left, right),
        norm(left) * norm(right) if norm_product is None else norm_product,
    )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.coalesce(similarity, F.lit(0.0))
    )


def l2_normalise(vector: Column, l2_norm: Column) -> Column:
    """Divide a vector by its L2 norm, leaving zero vectors unchanged."""
    return F.transform(vector, lambda x: x / F.greatest(l2_norm, F.lit(_MIN_NORM)))


def build_pair_features(left: Column, right: Column, n_blocks: int = 4) -> Column:
    """Concatenate the first ``n_blocks`` of ``u``, ``v``, ``|u - v|`` and ``u * v`` into a feature vector."""
    if n_blocks not in (2, 3, 4):
        raise ValueError(f"a composed vector has 2, 3 or 4 blocks, not {n_blocks}")
    difference = F.zip_with(left, right, lambda x, y: F.abs(x - y))
    product = F.zip_with(left, right, lambda x, y: x * y)
    return F.concat(*(left, right, difference, product)[:n_blocks])


def array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles, sent to the JVM as a single JSON string."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix, one vector per row. Runs on executors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors. Runs on executors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_upper_triangle(symmetric: np.ndarray) -> np.ndarray:
    """Flatten the upper triangles of symmetric matrices so tasks do not send redundant entries."""
    return symmetric[..., *np.triu_indices(symmetric.shape[-1])]


def unpack_upper_triangle(packed: np.ndarray, dim: int) -> np.ndarray:
    """Rebuild symmetric matrices from the output of ``pack_upper_triangle``."""
    symmetric, (rows, columns) = np.empty(
        (*packed.shape[:-1], dim, dim)
    ), np.triu_indices(dim)
    symmetric[..., rows, columns] = symmetric[..., columns, rows] = packed
    return symmetric
