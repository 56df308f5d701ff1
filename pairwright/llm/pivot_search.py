"""Exact top-k inner product search over quantised vectors, using pivot-based pruning.

Each shard stores the distances from all its vectors to a set of pivots. By the triangle inequality,
the largest |d(q, p) - d(x, p)| over the pivots is a lower bound on d(q, x), and since
2 <q, x> = |q|^2 + |x|^2 - d(q, x)^2, this gives an upper bound on the score. Candidates are scored in
descending order of their bounds, in growing batches, until no remaining candidate can reach the k-th
score (after Micó, Oncina and Vidal, 1994). Each step is vectorised across queries.

Pruning depends on the data: it removes most candidates if the vectors are clustered or have low intrinsic
dimensionality, and few if they are spread evenly over many dimensions. The result is exact either way.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.llm.leaders import TopKCandidates, iter_candidate_pairs
from pairwright.llm.tiles import (
    BLOCK_ROWS,
    SHARD_ROWS,
    SearchStrategy,
    filter_finite_vectors,
    search_tiles,
)

# If the product of two norms is below this limit, so is every partial sum of the inner product.
_MAX_EXACT_DOUBLE = 2.0**52
# Scores saturate at this magnitude during the search. A saturated score must never be returned.
_LONG_MAX = 2**63 - 1
# Bounds are relaxed by this fraction of the distances involved, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-6
_INITIAL_CANDIDATES = 32
_BATCH_GROWTH = 8
# If more than this fraction of all pairs needs scoring, one matrix product is faster than gathering their vectors.
_SPARSE_SHARE = 1 / 32


class PivotTable:
    """Executor-side index of one shard of integer vectors and their distances to well-separated pivots."""

    def __init__(self, vectors: np.ndarray, n_pivots: int):
        self._vectors = points = vectors.astype(np.float64)
        self._squared_lengths = _rowwise_dot(points, points)
        pivots = []
        distances = []
        min_distances = self._squared_lengths
        diffs = np.empty_like(points)
        for _ in range(min(n_pivots, len(points))):
            pivots.append(points[min_distances.argmax()])
            np.subtract(points, pivots[-1], out=diffs)
            distances.append(np.sqrt(_rowwise_dot(diffs, diffs)))
            min_distances = (
                np.minimum(min_distances, distances[-1])
                if len(distances) > 1
                else distances[-1]
            )
        # Normalise by the largest norm so that all distances fit in float32.
        self._longest = max(1.0, np.sqrt(self._squared_lengths.max()))
        self._pivots, self._table = np.array(pivots), (
            np.array(distances) / self._longest
        ).astype(np.float32)
        self.n_scored = 0

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product of each (query, vector) pair."""
        pivot_distances = (
            np.linalg.norm(self._pivots[:, None] - queries, axis=2, keepdims=True)
            / self._longest
        )
        pivot_distances = np.minimum(pivot_distances, np.finfo(np.float32).max).astype(
            np.float32
        )
        max_diffs, diffs = np.zeros((2, len(queries), len(self._vectors)), np.float32)
        for vector_distances, query_distances in zip(
            self._table, pivot_distances, strict=True
        ):
            np.subtract(vector_distances, query_distances, out=diffs)
            np.maximum(max_diffs, np.abs(diffs, out=diffs), out=max_diffs)
        squared_norms = _rowwise_dot(queries, queries)[:, None]
        tolerance = _ROUNDING_TOLERANCE * (2 * self._longest + np.sqrt(squared_norms))
        distance_lower_bounds = np.maximum(
            max_diffs.astype(np.float64) * self._longest - tolerance, 0
        )
        return (
            squared_norms
            + 2 * tolerance**2
            + self._squared_lengths
            - distance_lower_bounds**2
        ) / 2

    def search(
        self, queries: np.ndarray, allowed: np.ndarray, bars: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and scores of each query's top ``k``, by descending score, then row.

        ``bars`` holds each query's minimum score, or NaN for no threshold. A threshold allows more pruning.
        """
        bounds = self.score_bounds(queries)
        top_k = TopKCandidates(k, -bars, np.int64)
        sorted_bounds = np.sort(bounds, axis=1)
        is_pending = allowed
        n_candidates = max(k, _INITIAL_CANDIDATES)
        # A candidate whose bound equals the current threshold could still win the tie-break.
        while (is_pending := is_pending & (bounds >= -top_k.worst[:, None])).any():
            batch_mask = is_pending & (
                bounds >= sorted_bounds[:, [max(0, len(self._vectors) - n_candidates)]]
            )
            for query_indices, row_indices in iter_candidate_pairs(
                self._contenders(queries, batch_mask, -top_k.worst)
            ):
                top_k.offer(
                    query_indices,
                    row_indices,
                    -self._exact_scores(queries[query_indices], row_indices),
                )
            self.n_scored += np.count_nonzero(batch_mask)
            is_pending = is_pending & ~batch_mask
            n_candidates = _BATCH_GROWTH * n_candidates
        return top_k.askers, top_k.rows, -top_k.costs

    def _contenders(
        self, queries: np.ndarray, batch_mask: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the mask of pairs to score exactly, prefiltered by approximate score if ``batch_mask`` is dense."""
        if np.count_nonzero(batch_mask) <= _SPARSE_SHARE * batch_mask.size:
            return batch_mask
        tolerance = (
            _ROUNDING_TOLERANCE * self._longest * np.linalg.norm(queries, axis=1)
        )
        # Lower scores saturate at -_LONG_MAX, so a threshold at that value must not prune anything.
        min_scores = np.where(thresholds > -_LONG_MAX, thresholds - tolerance, -np.inf)
        return batch_mask & (queries @ self._vectors.T >= min_scores[:, None])

    def _exact_scores(self, queries: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        vectors = self._vectors[row_indices]
        may_lose_precision = (
            self._squared_lengths[row_indices] * _rowwise_dot(queries, queries)
            >= _MAX_EXACT_DOUBLE**2
        )
        scores = np.where(may_lose_precision, 0, _rowwise_dot(queries, vectors)).astype(
            np.int64
        )
        for i in np.flatnonzero(may_lose_precision):
            product = sum(
                int(x) * int(y) for x, y in zip(vectors[i], queries[i], strict=True)
            )
            scores[i] = max(-_LONG_MAX, min(product, _LONG_MAX))
        return scores


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    n_pivots: int = 32,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's exact top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantised
    to ``floor(scale * x)``, and the score is the integer inner product. Ties go to the smaller id. A
    query never matches its own id, and gets all candidates if there are fewer than ``k``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Zero vectors and vectors
    of any magnitude are supported; an error is raised only if a returned score overflows 64 bits. Only vectors
    of equal dimension are compared. Duplicate ids count once, and empty input produces no rows.
    """
    if n_pivots < 1:
        raise ValueError(f"n_pivots must be at least 1, not {n_pivots}")

    def build_index(shard: np.ndarray):
        return partial(PivotTable(shard, n_pivots).search, k=k)

    strategy = SearchStrategy(
        build_index, _may_contain_neighbours, "long", highest_first=True
    )
    quantised_inputs = quantise(vectors, scale), quantise(queries, scale)
    neighbours = search_tiles(*quantised_inputs, strategy, k, shard_rows, block_rows)
    message = F.format_string(
        "the score of vectors %d and %d does not fit 64 bits", "query_id", "vec_id"
    )
    fits_in_long = F.abs("score") < _LONG_MAX
    return neighbours.withColumn(
        "score", F.when(fits_in_long, F.col("score")).otherwise(F.raise_error(message))
    )


def quantise(df: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` of finite vectors, quantised to integers of any size stored as doubles."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < _MAX_EXACT_DOUBLE, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return filter_finite_vectors(df).withColumn(
        "embedding", F.transform("embedding", quantise_component)
    )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _may_contain_neighbours(
    queries: np.ndarray, bars: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Check whether each shard's score upper bound, <q, centre> + |q| * radius, reaches the query's threshold."""
    padded_radii = radii + _ROUNDING_TOLERANCE * (
        radii + np.linalg.norm(centres, axis=1)
    )
    return (
        queries @ centres.T + np.outer(np.linalg.norm(queries, axis=1), padded_radii)
        >= bars
    )
