"""Approximate nearest-neighbour search by collision counting in query-centred hash windows.

Each hash function is a random projection, stored as a sorted array. A vector collides with a
query if its projection falls in a window around the query's. Widening the windows replaces
rehashing with a larger radius ("virtual rehashing"), and only the newly covered entries are
counted. A vector whose collision count reaches a threshold is verified by its exact distance, and
the search ends once k verified vectors lie within the radius (Gan et al., 2012; Huang et al.,
"Query-aware locality-sensitive hashing", 2015). Queries are processed in batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.llm.batches import positions_in_runs
from pairwright.llm.leaders import TopKCandidates, iter_candidate_pairs
from pairwright.llm.tiles import (
    BLOCK_ROWS,
    SHARD_ROWS,
    SearchStrategy,
    filter_finite_vectors,
    search_tiles,
)
from pairwright.operators.cells import squared_distances

# If windows grow by more than this fraction of the arrays, a full recount is faster than an incremental update.
_NARROW_SHARE = 1 / 64


@dataclass(frozen=True)
class CollisionSettings:
    """LSH settings: windows extend ``half_width`` radii each way; ``growth`` is the minimum radius multiplier.

    A true neighbour is found with probability at least ``recall``, regardless of the data.
    """

    n_projections: int = 96
    half_width: float = 1.4
    growth: float = 1.1
    recall: float = 0.95
    seed: int = DEFAULT_SEED

    def min_collisions(self) -> int:
        """Return the highest collision count that a vector within the radius reaches with probability ``recall``."""
        m = self.n_projections
        p = math.erf(self.half_width / math.sqrt(2))
        binomial_cdf = accumulate(
            math.comb(m, n) * p**n * (1 - p) ** (m - n) for n in range(m)
        )
        return max(
            1, sum(probability <= 1 - self.recall for probability in binomial_cdf)
        )


class CollisionIndex:
    """Executor-side index of the sorted projections of one shard's vectors.

    Windows are half-open position ranges, with start and end arrays indexed by query and projection.
    """

    def __init__(self, vectors: np.ndarray, settings: CollisionSettings):
        self._vectors = vectors.astype(np.float64)
        self._settings = settings
        self._threshold = settings.min_collisions()
        rng = np.random.default_rng(settings.seed)
        self._directions = rng.normal(size=(settings.n_projections, vectors.shape[1]))
        self._arrays = self._directions @ self._vectors.T
        self._rows, self._places = np.empty(
            (2, *self._arrays.shape), np.min_scalar_type(len(vectors))
        )
        for values, rows, positions in zip(
            self._arrays, self._rows, self._places, strict=True
        ):
            order = np.argsort(values)
            values[:], rows[:], positions[order] = (
                values[order],
                order,
                np.arange(len(vectors)),
            )
        self._starts = np.arange(settings.n_projections) * len(vectors)
        self._resolution = 1e-12 * np.abs(self._arrays[:, [0, -1]]).max()
        self.n_verified = 0

    def search(
        self, queries: np.ndarray, allowed: np.ndarray, bars: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, row and distance for each query's top ``k`` matches, by distance and then row.

        ``bars`` holds each query's maximum distance, or NaN if unbounded. A bounded query needs only one pass.
        """
        settings = self._settings
        top_k = TopKCandidates(k, bars, np.float64)
        active = np.arange(len(queries))
        centres = queries @ self._directions.T
        is_unverified = allowed
        collisions = np.zeros(allowed.shape, np.min_scalar_type(settings.n_projections))
        left = right = self._find(centres - self._resolution)
        radii = np.where(np.isnan(bars), self._first_radii(centres, left), bars)

        while len(active):
            half_widths = settings.half_width * radii[:, None] + self._resolution
            new_windows = self._find(
                np.stack(
                    [centres - half_widths, np.nextafter(centres + half_widths, np.inf)]
                )
            )
            collisions = self._widen(collisions, (left, right), new_windows)
            is_candidate = is_unverified & (collisions >= self._threshold)
            for active_indices, rows in iter_candidate_pairs(is_candidate):
                query_indices = active[active_indices]
                top_k.offer(
                    query_indices,
                    rows,
                    np.linalg.norm(
                        self._vectors[rows] - queries[query_indices], axis=1
                    ),
                )
                self.n_verified += len(rows)

            is_unverified = is_unverified & ~is_candidate
            max_distances = top_k.worst[active]
            is_active = (max_distances > radii) & is_unverified.any(axis=1)
            # Collision counts grow no faster than the windows, so skip radii at which no vector can qualify.
            required_growth = self._threshold / (collisions * is_unverified).max(
                axis=1, initial=1
            )
            radii = np.minimum(
                radii * np.maximum(settings.growth, required_growth), max_distances
            )
            state = active, centres, is_unverified, collisions, *new_windows, radii
            active, centres, is_unverified, collisions, left, right, radii = (
                array[is_active] for array in state
            )
        return top_k.askers, top_k.rows, top_k.costs

    def _find(self, values: np.ndarray) -> np.ndarray:
        """Count the entries below each value by binary search. The last axis selects the projection."""
        return np.array([*map(np.ndarray.searchsorted, self._arrays, values.T)]).T

    def _first_radii(self, centres: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Estimate initial radii at which a typical window holds a few entries, regardless of data scale."""
        nearby_indices = self._starts + np.minimum(
            positions + 8, len(self._vectors) - 1
        )
        gaps = np.median(np.abs(self._arrays.take(nearby_indices) - centres), axis=1)
        return np.maximum(gaps, self._resolution) / self._settings.half_width

    def _widen(
        self, collisions: np.ndarray, windows: tuple, new_windows: np.ndarray
    ) -> np.ndarray:
        """Return collision counts per query and vector after widening ``windows`` to ``new_windows``."""
        starts = np.hstack(
            [self._starts + new_windows[0], self._starts + windows[1]]
        ).ravel()
        n_added = np.hstack([windows[0] - new_windows[0], new_windows[1] - windows[1]])
        if n_added.sum() > _NARROW_SHARE * len(collisions) * self._rows.size:
            return self._count_inside(*new_windows, np.zeros_like(collisions))
        rows = self._rows.take(
            np.repeat(starts, n_added.ravel()) + positions_in_runs(n_added.ravel())
        )
        query_indices = np.repeat(np.arange(len(collisions)), n_added.sum(axis=1))
        increments = np.bincount(
            query_indices * len(self._vectors) + rows, minlength=collisions.size
        )
        return collisions + increments.reshape(collisions.shape).astype(
            collisions.dtype
        )

    def _count_inside(
        self, left: np.ndarray, right: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        starts, widths = (
            array.T[:, :, None].astype(self._places.dtype)
            for array in (left, right - left)
        )
        for positions, start, width in zip(self._places, starts, widths, strict=True):
            # Positions are unsigned, so those before the window start wrap around and exceed any width.
            counts += (positions - start < width).view(np.uint8)
        return counts


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: CollisionSettings = CollisionSettings(),
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is indexed.
    The score is the exact Euclidean distance in double precision, with ties broken by the smaller id.
    A query never matches its own id, and returns all candidates if there are fewer than ``k``.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate ids count once,
    and the result is empty if either input is empty.
    """
    if settings.growth <= 1 or not 0 < settings.recall < 1:
        raise ValueError("growth must exceed 1, and recall must lie between 0 and 1")

    def filter_valid(df: DataFrame) -> DataFrame:
        return filter_finite_vectors(df).filter(F.exists("embedding", lambda x: x != 0))

    def build_index(shard: np.ndarray):
        return partial(CollisionIndex(shard, settings).search, k=k)

    strategy = SearchStrategy(
        build_index, _may_contain_neighbours, "double", highest_first=False
    )
    return search_tiles(
        filter_valid(vectors),
        filter_valid(queries),
        strategy,
        k,
        shard_rows,
        block_rows,
    )


def _may_contain_neighbours(
    queries: np.ndarray, bars: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Test which balls may contain a neighbour using the triangle inequality, allowing for rounding error."""
    tolerance = 1e-6 * (
        np.linalg.norm(queries, axis=1)[:, None]
        + np.linalg.norm(centres, axis=1)
        + radii
    )
    return squared_distances(queries, centres) <= (bars + radii + tolerance) ** 2
