"""Partition a vector space into data-dependent cells with roughly equal numbers of vectors.

A cell's centroid is the sum of one k-means centroid from each of a few levels, where every level is
fitted to the residuals of the previous levels (Chen, Guan and Wang, "Approximate nearest neighbor
search by residual vector quantization", 2010). A few thousand centroids per level can therefore
index any number of cells, and can be fitted on a fixed-size sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MAX_CENTRES_PER_LEVEL = 2048
# This sample size is sufficient to fit the centroids.
MAX_KMEANS_ROWS = 16_384

_KMEANS_ITERATIONS = 8
_VALUES_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class CoarseQuantiser:
    """Residual quantiser with one matrix of ``centres`` per level.

    A cell ID is a mixed-radix encoding of its centroid indices. Cells with close IDs tend to be nearby.
    """

    centres: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, rng: np.random.Generator
    ) -> CoarseQuantiser:
        """Fit at least ``n_cells`` cells. Initial centroids are sampled, so dense regions get more."""
        codebooks, residuals = [], sample
        while not codebooks or math.prod(map(len, codebooks)) < n_cells:
            n_centroids = min(
                MAX_CENTRES_PER_LEVEL,
                math.ceil(n_cells / math.prod(map(len, codebooks))),
            )
            centroids = rng.choice(
                residuals, n_centroids, replace=n_centroids > len(sample)
            )
            for _ in range(_KMEANS_ITERATIONS):
                assignments = cls((centroids,)).nearest(residuals, 1)[:, 0]
                for cluster in np.unique(assignments):
                    centroids[cluster] = residuals[assignments == cluster].mean(axis=0)
            codebooks.append(_order_by_proximity(centroids))
            residuals = residuals - centroids[assignments]
        return cls(tuple(codebooks))

    def __len__(self) -> int:
        return math.prod(map(len, self.centres))

    def centres_of(self, cell_ids: np.ndarray) -> np.ndarray:
        """Return the centroids of the given cells."""
        codes = np.unravel_index(cell_ids, tuple(map(len, self.centres)))
        return sum(
            codebook[code] for codebook, code in zip(self.centres, codes, strict=True)
        )

    def nearest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return each vector's ``n`` nearest cells, closest first, using a beam search of width ``n``."""
        chunk_size = max(1, _VALUES_PER_CHUNK // (n * max(self.centres[0].shape)))
        offsets = range(0, len(vectors), chunk_size)
        return np.vstack(
            [
                self._beam_search(vectors[start : start + chunk_size], n)
                for start in offsets
            ]
        )

    def visits_needed(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> int:
        """Return the number of cells to probe per query to reach the target ``recall`` of neighbours."""
        n = 1
        while n < len(self):
            if (self.nearest(queries, n) == self.nearest(neighbours, n)[:, :1]).any(
                axis=1
            ).mean() >= recall:
                return n
            n = math.ceil(1.25 * n)
        return len(self)

    def _beam_search(self, vectors: np.ndarray, n: int) -> np.ndarray:
        rows = np.arange(len(vectors))[:, None]
        cell_ids = np.zeros((len(vectors), 1), np.int64)
        residuals = vectors[:, None]
        for centroids in self.centres:
            flat_residuals = residuals.reshape(-1, vectors.shape[1])
            distances = squared_distances(flat_residuals, centroids).reshape(
                len(rows), -1
            )
            kth = min(n, distances.shape[1]) - 1
            top_n = (
                np.argpartition(distances, kth)[:, :n]
                if kth
                else distances.argmin(1, keepdims=True)
            )
            parents, codes = np.divmod(
                top_n[rows, distances[rows, top_n].argsort()], len(centroids)
            )
            cell_ids = cell_ids[rows, parents] * len(centroids) + codes
            residuals = residuals[rows, parents] - centroids[codes]
        return cell_ids


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each vector (row) to each centroid (column)."""
    return (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order the centroids by recursively bisecting them along their first principal component."""
    if len(centroids) < 3:
        return centroids
    principal_axis = np.linalg.svd(
        centroids - centroids.mean(axis=0), full_matrices=False
    ).Vh[0]
    halves = np.array_split(
        centroids[np.argsort(centroids @ principal_axis, kind="stable")], 2
    )
    return np.vstack([_order_by_proximity(half) for half in halves])
