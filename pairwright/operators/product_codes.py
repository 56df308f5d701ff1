"""Compress unit vectors with product quantisation to estimate cosine similarity from lookup tables.

Each vector is its cell's centroid plus a residual. The residual is split into subvectors, each encoded
as the index of the nearest of up to 256 codewords (Jégou, Douze and Schmid, "Product quantization
for nearest neighbor search", 2011). Each vector also stores a bias correction factor and the
standard error of its estimates (based on Gao and Long, "RaBitQ", 2024).
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np

from pairwright.operators.cells import CoarseQuantiser, squared_distances

MAX_CODEWORDS = 256

_ROWS_PER_CODEWORD = 16
# Centroids, codewords and queries are multiples of 1 / _GRID. This makes their dot products exact in
# single precision, so estimates do not depend on how queries are batched in a matrix multiplication.
_GRID = 1024


@dataclass(frozen=True)
class ProductQuantiser:
    """A coarse quantiser (``cells``) and codebooks (``words``) indexed by subvector, codeword and dimension."""

    cells: CoarseQuantiser
    words: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, subvector_dim: int, seed: int
    ) -> ProductQuantiser:
        """Fit the coarse quantiser on a sample of unit vectors, then the codebooks on the residuals."""
        rng = np.random.default_rng(seed)
        cells = CoarseQuantiser(
            tuple(map(on_grid, CoarseQuantiser.fit(sample, n_cells, rng).centres))
        )
        subsample = rng.permutation(sample)[: 2 * _ROWS_PER_CODEWORD * MAX_CODEWORDS]
        residuals = _parts(
            subsample - cells.centres_of(cells.nearest(subsample, 1)[:, 0]),
            subvector_dim,
        )
        n_codewords = min(MAX_CODEWORDS, math.ceil(len(subsample) / _ROWS_PER_CODEWORD))
        codebooks = [
            CoarseQuantiser.fit(subvectors, n_codewords, rng).centres[0]
            for subvectors in residuals
        ]
        return cls(cells, on_grid(np.array(codebooks)))

    @classmethod
    def from_bytes(cls, data: bytes) -> ProductQuantiser:
        """Deserialise a quantiser written by ``to_bytes``."""
        codebooks, *centroids = (
            scaled / _GRID for scaled in np.load(io.BytesIO(data)).values()
        )
        return cls(CoarseQuantiser(tuple(centroids)), codebooks)

    def to_bytes(self) -> bytes:
        """Serialise the codebooks and centroids losslessly."""
        buffer = io.BytesIO()
        arrays = (self.words, *self.cells.centres)
        np.savez_compressed(
            buffer, *((_GRID * values).astype(np.int16) for values in arrays)
        )
        return buffer.getvalue()

    def encode(
        self, vectors: np.ndarray, cell_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each unit vector's code, bias correction factor for ``products`` and resulting standard error."""
        centroids, (n, dim) = self.cells.centres_of(cell_ids), vectors.shape
        subspaces = zip(
            _parts(vectors - centroids, self.words.shape[2]), self.words, strict=True
        )
        codes = np.column_stack(
            [squared_distances(x, codebook).argmin(axis=1) for x, codebook in subspaces]
        )
        decoded = (
            centroids
            + self.words[np.arange(len(self.words)), codes].reshape(n, -1)[:, :dim]
        )
        factors = np.round(1 / np.maximum((vectors * decoded).sum(axis=1), 0.1), 2)
        errors = (
            np.linalg.norm(factors[:, None] * decoded - vectors, axis=1)
            / math.sqrt(dim)
            + 1 / _GRID
        )
        return (
            codes.astype(np.uint8),
            factors.astype(np.float32),
            np.round(errors, 3).astype(np.float32),
        )

    def products(
        self, queries: np.ndarray, cell_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return dot products of ``on_grid``-rounded queries (rows) with a cell's encoded vectors (columns)."""
        subvectors = _parts(queries, self.words.shape[2])
        lookup_tables = self.words.astype(np.float32) @ subvectors.transpose(
            0, 2, 1
        ).astype(np.float32)
        sums = np.tile(
            (queries @ self.cells.centres_of(np.array(cell_id))).astype(np.float32),
            (len(codes), 1),
        )
        for lookup_table, codeword_ids in zip(lookup_tables, codes.T, strict=True):
            sums += lookup_table[codeword_ids]
        return sums.T


def on_grid(values: np.ndarray) -> np.ndarray:
    """Round values to multiples of ``1 / _GRID`` so that dot products are exact."""
    return np.rint(values * _GRID) / _GRID


def _parts(vectors: np.ndarray, subvector_dim: int) -> np.ndarray:
    """Split vectors into an array indexed by subvector, vector and dimension, zero-padding the last subvector."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % subvector_dim)])
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, subvector_dim).transpose(1, 0, 2)
    )
