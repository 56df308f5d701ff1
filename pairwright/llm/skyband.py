"""Compute the k-skyband to prune rows before a top-k ranking, without knowing the scoring function.

One row dominates another if it is no worse on two measures and comes earlier in a tie-breaking order.
It then ranks higher under any score that is monotonic in both measures, so a row with k dominators
cannot be in the top k (Papadias et al., "Progressive skyline computation in database systems", 2005).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial skybands are merged in a tree; each task receives at most this many per group.
FAN_IN = 256

_ROWS_PER_CHUNK = 2_048
_COMPARISONS_PER_CHUNK = 1 << 22


def skyband(
    df: DataFrame, by: Sequence[str], high: str, low: str, order: str, k: int
) -> DataFrame:
    """Return the rows dominated by fewer than ``k`` rows in their ``by`` group.

    A dominator has an equal or greater ``high``, an equal or smaller ``low``, and a smaller ``order``.
    These columns must be non-null, and ``order`` must be unique within a group. Each partition is first
    reduced to its local skyband, so only those rows are shuffled, regardless of group size.
    """

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, accumulator = None, None
        for batch in batches:
            for chunk in _slice_by_group(batch, by):
                key = [chunk[name][0] for name in by]
                if key != current_key:
                    current_key = key
                    accumulator = SkybandAccumulator(k)
                yield chunk.filter(
                    accumulator.admit(
                        np.stack([chunk[high].to_numpy(), chunk[low].to_numpy()])
                    )
                )

    def compute_local_skybands(input_df: DataFrame) -> DataFrame:
        return input_df.sortWithinPartitions(*by, order).mapInArrow(
            filter_partition, input_df.schema
        )

    n_bands = df.rdd.getNumPartitions()
    candidates_df = compute_local_skybands(
        df.withColumn("_band", F.spark_partition_id())
    )
    while n_bands > FAN_IN:
        merged_df = candidates_df.withColumn("_band", F.floor(F.col("_band") / FAN_IN))
        candidates_df = compute_local_skybands(merged_df.repartition(*by, "_band"))
        n_bands = math.ceil(n_bands / FAN_IN)
    return compute_local_skybands(candidates_df.drop("_band").repartition(*by))


class SkybandAccumulator:
    """Executor-side skyband state for one group, whose rows must arrive in tie-breaking order.

    Dominance is transitive, so a row with k dominators also has k among the retained rows. Only the
    distinct measure pairs of those rows are stored, each with its row count.
    """

    def __init__(self, k: int):
        self._k = k
        self._points = np.empty((2, 0), np.int64)
        self._weights = np.empty(0)

    def admit(self, points: np.ndarray) -> np.ndarray:
        """Process the next rows, one (high, low) column each, and return a mask of those in the skyband."""
        distinct, inverse = _deduplicate_points(points)
        prior_dominators = _count_dominators(distinct, self._points, self._weights)[
            inverse
        ]
        candidates = np.flatnonzero(prior_dominators < self._k)
        chunk_dominators = np.tril(
            _dominance_matrix(points[:, candidates], points[:, candidates]), -1
        ).sum(axis=1)
        in_skyband = np.zeros(points.shape[1], bool)
        in_skyband[candidates] = (
            prior_dominators[candidates] + chunk_dominators < self._k
        )

        self._points, inverse = _deduplicate_points(
            np.hstack([self._points, points[:, in_skyband]])
        )
        self._weights = np.bincount(
            inverse, np.append(self._weights, np.ones(in_skyband.sum()))
        )
        return in_skyband


def _slice_by_group(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split the batch into bounded slices that each contain a single group."""
    is_start = np.arange(len(batch)) % _ROWS_PER_CHUNK == 0
    for name in by:
        is_start[1:] |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return (
        batch[start:end]
        for start, end in pairwise([*np.flatnonzero(is_start), len(batch)])
    )


def _deduplicate_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``points`` and each input column's index into them."""
    (_, high), (unique_lows, low) = (
        np.unique(measure, return_inverse=True) for measure in points
    )
    _, first_indices, inverse = np.unique(
        high * len(unique_lows) + low, return_index=True, return_inverse=True
    )
    return points[:, first_indices], inverse


def _dominance_matrix(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (others[0] >= points[0, :, None]) & (others[1] <= points[1, :, None])


def _count_dominators(
    points: np.ndarray, others: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    n_chunks = 1 + points.shape[1] * others.shape[1] // _COMPARISONS_PER_CHUNK
    return np.concatenate(
        [
            _dominance_matrix(chunk, others) @ weights
            for chunk in np.array_split(points, n_chunks, 1)
        ]
    )
