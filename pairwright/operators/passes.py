"""Cache training data as Arrow batches for repeated passes in Python tasks.

Converting wide rows to Arrow costs more than most passes over them. The rows are therefore converted
once and the batches cached as an RDD, so later passes skip both conversion and query planning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from pairwright.operators.reduction import FAN_IN

# Sample size for warm-starting a convex fit on inputs at least ``MIN_DOWNSAMPLING_FACTOR`` times as large.
ROUGH_FIT_ROWS = 50_000
MIN_DOWNSAMPLING_FACTOR = 4


class CachedBatches:
    """Context manager that caches Arrow batches on the executors. Lost partitions are recomputed."""

    def __init__(self, batches: RDD):
        self._batches = batches

    @classmethod
    def of(cls, df: DataFrame) -> CachedBatches:
        """Convert a DataFrame to the batches ``mapInArrow`` would receive, preserving partitions and order."""

        def serialise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [[b"".join([batch.schema.serialize(), batch.serialize()])]],
                    ["batch"],
                )

        serialised_df = df.mapInArrow(serialise_batches, "batch binary")
        return cls(
            serialised_df.rdd.map(
                lambda row: pa.ipc.open_stream(row.batch).read_next_batch()
            )
        )

    def __enter__(self) -> CachedBatches:
        # The JVM only holds bytes; other storage levels would compress them and decompress on every pass.
        self._batches.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exc_info) -> None:
        self._batches.unpersist()

    def thinned(self, n_rows: int) -> CachedBatches | None:
        """Sample about ``ROUGH_FIT_ROWS`` rows reproducibly, or return None if ``n_rows`` is too small."""
        if n_rows < MIN_DOWNSAMPLING_FACTOR * ROUGH_FIT_ROWS:
            return None
        fraction = ROUGH_FIT_ROWS / n_rows

        def sample_partition(
            partition_id: int, batches: Iterator[pa.RecordBatch]
        ) -> list[pa.RecordBatch]:
            rng = np.random.default_rng(partition_id)
            sampled = [
                batch.filter(rng.random(len(batch)) < fraction) for batch in batches
            ]
            return (
                pa.Table.from_batches(sampled).combine_chunks().to_batches()
                if any(map(len, sampled))
                else []
            )

        return CachedBatches(self._batches.mapPartitionsWithIndex(sample_partition))

    def sum(
        self, aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
    ) -> np.ndarray:
        """Sum per-partition results, matching the output and summation order of ``sum_over_partitions``."""
        partials = self._batches.mapPartitionsWithIndex(
            lambda index, batches: [
                (index, aggregate_fn(batches).ravel().astype(np.float64))
            ]
        )
        while partials.getNumPartitions() > FAN_IN:
            n_branches = math.ceil(partials.getNumPartitions() / FAN_IN)
            branches = partials.partitionBy(n_branches, lambda index: index // FAN_IN)
            partials = branches.mapPartitionsWithIndex(
                lambda index, items: [(index, _sum_partials(items))]
            )
        return _sum_partials(partials.collect())


def _sum_partials(partials: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(values for _, values in sorted(partials, key=lambda partial: partial[0]))
