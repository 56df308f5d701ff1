"""Sum fixed-size per-partition arrays, such as gradients, with a tree reduction."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwright.functions.vectors import from_matrix, to_matrix

# Maximum number of arrays that any task or the driver receives during the tree reduction.
FAN_IN = 16

_SCHEMA = "position int, values array<double>"


def sum_over_partitions(
    df: DataFrame, aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each partition and sum the flattened results in a deterministic order."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _as_row(
            TaskContext.get().partitionId(), aggregate_fn(batches)
        ).to_batches()

    partials = df.mapInArrow(aggregate_partition, _SCHEMA)
    n_partials = df.rdd.getNumPartitions()
    while n_partials > FAN_IN:
        branches = partials.withColumn("branch", F.floor(F.col("position") / FAN_IN))
        partials = branches.groupBy("branch").applyInArrow(_sum_partials, _SCHEMA)
        n_partials = math.ceil(n_partials / FAN_IN)
    return to_matrix(_sum_partials(partials.toArrow())["values"])[0]


def _as_row(position: int, values: np.ndarray) -> pa.Table:
    row = from_matrix(values.reshape(1, -1).astype(np.float64))
    return pa.table({"position": pa.array([position], pa.int32()), "values": row})


def _sum_partials(partials: pa.Table) -> pa.Table:
    sorted_partials = partials.sort_by("position")
    total = to_matrix(sorted_partials["values"]).sum(axis=0)
    return _as_row(sorted_partials["position"][0].as_py() // FAN_IN, total)
