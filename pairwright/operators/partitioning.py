"""Utilities for partition sizing and concurrent job execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.sources.storage import materialise

# Smaller training tasks are dominated by overhead; larger ones put memory pressure on the executor.
MIN_TRAINING_TASK_ROWS = 4_000
MAX_TRAINING_TASK_ROWS = 250_000
DEFAULT_TRAINING_SHARDS = 8
CONCURRENT_JOBS = 8


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame, has_key: bool = True) -> DataFrame:
    """Repartition a scan of a few small files so expensive per-row work does not run in a single task.

    Partitions by the first column so that a later join on it avoids a shuffle. Pass ``has_key=False``
    to use round-robin if that column is not unique. Inputs with enough parallelism are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > n_cores or len(df.inputFiles()) >= n_cores:
        return df
    return (
        df.repartition(n_cores, df.columns[0]) if has_key else df.repartition(n_cores)
    )


def materialise_for_training(
    df: DataFrame, key: str, n_shards: int | None = None
) -> DataFrame:
    """Materialise rows in a pseudorandom layout determined only by their keys and ``n_shards``.

    Training samples by partition and row position, so this makes it reproducible across clusters
    and task retries. By default, the rows are counted first and ``DEFAULT_TRAINING_SHARDS`` is
    adjusted as needed to keep each shard within the per-task row limits.
    """
    if n_shards is None:
        n_rows = df.count()
        min_shards = math.ceil(n_rows / MAX_TRAINING_TASK_ROWS)
        max_shards = math.ceil(n_rows / MIN_TRAINING_TASK_ROWS)
        n_shards = max(1, min_shards, min(DEFAULT_TRAINING_SHARDS, max_shards))
    return materialise(
        df.repartition(n_shards, key).sortWithinPartitions(F.xxhash64(key))
    )


def coalesce_small_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce undersized partitions when there are more partitions than cores.

    Fitting launches one task per partition on every pass, so task overhead would otherwise dominate.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(
            n_cores, DEFAULT_TRAINING_SHARDS, math.ceil(n_rows / MIN_TRAINING_TASK_ROWS)
        )
    )


def coalesce_for_concurrent_jobs(df: DataFrame, n_jobs: int) -> DataFrame:
    """Coalesce a materialised DataFrame for use by ``n_jobs`` concurrent training jobs.

    Total parallelism stays the same as for a single job, and each job shuffles proportionally less.
    """
    min_partitions = math.ceil(df.count() / MAX_TRAINING_TASK_ROWS)
    return df.coalesce(
        max(1, min_partitions, math.ceil(df.rdd.getNumPartitions() / n_jobs))
    )


def run_concurrently(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Run ``job`` for each argument in a thread pool to reduce executor idle time."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
        return [future.result() for future in futures]
