"""Ranks and running totals over groups of any size.

A plain window sorts a whole group in one task. Here rows are first range-partitioned into slices and
each slice is summed. A row's running total is the sum of earlier slices plus its running total
within its own slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED, random_bits
from pairwright.operators.partitioning import shuffle_parallelism
from pairwright.sources.storage import materialise

_SLICES_PER_TASK = 16


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``before``, the summed weight of the group's preceding rows, and the group's ``total``.

    ``group_cols`` must be non-null and ``order_col`` unique within a group. Without a weight,
    ``before`` is the row's zero-based rank.
    """
    sliced = df.repartitionByRange(*group_cols, order_col).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialise to give both downstream reads the same partitions.
    return _add_totals(
        materialise(sliced),
        group_cols,
        order_col,
        F.lit(1) if weight is None else weight,
    )


def with_random_position(
    df: DataFrame, key: str = "id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``position``: a random permutation of 0 to n-1 that depends only on the keys and the seed."""
    slice_bits = (_SLICES_PER_TASK * shuffle_parallelism(df.sparkSession)).bit_length()
    randomised = df.withColumn("_draw", random_bits(seed, "shuffle", key))
    sliced = randomised.withColumn("_slice", F.shiftright("_draw", 64 - slice_bits))
    ranked = _add_totals(sliced, [], "_draw", F.lit(1))
    return ranked.select(*df.columns, F.col("before").alias("position"))


def top_n(
    df: DataFrame, n: int, *order_cols: Column | str, place: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows in sort order, numbered from 1. Each task keeps only its local top ``n``."""
    return with_row_number(df.orderBy(*order_cols).limit(n), *order_cols, place=place)


def with_row_number(
    df: DataFrame, *order_cols: Column | str, place: str = "place"
) -> DataFrame:
    """Add a one-based row number. This runs in a single task, so the row count must be bounded."""
    return df.withColumn(place, F.row_number().over(Window.orderBy(*order_cols)))


def newest(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the highest version per key, using map-side aggregation. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("winner")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "winner.*")


def _add_totals(
    sliced: DataFrame, group_cols: Sequence[str], order_col: str, weight: Column
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    slice_totals = sliced.groupBy(*group_cols, "_slice").agg(
        F.sum(weight).alias("_weight")
    )
    offsets = slice_totals.select(
        *group_cols,
        "_slice",
        (
            F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight")
        ).alias("before"),
        F.sum("_weight").over(group_window).alias("total"),
    )
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(order_col)
    running_total = F.sum(weight).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # A shuffle hash join leaves the rows partitioned by slice, so the window needs no extra shuffle.
    joined = sliced.join(offsets.hint("shuffle_hash"), [*group_cols, "_slice"])
    return joined.withColumn("before", F.col("before") + running_total - weight).drop(
        "_slice"
    )
