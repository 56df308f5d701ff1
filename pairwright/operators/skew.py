"""Join and grouping utilities for data with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.operators.partitioning import shuffle_parallelism
from pairwright.sources.storage import materialise

# Keys with more rows than this are salted across multiple join tasks.
ROWS_PER_SLICE = 10_000
# Only the most frequent keys are salted. Every other key accounts for under 0.1% of the rows and is
# joined unsalted, where adaptive query execution can still split skewed partitions.
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_BYTES = 128 * 2**20
BYTES_PER_NARROW_ROW = 64

# Maximum Bloom filter size in 64-bit words. Below this limit, the filter uses 16 bits per key.
_MAX_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class HotKeys:
    """Key values too frequent for a single task, and the number of salt buckets per key."""

    values: tuple = ()
    slices: int = 1


def find_hot_keys(df: DataFrame, *keys: str) -> HotKeys:
    """Detect hot keys by counting values across the key columns with map-side aggregation."""
    return hot_keys_from_counts(
        df.select(F.explode(F.array(*keys)).alias("key")).groupBy("key").count()
    )


def hot_keys_from_counts(counts: DataFrame) -> HotKeys:
    """Return the hot keys from a two-column DataFrame of keys and their row counts."""
    skewed_df = counts.toDF("key", "n").filter(F.col("n") > ROWS_PER_SLICE)
    top_keys = skewed_df.orderBy(F.desc("n")).limit(MAX_HOT_KEYS).collect()
    if not top_keys:
        return HotKeys()
    n_salts = min(
        4 * math.ceil(top_keys[0].n / ROWS_PER_SLICE),
        4 * shuffle_parallelism(counts.sparkSession),
    )
    return HotKeys(tuple(row.key for row in top_keys), n_salts)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a lookup table with few rows per key. Supports inner and left join types.

    Hot keys are salted by hashing ``spread_by``, and only their lookup rows are replicated to every
    salt bucket. Detecting hot keys takes an extra scan of the join key, so pass ``hot`` or
    materialise ``df`` if it is expensive to compute.
    """
    hot = hot or find_hot_keys(df, key)
    if not hot.values:
        return df.join(lookup_df, key, how)
    is_hot = F.col(key).isNull() | F.col(key).isin(*hot.values)
    salt = F.when(is_hot, F.pmod(F.hash(spread_by), hot.slices)).otherwise(0)
    all_salts = explode_blocks(F.when(is_hot, hot.slices).otherwise(1))
    salted_df = df.withColumn("_salt", salt)
    return salted_df.join(
        lookup_df.withColumn("_salt", all_salts), [key, "_salt"], how
    ).drop("_salt")


def join_both_sides(
    pairs: DataFrame,
    lookup_df: DataFrame,
    key: str = "qid",
    *,
    spread_by: str = "id",
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a lookup table on ``<key>1`` and ``<key>2``, adding its columns as ``q1_*`` and ``q2_*``."""
    hot = hot or find_hot_keys(pairs, f"{key}1", f"{key}2")
    for side in (1, 2):
        names = [
            f"{key}{side}" if name == key else f"q{side}_{name}"
            for name in lookup_df.columns
        ]
        pairs = salted_join(
            pairs,
            lookup_df.toDF(*names),
            f"{key}{side}",
            spread_by=spread_by,
            how=how,
            hot=hot,
        )
    return pairs


def fits_broadcast(table_bytes: int) -> bool:
    """Return whether a table of this size is small enough to broadcast."""
    return table_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    table_bytes: int,
    spread_by: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Broadcast ``lookup_df`` if its maximum size, ``table_bytes``, allows; otherwise use a salted join."""
    if fits_broadcast(table_bytes):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, spread_by=spread_by, how=how, hot=hot)


def with_blocks(
    df: DataFrame,
    key: str,
    *,
    spread_by: str,
    block_rows: int,
    count_filter: Column | None = None,
) -> DataFrame:
    """Split each group of a narrow ``key`` column into blocks of about ``block_rows`` rows.

    If given, only rows matching ``count_filter`` count towards the block size. Adds ``n_blocks`` and
    ``block`` columns, so pairwise work within a group can run on block pairs in bounded-size tasks
    without dropping any rows.
    """
    group_size = F.count("*") if count_filter is None else F.count_if(count_filter)
    block_counts = df.groupBy(key).agg(
        F.ceil(group_size / block_rows).cast("int").alias("n_blocks")
    )
    skewed_df = materialise(block_counts.filter(F.col("n_blocks") > 1))
    table_bytes = skewed_df.count() * BYTES_PER_NARROW_ROW
    joined_df = lookup_join(
        df, skewed_df, key, table_bytes=table_bytes, spread_by=spread_by, how="left"
    )
    return joined_df.fillna(1, ["n_blocks"]).withColumn(
        "block", F.pmod(F.hash(spread_by), "n_blocks")
    )


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: tuple[str, str],
    block_rows: int,
) -> DataFrame:
    """Inner join on a narrow ``key`` column that may be skewed on both sides. Each input is scanned twice.

    Each key's rows are hashed into blocks of about ``block_rows`` by that side's ``spread_by`` column,
    and each pair of left and right blocks is joined separately, producing every match exactly once.
    A Bloom filter drops most unmatched rows before the shuffle.
    """
    keys_df = left.select(key, F.lit(0).alias("side")).union(
        right.select(key, F.lit(1))
    )
    n_blocks = [
        F.ceil(F.count_if(F.col("side") == side) / block_rows).cast("int")
        for side in (0, 1)
    ]
    block_counts = keys_df.groupBy(key).agg(F.array(*n_blocks).alias("_blocks"))
    matched_df = materialise(block_counts.filter(F.array_min("_blocks") > 0))
    skewed_df = matched_df.filter(F.array_max("_blocks") > 1)
    prefilter = _build_bloom_filter(matched_df, key)
    table_bytes = skewed_df.count() * 2 * BYTES_PER_NARROW_ROW
    join_keys = [key, "_block0", "_block1"]

    def assign_blocks(df: DataFrame, side: int) -> DataFrame:
        row_key = spread_by[side]
        joined_df = lookup_join(
            df, skewed_df, key, table_bytes=table_bytes, spread_by=row_key, how="left"
        )
        n_side_blocks, n_replicas = (
            F.greatest(F.get("_blocks", i), F.lit(1)) for i in (side, 1 - side)
        )
        blocked_df = joined_df.withColumn(
            f"_block{side}", F.pmod(F.hash(row_key), n_side_blocks)
        )
        replicated_df = blocked_df.withColumn(
            f"_block{1 - side}", explode_blocks(n_replicas)
        ).drop("_blocks")
        # Blocks are small but compute-heavy, so set the partition count to stop AQE coalescing them.
        return replicated_df.repartition(
            shuffle_parallelism(df.sparkSession), *join_keys
        )

    return (
        assign_blocks(prefilter(left), 0)
        .join(assign_blocks(prefilter(right), 1), join_keys)
        .drop(*join_keys[1:])
    )


def _build_bloom_filter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a bounded Bloom filter that keeps all rows with a key in ``keys_df``, plus a few false positives."""
    n_words = min(_MAX_FILTER_WORDS, keys_df.count() // 4 + 1)
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), n_words)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return lambda df: df.join(bitmap, is_set, "left_semi")


def explode_blocks(n_blocks: Column) -> Column:
    """Replicate each row once per block index from 0 to ``n_blocks - 1``."""
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))
