"""Replicate rows and spread duplicate rows across tasks, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.randomness import random_bits
from pairwright.operators import skew
from pairwright.operators.partitioning import shuffle_parallelism


def with_shuffle_key(
    docs: DataFrame, columns: Sequence[Column | str], seed: int, purpose: str
) -> DataFrame:
    """Select ``columns`` and add the shuffle key ``draw``, a seeded hash of ``doc_id`` and ``text``.

    Rows with the same key are shuffled to the same task. To avoid skew, each row gets its own key when
    more than ``skew.ROWS_PER_SLICE`` rows share an id (including null): duplicates are counted map-side,
    then regenerated and numbered across many tasks. Hot key detection reads only the ids, and the keys
    do not depend on partitioning.
    """
    id_hash = F.xxhash64("doc_id")
    shuffle_key = random_bits(seed, purpose, "doc_id", "text").alias("draw")
    hot_keys = skew.hot_keys_from_counts(docs.groupBy(id_hash).count()).values
    if not hot_keys:
        return docs.select(*columns, shuffle_key)
    is_hot = id_hash.isin(*hot_keys)
    regular_df, hot_df = (
        docs.filter(condition).select(*columns, shuffle_key)
        for condition in (~is_hot, is_hot)
    )
    counts_df = hot_df.groupBy(hot_df.columns).agg(F.count("*").alias("copies"))
    distinct_df = counts_df.withColumn(
        "draw", F.xxhash64(F.to_json(F.struct(hot_df.columns)))
    )
    numbered_df = repeat(distinct_df, skew.ROWS_PER_SLICE, spread=True)
    return regular_df.union(
        numbered_df.withColumn("draw", F.xxhash64("draw", "copy")).select(
            regular_df.columns
        )
    )


def repeat(counts_df: DataFrame, chunk_size: int, spread: bool) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    If ``spread`` is set, chunks of copies are repartitioned by ``draw`` and chunk start before expansion.
    """
    last_index = F.col("copies") - 1
    chunk_starts = F.when(
        last_index >= 0, F.sequence(F.lit(0), last_index, F.lit(chunk_size))
    )
    chunks_df = counts_df.withColumn("first", F.explode(chunk_starts))
    if spread:
        chunks_df = chunks_df.repartition(
            shuffle_parallelism(counts_df.sparkSession), "draw", "first"
        )
    copy_indices = F.sequence(
        "first", F.least(last_index, F.col("first") + chunk_size - 1)
    )
    return chunks_df.withColumn("copy", F.explode(copy_indices))
