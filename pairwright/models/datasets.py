"""Build the split, materialised dataset that every model trains on from a stored table."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame

from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.models.scoring import validate_and_count_rows
from pairwright.operators.cleaning import filter_labelled
from pairwright.operators.partitioning import materialise_for_training
from pairwright.operators.splits import TRAIN, SplitRule, part, with_split


def build_array_dataset(
    df: DataFrame,
    features: Column,
    split_rule: SplitRule,
    seed: int = DEFAULT_SEED,
    shards: int | None = None,
) -> DataFrame:
    """Materialise ``id``, ``split``, ``is_duplicate`` and ``inputs`` for the labelled rows of ``df``.

    ``df`` should be cheap to scan. Ids only identify rows and are never used as features.
    """
    split_df = with_split(filter_labelled(df), split_rule, seed)
    columns = "id", "split", "is_duplicate", features.alias("inputs")
    dataset = materialise_for_training(split_df.select(*columns), "id", shards)
    validate_and_count_rows(part(dataset, TRAIN))
    return dataset


def build_vector_dataset(
    df: DataFrame,
    features: Column,
    split_rule: SplitRule,
    seed: int = DEFAULT_SEED,
    shards: int | None = None,
) -> DataFrame:
    """Build the same dataset as ``build_array_dataset``, with the features as Spark ML vectors."""
    return build_array_dataset(df, array_to_vector(features), split_rule, seed, shards)
