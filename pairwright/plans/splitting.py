"""Jobs that shuffle and split the pairs that have both texts and a label.

Results are deterministic for a given seed, regardless of row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.operators import splits
from pairwright.operators.cleaning import filter_trainable
from pairwright.operators.ordering import with_random_position
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.storage import materialise
from pairwright.sources.tables import read_pairs

_ASSIGNMENT_COLUMNS = ("id", "is_duplicate", "split")


def load_shuffled_pairs(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each pair's texts and label with its zero-based ``position`` in a random order."""
    pairs = filter_trainable(read_pairs(spark, data_dir)).drop("qid1", "qid2")
    return with_random_position(pairs, seed=seed)


def split_random(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create an exact 85/5/10 train/validation/test split and save the test set as ``test_split``."""
    output = OutputFolder(spark, output_dir)
    assignments, test_pairs = _split_pairs(
        data_dir, splits.RANDOM_85_5_10, seed, output
    )
    output.save_table("test_split", test_pairs)
    return assignments


def split_stratified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create an exact 90/5/5 stratified split and export the test set to ``test_pairs``."""
    output = OutputFolder(spark, output_dir)
    assignments, test_pairs = _split_pairs(
        data_dir, splits.STRATIFIED_90_5_5, seed, output
    )
    output.save_pairs_csv("test_pairs", test_pairs)
    return assignments


def split_balance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count both labels in each set of the stratified 70/30 split used by the classical models."""
    pairs = splits.with_split(
        filter_trainable(read_pairs(spark, data_dir)), splits.STRATIFIED_70_0_30, seed
    )
    return splits.class_balance(pairs, (splits.TRAIN, splits.TEST))


def approx_stable_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create an approximate 85/5/10 split whose assignments stay stable when pairs are added."""
    pairs = splits.with_stable_split(
        filter_trainable(read_pairs(spark, data_dir)), seed=seed
    )
    return pairs.select(*_ASSIGNMENT_COLUMNS)


def _split_pairs(
    data_dir: str, rule: splits.SplitRule, seed: int, output: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Report split sizes and return the assignments and full test rows. Only ids and labels are materialised."""
    pairs = filter_trainable(read_pairs(output.spark, data_dir))
    labelled_ids = materialise(pairs.select("id", "is_duplicate"))
    split_expr = splits.split_of(labelled_ids, rule, seed)
    assignments = labelled_ids.withColumn("split", split_expr)
    output.report("split_sizes", splits.split_sizes(assignments))
    return assignments, pairs.filter(split_expr == splits.TEST)
