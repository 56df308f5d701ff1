import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairwright.operators import splits
from pairwright.operators.ordering import with_random_position
from pairwright.plans import classical_models, splitting
from pairwright.sources.pair_csv import read_pairs_csv
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_column_arrays,
    collect_records,
    read_report,
)


def create_labelled_ids(spark, n):
    return spark.range(n).withColumn("is_duplicate", (F.col("id") % 3 == 0).cast("int"))


def round_half_up(numerator, denominator):
    return math.floor(Fraction(numerator, denominator) + Fraction(1, 2))


def assert_split_uniform_by_id(assignments, split, fraction):
    for decile in np.array_split(assignments["split"], 10):
        assert abs((decile == split).mean() - fraction) < 5 * math.sqrt(
            fraction * (1 - fraction) / len(decile)
        )


@pytest.mark.parametrize("n", [0, 1, 2, 7, 20, 404_287])
def test_split_sizes_are_exact(spark, n):
    def get_split_sizes(rule):
        split_df = splits.with_split(create_labelled_ids(spark, n), rule)
        rows = splits.split_sizes(split_df).collect()
        return Counter({r.split: r.n for r in rows}), Counter(
            {r.split: r.n_duplicate for r in rows}
        )

    n_holdout = -(-15 * n // 100)
    n_test = -(-2 * n_holdout // 3)
    expected = Counter(train=n - n_holdout, validation=n_holdout - n_test, test=n_test)
    assert get_split_sizes(splits.RANDOM_85_5_10)[0] == expected

    n_holdout, n_dups = -(-n // 10), -(-n // 3)
    n_test = -(-n_holdout // 2)
    n_holdout_dups = round_half_up(n_holdout * n_dups, n or 1)
    n_test_dups = round_half_up(n_test * n_holdout_dups, n_holdout or 1)
    assert get_split_sizes(splits.STRATIFIED_90_5_5) == (
        Counter(train=n - n_holdout, validation=n_holdout - n_test, test=n_test),
        Counter(
            train=n_dups - n_holdout_dups,
            validation=n_holdout_dups - n_test_dups,
            test=n_test_dups,
        ),
    )


def test_folds_are_balanced_within_each_class(spark):
    counts_df = (
        splits.with_folds(create_labelled_ids(spark, 1001))
        .groupBy("is_duplicate", "fold")
        .count()
    )
    assert sorted(row["count"] for row in counts_df.collect()) == [
        111,
        111,
        112,
        222,
        222,
        223,
    ]


def test_exact_split_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="unique id"):
        splits.with_split(
            create_labelled_ids(spark, 20).withColumn("id", F.lit(1)),
            splits.RANDOM_85_5_10,
        )


@pytest.mark.parametrize(
    "assign",
    [
        lambda df, seed: splits.with_split(df, splits.STRATIFIED_70_0_30, seed),
        lambda df, seed: splits.with_stable_split(df, seed=seed),
        lambda df, seed: with_random_position(df, seed=seed),
    ],
    ids=["exact split", "stable split", "shuffle"],
)
def test_assignment_depends_on_seed_not_row_order_or_partitioning(spark, assign):
    df = create_labelled_ids(spark, 500)
    baseline_df = assign(df, 42)
    assert_same_rows(
        assign(df.orderBy(F.desc("id")).repartition(3), 42),
        collect_records(baseline_df),
    )
    assert not assign(df, 43).subtract(baseline_df).isEmpty()


def test_random_split_saves_test_rows_and_reports_sizes(spark, larger_dir, tmp_path):
    assignments = to_column_arrays(
        splitting.split_random(spark, larger_dir, str(tmp_path))
    )

    assert_split_uniform_by_id(assignments, "train", 0.85)
    saved = to_column_arrays(spark.read.parquet(str(tmp_path / "test_split")))
    np.testing.assert_array_equal(
        saved["id"], assignments["id"][assignments["split"] == "test"]
    )
    assert {
        e["split"]: e["n"] for e in read_report(tmp_path, "split_sizes")
    } == Counter(assignments["split"])


def test_stratified_split_exports_test_pairs(spark, data_dir, tmp_path):
    result_df = splitting.split_stratified(spark, data_dir, str(tmp_path))

    assert_same_rows(result_df.drop("split"), brute_force.trainable_pairs(data_dir))
    exported_df = read_pairs_csv(spark, str(tmp_path / "test_pairs")).select(
        "id", "is_duplicate"
    )
    assert_same_rows(exported_df, collect_records(result_df.filter("split = 'test'")))


def test_stable_split_matches_ratios_and_preserves_assignments_on_subset(
    spark, larger_dir
):
    result_df = splitting.approx_stable_split(spark, larger_dir)
    for split, fraction in (("train", 0.85), ("validation", 0.05), ("test", 0.10)):
        assert_split_uniform_by_id(to_column_arrays(result_df), split, fraction)

    subset_df = result_df.filter("is_duplicate = 1")
    assert_same_rows(
        splits.with_stable_split(subset_df.drop("split")), collect_records(subset_df)
    )


def test_shuffle_produces_uncorrelated_permutation(spark, data_dir):
    result_df = splitting.load_shuffled_pairs(spark, data_dir)
    positions = to_column_arrays(result_df)["position"]

    assert_same_rows(result_df.drop("position"), brute_force.trainable_pairs(data_dir))
    assert sorted(positions) == list(range(len(positions)))
    for reference in (np.arange(len(positions)), np.roll(positions, 1)):
        assert abs(np.corrcoef(positions, reference)[0, 1]) < 5 / math.sqrt(
            len(positions)
        )


def test_random_baseline_has_log_loss_near_one(spark, larger_dir):
    scored = to_column_arrays(classical_models.random_baseline(spark, larger_dir))

    np.testing.assert_array_equal(scored["prediction"], scored["probability"] > 0.5)
    for split in ("train", "test"):
        mask = scored["split"] == split
        loss = brute_force.log_loss(
            scored["probability"][mask], scored["is_duplicate"][mask]
        )
        np.testing.assert_allclose(scored["split_log_loss"][mask], loss)
        assert abs(loss - 1) < 5 / math.sqrt(mask.sum())
        assert abs(scored["probability"][mask].mean() - 0.5) < 1.5 / math.sqrt(
            mask.sum()
        )
