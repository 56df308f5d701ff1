import pickle

import numpy as np
import pytest
from pyspark import RDD
from pairwright.operators.features import FEATURES
from pairwright.plans.classical_models import second_order_boosting
from tests import brute_force
from tests.support import to_column_arrays, read_report, create_training_df


@pytest.fixture(scope="module")
def toy(spark):
    """Return a dataset small enough for every value to be a candidate split threshold.

    One feature is constant, and another has three distinct values.
    """
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.normal(size=(200, 3)), rng.integers(3, size=200), np.ones(200)]
    )
    labels = rng.random(200) < brute_force.sigmoid(3 * x[:, 0] * x[:, 1] + x[:, 3] - 1)
    return x, labels, create_training_df(spark, x, labels)


def exhaustive_leaves(x, residuals, hessians, depth, min_gain, node=1):
    def score_node(rows):
        return residuals[rows].sum() ** 2 / (hessians[rows].sum() + 1)

    splits = (column <= value for column in x.T for value in np.unique(column))
    valid_splits = [
        left_mask
        for left_mask in splits
        if min(hessians[left_mask].sum(), hessians[~left_mask].sum()) >= 1
    ]
    gains = [
        round(
            score_node(left_mask) + score_node(~left_mask) - score_node(slice(None)), 9
        )
        for left_mask in valid_splits
    ]
    leaves = np.full(len(x), node)
    if depth and gains and max(gains) > 0 and max(gains) >= min_gain:
        left_mask = valid_splits[np.argmax(gains)]
        for child, rows in enumerate((left_mask, ~left_mask), 2 * node):
            leaves[rows] = exhaustive_leaves(
                x[rows], residuals[rows], hessians[rows], depth - 1, min_gain, child
            )
    return leaves


def replay_boosting(labels, is_train, leaves, learning_rate):
    """Yield the probabilities before each tree and after the last, recomputed from leaf assignments."""
    margins = np.full(
        len(labels), np.log(labels[is_train].sum() / (1 - labels[is_train]).sum())
    )
    for leaf_ids in leaves.T:
        yield (p := brute_force.sigmoid(margins))
        sums = [
            np.bincount(leaf_ids, values * is_train)
            for values in (labels - p, p * (1 - p))
        ]
        margins = margins + learning_rate * (sums[0] / (sums[1] + 1))[leaf_ids]
    yield brute_force.sigmoid(margins)


def get_trees(model):
    return model.stages[0].getOrDefault("trees")


@pytest.fixture
def collected_bytes(monkeypatch):
    """Record the pickled size of every result that ``RDD.collect`` returns to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def test_job_fits_on_train_split_only_and_beats_word_share_baseline(
    spark, larger_dir, tmp_path
):
    scored_df = second_order_boosting(
        spark, larger_dir, str(tmp_path), n_rounds=12, learning_rate=0.3
    )
    features_df = spark.read.parquet(str(tmp_path / "final_features")).filter(
        "is_duplicate in (0, 1)"
    )
    columns = to_column_arrays(features_df) | to_column_arrays(scored_df)
    labels = columns["is_duplicate"]
    is_test = columns["split"] == "test"

    assert scored_df.columns == [
        "id",
        "split",
        "is_duplicate",
        "leaves",
        "probability",
        "prediction",
    ]
    *_, final_probabilities = replay_boosting(labels, ~is_test, columns["leaves"], 0.3)
    np.testing.assert_allclose(columns["probability"], final_probabilities, atol=1e-9)
    baseline_auc = brute_force.auc(
        columns["features"][is_test, FEATURES.index("word_share")], labels[is_test]
    )
    assert {entry["split"]: entry["auc"] for entry in read_report(tmp_path, "metrics")}[
        "test"
    ] > baseline_auc
