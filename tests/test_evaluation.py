import numpy as np
import pytest
from pyspark.sql import functions as F
from pairwright.operators.evaluation import exact_auc, approx_auc
from pairwright.operators.training_logs import EVALUATION_KEY
from pairwright.plans import training_runs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_column_arrays,
    group_rows,
    collect_records,
)


@pytest.fixture(scope="module")
def evaluations(spark, data_dir):
    decoded = group_rows(
        collect_records(training_runs.decode_logits(spark, data_dir)), *EVALUATION_KEY
    )
    return {key: to_column_arrays(rows) for key, rows in decoded.items()}


def test_approx_auc_matches_brute_force_on_small_groups(spark, data_dir, evaluations):
    rows = collect_records(training_runs.approx_roc_auc(spark, data_dir))

    assert len(rows) == len(evaluations)
    for row in rows:
        group = evaluations[row["run_name"], row["epoch_no"], row["stage"]]
        labels = group["is_duplicate"]
        assert (row["n_duplicate"], row["n_non_duplicate"]) == (
            labels.sum(),
            (1 - labels).sum(),
        )
        assert row["auc"] == pytest.approx(
            brute_force.auc(group["margin"], labels), abs=0.002
        )


def test_auc_on_large_groups_with_tied_and_tightly_clustered_scores(
    spark, no_broadcasts
):
    label = (F.col("id") % 5 == 0).cast("int")
    base_score = F.randn(1) + label
    distributions = F.array(
        base_score, F.round(base_score), 800 + base_score * 1e-9, F.exp(20 * base_score)
    )
    scores = F.posexplode(distributions).alias("shape", "score")
    scored_df = spark.range(8000).select(label.alias("is_duplicate"), scores)
    expected = [
        {
            "shape": shape,
            "auc": brute_force.auc(
                *(to_column_arrays(rows)[c] for c in ("score", "is_duplicate"))
            ),
        }
        for (shape,), rows in group_rows(collect_records(scored_df), "shape").items()
    ]

    assert_same_rows(exact_auc(scored_df, ["shape"], "score"), expected)
    assert_same_rows(
        approx_auc(scored_df, ["shape"], "score").select("shape", "auc"),
        expected,
        0.002,
    )


def test_platt_calibration_converges_to_optimum(spark, data_dir, evaluations):
    rows = collect_records(training_runs.platt_calibration(spark, data_dir))
    eligible_checkpoints = {
        key[:2]
        for key, group in evaluations.items()
        if key[2] == "validation"
        and np.ptp(group["margin"])
        and np.ptp(group["is_duplicate"])
    }
    assert {(row["run_name"], row["epoch_no"]) for row in rows} == eligible_checkpoints

    for row in rows:
        validation = evaluations[row["run_name"], row["epoch_no"], "validation"]
        margin = validation["margin"]
        label = validation["is_duplicate"]
        target = np.where(
            label, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2)
        )
        residual = (
            brute_force.sigmoid(row["slope"] * margin + row["intercept"]) - target
        )
        assert row["n_validation"] == len(label)
        np.testing.assert_allclose(
            [residual.mean(), (residual * margin).mean()], 0, atol=1e-8
        )

        test = evaluations.get((row["run_name"], row["epoch_no"], "test"))
        for name, slope, intercept in (
            ("loss_before", 1, 0),
            ("loss_after", row["slope"], row["intercept"]),
        ):
            logits = test and slope * test["margin"] + intercept
            loss = (
                test
                and (np.logaddexp(0, logits) - test["is_duplicate"] * logits).mean()
            )
            assert row[name] == pytest.approx(loss)


def test_checkpoint_metrics_are_saved(spark, odd_dir, tmp_path):
    metrics = collect_records(
        training_runs.evaluate_checkpoints(spark, odd_dir, str(tmp_path))
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "checkpoint_metrics")), metrics)
