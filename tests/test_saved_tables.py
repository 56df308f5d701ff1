"""Tests for jobs that read a saved table or a saved model."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pairwright.operators.features import FEATURES
from pairwright.plans import batch_scoring, classical_models, feature_analysis, features
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_column_arrays,
    group_rows,
    load,
    collect_records,
    read_report,
    write_tables,
)


@pytest.fixture(scope="module")
def final_features(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tables")
    features.build_final_features(spark, sample_dir, str(output_dir))
    return str(output_dir / "final_features")


def test_saved_table_analysis_matches_raw_pair_analysis(spark, odd_dir, tmp_path):
    summary = collect_records(
        feature_analysis.analyse_saved_features(spark, odd_dir, str(tmp_path))
    )

    job_names = (
        "feature_quantiles",
        "feature_density",
        "top_feature_correlation",
        "minmax_scale_features",
    )
    raw_results = {
        name: collect_records(getattr(feature_analysis, name)(spark, odd_dir))
        for name in job_names
    }
    for name, rows in raw_results.items():
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), rows)
    medians = {
        (row["feature"], row["is_duplicate"]): row["p50"]
        for row in raw_results["feature_quantiles"]
    }
    hist_kl = {
        row["feature"]: row
        for row in collect_records(
            feature_analysis.feature_histogram_kl(spark, odd_dir)
        )
    }
    expected = collect_records(feature_analysis.rank_features_kl(spark, odd_dir))
    for row in expected:
        name = row["feature"]
        row |= {
            "duplicate_median": medians[name, 1],
            "non_duplicate_median": medians[name, 0],
        }
        row |= {
            "histogram_kl": hist_kl[name]["kl"],
            "histogram_rank": hist_kl[name]["kl_rank"],
        }
    assert len(summary) == 33 and len(summary[0]) == 8
    assert_same_rows(summary, expected)


@pytest.mark.parametrize(
    "job",
    [feature_analysis.analyse_feature_table, classical_models.train_on_final_features],
)
def test_missing_table_raises(spark, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / "absent"))


def test_model_job_returns_same_rows_from_saved_table(
    spark, sample_dir, final_features
):
    result_df = classical_models.gaussian_naive_bayes(
        spark, "no raw tables here", table_dir=final_features
    )
    assert_same_rows(
        result_df,
        collect_records(classical_models.gaussian_naive_bayes(spark, sample_dir)),
    )


def test_null_features_are_rejected_before_training(spark, final_features, tmp_path):
    invalid_df = spark.read.parquet(final_features).withColumn(
        "features", F.when(F.col("id") % 9 > 0, F.col("features"))
    )
    invalid_df.write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(ValueError, match="missing inputs"):
        classical_models.train_on_final_features(spark, str(tmp_path / "damaged"))


def test_all_five_models_are_saved_and_reported_per_class(
    spark, final_features, tmp_path
):
    options = {
        "n_trees": 8,
        "max_depth": 4,
        "row_share": 0.9,
        "input_share": 0.5,
        "penalty": "elasticnet",
        "seed": 1,
    }
    report = collect_records(
        classical_models.train_on_final_features(
            spark, final_features, str(tmp_path), **options
        )
    )
    metrics = {
        (entry["model"], entry["split"]): entry
        for entry in read_report(tmp_path, "metrics")
    }

    assert {entry["n_inputs"] for entry in read_report(tmp_path, "split_sizes")} == {
        101
    }
    assert len(report) == 20 and {row["model"] for row in report} == {
        path.name for path in tmp_path.glob("models/*")
    }
    for (model,), rows in group_rows(report, "model").items():
        entries = {row["entry"]: row for row in rows}
        test_metrics = metrics[model, "test"]
        assert (entries["1"]["n_predicted_0"], entries["1"]["n_predicted_1"]) == (
            test_metrics["fn"],
            test_metrics["tp"],
        )
        assert entries["1"]["share_predicted_1"] == entries["1"]["recall"]
        assert (
            entries["weighted"]["f1"] == pytest.approx(test_metrics["f1_weighted"])
            and entries["macro"]["f1"] > 0.65
        )
        losses = {(row["train_log_loss"], row["test_log_loss"]) for row in rows}
        assert losses == {
            (metrics[model, "train"]["log_loss"], test_metrics["log_loss"])
        }


def test_new_pair_scores_match_reference_and_reloaded_models(
    spark, sample_dir, tmp_path
):
    scored_rows = collect_records(
        batch_scoring.score_delivered_pairs(spark, sample_dir, str(tmp_path / "first"))
    )

    existing_ids, latest_by_id = {
        pair["id"] for pair in load(sample_dir, "question_pairs")
    }, {}
    for file in sorted(
        load(sample_dir, "pair_files"), key=lambda f: (f["delivered_at"], f["file_id"])
    ):
        latest_by_id |= {
            record["id"]: record
            for record in brute_force.delivered_records(file)
            if record["id"] not in existing_ids
        }
    rows = [
        (
            pair_id,
            r["qid1"],
            r["qid2"],
            r["question1"],
            r["question2"],
            r["is_duplicate"],
        )
        for pair_id, r in latest_by_id.items()
    ]
    new_dir = write_tables(tmp_path / "new", question_pairs=rows)
    Path(new_dir, "stop_words.parquet").symlink_to(
        Path(sample_dir, "stop_words.parquet")
    )
    existing_features = collect_records(
        features.compute_pair_features(spark, sample_dir)
    )
    qid_counts = Counter(
        (side, pair[side]) for pair in existing_features for side in ("qid1", "qid2")
    )

    train = to_column_arrays(
        [row for row in existing_features if row["is_duplicate"] in (0, 1)]
    )
    x = np.column_stack([train[name] for name in FEATURES])
    design = np.c_[(x - x.mean(0)) / x.std(0), np.ones(len(x))]
    weights = np.zeros(38)
    penalty = np.diag([1.0] * 37 + [0])
    for _ in range(30):
        p = brute_force.sigmoid(design @ weights)
        gradient = (p - train["is_duplicate"]) @ design + penalty @ weights
        weights -= np.linalg.solve(design.T * p * (1 - p) @ design + penalty, gradient)
    expected = []
    for row in collect_records(features.compute_pair_features(spark, new_dir)):
        freq1, freq2 = (qid_counts[side, row[side]] for side in ("qid1", "qid2"))
        row |= {
            "freq_qid1": freq1,
            "freq_qid2": freq2,
            "freq_diff": abs(freq1 - freq2),
            "freq_sum": freq1 + freq2,
        }
        p = brute_force.sigmoid(
            ([row[name] for name in FEATURES] - x.mean(0)) / x.std(0) @ weights[:-1]
            + weights[-1]
        )
        expected.append(
            latest_by_id[row["id"]] | {"probability": p, "prediction": int(p > 0.5)}
        )
    assert len(expected) > 20
    assert_same_rows(scored_rows, expected, tolerance=1e-5)
    (metrics,) = read_report(tmp_path / "first", "metrics")
    assert (
        metrics["n"] == sum(row["is_duplicate"] is not None for row in expected)
        and metrics["auc"] > 0.8
    )

    model_dir = str(tmp_path / "first" / "pair_scorer")
    assert_same_rows(
        batch_scoring.score_delivered_pairs(
            spark, sample_dir, str(tmp_path / "again"), model_dir
        ),
        scored_rows,
    )
    assert not (tmp_path / "again" / "pair_scorer").exists()
    with pytest.raises(FileNotFoundError, match="no saved model"):
        batch_scoring.score_delivered_pairs(
            spark, sample_dir, model_dir=str(tmp_path / "absent")
        )
