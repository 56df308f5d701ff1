from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pairwright.models import linear
from pairwright.models.datasets import build_vector_dataset
from pairwright.models.scoring import (
    load_model,
    save_model,
    score,
    with_standardisation,
)
from pairwright.operators.features import FEATURES
from pairwright.operators.splits import STRATIFIED_70_0_30, part, with_folds, with_split
from pairwright.operators.training_tables import (
    EMBEDDING_STORE_INPUTS,
    FINAL_FEATURE_INPUTS,
)
from pairwright.plans import classical_models
from pairwright.plans.features import build_embedding_store
from pairwright.plans.ingestion import coerce_feature_sheet
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_column_arrays,
    collect_records,
    read_report,
)


@pytest.fixture(scope="module")
def toy(spark):
    """Synthetic dataset with very different feature scales, a constant feature and a collinear one."""
    rng = np.random.default_rng(0)
    x = rng.standard_normal((600, 5)) * [1, 1000, 0.01, 1, 5]
    labels = rng.random(600) < brute_force.sigmoid(x @ [2, 0.001, 50, 0, 0])
    x = np.column_stack([x, x[:, 0] + x[:, 1], np.full(600, 3.0)])
    rows = zip(range(600), labels.astype(int).tolist(), x.tolist(), strict=True)
    df = spark.createDataFrame(rows, "id bigint, is_duplicate int, x array<double>")
    return build_vector_dataset(df, F.col("x"), STRATIFIED_70_0_30)


def run(spark, job, data_dir, output_dir, table_name):
    """Run a job and return its training table and scores as one dict of column arrays."""
    scored_df = job(spark, data_dir, str(output_dir))
    stored_df = spark.read.parquet(str(output_dir / table_name)).filter(
        "is_duplicate in (0, 1)"
    )
    assert_same_rows(scored_df.select("id", "is_duplicate"), collect_records(stored_df))
    return to_column_arrays(stored_df) | to_column_arrays(scored_df)


def assert_beats_word_share(data):
    is_test = data["split"] == "test"
    word_share = data["features"][is_test, FEATURES.index("word_share")]
    labels = data["is_duplicate"][is_test]
    assert brute_force.auc(data["probability"][is_test], labels) > brute_force.auc(
        word_share, labels
    )


def assert_is_logistic_optimum(inputs, data):
    """Assert that the gradient of the L2-regularised log loss is zero on the training split."""
    is_train = data["split"] == "train"
    residuals = (data["probability"] - data["is_duplicate"])[is_train]
    design_matrix = np.column_stack([inputs, np.ones(len(inputs))])
    unsaturated = abs(data["probability"] - 0.5) < 0.4999
    log_odds = np.log(
        data["probability"][unsaturated] / (1 - data["probability"][unsaturated])
    )
    weights = np.linalg.lstsq(design_matrix[unsaturated], log_odds)[0]
    gradient = residuals @ design_matrix[is_train] + np.append(weights[:-1], 0)
    np.testing.assert_allclose(
        gradient / np.abs(design_matrix).max(axis=0), 0, atol=1e-5
    )


def test_logistic_regression_matches_spark_ml(toy):
    train_df = part(toy, "train")
    estimator = LogisticRegression(
        featuresCol="inputs", labelCol="is_duplicate", standardization=False
    )
    spark_model = (
        estimator.setRegParam(1 / train_df.count())
        .setTol(1e-12)
        .setMaxIter(500)
        .fit(train_df)
    )

    expected = [
        row.probability[1] for row in spark_model.transform(toy).orderBy("id").collect()
    ]
    scored = to_column_arrays(score(linear.fit_logistic_regression(train_df), toy))
    np.testing.assert_allclose(scored["probability"], expected, atol=1e-4)


def test_logistic_regression_job_converges_to_optimum(spark, larger_dir, tmp_path):
    data = run(
        spark,
        classical_models.logistic_regression,
        larger_dir,
        tmp_path,
        "final_features",
    )

    assert_is_logistic_optimum(
        np.hstack([data[name] for name in FINAL_FEATURE_INPUTS]), data
    )
    assert_beats_word_share(data)
    for entry in read_report(tmp_path, "metrics"):
        in_split = data["split"] == entry["split"]
        probability = data["probability"][in_split]
        label = data["is_duplicate"][in_split]
        assert entry["log_loss"] == pytest.approx(
            brute_force.log_loss(probability, label)
        )
        assert entry["auc"] == pytest.approx(brute_force.auc(probability, label))
        assert entry["tp"] == ((probability > 0.5) & (label == 1)).sum()


def test_feature_sheet_model_converges_to_optimum_on_complete_rows(
    spark, data_dir, tmp_path
):
    scored_df = classical_models.train_from_feature_sheet(
        spark, data_dir, str(tmp_path)
    )
    complete_df = (
        coerce_feature_sheet(spark, data_dir).dropna().filter("n_null_after = 0")
    )

    assert_same_rows(
        scored_df.select("id", "is_duplicate"), collect_records(complete_df)
    )
    assert_is_logistic_optimum(
        to_column_arrays(complete_df)["features"], to_column_arrays(scored_df)
    )
    model_counts = Counter(entry["model"] for entry in read_report(tmp_path, "metrics"))
    assert model_counts == {"random_baseline": 2, "logistic_regression": 2}


def test_naive_bayes_matches_closed_form_posterior(spark, data_dir, tmp_path):
    data = run(
        spark,
        classical_models.gaussian_naive_bayes,
        data_dir,
        tmp_path,
        "final_features",
    )
    x = np.hstack([data[name] for name in FINAL_FEATURE_INPUTS])
    is_train = data["split"] == "train"

    def joint_log_likelihood(label):
        x_class = x[is_train & (data["is_duplicate"] == label)]
        variance = x_class.var(axis=0) + 1e-9 * x[is_train].var(axis=0).max()
        deviance = (x - x_class.mean(axis=0)) ** 2 / variance + np.log(variance)
        return np.log(len(x_class)) - deviance.sum(axis=1) / 2

    expected = brute_force.sigmoid(joint_log_likelihood(1) - joint_log_likelihood(0))
    np.testing.assert_allclose(data["probability"], expected, atol=1e-8)


@pytest.mark.parametrize(
    "job", [classical_models.random_forest, classical_models.boosted_trees]
)
def test_tree_models_beat_best_raw_feature_on_test_split(
    spark, larger_dir, tmp_path, job
):
    data = run(spark, job, larger_dir, tmp_path, "embedding_store")

    np.testing.assert_array_equal(data["prediction"], data["probability"] > 0.5)
    assert_beats_word_share(data)


@pytest.mark.parametrize(
    "fit",
    [
        linear.fit_linear_svm,
        linear.fit_logistic_regression,
        partial(linear.fit_logistic_regression, penalty="l1"),
    ],
)
def test_newton_and_spark_ml_solvers_agree(toy, fit):
    newton, spark_ml = (
        to_column_arrays(score(with_standardisation(fit)(toy, solver=name), toy))
        for name in ("newton", "spark_ml")
    )
    np.testing.assert_allclose(
        newton["probability"], spark_ml["probability"], atol=0.02
    )
    with pytest.raises(ValueError, match="unknown solver"):
        fit(toy, solver="guessing")


def test_svm_predicts_by_margin_sign_and_is_calibrated(spark, larger_dir, tmp_path):
    data = run(
        spark, classical_models.linear_svm, larger_dir, tmp_path, "embedding_store"
    )
    log_odds = np.log(data["probability"] / (1 - data["probability"]))
    is_test = data["split"] == "test"

    np.testing.assert_array_equal(data["prediction"], data["margin"] > 0)
    assert np.corrcoef(data["margin"], log_odds)[0, 1] == pytest.approx(1)
    assert abs((data["probability"] - data["is_duplicate"])[is_test].mean()) < 0.05
    assert_beats_word_share(data)


def test_model_comparison_on_final_features_with_full_param_grids(
    spark, larger_dir, tmp_path
):
    rows = collect_records(
        classical_models.compare_models_on_final_features(
            spark, larger_dir, str(tmp_path)
        )
    )
    labelled_df = spark.read.parquet(str(tmp_path / "final_features")).filter(
        "is_duplicate in (0, 1)"
    )
    test_df = part(with_split(labelled_df, STRATIFIED_70_0_30), "test")
    test = to_column_arrays(test_df)
    word_share_auc = brute_force.auc(
        test["features"][:, FEATURES.index("word_share")], test["is_duplicate"]
    )

    assert len(test["id"]) >= 1000
    inputs_df = test_df.select(
        "id", array_to_vector(F.concat(*FINAL_FEATURE_INPUTS)).alias("inputs")
    )
    for row in (
        row
        for row in rows
        if row["split"] == "test" and row["model"] != "random_baseline"
    ):
        assert row["auc"] >= 0.8 and (
            row["auc"] > word_share_auc or not row["model"].endswith("_search")
        )
        rescored = to_column_arrays(
            score(load_model(spark, str(tmp_path / "models" / row["model"])), inputs_df)
        )
        assert brute_force.log_loss(
            rescored["probability"], test["is_duplicate"]
        ) == pytest.approx(row["log_loss"])

    assert len({(row["model"], row["split"]) for row in rows}) == len(rows) == 12
    split_sizes = {
        e["split"]: (e["n"], e["n_duplicate"])
        for e in read_report(tmp_path, "split_sizes")
    }
    for row in rows:
        assert (row["n"], row["n_duplicate"]) == split_sizes[row["split"]]
        assert row["accuracy"] == pytest.approx((row["tn"] + row["tp"]) / row["n"])
        assert (row["auc"] > 0.75) == (row["model"] != "random_baseline")
    assert len(read_report(tmp_path, "best_settings")) == 3


def test_train_on_store_appends_to_metrics_report(spark, odd_dir, tmp_path):
    build_embedding_store(spark, odd_dir, str(tmp_path))
    store_dir = str(tmp_path / "embedding_store")
    for model in ("gaussian_naive_bayes", "logistic_regression"):
        classical_models.train_on_store(spark, store_dir, str(tmp_path), model)

    logged_models = [
        entry["model"]
        for entry in read_report(tmp_path, "metrics")
        if entry["reported_at"]
    ]
    assert logged_models == ["gaussian_naive_bayes"] * 2 + ["logistic_regression"] * 2
    with pytest.raises(ValueError, match="unknown model"):
        classical_models.train_on_store(spark, store_dir, model="crystal_ball")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        classical_models.train_on_store(spark, str(tmp_path / "absent"))


def test_load_model_restores_latest_complete_version(spark, toy, tmp_path):
    model = with_standardisation(linear.fit_linear_svm)(toy)
    model_dir = str(tmp_path / "model")
    assert load_model(spark, model_dir) is None
    for version in (linear.fit_logistic_regression(toy), model):
        save_model(spark, version, model_dir)
    (tmp_path / "model" / "unfinished").mkdir()

    assert_same_rows(
        score(load_model(spark, model_dir), toy), collect_records(score(model, toy))
    )


@pytest.mark.parametrize("fit", classical_models.STORE_MODELS.values())
def test_training_on_single_class_raises(toy, fit):
    with pytest.raises(ValueError, match="both duplicates and non-duplicates"):
        fit(toy.filter("is_duplicate = 1"))


@pytest.mark.parametrize(
    "job, table, widths",
    [
        (classical_models.train_on_store, EMBEDDING_STORE_INPUTS, (64, 64, 37)),
        (classical_models.train_on_final_features, FINAL_FEATURE_INPUTS, (37, 32, 32)),
    ],
)
def test_training_jobs_forward_max_train_rows_and_shards(
    spark, tmp_path, job, table, widths
):
    input_exprs = (
        f"array_repeat(float(id), {width}) AS {name}"
        for name, width in zip(table, widths)
    )
    df = spark.range(100).selectExpr("id", "int(id % 2) AS is_duplicate", *input_exprs)
    df.write.parquet(f"{tmp_path}/table")
    job(
        spark,
        f"{tmp_path}/table",
        str(tmp_path),
        "random_forest",
        max_train_rows=12,
        shards=3,
    )

    assert [entry["n_rows"] for entry in read_report(tmp_path, "training_time")] == [12]
    assert {entry["n_shards"] for entry in read_report(tmp_path, "split_sizes")} == {3}
