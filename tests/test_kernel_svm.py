import numpy as np
import pytest
from pyspark.errors import AnalysisException

from pairwright.models.kernel import RadialKernel, fit_kernel_svm
from pairwright.models.scoring import load_model, save_model, score
from pairwright.operators.cells import squared_distances
from pairwright.operators.quasi_newton import minimise
from pairwright.operators.training_tables import EMBEDDING_STORE_INPUTS
from pairwright.plans.classical_models import kernel_svm
from tests import brute_force
from tests.support import to_column_arrays, read_report, create_training_df


def exact_margins(kernel, labels):
    """Return SVM margins by solving the dual (C = 1) with SMO. Training rows come first in ``kernel``."""
    signs = 2.0 * labels - 1
    gram = kernel[: len(labels)]
    dual_coef = np.zeros(len(labels))
    gradient = signs.copy()
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    for _ in range(200_000):
        i = np.where(dual_coef < upper, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return kernel @ dual_coef + gradient[i]
        unclipped_step = (gradient[i] - gradient[j]) / (
            gram[i, i] + gram[j, j] - 2 * gram[i, j] + 1e-12
        )
        step = min(unclipped_step, upper[i] - dual_coef[i], dual_coef[j] - lower[j])
        dual_coef[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])
    raise AssertionError("the exact machine did not converge")


def mean_hinge_loss(margins, labels):
    return np.maximum(0, 1 - (2.0 * labels - 1) * margins).mean()


def test_quasi_newton_solves_batched_problems():
    centres = np.random.default_rng(0).normal(size=(3, 20))
    curvatures = np.logspace(0, 3, 20)

    def compute_loss_and_gradient(problem_indices, points):
        offsets = points - centres[problem_indices]
        return (curvatures * offsets**2).sum(axis=1) / 2, curvatures * offsets

    np.testing.assert_allclose(
        minimise(compute_loss_and_gradient, np.zeros((3, 20)), 1e-14),
        centres,
        atol=1e-5,
    )


def test_kernel_approximation_error_decreases_with_more_landmarks():
    x = np.random.default_rng(1).normal(size=(900, 6))
    errors = []
    exact = np.exp(-squared_distances(x[600:], x[600:]) / 6)
    for n_landmarks in (20, 150, 600):
        kernel = RadialKernel(x[:n_landmarks], 1 / 6)
        features = kernel.values(x[600:]) @ kernel.basis()
        errors.append(np.abs(features @ features.T - exact).mean())
    assert errors[0] > 5 * errors[1] > 25 * errors[2] and errors[2] < 5e-4


def test_matches_exact_svm_and_beats_linear_svm_on_circular_boundary(spark, tmp_path):
    points = np.random.default_rng(2).normal(size=(150, 2))
    x = np.column_stack(
        [np.vstack([points, -points, points, -points]), np.full(600, 5.0)]
    )
    labels = (x[:, :2] ** 2).sum(axis=1) < 1.4
    train_df = create_training_df(spark, x, labels)
    save_model(spark, fit_kernel_svm(train_df, n_landmarks=60), str(tmp_path))
    scored = to_column_arrays(score(load_model(spark, str(tmp_path)), train_df))

    assert (scored["prediction"] == labels).mean() > 0.97
    assert (scored["margin"][:300] == scored["margin"][300:]).all()
    exact = exact_margins(np.exp(-squared_distances(x, x) / 2), labels)
    assert np.abs(scored["margin"] - exact).mean() < 0.15
    assert (
        mean_hinge_loss(scored["margin"], labels)
        < mean_hinge_loss(exact_margins(x @ x.T, labels), labels) / 5
    )


def test_job_approximates_exact_svm_and_is_calibrated(spark, larger_dir, tmp_path):
    scored_df = kernel_svm(spark, larger_dir, str(tmp_path))
    data = to_column_arrays(
        spark.read.parquet(str(tmp_path / "embedding_store"))
    ) | to_column_arrays(scored_df)
    labels = data["is_duplicate"]
    is_train = data["split"] == "train"
    x = np.hstack([data[name] for name in EMBEDDING_STORE_INPUTS])
    x = (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)
    kernel = np.exp(
        -squared_distances(np.vstack([x[is_train], x[~is_train]]), x[is_train])
        / x.shape[1]
    )
    exact = exact_margins(kernel, labels[is_train])[is_train.sum() :]

    assert scored_df.columns == [
        "id",
        "split",
        "is_duplicate",
        "margin",
        "probability",
        "prediction",
    ]
    auc, exact_auc = (
        brute_force.auc(margins, labels[~is_train])
        for margins in (data["margin"][~is_train], exact)
    )
    assert auc > exact_auc - 0.03
    assert data["probability"][~is_train].mean() == pytest.approx(
        labels[~is_train].mean(), abs=0.05
    )
    assert (data["prediction"] == (data["margin"] > 0)).all()
    assert {entry["split"] for entry in read_report(tmp_path, "metrics")} == {
        "train",
        "validation",
        "test",
    }


def test_missing_store_raises(spark, odd_dir, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        kernel_svm(spark, odd_dir, table_dir=str(tmp_path / "absent"))
