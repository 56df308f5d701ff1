"""Convergence tests for iterative model fitting on inputs typical of large tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairwright.models import linear
from pairwright.models.kernel import fit_kernel_svm
from pairwright.models.scoring import score
from pairwright.operators import newton, passes
from pairwright.operators.passes import CachedBatches
from pairwright.operators.reduction import sum_over_partitions
from tests import brute_force
from tests.support import to_column_arrays, get_executed_plan, create_training_df


@pytest.mark.parametrize("n_repeats", [400_000, 2_400_000])
def test_elastic_net_converges_with_extreme_question_frequency(n_repeats):
    rng = np.random.default_rng(0)
    freq1, freq2 = rng.integers(1, 6, size=(2, 2000))
    freq1[:200] = n_repeats
    labels = rng.random(2000) < brute_force.sigmoid(np.minimum(freq1, freq2) - 2.5)
    x = np.column_stack([freq1, freq2, abs(freq1 - freq2), freq1 + freq2])
    design = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.ones(len(x))])
    penalty_factors = np.append(1 / x.std(axis=0), 0)
    alphas = np.logspace(-4, 0, 5)
    l1 = np.outer(alphas / 2, penalty_factors)
    l2 = np.outer(alphas / 2, penalty_factors**2)

    def evaluate(_, coefficients):
        margins = coefficients @ design.T
        p = brute_force.sigmoid(margins)
        losses = np.logaddexp(0, margins) - labels * margins
        hessians = [(design.T * weights) @ design / len(x) for weights in p * (1 - p)]
        return losses.mean(axis=1), (p - labels) @ design / len(x), hessians

    solutions = newton.minimise(evaluate, np.zeros_like(l1), l1, l2)
    gradients = evaluate(None, solutions)[1] + l2 * solutions
    assert (abs(gradients) <= l1 + 1e-9).all()
    np.testing.assert_allclose(
        (gradients + l1 * np.sign(solutions))[solutions != 0], 0, atol=1e-9
    )


def test_held_out_margins_avoid_higher_order_functions(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 20))
    fold_weights = rng.normal(size=(3, 21))
    folds_df = create_training_df(spark, x, np.zeros(30)).withColumn(
        "fold", F.col("id") % 3
    )
    margins_df = folds_df.select(
        "id", linear.held_out_margin(fold_weights).alias("margin")
    )

    scores = [
        to_column_arrays(linear.LinearScorer(w, keeps_margin=True).transform(folds_df))
        for w in fold_weights
    ]
    assert to_column_arrays(margins_df)["margin"].tolist() == [
        scores[i % 3]["margin"][i] for i in range(30)
    ]
    assert "lambdafunction" not in get_executed_plan(margins_df)


def test_cached_batch_sum_equals_partition_sum(spark):
    def summarise(batches):
        return sum(
            (
                np.sin(batch["id"].to_numpy()[:, None] * [1, 2]).sum(0)
                for batch in batches
            ),
            np.ones(2),
        )

    df = spark.range(0, 100, numPartitions=20).filter("id >= 10")
    with CachedBatches.of(df) as batches:
        assert (
            batches.sum(summarise).tolist()
            == sum_over_partitions(df, summarise).tolist()
        )


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(20_000, 3))
    labels = rng.random(len(x)) < brute_force.sigmoid(3 * x[:, 0] + x[:, 1] ** 2 - 1)
    return create_training_df(spark, x, labels).localCheckpoint()


def fit_cold_and_warm_start(fit, df, monkeypatch):
    """Yield the probabilities and number of full-data passes for a cold start, then a warm start."""
    calls, original_sum = [], CachedBatches.sum
    monkeypatch.setattr(
        CachedBatches, "sum", lambda *args: calls.append(args[0]) or original_sum(*args)
    )
    for sample_size in (df.count(), 2_000):
        monkeypatch.setattr(passes, "ROUGH_FIT_ROWS", sample_size)
        yield to_column_arrays(score(fit(df), df))["probability"], calls.count(
            calls[-1]
        )


def test_warm_start_fits_same_kernel_svm_in_fewer_passes(noisy, monkeypatch):
    fits = fit_cold_and_warm_start(
        lambda df: fit_kernel_svm(df, n_landmarks=20), noisy, monkeypatch
    )
    (expected, n_cold_passes), (actual, n_warm_passes) = fits
    assert (
        np.abs(actual - expected).mean() < 2e-3 and n_warm_passes < 0.7 * n_cold_passes
    )


@pytest.mark.parametrize("fit", [linear.fit_linear_svm, linear.fit_logistic_regression])
def test_warm_start_fits_same_linear_model_in_fewer_passes(noisy, monkeypatch, fit):
    (expected, n_cold_passes), (actual, n_warm_passes) = fit_cold_and_warm_start(
        fit, noisy, monkeypatch
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5)
    assert n_warm_passes < 0.7 * n_cold_passes


def test_fits_class_too_rare_for_warm_start_sample(noisy, monkeypatch):
    imbalanced_df = noisy.withColumn("is_duplicate", F.col("id").isin(5, 6).cast("int"))
    (expected, _), (actual, _) = fit_cold_and_warm_start(
        linear.fit_logistic_regression, imbalanced_df, monkeypatch
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-5)
