"""Jobs that train, tune and compare classical models.

Models on ``final_features`` use the stratified 70/30 split, and those on ``embedding_store`` the
random 85/5/10 split. A job builds its input from the raw tables, unless ``table_dir`` points to a saved
copy. Fitting and model selection use only training rows. See ``Experiment`` for what is saved and reported.

A single-model job returns every pair with its split, probability and prediction. A hyperparameter search
returns one row per trial with its cross-validated log loss, and test metrics for the best trial only. A
comparison returns the metrics per model and split.

Random forests are fitted on at most ``max_train_rows`` training rows; other models use the full training set.
Spark ML's trees sample rows per partition, so those jobs also take ``shards``, the number of partitions the
rows are materialised in. It is derived from the row count by default, and is reported in ``split_sizes``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.functions.losses import log_loss
from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.models import search
from pairwright.models.bayes import fit_naive_bayes
from pairwright.models.boosting import Boosting
from pairwright.models.experiments import Experiment, Search
from pairwright.models.kernel import DEFAULT_LANDMARKS, fit_kernel_svm
from pairwright.models.linear import NEWTON, fit_linear_svm, fit_logistic_regression
from pairwright.models.scoring import Fit, score_at_random, with_standardisation
from pairwright.models.trees import (
    DEEPEST_TREE,
    DEFAULT_FOREST_ROWS,
    fit_boosted_trees,
    fit_random_forest,
)
from pairwright.operators import splits
from pairwright.operators.cleaning import filter_trainable
from pairwright.operators.evaluation import class_report, with_predicted_shares
from pairwright.operators.splits import TEST, TRAIN, VALIDATION
from pairwright.operators.training_tables import (
    EMBEDDING_STORE_INPUTS,
    FINAL_FEATURE_INPUTS,
)
from pairwright.plans.features import (
    build_embedding_store,
    build_final_features,
    load_embedding_store,
    load_final_features,
)
from pairwright.plans.ingestion import coerce_feature_sheet
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.storage import materialise
from pairwright.sources.tables import read_pairs

# Models available to ``train_on_store``, keyed by name.
STORE_MODELS: dict[str, Fit] = {
    "random_forest": fit_random_forest,
    "logistic_regression": with_standardisation(fit_logistic_regression),
    "linear_svm": with_standardisation(fit_linear_svm),
    "boosted_trees": fit_boosted_trees,
    "gaussian_naive_bayes": with_standardisation(fit_naive_bayes),
}

_METRICS_SCHEMA = (
    "model string, split string, n bigint, n_duplicate bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
    "log_loss double, accuracy double, f1_macro double, f1_micro double, kappa double, auc double"
)
_OUTCOME_SCHEMA = (
    "cv_log_loss double, is_best boolean, test_log_loss double, test_auc double"
)
_REPORT_COLUMNS = (
    "model entry support n_predicted_0 n_predicted_1 share_predicted_0 share_predicted_1 precision recall f1 "
    "accuracy train_log_loss test_log_loss"
).split()


def random_baseline(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score the pairs at random; ``split_log_loss``, close to 1, is the baseline any model must beat."""
    pairs = filter_trainable(read_pairs(spark, data_dir))
    split_pairs = splits.with_split(pairs, splits.STRATIFIED_70_0_30, seed).select(
        "id", "split", "is_duplicate"
    )
    scored = score_at_random(split_pairs, seed)
    loss = F.avg(log_loss(F.col("probability"), F.col("is_duplicate"))).alias(
        "split_log_loss"
    )
    split_losses = scored.groupBy("split").agg(loss)
    return scored.join(F.broadcast(split_losses), "split").select(
        *scored.columns, "split_log_loss"
    )


def logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
    c: float = 1.0,
    penalty: str = "l2",
    solver: str = NEWTON,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a logistic regression on the final features and score every pair.

    The ``penalty`` is ``l2``, ``l1`` or ``elasticnet``; a larger ``c`` means weaker regularisation. The
    ``solver`` is ``newton`` or, for more than about a thousand features, ``spark_ml``.
    """
    fit = partial(fit_logistic_regression, c=c, penalty=penalty, solver=solver)
    experiment = _final_features_experiment(
        spark, data_dir, output_dir, table_dir, seed
    )
    return experiment.run("logistic_regression", fit).scored


def gaussian_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Train Gaussian naive Bayes on the final features and score every pair."""
    experiment = _final_features_experiment(spark, data_dir, output_dir, table_dir)
    return experiment.run("gaussian_naive_bayes", fit_naive_bayes).scored


def random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
    n_trees: int = 100,
    max_depth: int = DEEPEST_TREE,
    max_train_rows: int = DEFAULT_FOREST_ROWS,
    seed: int = DEFAULT_SEED,
    shards: int | None = None,
) -> DataFrame:
    """Train a random forest of deep trees on the embedding store and score every pair.

    The minimum leaf size is one row. The forest is fitted on a seeded sample of at most ``max_train_rows``
    training rows, materialised in ``shards`` partitions.
    """
    fit = partial(
        fit_random_forest,
        n_trees=n_trees,
        max_depth=max_depth,
        max_train_rows=max_train_rows,
        seed=seed,
    )
    return (
        _embedding_store_experiment(
            spark, data_dir, output_dir, table_dir, seed, shards
        )
        .run("random_forest", fit)
        .scored
    )


def boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
    n_rounds: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.1,
    row_share: float = 1.0,
    input_share: float = 1.0,
    seed: int = DEFAULT_SEED,
    shards: int | None = None,
) -> DataFrame:
    """Train gradient-boosted trees on the embedding store and score every pair."""
    params = {
        "n_rounds": n_rounds,
        "max_depth": max_depth,
        "learning_rate": learning_rate,
    }
    fit = partial(
        fit_boosted_trees,
        **params,
        row_share=row_share,
        input_share=input_share,
        seed=seed,
    )
    return (
        _embedding_store_experiment(
            spark, data_dir, output_dir, table_dir, seed, shards
        )
        .run("boosted_trees", fit)
        .scored
    )


def second_order_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
    n_rounds: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.1,
    row_share: float = 1.0,
    input_share: float = 1.0,
    min_gain: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train second-order boosted trees on the final features and return each pair's ``leaves`` and score.

    Rows and features are subsampled per tree. A node splits only if the summed ``G**2 / (H + 1)`` increases
    by at least ``min_gain``. In ``leaves`` the root is 1, and node k has children 2k and 2k + 1.
    """
    boosting = Boosting(
        n_rounds, max_depth, learning_rate, row_share, input_share, min_gain, seed
    )
    experiment = _final_features_experiment(
        spark, data_dir, output_dir, table_dir, seed
    )
    return experiment.run("second_order_boosting", boosting.fit).scored


def linear_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
    c: float = 1.0,
    solver: str = NEWTON,
) -> DataFrame:
    """Train a linear SVM on the standardised embedding store and calibrate its margins.

    The ``solver`` is ``newton`` or, for more than about a thousand features, ``spark_ml``.
    """
    fit = partial(STORE_MODELS["linear_svm"], c=c, solver=solver)
    return (
        _embedding_store_experiment(spark, data_dir, output_dir, table_dir)
        .run("linear_svm", fit)
        .scored
    )


def kernel_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
    c: float = 1.0,
    gamma: float | None = None,
    n_landmarks: int = DEFAULT_LANDMARKS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train an SVM with an RBF kernel on the standardised embedding store and calibrate its margins.

    It is fitted on all training rows, using ``n_landmarks`` of them to approximate the kernel. By
    default ``gamma`` is 1 over the number of non-constant features.
    """
    fit = partial(
        with_standardisation(fit_kernel_svm),
        c=c,
        gamma=gamma,
        n_landmarks=n_landmarks,
        seed=seed,
    )
    return (
        _embedding_store_experiment(spark, data_dir, output_dir, table_dir, seed)
        .run("kernel_svm", fit)
        .scored
    )


def train_from_feature_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression on the complete rows of ``feature_sheet`` and score them.

    Metrics for a random baseline are reported alongside the model's.
    """
    output = OutputFolder(spark, output_dir)
    complete_rows = coerce_feature_sheet(spark, data_dir, output.location).filter(
        F.col("n_null_after") == 0
    )
    experiment = Experiment(
        materialise(complete_rows), ["features"], splits.STRATIFIED_70_0_30, output
    )
    experiment.baseline()
    return experiment.run("logistic_regression", fit_logistic_regression).scored


def elastic_net_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
    solver: str = NEWTON,
) -> DataFrame:
    """Cross-validate ten elastic-net penalties, then calibrate and test the best model."""
    experiment = _final_features_experiment(spark, data_dir, output_dir, table_dir)
    search_fn = partial(search.search_elastic_net, solver=solver)
    return _search_table(
        experiment, "elastic_net_search", search_fn, "alpha double, l1_ratio double"
    )


def random_forest_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
    max_train_rows: int = DEFAULT_FOREST_ROWS,
    shards: int | None = None,
) -> DataFrame:
    """Cross-validate five random forest configurations, then refit and test the best.

    Each forest is fitted on at most ``max_train_rows`` rows, materialised in ``shards`` partitions.
    """
    trial_schema = (
        "trial int, n_trees int, max_depth int, min_split_rows int, min_leaf_rows int, "
        "bootstrap boolean"
    )
    search_fn = partial(search.search_forests, max_train_rows=max_train_rows)
    experiment = _final_features_experiment(
        spark, data_dir, output_dir, table_dir, shards=shards
    )
    return _search_table(experiment, "random_forest_search", search_fn, trial_schema)


def boosted_trees_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Cross-validate five random configurations of second-order boosting, then refit and test the best.

    See ``second_order_boosting`` for the hyperparameters. All fifteen fits share one binned copy
    of the data and every pass over it.
    """
    trial_schema = (
        "trial int, n_rounds int, learning_rate double, max_depth int, row_share double, "
        "input_share double, min_gain double"
    )
    experiment = _final_features_experiment(
        spark, data_dir, output_dir, table_dir, shards=shards
    )
    return _search_table(
        experiment, "boosted_trees_search", search.search_boosting, trial_schema
    )


def compare_models_on_final_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_dir: str | None = None,
    max_train_rows: int = DEFAULT_FOREST_ROWS,
    shards: int | None = None,
) -> DataFrame:
    """Compare a random baseline, two untuned models and three tuned models on the train and test splits.

    Each forest is fitted on at most ``max_train_rows`` rows, materialised in ``shards`` partitions.
    """
    experiment = _final_features_experiment(
        spark, data_dir, output_dir, table_dir, shards=shards
    )
    fit_fns = {
        "logistic_regression": fit_logistic_regression,
        "elastic_net_search": search.search_elastic_net,
        "gaussian_naive_bayes": fit_naive_bayes,
        "boosted_trees_search": search.search_boosting,
        "random_forest_search": partial(
            search.search_forests, max_train_rows=max_train_rows
        ),
    }
    metrics = experiment.baseline() + experiment.compare(fit_fns, (TRAIN, TEST))
    return spark.createDataFrame(metrics, _METRICS_SCHEMA)


def compare_models_on_embedding_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = DEFAULT_FOREST_ROWS,
    shards: int | None = None,
) -> DataFrame:
    """Build the embedding store and compare all ``STORE_MODELS`` on its held-out rows.

    The forest is fitted on at most ``max_train_rows`` rows, materialised in ``shards`` partitions.
    """
    output = OutputFolder(spark, output_dir)
    forest_params = {"max_train_rows": max_train_rows, "shards": shards}
    build_embedding_store(spark, data_dir, output.location)
    return train_on_store(
        spark, output.path("embedding_store"), output.location, **forest_params
    )


def train_on_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "all",
    solver: str = NEWTON,
    max_train_rows: int = DEFAULT_FOREST_ROWS,
    shards: int | None = None,
) -> DataFrame:
    """Train one or all models on the store saved at ``data_dir`` and return held-out metrics.

    The forest is fitted on at most ``max_train_rows`` rows, materialised in ``shards`` partitions.
    """
    options = {
        "random_forest": {"max_train_rows": max_train_rows},
        "logistic_regression": {"solver": solver},
        "linear_svm": {"solver": solver},
    }
    fit_fns = {
        name: partial(fit, **options.get(name, {}))
        for name, fit in _select_models(STORE_MODELS, model).items()
    }
    experiment = _embedding_store_experiment(
        spark, data_dir, output_dir, table_dir=data_dir, shards=shards
    )
    metrics = experiment.compare(fit_fns, (VALIDATION, TEST))
    return spark.createDataFrame(metrics, _METRICS_SCHEMA).drop(
        "n_duplicate", "log_loss", "kappa"
    )


def report_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = DEFAULT_FOREST_ROWS,
    shards: int | None = None,
) -> DataFrame:
    """Build the final features, then train, save, reload and evaluate all five models on them.

    The forest is fitted on at most ``max_train_rows`` rows, materialised in ``shards`` partitions.
    """
    output = OutputFolder(spark, output_dir)
    forest_params = {"max_train_rows": max_train_rows, "shards": shards}
    build_final_features(spark, data_dir, output.location)
    return train_on_final_features(
        spark, output.path("final_features"), output.location, **forest_params
    )


def train_on_final_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "all",
    seed: int = DEFAULT_SEED,
    n_trees: int = 100,
    max_depth: int | None = None,
    learning_rate: float = 0.1,
    row_share: float = 1.0,
    input_share: float = 1.0,
    penalty: str = "l2",
    c: float = 1.0,
    max_train_rows: int = DEFAULT_FOREST_ROWS,
    shards: int | None = None,
) -> DataFrame:
    """Train one or all models on the table saved at ``data_dir``, then reload and evaluate each.

    Returns test metrics, one row per model and class or class average. ``n_trees`` and ``max_depth``
    apply to both tree ensembles; the default depth is 30 for the forest and 6 for boosting.
    The forest is fitted on at most ``max_train_rows`` rows, materialised in ``shards`` partitions.
    """
    boosting_params = {
        "learning_rate": learning_rate,
        "row_share": row_share,
        "input_share": input_share,
    }
    models = {
        "logistic_regression": partial(fit_logistic_regression, c=c, penalty=penalty),
        "gaussian_naive_bayes": fit_naive_bayes,
        "elastic_net_search": search.search_elastic_net,
        "random_forest": partial(
            fit_random_forest,
            n_trees=n_trees,
            max_depth=max_depth,
            max_train_rows=max_train_rows,
            seed=seed,
        ),
        "boosted_trees": partial(
            fit_boosted_trees,
            n_rounds=n_trees,
            max_depth=max_depth or 6,
            seed=seed,
            **boosting_params,
        ),
    }
    fit_fns = _select_models(models, model)
    experiment = _final_features_experiment(
        spark, data_dir, output_dir, table_dir=data_dir, seed=seed, shards=shards
    )
    metrics = spark.createDataFrame(
        experiment.compare(fit_fns, (TRAIN, TEST), reload=True), _METRICS_SCHEMA
    )
    train_losses = splits.part(metrics, TRAIN).select(
        "model", F.col("log_loss").alias("train_log_loss")
    )
    test_metrics = splits.part(metrics, TEST).withColumnRenamed(
        "log_loss", "test_log_loss"
    )
    return with_predicted_shares(
        class_report(test_metrics.join(train_losses, "model"))
    ).select(*_REPORT_COLUMNS)


def _final_features_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table_dir: str | None,
    seed: int = DEFAULT_SEED,
    shards: int | None = None,
) -> Experiment:
    output = OutputFolder(spark, output_dir)
    if table_dir:
        features = load_final_features(table_dir, output)
    else:
        features = build_final_features(spark, data_dir, output.location)
    return Experiment(
        features, FINAL_FEATURE_INPUTS, splits.STRATIFIED_70_0_30, output, seed, shards
    )


def _embedding_store_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table_dir: str | None,
    seed: int = DEFAULT_SEED,
    shards: int | None = None,
) -> Experiment:
    output = OutputFolder(spark, output_dir)
    if table_dir:
        store = load_embedding_store(spark, table_dir)
    else:
        store = build_embedding_store(spark, data_dir, output.location)
    return Experiment(
        store, EMBEDDING_STORE_INPUTS, splits.RANDOM_85_5_10, output, seed, shards
    )


def _select_models(models: dict[str, Fit], name: str) -> dict[str, Fit]:
    if name != "all" and name not in models:
        raise ValueError(
            f"unknown model {name!r}; choose from {sorted(models)} or 'all'"
        )
    return models if name == "all" else {name: models[name]}


def _search_table(
    experiment: Experiment, name: str, search_fn: Search, trial_schema: str
) -> DataFrame:
    result = experiment.run(name, search_fn)
    test_metrics = next(entry for entry in result.metrics if entry["split"] == TEST)
    test_fields = {
        "test_log_loss": test_metrics["log_loss"],
        "test_auc": test_metrics["auc"],
    }
    trials = [
        trial | test_fields if trial["is_best"] else trial for trial in result.trials
    ]
    return result.scored.sparkSession.createDataFrame(
        trials, f"{trial_schema}, {_OUTCOME_SCHEMA}"
    )
