"""Fit, save and evaluate models on a shared split of a training table."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.models.datasets import build_vector_dataset
from pairwright.models.flat_forest import FlatForest
from pairwright.models.scoring import (
    Fit,
    load_model,
    save_model,
    score,
    score_at_random,
)
from pairwright.models.search import SearchResult
from pairwright.operators.evaluation import (
    CONFUSION_CELLS,
    class_report,
    probability_metrics,
    with_predicted_shares,
)
from pairwright.operators.partitioning import run_concurrently
from pairwright.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    SplitRule,
    part,
    split_sizes,
)
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.storage import materialise

Search = Callable[[DataFrame], SearchResult]


class ExperimentResult(NamedTuple):
    """A model's scored rows, its metrics per split and any hyperparameter search trials."""

    scored: DataFrame
    metrics: list[dict]
    trials: list[dict]


class Experiment:
    """A dataset with fixed splits, and an output folder for the models fitted on it.

    Every model is saved as a new version in ``models/<name>``. The reports are ``split_sizes``,
    ``training_time``, ``best_settings`` (for searches), and those written by ``report_metrics``.
    """

    def __init__(
        self,
        df: DataFrame,
        inputs: Sequence[str],
        split_rule: SplitRule,
        output: OutputFolder,
        seed: int = DEFAULT_SEED,
        shards: int | None = None,
    ):
        self.dataset = build_vector_dataset(
            df, F.concat(*inputs), split_rule, seed, shards
        )
        self.output = output
        metadata_columns = {
            "n_inputs": F.lit(len(self.dataset.select("inputs").first()[0])),
            "n_shards": F.lit(self.dataset.rdd.getNumPartitions()),
        }
        sizes = output.report(
            "split_sizes", split_sizes(self.dataset).withColumns(metadata_columns)
        )
        self._n_train = next(
            record["n"] for record in sizes if record["split"] == TRAIN
        )

    def run(
        self,
        name: str,
        fit_fn: Fit | Search,
        scored_splits: Sequence[str] = (TRAIN, VALIDATION, TEST),
        reload: bool = False,
    ) -> ExperimentResult:
        """Fit on the training split, then save, score and report. With ``reload``, score with the saved model."""
        start_time, trials = time.monotonic(), []
        model = fit_fn(part(self.dataset, TRAIN))
        if isinstance(model, SearchResult):
            self.output.record("best_settings", [{"search": name, **model.best}])
            model, trials = model.model, model.trials
        last_stage = model.stages[-1]
        elapsed_seconds = time.monotonic() - start_time
        n_rows = (
            last_stage.n_train_rows
            if isinstance(last_stage, FlatForest)
            else self._n_train
        )
        self.output.record(
            "training_time",
            [{"model": name, "n_rows": n_rows, "seconds": elapsed_seconds}],
        )

        model_dir = self.output.path("models", name)
        save_model(self.output.spark, model, model_dir)
        if reload:
            model = load_model(self.output.spark, model_dir)
        scored_df = materialise(score(model, part(self.dataset, *scored_splits)))
        return ExperimentResult(
            scored_df, report_metrics(name, scored_df, self.output), trials
        )

    def compare(
        self,
        fit_fns: Mapping[str, Fit | Search],
        scored_splits: Sequence[str],
        reload: bool = False,
    ) -> list[dict]:
        """Call ``run`` concurrently for all fit functions and return their metrics."""

        def fit_and_evaluate(name: str) -> list[dict]:
            return self.run(name, fit_fns[name], scored_splits, reload).metrics

        return list(
            chain.from_iterable(
                run_concurrently(self.output.spark, fit_and_evaluate, fit_fns)
            )
        )

    def baseline(self) -> list[dict]:
        """Report and return the metrics of a baseline that predicts random probabilities."""
        return report_metrics(
            "random_baseline", score_at_random(self.dataset), self.output
        )


def report_metrics(name: str, scored_df: DataFrame, output: OutputFolder) -> list[dict]:
    """Write evaluation reports per ``split`` for labelled, scored rows and return the ``metrics`` records.

    ``metrics`` contains the confusion matrix counts, log loss, accuracy, three F1 scores, kappa and AUC.
    ``classes`` contains each class's precision, recall, F1 and predicted label distribution.
    """
    metrics = probability_metrics(scored_df, ["split"]).withColumn(
        "n_duplicate", F.col("fn") + F.col("tp")
    )
    records = output.report("metrics", metrics.select(F.lit(name).alias("model"), "*"))
    if records:
        confusion_counts = pa.Table.from_pylist(records).select(
            ["model", "split", *CONFUSION_CELLS]
        )
        class_metrics = with_predicted_shares(
            class_report(output.spark.createDataFrame(confusion_counts))
        )
        output.report("classes", class_metrics.drop(*CONFUSION_CELLS))
    return records
