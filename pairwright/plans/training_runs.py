"""Jobs that evaluate training runs from the outputs logged in ``model_logits``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwright.operators import evaluation, training_logs
from pairwright.operators.calibration import calibration_effect, fit_sigmoids
from pairwright.operators.splits import TEST, VALIDATION
from pairwright.operators.training_logs import (
    CHECKPOINT_KEY,
    EVALUATION_KEY,
    filter_stage,
)
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.tables import read_table


def decode_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest logits per run, epoch, stage and pair to a margin, probability and class."""
    return training_logs.decode(read_table(spark, data_dir, "model_logits"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per run, epoch and stage, as counts and per-class proportions."""
    return evaluation.confusion_cells(
        _compute_confusion_counts(spark, data_dir), EVALUATION_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages, per run, epoch and stage."""
    report = evaluation.class_report(_compute_confusion_counts(spark, data_dir))
    return report.select(
        *EVALUATION_KEY, "entry", "support", "precision", "recall", "f1"
    )


def loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy, clipped log loss and accuracy per run, epoch and stage."""
    return training_logs.loss_metrics(decode_logits(spark, data_dir))


def approx_roc_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.002
) -> DataFrame:
    """Estimate the area under the ROC curve per run, epoch and stage without sorting the log."""
    return evaluation.approx_auc(
        decode_logits(spark, data_dir), EVALUATION_KEY, "margin", max_error
    )


def evaluate_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every run and epoch on its test pairs and save the result as ``checkpoint_metrics``."""
    return OutputFolder(spark, output_dir).save_table(
        "checkpoint_metrics", _test_metrics(spark, data_dir)
    )


def best_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs that improved validation loss and the best checkpoint of each run."""
    return training_logs.checkpoint_history(decode_logits(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by the test F1 of their best checkpoint, selected on the validation set."""
    return training_logs.leaderboard(
        best_checkpoints(spark, data_dir), _test_metrics(spark, data_dir)
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid to each checkpoint's validation margins and measure its effect on test loss."""
    predictions = decode_logits(spark, data_dir)
    sigmoids = fit_sigmoids(filter_stage(predictions, VALIDATION), CHECKPOINT_KEY)
    metrics = calibration_effect(
        filter_stage(predictions, TEST), sigmoids, CHECKPOINT_KEY
    )
    return metrics.withColumnRenamed("n", "n_validation")


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(decode_logits(spark, data_dir), EVALUATION_KEY)


def _test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_logs.checkpoint_metrics(
        filter_stage(decode_logits(spark, data_dir), TEST)
    )
