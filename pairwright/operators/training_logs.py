"""Decode and evaluate the model outputs logged for held-out pairs after each training epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairwright.functions.losses import cross_entropy, log_loss_from_margin, sigmoid
from pairwright.functions.vectors import is_valid_vector
from pairwright.operators.evaluation import (
    confusion_counts,
    exact_auc,
    with_agreement_metrics,
)
from pairwright.operators.ordering import with_row_number
from pairwright.operators.splits import VALIDATION

CHECKPOINT_KEY = ("run_name", "epoch_no")
EVALUATION_KEY = (*CHECKPOINT_KEY, "stage")
LOG_KEY = (*EVALUATION_KEY, "pair_id")

# Relative tolerance for loss differences caused by floating-point summation order.
_SUMMATION_TOLERANCE = 1e-13


def latest_outputs(logs: DataFrame) -> DataFrame:
    """Return logged_at, is_duplicate, margin and prediction from the latest record per ``LOG_KEY``.

    ``prediction`` is null if that record is invalid; there is no fallback to an earlier record.
    """
    logits, margin = F.col("logits"), F.col("margin")
    logit0 = F.get(logits, 0).cast("double")
    logit1 = F.get(logits, 1).cast("double")
    margin_expr = F.when(is_valid_vector(logits, 1), logit0).when(
        is_valid_vector(logits, 2), logit1 - logit0
    )
    # A single logit of zero predicts a duplicate, whereas a tie between two logits predicts class 0.
    is_positive = F.when(F.size(logits) == 1, margin >= 0).otherwise(margin > 0)
    prediction = F.when(F.col("is_duplicate").isin(0, 1), is_positive.cast("int"))
    decoded_df = logs.withColumn("margin", margin_expr).withColumn(
        "prediction", prediction
    )
    return decoded_df.groupBy(*LOG_KEY).agg(
        F.max("logged_at").alias("logged_at"),
        *(
            F.max_by(name, "logged_at").alias(name)
            for name in ("is_duplicate", "margin", "prediction")
        ),
    )


def decode(logs: DataFrame) -> DataFrame:
    """Return the valid ``latest_outputs`` with label, margin, probability and prediction."""
    valid_df = latest_outputs(logs).filter(F.col("prediction").isNotNull())
    probability = sigmoid(F.col("margin")).alias("probability")
    return valid_df.select(
        *LOG_KEY, "is_duplicate", "margin", probability, "prediction"
    )


def filter_stage(df: DataFrame, stage: str) -> DataFrame:
    """Filter rows to one stage. The predicate is pushed down to the log scan."""
    return df.filter(F.col("stage") == stage)


def loss_metrics(decoded_df: DataFrame) -> DataFrame:
    """Compute ``n``, ``bce_loss``, clipped ``log_loss`` and ``accuracy`` per run, epoch and stage."""
    margin = F.col("margin")
    label = F.col("is_duplicate")
    return decoded_df.groupBy(*EVALUATION_KEY).agg(
        F.count("*").alias("n"),
        F.avg(cross_entropy(margin, label)).alias("bce_loss"),
        F.avg(log_loss_from_margin(margin, label)).alias("log_loss"),
        F.avg((F.col("prediction") == label).cast("int")).alias("accuracy"),
    )


def checkpoint_metrics(decoded_df: DataFrame) -> DataFrame:
    """Compute counts, loss and all metrics per run and epoch for a single stage. Scans the input twice."""
    loss = cross_entropy(F.col("margin"), F.col("is_duplicate"))
    metrics_df = with_agreement_metrics(
        confusion_counts(decoded_df, CHECKPOINT_KEY, loss=loss)
    )
    return metrics_df.join(
        exact_auc(decoded_df, CHECKPOINT_KEY, "margin"), list(CHECKPOINT_KEY)
    )


def checkpoint_history(decoded_df: DataFrame) -> DataFrame:
    """Return validation loss per run and epoch, flagging improvements and each run's best checkpoint."""
    run_window = Window.partitionBy("run_name")
    cumulative_window = run_window.orderBy("epoch_no")
    loss = F.col("bce_loss")
    previous_best = F.min(loss).over(
        cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    history = loss_metrics(filter_stage(decoded_df, VALIDATION)).select(
        *CHECKPOINT_KEY,
        loss.alias("validation_loss"),
        F.min(loss).over(cumulative_window).alias("best_so_far"),
        F.coalesce(
            loss < previous_best * (1 - _SUMMATION_TOLERANCE), F.lit(True)
        ).alias("is_saved"),
    )
    last_saved_epoch = F.max(F.when(F.col("is_saved"), F.col("epoch_no"))).over(
        run_window
    )
    return history.withColumn("is_best", F.col("epoch_no") == last_saved_epoch)


def leaderboard(history: DataFrame, test_metrics: DataFrame) -> DataFrame:
    """Rank runs by the test F1 of their checkpoint with the best validation loss."""
    best_checkpoints = history.filter("is_best").join(
        test_metrics, list(CHECKPOINT_KEY), "left"
    )
    ranked_df = with_row_number(
        best_checkpoints, F.round("f1_macro", 9).desc_nulls_last(), "run_name"
    )
    return ranked_df.select(
        "run_name",
        "place",
        "epoch_no",
        "validation_loss",
        F.coalesce("n", F.lit(0)).alias("n_test"),
        "accuracy",
        "f1_macro",
        "auc",
    )
