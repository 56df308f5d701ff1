"""Classification metrics for grouped predictions.

Input rows have the label ``is_duplicate`` and a ``prediction``, both 0 or 1. All metrics except
ROC AUC are derived from the four confusion matrix counts, computed in a single aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwright.functions.losses import CONTRASTIVE_MARGIN, contrastive_loss, log_loss
from pairwright.functions.vectors import array_literal
from pairwright.operators.ordering import with_running_total

# Maps each confusion matrix cell to its (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(
    scored: DataFrame, group_cols: Sequence[str], **mean_exprs: Column
) -> DataFrame:
    """Compute ``n``, the four ``CONFUSION_CELLS`` and the mean of each given expression per group."""
    label = F.col("is_duplicate")
    prediction = F.col("prediction")
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        *(
            F.count_if((label == a) & (prediction == p)).alias(cell)
            for cell, (a, p) in CONFUSION_CELLS.items()
        ),
        *(F.avg(expr).alias(name) for name, expr in mean_exprs.items()),
    )


def with_agreement_metrics(counts: DataFrame) -> DataFrame:
    """Add ``accuracy``, ``f1_macro``, ``f1_micro`` and Cohen's ``kappa`` to confusion counts.

    The macro average covers only the classes present; kappa is null if only one class is present.
    """
    tn, fp, fn, tp = (F.col(cell).cast("double") for cell in CONFUSION_CELLS)
    f1_class0, f1_class1 = (
        F.try_divide(2 * correct, 2 * correct + fp + fn) for correct in (tn, tp)
    )
    accuracy = F.try_divide(tn + tp, tn + fp + fn + tp)
    return counts.withColumns(
        {
            "accuracy": accuracy,
            "f1_macro": F.coalesce((f1_class0 + f1_class1) / 2, f1_class0, f1_class1),
            "f1_micro": accuracy,
            "kappa": F.try_divide(
                2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
            ),
        }
    )


def confusion_cells(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, each with its share of the true class."""
    class_sizes = {0: F.col("tn") + F.col("fp"), 1: F.col("fn") + F.col("tp")}
    cells = (
        F.struct(
            F.lit(label).alias("is_duplicate"),
            F.lit(prediction).alias("prediction"),
            F.col(cell).alias("n"),
            F.try_divide(cell, class_sizes[label]).alias("class_share"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    return counts.select(*group_cols, F.inline(F.array(*cells)))


def class_report(counts: DataFrame) -> DataFrame:
    """Expand confusion counts to one row per ``entry``: each class present, macro and weighted.

    Adds ``support``, ``n_predicted_0``, ``n_predicted_1``, ``precision``, ``recall`` and ``f1``.
    A metric with a zero denominator is 0.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    scores0 = _class_scores(tn, fn, fp)
    scores1 = _class_scores(tp, fp, fn)
    present0 = tn + fp + fn > 0
    present1 = tp + fp + fn > 0

    def average_scores(weight0: Column, weight1: Column) -> dict[str, Column]:
        return {
            name: F.try_divide(
                weight0 * scores0[name] + weight1 * scores1[name], weight0 + weight1
            )
            for name in scores0
        }

    macro = average_scores(present0.cast("int"), present1.cast("int"))
    entries = F.array(
        _report_entry("0", present0, tn, fp, scores0),
        _report_entry("1", present1, fn, tp, scores1),
        _report_entry("macro", present0 | present1, tn + fn, fp + tp, macro),
        _report_entry(
            "weighted",
            present0 | present1,
            tn + fn,
            fp + tp,
            average_scores(tn + fp, fn + tp),
        ),
    )
    return counts.select("*", F.inline(entries)).filter("occurs").drop("occurs")


def exact_auc(
    scored: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute the exact ``auc`` per group, or null if a class is absent. Ties count as half."""
    label_counts = _count_labels_by_score(scored, group_cols, score_col)
    return _auc_from_counts(
        with_running_total(label_counts, group_cols, score_col, F.col("negatives")),
        group_cols,
    )


def approx_auc(
    scored: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate ``auc`` per group within ``max_error``, with exact ``n_duplicate`` and ``n_non_duplicate``.

    A single pass summarises each class as evenly spaced score quantiles. For each class, the quantile
    spacing and the percentile sketch each shift the CDF by at most a fifth of ``max_error``.
    """
    n_quantiles = math.ceil(2.5 / max_error)
    levels = array_literal((index + 0.5) / n_quantiles for index in range(n_quantiles))
    class_stats = scored.groupBy(*group_cols, "is_duplicate").agg(
        F.count("*").alias("n"),
        F.percentile_approx(score_col, levels, 2 * n_quantiles).alias("scores"),
    )
    quantiles = class_stats.repartition(*group_cols).withColumn(
        score_col, F.explode("scores")
    )
    label, n = F.col("is_duplicate"), F.col("n")
    class_sizes = F.max(n * label).alias("n_duplicate"), F.max(n * (1 - label)).alias(
        "n_non_duplicate"
    )
    label_counts = _count_labels_by_score(
        quantiles, group_cols, score_col, *class_sizes
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy(score_col)
    )
    ranked = label_counts.withColumn(
        "before", cumulative_negatives - F.col("negatives")
    )
    return _auc_from_counts(
        ranked,
        group_cols,
        *(F.max(c).alias(c) for c in ("n_duplicate", "n_non_duplicate")),
    )


def probability_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, log loss, agreement metrics, weighted F1 and AUC per group.

    The input needs a ``probability`` column and is scanned twice.
    """
    loss = log_loss(F.col("probability"), F.col("is_duplicate"))
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    weighted_f1_sum = (tn + fp) * _class_scores(tn, fn, fp)["f1"] + (
        fn + tp
    ) * _class_scores(tp, fp, fn)["f1"]
    counts = with_agreement_metrics(confusion_counts(scored, group_cols, log_loss=loss))
    counts = counts.withColumn("f1_weighted", weighted_f1_sum / F.col("n"))
    return counts.join(exact_auc(scored, group_cols, "probability"), list(group_cols))


def with_predicted_shares(report: DataFrame) -> DataFrame:
    """Add the prediction counts of a ``class_report`` as shares of the support (null for zero support)."""
    return report.withColumns(
        {
            f"share_predicted_{c}": F.try_divide(f"n_predicted_{c}", "support")
            for c in (0, 1)
        }
    )


def contrastive_summary(
    scored: DataFrame, margin: float = CONTRASTIVE_MARGIN
) -> DataFrame:
    """Return one row with the mean contrastive loss of the ``cosine`` column, overall and per class."""
    label, loss = F.col("is_duplicate"), F.col("loss")
    return scored.withColumn(
        "loss", contrastive_loss(F.col("cosine"), label, margin)
    ).agg(
        F.count("*").alias("n"),
        F.count_if(label == 1).alias("n_duplicate"),
        F.avg(loss).alias("loss"),
        F.avg(F.when(label == 1, loss)).alias("duplicate_loss"),
        F.avg(F.when(label == 0, loss)).alias("non_duplicate_loss"),
    )


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    ratios = {
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, tp + fn),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
    }
    return {name: F.coalesce(ratio, F.lit(0.0)) for name, ratio in ratios.items()}


def _report_entry(
    entry: str,
    is_present: Column,
    n_predicted_0: Column,
    n_predicted_1: Column,
    scores: dict[str, Column],
) -> Column:
    return F.struct(
        F.lit(entry).alias("entry"),
        is_present.alias("occurs"),
        (n_predicted_0 + n_predicted_1).alias("support"),
        n_predicted_0.alias("n_predicted_0"),
        n_predicted_1.alias("n_predicted_1"),
        *(score.alias(name) for name, score in scores.items()),
    )


def _count_labels_by_score(
    scored: DataFrame, group_cols: Sequence[str], score_col: str, *aggs: Column
) -> DataFrame:
    label = F.col("is_duplicate")
    return scored.groupBy(*group_cols, score_col).agg(
        F.sum(label).alias("positives"), F.sum(1 - label).alias("negatives"), *aggs
    )


def _auc_from_counts(
    ranked: DataFrame, group_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute AUC as the fraction of concordant pairs; ``before`` counts the lower-scored negatives."""
    n_concordant = F.sum(
        F.col("positives") * (F.col("before") + F.col("negatives") / 2)
    )
    n_comparisons = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked.groupBy(*group_cols).agg(
        *aggs, F.try_divide(n_concordant, n_comparisons).alias("auc")
    )
