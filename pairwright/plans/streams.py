"""Structured Streaming jobs that process a table's files as they arrive.

By default a job processes all available files and returns its output table; a rerun with the
same output folder reads only new files. With a trigger ``interval`` such as ``"1 minute"`` it
runs continuously instead. ``drop_superseded`` lets a continuously running job delete the
superseded snapshots that it wrote itself.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pairwright.models.scoring import load_model, save_model
from pairwright.models.trees import DEFAULT_FOREST_ROWS, fit_random_forest
from pairwright.operators.cleaning import drop_null_texts
from pairwright.operators.evaluation import CONFUSION_CELLS, with_agreement_metrics
from pairwright.operators.features import side_counts
from pairwright.operators.training_logs import EVALUATION_KEY
from pairwright.plans.batch_scoring import lexical_training_rows
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.tables import (
    read_pairs,
    read_stop_words,
    read_table,
    stream_table,
)
from pairwright.streaming import deliveries, requests, training_logs

# Keep the model small, since every micro-batch ships it to its tasks.
REQUEST_MODEL_SETTINGS = {"n_trees": 25, "max_depth": 10, "n_groves": 1}


def stream_request_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute the 37 pair features once for each request in ``pair_requests`` that has both texts."""
    output = OutputFolder(spark, output_dir)
    stream_df = stream_table(spark, data_dir, "pair_requests")
    counts = _load_or_compute_side_counts(data_dir, output)
    stop_words = read_stop_words(spark, data_dir)
    requests.start_featuring(
        stream_df, counts, stop_words, output, interval
    ).awaitTermination()
    return requests.feature_table(output).read()


def stream_classify_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    max_train_rows: int = DEFAULT_FOREST_ROWS,
    shards: int | None = None,
) -> DataFrame:
    """Classify each request in ``pair_requests`` exactly once, rejecting those with a missing text.

    The first run trains and saves ``request_model`` on the labelled pairs; later runs reuse it.
    The random forest trains on at most ``max_train_rows`` pairs, in ``shards`` fixed partitions.
    """
    output = OutputFolder(spark, output_dir)
    stream_df = stream_table(spark, data_dir, "pair_requests")
    counts = _load_or_compute_side_counts(data_dir, output)
    stop_words = read_stop_words(spark, data_dir)
    model = _load_or_train_model(data_dir, output, max_train_rows, shards)
    requests.start_classifying(
        stream_df, model, counts, stop_words, output, interval
    ).awaitTermination()
    return requests.verdict_table(output).read()


def stream_daily_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Classify ``pair_requests`` by embedding similarity and count the outcomes per UTC day."""
    output = OutputFolder(spark, output_dir)
    stream_df = stream_table(spark, data_dir, "pair_requests")
    embeddings = read_table(spark, data_dir, "question_embeddings")
    requests.start_daily_counts(
        stream_df, embeddings, output, interval
    ).awaitTermination()
    return requests.daily_table(output).latest()


def stream_confusion_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    drop_superseded: bool = False,
) -> DataFrame:
    """Incrementally update confusion counts and accuracy per run, epoch and stage from ``model_logits``."""
    output = OutputFolder(spark, output_dir)
    stream_df = stream_table(spark, data_dir, "model_logits")
    training_logs.start_counting(
        stream_df, output, interval, drop_superseded
    ).awaitTermination()
    counts = training_logs.count_table(output).latest()
    return with_agreement_metrics(counts).select(
        *EVALUATION_KEY, *CONFUSION_CELLS, "accuracy"
    )


def stream_merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    drop_superseded: bool = False,
) -> DataFrame:
    """Upsert new and corrected pairs from ``pair_files`` into a copy of ``question_pairs``.

    Each id takes the values and ``file_id`` of its latest delivery; invalid records are quarantined.
    """
    output = OutputFolder(spark, output_dir)
    stream_df = stream_table(spark, data_dir, "pair_files")
    pairs = read_pairs(spark, data_dir)
    deliveries.start_merging(
        stream_df, pairs, output, interval, drop_superseded
    ).awaitTermination()
    return deliveries.pair_table(output).current().select(*pairs.columns, "file_id")


def _load_or_compute_side_counts(
    data_dir: str, output: OutputFolder
) -> list[DataFrame]:
    """Return question frequencies as of the first run, so features stay stable across restarts."""
    counts = side_counts(drop_null_texts(read_pairs(output.spark, data_dir)))
    return [
        output.table_once(f"side{side}_counts", table)
        for side, table in enumerate(counts, 1)
    ]


def _load_or_train_model(
    data_dir: str, output: OutputFolder, max_train_rows: int, shards: int | None
) -> PipelineModel:
    model_dir = output.path("request_model")
    if saved_model := load_model(output.spark, model_dir):
        return saved_model
    train_df = lexical_training_rows(output.spark, data_dir, shards)
    model = fit_random_forest(
        train_df, **REQUEST_MODEL_SETTINGS, max_train_rows=max_train_rows
    )
    train_stats = {
        "n_rows": model.stages[-1].n_train_rows,
        "n_shards": train_df.rdd.getNumPartitions(),
    }
    output.record("request_model", [train_stats])
    save_model(output.spark, model, model_dir)
    return load_model(output.spark, model_dir)
