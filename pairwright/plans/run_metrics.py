"""Jobs that log their row counts and metrics by run id to a shared, persistent ``MetricsTable``.

The table is stored in ``metrics_dir``, which defaults to ``run_metrics`` in the output folder. Each job
returns its own metrics, including all previous runs. Rerunning a completed run is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.operators.cleaning import label_counts, preprocess, drop_null_texts
from pairwright.operators.partitioning import run_concurrently, repartition_small_scan
from pairwright.operators.training_logs import CHECKPOINT_KEY
from pairwright.plans.training_runs import evaluate_checkpoints
from pairwright.sources.metrics_table import Counters, MetricsTable
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.tables import read_pairs, stream_table
from pairwright.streaming.deliveries import INGEST_JOB, start_ingesting


def log_run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metrics_dir: str | None = None,
    run_id: str = "1",
) -> DataFrame:
    """Run preprocessing, ingestion and evaluation concurrently and return the full metrics table."""
    output, metrics = _open_outputs(spark, output_dir, metrics_dir)
    run_ids = {log_preprocessing: run_id, log_ingestion: run_id, log_evaluation: None}
    job_dirs = data_dir, output.location, metrics.location
    run_concurrently(spark, lambda job: job(spark, *job_dirs, run_ids[job]), run_ids)
    return metrics.totals()


def log_preprocessing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metrics_dir: str | None = None,
    run_id: str = "1",
) -> DataFrame:
    """Write ``preprocessed_pairs`` and log counts of rows read, dropped and written in the same pass."""
    output, metrics = _open_outputs(spark, output_dir, metrics_dir)
    if not metrics.has("preprocess", run_id):
        counters = Counters()
        pairs = counters.watch(
            repartition_small_scan(read_pairs(spark, data_dir)), n_read=F.count("*")
        )
        valid_pairs = counters.watch(drop_null_texts(pairs), **label_counts())
        output.save_table("preprocessed_pairs", preprocess(valid_pairs))
        counts = counters.values()
        metrics.log(
            "preprocess",
            run_id,
            counts | {"n_dropped": counts["n_read"] - counts["n_written"]},
        )
    return metrics.totals("preprocess")


def log_ingestion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metrics_dir: str | None = None,
    run_id: str = "1",
    interval: str | None = None,
) -> DataFrame:
    """Ingest the valid records of ``pair_files`` as a stream, and log the files read and rows written.

    Restarting with the same run id and output folder resumes where the stream stopped.
    """
    output, metrics = _open_outputs(spark, output_dir, metrics_dir)
    file_stream = stream_table(spark, data_dir, "pair_files")
    start_ingesting(file_stream, output, metrics, run_id, interval).awaitTermination()
    return metrics.totals(INGEST_JOB)


def log_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metrics_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Log each checkpoint's test metrics as run ``<run_name>/<epoch_no>``, filtered to ``run_id`` if given."""
    output, metrics = _open_outputs(spark, output_dir, metrics_dir)
    test_metrics = evaluate_checkpoints(spark, data_dir, output.location)
    runs = test_metrics.withColumn("run_id", F.concat_ws("/", *CHECKPOINT_KEY)).drop(
        *CHECKPOINT_KEY
    )
    metrics.log_runs(
        "evaluate", runs if run_id is None else runs.filter(F.col("run_id") == run_id)
    )
    return metrics.totals("evaluate")


def compact_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small entries of the metrics table at ``data_dir`` and return its unchanged totals."""
    metrics = MetricsTable(spark, data_dir)
    metrics.compact()
    return metrics.totals()


def _open_outputs(
    spark: SparkSession, output_dir: str | None, metrics_dir: str | None
) -> tuple[OutputFolder, MetricsTable]:
    output = OutputFolder(spark, output_dir)
    return output, MetricsTable(spark, metrics_dir or output.path("run_metrics"))
