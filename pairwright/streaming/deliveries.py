"""Ingest a stream of CSV files with new and corrected pairs, and upsert them into the pair table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairwright.operators.cleaning import label_counts
from pairwright.operators.partitioning import shuffle_parallelism
from pairwright.sources.deliveries import (
    PRECEDENCE,
    bad_records,
    parse_deliveries,
    valid_records,
)
from pairwright.sources.metrics_table import Counters, MetricsTable, safe_folder_name
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.schemas import PAIR_COLUMNS, SCHEMAS
from pairwright.sources.storage import cached
from pairwright.streaming.batches import BatchTable, start_batches
from pairwright.streaming.keyed_table import KeyedTable

INGEST_JOB = "ingest"

_ORIGIN_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp, record_no int"
)


def pair_table(output: OutputFolder, drop_superseded: bool = False) -> KeyedTable:
    """Return the table of merged pairs, including source file metadata where available."""
    schema = f"{SCHEMAS['question_pairs']}, {_ORIGIN_SCHEMA}"
    return KeyedTable(
        output.spark,
        output.path("merged_pairs"),
        schema,
        ["id"],
        PRECEDENCE,
        drop_superseded,
    )


def quarantine_table(output: OutputFolder) -> BatchTable:
    """Return the table of bad records quarantined by ``start_merging``."""
    schema = f"{_ORIGIN_SCHEMA}, reason string, record string"
    return BatchTable(output.spark, output.path("merge_quarantine"), schema)


def start_merging(
    files: DataFrame,
    initial_pairs: DataFrame,
    output: OutputFolder,
    trigger_interval: str | None = None,
    drop_superseded: bool = False,
) -> StreamingQuery:
    """Upsert incoming records into ``pair_table``, seeding it with ``initial_pairs`` on the first run."""
    table = pair_table(output, drop_superseded)
    quarantine = quarantine_table(output)
    table.initialise(initial_pairs)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        repartitioned = batch_df.repartition(
            shuffle_parallelism(output.spark), "file_id"
        )
        with cached(parse_deliveries(repartitioned)) as parsed:
            quarantine.write(batch_no, bad_records(parsed))
            table.upsert(batch_no, valid_records(parsed))

    return start_batches(
        files, process_batch, output.path("merged_pairs_progress"), trigger_interval
    )


def record_table(output: OutputFolder, run_id: str) -> BatchTable:
    """Return the table of valid records written by a ``start_ingesting`` run, including duplicates."""
    location = output.path("ingested_records", safe_folder_name(run_id))
    return BatchTable(
        output.spark, location, f"file_id bigint, {SCHEMAS['question_pairs']}"
    )


def start_ingesting(
    files: DataFrame,
    output: OutputFolder,
    metrics: MetricsTable,
    run_id: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid records from incoming files to ``record_table`` and log per-batch counts.

    Metrics are logged before Spark commits the batch. A listener would only be notified after the
    commit, and would lose that batch's counts if the job stopped in between.
    """
    table = record_table(output, run_id)
    metrics.log(INGEST_JOB, run_id, dict.fromkeys(["n_read", *label_counts()], 0))

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if metrics.has(INGEST_JOB, run_id, batch_no) and table.finished([batch_no]):
            return
        counters = Counters()
        raw_df = counters.watch(
            batch_df.repartition(shuffle_parallelism(output.spark), "file_id"),
            n_read=F.count("*"),
        )
        valid_df = valid_records(parse_deliveries(raw_df)).select(
            "file_id", *PAIR_COLUMNS
        )
        observed_df = counters.watch(valid_df, **label_counts())
        if table.finished([batch_no]):
            observed_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_no, observed_df)
        metrics.log(INGEST_JOB, run_id, counters.values(), batch_no)

    return start_batches(
        files, process_batch, f"{table.location}_progress", trigger_interval
    )
