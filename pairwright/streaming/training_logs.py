"""Incrementally update confusion matrix counts from streaming training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairwright.operators.evaluation import CONFUSION_CELLS, confusion_counts
from pairwright.operators.training_logs import EVALUATION_KEY, LOG_KEY, latest_outputs
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.storage import cached
from pairwright.streaming.batches import BatchTable, start_batches
from pairwright.streaming.keyed_table import KeyedTable

_GROUP_SCHEMA = "run_name string, epoch_no int, stage string"
_OUTPUT_SCHEMA = f"{_GROUP_SCHEMA}, pair_id bigint, logged_at timestamp, is_duplicate int, prediction int"


def count_table(output: OutputFolder) -> BatchTable:
    """Return the table written by ``start_counting``. Its latest batch holds the current totals."""
    count_schema = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)
    return BatchTable(
        output.spark,
        output.path("confusion_counts"),
        f"{_GROUP_SCHEMA}, {count_schema}",
    )


def start_counting(
    logs: DataFrame,
    output: OutputFolder,
    trigger_interval: str | None = None,
    drop_superseded: bool = False,
) -> StreamingQuery:
    """Aggregate each pair's latest prediction into ``count_table`` by run, epoch and stage.

    Each batch retracts the previous counts of its pairs and adds their updated counts. A rerun
    epoch therefore replaces its earlier results, and stale rows that arrive late have no effect.
    """
    counts = count_table(output)
    predictions = KeyedTable(
        output.spark,
        output.path("latest_outputs"),
        _OUTPUT_SCHEMA,
        LOG_KEY,
        ["logged_at"],
        drop_superseded,
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with cached(latest_outputs(batch_df).drop("margin")) as updates:
            with cached(predictions.lookup(updates, before=batch_no)) as previous:
                latest = predictions.newest(previous.unionByName(updates))
                counts.add_counts(
                    batch_no,
                    _signed_confusion_counts(latest, 1).union(
                        _signed_confusion_counts(previous, -1)
                    ),
                    EVALUATION_KEY,
                )
            predictions.upsert(batch_no, updates)

    return start_batches(
        logs, process_batch, f"{counts.location}_progress", trigger_interval
    )


def _signed_confusion_counts(predictions: DataFrame, sign: int) -> DataFrame:
    signed_counts = ((sign * F.col(cell)).alias(cell) for cell in CONFUSION_CELLS)
    return confusion_counts(predictions, EVALUATION_KEY).select(
        *EVALUATION_KEY, *signed_counts
    )
