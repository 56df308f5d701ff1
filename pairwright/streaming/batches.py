"""Run micro-batches with idempotent writes, so a query can be stopped safely at any time.

Spark replays an interrupted batch with the same batch number and rows. Each batch therefore
writes to a folder named after its number, and readers only see committed folders.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairwright.session import default_setting
from pairwright.sources.storage import (
    MARK_SUCCESS,
    find_paths,
    join_path,
    timestamped_name,
)

BEFORE_FIRST_BATCH = -1

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from the checkpoint.

    Without a ``trigger_interval`` such as ``"1 minute"``, the query stops after processing all
    available data. The state store defaults to RocksDB, so state can exceed the heap size.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with default_setting(stream.sparkSession, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER):
        return writer.start(checkpointLocation=checkpoint_location)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one ``batch-<number>`` folder per micro-batch.

    Each write attempt gets its own subfolder. Readers use the first committed attempt.
    """

    spark: SparkSession
    location: str
    schema: str

    def write(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch, unless an earlier attempt already committed it."""
        if not self.finished([batch_no]):
            attempt_path = join_path(self.batch_folder(batch_no), timestamped_name())
            df.write.options(**MARK_SUCCESS).parquet(attempt_path)

    def read(self, batch_nos: Iterable[int] | None = None) -> DataFrame:
        """Read the committed batches, optionally restricted to ``batch_nos``."""
        return self.spark.read.schema(self.schema).parquet(
            *self.finished(batch_nos).values()
        )

    def last_batch(self, before: int | None = None) -> int:
        """Return the highest committed batch number, or ``BEFORE_FIRST_BATCH`` if there is none.

        ``before`` is an exclusive upper bound. ``before - 1`` is checked first to avoid a full listing.
        """
        if before is not None and self.finished([before - 1]):
            return before - 1
        batch_nos = (
            batch_no
            for batch_no in self.finished()
            if before is None or batch_no < before
        )
        return max(batch_nos, default=BEFORE_FIRST_BATCH)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read ``last_batch``. Intended for tables where each batch writes a full snapshot."""
        return self.read([self.last_batch(before)])

    def add_counts(self, batch_no: int, deltas: DataFrame, key: Sequence[str]) -> None:
        """Write the previous batch's counts plus ``deltas``, dropping keys with no positive count."""
        count_columns = [name for name in deltas.columns if name not in key]
        combined = self.latest(before=batch_no).unionByName(deltas)
        totals = combined.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        self.write(batch_no, totals.filter(F.array_max(F.array(*count_columns)) > 0))

    def batch_folder(self, batch_no: int) -> str:
        """Return the folder that holds a batch's write attempts."""
        return join_path(self.location, f"batch-{batch_no}")

    def finished(self, batch_nos: Iterable[int] | None = None) -> dict[int, str]:
        """Map each batch number to its first committed attempt path, optionally only for ``batch_nos``."""
        batch_glob = (
            "*" if batch_nos is None else "{" + ",".join(map(str, batch_nos)) + "}"
        )
        markers = find_paths(
            self.spark, join_path(self.location, f"batch-{batch_glob}", "*", "_SUCCESS")
        )
        matches = (
            re.fullmatch(r"(.*/batch-(-?\d+)/[^/]+)/_SUCCESS", marker)
            for marker in markers[::-1]
        )
        return {int(match[2]): match[1] for match in matches}
