"""Write a job's output tables and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pairwright.sources.pair_csv import read_pairs_csv, write_pairs_csv
from pairwright.sources.storage import (
    MARK_SUCCESS,
    find_paths,
    is_file,
    join_path,
    scratch_folder,
    timestamped_name,
    write_new_file,
)

MAX_REPORT_ROWS = 10_000

logger = logging.getLogger(__name__)


class OutputFolder:
    """A folder with one sub-folder per table and a ``reports`` folder of JSON Lines files.

    A rerun overwrites its own tables, appends to the reports and leaves everything else unchanged.
    Without a location, output goes to a scratch folder that lasts for the application's lifetime.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location) if location else scratch_folder(spark)

    def path(self, *names: str) -> str:
        """Return a path under this folder."""
        return join_path(self.location, *names)

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.options(**MARK_SUCCESS).parquet(
            self._replaceable(name), mode="overwrite"
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def table_once(self, name: str, df: DataFrame) -> DataFrame:
        """Return the table if an earlier run committed it; otherwise save ``df`` and read it back."""
        if find_paths(self.spark, self.path(name, "_SUCCESS")):
            return self.spark.read.parquet(self.path(name))
        return self.save_table(name, df)

    def save_pairs_csv(self, name: str, pairs: DataFrame) -> DataFrame:
        """Write pairs as CSV files and read them back."""
        write_pairs_csv(pairs, self._replaceable(name), mode="overwrite")
        return read_pairs_csv(self.spark, self.path(name))

    def report(self, name: str, summary: DataFrame) -> list[dict]:
        """Collect a small summary DataFrame, write it with ``record`` and return its rows as dicts."""
        rows = summary.coalesce(1).take(MAX_REPORT_ROWS + 1)
        if len(rows) > MAX_REPORT_ROWS:
            raise ValueError(
                f"{name} has over {MAX_REPORT_ROWS} rows; save it as a table instead"
            )
        entries = [row.asDict(recursive=True) for row in rows]
        self.record(name, entries)
        return entries

    def record(self, name: str, entries: Iterable[Mapping]) -> None:
        """Log entries and append them, with a timestamp, to ``reports/<name>``."""
        now = datetime.now(UTC)
        lines = [
            json.dumps({"reported_at": now, **entry}, default=str) for entry in entries
        ]
        for line in lines:
            logger.info("%s %s", name, line)
        location = self.path("reports", name, f"{timestamped_name()}.json")
        write_new_file(
            self.spark, location, "".join(f"{line}\n" for line in lines).encode()
        )

    def _replaceable(self, name: str) -> str:
        """Return a table's path, raising if overwriting it would delete files that are not table output."""
        location = self.path(name)
        existing_paths = (
            [location]
            if is_file(self.spark, location)
            else find_paths(self.spark, f"{location}/*")
        )
        for path in existing_paths:
            if not path.rpartition("/")[2].startswith(("part-", "_", ".")):
                raise FileExistsError(
                    f"{path} is not part of a table; choose another output folder"
                )
        return location
