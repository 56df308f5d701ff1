"""A persistent table of counts and metrics for all runs, with exactly-once appends.

An entry holds the metrics of one run or micro-batch. Each entry is written to its own folder and
becomes visible once the write completes. Writers skip entries that are already logged, and if two
writers race, readers keep the earliest row. Replays, reruns and crashes therefore never double-count.

Entries are appended to the job's latest numbered period. Compaction opens a new period and merges all
earlier ones into a single table, so readers do not have to list or open the older folders.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pairwright.sources.storage import (
    MARK_SUCCESS,
    find_paths,
    join_path,
    materialise,
    timestamped_name,
    write_new_file,
)

SCHEMA = "job string, run_id string, batch_no bigint, metric string, value double, logged_at timestamp"
# Sentinel ``batch_no`` for entries that do not belong to a micro-batch.
NO_BATCH = -1

_OPENED, _FINISHED = "_OPENED", "_SUCCESS"


class Counters:
    """Counts collected with ``DataFrame.observe`` during a write, avoiding an extra pass over the data.

    Observe a DataFrame after its last shuffle: only there does Spark count a retried task exactly once.
    """

    def __init__(self):
        self._observations: list[Observation] = []

    def watch(self, df: DataFrame, **counts: Column) -> DataFrame:
        """Return ``df`` with an observation that computes the given aggregates when an action runs."""
        self._observations.append(Observation())
        return df.observe(
            self._observations[-1],
            *(count.alias(name) for name, count in counts.items()),
        )

    def values(self) -> dict[str, int]:
        """Return all counts by name, blocking until an action has run on every observed DataFrame."""
        return {
            name: value
            for observation in self._observations
            for name, value in observation.get.items()
        }


@dataclass(frozen=True)
class MetricsTable:
    """The metrics table at ``location``, which is empty until the first entry is logged."""

    spark: SparkSession
    location: str

    def has(self, job: str, run_id: str, batch_no: int = NO_BATCH) -> bool:
        """Return whether ``log`` has committed this entry. The cost is independent of table size."""
        return bool(find_paths(self.spark, self._receipt(job, run_id, batch_no, "*")))

    def log(
        self,
        job: str,
        run_id: str,
        values: Mapping[str, float],
        batch_no: int = NO_BATCH,
    ) -> None:
        """Append the metrics of one run or micro-batch, unless they are already logged."""
        if not self.has(job, run_id, batch_no):
            columns = (
                F.lit(value).alias(name)
                for name, value in {"run_id": run_id, **values}.items()
            )
            metrics_df = _unpivot_metrics(
                self.spark.range(1, numPartitions=1).select(*columns)
            )
            self._append(job, metrics_df, batch_no)
            write_new_file(
                self.spark,
                self._receipt(job, run_id, batch_no, timestamped_name()),
                b"",
            )

    def log_runs(self, job: str, runs: DataFrame) -> None:
        """Append multiple runs, each a row of ``run_id`` and metrics, skipping those already logged."""
        new_df = materialise(
            _unpivot_metrics(runs.join(self.entries(job), "run_id", "left_anti"))
        )
        if not new_df.isEmpty():
            self._append(job, new_df, NO_BATCH)

    def entries(self, job: str | None = None) -> DataFrame:
        """Return deduplicated ``SCHEMA`` rows for one job or all jobs, each as it was first logged."""
        return self._read(
            [
                path
                for job_dir in self._job_folders(job)
                for path in self._parts(job_dir)
            ]
        )

    def totals(self, job: str | None = None) -> DataFrame:
        """Return ``value`` per ``job``, ``run_id`` and ``metric``, summed over a stream's micro-batches."""
        return (
            self.entries(job)
            .groupBy("job", "run_id", "metric")
            .agg(F.sum("value").alias("value"))
        )

    def compact(self) -> None:
        """Merge each job's entries into one table. Concurrent logging is safe, and nothing is deleted."""
        for job_dir in self._job_folders():
            if len(self._parts(job_dir)) > 1:
                period = str(self._latest_period(job_dir) + 1)
                write_new_file(
                    self.spark, join_path(job_dir, "periods", period, _OPENED), b""
                )
                merged_df = self._read(self._parts(job_dir))
                merged_df.write.options(**MARK_SUCCESS).parquet(
                    join_path(job_dir, "before", period)
                )

    def _job_folders(self, job: str | None = None) -> list[str]:
        return find_paths(
            self.spark, join_path(self.location, safe_folder_name(job) if job else "*")
        )

    def _receipt(self, job: str, run_id: str, batch_no: int, name: str) -> str:
        return join_path(
            self.location,
            safe_folder_name(job),
            "logged",
            f"{safe_folder_name(run_id)}.{batch_no}",
            name,
        )

    def _marked(self, parent: str, marker: str) -> list[str]:
        """Return the names of the folders in ``parent`` that contain the marker file."""
        return [
            path.split("/")[-2]
            for path in find_paths(self.spark, join_path(parent, "*", marker))
        ]

    def _latest_period(self, job_dir: str) -> int:
        return max(
            map(int, self._marked(join_path(job_dir, "periods"), _OPENED)), default=0
        )

    def _parts(self, job_dir: str) -> list[str]:
        """Return the paths of a job's latest compacted table and the entries written since."""
        first_period = max(
            map(int, self._marked(join_path(job_dir, "before"), _FINISHED)), default=0
        )
        paths = (
            [join_path(job_dir, "before", str(first_period))] if first_period else []
        )
        for period in range(first_period, self._latest_period(job_dir) + 1):
            period_dir = join_path(job_dir, "periods", str(period))
            paths += [
                join_path(period_dir, name)
                for name in self._marked(period_dir, _FINISHED)
            ]
        return paths

    def _read(self, paths: list[str]) -> DataFrame:
        metrics_df = self.spark.read.schema(SCHEMA).parquet(*paths)
        return metrics_df.groupBy("job", "run_id", "batch_no", "metric").agg(
            F.min_by("value", "logged_at").alias("value"),
            F.min("logged_at").alias("logged_at"),
        )

    def _append(self, job: str, df: DataFrame, batch_no: int) -> None:
        """Write an entry to the latest period.

        A concurrent compaction may miss the entry, so it is written again if a new period has opened.
        """
        metadata = {
            "job": F.lit(job),
            "batch_no": F.lit(batch_no).cast("long"),
            "logged_at": F.now(),
        }
        job_dir = join_path(self.location, safe_folder_name(job))
        written_period = None
        while written_period != (period := self._latest_period(job_dir)):
            location = join_path(job_dir, "periods", str(period), timestamped_name())
            df.withColumns(metadata).write.options(**MARK_SUCCESS).parquet(location)
            written_period = period


def safe_folder_name(name: str) -> str:
    """Build a unique, readable folder name from a hash and slug of a job name or run id."""
    return f"{hashlib.sha256(name.encode()).hexdigest()[:16]}-{re.sub('[^A-Za-z0-9]+', '-', name)[:64]}"


def _unpivot_metrics(runs: DataFrame) -> DataFrame:
    values = [runs[name].cast("double") for name in runs.columns if name != "run_id"]
    return runs.select("run_id", *values).unpivot("run_id", None, "metric", "value")
