"""An upsert table that keeps the highest-version row per key, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.operators.ordering import newest
from pairwright.sources.storage import (
    MARK_SUCCESS,
    ManagedFolders,
    find_paths,
    join_path,
)
from pairwright.streaming.batches import BEFORE_FIRST_BATCH, BatchTable

# Number of hash buckets for keys. Must not change for an existing table.
N_BUCKETS = 16
BATCHES_PER_SNAPSHOT = 32
# A bucket is rewritten once its changed keys reach this fraction of its row count.
COMPACTION_THRESHOLD = 0.1

# Snapshot partition that holds the pending changes of all buckets that were not rewritten.
_CARRIED = -1


class KeyedTable:
    """A bucketed merge-on-read table in which each batch writes only its own changes.

    Changes are compacted into a snapshot every ``BATCHES_PER_SNAPSHOT`` batches. Only buckets that
    reach ``COMPACTION_THRESHOLD`` are rewritten, which bounds write amplification regardless of
    table size. With ``drop_superseded``, snapshots written by this instance are deleted once they
    are no longer needed, even for a batch replay. Snapshots from earlier runs are always retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
        drop_superseded: bool = False,
    ):
        self._snapshots = BatchTable(spark, join_path(location, "snapshots"), schema)
        self._changes = BatchTable(spark, join_path(location, "changes"), schema)
        self._key = list(key)
        self._version = list(version)
        self._written = ManagedFolders(spark)
        self._drop_superseded = drop_superseded

    def initialise(self, df: DataFrame) -> None:
        """Write the initial snapshot if none exists. ``df`` must have one row per key."""
        if not self._snapshots.finished():
            self._write_snapshot(
                BEFORE_FIRST_BATCH, df.withColumn("bucket", self._bucket())
            )

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        """Upsert a batch atomically, then compact if a snapshot is due."""
        self._changes.write(batch_no, self.newest(df))
        if (batch_no + 1) % BATCHES_PER_SNAPSHOT == 0 and not self._snapshots.finished(
            [batch_no]
        ):
            self._compact(batch_no)

    def current(self) -> DataFrame:
        """Return the current state of the full table."""
        bucket_paths, changes = self._parts(before=None)
        return self._merged(self._read(bucket_paths.values()), changes)

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest rows for ``keys``, pruning the scan by bucket and key range.

        ``keys`` is evaluated twice.
        """
        bucket_paths, changes = self._parts(before)
        range_exprs = (F.array(F.min(name), F.max(name)) for name in self._key)
        key_buckets, *key_ranges = keys.agg(
            F.collect_set(self._bucket()), *range_exprs
        ).first()
        candidates = self._read(
            path for bucket, path in bucket_paths.items() if bucket in key_buckets
        ).union(changes)
        for name, (low, high) in zip(self._key, key_ranges, strict=True):
            candidates = candidates.filter(F.col(name).between(low, high))
        return self.newest(candidates.join(keys, self._key, "left_semi"))

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest version."""
        return newest(df, self._key, self._version)

    def _compact(self, batch_no: int) -> None:
        bucket_paths, changes = self._parts(before=batch_no + 1)
        if self._drop_superseded:
            latest_snapshot_paths = self._snapshots.finished(
                [self._snapshots.last_batch()]
            ).values()
            referenced_paths = (
                path.rpartition("/")[0] for path in bucket_paths.values()
            )
            self._written.remove_all_but([*latest_snapshot_paths, *referenced_paths])

        change_counts = dict(
            self.newest(changes).groupBy(self._bucket()).count().collect()
        )
        # Taking the bucket from the file path lets the count read only Parquet footers, not column data.
        bucket_from_path = F.regexp_extract(
            "_metadata.file_path", r"bucket=(\d+)/[^/]*$", 1
        ).cast("int")
        sizes = dict(
            self._read(bucket_paths.values())
            .groupBy(bucket_from_path)
            .count()
            .collect()
        )
        to_compact = [
            bucket
            for bucket, n in change_counts.items()
            if n >= COMPACTION_THRESHOLD * sizes.get(bucket, 0)
        ]
        base_df = self._read(
            path for bucket, path in bucket_paths.items() if bucket in to_compact
        )
        merged_df = self._merged(base_df, changes)
        partition = F.when(self._bucket().isin(to_compact), self._bucket()).otherwise(
            _CARRIED
        )
        self._write_snapshot(batch_no, merged_df.withColumn("bucket", partition))

    def _write_snapshot(self, batch_no: int, df: DataFrame) -> None:
        attempt_path = self._written.name_new(self._snapshots.batch_folder(batch_no))
        sorted_df = df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self._key
        )
        sorted_df.write.options(**MARK_SUCCESS).partitionBy("bucket").parquet(
            attempt_path
        )

    def _parts(self, before: int | None) -> tuple[dict[int, str], DataFrame]:
        """Return the latest path of each bucket and the changes not yet compacted into the buckets."""
        end = self._changes.last_batch() + 1 if before is None else before
        bucket_paths = {}
        carried_path = None
        last_no = BEFORE_FIRST_BATCH
        for snapshot_no, attempt_path in sorted(self._snapshots.finished().items()):
            if snapshot_no < end:
                paths = find_paths(
                    self._snapshots.spark, join_path(attempt_path, "bucket=*")
                )
                bucket_paths |= {int(path.rpartition("=")[2]): path for path in paths}
                carried_path = bucket_paths.pop(_CARRIED, None)
                last_no = snapshot_no
        return bucket_paths, self._read(filter(None, [carried_path])).union(
            self._changes.read(range(last_no + 1, end))
        )

    def _merged(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into ``base_df``, comparing versions only for changed keys."""
        changed_keys = changes.select(*self._key).distinct()
        candidates = base_df.join(changed_keys, self._key, "left_semi").unionByName(
            changes
        )
        return base_df.join(changed_keys, self._key, "left_anti").unionByName(
            self.newest(candidates)
        )

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return self._snapshots.spark.read.schema(self._snapshots.schema).parquet(*paths)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._key), N_BUCKETS)
