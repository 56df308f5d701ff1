"""Shared storage utilities for reliable checkpoints, scratch folders and small files.

All I/O uses the cluster's Hadoop file system, so paths can be on HDFS or an object store, and
data that a job still needs survives executor loss.
"""

from __future__ import annotations

import atexit
import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pairwright.session import default_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_FILE_BYTES = 900 * 2**20
# Restarts detect completed writes by their ``_SUCCESS`` marker, which some clusters disable by default.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_staged_tables: ContextVar[ManagedFolders] = ContextVar("staged_tables")


def join_path(folder: str, *parts: str) -> str:
    """Join path parts, preserving any URI scheme."""
    return "/".join([str(folder).rstrip("/"), *parts])


def timestamped_name() -> str:
    """Generate a unique file name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="pairwright-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def stage_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder as compressed Parquet and read them back.

    Use this instead of ``materialise`` for large DataFrames: readers benefit from column pruning,
    and upstream shuffle files are released as soon as the table is written.
    """
    spark = rows.sparkSession
    location = _staged_tables.get(ManagedFolders(spark)).name_new(scratch_folder(spark))
    with default_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def releasing_staged(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread wrote with ``stage_table`` inside the block.

    The block must save its result before it exits.
    """
    staged_folders = ManagedFolders(spark)
    token = _staged_tables.set(staged_folders)
    try:
        yield
    finally:
        _staged_tables.reset(token)
        staged_folders.remove_all_but(())


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder that is deleted when the application exits."""
    folder = join_path(shared_folder(spark), f"pairwright-{uuid.uuid4().hex}")
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


class ManagedFolders:
    """Generates and tracks unique folder paths. An instance can only delete the folders it tracks."""

    def __init__(self, spark: SparkSession):
        self._spark, self._by_name = spark, {}

    def name_new(self, parent: str) -> str:
        """Register and return a new unique path under ``parent``."""
        name = timestamped_name()
        return self._by_name.setdefault(name, join_path(parent, name))

    def remove_all_but(self, retained_paths: Iterable[str]) -> None:
        """Delete every folder registered by ``name_new`` except those in ``retained_paths``."""
        for name in self._by_name.keys() - {
            location.rpartition("/")[2] for location in retained_paths
        }:
            file_system, path = _get_filesystem_and_path(
                self._spark, self._by_name.pop(name)
            )
            file_system.delete(path, True)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def write_new_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if the path already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.partial")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not publish {location}")


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a single file, such as a model, of at most ``MAX_FILE_BYTES``."""
    if file_size(spark, location) > MAX_FILE_BYTES:
        raise ValueError(f"{location} is larger than {MAX_FILE_BYTES} bytes")
    return bytes(
        spark.read.format("binaryFile").load(location).select("content").first()[0]
    )


def read_first_bytes(spark: SparkSession, location: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file without starting a Spark job."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> dict:
    """Read and parse a small JSON file, such as a manifest."""
    return json.loads(read_first_bytes(spark, location, file_size(spark, location)))


def file_size(spark: SparkSession, location: str) -> int:
    """Return the file size in bytes. Raise ``FileNotFoundError`` for a folder or a missing path."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.isFile(path):
        raise FileNotFoundError(location)
    return file_system.getFileStatus(path).getLen()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified absolute path, including the file system scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
