"""Read the input tables, each stored as ``<name>.parquet`` (a file or a folder of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwright.sources.schemas import SCHEMAS
from pairwright.sources.storage import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A missing table raises ``AnalysisException``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled ``question_pairs`` table, the main input of most jobs."""
    return read_table(spark, data_dir, "question_pairs")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``stop_words`` table of function words that carry no topic information."""
    return read_table(spark, data_dir, "stop_words")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up new Parquet files."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    pattern = join_path(data_dir, "{" + name + ".parquet}")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern)
