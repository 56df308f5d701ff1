"""Schemas and reader for the corpus tables, each stored as ``<name>.parquet`` (a file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwright.sources.storage import join_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises ``AnalysisException`` if the table is missing."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )
