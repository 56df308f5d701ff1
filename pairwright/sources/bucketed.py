"""Read and write Parquet tables that are bucketed by key and optionally partitioned.

Filters on the partition columns benefit from partition pruning. A join on the bucket key does not
shuffle the table, and two tables with the same bucket count join without any exchange. Spark tracks
bucketing only in its catalog, so the layout is saved next to the data for any session to register.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairwright.sources.storage import (
    qualify_path,
    join_path,
    read_json,
    write_new_file,
)

_ROWS, _LAYOUT = "rows", "layout.json"


def write_bucketed(
    df: DataFrame,
    location: str,
    n_buckets: int,
    key: str = "id",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a table to a new folder, with one sorted file per bucket and partition, and read it back."""
    spark = df.sparkSession
    write_id = uuid.uuid4().hex
    path = qualify_path(spark, join_path(location, _ROWS))
    name = _table_name(path, write_id)
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(name, "parquet", partitionBy=list(partition_by), path=path)
    saved_df = spark.table(name)
    layout = {"key": key, "n_buckets": n_buckets, "partition_by": partition_by}
    content = json.dumps(
        {"stamp": write_id, "columns": saved_df.schema.toDDL(), **layout}
    )
    write_new_file(spark, join_path(location, _LAYOUT), content.encode())
    return saved_df


def read_bucketed(spark: SparkSession, location: str) -> DataFrame:
    """Read a table fully written by ``write_bucketed``, registering it as an external table if needed."""
    layout = read_json(spark, join_path(location, _LAYOUT))
    path = qualify_path(spark, join_path(location, _ROWS))
    name = _table_name(path, layout["stamp"])
    partition_columns = ", ".join(layout["partition_by"])
    if not spark.catalog.tableExists(name):
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({layout['columns']}) USING parquet "
            + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
            + "CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS ".format(
                **layout
            )
            + f"LOCATION '{escaped_path}'"
        )
    if partition_columns:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _table_name(location: str, write_id: str) -> str:
    """Derive a deterministic name from the write id and location, so a copy elsewhere gets its own."""
    return f"pairwright_{uuid.uuid5(uuid.UUID(write_id), location).hex}"
