"""Test helpers for writing small input tables and for reading and comparing results."""

import json
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.functions import array_to_vector

from pairwright.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
    "array<array<float>>": pa.list_(pa.list_(pa.float32())),
}


def create_arrow_table(name, rows):
    """Build the named input table in Arrow from tuples in schema column order."""
    columns = [column.split(" ") for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables) -> str:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(name, rows), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def create_training_df(spark, features, labels):
    """Build a DataFrame from a feature matrix and labels, with the schema every ``fit`` expects."""
    table = pa.table(
        {
            "id": range(len(labels)),
            "is_duplicate": np.int32(labels),
            "inputs": list(features),
        }
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumn("inputs", array_to_vector("inputs"))
    )


def load(data_dir, name) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def to_column_arrays(rows) -> dict[str, np.ndarray]:
    """Convert records or a DataFrame to one array per column, sorted by the first column."""
    rows = rows if isinstance(rows, list) else collect_records(rows)
    rows = sorted(rows, key=lambda row: next(iter(row.values())))
    return {name: np.array([row[name] for row in rows]) for name in rows[0]}


def group_rows(rows, *key_columns) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in key_columns), []).append(row)
    return groups


def read_report(output_dir, name) -> list[dict]:
    """Return all entries of a report, oldest first."""
    paths = sorted(Path(output_dir, "reports", name).glob("*.json"))
    return [
        json.loads(line) for path in paths for line in path.read_text().splitlines()
    ]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match on the columns of ``actual``, in any order, with floats within ``tolerance``."""
    actual = actual if isinstance(actual, list) else collect_records(actual)
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = sorted(
        actual[0], key=lambda name: any(_contains_floats(row[name]) for row in actual)
    )

    def row_sort_key(row):
        return [(row[name] is None, _sort_key(row[name])) for name in columns]

    for left, right in zip(
        sorted(actual, key=row_sort_key),
        sorted(expected, key=row_sort_key),
        strict=True,
    ):
        for name in columns:
            assert _is_close(
                left[name], right[name], tolerance
            ), f"{name}: {left} != {right}"


def _contains_floats(value) -> bool:
    return (
        any(map(_contains_floats, value))
        if isinstance(value, list)
        else isinstance(value, float)
    )


def _sort_key(value):
    if isinstance(value, list):
        return [(item is None, _sort_key(item)) for item in value]
    return round(value, 6) if isinstance(value, float) else value


def _is_close(left, right, tolerance) -> bool:
    if isinstance(left, list) and right is not None:
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
    return left == right
