"""Parse delivered CSV files into typed pair records and validate them.

Spark's CSV reader is not sufficient: the encoding varies per file, a record's position in its
file determines which correction takes precedence, and a file truncated inside a quoted field must
be detected. The regexes are possessive, so they take linear time and constant stack on any input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.sources.schemas import PAIR_COLUMNS

FILE_COLUMNS = ("file_id", "file_name", "delivered_at")
# Sort order for deduplication: the last record per id is kept.
PRECEDENCE = ("delivered_at", "file_id", "record_no")

# A quote opens a quoted field only as its first character; anywhere else it is a literal.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_RECORD = rf"(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)"
_UNCLOSED_FIELD = rf'\A"{_QUOTED_CONTENT}\z'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
# The byte order mark as decoded in UTF-8 and in ISO-8859-1.
_BYTE_ORDER_MARK = r"\A(?:\x{FEFF}|\xEF\xBB\xBF)"


def read_delivery_folder(
    spark: SparkSession, folder: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read a folder of ``*.csv`` files into a DataFrame with the ``pair_files`` schema."""
    if encoding not in ("UTF-8", "ISO-8859-1"):
        raise ValueError(f"deliveries are UTF-8 or ISO-8859-1, not {encoding!r}")
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
        F.lit(encoding).alias("text_encoding"),
        F.col("content").alias("csv_bytes"),
    )


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Return one row per non-header record, with file metadata, ``record_no`` and the pair columns.

    ``reason`` is null for valid records. Invalid records have a reason and keep their raw ``record``.
    """
    records = files.select(
        *FILE_COLUMNS,
        F.posexplode(F.regexp_extract_all(_decoded_text(), F.lit(_RECORD))).alias(
            "record_no", "record"
        ),
    ).filter(F.col("record_no") > 0)
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(f",({_FIELD})"))
    fields_df = records.withColumn("fields", fields).withColumns(
        {
            name: _unquote(F.get("fields", index))
            for index, name in enumerate(PAIR_COLUMNS)
        }
    )
    return fields_df.withColumn("reason", _rejection_reason()).select(
        *FILE_COLUMNS,
        "record_no",
        *(
            F.col(name).try_cast("bigint").alias(name)
            for name in ("id", "qid1", "qid2")
        ),
        "question1",
        "question2",
        F.col("is_duplicate").try_cast("int").alias("is_duplicate"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("record")).alias("record"),
    )


def valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", "record")


def bad_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with file metadata, position, rejection reason and raw text."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull())
    return rejected_df.select(*FILE_COLUMNS, "record_no", "reason", "record")


def _decoded_text() -> Column:
    text = F.when(
        F.col("text_encoding") == "ISO-8859-1", F.decode("csv_bytes", "ISO-8859-1")
    ).otherwise(F.make_valid_utf8(F.col("csv_bytes").cast("string")))
    return F.regexp_replace(text, _BYTE_ORDER_MARK, "")


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.concat(content, suffix))
        .otherwise(field)
    )


def _rejection_reason() -> Column:
    reason = (
        F.when(F.element_at("fields", -1).rlike(_UNCLOSED_FIELD), "unclosed quote")
        .when(F.size("fields") < len(PAIR_COLUMNS), "too few fields")
        .when(F.size("fields") > len(PAIR_COLUMNS), "too many fields")
    )
    for name in ("id", "qid1", "qid2"):
        value = F.col(name)
        is_invalid = value.try_cast("bigint").isNull() | ~value.rlike(r"\A[0-9]++\z")
        reason = reason.when(is_invalid, f"bad {name}")
    return reason.when(~F.col("is_duplicate").isin("0", "1"), "bad is_duplicate")
