"""Read and write pair tables as RFC 4180 CSV for use with other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwright.sources.schemas import PAIR_COLUMNS, SCHEMAS

# Spark's defaults escape with backslashes, trim fields and drop NUL characters, all of which corrupt text.
_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_pairs_csv(pairs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write pairs as UTF-8 CSV files, each with a header."""
    pairs.select(*PAIR_COLUMNS).write.csv(
        path, mode=mode, emptyValue="", lineSep="\n", **_DIALECT
    )


def read_pairs_csv(
    spark: SparkSession, path: str, encoding: str = "UTF-8", line_end: str | None = "\n"
) -> DataFrame:
    """Read well-formed pair files; empty fields become null and malformed records raise an error.

    ``line_end=None`` detects LF or CRLF per file. For files that may contain invalid records, use
    ``pairwright.sources.deliveries``, which separates them for quarantine.
    """
    return spark.read.csv(
        path,
        schema=SCHEMAS["question_pairs"],
        encoding=encoding,
        lineSep=line_end,
        multiLine=True,
        mode="FAILFAST",
        **_DIALECT,
    )
