"""Import and export jobs for question pairs and feature sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.operators.cleaning import coerce_cells, coercion_null_counts
from pairwright.operators.partitioning import repartition_small_scan
from pairwright.sources.deliveries import (
    bad_records,
    parse_deliveries,
    read_delivery_folder,
    valid_records,
)
from pairwright.sources.large_csv import open_large_csv
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.pair_csv import read_pairs_csv
from pairwright.sources.schemas import PAIR_COLUMNS, SCHEMAS, SHEET_CELLS
from pairwright.sources.storage import materialise, releasing_staged, stage_table
from pairwright.sources.tables import read_pairs, read_table


def ingest_pair_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV files in ``pair_files`` into typed pairs and quarantine invalid records.

    Writes and returns ``ingested_pairs``, one row per valid record with its ``file_id``, without
    deduplicating. Invalid records are written to ``quarantine`` with their source file and a reason.
    """
    files = repartition_small_scan(read_table(spark, data_dir, "pair_files"))
    return _ingest(files, OutputFolder(spark, output_dir))


def ingest_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Ingest a folder of ``*.csv`` files in the same way as ``ingest_pair_files``."""
    return _ingest(
        read_delivery_folder(spark, data_dir, encoding), OutputFolder(spark, output_dir)
    )


def import_pairs_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Convert well-formed CSV files into the ``question_pairs`` table used by downstream jobs.

    Questions may contain line breaks, so one task streams each file. For large files, see ``load_csv_file``.
    """
    pairs = read_pairs_csv(spark, data_dir, encoding, line_end=None)
    return OutputFolder(spark, output_dir).save_table("question_pairs.parquet", pairs)


def load_csv_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoding: str = "UTF-8",
    split_bytes: int | None = None,
) -> DataFrame:
    """Load a single large CSV file at ``data_dir`` into the ``question_pairs`` table in parallel.

    ``record_no`` and ``byte_offset`` preserve the file order. ``encoding`` must be UTF-8 or ISO-8859-1, and
    each task reads about ``split_bytes``. Raises if the file is missing or a record is malformed; use
    ``salvage_csv_file`` to tolerate malformed records.
    """
    with open_large_csv(
        spark, data_dir, SCHEMAS["question_pairs"], encoding, split_bytes
    ) as pairs:
        return OutputFolder(spark, output_dir).save_table(
            "question_pairs.parquet", pairs
        )


def salvage_csv_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoding: str = "UTF-8",
    split_bytes: int | None = None,
    max_bad_share: float = 0.1,
) -> DataFrame:
    """Load a large CSV file like ``load_csv_file``, but quarantine malformed records.

    Each is written to ``quarantine`` with its ``record_no``, ``byte_offset``, ``reason`` and raw bytes, and
    the ``csv_records`` report counts records by reason. If the malformed fraction exceeds ``max_bad_share``,
    raises without modifying any existing ``question_pairs``. Returns all records, with null pair columns
    for the malformed ones.
    """
    output = OutputFolder(spark, output_dir)
    schema = SCHEMAS["question_pairs"]
    is_malformed = F.col("reason").isNotNull()
    with releasing_staged(spark):
        with open_large_csv(
            spark, data_dir, schema, encoding, split_bytes, keep_bad=True
        ) as parsed:
            records = stage_table(parsed)
        quarantined = output.save_table(
            "quarantine", records.filter(is_malformed).drop(*PAIR_COLUMNS)
        )
        counts = output.report(
            "csv_records", records.groupBy("reason").agg(F.count("*").alias("n"))
        )
        n_total = sum(row["n"] for row in counts)
        n_malformed = sum(row["n"] for row in counts if row["reason"])
        if n_malformed > max_bad_share * n_total:
            raise ValueError(
                f"{n_malformed} of {n_total} records are malformed; see {output.path('quarantine')}"
            )
        pairs = output.save_table("question_pairs.parquet", valid_records(records))
    return pairs.unionByName(quarantined.drop("record"), allowMissingColumns=True)


def pairs_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``question_pairs`` as CSV files in ``pairs_csv`` and read them back.

    The round trip is lossless, except that CSV does not distinguish empty strings from nulls.
    """
    pairs = read_pairs(spark, data_dir)
    return OutputFolder(spark, output_dir).save_pairs_csv("pairs_csv", pairs)


def coerce_feature_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the string cells of ``feature_sheet`` to numbers; invalid or non-finite values become null.

    Returns one row per id with null counts before and after. The ``sheet_nulls`` report has them per column.
    """
    sheet = read_table(spark, data_dir, "feature_sheet")
    null_counts = coercion_null_counts(sheet, ["is_duplicate", *SHEET_CELLS])
    OutputFolder(spark, output_dir).report("sheet_nulls", null_counts)
    return coerce_cells(sheet, SHEET_CELLS)


def _ingest(files: DataFrame, output: OutputFolder) -> DataFrame:
    parsed = materialise(parse_deliveries(files))
    output.save_table("quarantine", bad_records(parsed))
    return output.save_table(
        "ingested_pairs", valid_records(parsed).select("file_id", *PAIR_COLUMNS)
    )
