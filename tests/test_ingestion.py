"""Ingestion tests. The malformed CSV files used here are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from pairwright.plans import ingestion
from pairwright.sources.schemas import PAIR_COLUMNS
from tests import brute_force
from tests.odd_tables import CSV_HEADER, START_TIME
from tests.support import (
    assert_same_rows,
    load,
    collect_records,
    read_report,
    write_tables,
)


def expected_records(data_dir):
    return [
        r
        for file in load(data_dir, "pair_files")
        for r in brute_force.delivered_records(file)
    ]


def test_valid_records_match_standard_csv_reader(spark, data_dir):
    assert_same_rows(
        ingestion.ingest_pair_files(spark, data_dir), expected_records(data_dir)
    )


def test_fuzzed_files_match_standard_csv_reader(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        b"a",
        b"b",
        b" ",
        b'"',
        b'""',
        b",",
        b"\n",
        b"\r\n",
        b"\\",
        b"\xe2\x82",
        b"\xc3\xa9",
    ]
    fragments += [b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90", b"\xff"]

    def generate_field():
        content = b"".join(rng.choices(fragments, k=rng.randrange(4)))
        return rng.choice([content, b'"' + content.replace(b'"', b'""') + b'"'])

    def generate_csv():
        lines = [
            b",".join([b"1,2,3", generate_field(), generate_field(), b"1"])
            for _ in range(5)
        ]
        return b"\n".join([CSV_HEADER, *lines])

    files = [
        (n, "a.csv", START_TIME, rng.choice(["UTF-8", "ISO-8859-1"]), generate_csv())
        for n in range(500)
    ]
    data_dir = write_tables(tmp_path, pair_files=files)
    assert_same_rows(
        ingestion.ingest_pair_files(spark, data_dir), expected_records(data_dir)
    )


def test_preserves_large_quoted_field_and_bare_carriage_return(spark, tmp_path):
    content = CSV_HEADER + b'\n1,2,3,"' + b'x""\n' * 100_000 + b'",a\rb,1\n'
    data_dir = write_tables(
        tmp_path, pair_files=[(1, "a.csv", START_TIME, "UTF-8", content)]
    )
    (record,) = collect_records(ingestion.ingest_pair_files(spark, data_dir))
    assert (record["question1"], record["question2"]) == ('x"\n' * 100_000, "a\rb")


def test_bad_records_are_quarantined_once_with_reason(spark, odd_dir, tmp_path):
    for _ in range(2):
        ingested_df = ingestion.ingest_pair_files(spark, odd_dir, str(tmp_path))

    assert_same_rows(ingested_df, expected_records(odd_dir))
    quarantined = collect_records(spark.read.parquet(str(tmp_path / "quarantine")))
    assert Counter(row["reason"] for row in quarantined) == {
        "bad id": 4,
        "unclosed quote": 2,
        "too few fields": 1,
        "too many fields": 1,
        "bad is_duplicate": 1,
    }
    assert all(row["file_name"] and row["record"] for row in quarantined)


def test_ingest_csv_folder_matches_standard_csv_reader(spark, odd_dir, tmp_path):
    files = [
        file for file in load(odd_dir, "pair_files") if file["text_encoding"] == "UTF-8"
    ]
    for file in files:
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["csv_bytes"] or b"")

    ingested_df = ingestion.ingest_csv_folder(spark, str(tmp_path)).select(
        *PAIR_COLUMNS
    )
    assert_same_rows(
        ingested_df, [r for file in files for r in brute_force.delivered_records(file)]
    )


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_pair_files,
        ingestion.ingest_csv_folder,
        ingestion.import_pairs_csv,
    ],
)
def test_missing_input_raises(spark, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / "absent"))


def test_import_pairs_csv_writes_question_pairs_table(spark, tmp_path):
    (tmp_path / "train.csv").write_bytes(
        CSV_HEADER + b'\r\n1,2,3,caf\xe9,"a, ""b""",1\r\n4,5,6,NA,,\r\n'
    )
    ingestion.import_pairs_csv(
        spark, str(tmp_path / "train.csv"), str(tmp_path), "ISO-8859-1"
    )

    rows = [tuple(row.values()) for row in load(tmp_path, "question_pairs")]
    assert rows == [(1, 2, 3, "café", 'a, "b"', 1), (4, 5, 6, "NA", None, None)]


def test_import_does_not_overwrite_externally_written_table(spark, tmp_path):
    (tmp_path / "train.csv").write_bytes(CSV_HEADER)
    write_tables(tmp_path, question_pairs=[(1, 2, 3, "a", "b", 0)])
    with pytest.raises(FileExistsError):
        ingestion.import_pairs_csv(spark, str(tmp_path / "train.csv"), str(tmp_path))
    assert len(load(tmp_path, "question_pairs")) == 1


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        *'a ,"\\\n\r\t#\0\x1a\x85',
        '""',
        "\r\n",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(4000)]
    pairs = [
        (n, 1, 2, texts[n], texts[-n], rng.choice([0, 1, None])) for n in range(2000)
    ]
    data_dir = write_tables(tmp_path, question_pairs=pairs)

    for _ in range(2):
        result_df = ingestion.pairs_csv_round_trip(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_same_rows(result_df, load(data_dir, "question_pairs"))


def test_sheet_nulls_are_reported_per_column(spark, odd_dir, tmp_path):
    rows = collect_records(
        ingestion.coerce_feature_sheet(spark, odd_dir, str(tmp_path))
    )
    column_stats = [
        e
        for e in read_report(tmp_path, "sheet_nulls")
        if e["column_name"] != "is_duplicate"
    ]

    assert len(column_stats) == 16
    for metric in ("n_null_before", "n_null_after"):
        assert sum(entry[metric] for entry in column_stats) == sum(
            row[metric] for row in rows
        )
    assert sum(entry["n_not_numeric"] for entry in column_stats) == 16
