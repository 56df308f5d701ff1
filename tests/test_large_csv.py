"""Tests for the large CSV reader. All input files are synthetic, and some are deliberately malformed."""

import csv
import io
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from pairwright.plans.ingestion import load_csv_file, salvage_csv_file
from pairwright.sources.large_csv import (
    extract_records,
    open_large_csv,
    resolve_split_states,
    split_fields,
    survey_splits,
)
from pairwright.sources.schemas import SCHEMAS
from pairwright.sources.tables import read_pairs
from tests.odd_tables import CSV_HEADER
from tests.support import get_executed_plan, read_report

CSV_FUZZ_TOKENS = (b'"', b'"', b",", b"\n", b"\r\n", b"x")
CSV_RECORDS = (
    '1,2,3,"a, ""b""\r\nc",NA,1\r\n'
    '4,5,6,"\r\n7,8,9,""looks"",""like a record"",0\r\n\r\n","",\r\n'
    "\r\n"
    '-10,0,007,5" nail, back\\slash\\,2\n\n'
    '"11",12,13,"café ÿ","ends in a comma,",0\r\n'
    '14,15,16,"""","\r\0\n"late,1'
)


def parse_reference_records(content, encoding):
    """Return the byte offset and fields of each record, including the header, using the stdlib parser."""
    lines = io.BytesIO(content).readlines()
    offsets = [0, *accumulate(map(len, lines))]
    reader = csv.reader(line.decode(encoding) for line in lines)
    record_ends = [(reader.line_num, fields) for fields in reader]
    return [
        (offsets[start], fields)
        for (start, _), (_, fields) in pairwise([(0, None), *record_ends])
        if fields
    ]


def parse_reference_rows(content, encoding):
    dtypes = int, int, int, str, str, int
    return [
        (
            *(
                dtype(field) if field else None
                for dtype, field in zip(dtypes, fields, strict=True)
            ),
            record_no,
            offset,
        )
        for record_no, (offset, fields) in enumerate(
            parse_reference_records(content, encoding)[1:], 1
        )
    ]


def load(spark, directory, content, **options):
    (directory / "train.csv").write_bytes(content)
    df = load_csv_file(spark, str(directory / "train.csv"), str(directory), **options)
    return [tuple(row) for row in df.orderBy("record_no").collect()]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(CSV_FUZZ_TOKENS)), st.integers(1, 9), st.integers(1, 3))
def test_record_boundaries_match_stdlib_on_fuzzed_input(
    tokens, split_bytes, batch_rows
):
    # The last line closes a quote if one is open, and is plain text otherwise.
    content = b"".join(tokens) + b'\nx"\n'
    lines = io.BytesIO(content).readlines()
    starts = [offset // split_bytes for offset in accumulate(map(len, lines))]
    batches = pa.table(
        {"start": starts, "length": [1] * len(lines), "line": lines}
    ).to_batches(batch_rows)
    split_states = resolve_split_states(
        tuple(batch.to_pylist()[0].values()) for batch in survey_splits(batches)
    )

    fragments = {}
    for fragment in (
        row
        for batch in extract_records(batches, split_states)
        for row in batch.to_pylist()
    ):
        fragments.setdefault(fragment["record_no"], []).append(fragment)
    assert list(fragments) == list(range(len(fragments)))
    assert all(
        part["is_whole"] == (len(parts) == 1)
        for parts in fragments.values()
        for part in parts
    )
    records = {
        parts[0]["byte_offset"]: b"".join(part["record"] for part in parts)
        for parts in fragments.values()
    }
    actual = [
        (pos, fields)
        for pos, raw in records.items()
        for _, fields in parse_reference_records(raw, "ascii")[:1]
    ]
    assert actual == parse_reference_records(content, "ascii")


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from([*CSV_FUZZ_TOKENS, b"\xef\xbb\xbf"])))
def test_parsed_fields_match_stdlib_on_fuzzed_input(tokens):
    content = b"".join(tokens) + b'\nx"\n'
    starts, expected = zip(*parse_reference_records(content, "latin-1"), strict=True)
    records = pa.array(
        [content[start:end] for start, end in pairwise([*starts, len(content)])]
    )

    for row, fields in zip(
        split_fields(records, ["a", "b"]).to_pylist(), expected, strict=True
    ):
        if len(fields) == 2:
            assert [*row.values()] == [
                *(field.encode("latin-1") or None for field in fields),
                None,
            ]
        else:
            assert [*row.values()] == [
                None,
                None,
                "too few fields" if len(fields) < 2 else "too many fields",
            ]


def test_loads_file_with_single_byte_splits(spark, tmp_path):
    content = '\N{BYTE ORDER MARK}h\r\n1,2,3,"é\r\n""\n",,\r\n4,5,6,,,'.encode()
    assert load(spark, tmp_path, content, split_bytes=1) == parse_reference_rows(
        content, "utf-8"
    )


@pytest.mark.parametrize("split_bytes", [17, None])
def test_handles_splits_inside_quotes_crlf_and_multibyte_characters(
    spark, tmp_path, split_bytes
):
    content = (
        b"\xef\xbb\xbf"
        + CSV_HEADER
        + b"\r\n"
        + CSV_RECORDS.replace("ÿ", "漢😀").encode()
    )
    assert load(
        spark, tmp_path, content, split_bytes=split_bytes
    ) == parse_reference_rows(content, "utf-8")


def test_loads_latin1_file_and_overwrites_pair_table_on_rerun(spark, tmp_path):
    content = CSV_HEADER + b"\n" + CSV_RECORDS.encode("latin-1")
    assert (
        load(spark, tmp_path, content)[3][3]
        == "caf\N{REPLACEMENT CHARACTER} \N{REPLACEMENT CHARACTER}"
    )
    assert load(
        spark, tmp_path, content, encoding="ISO-8859-1"
    ) == parse_reference_rows(content, "latin-1")
    assert read_pairs(spark, str(tmp_path)).count() == 5


def test_reads_in_parallel_without_shuffling_complete_records(spark, tmp_path):
    (tmp_path / "train.csv").write_bytes(
        CSV_HEADER + b"".join(b'\n%d,1,2,"a","b",0' % n for n in range(1000))
    )
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with open_large_csv(
        spark, f"{tmp_path}/train.csv", SCHEMAS["question_pairs"], split_bytes=2000
    ) as df:
        task_counts = (
            df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        assert "Exchange" not in get_executed_plan(df)
    assert len(task_counts) == 9 and max(row["count"] for row in task_counts) < 130
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


@pytest.mark.parametrize("content", [b"", CSV_HEADER + b"\r\n\r\n"])
def test_empty_or_header_only_file_returns_no_rows(spark, tmp_path, content):
    assert load(spark, tmp_path, content) == []


def test_missing_truncated_or_malformed_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_csv_file(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="inside a quote of record 2"):
        load(
            spark, tmp_path, CSV_HEADER + b'\n1,2,3,a,b,0\n4,5,6,"cut off\n7,8,9,a,b,0'
        )
    with pytest.raises(
        SparkRuntimeException,
        match="record 1 at byte 46 does not fit the schema: too few",
    ):
        load(spark, tmp_path, CSV_HEADER + b"\n1,2,3,too few,0")
    with pytest.raises(
        SparkRuntimeException,
        match="record 2 at byte 58 does not fit the schema: bad qid2",
    ):
        load(spark, tmp_path, CSV_HEADER + b"\n1,2,3,a,b,0\n4,5,6.5,a,b,0")


@pytest.mark.parametrize("split_bytes", [23, None])
def test_quarantines_malformed_records_verbatim_and_loads_valid_records(
    spark, tmp_path, split_bytes
):
    reasons = {
        b'1,2,3,"caf\xe9\r\n",b,1\r\n': None,
        b'4,5,"too few,\nover two lines, which\nlie in different splits"\n': "too few fields",
        b"7,8,9,\xff,b,0,\n": "too many fields",
        CSV_HEADER + b"\r\n": "bad id",
        b"10,9223372036854775808,12,a,b,0\n": "bad qid1",
        b"13,14,15,a,b,yes\n": "bad is_duplicate",
        b"16,17,18,a,b,0\r19,20,21,a,b,0\n": "carriage return outside quotes",
        b'22,23,24,"\r",,\n': None,
    }
    path = tmp_path / "train.csv"
    records = [CSV_HEADER + b"\n", *reasons]
    path.write_bytes(b"".join(records))
    result_df = salvage_csv_file(
        spark, str(path), str(tmp_path), "ISO-8859-1", split_bytes, max_bad_share=0.75
    )

    expected = [
        *zip(range(1, 9), accumulate(map(len, records)), reasons.values(), reasons)
    ]
    assert sorted(row[-3:] for row in result_df.collect()) == [
        record[:3] for record in expected
    ]
    assert (
        sorted(map(tuple, spark.read.parquet(f"{tmp_path}/quarantine").collect()))
        == expected[1:-1]
    )
    assert {
        entry["reason"]: entry["n"] for entry in read_report(tmp_path, "csv_records")
    }[None] == 2

    path.write_bytes(b"".join(records[:-1]))
    with pytest.raises(ValueError, match="6 of 7 records are malformed"):
        salvage_csv_file(spark, str(path), str(tmp_path), max_bad_share=0.75)
    pairs = sorted(map(tuple, read_pairs(spark, str(tmp_path)).collect()))
    assert pairs == [(1, 2, 3, "café\r\n", "b", 1), (22, 23, 24, "\r", None, None)]
