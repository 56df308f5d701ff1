"""Read a single large CSV file in parallel, even when quoted fields contain line breaks.

Spark's CSV reader uses one task for a multiline file, because a task that starts mid-file cannot
tell whether it is inside a quoted field. This module uses Spark's text source to divide the file into
line-aligned splits, on any file system. A first pass computes statistics per split for both initial
quote states. A prefix scan over these statistics resolves each split's actual quote state, first record
number and byte offset, and a second pass parses the records within each split. Only records that span
splits are shuffled. Fields are passed to Spark as bytes for decoding and casting.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from pairwright.functions.runs import grouped_runs
from pairwright.session import overridden_settings
from pairwright.sources.storage import file_size, read_first_bytes

MIN_SPLIT_BYTES = 2**18
MAX_SPLIT_BYTES = 128 * 2**20

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_SPLIT_STATS_SCHEMA = "start long, length long, n_bytes long, n_records array<long>, ends_quoted array<boolean>"
_FRAGMENT_COLUMNS = ["record_no", "byte_offset", "record", "is_whole"]
_MALFORMED_REASONS = [
    None,
    "carriage return outside quotes",
    "too few fields",
    "too many fields",
]


class SplitState(NamedTuple):
    """Parser state at the start of a split's first line."""

    is_quoted: bool
    n_records: int
    byte_offset: int


@contextmanager
def open_large_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    encoding: str = "UTF-8",
    split_bytes: int | None = None,
    keep_bad: bool = False,
) -> Iterator[DataFrame]:
    """Yield the non-header records, cast to ``schema``, with ``record_no`` (1-based) and ``byte_offset``.

    Use the DataFrame inside the ``with`` block, which keeps the split boundaries fixed. By default
    splits are sized to match the cluster's parallelism; split size never affects the result.

    Records end with LF or CRLF, and blank lines are skipped. A quote opens a quoted field only as its
    first character, and is escaped inside it by doubling. Empty fields are null, and undecodable bytes
    become U+FFFD. A missing file, an unclosed quote or a schema mismatch raises an error.

    With ``keep_bad``, records that do not match the schema are returned too. Only those rows have a
    non-null ``reason`` and their raw bytes in ``record``.
    """
    if encoding not in ("UTF-8", "ISO-8859-1"):
        raise ValueError(f"a file is UTF-8 or ISO-8859-1, not {encoding!r}")
    bytes_per_core = math.ceil(
        file_size(spark, path) / spark.sparkContext.defaultParallelism
    )
    split_bytes = split_bytes or min(
        max(bytes_per_core, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
    )
    # Setting both to the same value makes the splits independent of the current executor count.
    conf_keys = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    with overridden_settings(spark, dict.fromkeys(conf_keys, str(split_bytes))):
        lines = spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_block_start").alias("start"),
            F.col("_metadata.file_block_length").alias("length"),
            F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line"),
        )
        # The text source strips the byte order mark (BOM) from the first line.
        bom_length = len(_BYTE_ORDER_MARK) * (
            read_first_bytes(spark, path, 3) == _BYTE_ORDER_MARK
        )
        states = resolve_split_states(
            lines.mapInArrow(survey_splits, _SPLIT_STATS_SCHEMA).collect(), bom_length
        )
        target_schema = StructType.fromDDL(schema)
        records = _cast_to_schema(
            _parse_splits(lines, states, target_schema.names, keep_bad),
            target_schema,
            encoding,
        )
        yield records if keep_bad else _assert_valid_records(records)


def quoted_at(data: np.ndarray, offsets: np.ndarray, starts_quoted: bool) -> np.ndarray:
    """Return whether each of the ``offsets`` is inside a quoted field.

    ``data`` must contain complete lines, and no offset may fall within a run of consecutive quotes.
    Only odd-length runs affect the quote state. At the start of a field such a run toggles the state.
    Anywhere else it either closes the quoted field or is a literal, so the state after it is unquoted.
    """
    quotes = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    # For a run at offset 0, index -1 wraps around to the last line's LF.
    toggles = np.isin(data[odd_runs - 1], (_COMMA, _LF))
    run_no = np.arange(1, len(odd_runs) + 1)
    last_closed = np.maximum.accumulate(np.where(toggles, -int(starts_quoted), run_no))
    return np.append(starts_quoted, (run_no - last_closed) % 2 == 1)[
        np.searchsorted(odd_runs, offsets)
    ]


def survey_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's size, plus its record count and final quote state for both initial states."""
    for (start, length), chunks in grouped_runs(batches, "start", "length"):
        n_bytes = 0
        n_records = [0, 0]
        ends_quoted = [False, True]
        for chunk in chunks:
            data, offsets = _flatten_binary(chunk["line"])
            n_bytes = n_bytes + len(data)
            has_text = _has_text(data, offsets)
            for starts_quoted in (0, 1):
                is_quoted = quoted_at(data, offsets, ends_quoted[starts_quoted])
                n_records[starts_quoted] += int((has_text & ~is_quoted[:-1]).sum())
                ends_quoted[starts_quoted] = bool(is_quoted[-1])
        values = start, length, n_bytes, n_records, ends_quoted
        names = [column.split()[0] for column in _SPLIT_STATS_SCHEMA.split(", ")]
        yield pa.record_batch([[value] for value in values], names)


def resolve_split_states(
    split_stats: Iterable[Row], first_offset: int = 0
) -> dict[tuple[int, int], SplitState]:
    """Map each split's (start, length) to its ``SplitState``, in file order, from one stats row per task."""
    states = {}
    state = SplitState(False, 0, first_offset)
    for start, length, n_bytes, n_records, ends_quoted in sorted(split_stats):
        states[start, length] = starts_quoted, n_preceding, offset = state
        state = SplitState(
            ends_quoted[starts_quoted],
            n_preceding + n_records[starts_quoted],
            offset + n_bytes,
        )
    if state.is_quoted:
        raise ValueError(
            f"the file ends inside a quote of record {state.n_records - 1}"
        )
    return states


def extract_records(
    batches: Iterable[pa.RecordBatch], states: Mapping
) -> Iterator[pa.RecordBatch]:
    """Yield each split's raw records, with the header as record 0. Only boundary records can be partial."""
    for split, chunks in grouped_runs(batches, "start", "length"):
        if split not in states:
            raise RuntimeError(
                "the file or its splits have changed; read it inside open_large_csv"
            )
        state, pending = SplitState(*states[split]), []
        is_quoted = [state.is_quoted]
        for chunk in chunks:
            data, offsets = _flatten_binary(chunk["line"])
            is_quoted = quoted_at(data, offsets, is_quoted[-1])
            record_ends = offsets[1:][~is_quoted[1:]]
            if len(record_ends):
                buffer = np.concatenate([*pending, data[: record_ends[-1]]])
                fragments, state = _number_fragments(
                    buffer,
                    np.append(0, record_ends + sum(map(len, pending))),
                    state,
                    True,
                )
                pending, data = [], data[record_ends[-1] :]
                yield fragments
            pending.append(data)
        if is_quoted[-1]:
            remainder = np.concatenate(pending)
            yield _number_fragments(
                remainder, np.array([0, len(remainder)]), state, False
            )[0]


def split_fields(records: pa.Array, names: list[str]) -> pa.Table:
    """Split complete records into binary fields. Malformed records get all-null fields and a ``reason``."""
    data, offsets = _flatten_binary(records)
    delimiters = np.flatnonzero((data == _COMMA) | (data == _CR))
    delimiters = delimiters[~quoted_at(data, delimiters, False)]
    is_comma = data[delimiters] == _COMMA
    n_commas, n_bare_crs = (
        np.diff(np.searchsorted(delimiters[mask], offsets))
        for mask in (is_comma, ~is_comma & (data[delimiters + 1] != _LF))
    )
    reason_codes = np.select(
        [n_bare_crs > 0, n_commas < len(names) - 1, n_commas >= len(names)], [1, 2, 3]
    )
    is_valid = reason_codes == 0
    # Prepend a blank line so the reader never gets empty input or mistakes a record's first bytes for a BOM.
    content = b"".join(
        [b"\n", data if is_valid.all() else data[is_valid.repeat(np.diff(offsets))]]
    )
    types = dict.fromkeys(names, pa.binary())
    fields = csv.read_csv(
        pa.BufferReader(content),
        csv.ReadOptions(
            column_names=names, use_threads=False, block_size=len(content) + 1
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=types, null_values=[""], strings_can_be_null=True
        ),
    )
    aligned = fields.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
    return aligned.append_column(
        "reason", pa.array(_MALFORMED_REASONS).take(reason_codes)
    )


def _number_fragments(
    data: np.ndarray, offsets: np.ndarray, state: SplitState, ends_record: bool
) -> tuple[pa.RecordBatch, SplitState]:
    """Number the fragments between ``offsets``, skipping blank lines.

    Also return the state after the last fragment, which is valid only if ``ends_record`` is true.
    """
    is_continuation = (offsets[:-1] == 0) & state.is_quoted
    starts_record = _has_text(data, offsets) & ~is_continuation
    n_started = state.n_records + np.cumsum(starts_record)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(pa.binary(), len(starts_record), buffers)
    columns = [
        n_started - 1,
        state.byte_offset + offsets[:-1],
        fragments,
        starts_record & ends_record,
    ]
    next_state = SplitState(False, int(n_started[-1]), state.byte_offset + len(data))
    return (
        pa.record_batch(columns, _FRAGMENT_COLUMNS).filter(
            starts_record | is_continuation
        ),
        next_state,
    )


def _parse_splits(
    lines: DataFrame, states: dict, names: list[str], include_raw: bool
) -> DataFrame:
    """Return the ``split_fields`` columns, each record's position and, optionally, the raw ``record``."""
    # Broadcast plain tuples, since executors without this package could not unpickle its classes.
    broadcast_states = lines.sparkSession.sparkContext.broadcast(
        {split: (*state,) for split, state in states.items()}
    )
    schema = StructType([StructField(name, BinaryType()) for name in names]).add(
        "reason", "string"
    )
    schema = (
        schema.add("record_no", "long")
        .add("byte_offset", "long")
        .add("record", "binary")
    )

    def select_fragments(
        batches: Iterable[pa.RecordBatch], is_whole: bool
    ) -> Iterator[pa.RecordBatch]:
        for fragments in extract_records(batches, broadcast_states.value):
            mask = pc.and_(
                pc.equal(fragments["is_whole"], is_whole),
                pc.greater(fragments["record_no"], 0),
            )
            yield fragments.filter(mask).drop_columns("is_whole")

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in filter(len, batches):
            raw = (
                records["record"]
                if include_raw
                else pa.nulls(len(records), pa.binary())
            )
            columns = [
                *split_fields(records["record"], names).columns,
                *records.columns[:2],
                raw,
            ]
            yield from pa.table(columns, schema.names).to_batches()

    complete_df = lines.mapInArrow(
        lambda batches: parse(select_fragments(batches, True)), schema
    )
    starts = [start for start, _ in states]
    mid_record_splits = [
        i for i, state in enumerate(states.values()) if state.is_quoted
    ]
    if not mid_record_splits:
        return complete_df
    adjacent_df = lines.filter(
        f"start IN ({','.join(f'{starts[i - 1]},{starts[i]}' for i in mid_record_splits)})"
    )
    fragments_df = adjacent_df.mapInArrow(
        lambda batches: select_fragments(batches, False),
        "record_no long, at long, part binary",
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("at", "part")))["part"]
    full_record = F.aggregate(
        sorted_fragments, F.lit(b""), lambda acc, part: F.concat(acc, part)
    ).alias("record")
    reassembled_df = fragments_df.groupBy("record_no").agg(
        F.min("at").alias("byte_offset"), full_record
    )
    return complete_df.union(reassembled_df.mapInArrow(parse, schema))


def _cast_to_schema(records: DataFrame, schema: StructType, encoding: str) -> DataFrame:
    """Cast fields to ``schema``. For well-formed records, ``reason`` names the first field that fails."""
    values = {field.name: _decode_field(field, encoding) for field in schema}
    cast_columns = [field.name for field in schema if not _is_string_field(field)]
    cast_errors = (
        F.when(F.col(name).isNotNull() & values[name].isNull(), f"bad {name}")
        for name in cast_columns
    )
    validated_df = records.withColumns(
        {**values, "reason": F.coalesce("reason", *cast_errors)}
    )
    raw = F.when(F.col("reason").isNotNull(), F.col("record")).alias("record")
    return validated_df.select(*values, "record_no", "byte_offset", "reason", raw)


def _assert_valid_records(records: DataFrame) -> DataFrame:
    error_template = "record %d at byte %d does not fit the schema: %s"
    message = F.format_string(error_template, "record_no", "byte_offset", "reason")
    return records.filter(
        F.assert_true(F.col("reason").isNull(), message).isNull()
    ).drop("reason", "record")


def _flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and the offsets that delimit its values."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _has_text(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(offsets) > 1 + (data[offsets[:-1]] == _CR)


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _decode_field(field: StructField, encoding: str) -> Column:
    value = F.col(field.name)
    if not _is_string_field(field):
        return value.cast("string").try_cast(field.dataType)
    return (
        F.make_valid_utf8(value.cast("string"))
        if encoding == "UTF-8"
        else F.decode(value, encoding)
    )
