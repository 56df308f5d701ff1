from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from pairwright.llm import jobs
from pairwright.llm.best_fit import (
    best_fit_decreasing,
    pack_sequences,
    to_matrices,
    write_sequences,
)
from pairwright.operators import skew
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import group_rows, load, collect_records


def reference_best_fit(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in loads if load + size <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    return sorted(loads)


def extract_segments(table):
    """Read packed segments as a trainer would and return a Counter of (doc_id, start, *token_ids)."""
    matrices = to_matrices(table)
    ids = matrices.input_ids[matrices.attention_mask]
    positions = matrices.position_ids[matrices.attention_mask]
    origins = [
        pair
        for row in table.to_pylist()
        for pair in zip(row["doc_ids"], row["doc_starts"], strict=True)
    ]
    segments = Counter()
    for origin, (start, end) in zip(
        origins, pairwise(matrices.cu_seqlens), strict=True
    ):
        assert positions[start:end].tolist() == list(range(end - start))
        segments[*origin, *ids[start:end].tolist()] += 1
    return segments


def expected_chunks(rows, encode, length):
    encoded = [(doc_id, encode(text)) for doc_id, text, *_ in rows]
    return Counter(
        (doc_id, i, *ids[i : i + length])
        for doc_id, ids in encoded
        for i in range(0, len(ids), length)
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), min_size=1))
    )
)
def test_best_fit_matches_linear_search_reference(case):
    capacity, sizes = case
    loads = np.bincount(best_fit_decreasing(np.array(sizes), capacity), sizes)
    assert sorted(loads) == reference_best_fit(sizes, capacity)


def test_assigns_segments_by_best_fit_not_first_fit():
    assert best_fit_decreasing(np.array([1, 8, 6, 3]), 10).tolist() == [1, 0, 1, 1]


def test_edge_case_documents_round_trip_through_parquet(
    odd_docs, vocabulary, ids_of, tmp_path
):
    write_sequences(
        pack_sequences(odd_docs, vocabulary, length=256, pad_id=9),
        str(tmp_path / "packed"),
    )
    table = pq.read_table(tmp_path / "packed")
    matrices = to_matrices(table)

    assert extract_segments(table) == expected_chunks(EDGE_CASE_DOCUMENTS, ids_of, 256)
    assert (
        matrices.input_ids.shape == (len(table), 256)
        and matrices.input_ids.dtype == np.uint16
    )
    assert set(matrices.input_ids[~matrices.attention_mask]) == {9}


def test_supports_token_ids_wider_than_16_bits(spark, vocabulary, ids_of):
    table = pack_sequences(
        create_documents_df(spark, ["Hi"]), vocabulary, length=4, pad_id=70_000
    ).toArrow()
    assert to_matrices(table).input_ids.tolist() == [[*ids_of("Hi"), 70_000, 70_000]]


def test_sharding_is_independent_of_partitioning_and_preserves_duplicates(
    spark, vocabulary, ids_of
):
    rows = [(n, generate_text(n % 40, n), None, None, None) for n in range(200)] + [
        (0, generate_text(9, 0), None, None, None)
    ] * 400
    first, second = (
        pack_sequences(
            create_documents_df(spark, rows).repartition(n),
            vocabulary,
            64,
            shard_bytes=2000,
        )
        .orderBy("shard", "row")
        .toArrow()
        for n in (1, 5)
    )

    assert first.to_pylist() == second.to_pylist()
    assert extract_segments(first) == expected_chunks(rows, ids_of, 64)
    shards = group_rows(first.to_pylist(), "shard").values()
    assert len(shards) > 10 and all(
        [row["row"] for row in shard] == list(range(len(shard))) for shard in shards
    )


def test_duplicate_rows_are_balanced_across_shards(
    spark, vocabulary, ids_of, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 100)
    rows = [
        (n if n % 3 == 0 else None, generate_text(9, n % 3 == 0), None, None, None)
        for n in range(1000)
    ]
    packed = pack_sequences(
        create_documents_df(spark, rows), vocabulary, 64, shard_bytes=6000
    ).toArrow()

    assert extract_segments(packed) == expected_chunks(rows, ids_of, 64)
    shard_sizes = Counter(packed["shard"].to_pylist())
    assert len(shard_sizes) > 5 and max(shard_sizes.values()) < 1.5 * len(packed) / len(
        shard_sizes
    )


def test_empty_input_returns_no_sequences(no_docs, vocabulary, tmp_path):
    assert (
        collect_records(
            write_sequences(
                pack_sequences(no_docs, vocabulary), str(tmp_path / "packed")
            )
        )
        == []
    )


def test_job_packs_all_documents_with_little_padding(spark, larger_dir, ids_of):
    table = jobs.write_token_matrices(spark, larger_dir).toArrow()
    assert extract_segments(table) == expected_chunks(
        [row.values() for row in load(larger_dir, "documents")], ids_of, 1024
    )
    assert to_matrices(table).attention_mask.mean() > 0.99
