import zlib
from collections import Counter

import numpy as np
import pytest

from pairwright.llm import jobs
from pairwright.llm.length_buckets import power_of_two_lengths, decompose_documents
from pairwright.operators import skew
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import group_rows, load, get_executed_plan, collect_records


def greedy_chunks(ids, max_length):
    start = 0
    while start < len(ids):
        length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
        yield start, length, np.array(
            ids[start : start + length], "<u4"
        ).tobytes(), len(ids)
        start += length


def test_splits_lengths_into_full_sequences_then_powers_of_two():
    doc_indices, lengths = power_of_two_lengths(np.array([2600, 1, 1024, 7]), 1024)
    assert lengths.tolist() == [1024, 1024, 512, 32, 8, 1, 1024, 4, 2, 1]
    assert doc_indices.tolist() == [0, 0, 0, 0, 0, 1, 2, 3, 3, 3]


def test_chunks_cover_each_token_of_edge_case_documents_once(
    odd_docs, vocabulary, ids_of
):
    chunks = collect_records(decompose_documents(odd_docs, vocabulary))

    expected = Counter(
        (row[0], *chunk)
        for row in EDGE_CASE_DOCUMENTS
        for chunk in greedy_chunks(ids_of(row[1]), 1024)
    )
    assert (
        Counter(
            (c["doc_id"], c["start"], c["length"], c["ids"], c["doc_tokens"])
            for c in chunks
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_sequence_and_batch_ids_are_contiguous_and_ordered(
    spark, vocabulary, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = create_documents_df(spark, [generate_text(n, seed=n) for n in range(120)])
    chunks = collect_records(
        decompose_documents(docs, vocabulary, max_length=16, batch_tokens=64).orderBy(
            "sequence_id"
        )
    )

    assert [chunk["sequence_id"] for chunk in chunks] == list(range(len(chunks)))
    assert chunks == sorted(
        chunks, key=lambda chunk: (-chunk["length"], chunk["doc_id"], chunk["start"])
    )
    for (length,), bucket in group_rows(chunks, "length").items():
        assert [chunk["batch"] for chunk in bucket] == [
            n * length // 64 for n in range(len(bucket))
        ]


def test_token_ids_are_not_shuffled(odd_docs, vocabulary):
    assert "hashpartitioning" not in get_executed_plan(
        decompose_documents(odd_docs.filter("doc_id = 4"), vocabulary)
    )


def test_empty_input_returns_no_chunks(no_docs, vocabulary):
    assert decompose_documents(no_docs, vocabulary).isEmpty()


def test_max_length_must_be_a_power_of_two(no_docs, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(no_docs, vocabulary, max_length=1000)


def test_job_returns_checksums_and_partitions_output_by_length(
    spark, sample_dir, ids_of, tmp_path
):
    chunks = collect_records(
        jobs.bucket_documents(spark, sample_dir, output_dir=str(tmp_path))
    )

    assert sorted(tuple(chunk.values())[:5] for chunk in chunks) == sorted(
        (doc["doc_id"], start, length, zlib.crc32(ids), n_tokens)
        for doc in load(sample_dir, "documents")
        for start, length, ids, n_tokens in greedy_chunks(ids_of(doc["text"]), 1024)
    )
    assert {chunk["offset"] for chunk in chunks} == {0}
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        f"length={2**n}" for n in range(11)
    }
