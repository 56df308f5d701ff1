"""Pack documents by power-of-two decomposition, so that no sequence crosses a document boundary.

With a maximum sequence length of 1,024, a 2,600-token document is split into chunks of 1024, 1024,
512, 32 and 8 tokens: full-length chunks first, then the binary decomposition of the remainder. Each
chunk is its own sequence. Chunks are bucketed by length, so batches drawn from a bucket need no
padding or attention mask (Pouransari et al., "Dataset Decomposition", 2024).

Token ids are never shuffled. Each task assigns local indices to its chunks, and only the chunk
counts per task and length are exchanged to convert those indices to global ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwright.llm.batches import binary_column, lengths_to_offsets, slice_text_batches
from pairwright.llm.tokens import Encoder, Vocabulary
from pairwright.operators.ordering import with_running_total
from pairwright.operators.skew import lookup_join
from pairwright.sources.storage import materialise, stage_table

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, run bigint, place bigint"
_BYTES_PER_RUN = 64


def decompose_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 1024,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Tokenize each row's ``text`` and split it into power-of-two chunks. Return one row per chunk:

    * ``doc_id``, ``doc_tokens`` (including the end token), and ``start``, the chunk's token offset;
    * ``length``, the bucket key, and ``ids``, the token ids as little-endian unsigned 32-bit integers;
    * ``sequence_id``: consecutive from 0, longest bucket first. Within a bucket, chunks keep the
      order in which Spark reads the rows, so a shuffled corpus stays shuffled;
    * ``batch``: zero-based per bucket. Every batch except a bucket's last has ``batch_tokens`` tokens.

    Null or empty text yields only the end token, and text is never truncated. Duplicate rows and
    rows with a null ``doc_id`` are each packed independently. Other columns are ignored, and empty
    input produces no chunks.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    if batch_tokens < max_length or batch_tokens % max_length:
        raise ValueError(
            f"batch_tokens must be a multiple of {max_length}, not {batch_tokens}"
        )

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decompose_partition(batches, vocabulary, max_length)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    chunks = stage_table(texts.mapInArrow(decompose_batches, _PIECE_SCHEMA))
    offsets = materialise(_compute_run_offsets(chunks))
    joined = lookup_join(
        chunks,
        offsets,
        "run",
        table_bytes=offsets.count() * _BYTES_PER_RUN,
        spread_by="place",
    )
    index_in_bucket = F.col("first_in_bucket") + F.col("place")
    return joined.select(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "ids",
        (F.col("first_sequence") + F.col("place")).alias("sequence_id"),
        F.floor(index_in_bucket * F.col("length") / batch_tokens).alias("batch"),
    )


def write_buckets(chunks: DataFrame, path: str) -> None:
    """Write chunks as Parquet to a new directory, with one ``length=<n>`` partition per bucket."""
    chunks.write.partitionBy("length").parquet(path, compression="zstd")


def power_of_two_lengths(
    n_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length, in text order, given per-document token counts."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = (n_tokens[:, None] & bucket_lengths > 0).astype(np.int64)
    chunk_counts[:, 0] = n_tokens // max_length
    doc_indices = np.repeat(np.arange(len(n_tokens)), chunk_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(bucket_lengths, len(n_tokens)), chunk_counts.ravel()
    )


def _decompose_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Chunk one partition. ``run`` identifies a (length, partition) group; ``place`` is the index within it."""
    encoder, counts_by_length = None, Counter()
    for batch in slice_text_batches(batches):
        encoder = encoder or Encoder(vocabulary)
        token_ids, n_tokens = encoder.encode(batch["text"])
        doc_indices, lengths = power_of_two_lengths(n_tokens, max_length)
        offsets = lengths_to_offsets(lengths)
        local_indices = np.empty_like(lengths)
        for length, count in zip(*np.unique(lengths, return_counts=True)):
            local_indices[lengths == length] = counts_by_length[length] + np.arange(
                count
            )
            counts_by_length[length] += count
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": offsets[:-1] - lengths_to_offsets(n_tokens)[doc_indices],
                "length": lengths,
                "doc_tokens": n_tokens[doc_indices],
                "ids": binary_column(token_ids, offsets),
                "run": ((max_length - lengths) << 32) + TaskContext.get().partitionId(),
                "place": local_indices,
            }
        )


def _compute_run_offsets(chunks: DataFrame) -> DataFrame:
    """Return each run's start offset, globally and within its bucket. There is one bucket per power of two."""
    runs = with_running_total(
        chunks.groupBy("run", "length").count(), [], "run", F.col("count")
    )
    bucket_offsets = runs.groupBy("length").agg(F.min("before").alias("bucket_start"))
    return runs.join(F.broadcast(bucket_offsets), "length").select(
        "run",
        F.col("before").alias("first_sequence"),
        (F.col("before") - F.col("bucket_start")).alias("first_in_bucket"),
    )
