"""Pack token ids into fixed-width matrices using best-fit decreasing, and write them for training.

A document longer than the sequence length is split into full-length segments and one remainder; no
other document is split. Segments are placed longest first, each into the fullest sequence that can
still fit it (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Documents are hash-partitioned into shards of bounded size that are packed independently. This also
shuffles the corpus and makes the output independent of the input partitioning.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.llm.batches import (
    binary_column,
    lengths_to_offsets,
    positions_in_runs,
    slice_text_batches,
)
from pairwright.llm.repeats import with_shuffle_key
from pairwright.llm.tokens import Encoder, Vocabulary
from pairwright.operators.partitioning import shuffle_parallelism

_SEQUENCE_SCHEMA = (
    "shard int, row int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>"
)
_POSITION_TYPE = "<u2"
_TOKENS_PER_BATCH = 2**20
_MAX_SHARDS_PER_TASK = 32


class SequenceMatrices(NamedTuple):
    """Packed sequences as model inputs; ``cu_seqlens`` spans all sequences and excludes padding."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    attention_mask: np.ndarray
    cu_seqlens: np.ndarray


class CapacityTree:
    """Segment tree that indexes open sequences by remaining capacity.

    Leaf ``r`` holds ``r`` if some sequence has exactly that capacity left, otherwise 0, and an inner
    node holds the maximum of its children. A lookup is therefore logarithmic in the sequence length,
    regardless of how many sequences are open.
    """

    def __init__(self, length: int):
        self._first_leaf = 1 << length.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._sequences = [[] for _ in range(length + 1)]

    def put(self, sequence: int, capacity: int) -> None:
        """Add an open sequence with the given remaining capacity."""
        self._sequences[capacity].append(sequence)
        self._refresh(capacity)

    def take_tightest(self, min_capacity: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence and return it with its capacity, or return None if none fits."""
        if self._most_room[1] < min_capacity:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < min_capacity)
        capacity = node - self._first_leaf
        sequence = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._most_room[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """Assign each segment of 1 to ``length`` tokens a 0-based sequence index. Ties keep their input order."""
    tree, n_sequences = CapacityTree(length), 0
    assignments = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        sequence, capacity = tree.take_tightest(size) or (n_sequences, length)
        n_sequences += sequence == n_sequences
        assignments[segment] = sequence
        if capacity > size:
            tree.put(sequence, capacity - size)
    return assignments


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 1024,
    pad_id: int = 0,
    shard_bytes: int = 8 * 2**20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tokenise and pack ``text`` in shards of about ``shard_bytes``. Return one row per sequence:

    * ``shard``, ``row`` (0-based within the shard) and ``n_tokens`` (excluding padding);
    * ``input_ids``: ``length`` little-endian unsigned integers, 16-bit if all ids fit, otherwise 32-bit;
    * ``position_ids``: ``length`` 16-bit integers that restart at 0 in every segment, and 0 for padding;
    * ``cu_seqlens``: 0, followed by the end offset of each segment;
    * ``doc_ids`` and ``doc_starts``: each segment's document and its token offset in that document.

    A null or empty text encodes to just the end token, and long texts are never truncated. Duplicate
    rows and rows with a null ``doc_id`` are all packed, and large numbers of them are spread over all
    shards. Segments of equal size are ordered by a seeded hash. Other columns are ignored, and empty
    input produces no sequences.
    """
    if not 1 <= length <= 2**16:
        raise ValueError(f"length must be from 1 to {2**16}, not {length}")
    id_type = "<u2" if max(vocabulary.largest_id(), pad_id) < 2**16 else "<u4"
    packer = _Packer(length, pad_id, id_type, window_tokens=shard_bytes)

    def encode(batches):
        encoder = None
        for batch in slice_text_batches(batches):
            encoder = encoder or Encoder(vocabulary)
            ids, n_tokens = encoder.encode(batch["text"])
            column = binary_column(ids.astype(id_type), lengths_to_offsets(n_tokens))
            yield batch.drop_columns("text").append_column("ids", column)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    total_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 1
    )
    keyed = with_shuffle_key(texts, texts.columns, seed, "shard")
    encoded = keyed.mapInArrow(encode, "doc_id bigint, draw bigint, ids binary")
    n_shards = math.ceil(total_bytes / shard_bytes)
    sharded = encoded.withColumn("shard", F.pmod("draw", n_shards).cast("int"))
    n_tasks = max(
        math.ceil(n_shards / _MAX_SHARDS_PER_TASK),
        min(n_shards, shuffle_parallelism(docs.sparkSession)),
    )
    ordered = sharded.repartitionById(n_tasks, "shard").sortWithinPartitions(
        "shard", "draw", "doc_id"
    )
    return ordered.mapInArrow(packer.pack_partition, _SEQUENCE_SCHEMA)


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and return a DataFrame that reads them back.

    No shard is split across files. Spark's commit protocol makes the write safe against executor
    loss, and ``to_matrices`` can load the output without Spark.
    """
    sequences.write.option("parquet.block.size", 32 * 2**20).parquet(
        path, compression="zstd"
    )
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def to_matrices(sequences: pa.Table) -> SequenceMatrices:
    """Convert one or more saved sequences, such as a file or a batch, to NumPy arrays for training."""
    n = len(sequences)
    positions = np.frombuffer(
        b"".join(sequences["position_ids"].to_pylist()), _POSITION_TYPE
    ).reshape(n, -1)
    id_bytes = b"".join(sequences["input_ids"].to_pylist())
    ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // positions.size}").reshape(n, -1)
    mask = np.arange(ids.shape[1]) < sequences["n_tokens"].to_numpy()[:, None]
    sizes = np.concatenate(
        [np.diff(offsets) for offsets in sequences["cu_seqlens"].to_pylist()]
    )
    return SequenceMatrices(
        ids, positions, mask, lengths_to_offsets(sizes).astype(np.int32)
    )


@dataclass(frozen=True)
class _Packer:
    length: int
    pad_id: int
    id_type: str
    window_tokens: int

    def pack_partition(self, batches):
        """Pack a partition's documents, which must be sorted by shard."""
        shard_row_counts = {}
        for shard, doc_ids, documents in self._windows(batches):
            for packed in self._pack(doc_ids, documents):
                first_row = shard_row_counts.get(shard, 0)
                n_rows = len(packed["n_tokens"])
                shard_row_counts[shard] = first_row + n_rows
                rows = np.arange(first_row, first_row + n_rows, dtype=np.int32)
                yield pa.record_batch(
                    {"shard": np.full_like(rows, shard), "row": rows, **packed}
                )

    def _windows(self, batches):
        """Yield documents grouped by shard. A shard skewed by duplicate rows is split into several chunks."""
        current_shard = None
        doc_ids = []
        documents = []
        n_tokens = 0
        for batch in batches:
            for shard, doc_id, ids in zip(
                *(batch[name].to_pylist() for name in ("shard", "doc_id", "ids"))
            ):
                if documents and (
                    shard != current_shard or n_tokens >= self.window_tokens
                ):
                    yield current_shard, doc_ids, documents
                    doc_ids, documents, n_tokens = [], [], 0
                current_shard = shard
                doc_ids.append(doc_id)
                documents.append(np.frombuffer(ids, self.id_type))
                n_tokens += len(documents[-1])
        if documents:
            yield current_shard, doc_ids, documents

    def _pack(self, doc_ids: list, documents: list[np.ndarray]):
        ids = np.concatenate(documents)
        n_tokens = np.array([len(document) for document in documents])
        n_segments = -(-n_tokens // self.length)
        doc_indices = np.repeat(np.arange(len(documents)), n_segments)
        doc_starts = positions_in_runs(n_segments) * self.length
        sizes = np.minimum(n_tokens[doc_indices] - doc_starts, self.length)
        source_offsets = lengths_to_offsets(n_tokens)[doc_indices] + doc_starts
        segment_doc_ids = pa.array(doc_ids, pa.int64()).take(doc_indices)

        rows = best_fit_decreasing(sizes, self.length)
        order = np.lexsort((-sizes, rows))
        batch_indices = rows[order] // (_TOKENS_PER_BATCH // self.length)
        for segments in np.split(order, np.flatnonzero(np.diff(batch_indices)) + 1):
            row_offsets = lengths_to_offsets(
                np.bincount(rows[segments] - rows[segments[0]])
            ).astype(np.int32)
            yield self._fill(
                ids, source_offsets[segments], sizes[segments], row_offsets
            ) | {
                "doc_ids": pa.ListArray.from_arrays(
                    row_offsets, segment_doc_ids.take(segments)
                ),
                "doc_starts": pa.ListArray.from_arrays(
                    row_offsets, doc_starts[segments]
                ),
            }

    def _fill(
        self,
        ids: np.ndarray,
        source_offsets: np.ndarray,
        sizes: np.ndarray,
        row_offsets: np.ndarray,
    ) -> dict:
        """Build padded matrices for consecutive rows, where row ``r`` starts at segment ``row_offsets[r]``."""
        segment_offsets = lengths_to_offsets(sizes)
        n_tokens = np.diff(segment_offsets[row_offsets])
        is_token = np.arange(self.length) < n_tokens[:, None]
        positions_in_segment = positions_in_runs(sizes)
        input_ids = np.full(is_token.shape, self.pad_id, self.id_type)
        input_ids[is_token] = ids[
            np.repeat(source_offsets, sizes) + positions_in_segment
        ]
        positions = np.zeros(is_token.shape, _POSITION_TYPE)
        positions[is_token] = positions_in_segment

        ends_in_row = segment_offsets[1:] - np.repeat(
            segment_offsets[row_offsets[:-1]], np.diff(row_offsets)
        )
        cu_seqlens = np.insert(ends_in_row, row_offsets[:-1], 0).astype(np.int32)
        row_numbers = np.arange(len(row_offsets), dtype=np.int32)
        return {
            "n_tokens": n_tokens.astype(np.int32),
            "input_ids": binary_column(input_ids.ravel(), row_numbers * self.length),
            "position_ids": binary_column(positions.ravel(), row_numbers * self.length),
            "cu_seqlens": pa.ListArray.from_arrays(
                row_offsets + row_numbers, cu_seqlens
            ),
        }
