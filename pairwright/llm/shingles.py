"""Convert texts to sets of word shingles.

Text is lower-cased (ASCII only) and split on ASCII whitespace. Its shingles are its word n-grams,
or the whole text if it has fewer than n words. A text with no words has no shingles. Each shingle
is stored as a 64-bit hash, and each set is identified by a 128-bit fingerprint.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructType

from pairwright.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    positions_in_runs,
    split_words,
    slice_text_batches,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_shingles(df: DataFrame, shingle_size: int, share: float = 1.0) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``fingerprint`` (null if empty) and ``shingles``.

    ``shingles`` holds only the hashes in the lowest ``share`` of the hash space. The range is the same
    for every text, so a sampled shingle is included for every text that contains it.
    """
    max_hash = min(int(share * 2**64), 2**64 - 1)

    def shingle_batches(batches):
        for batch in slice_text_batches(batches):
            hashes, offsets = shingle_sets(batch["text"], shingle_size)
            hash_sets = np.split(hashes, offsets[1:-1])
            digests = [
                xxhash.xxh3_128_digest(hash_set) if len(hash_set) else None
                for hash_set in hash_sets
            ]
            is_sampled = hashes <= max_hash
            sampled = pa.ListArray.from_arrays(
                lengths_to_offsets(is_sampled)[offsets], hashes[is_sampled].view("i8")
            )
            new_columns = [
                pa.array(np.diff(offsets)),
                pa.array(digests, pa.binary()),
                sampled,
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *new_columns], column_names
            )

    schema = StructType([field for field in df.schema if field.name != "text"])
    schema = (
        schema.add("size", "long")
        .add("fingerprint", "binary")
        .add("shingles", ArrayType(LongType()))
    )
    column_names = schema.names
    return df.mapInArrow(shingle_batches, schema)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the per-text offsets. Runs on executors."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(words.owners, minlength=len(texts))
    positions = positions_in_runs(lengths)
    remaining_words = lengths[words.owners] - positions
    padded = np.append(
        hash_strings(words.vocabulary)[words.codes], np.zeros(shingle_size, np.uint64)
    )

    hashes = np.zeros(len(positions), np.uint64)
    for step in range(shingle_size):
        hashes += padded[step : step + len(hashes)] * (remaining_words > step)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    is_start = (remaining_words >= shingle_size) | (positions == 0)
    hashes = hashes[is_start]
    offsets = lengths_to_offsets(is_start)[lengths_to_offsets(lengths)]

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[offsets] = True
    return hashes[is_distinct[:-1]], lengths_to_offsets(is_distinct[:-1])[offsets]
