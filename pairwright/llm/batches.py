"""Executor-side helpers that process text batches as flat arrays to avoid Python loops over words or bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bounds task memory: intermediate arrays take tens of bytes per byte of text.
SLICE_BYTES = 2 * 2**20

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, word code, count) arrays, sorted by text index."""
        keys, counts = np.unique(
            self.owners * len(self.vocabulary) + self.codes, return_counts=True
        )
        return *np.divmod(keys, max(len(self.vocabulary), 1)), counts


def slice_bounds(texts: pa.Array) -> list[tuple[int, int]]:
    """Return row ranges holding about ``SLICE_BYTES`` of text each. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    return list(
        pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)])
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets, treating null as empty."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def letters_only(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace all other ASCII characters with spaces, treating null as empty."""
    data, offsets = utf8_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_LETTERS_ONLY)),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        pa.string()
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise on runs of ASCII whitespace, treating null as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(token_lists).to_numpy()
    )
    return TokenizedTexts(encoded.dictionary, codes[is_word], text_indices[is_word])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    hashes = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(hashes, np.uint64, len(strings))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per slice of ``values`` between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
