"""Executor-side byte n-gram extraction and PPM (prediction by partial matching) code lengths.

A byte is encoded in its longest known context. If it was never seen in that context, the model emits
an escape and backs off to the next shorter one, excluding the bytes that the longer context predicts.
The escape weight is the number of distinct bytes seen in the context (method C).

Texts are lower-cased, and each run of non-letter ASCII characters is collapsed to one space, so
that markup, numbers and capitalisation do not affect language identification.

An n-gram packs a context and its next byte into one integer: a leading 1 followed by the bytes, oldest
first. Shifting out the last byte gives its context, and the empty context is ``ROOT``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairwright.llm.batches import SLICE_BYTES, utf8_bytes

MAX_ORDER = 6
ROOT = 1

# Start-of-text sentinel; this byte never occurs in UTF-8.
_START_BYTE = 0xFF
_BYTE_NORMALISATION_TABLE = np.uint8(
    [byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)]
)


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language: sorted n-grams and contexts, with their code and escape lengths in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from n-gram counts, which must also include every suffix of each n-gram."""
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        counts = counts[sort_indices]
        contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
        n_distinct = np.bincount(context_indices)
        weights = np.bincount(context_indices, counts) + n_distinct
        # An escape excludes this context's bytes from the backoff context. That scales all backoff
        # probabilities by the same factor, which can be precomputed as part of the escape cost.
        excluded_counts = np.bincount(
            context_indices, counts[np.searchsorted(ngrams, _drop_first_byte(ngrams))]
        )
        backoff_weights = weights[np.searchsorted(contexts, _drop_first_byte(contexts))]
        exclusion_factor = backoff_weights / np.maximum(
            backoff_weights - excluded_counts, 1
        )
        escapes = (
            n_distinct
            / weights
            * np.where(contexts == ROOT, 1 / (256 - n_distinct), exclusion_factor)
        )
        return cls(
            ngrams,
            -np.log2(counts / weights[context_indices]),
            contexts,
            -np.log2(escapes),
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for n_bytes in range(order + 1, 0, -1):
            suffixes = _ngram_suffix(ngrams[pending], n_bytes)
            is_found, suffix_bits = _look_up(self.grams, self.gram_bits, suffixes)
            bits[pending] += suffix_bits
            pending = pending[~is_found]
            bits[pending] += _look_up(
                self.contexts, self.escape_bits, suffixes[~is_found] >> 8
            )[1]
        return bits


def extract_longest_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and longest n-gram for each byte, in bounded chunks regardless of text length."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    padding = max(order, 1)
    stream = np.insert(
        _BYTE_NORMALISATION_TABLE[data], np.repeat(offsets[:-1], padding), _START_BYTE
    )
    is_space = stream == ord(" ")
    stream = stream[~(is_space & np.roll(is_space, 1))]
    text_offsets = np.append(
        np.flatnonzero(stream == _START_BYTE)[::padding], len(stream)
    )

    for start in range(padding, len(stream), SLICE_BYTES):
        end = min(start + SLICE_BYTES, len(stream))
        ngrams = np.ones(end - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= stream[start - lag : end - lag]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(text_offsets.clip(start, end))
        )
        is_text_byte = stream[start:end] != _START_BYTE
        yield text_indices[is_text_byte], ngrams[is_text_byte]


def extract_unmatched_ngrams(
    contexts: np.ndarray, texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``extract_longest_ngrams``, but yield n-grams of any length whose context is not in ``contexts``.

    ``contexts`` must be sorted and include every suffix of each context.
    """
    for text_indices, ngrams in extract_longest_ngrams(texts, order):
        for n_bytes in range(order + 1, 1, -1):
            ngrams = _ngram_suffix(ngrams, n_bytes)
            is_matched, _ = _find(contexts, ngrams >> 8)
            text_indices = text_indices[~is_matched]
            ngrams = ngrams[~is_matched]
            yield text_indices, ngrams


def _ngram_suffix(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (256**n_bytes - 1) | 256**n_bytes


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram without its first byte. The empty context is unchanged."""
    length_markers = 256 ** np.arange(MAX_ORDER + 2)
    marker = length_markers[
        np.maximum(np.searchsorted(length_markers, ngrams, side="right") - 2, 0)
    ]
    return ngrams & (marker - 1) | marker


def _find(keys: np.ndarray, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return keys[indices] == query_keys, indices


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_found, indices = _find(keys, query_keys)
    return is_found, np.where(is_found, values[indices], 0.0)
