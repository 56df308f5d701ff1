"""Character-level string alignment measures that Spark has no built-in functions for.

Pairs of similar length are batched into matrices, so each step is vectorised over hundreds of
pairs. Texts are never truncated: for lengths m and n, time is O(m * n) and memory is O(m + n).
The exception is the longest common substring of long texts, which takes near-linear time.

These are deliberately pandas UDFs, while the upstream stemmer is an Arrow UDF: Spark inlines,
and therefore re-evaluates, all expressions between two Python UDFs of the same eval type.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pairwright.functions.passages import find_longest_common_substrings

_MEASURES = ("subsequence", "best_window", "prefix", "suffix")
# Up to this length of the shorter text, comparing all positions is faster than sorting substrings.
_MAX_SHORT_TEXT_LENGTH = 255
_CHARACTERS_PER_CHUNK = 1 << 17
# The two sides are padded with different codes, so padding never matches anything.
_SHORT_PAD, _LONG_PAD = 0, 1
# Positions per 64-bit word; the top bit is reserved for the carry.
_WORD_BITS = 63


@F.pandas_udf(IntegerType())
def subsequence_length(left: pd.Series, right: pd.Series) -> pd.Series:
    """Return the length of the longest common subsequence (LCS), treating null as empty."""
    lengths = np.zeros(len(left), np.int32)
    for rows, short, long in _chunk_pairs_by_length(left, right):
        if long.lengths.max() <= _MAX_SHORT_TEXT_LENGTH:
            lengths[rows] = _batch_lcs_lengths(
                short.matrix(_SHORT_PAD), long.matrix(_LONG_PAD)
            )
        else:
            lengths[rows] = list(map(_lcs_length, short.arrays(), long.arrays()))
    return pd.Series(lengths)


@F.pandas_udf(IntegerType())
def substring_length(left: pd.Series, right: pd.Series) -> pd.Series:
    """Return the length of the longest common substring, treating null as empty."""
    lengths = np.zeros(len(left), np.int32)
    for rows, short, long in _chunk_pairs_by_length(left, right):
        if short.lengths.max() <= _MAX_SHORT_TEXT_LENGTH:
            lengths[rows] = _longest_common_substring_lengths(
                short.matrix(_SHORT_PAD), long.matrix(_LONG_PAD)
            )
        else:
            lengths[rows] = find_longest_common_substrings(
                [*chain(*zip(short.arrays(), long.arrays()))]
            )[:, 0]
    return pd.Series(lengths)


@F.pandas_udf(StructType([StructField(name, IntegerType()) for name in _MEASURES]))
def common_lengths(left: pd.Series, right: pd.Series) -> pd.DataFrame:
    """Return the lengths of the longest common ``subsequence``, ``prefix`` and ``suffix``.

    ``best_window`` is the maximum LCS length between the shorter text and any equal-length
    substring of the longer one. Null is treated as empty.
    """
    lengths = np.zeros((len(_MEASURES), len(left)), np.int32)
    for rows, short, long in _chunk_pairs_by_length(left, right):
        short_matrix = short.matrix(_SHORT_PAD)
        long_matrix = long.matrix(_LONG_PAD)
        thresholds = _comb(short_matrix, long_matrix)
        lengths[:, rows] = (
            (thresholds == 0).sum(axis=0),
            _best_window(thresholds, short.lengths),
            _common_prefix_lengths(short_matrix, long_matrix),
            _common_prefix_lengths(
                short.matrix(_SHORT_PAD, backwards=True),
                long.matrix(_LONG_PAD, backwards=True),
            ),
        )
    return pd.DataFrame(lengths.T, columns=_MEASURES)


class _EncodedTexts(NamedTuple):
    """A batch of texts stored as slices of a flat array of character codes."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        """Return one array of character codes per text."""
        return [
            self.codes[start : start + length]
            for start, length in zip(self.starts, self.lengths)
        ]

    def matrix(self, pad_code: int, backwards: bool = False) -> np.ndarray:
        """Return a padded matrix with one column per text and one row per position."""
        position = np.arange(self.lengths.max())[:, None]
        offset = self.lengths - 1 - position if backwards else position
        characters = self.codes.take(self.starts + offset, mode="clip")
        characters[position >= self.lengths] = pad_code
        return characters


def _chunk_pairs_by_length(
    left: pd.Series, right: pd.Series
) -> Iterator[tuple[np.ndarray, _EncodedTexts, _EncodedTexts]]:
    """Bucket non-empty pairs by length and yield chunks of (row indices, shorter texts, longer texts)."""
    texts = [text or "" for text in (*left, *right)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))

    sides = np.arange(len(texts)).reshape(2, -1)
    shorter, longer = np.where(
        lengths[sides[0]] <= lengths[sides[1]], sides, sides[::-1]
    )
    sorted_rows = np.argsort(lengths[longer], kind="stable")
    sorted_rows = sorted_rows[lengths[shorter[sorted_rows]] > 0]
    exponents = np.frexp(lengths)[1]
    bucket_ids = (exponents[longer] * 64 + exponents[shorter])[sorted_rows]
    for bucket_rows in (
        sorted_rows[bucket_ids == bucket_id] for bucket_id in np.unique(bucket_ids)
    ):
        chunk_size = max(1, _CHARACTERS_PER_CHUNK // lengths[longer[bucket_rows[-1]]])
        for rows in np.split(
            bucket_rows, range(chunk_size, len(bucket_rows), chunk_size)
        ):
            text_indices = np.concatenate([shorter[rows], longer[rows]])
            yield rows, *_encode_texts(
                [texts[index] for index in text_indices.tolist()], lengths[text_indices]
            )


def _encode_texts(texts: list[str], lengths: np.ndarray) -> list[_EncodedTexts]:
    """Encode one chunk's shorter and longer texts. Encoding a whole batch would use too much memory."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    # Dictionary-encode the characters that occur, which usually needs only one byte per character.
    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    alphabet = np.flatnonzero(is_present)
    code_lookup = np.zeros(
        len(is_present), np.min_scalar_type(len(alphabet) + _LONG_PAD)
    )
    code_lookup[alphabet] = np.arange(1, len(alphabet) + 1) + _LONG_PAD
    codes = code_lookup.take(code_points)
    starts = np.cumsum(lengths) - lengths
    return [
        _EncodedTexts(codes, *side)
        for side in zip(np.split(starts, 2), np.split(lengths, 2), strict=True)
    ]


def _lcs_length(short: np.ndarray, long: np.ndarray) -> int:
    """Compute the LCS length of one pair using a bit vector with one bit per position of ``long``.

    See Crochemore, Iliopoulos, Pinzon and Reid, "A fast and practical bit-vector algorithm for the longest
    common subsequence problem", 2001.
    """

    @lru_cache(256)
    def get_match_mask(code: int) -> int:
        return int.from_bytes(
            np.packbits(long == code, bitorder="little").tobytes(), "little"
        )

    unmatched = full_mask = (1 << len(long)) - 1
    for code in short.tolist():
        matches = unmatched & get_match_mask(code)
        unmatched = ((unmatched + matches) | (unmatched ^ matches)) & full_mask
    return len(long) - unmatched.bit_count()


def _batch_lcs_lengths(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Compute ``_lcs_length`` for all pairs at once, one machine word of positions at a time."""
    lengths = np.zeros(short.shape[1], np.int32)
    carries = np.zeros(short.shape, np.uint64)
    full_mask = np.uint64((1 << _WORD_BITS) - 1)
    for start in range(0, len(long), _WORD_BITS):
        unmatched = np.full(len(lengths), full_mask)
        for match_mask, carry in zip(
            _places(short, long[start : start + _WORD_BITS]), carries, strict=True
        ):
            matches = unmatched & match_mask
            total = unmatched + matches + carry
            np.right_shift(total, _WORD_BITS, out=carry)
            unmatched = (total | (unmatched ^ matches)) & full_mask
        lengths += _WORD_BITS - np.bitwise_count(unmatched)
    return lengths


def _places(short: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return a bitmask of matching positions in ``block`` for each character of ``short``, comparing bytewise."""
    table_offsets = np.arange(short.shape[1]) * 256
    match_masks = ~np.uint64(0)
    for shift in range(0, 8 * short.itemsize, 8):
        masks_by_byte = np.zeros(len(table_offsets) * 256, np.uint64)
        for position, indices in enumerate(
            table_offsets + (block >> shift).astype(np.uint8)
        ):
            np.add.at(masks_by_byte, indices, np.uint64(1 << position))
        match_masks = match_masks & masks_by_byte.take(
            table_offsets + (short >> shift).astype(np.uint8)
        )
    return match_masks


def _comb(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Compute LCS thresholds for ``short`` against all substrings of ``long`` at once.

    The LCS length of ``short`` and ``long[i:j]`` is the number of returned values
    in ``[i:j]`` that are at most ``i`` (Alves, Cáceres and Song, "An all-substrings common
    subsequence algorithm", 2008). Cells on one anti-diagonal are independent and updated together.
    """
    height, width = len(short), len(long)
    dtype = np.min_scalar_type(width)
    short_reversed = np.ascontiguousarray(short[::-1])
    horizontal = np.zeros(short.shape, dtype)
    vertical = np.repeat(
        np.arange(1, width + 1, dtype=dtype)[:, None], long.shape[1], axis=1
    )
    for diagonal in range(1, height + width):
        columns = slice(max(0, diagonal - height), min(width, diagonal))
        rows = slice(
            columns.start + height - diagonal, columns.stop + height - diagonal
        )
        from_left = horizontal[rows]
        from_above = vertical[columns]
        is_mismatch = (short_reversed[rows] != long[columns]).view(np.uint8)
        inputs_xor = from_left ^ from_above
        np.maximum(from_left, from_above * is_mismatch, out=from_above)
        np.bitwise_xor(inputs_xor, from_above, out=from_left)
    return vertical


def _best_window(thresholds: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Return each pair's maximum LCS length over all sliding windows.

    Each position contributes to an interval of window starts, so this is the maximum interval overlap.
    """
    width, n_pairs = thresholds.shape
    position = np.arange(width)[:, None]
    contributes = thresholds <= position
    first_start = np.maximum(thresholds, position - window + 1)
    flat_indices = (first_start * n_pairs + np.arange(n_pairs))[contributes]
    deltas = np.bincount(flat_indices, minlength=width * n_pairs).reshape(
        width, n_pairs
    )
    deltas[1:] -= contributes[:-1]
    return deltas.cumsum(axis=0).max(axis=0)


def _longest_common_substring_lengths(
    short: np.ndarray, long: np.ndarray
) -> np.ndarray:
    run_lengths = np.zeros(
        (len(long) + 1, long.shape[1]), np.min_scalar_type(len(short))
    )
    max_lengths = run_lengths.copy()
    for characters in short:
        np.multiply(
            run_lengths[:-1] + 1,
            (long == characters).view(np.uint8),
            out=run_lengths[1:],
        )
        np.maximum(max_lengths, run_lengths, out=max_lengths)
    return max_lengths.max(axis=0)


def _common_prefix_lengths(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    is_mismatch = short != long[: len(short)]
    return np.where(is_mismatch.any(axis=0), is_mismatch.argmax(axis=0), len(short))
