"""Find the longest common substring of two texts in near-linear time.

Uses prefix doubling (Karp, Miller and Rosenberg, 1972): equal substrings share an equivalence class id,
and the ids of two overlapping substrings determine the id of a longer one. The length doubles while both
texts share a class, then is refined by binary search. This takes two sorts per bit of the result, over a
shrinking set of positions. No hashing is involved, so the result is exact. Each step is vectorised over
all pairs in a batch.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

_FIELDS = ("length", "start1", "start2")
_CHARACTERS_PER_CHUNK = 1 << 18
_NO_CLASS = -1


@F.pandas_udf(StructType([StructField(name, IntegerType()) for name in _FIELDS]))
def shared_passage(left: pd.Series, right: pd.Series) -> pd.DataFrame:
    """Return the longest common substring's ``length`` and zero-based offsets ``start1`` and ``start2``.

    Ties resolve to the earliest match in the left text, at its first occurrence in the right text. Null is
    treated as empty, and all three fields are 0 if there is no common substring.
    """
    pairs = [
        (first or "", second or "") for first, second in zip(left, right, strict=True)
    ]
    chunk_ids = (
        np.cumsum([len(first) + len(second) for first, second in pairs])
        // _CHARACTERS_PER_CHUNK
    )
    matches = np.zeros((len(pairs), len(_FIELDS)), np.int32)
    for rows in (
        np.flatnonzero(chunk_ids == chunk_id) for chunk_id in np.unique(chunk_ids)
    ):
        texts = [
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
            for row in rows
            for text in pairs[row]
        ]
        matches[rows] = find_longest_common_substrings(texts)
    return pd.DataFrame(matches, columns=_FIELDS)


def find_longest_common_substrings(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Return one (length, start1, start2) row per pair. ``texts`` alternates left and right character code arrays."""
    # A sentinel position after each text stops substrings from crossing into the next text.
    sizes = np.array([len(text) + 1 for text in texts])
    n_pairs = len(texts) // 2
    starts = np.cumsum(sizes) - sizes
    text_ids = np.repeat(np.arange(len(texts)), sizes)
    class_ids = np.full(sizes.sum(), _NO_CLASS)
    length = np.zeros(n_pairs, int)
    step = np.ones(n_pairs, int)
    is_doubling = np.ones(n_pairs, bool)

    active = positions = np.delete(np.arange(sizes.sum()), starts + sizes - 1)
    keys = np.concatenate(texts).astype(np.int64) * n_pairs + text_ids[positions] // 2
    while step.any():
        positions, new_class_ids = _find_shared_keys(
            positions, keys, text_ids[positions] % 2
        )
        can_extend = np.bincount(text_ids[positions] // 2, minlength=n_pairs) > 0
        class_ids[active[can_extend[text_ids[active] // 2]]] = _NO_CLASS
        class_ids[positions] = new_class_ids
        length += step * can_extend
        is_doubling &= can_extend
        step = np.where(is_doubling, length, step // 2)

        active = active[
            (class_ids[active] != _NO_CLASS) & (step > 0)[text_ids[active] // 2]
        ]
        suffix_class_ids = class_ids[active + step[text_ids[active] // 2]]
        positions = active[suffix_class_ids != _NO_CLASS]
        keys = (
            class_ids[positions] * len(class_ids)
            + suffix_class_ids[suffix_class_ids != _NO_CLASS]
        )

    def find_first_per_text(mask: np.ndarray) -> np.ndarray:
        candidates = np.append(np.flatnonzero(mask), len(class_ids) - 1)
        return candidates[np.searchsorted(candidates, starts)]

    left_positions = find_first_per_text(class_ids != _NO_CLASS)[::2]
    match_offsets = (
        find_first_per_text(class_ids == class_ids[left_positions][text_ids // 2])
        - starts
    )
    return np.column_stack(
        [length, match_offsets.reshape(-1, 2) * (length > 0)[:, None]]
    )


def _find_shared_keys(
    positions: np.ndarray, keys: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose key occurs on both sides, and their key ids. Equal keys share an id."""
    unique_keys, key_ids = np.unique(keys, return_inverse=True)
    is_present = np.zeros((2, len(unique_keys)), bool)
    is_present[sides, key_ids] = True
    is_shared = is_present.all(axis=0)[key_ids]
    return positions[is_shared], key_ids[is_shared]
