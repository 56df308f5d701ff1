"""Encode documents as token ids using a ``tokenizers`` tokenizer file."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pairwright.llm.batches import binary_column, lengths_to_offsets, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 64
# UTF-8 lead bytes that can start a multi-byte Unicode whitespace character.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer definition that is shipped to executors, and the end-of-document token id."""

    definition: str
    end_id: int = 0

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> Vocabulary:
        """Load a tokenizer file on the driver, by default from the ``TOKENIZER_DIR`` directory."""
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(tokenizer_path.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the largest token id that can appear in an encoded document."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


class Encoder:
    """Executor-side encoder that caches token ids per word and matches the tokenizer's output exactly.

    A byte-level tokenizer never merges across pre-token boundaries. Texts are split at positions
    that are boundaries regardless of context, and the token ids of the resulting words are
    cached. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Each task has one core, so a thread pool would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._by_word = _has_fixed_pretoken_boundaries(
            json.loads(vocabulary.definition)
        )

        token_to_id = self._tokenizer.get_vocab()
        self._bytes_of_id = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._bytes_of_id[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]

        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        unsafe_starts = (
            bytes(range(33))
            + _MULTIBYTE_SPACE_LEAD_BYTES
            + bytes(token[0] for token in added_tokens)
        )
        self._starts_word = ~_build_byte_mask(unsafe_starts)
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        self._ends_letters = (
            (np.arange(256) < 128)
            & ~self._is_letter
            & ~_build_byte_mask(b"".join(added_tokens))
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the token count per text."""
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return (
            np.insert(ids, offsets[1:], self._end_id).astype("<u4", copy=False),
            np.diff(offsets) + 1,
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.fill_null("").to_pylist()
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(rows), np.uint32), lengths_to_offsets(
            [len(row) for row in rows]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = self._opening_spaces(data, text_offsets)
        is_boundary[1:-1] |= _in_byte_set(data[:-1], self._is_letter) & _in_byte_set(
            data[1:], self._ends_letters
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = binary_column(data, boundaries).dictionary_encode()
        cache_indices = self._places_of(words.dictionary)
        word_ids = self._known_ids.take(cache_indices[words.indices.to_numpy()])
        id_offsets = word_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        return word_ids.values.to_numpy(), id_offsets

    def _opening_spaces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that directly precede a word in the same text."""
        is_leading_space = np.zeros(len(data) + 1, bool)
        is_leading_space[:-2] = (data[:-1] == ord(" ")) & _in_byte_set(
            data[1:], self._starts_word
        )
        is_leading_space[offsets - 1] = False
        return is_leading_space

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if len(self._known_words) > MAX_REMEMBERED_WORDS:
            self._forget()
        hits = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, self._tokenize(new_words)])
        return cache_indices

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating those with a leading space to amortise the per-call overhead."""
        data, word_offsets = utf8_bytes(words.cast(pa.string()))
        is_chunk_start = ~self._opening_spaces(data, word_offsets)[word_offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            binary_column(data, word_offsets[is_chunk_start]).cast(pa.string())
        )
        # Byte-level tokens cover their word exactly, so word boundaries can be recovered from token lengths.
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._bytes_of_id[ids]), word_offsets
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _in_byte_set(data: np.ndarray, byte_mask: np.ndarray) -> np.ndarray:
    """Compute ``byte_mask[data]`` without upcasting every byte to an index type."""
    return np.frombuffer(data.tobytes().translate(byte_mask.tobytes()), bool)


def _has_fixed_pretoken_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens_are_simple = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition.get("normalizer") is None
        and definition["model"]["type"] == "BPE"
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and added_tokens_are_simple
    )
