import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairwright.llm import batches, tokens
from pairwright.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'<|>.,0é漢😀́",
    "  ",
    "'s",
    "'ll",
    "the",
    "A",
    "<|endoftext|>",
]
TEXT_STRATEGY = (
    st.none()
    | st.text(max_size=20)
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join)
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode(encoder, texts) == [ids_of(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    for seed in range(4):
        assert encode(encoder, [generate_text(40, seed)]) == [
            ids_of(generate_text(40, seed))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = (
        Tokenizer.from_file(path)
        .encode("Hello,  Worlds!", add_special_tokens=False)
        .ids
    )
    assert encode(
        Encoder(Vocabulary.load(path, end_id=7)), ["Hello,  Worlds!", None]
    ) == [[*expected, 7], [7]]


def test_slices_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    assert batches.slice_bounds(pa.array(["aaaa", None, "b" * 30, "", "c"])) == [
        (0, 3),
        (3, 5),
    ]
    assert batches.slice_bounds(pa.array([], pa.string())) == []


def test_encoding_matches_tokenizer_for_low_unicode_code_points(vocabulary, ids_of):
    texts = [f"{char} a{char}{char}b {char}'s" for char in map(chr, range(0x500))]
    ids, _ = Encoder(vocabulary).encode(pa.array(texts))
    assert ids.tolist() == [token_id for text in texts for token_id in ids_of(text)]
