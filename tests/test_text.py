import math
import random
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairwright.functions import alignment
from pairwright.functions.alignment import (
    common_lengths,
    subsequence_length,
    substring_length,
)
from pairwright.functions.stemming import porter_stem, stem_tokens
from pairwright.functions.text import WHITE_SPACE, normalise, words
from pairwright.operators.cleaning import preprocess
from pairwright.operators.encoder_inputs import mask_sequences, build_question_sequences
from pairwright.plans import text
from pairwright.sources.tables import read_pairs
from tests import brute_force
from tests.support import assert_same_rows, load, collect_records

NORMALISATION_CASES = {
    None: None,
    "": "",
    "?! \t": "",
    "I can't pay $5,000,000": "i can not pay dollar 5m",
    "What's 10% of 3000?": "what is 10 percent of 3k",
    "She's sure it's Bob's": "she is sure it is bob own",
    "They'll say they've won’t": "they will say they have will not",
    "I′m sure we're not, he's; cannot, don't": "i am sure we are not he is can not do not",
    "₹40,000 or €7": "rupee 40k or euro 7",
    "1000000000 20005 000 0000": "1km 2k5 000 0k",
    "Café e\N{COMBINING ACUTE ACCENT}a snake_case <b>": "café e a snake_case b",
}

# Synthetic HTML pages, several of them deliberately malformed.
HTML_STRIPPING_CASES = {
    None: None,
    "<p>a<br/>b</p>": "a b",
    "a<!-- <p> -- > -->b<!DOCTYPE html>c": "a b c",
    'a<SCRIPT x="1">var t="</p></style>";</ScRiPt >b<style>p{}</style>c': "a b c",
    "a<scripted>b</scripted>c": "a b c",
    "1 < 2 and 3 <4> é<é>": "1 < 2 and 3 <4> é<é>",
    "a<!-- never closed <p>b": "a",
    "a<script>never closed</p>b": "a",
    "a<p never closed": "a",
    "&lt;b&gt; &amp;lt; &amp;amp; &euro; &AMP;": "<b> &lt; &amp; &euro; &AMP;",
    "&nbsp;&quot;x&apos;&#39;&nbsp;\n&copy;&middot; ": "\"x'' ©·",
}

# Words from Porter's paper and their expected stems after all steps of the algorithm.
STEMMING_CASES = """caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster
bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop
tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky
relational:relat conditional:condit rational:ration valenci:valenc digitizer:digit
conformabli:conform vileli:vile vietnamization:vietnam operator:oper feudalism:feudal
hopefulness:hope sensibiliti:sensibl triplicate:triplic formative:form electrical:electr
revival:reviv allowance:allow airliner:airlin gyroscopic:gyroscop replacement:replac
adoption:adopt homologous:homolog bowdlerize:bowdler probate:probat rate:rate cease:ceas
controll:control roll:roll generalizations:gener oscillators:oscil"""


def apply(spark, column_fn, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_normalisation_matches_expected_values(spark):
    assert apply(spark, normalise, NORMALISATION_CASES) == NORMALISATION_CASES


def test_normalisation_matches_brute_force_on_random_text(spark):
    rng = random.Random(1)
    fragments = "0 000 1 , ' ’ s t n ca wo he it ll ve $ % Σ İ _ not".split() + [" "]
    texts = {"".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)}
    expected = {
        value: " ".join(brute_force.normalised_tokens(value)) for value in texts
    }
    assert apply(spark, normalise, texts) == expected


def test_whitespace_constant_matches_word_delimiters(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    tokens_by_char = apply(spark, words, characters)
    assert {
        character for character in characters if not tokens_by_char[character]
    } == set(WHITE_SPACE)


def test_pages_are_stripped_and_normalised(spark, sample_dir):
    rows = collect_records(text.strip_page_html(spark, sample_dir))
    assert len(rows) == len(load(sample_dir, "pages"))
    for row in rows:
        assert "track(" not in row["plain_text"] and "</" not in row["plain_text"]
        assert row["normalised"].split() == brute_force.normalised_tokens(
            row["plain_text"]
        )


def test_preprocess_strips_html_only_when_enabled(spark):
    df = spark.createDataFrame([("<b>Cats</b> &amp; dogs",)], "text string")
    assert preprocess(df, ["text"]).first().text == "b cat b amp dog"
    assert preprocess(df, ["text"], html=True).first().text == "cat dog"


def test_stemmer_matches_published_examples():
    expected = dict(entry.split(":") for entry in STEMMING_CASES.split())
    assert {word: porter_stem(word) for word in expected} == expected


@pytest.mark.parametrize(
    "word, stem",
    [
        ("is", "is"),
        ("was", "wa"),
        ("way", "wai"),
        ("biology", "biologi"),
        ("opinion", "opinion"),
    ],
)
def test_stemmer_omits_later_porter_extensions(word, stem):
    assert porter_stem(word) == stem


def test_stem_tokens_preserves_null_and_empty_arrays():
    stemmed = stem_tokens.func(pa.array([["cats", "cats"], None, [], ["ponies"]]))
    assert stemmed.to_pylist() == [["cat", "cat"], None, [], ["poni"]]


def compute_common_lengths(left, right):
    return common_lengths.func(left, right).assign(
        substring=substring_length.func(left, right)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text("ab \N{GRINNING FACE}\0", max_size=20)] * 2), max_size=12
    )
)
def test_alignment_matches_brute_force_on_short_texts(pairs):
    left, right = (
        pd.Series([pair[side] for pair in pairs], dtype=object) for side in (0, 1)
    )
    expected = [brute_force.common_lengths(*pair) for pair in pairs]
    assert compute_common_lengths(left, right).to_dict("records") == expected
    assert subsequence_length.func(right, left).tolist() == [
        e["subsequence"] for e in expected
    ]


def test_alignment_handles_lengths_and_alphabets_beyond_uint8_range():
    rng = random.Random(2)
    alphabet = "abcd" * 200 + "".join(map(chr, range(0x4E00, 0x5000)))
    sizes = [(254, 255), (255, 256), (256, 257), (300, 340), (3, 900)]
    pairs = [tuple("".join(rng.choices(alphabet, k=n)) for n in size) for size in sizes]
    pairs += [("a" * 255, "a" * 255), ("a" * 256, "a" * 300)]
    actual = compute_common_lengths(*map(pd.Series, zip(*pairs, strict=True)))
    assert actual.to_dict("records") == [
        brute_force.common_lengths(*pair) for pair in pairs
    ]


@pytest.mark.parametrize("n_rare", [0, 600])
def test_subsequence_length_avoids_comparing_all_substrings(monkeypatch, n_rare):
    rng = random.Random(3)
    alphabet = "abc" * 200 + "".join(map(chr, range(0x4E00, 0x4E00 + n_rare)))
    sizes = [
        (0, 5),
        (62, 63),
        (63, 64),
        (64, 126),
        (100, 127),
        (190, 255),
        (250, 256),
        (3, 900),
        (700, 800),
    ]
    pairs = [
        tuple("".join(rng.choices(alphabet, k=n)) for n in size) for size in sizes * 2
    ]
    left, right = map(
        pd.Series, zip(*pairs, ("a" * 130, "a" * 200), ("ab", "b" + "c" * 200 + "a"))
    )
    expected = common_lengths.func(left, right)["subsequence"].tolist()

    monkeypatch.setattr(alignment, "_comb", None)
    assert subsequence_length.func(left, right).tolist() == expected


def test_masking_skips_special_tokens_and_matches_target_rate(spark, larger_dir):
    rows = collect_records(text.mask_tokens(spark, larger_dir))
    mask_flags_by_position = {}
    for row in rows:
        assert (
            row["masked_tokens"][0] == "[CLS]" and row["masked_tokens"][-1] == "[SEP]"
        )
        assert row["n_masked"] == row["masked_tokens"].count("[MASK]")
        token_pairs = list(zip(row["tokens"], row["masked_tokens"], strict=True))
        for position, (token, output_token) in enumerate(token_pairs[1:-1]):
            assert output_token in (token, "[MASK]")
            mask_flags_by_position.setdefault(position, []).append(
                output_token != token
            )
    for flags in (
        flags for flags in mask_flags_by_position.values() if len(flags) >= 1000
    ):
        assert abs(sum(flags) / len(flags) - 0.15) < 5 * math.sqrt(
            0.15 * 0.85 / len(flags)
        )


def test_masking_depends_on_seed_but_not_on_partitioning(spark, odd_dir):
    sequences_df = build_question_sequences(read_pairs(spark, odd_dir))
    masked_df = mask_sequences(sequences_df)
    assert_same_rows(
        mask_sequences(sequences_df.repartition(5)), collect_records(masked_df)
    )
    assert not mask_sequences(sequences_df, seed=1).subtract(masked_df).isEmpty()


def test_stemmer_memory_is_bounded_as_vocabulary_grows():
    tracemalloc.start()
    try:
        for start in range(0, 400_000, 10_000):
            stem_tokens.func(
                pa.array([[f"w{n}"] for n in range(start, start + 10_000)])
            )
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 16 * 2**20


def align_with_memory_check(alignment_udf):
    """Align a large batch, asserting that peak memory is below the size of its texts in UTF-32."""
    left = pd.Series(["ab" * 50] * 40_000)
    right = pd.Series(["ba" * 50] * 40_000)
    tracemalloc.start()
    try:
        lengths = alignment_udf.func(left, right)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * 200 * 40_000
    return lengths


def test_subsequence_memory_is_bounded_on_large_batch():
    assert set(align_with_memory_check(subsequence_length)) == {99}


def test_substring_memory_is_bounded_on_large_batch():
    assert set(align_with_memory_check(substring_length)) == {99}


def test_best_window_memory_is_bounded_on_large_batch():
    assert set(align_with_memory_check(common_lengths)["best_window"]) == {99}
