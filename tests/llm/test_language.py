import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairwright.llm import context_trees, jobs, language
from pairwright.llm.language import fit_language_model, with_code_lengths, with_language
from pairwright.operators import skew
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import load, get_executed_plan, collect_records

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "an", "é"),
    "bb": ("sch", "ung", "an", "lo", "ü"),
    "cc": ("да", "не", "то"),
}
TRAINING_ROWS = [
    (n, generate_text(150, n, SYLLABLES[lang]), lang, None, None)
    for n, lang in enumerate([*SYLLABLES] * 4)
]


def normalise_and_pad(text, order):
    return b"\xff" * order + re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusions."""
    next_byte_counts = defaultdict(Counter)
    for data in (
        normalise_and_pad(training_text, order) for training_text in training_texts
    ):
        for i in range(order, len(data)):
            for length in range(order + 1):
                next_byte_counts[data[i - length : i]][data[i]] += 1
    bits, data = 0.0, normalise_and_pad(text, order)
    for i in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            if counts := next_byte_counts[data[i - length : i]]:
                total = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                bits -= math.log2((counts[data[i]] or len(counts)) / total)
                if counts[data[i]]:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def predict(spark, model, texts):
    rows = collect_records(
        with_language(create_documents_df(spark, texts), model).orderBy("doc_id")
    )
    return [(row["lang_pred"], row["score"]) for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_documents_df(spark, TRAINING_ROWS))


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(context_trees, "SLICE_BYTES", 37)
    monkeypatch.setattr(language, "_GRAMS_PER_FLUSH", 10)
    fitted = fit_language_model(create_documents_df(spark, TRAINING_ROWS), order)
    texts = [
        "Kalo, 12 MIAN!",
        "x",
        "",
        "q😀z schung",
        generate_text(40, 99, SYLLABLES["bb"]),
    ]

    corpora = {
        lang: [row[1] for row in TRAINING_ROWS if row[2] == lang]
        for lang in fitted.languages
    }
    expected = [
        [reference_code_length(corpora[lang], text, order) for lang in fitted.languages]
        for text in texts
    ]
    np.testing.assert_allclose(fitted.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize(
    "order, broadcast_bytes", [(4, skew.MAX_BROADCAST_BYTES), (6, 0)]
)
def test_code_lengths_match_reference_with_joined_contexts(
    spark, monkeypatch, order, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 2)
    fitted = fit_language_model(
        create_documents_df(spark, TRAINING_ROWS), order, broadcast_grams=3 * 256
    )
    texts = [
        "Kalo, 12 MIAN!",
        "x",
        "q😀z schung",
        TRAINING_ROWS[2][1],
        *[generate_text(40, 99, SYLLABLES["bb"])] * 5,
    ]
    rows = collect_records(
        with_code_lengths(
            create_documents_df(spark, [*texts, None, "", "12"]), fitted
        ).orderBy("doc_id")
    )

    corpora = {
        lang: [row[1] for row in TRAINING_ROWS if row[2] == lang]
        for lang in fitted.languages
    }
    expected = [
        [reference_code_length(corpora[lang], text, order) for lang in fitted.languages]
        for text in texts
    ]
    assert fitted.rare_steps.count() > sum(len(tree.grams) for tree in fitted.trees)
    np.testing.assert_allclose(
        [row["bits"] for row in rows[:-3]], np.add(expected, math.log2(3))
    )
    assert [row["bits"] for row in rows[-3:]] == [None] * 3


def test_edge_case_predictions_are_unchanged_with_joined_contexts(odd_docs):
    joined_model = fit_language_model(odd_docs, broadcast_grams=2 * 256)
    rows, expected = (
        collect_records(with_language(odd_docs, fitted).orderBy("doc_id", "text"))
        for fitted in (joined_model, fit_language_model(odd_docs))
    )
    assert joined_model.rare_steps is not None and preserves_conflicting_columns(rows)
    assert rows == [row | {"score": pytest.approx(row["score"])} for row in expected]


@pytest.mark.parametrize("broadcast_grams", [3 * 256, 10**6])
def test_broadcast_trees_respect_size_limit_and_probabilities_sum_to_one(
    spark, model, broadcast_grams
):
    fitted = fit_language_model(
        create_documents_df(spark, TRAINING_ROWS), broadcast_grams=broadcast_grams
    )
    sizes = [len(tree.grams) for tree in fitted.trees]

    assert sum(sizes) <= broadcast_grams
    assert (sizes == [len(tree.grams) for tree in model.trees]) == (
        broadcast_grams == 10**6
    )
    for context in (b"kalo", b"zzlo", b"zzzz", b"\xff" * 4):
        ngrams = int.from_bytes(b"\x01" + context + b"\x00") + np.arange(256)
        assert [
            np.exp2(-tree.code_lengths(ngrams, 4)).sum() for tree in fitted.trees
        ] == pytest.approx([1, 1, 1])


def test_prediction_uses_full_text(spark, model):
    texts = [generate_text(20, 50, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        generate_text(3000, 1, SYLLABLES["aa"])
        + generate_text(30_000, 2, SYLLABLES["bb"])
    )
    assert [lang for lang, _ in predict(spark, model, texts)] == [
        "aa",
        "bb",
        "cc",
        "bb",
    ]


def test_ties_are_broken_alphabetically(spark):
    fitted = fit_language_model(
        create_documents_df(
            spark, [(1, "same", "zz", None, None), (2, "same", "yy", None, None)]
        )
    )
    assert predict(spark, fitted, ["same"]) == [("yy", 0.5)]


def test_fits_and_predicts_on_edge_case_documents(odd_docs):
    fitted = fit_language_model(odd_docs)
    predictions_df = with_language(
        odd_docs.withColumn("score", F.lit("replaced")), fitted
    )
    rows = collect_records(predictions_df)

    assert fitted.languages == ("en", "fr")
    assert [row["lang_pred"] for row in rows] == [
        *["und"] * 3,
        "en",
        "und",
        "fr",
        *["en"] * 5,
        "und",
        "en",
    ]
    assert all(
        0.5 <= row["score"] <= 1 if row["lang_pred"] != "und" else row["score"] == 0
        for row in rows
    )
    assert preserves_conflicting_columns(rows)
    assert get_executed_plan(predictions_df).count("code_lengths(") == 1


def test_fit_and_predict_handle_empty_input(spark, no_docs, model):
    assert predict(spark, fit_language_model(no_docs), ["words"]) == [("und", 0.0)]
    assert with_language(no_docs, model).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, larger_dir):
    labels = {row["doc_id"]: row["lang"] for row in load(larger_dir, "documents")}
    rows = collect_records(jobs.identify_languages(spark, larger_dir))

    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
