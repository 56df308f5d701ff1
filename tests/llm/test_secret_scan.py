"""All keys, tokens and passwords in this file are fake test values."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairwright.llm import jobs, secret_scan
from pairwright.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    with_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    preserves_conflicting_columns,
    has_no_python_udfs,
)
from tests.support import load, get_executed_plan, collect_records

RANDOM_KEY = "q7ZpL2vX9mKd4RtY8wNc3HbJ6fGs1AeU"
HEX_KEY = "9f3b61c07ad45e82b7c19d06e4a3f85b"
ACCESS_KEY = "AKIA" + "MADEUP" * 3
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def scan(spark, texts, **options):
    rows = collect_records(
        with_secrets(create_documents_df(spark, texts), **options).orderBy("doc_id")
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        for row in rows
    ]


def redact(spark, texts):
    return [
        row["text"]
        for row in collect_records(
            redact_secrets(create_documents_df(spark, texts), "#").orderBy("doc_id")
        )
    ]


def test_pattern_detection_matches_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        *" \n'\":=😀é",
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "abc",
        "abcdef",
        HEX_KEY[:12],
        HEX_KEY,
        "AKIA",
        ACCESS_KEY,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    texts += [
        "token: token: abcdefgh",
        "a" * 23,
        "a" * 24,
        ACCESS_KEY[:19],
        ACCESS_KEY[:20],
    ]
    assert scan(spark, texts, classes=()) == [
        find_pattern_spans(text) for text in texts
    ]


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_incremental_entropy_matches_per_window_recomputation(
    spark, monkeypatch, characters
):
    monkeypatch.setattr(secret_scan, "_BLOCK_CHARS", 25)
    rng = random.Random(1)
    window_size = characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[:n], k=window_size + rng.randrange(60)))
        for n in range(1, 65)
    ]
    entropy_df = (
        create_documents_df(spark, texts)
        .orderBy("doc_id")
        .select(max_window_entropy(F.col("text"), characters))
    )

    expected = [
        max(
            entropy(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        )
        for text in texts
    ]
    assert [bits for (bits,) in entropy_df.collect()] == pytest.approx(
        expected, abs=1e-8
    )


def test_sliding_window_detects_key_in_low_entropy_string(spark):
    padded_key = "X" + "_" * 200 + RANDOM_KEY + "_" * 200
    assert entropy(padded_key) < 1
    assert scan(spark, [f"😀 {RANDOM_KEY}.", padded_key]) == [
        [("entropy", 2, 34)],
        [("entropy", 0, len(padded_key))],
    ]


def test_detects_most_random_keys_in_every_character_class(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(char_class.alphabet, k=40))
        for char_class in CHARACTER_CLASSES
        for _ in range(100)
    ]
    assert sum(("entropy", 0, 40) in spans for spans in scan(spark, keys)) >= 295


def test_allow_list_suppresses_entropy_false_positives_but_not_pattern_matches(spark):
    false_positives = [
        "abcdefghijklmnopqrstuvwxyz",
        "QuickBrownFoxJumpsOverTheLazyDog",
        "quick/brown-fox/jumps_over/lazy",
        "BLOWZY_FRUMPS_VEXED_JACKQUIGHT",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert all(scan(spark, false_positives, allow_list=()))
    assert not any(scan(spark, false_positives))
    assert scan(spark, [f"token={RANDOM_KEY}"], allow_list=["^q7Z"]) == [
        [("assign", 0, 38)]
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f'é😀 token = "{HEX_KEY}" and {RANDOM_KEY}, end',
        HEX_KEY,
        "😀" * 5000 + f" {HEX_KEY} " + "é" * 3000,
    ]
    assert redact(spark, texts) == [
        'é😀 #" and #, end',
        "#",
        "😀" * 5000 + " # " + "é" * 3000,
    ]


def test_long_text_with_many_secrets_is_scanned_without_truncation(spark):
    text = f"é passwd={HEX_KEY}\n" * 5000
    assert scan(spark, [text], classes=()) == [find_pattern_spans(text)]
    assert redact(spark, [text, "ab" * 50_000 + "Z"]) == ["é #\n" * 5000, "#Z"]


def test_edge_case_rows_have_no_secrets_and_are_unchanged(odd_docs, no_docs):
    scanned = collect_records(
        with_secrets(odd_docs.withColumn("secrets", F.lit("replaced")))
    )

    assert [row["secrets"] for row in scanned] == [[]] * len(EDGE_CASE_DOCUMENTS)
    assert preserves_conflicting_columns(scanned)
    assert collect_records(redact_secrets(odd_docs)) == collect_records(odd_docs)
    assert with_secrets(no_docs).isEmpty() and redact_secrets(no_docs).isEmpty()


def test_scan_uses_no_python_udfs_or_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert has_no_python_udfs(
        redact_secrets(docs)
    ) and "Exchange" not in get_executed_plan(redact_secrets(docs))
    assert has_no_python_udfs(jobs.scan_secrets(spark, sample_dir))


def test_job_reports_pattern_match_counts_and_checksums(spark, larger_dir):
    report = {
        row["doc_id"]: row
        for row in collect_records(jobs.scan_secrets(spark, larger_dir))
    }
    assert any("entropy" in row["spans"] for row in report.values())
    for doc in load(larger_dir, "documents"):
        spans, row = find_pattern_spans(doc["text"]), report[doc["doc_id"]]
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert set(span_strings) <= set(row["spans"].split(",")) and bool(
            span_strings
        ) == bool(row["spans"])
