"""The low-quality texts in this file are synthetic, created by corrupting generated prose."""

import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from pairwright.llm import batches, jobs, quality
from pairwright.llm.factorisation import FactorisationMachine, SparseRows, fit_machine
from pairwright.llm.quality import (
    QualitySettings,
    fit_quality_model,
    filter_by_quality,
    with_quality_score,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import to_column_arrays, load, get_executed_plan, collect_records

CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:1] * 50),
)


def to_sparse_rows(matrix):
    n, width = matrix.shape
    return SparseRows(
        np.arange(n + 1) * width, np.tile(np.arange(width), n), matrix.ravel()
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def create_corpus(spark, seeds):
    """Return document and label DataFrames in which every fourth text is corrupted."""
    texts = [
        CORRUPTIONS[n % 3](generate_text(60, n)) if n % 4 == 0 else generate_text(60, n)
        for n in seeds
    ]
    return create_documents_df(spark, texts), create_labels_df(
        spark, [(i, int(n % 4 > 0)) for i, n in enumerate(seeds)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        *create_corpus(spark, range(200)),
        QualitySettings(metadata=("n_chars", "source")),
    )


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(0)
    return FactorisationMachine(
        rng.normal(size=5), rng.normal(size=(5, 3))
    ), rng.normal(0, 0.5, (8, 5))


def test_linear_time_logits_match_explicit_pairwise_sum(machine_and_rows):
    machine, x = machine_and_rows
    interactions = sum(
        machine.factors[i] @ machine.factors[j] * x[:, i] * x[:, j]
        for i, j in combinations(range(5), 2)
    )
    np.testing.assert_allclose(
        machine.logits(to_sparse_rows(x))[0], x @ machine.weights + interactions
    )


def reference_features(text, n_buckets):
    words = [word.decode() for word in (text or "").encode().split()]
    buckets = Counter(
        xxhash.xxh3_64_intdigest(word.lower().encode()) % n_buckets for word in words
    )
    lowered = [word.lower() for word in words]
    n = max(len(words), 1)
    ngrams = [tuple(lowered[start : start + 4]) for start in range(len(words) - 3)]
    pattern_counts = [
        sum(bool(regex.search(pattern, word)) for word in words)
        for pattern in quality.WORD_KINDS.values()
    ]
    counts = [
        min((text or "").count("\n"), n),
        len(words) - len(buckets),
        max(buckets.values(), default=1) - 1,
        sum(a == b for a, b in pairwise(lowered)),
        len(ngrams) - len(set(ngrams)),
    ]
    statistics = [
        *np.divide(pattern_counts, n),
        1,
        not words,
        min(np.log1p(len(words)) / 8, 1),
        *np.divide(counts, n),
    ]
    hashed_features = {
        quality.N_STATISTICS + bucket: (count / n) ** 0.5
        for bucket, count in buckets.items()
    }
    return dict(enumerate(statistics)) | hashed_features


def test_scores_match_reference_implementation(spark):
    model = fit_quality_model(*create_corpus(spark, range(40)))
    texts = [
        None,
        "One",
        "A a a\n12 $$ b, b.",
        *(corrupt(generate_text(30, 7)) for corrupt in (str, *CORRUPTIONS)),
    ]
    expected = []
    for features in (
        reference_features(text, model.settings.hash_buckets) for text in texts
    ):
        scaled = [model.machine.factors[i] * x for i, x in features.items()]
        linear = sum(model.machine.weights[i] * x for i, x in features.items())
        expected.append(
            1 / (1 + np.exp(-linear - sum(u @ v for u, v in combinations(scaled, 2))))
        )
    scores = to_column_arrays(
        with_quality_score(create_documents_df(spark, texts), model)
    )["score"]
    np.testing.assert_allclose(scores, expected, rtol=1e-4)


def test_gradients_match_finite_differences(machine_and_rows):
    (machine, x), labels = machine_and_rows, np.arange(8) % 2
    parameters = np.column_stack([machine.weights, machine.factors])

    def loss(values):
        probabilities = FactorisationMachine(values[:, 0], values[:, 1:]).probabilities(
            to_sparse_rows(x)
        )
        return -np.log(abs(1 - labels - probabilities)).mean()

    steps = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    np.testing.assert_allclose(
        machine.gradients(to_sparse_rows(x), labels)[1].ravel(), expected, atol=1e-7
    )


def test_learns_xor_interaction_between_words_and_metadata(spark):
    rows = [
        (n, ("apple", "melon")[n % 2], None, ("web", "books")[n // 2 % 2], None)
        for n in range(200)
    ]
    labels = [n % 2 ^ n // 2 % 2 for n in range(200)]
    docs = create_documents_df(spark, rows)
    model = fit_quality_model(
        docs,
        create_labels_df(spark, list(enumerate(labels))),
        QualitySettings(metadata=("source",)),
    )
    np.testing.assert_allclose(
        to_column_arrays(with_quality_score(docs, model))["score"], labels, atol=0.2
    )


def test_filter_drops_only_low_quality_documents_from_unseen_data(spark, model):
    docs, _ = create_corpus(spark, range(1000, 1100))
    assert sorted(
        row["doc_id"] for row in collect_records(filter_by_quality(docs, model))
    ) == [n for n in range(100) if n % 4]
    assert "Exchange" not in get_executed_plan(filter_by_quality(docs, model))


def test_long_text_is_scored_without_truncation(spark, model):
    prefix = generate_text(5000, 1)
    docs = create_documents_df(
        spark, [prefix, f"{prefix} {CORRUPTIONS[0](generate_text(50_000, 2))}"]
    )
    clean_score, corrupted_score = to_column_arrays(with_quality_score(docs, model))[
        "score"
    ]
    assert corrupted_score < 0.3 < clean_score


def test_edge_case_scores_are_independent_of_batching(
    odd_docs, no_docs, model, monkeypatch
):
    batched_rows = collect_records(
        with_quality_score(
            odd_docs.withColumn("score", F.lit("replaced")).coalesce(1), model
        )
    )
    monkeypatch.setattr(batches, "SLICE_BYTES", 1)

    assert collect_records(with_quality_score(odd_docs, model)) == batched_rows
    assert len(batched_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row["score"] <= 1 for row in batched_rows
    )
    assert preserves_conflicting_columns(
        batched_rows
    ) and preserves_conflicting_columns(
        collect_records(filter_by_quality(odd_docs, model))
    )
    assert with_quality_score(no_docs, model).isEmpty()


def test_null_and_empty_text_have_same_score(spark, model):
    assert (
        len(
            set(
                to_column_arrays(
                    with_quality_score(create_documents_df(spark, [None, ""]), model)
                )["score"]
            )
        )
        == 1
    )


def test_training_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = create_labels_df(
        spark,
        [
            (1, 0),
            (2, 0),
            (4, None),
            (5, 2),
            (7, 1),
            (7, 1),
            (8, 1),
            (8, 0),
            (None, 1),
            (99, 1),
        ],
    )
    model = fit_quality_model(odd_docs, labels, QualitySettings(metadata=("n_chars",)))
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_records(with_quality_score(odd_docs, model))
    }
    assert scores[1] < 0.5 < scores[7]


def test_scores_default_to_one_half_without_labels(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        model = fit_quality_model(docs, create_labels_df(spark, []))
        assert {
            row["score"] for row in collect_records(with_quality_score(odd_docs, model))
        } == {0.5}


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        quality,
        "fit_machine",
        lambda *args: sample_sizes.append(len(args[1])) or fit_machine(*args),
    )
    docs, labels = create_corpus(spark, range(200))
    first, second = (
        fit_quality_model(
            docs.repartition(n), labels, QualitySettings(max_train_rows=30)
        )
        for n in (1, 7)
    )

    assert sample_sizes == [30, 30]
    np.testing.assert_array_equal(first.machine.factors, second.machine.factors)


def test_job_is_accurate_on_held_out_labels(spark, larger_dir, tmp_path):
    scored = {
        row["doc_id"]: row
        for row in collect_records(jobs.score_quality(spark, larger_dir))
    }
    held_out = [
        row for row in load(larger_dir, "labels") if scored[row["doc_id"]]["held_out"]
    ]

    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored.values())
    assert (
        np.mean(
            [scored[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        > 0.96
    )

    flipped = F.when(
        F.col("doc_id").isin([row["doc_id"] for row in held_out]), 1 - F.col("quality")
    )
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet").withColumn(
        "quality", F.coalesce(flipped, "quality")
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(f"{larger_dir}/documents.parquet").withColumns(
        {"lang": F.lit("xx"), "source": F.lit("y")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row["doc_id"]: row
        for row in collect_records(jobs.score_quality(spark, str(tmp_path)))
    } == scored
