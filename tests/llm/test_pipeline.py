"""Tests for the corpus pipeline. The low-quality text and the credential are synthetic test data."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from pairwright.cli import main
from pairwright.llm.__main__ import JOBS
from pairwright.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import collect_records

CLEAN_DOCS = {n: generate_text(80 + n, seed=n) for n in range(100)}
LOW_QUALITY_DOCS = {
    n: generate_text(80, seed=n).upper().replace(" ", "!! ") for n in range(100, 130)
}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[0],
    201: CLEAN_DOCS[1].replace(" ", "\n", 3),
    202: CLEAN_DOCS[2] + " and a short tail",
}
DOCS_WITH_SECRETS = {
    300: f"{generate_text(50, 300)} password = hunter2hunter2 {generate_text(50, 301)}"
}


def write_corpus(spark, corpus_dir, rows, labels):
    create_documents_df(spark, rows).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, ids_of):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS
    rows = [
        (doc_id, text, "en", "rare" if doc_id % 10 == 0 else "common", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][::2]
    ]
    chunks = collect_records(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, rows, labels), str(tmp_path / "out")
        )
    )
    outputs = {
        path.parts[-3]: pq.read_table(path).to_pylist()
        for path in tmp_path.glob("out/*/*/rows")
    }

    def get_stage_texts(stage_name):
        assert all(
            tuple(row) == corpus_pipeline.DOCUMENT_COLUMNS
            and row["n_chars"] == len(row["text"])
            for row in outputs[stage_name]
        )
        return sorted((row["doc_id"], row["text"]) for row in outputs[stage_name])

    redacted = CLEAN_DOCS | {
        300: DOCS_WITH_SECRETS[300].replace("password = hunter2hunter2", "[SECRET]")
    }
    assert get_stage_texts("quality") == sorted(
        (CLEAN_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS).items()
    )
    assert get_stage_texts("near_duplicates") == sorted(
        (CLEAN_DOCS | DOCS_WITH_SECRETS).items()
    )
    assert get_stage_texts("secrets") == sorted(redacted.items())
    assert set(get_stage_texts("mixing")) < set(redacted.items())
    assert sum(row["source"] == "rare" for row in outputs["mixing"]) > 11

    actual_token_counts = Counter()
    expected_token_counts = Counter()
    for chunk in chunks:
        actual_token_counts[chunk["doc_id"]] += chunk["length"]
    for doc_id, text in get_stage_texts("mixing"):
        expected_token_counts[doc_id] += len(ids_of(text))
    assert actual_token_counts == expected_token_counts


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_documents(spark, odd_docs, tmp_path, name, stage):
    result_df = stage(
        spark, odd_docs, write_corpus(spark, tmp_path, [], [(1, None, None), (7, 1, 0)])
    )
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(EDGE_CASE_DOCUMENTS)
        return
    output_counts = Counter(row[:4] for row in result_df.collect())
    input_counts = Counter(row[:4] for row in EDGE_CASE_DOCUMENTS)
    assert tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    if name == "mixing":
        assert output_counts and output_counts.keys() <= input_counts.keys()
    else:
        assert output_counts == (
            Counter(input_counts.keys()) if name == "near_duplicates" else input_counts
        )


def test_resumes_from_failed_stage_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    calls = []
    failures = ["made-up failure in the second stage"]

    def uppercase_text(spark, docs, sf_dir):
        calls.append("shout")
        return docs.selectExpr("upper(text) AS text")

    def reverse_text(spark, docs, sf_dir):
        calls.append("reverse")
        return docs.selectExpr(
            f"string(raise_error('{failures.pop()}'))" if failures else "reverse(text)"
        )

    def run_pipeline():
        return sorted(
            text
            for (text,) in corpus_pipeline.run(
                spark, corpus_dir, f"{corpus_dir}/out"
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", uppercase_text), ("second", reverse_text)]
    )
    corpus_dir = write_corpus(spark, tmp_path, ["ab"], [])
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == ["BA"] and calls == [
        "shout",
        "reverse",
        "reverse",
    ]
    create_documents_df(spark, ["cd"]).write.parquet(
        f"{corpus_dir}/documents.parquet", mode="append"
    )
    assert run_pipeline() == ["BA", "DC"]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


def test_cli_help_lists_all_corpus_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"], {job.__name__: job for job in JOBS})
    help_text = capsys.readouterr().out
    assert len(JOBS) == 13 and all(job.__name__ in help_text for job in JOBS)
