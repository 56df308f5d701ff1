"""Input table schemas, declared explicitly so jobs avoid a schema inference pass."""

from pyspark.sql import SparkSession

# Default dimension of each vector type. The session config can override these.
DEFAULT_WIDTHS = {"embedding": 64, "word_vector": 32, "token_state": 16}

PAIR_COLUMNS = ("id", "qid1", "qid2", "question1", "question2", "is_duplicate")
SHEET_CELLS = tuple(f"q{side}_feat_{index}" for side in (1, 2) for index in range(8))

SCHEMAS = {
    "question_pairs": (
        "id bigint, qid1 bigint, qid2 bigint, question1 string, question2 string, is_duplicate int"
    ),
    "pair_files": (
        "file_id bigint, file_name string, delivered_at timestamp, text_encoding string, "
        "csv_bytes binary"
    ),
    "pair_requests": (
        "request_id bigint, requested_at timestamp, qid1 bigint, qid2 bigint, "
        "question1 string, question2 string"
    ),
    "question_embeddings": "qid bigint, embedding array<float>",
    "token_states": "qid bigint, attention_mask array<int>, hidden_states array<array<float>>",
    "feature_sheet": "id bigint, is_duplicate string, "
    + ", ".join(f"{cell} string" for cell in SHEET_CELLS),
    "model_logits": (
        "pair_id bigint, run_name string, epoch_no int, stage string, is_duplicate int, "
        "logits array<float>, logged_at timestamp"
    ),
    "word_vectors": "term string, embedding array<float>",
    "stop_words": "word string",
    "search_probes": "probe_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "pretrained_encoder": "model_id bigint, tokenizer_json binary, model_onnx binary",
}


def vector_width(spark: SparkSession, kind: str) -> int:
    """Return ``spark.pairwright.width.<kind>`` or its default. ``kind`` must be in ``DEFAULT_WIDTHS``."""
    return int(
        spark.conf.get(f"spark.pairwright.width.{kind}", str(DEFAULT_WIDTHS[kind]))
    )
