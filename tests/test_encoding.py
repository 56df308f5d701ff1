"""Compare the encoder jobs with direct ONNX inference on one batch built and padded by the tokenizer."""

import numpy as np
import onnxruntime
import pytest
from tokenizers import Tokenizer

from pairwright.operators.cleaning import preprocess, question_texts
from pairwright.plans import encoding
from pairwright.sources.tables import read_pairs
from tests import brute_force
from tests.support import to_column_arrays, load, get_executed_plan, write_tables


def run_model(model_dir, inputs, max_length):
    (artifacts,) = load(model_dir, "pretrained_encoder")
    tokenizer = Tokenizer.from_buffer(artifacts["tokenizer_json"])
    tokenizer.enable_truncation(max_length)
    tokenizer.enable_padding()
    encodings = tokenizer.encode_batch(inputs)
    input_attrs = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }
    feed = {
        name: np.array([getattr(enc, attr) for enc in encodings])
        for name, attr in input_attrs.items()
    }
    return onnxruntime.InferenceSession(artifacts["model_onnx"]).run(
        ["last_hidden_state", "pooler_output"], feed
    )


def test_encode_pairs_returns_pooler_output_of_raw_questions(
    spark, odd_dir, sample_dir, tmp_path
):
    pairs = [tuple(pair.values()) for pair in load(odd_dir, "question_pairs")]
    long_pair = (10**9, 1, 2, "how " * 200, "why " * 130, 1)
    data_dir = write_tables(
        tmp_path,
        question_pairs=[pair for pair in pairs if len(str(pair)) < 500] + [long_pair],
    )
    result_df = encoding.encode_pairs(spark, data_dir, model_dir=sample_dir)
    labelled = to_column_arrays(
        [
            pair
            for pair in brute_force.pairs_with_texts(data_dir)
            if pair["is_duplicate"] in (0, 1)
        ]
    )
    _, pooled = run_model(
        sample_dir,
        list(zip(labelled["question1"].tolist(), labelled["question2"].tolist())),
        256,
    )

    assert get_executed_plan(result_df).count("word_pieces(") == 2
    encoded = to_column_arrays(result_df)
    np.testing.assert_array_equal(encoded["id"], labelled["id"])
    np.testing.assert_allclose(encoded["embedding"], pooled, atol=1e-4)


def test_encode_questions_returns_first_token_embedding_of_preprocessed_text(
    spark, odd_dir, sample_dir
):
    encoded = to_column_arrays(
        encoding.encode_questions(spark, odd_dir, model_dir=sample_dir)
    )
    questions = to_column_arrays(
        preprocess(question_texts(read_pairs(spark, odd_dir)), ["text"])
    )
    hidden_states, _ = run_model(sample_dir, questions["text"].tolist(), 512)

    np.testing.assert_array_equal(encoded["qid"], questions["qid"])
    np.testing.assert_allclose(encoded["embedding"], hidden_states[:, 0], atol=1e-4)


@pytest.mark.parametrize("job", [encoding.encode_questions, encoding.encode_pairs])
def test_empty_input_returns_no_rows_and_missing_encoder_raises(
    spark, sample_dir, tmp_path, job
):
    data_dir = write_tables(tmp_path, question_pairs=[], pretrained_encoder=[])
    assert job(spark, data_dir, model_dir=sample_dir).collect() == []
    with pytest.raises(ValueError, match="expected one encoder"):
        job(spark, data_dir)


def test_encode_questions_uses_one_python_worker_per_task(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(encoding.OutputFolder, "save_table", lambda _, name, df: df)
    stages = get_executed_plan(encoding.encode_questions(spark, sample_dir)).split(
        "Exchange"
    )
    assert max(stage.count("ArrowEvalPython") for stage in stages) == 1
