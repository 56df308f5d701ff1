"""Run inference with a pretrained ONNX transformer and its tokenizer."""

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.operators.encoder_inputs import SEPARATOR, START, truncate_pair
from pairwright.sources.storage import MAX_FILE_BYTES


@dataclass(frozen=True)
class PretrainedEncoder:
    """Holds the contents of ``tokenizer.json`` and ``model.onnx``, which Spark broadcasts with the job."""

    tokenizer_json: bytes
    model_onnx: bytes

    @classmethod
    def from_table(cls, table: DataFrame) -> "PretrainedEncoder":
        """Load the encoder from a table with exactly one row of at most ``MAX_FILE_BYTES``."""
        size = F.length("tokenizer_json").cast("long") + F.length("model_onnx")
        n_rows, n_bytes = table.agg(F.count(size), F.sum(size)).first()
        if n_rows != 1 or n_bytes > MAX_FILE_BYTES:
            raise ValueError(
                f"expected one encoder of up to {MAX_FILE_BYTES} bytes, found {n_rows} of {n_bytes}"
            )
        return cls(
            *map(bytes, table.select("tokenizer_json", "model_onnx").dropna().first())
        )

    def first_token_vectors(self, texts: DataFrame, max_length: int = 512) -> DataFrame:
        """Replace ``text`` with its [CLS] token ``embedding``, truncating to ``max_length`` tokens."""
        tokenizer_json = self.tokenizer_json
        model_onnx = self.model_onnx

        # Tokenise and encode in one UDF, because each Python step in a task runs in its own process.
        @F.arrow_udf("array<float>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _load_tokenizer(tokenizer_json)
            session = _load_model(model_onnx)
            cls_id, sep_id = map(tokenizer.token_to_id, (START, SEPARATOR))

            def embed(text: str) -> np.ndarray:
                ids = tokenizer.encode(text, add_special_tokens=False).ids[
                    : max_length - 2
                ]
                return _embed_first_token(
                    session, "last_hidden_state", [cls_id, *ids, sep_id], max_length
                )

            for batch in batches:
                yield pa.array(
                    [embed(text) for text in batch.to_pylist()], pa.list_(pa.float32())
                )

        return texts.withColumn("embedding", encode("text")).drop("text")

    def pooled_pair_vectors(self, pairs: DataFrame, max_length: int = 256) -> DataFrame:
        """Add ``embedding``, the pooler output for both questions encoded as one two-segment sequence."""
        cls_id, sep_id = self._special_ids()
        tokenised = pairs.withColumns(
            {f"_pieces{side}": self._pieces(f"question{side}") for side in (1, 2)}
        )
        first, second = truncate_pair(
            F.col("_pieces1"), F.col("_pieces2"), max_length - 3
        )
        ids = F.concat(cls_id, first, sep_id, second, sep_id)
        pooled = self._run("pooler_output", ids, F.size(first) + 2)
        return tokenised.select(*pairs.columns, pooled.alias("embedding"))

    def _special_ids(self) -> tuple[Column, Column]:
        tokenizer = _load_tokenizer(self.tokenizer_json)
        return F.lit([tokenizer.token_to_id(START)]), F.lit(
            [tokenizer.token_to_id(SEPARATOR)]
        )

    def _pieces(self, text_col: str) -> Column:
        tokenizer_json = self.tokenizer_json

        @F.arrow_udf("array<int>")
        def tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _load_tokenizer(tokenizer_json)
            for texts in batches:
                encoded = texts.dictionary_encode()
                distinct_texts = encoded.dictionary.to_pylist()
                ids = [
                    tokenizer.encode(text, add_special_tokens=False).ids
                    for text in distinct_texts
                ]
                yield pa.array(ids, pa.list_(pa.int32())).take(encoded.indices)

        return tokenise(text_col)

    def _run(self, output_name: str, ids: Column, first_segment_len: Column) -> Column:
        model_onnx = self.model_onnx

        @F.arrow_udf("array<float>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            session = _load_model(model_onnx)

            def embed(sequence: pa.StructScalar) -> np.ndarray:
                input_ids = sequence["ids"].values.to_numpy()
                return _embed_first_token(
                    session, output_name, input_ids, sequence["first_segment"].as_py()
                )

            for batch in batches:
                yield pa.array(
                    [embed(sequence) for sequence in batch], pa.list_(pa.float32())
                )

        return encode(
            F.struct(ids.alias("ids"), first_segment_len.alias("first_segment"))
        )


def _embed_first_token(
    session, output_name: str, ids: list[int] | np.ndarray, first_segment_len: int
) -> np.ndarray:
    """Embed one sequence without batching or padding, so other rows cannot affect even its rounding."""
    input_ids = np.array([ids], np.int64)
    segment_ids = (np.arange(input_ids.size) >= first_segment_len).astype(np.int64)[
        None
    ]
    feed = {
        "input_ids": input_ids,
        "attention_mask": np.ones_like(input_ids),
        "token_type_ids": segment_ids,
    }
    (values,) = session.run([output_name], feed)
    return values.reshape(-1, values.shape[-1])[0].copy()


def _load_tokenizer(tokenizer_json: bytes):
    """Load the tokenizer. tokenizers and onnxruntime are imported lazily, as only these jobs need them."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _load_model(model_onnx: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(model_onnx, options, ["CPUExecutionProvider"])
