"""Jobs that encode question text as vectors with a pretrained transformer.

The encoder is loaded from the ``pretrained_encoder`` table in ``model_dir``, which defaults to ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairwright.models.pretrained import PretrainedEncoder
from pairwright.operators.cleaning import preprocess, question_texts, filter_trainable
from pairwright.operators.partitioning import (
    shuffle_parallelism,
    repartition_small_scan,
)
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.tables import read_pairs, read_table


def encode_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Encode each question's preprocessed text, using the first-token vector as its ``embedding``.

    Each question is encoded once, even if it appears in several pairs. Writes ``encoded_questions``.
    """
    # Encoding costs far more than shuffling the texts, so repartition even small inputs across all cores.
    # Stem before the shuffle so that no task needs a second Python worker.
    texts = preprocess(question_texts(read_pairs(spark, data_dir)), ["text"])
    encoder = _load_encoder(spark, model_dir or data_dir)
    encoded = encoder.first_token_vectors(texts.repartition(shuffle_parallelism(spark)))
    return OutputFolder(spark, output_dir).save_table("encoded_questions", encoded)


def encode_pairs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Jointly encode the two raw questions of each labelled pair into one pooled vector.

    The maximum sequence length is 256 tokens. On truncation, the shorter question keeps up to half of them.
    """
    pairs = repartition_small_scan(filter_trainable(read_pairs(spark, data_dir)))
    encoded = _load_encoder(spark, model_dir or data_dir).pooled_pair_vectors(pairs)
    return encoded.select("id", "is_duplicate", "embedding")


def _load_encoder(spark: SparkSession, model_dir: str) -> PretrainedEncoder:
    return PretrainedEncoder.from_table(
        read_table(spark, model_dir, "pretrained_encoder")
    )
