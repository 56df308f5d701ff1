"""Jobs that preprocess question text for feature extraction and encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.functions.markup import strip_html
from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.functions.text import normalise
from pairwright.operators.cleaning import (
    TEXT_COLUMNS,
    preprocess,
    filter_trainable,
    drop_null_texts,
)
from pairwright.operators.encoder_inputs import (
    mask_sequences,
    pad_sequences,
    build_pair_sequences,
    build_question_sequences,
)
from pairwright.operators.idf import inverse_document_frequency
from pairwright.operators.partitioning import repartition_small_scan
from pairwright.operators.profiling import vocabulary
from pairwright.sources.tables import read_pairs, read_table


def normalise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case both texts, expand contractions and symbols, and remove punctuation.

    Large numbers are abbreviated: "I can't pay $5,000,000" becomes "i can not pay dollar 5m".
    """
    texts = repartition_small_scan(
        read_pairs(spark, data_dir).select("id", *TEXT_COLUMNS)
    )
    return preprocess(texts, stem=False)


def preprocess_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and stem the pairs that have both texts, as is done for features and word counts."""
    return preprocess(
        repartition_small_scan(drop_null_texts(read_pairs(spark, data_dir)))
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every normalised token in the corpus with its Porter stem and count."""
    return vocabulary(repartition_small_scan(read_pairs(spark, data_dir)))


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IDF, ``ln((1 + N) / (1 + df)) + 1``, per case-sensitive term over both question columns."""
    return inverse_document_frequency(
        repartition_small_scan(read_pairs(spark, data_dir))
    )


def strip_page_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``plain_text`` from the HTML in ``pages`` and normalise it like question text."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"))
    text_df = pages.select("page_id", strip_html(F.col("html")).alias("plain_text"))
    return text_df.withColumn("normalised", normalise(F.col("plain_text")))


def token_windows(spark: SparkSession, data_dir: str, length: int = 128) -> DataFrame:
    """Truncate and pad each question to ``length`` tokens; ``n_cut`` counts the truncated tokens."""
    sequences = build_question_sequences(
        repartition_small_scan(read_pairs(spark, data_dir)), length
    )
    return pad_sequences(sequences, length).select(
        "id", "side", "tokens", "attention_mask", "n_cut"
    )


def pair_token_windows(
    spark: SparkSession, data_dir: str, length: int = 256
) -> DataFrame:
    """Combine both questions of each labelled pair into one padded cross-encoder sequence."""
    sequences = build_pair_sequences(
        repartition_small_scan(filter_trainable(read_pairs(spark, data_dir))), length
    )
    padded = pad_sequences(sequences, length)
    return padded.select("id", "is_duplicate", "tokens", "attention_mask", "n_cut")


def mask_tokens(
    spark: SparkSession, data_dir: str, share: float = 0.15, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mask a random ``share`` of the words in each question's sequence, independently for each pair."""
    sequences = build_question_sequences(
        repartition_small_scan(read_pairs(spark, data_dir))
    )
    return mask_sequences(sequences, share, seed).drop("n_cut")
