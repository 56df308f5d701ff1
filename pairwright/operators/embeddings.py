"""Validate sentence embeddings, classify pairs by cosine similarity and pool token embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.vectors import cosine, is_valid_vector, norm

# Minimum cosine similarity for two questions to be classified as duplicates.
COSINE_THRESHOLD = 0.5
# Max pooling output for a question with no tokens.
MAX_POOL_FILL_VALUE = -1e9


def filter_valid_embeddings(embeddings: DataFrame, dim: int) -> DataFrame:
    """Keep embeddings with exactly ``dim`` finite values, deduplicate by ``qid`` and add their ``norm``."""
    valid = embeddings.filter(is_valid_vector(F.col("embedding"), dim)).dropDuplicates(
        ["qid"]
    )
    return valid.select("qid", "embedding", norm(F.col("embedding")).alias("norm"))


def with_cosine_prediction(
    pairs: DataFrame, threshold: float = COSINE_THRESHOLD
) -> DataFrame:
    """Add ``cosine`` and ``prediction`` (1 if the similarity is at least ``threshold``).

    The pairs must be joined to the output of ``filter_valid_embeddings`` using ``join_both_sides``.
    """
    norm_product = F.col("q1_norm") * F.col("q2_norm")
    scored = pairs.withColumn(
        "cosine", cosine(F.col("q1_embedding"), F.col("q2_embedding"), norm_product)
    )
    return scored.withColumn("prediction", (F.col("cosine") >= threshold).cast("int"))


def pool_states(states: DataFrame, dim: int) -> DataFrame:
    """Apply masked mean, masked max and first-token pooling to each valid row of hidden states."""
    sequence_length = F.size("hidden_states")
    valid = states.filter(
        (sequence_length > 0)
        & (sequence_length == F.size("attention_mask"))
        & F.forall("hidden_states", lambda state: is_valid_vector(state, dim))
    )
    tokens = F.filter(
        "hidden_states", lambda _, position: F.get("attention_mask", position) == 1
    )

    def reduce_tokens(initial_value: float, combine) -> Column:
        initial = F.array_repeat(F.lit(initial_value), dim)
        return F.aggregate(
            "tokens", initial, lambda acc, state: F.zip_with(acc, state, combine)
        )

    divisor = F.greatest(F.size("tokens"), F.lit(1))
    return valid.withColumn("tokens", tokens).select(
        "qid",
        F.size("tokens").alias("n_tokens"),
        F.transform(
            reduce_tokens(0.0, lambda a, b: a + b), lambda x: x / divisor
        ).alias("mean_vector"),
        F.when(
            F.size("tokens") > 0,
            reduce_tokens(float("-inf"), lambda a, b: F.greatest(a, b)),
        )
        .otherwise(F.array_repeat(F.lit(MAX_POOL_FILL_VALUE), dim))
        .alias("max_vector"),
        F.get("hidden_states", 0).cast("array<double>").alias("first_vector"),
    )
