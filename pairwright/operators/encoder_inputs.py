"""Convert questions to fixed-length token sequences for text encoders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED, uniform
from pairwright.functions.text import words
from pairwright.operators.cleaning import explode_sides

# Special tokens. Words are lower-cased, so they cannot collide with these.
START = "[CLS]"
SEPARATOR = "[SEP]"
PADDING = "[PAD]"
MASK = "[MASK]"


def build_question_sequences(pairs: DataFrame, max_length: int = 128) -> DataFrame:
    """Return unpadded ``tokens`` and the truncated word count ``n_cut`` per ``id`` and ``side``."""
    max_words = max_length - 2
    sides = explode_sides(pairs, "id").withColumn("words", _lower_words("question"))
    return sides.select(
        "id",
        "side",
        F.concat(
            F.lit([START]), F.slice("words", 1, max_words), F.lit([SEPARATOR])
        ).alias("tokens"),
        F.greatest(F.size("words") - max_words, F.lit(0)).alias("n_cut"),
    )


def build_pair_sequences(pairs: DataFrame, max_length: int = 256) -> DataFrame:
    """Concatenate both questions into one unpadded sequence, truncated by ``truncate_pair`` if needed."""
    max_words = max_length - 3
    tokenised = pairs.withColumns(
        {f"words{side}": _lower_words(f"question{side}") for side in (1, 2)}
    )
    first, second = truncate_pair(F.col("words1"), F.col("words2"), max_words)
    tokens = F.concat(
        F.lit([START]), first, F.lit([SEPARATOR]), second, F.lit([SEPARATOR])
    )
    n_truncated = F.greatest(F.size("words1") + F.size("words2") - max_words, F.lit(0))
    return tokenised.select(
        "id", "is_duplicate", tokens.alias("tokens"), n_truncated.alias("n_cut")
    )


def truncate_pair(
    first: Column, second: Column, max_tokens: int
) -> tuple[Column, Column]:
    """Truncate two arrays to ``max_tokens`` in total: the shorter gets up to half, the longer the rest."""
    n1, n2 = F.size(first), F.size(second)
    shorter_limit = F.least(n1, n2, F.lit(max_tokens // 2))
    first_limit = F.when(n1 <= n2, shorter_limit).otherwise(max_tokens - shorter_limit)
    return F.slice(first, 1, first_limit), F.slice(second, 1, max_tokens - first_limit)


def pad_sequences(sequences: DataFrame, max_length: int) -> DataFrame:
    """Pad ``tokens`` to ``max_length`` and add an ``attention_mask`` that is 0 at padded positions."""
    n_tokens = F.size("tokens")
    n_padding = max_length - n_tokens
    mask = F.concat(
        F.array_repeat(F.lit(1), n_tokens), F.array_repeat(F.lit(0), n_padding)
    )
    tokens = F.concat("tokens", F.array_repeat(F.lit(PADDING), n_padding))
    return sequences.withColumns({"tokens": tokens, "attention_mask": mask})


def mask_sequences(
    sequences: DataFrame, mask_rate: float = 0.15, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``masked_tokens`` and ``n_masked`` to the output of ``build_question_sequences``.

    Each word is masked with probability ``mask_rate``, seeded by its pair ID, side and position.
    """

    def mask_token(token: Column, position: Column) -> Column:
        is_sampled = uniform(seed, "mask", "id", "side", position) < mask_rate
        return F.when(
            is_sampled & ~token.isin(START, SEPARATOR, PADDING), MASK
        ).otherwise(token)

    masked = sequences.withColumn("masked_tokens", F.transform("tokens", mask_token))
    n_masked = F.size("masked_tokens") - F.size(F.array_remove("masked_tokens", MASK))
    return masked.withColumn("n_masked", n_masked)


def _lower_words(text_col: str) -> Column:
    return words(F.lower(F.coalesce(text_col, F.lit(""))))
