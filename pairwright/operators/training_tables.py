"""Build the two model training tables and validate the saved embedding store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwright.operators.cleaning import filter_labelled
from pairwright.operators.features import FEATURES, feature_array
from pairwright.operators.skew import HotKeys, join_both_sides

# The array columns of each table, in model input order.
FINAL_FEATURE_INPUTS = ("features", "q1_vector", "q2_vector")
EMBEDDING_STORE_INPUTS = ("q1_embedding", "q2_embedding", "features")


def final_features(features: DataFrame, text_vectors: DataFrame) -> DataFrame:
    """Join each pair's label and lexical features with its two IDF-weighted vectors."""
    return features.select("id", "is_duplicate", feature_array()).join(
        text_vectors, "id", "left"
    )


def embedding_store(
    features: DataFrame, valid_embeddings: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return both sentence embeddings, the features and the label for each pair that has all of them."""
    labelled_df = filter_labelled(features).select(
        "id", "qid1", "qid2", "is_duplicate", feature_array("float")
    )
    joined_df = join_both_sides(labelled_df, valid_embeddings, hot=hot_keys)
    return joined_df.select("id", *EMBEDDING_STORE_INPUTS, "is_duplicate")


def verify_store(store: DataFrame, embedding_dim: int) -> None:
    """Raise ``ValueError`` if the embedding store has missing columns or incorrect array lengths."""
    missing_columns = {"id", "is_duplicate", *EMBEDDING_STORE_INPUTS} - set(
        store.columns
    )
    if missing_columns:
        raise ValueError(f"the store lacks the columns {sorted(missing_columns)}")
    expected_lengths = zip(
        EMBEDDING_STORE_INPUTS,
        (embedding_dim, embedding_dim, len(FEATURES)),
        strict=True,
    )
    mismatch_df = store.agg(
        *(
            F.count_if(~F.size(name).eqNullSafe(n)).alias(name)
            for name, n in expected_lengths
        )
    )
    invalid_counts = {
        name: n_rows for name, n_rows in mismatch_df.first().asDict().items() if n_rows
    }
    if invalid_counts:
        raise ValueError(f"rows with a wrong array length, by column: {invalid_counts}")
