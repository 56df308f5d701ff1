"""Jobs that process sentence embeddings produced by an external encoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.functions.losses import CONTRASTIVE_MARGIN
from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.functions.vectors import build_pair_features, l2_normalise
from pairwright.operators import evaluation
from pairwright.operators.cleaning import filter_labelled, filter_trainable
from pairwright.operators.embeddings import (
    COSINE_THRESHOLD,
    pool_states,
    filter_valid_embeddings,
    with_cosine_prediction,
)
from pairwright.operators.features import with_question_word_codes
from pairwright.operators.maps import with_clusters, with_principal_components
from pairwright.operators.neighbours import close_neighbours
from pairwright.operators.partitioning import repartition_small_scan
from pairwright.operators.profiling import question_votes
from pairwright.operators.skew import join_both_sides
from pairwright.operators.tsne import AXES, Tsne
from pairwright.sources.schemas import vector_width
from pairwright.sources.storage import materialise
from pairwright.sources.tables import read_pairs, read_table


def read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``question_embeddings``, keeping one row per question with a complete, finite vector."""
    embeddings = read_table(spark, data_dir, "question_embeddings")
    return filter_valid_embeddings(embeddings, vector_width(spark, "embedding"))


def embedded_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pair to both question embeddings, dropping pairs where either is missing or invalid."""
    return join_both_sides(
        read_pairs(spark, data_dir), read_valid_embeddings(spark, data_dir)
    )


def pair_cosine(
    spark: SparkSession, data_dir: str, threshold: float = COSINE_THRESHOLD
) -> DataFrame:
    """Score each pair by cosine similarity and predict a duplicate at or above ``threshold``."""
    scored = with_cosine_prediction(embedded_pairs(spark, data_dir), threshold)
    return scored.select("id", "is_duplicate", "cosine", "prediction")


def evaluate_cosine_classifier(
    spark: SparkSession, data_dir: str, threshold: float = COSINE_THRESHOLD
) -> DataFrame:
    """Report precision, recall, F1 and confusion counts of ``pair_cosine`` on the labelled pairs."""
    counts = evaluation.confusion_counts(
        filter_labelled(pair_cosine(spark, data_dir, threshold)), []
    )
    return evaluation.class_report(evaluation.with_agreement_metrics(counts)).select(
        "entry",
        "support",
        "n_predicted_0",
        "n_predicted_1",
        "precision",
        "recall",
        "f1",
        "accuracy",
    )


def contrastive_loss(
    spark: SparkSession, data_dir: str, margin: float = CONTRASTIVE_MARGIN
) -> DataFrame:
    """Return a one-row summary of the embeddings' contrastive loss on the labelled pairs."""
    return evaluation.contrastive_summary(
        filter_labelled(pair_cosine(spark, data_dir)), margin
    )


def compose_pair_vectors(
    spark: SparkSession, data_dir: str, blocks: int = 4
) -> DataFrame:
    """Concatenate ``u``, ``v``, ``|u - v|`` and ``u * v`` per pair, alongside the question-word ``code_diff``."""
    coded_pairs = with_question_word_codes(read_pairs(spark, data_dir))
    joined = join_both_sides(coded_pairs, read_valid_embeddings(spark, data_dir))
    pair_vector = build_pair_features(
        F.col("q1_embedding"), F.col("q2_embedding"), blocks
    )
    return joined.select(
        "id", "is_duplicate", pair_vector.alias("composed"), "code_diff"
    )


def pool_token_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply masked mean, masked max and first-token pooling to each question's ``token_states``."""
    states = repartition_small_scan(read_table(spark, data_dir, "token_states"))
    return pool_states(states, vector_width(spark, "token_state"))


def unit_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalise every embedding so that dot products equal cosine similarities."""
    unit_vector = l2_normalise(F.col("embedding"), F.col("norm"))
    return read_valid_embeddings(spark, data_dir).select(
        "qid", "norm", unit_vector.alias("unit_vector")
    )


def embedding_pca(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Reduce the centred embeddings to their ``k`` leading principal components."""
    vectors = materialise(_vectors(spark, data_dir))
    return with_principal_components(vectors, F.col("embedding"), k).drop("embedding")


def cluster_questions(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    shards: int | None = None,
) -> DataFrame:
    """Cluster questions into ``k`` topics with k-means, including each one's distance to its centroid."""
    return with_clusters(_vectors(spark, data_dir), k, seed=seed, shards=shards).drop(
        "embedding"
    )


def question_map(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each question's PCA coordinates ``x``, ``y`` and ``z`` and its topic cluster.

    ``majority`` is the majority label of the pairs containing the question's text, or null if none is labelled.
    """
    clustered = with_clusters(_vectors(spark, data_dir), k, seed=seed)
    projected = with_principal_components(clustered, F.col("embedding"), 3)
    axis_columns = (
        F.get("components", index).alias(axis) for index, axis in enumerate("xyz")
    )
    votes = question_votes(filter_trainable(read_pairs(spark, data_dir))).select(
        "qid", "majority"
    )
    return projected.select("qid", "cluster_id", *axis_columns).join(
        votes, "qid", "left"
    )


def tsne_labelled_questions(
    spark: SparkSession,
    data_dir: str,
    perplexity: float = 30.0,
    iterations: int = 250,
    n_axes: int = 3,
    n_landmarks: int = Tsne.n_landmarks,
    cell_rows: int = Tsne.cell_rows,
    max_cell_rows: int = Tsne.max_cell_rows,
) -> DataFrame:
    """Return t-SNE coordinates, text, majority label and topic cluster for every labelled question.

    The 2D or 3D layout is computed from the 50 leading principal components of the embeddings.
    ``n_landmarks`` questions determine the global structure, and cells of about ``cell_rows`` similar
    questions determine the local structure. Cells larger than ``max_cell_rows`` are split by proximity.
    """
    tsne = Tsne(
        perplexity,
        iterations,
        DEFAULT_SEED,
        n_axes,
        n_landmarks,
        cell_rows,
        max_cell_rows,
    )
    n_components = min(50, vector_width(spark, "embedding"))
    clustered = with_clusters(_vectors(spark, data_dir))
    reduced = with_principal_components(clustered, F.col("embedding"), n_components)
    votes = question_votes(filter_trainable(read_pairs(spark, data_dir)))
    questions = materialise(
        reduced.select("qid", "cluster_id", "components").join(votes, "qid")
    )
    vectors = questions.select("qid", F.col("components").alias("embedding"))
    # The neighbour search replicates vectors across tasks, and single precision is enough to find a neighbour.
    float_vectors = vectors.withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    )
    neighbours = close_neighbours(
        float_vectors, n_components, k=1, min_cosine=0.7
    ).select("qid", "neighbour_qid")
    projected = questions.join(
        tsne.lay_out(vectors, "qid", "embedding", neighbours), "qid"
    )
    return projected.select(
        "qid", "question", "n_votes", "majority", "cluster_id", *AXES[:n_axes]
    )


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_embeddings(spark, data_dir).drop("norm")
