"""Jobs that run each corpus operator on a directory of tables with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.functions.vectors import array_literal
from pairwright.llm import toxicity, whitening
from pairwright.llm.best_fit import pack_sequences, write_sequences
from pairwright.llm.collision_search import nearest_neighbours
from pairwright.llm.divergence import audit_sources
from pairwright.llm.jaccard_join import jaccard_groups
from pairwright.llm.language import fit_language_model, with_language
from pairwright.llm.length_buckets import decompose_documents, write_buckets
from pairwright.llm.main_text import fit_weights, label_by_markup, with_main_text
from pairwright.llm.mixing import mix_sources
from pairwright.llm.pivot_search import top_inner_products
from pairwright.llm.quality import (
    DEFAULT_THRESHOLD,
    QualityModel,
    QualitySettings,
    fit_quality_model,
    with_quality_score,
)
from pairwright.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, with_secrets
from pairwright.llm.tables import read_table
from pairwright.llm.tokens import Vocabulary
from pairwright.operators.partitioning import repartition_small_scan
from pairwright.sources.outputs import OutputFolder


def bucket_documents(
    spark: SparkSession,
    data_dir: str,
    max_length: int = 1024,
    tokenizer: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Split all documents into chunks with power-of-two lengths and return one row per chunk.

    Each chunk fills its own sequence, so its offset is 0. Its token ids are reported as a CRC-32.
    If ``output_dir`` is set, the token ids are also written to a new ``buckets`` subdirectory.
    """
    chunks = decompose_documents(
        _read_documents(spark, data_dir), Vocabulary.load(tokenizer), max_length
    )
    if output_dir:
        write_buckets(chunks, OutputFolder(spark, output_dir).path("buckets"))
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "batch",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of the secrets in each document, without exposing their values.

    ``spans`` lists all matches as ``kind:start:end``. Matches of known patterns are also counted by
    kind, and hashed so that two scans can be compared.
    """

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(F.array_distinct(labels), ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
    return with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def score_quality(
    spark: SparkSession,
    data_dir: str,
    max_train_rows: int = 10_000,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score every document's quality, holding out the labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels"), max_train_rows
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored = with_quality_score(repartition_small_scan(docs), model)
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_train_rows: int = 10_000
) -> QualityModel:
    """Fit on the labels outside the held-out fold, with ``n_chars`` as the only metadata feature."""
    settings = QualitySettings(metadata=("n_chars",), max_train_rows=max_train_rows)
    return fit_quality_model(docs, labels.filter(~_in_fold(0, of=5)), settings)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the approximate nearest neighbours of each row whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def mix_documents(
    spark: SparkSession, data_dir: str, temperature: float = 2.0, epochs: float = 1.0
) -> DataFrame:
    """Resample and shuffle the documents, weighting each source by its temperature-scaled size."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), temperature=temperature, epochs=epochs
    )


def identify_languages(spark: SparkSession, data_dir: str, order: int = 4) -> DataFrame:
    """Predict every document's language, holding out one of four folds from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_language_model(docs.filter(~held_out), order)
    return with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, n_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard_groups(_read_documents(spark, data_dir), n_words, threshold)


def extract_articles(
    spark: SparkSession, data_dir: str, max_train_pages: int = 5_000
) -> DataFrame:
    """Extract every page's main text, using weights learned from pages with article markup."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"))
    weights = fit_weights(label_by_markup(pages, max_train_pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return with_main_text(pages, weights).select("page_id", "url", "text", n_chars)


def write_token_matrices(
    spark: SparkSession,
    data_dir: str,
    length: int = 1024,
    tokenizer: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Pack documents into token id matrices, write them to a new ``sequences`` directory and return its rows."""
    sequences = pack_sequences(
        _read_documents(spark, data_dir), Vocabulary.load(tokenizer), length
    )
    return write_sequences(sequences, OutputFolder(spark, output_dir).path("sequences"))


def top_embedding_products(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k inner products for each row whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def audit_source_divergence(
    spark: SparkSession, data_dir: str, top_terms: int = 200, min_docs: int = 3
) -> DataFrame:
    """Report, per language, the vocabulary divergence between sources and each source's distinctive terms."""
    return audit_sources(_read_documents(spark, data_dir), top_terms, min_docs)


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    max_train_rows: int = 20_000,
    threshold: float = toxicity.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score every document's toxicity, holding out the labels of one of four folds from training.

    The dictionaries are trained on at most ``max_train_rows`` documents; calibration has no such limit.
    """
    held_out = _in_fold(2, of=4)
    settings = toxicity.ToxicitySettings(max_train_rows=max_train_rows)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    _, scored = toxicity.fit_toxicity_model(
        _read_documents(spark, data_dir), labels, settings
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def whiten_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 4, scale: float = 256.0
) -> DataFrame:
    """Quantise embeddings to ``floor(scale * x)`` and whiten them, returning one row per vector and component.

    The model is fitted on the ``n`` distinct vectors. ``deviation`` is the exact squared distance from
    their mean times ``n**2``, ``explained`` is the component's explained variance ratio, and
    ``identity_error`` measures the whitening error. Vectors that cannot be whitened are dropped.
    """
    finite_vectors = read_table(spark, data_dir, "embeddings").filter(
        whitening.is_finite(F.col("embedding"))
    )
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = finite_vectors.withColumn("embedding", quantised)
    distinct_vectors = whitening.deduplicate_vectors(vectors)
    model = whitening.fit_whitening(distinct_vectors, n_components)
    with_deviation = vectors.withColumn(
        "deviation",
        whitening.exact_squared_deviation(
            F.col("embedding"), distinct_vectors, model.n
        ),
    )
    # Spark adds an empty-array filter before an inner explode, which would whiten every vector twice.
    exploded = whitening.with_whitened(with_deviation, model).select(
        "*", F.posexplode_outer("whitened")
    )
    return exploded.dropna(subset="pos").select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(array_literal(model.explained), "pos").alias("explained"),
        F.lit(whitening.measure_whitening_error(distinct_vectors, model)).alias(
            "identity_error"
        ),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC-32 of the id, so other tools can reproduce it. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
