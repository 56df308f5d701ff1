"""Jobs that compute pair features and build training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.functions.passages import shared_passage
from pairwright.operators import features, training_tables
from pairwright.operators.cleaning import preprocess, drop_null_texts
from pairwright.operators.feature_store import DEFAULT_PATCH_SHARE, FeatureStore
from pairwright.operators.idf import inverse_document_frequency, weighted_text_vectors
from pairwright.operators.partitioning import run_concurrently, repartition_small_scan
from pairwright.operators.profiling import missing_values
from pairwright.operators.scaling import with_standardised
from pairwright.operators.skew import find_hot_keys
from pairwright.operators.splits import part, with_stable_split
from pairwright.plans.embeddings import read_valid_embeddings
from pairwright.sources.bucketed import write_bucketed
from pairwright.sources.deliveries import parse_deliveries, valid_records
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.schemas import vector_width
from pairwright.sources.storage import timestamped_name
from pairwright.sources.tables import read_pairs, read_stop_words, read_table


def compute_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``extract_pair_features`` rows without saving them, so Spark can prune unused features."""
    return features.pair_features(
        read_pairs(spark, data_dir), read_stop_words(spark, data_dir)
    )


def extract_pair_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    legacy_names: bool = False,
) -> DataFrame:
    """Compute all 37 lexical features for pairs with both texts and save them as ``pair_features``.

    With ``legacy_names``, six features use the swapped column names of older feature tables.
    """
    pair_features = compute_pair_features(spark, data_dir)
    if legacy_names:
        pair_features = features.with_legacy_names(pair_features)
    return OutputFolder(spark, output_dir).save_table("pair_features", pair_features)


def question_frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For pairs with both texts, count how often each question occurs on the same side."""
    return features.pair_frequencies(drop_null_texts(read_pairs(spark, data_dir)))


def raw_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, word count and word overlap features from the raw texts."""
    pair_features = features.with_raw_text_features(_read_text_pairs(spark, data_dir))
    return pair_features.select("id", *features.RAW_TEXT_FEATURES)


def token_overlap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the content words, stop words, first and last tokens and lengths of the preprocessed texts."""
    tokenised = features.with_tokens(_read_text_pairs(spark, data_dir))
    pair_features = features.with_token_features(
        tokenised, read_stop_words(spark, data_dir)
    )
    return pair_features.select("id", *features.TOKEN_FEATURES)


def fuzzy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token set, token sort, simple and partial fuzzy match ratios (0 to 100) for each pair."""
    pair_features = features.with_character_features(
        features.with_tokens(_read_text_pairs(spark, data_dir))
    )
    return pair_features.select("id", *features.FUZZY_FEATURES)


def sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common substring, subsequence, prefix and suffix features, lengths and token Jaccard similarity."""
    pair_features = features.with_character_features(
        features.with_tokens(_read_text_pairs(spark, data_dir))
    )
    return pair_features.select("id", *features.SEQUENCE_FEATURES)


def longest_shared_passages(
    spark: SparkSession, data_dir: str, raw: bool = False
) -> DataFrame:
    """Find the longest common substring of each pair, for texts of any length.

    Returns its ``length``, its zero-based offsets ``start1`` and ``start2``, the ``passage`` itself and
    ``longest_substr_ratio``. The texts are preprocessed first unless ``raw`` is set.
    """
    texts = (
        _read_text_pairs(spark, data_dir)
        if raw
        else preprocess(_read_text_pairs(spark, data_dir))
    )
    matches = texts.withColumn("found", shared_passage("question1", "question2"))
    passage = F.substring("question1", F.col("found.start1") + 1, F.col("found.length"))
    ratio = F.col("found.length") / (
        F.least(F.length("question1"), F.length("question2")) + 1
    )
    return matches.select(
        "id", "found.*", passage.alias("passage"), ratio.alias("longest_substr_ratio")
    )


def question_word_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the first question word of each text; a mismatch suggests the questions differ."""
    coded_pairs = features.with_question_word_codes(
        repartition_small_scan(read_pairs(spark, data_dir))
    )
    return coded_pairs.select("id", "q1_code", "q2_code", "code_diff")


def idf_weighted_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the IDF-weighted sum of each question's word vectors as ``text_vectors``."""
    return OutputFolder(spark, output_dir).save_table(
        "text_vectors", _compute_text_vectors(spark, data_dir)
    )


def build_final_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save ``pair_features`` and ``text_vectors``, and join them on id into ``final_features``.

    This is the training table for the classical models. The ``missing_values`` report counts its
    missing values per column; only labels may be missing.
    """
    output = OutputFolder(spark, output_dir)
    jobs = extract_pair_features, idf_weighted_vectors
    saved_tables = run_concurrently(
        spark, lambda job: job(spark, data_dir, output.location), jobs
    )
    output.save_table("final_features", training_tables.final_features(*saved_tables))
    return load_final_features(output.path("final_features"), output)


def build_embedding_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each pair's sentence embeddings, features and label as ``embedding_store``.

    Pairs missing a label or a valid embedding are dropped. The store is read back and validated.
    """
    output = OutputFolder(spark, output_dir)
    store = training_tables.embedding_store(
        compute_pair_features(spark, data_dir),
        read_valid_embeddings(spark, data_dir),
        find_hot_keys(read_pairs(spark, data_dir), "qid1", "qid2"),
    )
    output.save_table("embedding_store", store)
    return load_embedding_store(spark, output.path("embedding_store"))


def build_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Save the pair features as a ``feature_store``, partitioned by stable split and bucketed by id."""
    store = FeatureStore(spark, OutputFolder(spark, output_dir).path("feature_store"))
    store.create(
        read_pairs(spark, data_dir), read_stop_words(spark, data_dir), n_buckets
    )
    return store.read()


def bucketed_final_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
    split: str | None = None,
) -> DataFrame:
    """Return the ``build_final_features`` rows and their stable ``split`` using a shuffle-free bucketed join.

    Saves a ``feature_store`` and a new version of ``bucketed_vectors`` with the same bucketing and partitioning.
    The joined table is never written; evaluating it scans both tables once, pruned to ``split`` if given.
    """
    output = OutputFolder(spark, output_dir)
    stored_features = build_feature_store(spark, data_dir, output.location, n_buckets)
    n_buckets = FeatureStore(spark, output.path("feature_store")).n_buckets()
    vectors_path = output.path("bucketed_vectors", timestamped_name())
    text_vectors = with_stable_split(_compute_text_vectors(spark, data_dir))
    bucketed_vectors = write_bucketed(
        text_vectors, vectors_path, n_buckets, partition_by=["split"]
    )
    if split:
        stored_features = part(stored_features, split)
        bucketed_vectors = part(bucketed_vectors, split)
    assembled = stored_features.select(
        "id", "split", "is_duplicate", features.feature_array()
    )
    return assembled.join(bucketed_vectors.drop("split"), "id")


def refresh_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    max_patch_share: float = DEFAULT_PATCH_SHARE,
) -> DataFrame:
    """Upsert the valid records of ``pair_files`` into a ``feature_store`` and read it back.

    If given, ``store_dir`` must point to an existing store. Otherwise the store in the output folder is
    used, and built first if missing. Features are computed only for new texts, which the ``store_refresh``
    report counts. ``status`` marks each pair as new, changed or kept. Updates are written incrementally
    until they exceed ``max_patch_share`` of the rows; 0 always rewrites the whole table.
    """
    output = OutputFolder(spark, output_dir)
    store = FeatureStore(spark, store_dir or output.path("feature_store"))
    if store_dir is None and not store.exists():
        build_feature_store(spark, data_dir, output.location)
    records = valid_records(
        parse_deliveries(
            repartition_small_scan(read_table(spark, data_dir, "pair_files"))
        )
    )
    counts = store.refresh(records, read_stop_words(spark, data_dir), max_patch_share)
    output.record("store_refresh", [counts])
    return store.read().select(
        "id", "split", "is_duplicate", features.feature_array(), "status"
    )


def standard_scale_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the embedding store and standardise each input feature across all rows."""
    store = build_embedding_store(spark, data_dir, output_dir)
    scaled = with_standardised(
        store, F.concat(*training_tables.EMBEDDING_STORE_INPUTS), "scaled"
    )
    return scaled.select("id", "is_duplicate", "scaled")


def load_final_features(path: str, output: OutputFolder) -> DataFrame:
    """Read a saved ``final_features`` table and report its ``missing_values``. Raise if any input is missing."""
    table = output.spark.read.parquet(path)
    for column_stats in output.report("missing_values", missing_values(table)):
        if column_stats["n_missing"] and column_stats["column_name"] != "is_duplicate":
            raise ValueError(f"final_features has missing inputs: {column_stats}")
    return table


def load_embedding_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved store and validate its columns and array lengths. Raise if it does not exist."""
    store = spark.read.parquet(path)
    training_tables.verify_store(store, vector_width(spark, "embedding"))
    return store


def _compute_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = repartition_small_scan(read_pairs(spark, data_dir))
    word_vectors = read_table(spark, data_dir, "word_vectors")
    width = vector_width(spark, "word_vector")
    return weighted_text_vectors(
        pairs, inverse_document_frequency(pairs), word_vectors, width
    )


def _read_text_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(drop_null_texts(read_pairs(spark, data_dir)))
