"""Score document quality with a factorisation machine.

The features are hashed words, structural text statistics and optional metadata columns. Pairwise
feature interactions let the model learn, for example, that few distinct words are fine in a short
text but indicate low quality in a long one. Training uses a bounded sample of labelled rows;
scoring is a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.llm.batches import (
    TokenizedTexts,
    hash_strings,
    lengths_to_offsets,
    slice_bounds,
    split_words,
    slice_text_batches,
)
from pairwright.llm.factorisation import FactorisationMachine, SparseRows, fit_machine
from pairwright.operators.sampling import bounded_sample
from pairwright.sources.storage import materialise

# Word categories. The fraction of a text's words in each category is a structural feature.
WORD_KINDS = {
    "upper_case": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}",
    "without_letter": r"^\P{L}*$",
    "with_digit": r"\p{Nd}",
    "with_symbol": r"""[^\p{L}\p{M}\p{N}.,;:?'"()\-]""",
    "with_symbol_run": r"""[^\p{L}\p{M}\p{N}.,;:'"()]{2}""",
    "ends_sentence": r"[.?。]$",
    "ends_clause": r"[,;:]$",
    "short": r"^.{1,3}$",
    "overlong": r"^.{25}",
}
OTHER_STATISTICS = tuple(
    "bias no_words size line_breaks repeated top_word stutter repeated_runs".split()
)
N_STATISTICS = len(WORD_KINDS) + len(OTHER_STATISTICS)

DEFAULT_THRESHOLD = 0.3

_RUN_WORDS = 4
_RUN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualitySettings:
    """Model settings. ``max_train_rows`` caps the sample size; ``hash_buckets`` caps word features per row."""

    metadata: Sequence[str] = ()
    max_train_rows: int = 10_000
    hash_buckets: int = 2**14
    rank: int = 8
    epochs: int = 5
    learning_rate: float = 0.2
    word_penalty: float = 1e-2
    statistic_penalty: float = 1e-3
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the settings used to extract its features."""

    machine: FactorisationMachine
    settings: QualitySettings


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on documents whose ``doc_id`` has a ``quality`` in ``labels``: 1 for high, 0 for low.

    Other label values, including null, are ignored. Duplicate ids resolve to the lowest label and a
    single document. At most ``max_train_rows`` rows are sampled by a hash of the id, which is not a
    feature. The model does not depend on row order or partitioning. With no labelled documents, it
    scores every row 0.5.
    """

    def extract_features(batches):
        for batch in slice_text_batches(batches):
            features = build_model_inputs(
                batch["text"], batch["metadata"], settings.hash_buckets
            )
            indices, values = (
                pa.ListArray.from_arrays(features.offsets, array)
                for array in features[1:]
            )
            yield batch.select(["order", "label"]).append_column(
                "inputs", indices
            ).append_column("x", values)

    sort_key = F.xxhash64("text", "metadata", "label")
    sample_df = _sample_training_rows(docs, labels, settings).withColumn(
        "order", sort_key
    )
    features_df = sample_df.mapInArrow(
        extract_features, "order bigint, label int, inputs array<int>, x array<float>"
    )
    table = features_df.toArrow().sort_by("order")
    features = SparseRows(
        lengths_to_offsets(pc.list_value_length(table["inputs"]).to_numpy()),
        pc.list_flatten(table["inputs"]).to_numpy(),
        pc.list_flatten(table["x"]).to_numpy(),
    )
    penalties = np.full(N_STATISTICS + 2 * settings.hash_buckets, settings.word_penalty)
    penalties[:N_STATISTICS] = settings.statistic_penalty
    hyperparams = (
        settings.rank,
        settings.epochs,
        settings.learning_rate,
        settings.seed,
    )
    return QualityModel(
        fit_machine(features, table["label"].to_numpy(), penalties, *hyperparams),
        settings,
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the row's full text is high quality.

    Null text is scored as empty text, and null metadata is its own category. Rows with identical
    text and metadata get identical scores. All rows and columns are preserved, except that an
    existing ``score`` column is overwritten. Empty input produces empty output.
    """
    return docs.withColumn("score", _score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(_score_column(docs, model) >= threshold)


def build_model_inputs(
    texts: pa.Array, metadata: pa.Array, hash_buckets: int
) -> SparseRows:
    """Build sparse features on an executor: text statistics, then word buckets, then metadata buckets.

    A word bucket's value is the square root of its relative frequency, which gives the word
    features unit L2 norm.
    """
    n, words = len(texts), split_words(texts)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    keys = words.owners * hash_buckets + (hashes % np.uint64(hash_buckets)).astype(
        np.int64
    )
    keys, bucket_counts = np.unique(keys, return_counts=True)
    bucket_rows, buckets = np.divmod(keys, hash_buckets)
    frequencies = bucket_counts / np.bincount(words.owners, minlength=n)[bucket_rows]
    meta_buckets = metadata.flatten().to_numpy() % hash_buckets

    row_indices = np.concatenate(
        [
            np.arange(n).repeat(N_STATISTICS),
            bucket_rows,
            np.arange(n).repeat(len(meta_buckets) // n),
        ]
    )
    feature_indices = [
        np.tile(np.arange(N_STATISTICS), n),
        N_STATISTICS + buckets,
        N_STATISTICS + hash_buckets + meta_buckets,
    ]
    values = [
        _compute_text_statistics(
            texts, words, hashes, bucket_rows, bucket_counts
        ).ravel(),
        np.sqrt(frequencies),
        np.ones(len(meta_buckets)),
    ]
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        lengths_to_offsets(np.bincount(row_indices)),
        np.concatenate(feature_indices).astype(np.int32)[order],
        np.concatenate(values).astype(np.float32)[order],
    )


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Sample labelled documents. Ids are sampled first and broadcast, so only sampled texts are shuffled."""
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    matched_labels = materialise(
        deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        matched_labels, "doc_id", settings.max_train_rows, settings.seed
    )
    row = F.struct("text", _metadata(docs, settings.metadata).alias("metadata")).alias(
        "row"
    )
    sampled_docs = docs.select("doc_id", row).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        sampled_docs.groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .select("row.*", "label")
    )


def _compute_text_statistics(
    texts: pa.Array,
    words: TokenizedTexts,
    hashes: np.ndarray,
    bucket_rows: np.ndarray,
    bucket_counts: np.ndarray,
) -> np.ndarray:
    """Return one row per text: ``WORD_KINDS`` fractions, then ``OTHER_STATISTICS``, all roughly in [0, 1]."""
    n = len(texts)
    n_words = np.bincount(words.owners, minlength=n)
    inv_word_count = 1 / np.maximum(n_words, 1)

    def word_fraction(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=n) * inv_word_count

    def matches_pattern(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )[words.codes]

    max_repeats = np.zeros(n, np.int64)
    np.maximum.at(max_repeats, bucket_rows, bucket_counts - 1)
    line_breaks = pc.count_substring(texts.fill_null(""), "\n").to_numpy()
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    other_stats = {
        "bias": np.ones(n),
        "no_words": n_words == 0,
        "size": np.minimum(np.log1p(n_words) / 8, 1),
        "line_breaks": np.minimum(line_breaks * inv_word_count, 1),
        "repeated": np.bincount(bucket_rows, bucket_counts - 1, minlength=n)
        * inv_word_count,
        "top_word": max_repeats * inv_word_count,
        "stutter": word_fraction(words.owners[1:][is_adjacent_repeat]),
        "repeated_runs": word_fraction(
            _repeated_ngram_text_indices(hashes, words.owners)
        ),
    }
    kind_fractions = [
        word_fraction(words.owners[matches_pattern(pattern)])
        for pattern in WORD_KINDS.values()
    ]
    return np.column_stack(
        [*kind_fractions, *(other_stats[name] for name in OTHER_STATISTICS)]
    )


def _repeated_ngram_text_indices(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the text index of every ``_RUN_WORDS``-word n-gram that occurred earlier in the same text."""
    n_ngrams = max(len(hashes) - _RUN_WORDS + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(_RUN_WORDS):
        ngram_hashes = (
            ngram_hashes + hashes[offset : offset + n_ngrams]
        ) * _RUN_MULTIPLIER
    keys = text_indices[:n_ngrams] << 40 | (ngram_hashes >> np.uint64(24)).astype(
        np.int64
    )
    keys = np.sort(keys[text_indices[:n_ngrams] == text_indices[_RUN_WORDS - 1 :]])
    return keys[1:][keys[1:] == keys[:-1]] >> 40


def _metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Return one hash per metadata column. Numeric values are bucketed by sign and order of magnitude."""

    def to_category(name: str) -> Column:
        value = docs[name]
        if dict(docs.dtypes)[name] in ("int", "bigint", "float", "double"):
            return F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        return value

    return F.array(
        *(F.xxhash64(F.lit(name), to_category(name)) for name in columns)
    ).cast("array<bigint>")


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for start, end in slice_bounds(texts):
            features = build_model_inputs(
                texts[start:end], metadata[start:end], model.settings.hash_buckets
            )
            scores[start:end] = model.machine.probabilities(features)
        return pa.array(scores)

    return quality_score("text", _metadata(docs, model.settings.metadata))
