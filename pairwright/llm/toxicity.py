"""Score toxicity by compression distance to two zstandard dictionaries.

One dictionary is trained on toxic text and one on non-toxic text. Every window of a document is
compressed with both. Its *compression gain* is the number of bytes the toxic dictionary saves, as a
fraction of the larger output. A document's features are the number of windows that reach each gain
threshold, and the weight of each threshold is calibrated on all labelled documents.

Most of the text in a toxic document is non-toxic, so dictionaries trained on whole documents would
barely differ. The toxic dictionary is therefore trained on the few most discriminative windows of each
toxic document. Compression matches substrings, so it also recognises variants unseen in training.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwright.functions.losses import sigmoid
from pairwright.functions.randomness import DEFAULT_SEED
from pairwright.functions.vectors import array_literal, dot, from_matrix
from pairwright.llm.batches import (
    TokenizedTexts,
    letters_only,
    lengths_to_offsets,
    slice_bounds,
    split_words,
    slice_text_batches,
)
from pairwright.models.linear import LinearProblem, solve_linear
from pairwright.operators.partitioning import materialise_for_training
from pairwright.operators.sampling import bounded_sample
from pairwright.operators.skew import BYTES_PER_NARROW_ROW, lookup_join
from pairwright.sources.storage import materialise, stage_table

DEFAULT_THRESHOLD = 0.3
# Windows are counted at or above each of these compression gains.
COMPRESSION_GAIN_THRESHOLDS = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7)

# Training window quota per toxic document: a base count, plus one per _WINDOWS_PER_WITNESS distinct windows.
_LEAST_WITNESSES, _WINDOWS_PER_WITNESS = 3, 50
# Longer windows are still scored, but are too specific to be worth the dictionary space.
_MAX_TRAINING_WINDOW_LENGTH = 128
_WINDOWS_PER_SAMPLE, _LEAST_SAMPLES = 64, 8
# zstandard stores very short inputs uncompressed. Padding forces it to search for matches.
_PADDING = bytes(24)
_WINDOW_CACHE_SIZE = 2**18
# Regularisation keeps the weights finite when the counts separate the classes perfectly.
_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    ``window_words`` is the sliding window size. Short windows keep an insult from being diluted by its
    context. Each dictionary is capped at ``dictionary_bytes`` and trained on the documents of at most
    ``max_train_rows`` labelled ids, sampled by hash. A window trains the toxic dictionary only if it
    occurs in toxic documents at least ``min_lift`` times as often as expected from the non-toxic ones.
    """

    window_words: int = 1
    dictionary_bytes: int = 2**16
    max_train_rows: int = 20_000
    min_lift: float = 12.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class CompressionDictionaries:
    """The toxic and non-toxic zstandard dictionaries, and the window size they were trained with."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def advantage(self) -> Callable[[bytes], float]:
        """Return a cached function for a window's compression gain, from -1 (non-toxic) to 1 (toxic)."""
        toxic_length_fn = _make_code_length_fn(self.toxic)
        non_toxic_length_fn = _make_code_length_fn(self.ordinary)

        @lru_cache(_WINDOW_CACHE_SIZE)
        def compute_gain(window: bytes) -> float:
            toxic_length = toxic_length_fn(window)
            non_toxic_length = non_toxic_length_fn(window)
            return (non_toxic_length - toxic_length) / max(
                toxic_length, non_toxic_length, 1
            )

        return compute_gain


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, and ``weights`` for the log window counts (total, then per threshold) and the intercept."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Returns the model, and the ``doc_id`` and ``score`` of every row of ``docs``. The scores match
    ``with_toxicity_score`` and reuse the calibration pass, which compresses all texts map-side to avoid
    shuffling them.

    Other label values, including null, are ignored, and multiple labels for one id resolve to the maximum.
    Texts are deduplicated for dictionary training. Ids are only join keys, never features. If there is only
    one class, every text gets the smoothed label mean, which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = materialise(valid_labels)
    texts = docs.select("doc_id", "text")
    dictionaries = train_dictionaries(texts, valid_labels, settings)
    counts_df = stage_table(
        texts.select(
            "doc_id", window_counts(F.col("text"), dictionaries).alias("counts")
        )
    )
    model = ToxicityModel(
        dictionaries, _calibrate(counts_df.distinct().join(valid_labels, "doc_id"))
    )
    return model, counts_df.select(
        "doc_id", _probability(F.col("counts"), model).alias("score")
    )


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the row's ``text`` as a whole is toxic.

    Null text is scored as empty text, which has no windows, and identical texts get identical scores. All
    rows and columns are preserved, but an existing ``score`` is overwritten. Empty input gives empty output.
    """
    return docs.withColumn(
        "score", _probability(window_counts(F.col("text"), model.dictionaries), model)
    )


def train_dictionaries(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> CompressionDictionaries:
    """Select each class's training windows in Spark, and train on as many as a dictionary can hold."""

    def extract_distinct_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            windows = build_sliding_windows(batch["text"], settings.window_words)
            row_indices, codes, _ = windows.tally()
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
            window_lists = pa.ListArray.from_arrays(
                offsets, windows.vocabulary.take(codes)
            )
            yield batch.drop_columns("text").append_column("windows", window_lists)

    sampled_labels = bounded_sample(
        labels, "doc_id", settings.max_train_rows, settings.seed
    )
    table_bytes = settings.max_train_rows * BYTES_PER_NARROW_ROW
    labelled_df = lookup_join(
        texts, sampled_labels, "doc_id", table_bytes=table_bytes, spread_by="text"
    )
    distinct_df = labelled_df.select(
        F.xxhash64("text").alias("key"), F.col("toxic").cast("int"), "text"
    ).distinct()
    sample = stage_table(
        distinct_df.mapInArrow(
            extract_distinct_windows, "key long, toxic int, windows array<string>"
        )
    )

    def train_on_top_windows(weighted_windows: DataFrame) -> bytes:
        top_windows = weighted_windows.orderBy(F.desc("weight"), "window").limit(
            settings.dictionary_bytes // 8
        )
        return _train_dictionary(
            [row.window.encode() for row in top_windows.collect()],
            settings.dictionary_bytes,
        )

    return CompressionDictionaries(
        *map(train_on_top_windows, _select_training_windows(sample, settings.min_lift)),
        settings.window_words,
    )


def window_counts(text: Column, dictionaries: CompressionDictionaries) -> Column:
    """Return a text's total window count, then the count at or above each of ``COMPRESSION_GAIN_THRESHOLDS``."""

    def count_by_threshold(
        texts: pa.Array, gain_fn: Callable[[bytes], float]
    ) -> np.ndarray:
        windows = build_sliding_windows(texts, dictionaries.window_words)
        n_bins = len(COMPRESSION_GAIN_THRESHOLDS) + 1
        distinct_windows = windows.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        bins = np.searchsorted(
            COMPRESSION_GAIN_THRESHOLDS,
            np.fromiter(map(gain_fn, distinct_windows), float),
            "right",
        )
        bin_counts = np.bincount(
            windows.owners * n_bins + bins[windows.codes], minlength=len(texts) * n_bins
        )
        return bin_counts.reshape(-1, n_bins)[:, ::-1].cumsum(axis=1)[:, ::-1]

    @F.arrow_udf("array<long>")
    def compare_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gain_fn = dictionaries.advantage()
        for texts in batches:
            for start, end in slice_bounds(texts):
                yield from_matrix(count_by_threshold(texts[start:end], gain_fn))

    return compare_windows(text)


def build_sliding_windows(texts: pa.Array, n_words: int) -> TokenizedTexts:
    """Build one window per lower-cased word, including up to ``n_words - 1`` preceding words.

    Words are delimited by ASCII whitespace, digits and punctuation. Runs on executors.
    """
    words = split_words(letters_only(texts))
    lower_vocab = pc.utf8_lower(words.vocabulary).dictionary_encode()
    codes = lower_vocab.indices.to_numpy()[words.codes]
    if n_words == 1:
        return TokenizedTexts(lower_vocab.dictionary, codes, words.owners)
    positions = np.arange(len(codes)) - np.searchsorted(words.owners, words.owners)
    lagged_codes = (
        pa.array(np.roll(codes, lag), mask=positions < lag)
        for lag in reversed(range(n_words))
    )
    ngrams = pc.binary_join_element_wise(
        *map(lower_vocab.dictionary.take, lagged_codes), " ", null_handling="skip"
    )
    encoded = ngrams.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), words.owners)


def _select_training_windows(
    sample: DataFrame, min_lift: float
) -> tuple[DataFrame, DataFrame]:
    """Return the toxic and non-toxic ``window`` values, each with its document count as ``weight``."""
    exploded_df = sample.withColumn("size", F.size("windows")).withColumn(
        "window", F.explode("windows")
    )
    exploded_df = exploded_df.filter(
        F.octet_length("window") <= _MAX_TRAINING_WINDOW_LENGTH
    )
    class_aggs = F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias(
        "n_ordinary"
    )
    n_toxic, n_ordinary = sample.agg(*class_aggs).first()
    odds = (n_toxic or 0) / (n_ordinary or 1)
    # Smooth the expected count so it stays positive for windows that occur in no non-toxic document.
    expected = F.col("n_ordinary") * odds + max(odds, 0.25)
    counts = stage_table(
        exploded_df.groupBy("window")
        .agg(*class_aggs)
        .withColumn("lift", F.col("n_toxic") / expected)
    )

    has_high_lift = F.col("lift") >= min_lift
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("lift"), "window")
    )
    candidates = (
        exploded_df.filter("toxic = 1")
        .join(counts.filter(has_high_lift), "window")
        .withColumn("place", rank)
    )
    toxic_windows = candidates.filter(
        F.col("place") <= _LEAST_WITNESSES + F.col("size") / _WINDOWS_PER_WITNESS
    )
    non_toxic_windows = counts.filter(~has_high_lift & (F.col("n_ordinary") > 0))
    return (
        toxic_windows.groupBy("window").agg(F.count("*").alias("weight")),
        non_toxic_windows.select("window", F.col("n_ordinary").alias("weight")),
    )


def _train_dictionary(texts: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary, repeating short lists to meet zstandard's minimum sample count and size."""
    if not texts:
        return b""
    texts = list(texts) * math.ceil(_LEAST_SAMPLES * _WINDOWS_PER_SAMPLE / len(texts))
    starts = range(0, len(texts), _WINDOWS_PER_SAMPLE)
    samples = [
        b" %b " % b" ".join(texts[start : start + _WINDOWS_PER_SAMPLE])
        for start in starts
    ]
    return zstandard.train_dictionary(
        max_bytes, samples, k=1024, d=8, split_point=1.0
    ).as_bytes()


def _make_code_length_fn(dictionary: bytes) -> Callable[[bytes], int]:
    """Return a function for a window's compressed size in bytes, excluding frame overhead.

    Only the dictionary's raw content is used, not its entropy tables.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=7,
        min_match=4,
    )
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=raw_dictionary, compression_params=parameters
    ).compress
    frame_overhead = len(compress(_PADDING))
    return lambda window: len(compress(b" %b %b" % (window, _PADDING))) - frame_overhead


def _calibrate(labelled_df: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression of ``toxic`` on the log-transformed ``counts``, using all rows."""
    df = materialise_for_training(labelled_df, "doc_id")
    n_rows, n_toxic = df.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if n_toxic in (0, n_rows):
        return *[0.0] * (len(COMPRESSION_GAIN_THRESHOLDS) + 1), math.log(
            (n_toxic + 1) / (n_rows - n_toxic + 1)
        )
    columns = "toxic", F.lit(0), array_to_vector(_log_counts(F.col("counts")))
    train_df = df.select(*columns).toDF("is_duplicate", "fold", "inputs")
    return tuple(solve_linear(train_df, [LinearProblem(_PENALTY / n_rows)])[0].tolist())


def _log_counts(counts: Column) -> Column:
    return F.transform(counts, lambda count: F.log1p(count))


def _probability(counts: Column, model: ToxicityModel) -> Column:
    *weights, intercept = model.weights
    return sigmoid(dot(_log_counts(counts), array_literal(weights)) + intercept)
