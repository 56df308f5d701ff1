"""Exploratory analysis jobs that compute summary statistics and chart data for ``question_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.operators import profiling
from pairwright.operators.cleaning import drop_null_rows, filter_trainable
from pairwright.operators.distributions import density_curves
from pairwright.operators.features import with_tokens
from pairwright.operators.ordering import top_n
from pairwright.operators.partitioning import repartition_small_scan
from pairwright.sources.tables import read_pairs, read_stop_words


def explore_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of rows with nulls, class balance and question repetition."""
    return profiling.overview(read_pairs(spark, data_dir))


def pair_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: row count, null count, exact distinct count and min/max text length."""
    return profiling.column_profile(read_pairs(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of questions, texts, pairs and terms in one pass, within about 1%."""
    return profiling.distinct_estimates(
        repartition_small_scan(read_pairs(spark, data_dir))
    )


def first_pairs(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """Return the ``n`` pairs with the smallest ids, numbered by ``row_no``, for trial runs and plots."""
    return top_n(read_pairs(spark, data_dir), n, "id", place="row_no")


def top_questions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent raw question texts across both sides, ignoring rows with nulls."""
    counts = profiling.count_occurrences(
        drop_null_rows(read_pairs(spark, data_dir)), "question"
    )
    return top_n(counts, n, F.desc("n"), "question").select("place", "question", "n")


def repeat_histogram(spark: SparkSession, data_dir: str, bins: int = 160) -> DataFrame:
    """Compute a histogram of occurrences per question, ignoring rows with nulls."""
    counts = profiling.count_occurrences(
        drop_null_rows(read_pairs(spark, data_dir)), "qid"
    )
    return profiling.count_histogram(counts, "n", bins).withColumnRenamed(
        "n", "n_questions"
    )


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of question length in words for each side, ignoring rows with nulls."""
    lengths = profiling.word_lengths(
        repartition_small_scan(drop_null_rows(read_pairs(spark, data_dir)))
    )
    return profiling.count_histogram(lengths, "length", bins, by=["side"])


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stemmed words for each side, ignoring stop words and rows with nulls."""
    pairs = repartition_small_scan(drop_null_rows(read_pairs(spark, data_dir)))
    return profiling.word_counts(pairs, read_stop_words(spark, data_dir))


def top_words_compared(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Compare the two sides on the ``n`` most frequent words of ``word_frequency``."""
    word_counts = profiling.compare_sides(word_frequency(spark, data_dir))
    return top_n(word_counts, n, F.desc("n_total"), "word").select(
        "place", *word_counts.columns
    )


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct question text the majority label of its pairs."""
    return profiling.label_votes(filter_trainable(read_pairs(spark, data_dir)))


def common_words_density(
    spark: SparkSession, data_dir: str, smoothing: float = 2.0
) -> DataFrame:
    """Estimate the per-class density of the number of stems shared by the two questions."""
    tokenised = with_tokens(
        repartition_small_scan(filter_trainable(read_pairs(spark, data_dir)))
    )
    overlap_counts = tokenised.withColumn(
        "n_shared", F.size(F.array_intersect("tokens1", "tokens2"))
    )
    return density_curves(overlap_counts, ["n_shared"], smoothing).drop("feature")
