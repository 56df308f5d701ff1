"""Profile a pair table: null counts, class balance, repeated questions, lengths and word frequencies.

All aggregations combine on the map side, so even a heavily skewed question or word contributes
only one shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwright.functions.stemming import stem_tokens
from pairwright.functions.text import normalised_tokens, extract_terms, words
from pairwright.operators.cleaning import explode_sides, question_texts
from pairwright.operators.skew import salted_join
from pairwright.sources.storage import materialise

# 2**16 registers give a standard error of 0.4% in a sketch of 64 KiB.
_SKETCH_BITS = 16


def column_profile(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus min and max lengths for strings."""
    profiles = []
    for name, data_type in df.dtypes:
        length = F.length(name) if data_type == "string" else F.lit(None).cast("int")
        n_null = F.count("*") - F.count(name)
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("n_rows"),
                n_null.alias("n_null"),
                (n_null > 0).alias("has_null"),
                F.count_distinct(name).alias("n_distinct"),
                F.min(length).alias("min_length"),
                F.max(length).alias("max_length"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def missing_values(df: DataFrame) -> DataFrame:
    """Return ``n_missing`` per column, counting nulls and arrays that contain a null or NaN."""
    counts = []
    for name, data_type in df.dtypes:
        is_missing = F.col(name).isNull()
        if data_type in ("array<float>", "array<double>"):
            # array_contains returns null when there is no match and the array contains a null.
            is_missing = F.coalesce(
                F.array_contains(name, F.lit(float("nan")).cast("float")), F.lit(True)
            )
        elif data_type.startswith("array"):
            is_missing |= F.exists(name, lambda value: value.isNull() | F.isnan(value))
        counts.append(F.count_if(is_missing).alias(name))
    return df.agg(*counts).unpivot([], df.columns, "column_name", "n_missing")


def overview(pairs: DataFrame) -> DataFrame:
    """Return a one-row summary of rows dropped for nulls, and class balance and question repeats in the rest."""
    is_complete = reduce(and_, (F.col(name).isNotNull() for name in pairs.columns))
    sides = explode_sides(pairs.withColumn("kept", is_complete), "kept", "is_duplicate")
    # Count each pair on its first side only, so one pass yields both row and question statistics.
    is_first_side = F.col("side") == 1
    is_valid = F.col("kept")
    label = F.col("is_duplicate")
    count_conditions = {
        "n_rows": is_first_side,
        "n_dropped": is_first_side & ~is_valid,
        "n_duplicate": is_first_side & is_valid & (label == 1),
        "n_non_duplicate": is_first_side & is_valid & (label == 0),
    }
    question_counts = sides.groupBy("qid").agg(
        F.count_if(is_valid).alias("appearances"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    appearances = F.col("appearances")
    totals = question_counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_conditions),
        F.count_if(appearances > 0).alias("n_questions"),
        F.count_if(appearances > 1).alias("n_repeated"),
        F.max(F.when(appearances > 0, appearances)).alias("max_repeats"),
    )
    n_valid = F.col("n_rows") - F.col("n_dropped")
    basis_points = F.rint(F.try_divide(10_000 * F.col("n_repeated"), "n_questions"))
    return totals.select(
        *count_conditions,
        F.try_divide(100 * F.col("n_duplicate"), n_valid).alias("duplicate_pct"),
        F.try_divide(100 * F.col("n_non_duplicate"), n_valid).alias(
            "non_duplicate_pct"
        ),
        "n_questions",
        "n_repeated",
        (basis_points / 100).alias("repeated_pct"),
        "max_repeats",
    )


def count_occurrences(pairs: DataFrame, key: str) -> DataFrame:
    """Count occurrences (``n``) of each ``qid`` or ``question`` text across both sides."""
    return explode_sides(pairs).groupBy(key).agg(F.count("*").alias("n"))


def word_lengths(pairs: DataFrame) -> DataFrame:
    """Return the ``side`` and word count (``length``) of every question occurrence."""
    return explode_sides(pairs).select(
        "side", F.size(words(F.col("question"))).alias("length")
    )


def count_histogram(
    df: DataFrame, count_col: str, n_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build an equal-width histogram (``bin``, ``bin_low``, ``bin_high``, ``n``), including empty bins.

    ``count_col`` must hold counts. Counts that sum to N have fewer than sqrt(2N) + 1 distinct values,
    so the output of the first aggregation fits in a single task at any scale.
    """
    window = Window.partitionBy(*by)
    value_counts = df.groupBy(*by, F.col(count_col).cast("bigint").alias("x")).agg(
        F.count("*").alias("n")
    )
    bounds_df = value_counts.withColumns(
        {"lo": F.min("x").over(window), "hi": F.max("x").over(window)}
    )
    is_constant = F.col("lo") == F.col("hi")
    bin_index = F.least(F.lit(n_bins - 1), F.expr(f"{n_bins} * (x - lo) div (hi - lo)"))
    bin_counts = (
        bounds_df.withColumn(
            "bin", F.when(is_constant, n_bins // 2).otherwise(bin_index).cast("int")
        )
        .groupBy(*by, "lo", "hi", "bin")
        .agg(F.sum("n").alias("n"))
        .groupBy(*by, "lo", "hi")
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
    )
    padding = F.when(is_constant, 0.5).otherwise(0.0)
    low = F.col("lo") - padding
    span = F.col("hi") - F.col("lo") + 2 * padding
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    ).select(
        *by,
        "bin",
        (low + F.col("bin") * span / n_bins).alias("bin_low"),
        (low + (F.col("bin") + 1) * span / n_bins).alias("bin_high"),
        F.coalesce(F.try_element_at("counts", "bin"), F.lit(0)).alias("n"),
    )


def label_votes(pairs: DataFrame) -> DataFrame:
    """Return vote counts and the ``majority`` label (0 on a tie) per question text in labelled pairs."""
    votes = (
        explode_sides(pairs, "is_duplicate")
        .groupBy("question")
        .agg(F.count("*").alias("n_votes"), F.sum("is_duplicate").alias("n_duplicate"))
    )
    return votes.withColumn(
        "majority", (2 * F.col("n_duplicate") > F.col("n_votes")).cast("int")
    )


def question_votes(pairs: DataFrame) -> DataFrame:
    """Return the minimum text (``question``) and its ``label_votes`` per ``qid`` in labelled pairs."""
    questions = materialise(question_texts(pairs).withColumnRenamed("text", "question"))
    return salted_join(questions, label_votes(pairs), "question", spread_by="qid")


def vocabulary(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each normalised ``token`` with its ``stem`` and count ``n``. Stemming runs after aggregation."""
    tokens = explode_sides(pairs).select(
        *by, F.explode(normalised_tokens(F.col("question"))).alias("token")
    )
    counts = tokens.groupBy(*by, "token").agg(F.count("*").alias("n"))
    return counts.select(
        *by, "token", F.explode(stem_tokens(F.array("token"))).alias("stem"), "n"
    )


def word_counts(pairs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count occurrences (``n``) of each stemmed ``word`` per ``side``, excluding stop words."""
    stems = vocabulary(pairs, by=["side"]).withColumnRenamed("stem", "word")
    content_words = stems.join(stop_words, "word", "left_anti")
    return content_words.groupBy("side", "word").agg(F.sum("n").alias("n"))


def compare_sides(counts: DataFrame) -> DataFrame:
    """Pivot ``word_counts`` to one row per word, with per-side and total counts."""
    return counts.groupBy("word").agg(
        *(
            F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)).alias(
                f"n_question{side}"
            )
            for side in (1, 2)
        ),
        F.sum("n").alias("n_total"),
    )


def distinct_estimates(pairs: DataFrame) -> DataFrame:
    """Return exact totals and HyperLogLog distinct counts of questions, texts, pairs and terms."""
    measures = {
        "questions": F.array("qid1", "qid2"),
        "texts": F.array_compact(F.array("question1", "question2")),
        "pairs": F.array(F.sort_array(F.array("qid1", "qid2"))),
        "terms": F.concat(
            extract_terms(F.col("question1")), extract_terms(F.col("question2"))
        ),
    }
    # Hashing gives all measures a common type and preserves empty strings, which sketches would skip.
    hashed = F.array(
        *(F.transform(v, lambda value: F.xxhash64(value)) for v in measures.values())
    )
    hashes_df = pairs.select(F.posexplode(hashed).alias("index", "hashes")).select(
        "index", F.explode_outer("hashes").alias("hash")
    )

    def estimate_cardinality(index: int, name: str) -> Column:
        value = F.when(F.col("index") == index, F.col("hash"))
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("n_values"),
            F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_BITS)).alias(
                "n_distinct"
            ),
        )

    estimates = F.array(
        *(estimate_cardinality(index, name) for index, name in enumerate(measures))
    )
    return hashes_df.agg(estimates.alias("estimates")).select(F.inline("estimates"))
