"""Filter question pairs, normalise their text and coerce string columns to numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.markup import strip_html
from pairwright.functions.stemming import stem_tokens
from pairwright.functions.text import normalised_tokens, to_number

TEXT_COLUMNS = ("question1", "question2")


def drop_null_rows(pairs: DataFrame) -> DataFrame:
    """Drop rows with a null in any column. Empty strings do not count as null."""
    return pairs.dropna()


def drop_null_texts(pairs: DataFrame) -> DataFrame:
    """Drop rows where either question is null."""
    return pairs.filter(F.col("question1").isNotNull() & F.col("question2").isNotNull())


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return df.filter(F.col("is_duplicate").isin(0, 1))


def filter_trainable(pairs: DataFrame) -> DataFrame:
    """Keep rows with both questions and a valid label."""
    return filter_labelled(drop_null_texts(pairs))


def label_counts() -> dict[str, Column]:
    """Return aggregates that count written pairs: total, duplicate, non-duplicate and unlabelled."""
    label = F.col("is_duplicate")
    conditions = {
        "n_duplicate": label == 1,
        "n_non_duplicate": label == 0,
        "n_unlabelled": label.isNull(),
    }
    return {
        "n_written": F.count("*"),
        **{name: F.count(F.when(cond, 1)) for name, cond in conditions.items()},
    }


def explode_sides(pairs: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each pair into two rows in one scan: ``keep_cols``, ``side`` (1 or 2), ``qid``, ``question``."""
    is_first = F.col("side") == 1
    return pairs.withColumn("side", F.explode(F.lit([1, 2]))).select(
        *keep_cols,
        "side",
        F.when(is_first, F.col("qid1")).otherwise(F.col("qid2")).alias("qid"),
        F.when(is_first, F.col("question1"))
        .otherwise(F.col("question2"))
        .alias("question"),
    )


def question_texts(pairs: DataFrame) -> DataFrame:
    """Return the minimum non-null ``text``, in code point order, for each ``qid`` on either side."""
    sides = explode_sides(pairs).filter(F.col("question").isNotNull())
    return sides.groupBy("qid").agg(F.min("question").alias("text"))


def preprocessed_tokens(text: Column) -> Column:
    """Return normalised, stemmed tokens in their original order, keeping stop words and duplicates."""
    return stem_tokens(normalised_tokens(text))


def preprocess(
    df: DataFrame,
    columns: Sequence[str] = TEXT_COLUMNS,
    stem: bool = True,
    html: bool = False,
) -> DataFrame:
    """Replace raw text with its normalised tokens, stemmed by default and joined by spaces.

    If ``html`` is set, markup is stripped first; otherwise tag names are treated as words.
    """
    if html:
        df = df.withColumns({name: strip_html(F.col(name)) for name in columns})
    tokenise = preprocessed_tokens if stem else normalised_tokens
    return df.withColumns(
        {name: F.array_join(tokenise(F.col(name)), " ") for name in columns}
    )


def coerce_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by ``id`` and parse ``columns`` into a ``features`` array, null where non-numeric."""
    label = to_number(F.col("is_duplicate"))
    return (
        df.select(
            "id",
            F.when(label.isin(0, 1), label.cast("int")).alias("is_duplicate"),
            F.transform(F.array(*columns), to_number).alias("features"),
            _count_nulls(F.array(*columns)).alias("n_null_before"),
        )
        .dropDuplicates(["id"])
        .withColumn("n_null_after", _count_nulls(F.col("features")))
    )


def coercion_null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each string column's nulls before and after coercion, and its non-numeric values."""
    unpivoted = df.dropDuplicates(["id"]).unpivot(
        [], list(columns), "column_name", "cell"
    )
    counts = unpivoted.groupBy("column_name").agg(
        F.count_if(F.col("cell").isNull()).alias("n_null_before"),
        F.count_if(to_number(F.col("cell")).isNull()).alias("n_null_after"),
    )
    return counts.withColumn(
        "n_not_numeric", F.col("n_null_after") - F.col("n_null_before")
    )


def _count_nulls(values: Column) -> Column:
    return F.size(values) - F.size(F.array_compact(values))
