"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

from pyspark.sql import functions as F

from pairwright.llm.tables import SCHEMAS

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key set size shingles fingerprint first stays draw copies table rate weight shard ids run place "
    "length start label order metadata quality n gram count width block rank _salt main_text a.b `c`"
).split()


def generate_text(
    n_words,
    seed,
    syllables=("th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en"),
):
    """Generate reproducible text from random syllables and punctuation."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choices(["", ",", "."], [10, 1, 1])[0] for word in words)


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web", None),
    (2, "", None, None, 0),
    (3, " \t\r\n\x0b\x0c ", "en", "web", 7),
    (4, "One", "en", None, 3),
    (5, "12 34 + 56", "en", "web", 10),
    (6, "naïve café 😀 漢字 é \x00 it's <|endoftext|>  \n\n end ", "fr", "books", 47),
    (7, generate_text(60, seed=1), "en", "books", None),
    (7, generate_text(60, seed=1), "en", "books", None),
    (8, generate_text(60, seed=2), "en", "web", 300),
    (8, generate_text(60, seed=3), "en", "web", 300),
    (None, generate_text(60, seed=4), None, "web", 300),
    (None, None, None, None, None),
    (-(2**62), generate_text(150_000, seed=5), "en", "web", 900_000),
]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from full row tuples, or from texts that use their index as the ID."""
    records = [
        row if isinstance(row, tuple) else (i, row, "en", "web", len(row or ""))
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, SCHEMAS["documents"])


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(f"mine: {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(
        row[name] == f"mine: {name}"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )


def has_no_python_udfs(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
