import random

import pytest
from pyspark.sql import functions as F

from pairwright.operators import skew
from tests.support import group_rows, load, collect_records


def validate_and_compute_recall(matches_df, key_cols, queries, corpus, min_jaccard=0.5):
    """Validate each match's rank and Jaccard similarity, and return recall against the exact top five."""
    matches_by_key = group_rows(collect_records(matches_df), *key_cols)
    n_expected = 0
    n_found = 0
    for key, tokens in queries.items():
        similarities = {
            qid: len(tokens & other) / len(tokens | other)
            for qid, other in corpus.items()
            if tokens
        }
        top_scores = sorted(
            value for value in similarities.values() if value >= min_jaccard
        )[-5:]
        rows = sorted(
            matches_by_key.pop(key, []), key=lambda row: (-row["jaccard"], row["qid"])
        )
        assert [row["place"] for row in rows] == list(
            range(1, len({row["qid"] for row in rows}) + 1)
        )[:5]
        assert all(
            row["jaccard"] == similarities[row["qid"]] >= min_jaccard for row in rows
        )
        n_expected = n_expected + len(top_scores)
        n_found = n_found + sum(r["jaccard"] >= top_scores[0] for r in rows)
    assert not matches_by_key
    return n_found / n_expected


def test_blocked_join_distributes_key_skewed_on_both_sides(spark, no_broadcasts):
    left, right = (
        spark.range(300).selectExpr(f"id AS {name}", "greatest(id, 199) AS key")
        for name in "ab"
    )
    joined_df = skew.blocked_join(left, right, "key", ("a", "b"), 20).withColumn(
        "task", F.spark_partition_id()
    )
    rows = collect_records(joined_df)
    assert len(rows) == len(group_rows(rows, "a", "b")) == 200 * 200 + 100
    assert max(map(len, group_rows(rows, "task").values())) < len(rows) / 3


def test_blocked_join_filters_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    left, right = (
        spark.range(start, start + 5000).selectExpr("id AS key") for start in (0, 4800)
    )
    shuffled_dfs = []
    repartition = type(left).repartition
    monkeypatch.setattr(
        type(left),
        "repartition",
        lambda *args: shuffled_dfs.append(args[0]) or repartition(*args),
    )

    joined_df = skew.blocked_join(left, right, "key", ("key", "key"), 20)
    assert sorted(row.key for row in joined_df.collect()) == list(range(4800, 5000))
    assert len(shuffled_dfs) == 2 and max(df.count() for df in shuffled_dfs) < 700
