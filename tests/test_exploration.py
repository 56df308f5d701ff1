import re

import pytest

from pairwright.plans import exploration
from tests.support import load, collect_records, write_tables


def test_approx_distinct_counts_are_within_tolerance_and_totals_are_exact(
    spark, data_dir
):
    pairs = load(data_dir, "question_pairs")
    texts = [
        pair[col]
        for pair in pairs
        for col in ("question1", "question2")
        if pair[col] is not None
    ]
    measures = {
        "questions": [pair[col] for pair in pairs for col in ("qid1", "qid2")],
        "texts": texts,
        "pairs": [frozenset((pair["qid1"], pair["qid2"])) for pair in pairs],
        "terms": [term for text in texts for term in re.findall(r"\w\w+", text)],
    }

    assert collect_records(exploration.approx_distinct_counts(spark, data_dir)) == [
        {
            "measure": name,
            "n_values": len(values),
            "n_distinct": pytest.approx(len(set(values)), rel=0.015),
        }
        for name, values in measures.items()
    ]


def test_first_pairs_returns_smallest_ids(spark, odd_dir):
    smallest_ids = sorted(pair["id"] for pair in load(odd_dir, "question_pairs"))[:7]
    rows = collect_records(exploration.first_pairs(spark, odd_dir, n=7))
    assert sorted((row["row_no"], row["id"]) for row in rows) == list(
        enumerate(smallest_ids, 1)
    )


def test_repeated_pct_rounds_half_to_even(spark, tmp_path):
    pairs = [(n, 2 * n, 2 * n + 1, "a", "b", 0) for n in range(16)] + [
        (16, 0, 0, "a", "a", 1)
    ]
    summary = exploration.explore_pairs(
        spark, write_tables(tmp_path, question_pairs=pairs)
    ).first()
    assert (summary.n_repeated, summary.n_questions, summary.repeated_pct) == (
        1,
        32,
        3.12,
    )


def test_histogram_puts_constant_values_in_middle_bin(spark, tmp_path):
    data_dir = write_tables(tmp_path, question_pairs=[(1, 5, 6, "a", "b", 0)])
    (nonempty_bin,) = collect_records(
        exploration.repeat_histogram(spark, data_dir).filter("n_questions > 0")
    )
    assert nonempty_bin == {
        "bin": 80,
        "bin_low": 1.0,
        "bin_high": pytest.approx(1.00625),
        "n_questions": 2,
    }
