import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairwright.llm import divergence, jobs, skyband, sql
from pairwright.llm.divergence import audit_sources
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_same_rows, get_executed_plan


def reference_audit(rows, top_terms, min_docs):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][(source or "").encode()].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_shares(counts, vocab):
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    for lang, by_source in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        q = smoothed_shares(sum(by_source.values(), Counter()), vocab)
        source_shares = {
            source: smoothed_shares(counts, vocab)
            for source, counts in by_source.items()
        }
        for source, p in source_shares.items():
            others = {other: r for other, r in source_shares.items() if other != source}
            pairs = {
                other: sum((p[t] - r[t]) ** 2 // r[t] for t in vocab)
                for other, r in others.items()
            }
            terms = {
                t: (p[t] - q[t]) ** 2 // q[t]
                for t in vocab
                if by_source[source][t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                for rank, item in enumerate(
                    sorted(scores, key=lambda i: (-scores[i], i))[:limit], 1
                ):
                    yield lang, source.decode(), part, item.decode(), scores[item], rank


def reference_skyband(points, k):
    return [
        sum(other[0] >= high and other[1] <= low for other in points[:index]) < k
        for index, (high, low) in enumerate(points)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 5)] * 2), min_size=1),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_skyband_keeps_exactly_the_rows_with_fewer_than_k_dominators(points, k, step):
    band = skyband.SkybandAccumulator(k)
    masks = [
        band.admit(np.array(points[start : start + step]).T)
        for start in range(0, len(points), step)
    ]
    assert np.concatenate(masks).tolist() == reference_skyband(points, k)


def test_tree_merge_matches_reference_skyband_per_group(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(skyband, "FAN_IN", 3)
    rng = random.Random(1)
    rows = [
        (group, rng.randrange(30), rng.randrange(30), n)
        for group in "ab"
        for n in range(1200)
    ]
    df = spark.createDataFrame(
        rows, "name string, high long, low long, n int"
    ).repartition(7)
    actual = skyband.skyband(df, ["name"], "high", "low", "n", k=4).collect()

    masks = [
        reference_skyband([row[1:3] for row in rows if row[0] == group], 4)
        for group in "ab"
    ]
    assert sorted(map(tuple, actual)) == sorted(
        row for row, keep in zip(rows, sum(masks, [])) if keep
    )
    assert len(actual) < len(rows) / 10


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_audit_matches_reference_with_skewed_sources_and_ties(
    spark, monkeypatch, may_broadcast
):
    monkeypatch.setattr(
        "pairwright.operators.skew.MAX_BROADCAST_BYTES", 2**20 * may_broadcast
    )
    monkeypatch.setattr(divergence, "_COUNTS_PER_FLUSH", 100)
    monkeypatch.setattr(divergence, "_SHARES_PER_STEP", 100)
    rng = random.Random(2)
    # The last two sources sort in opposite orders in UTF-8 and UTF-16.
    sources = ["hot", "hot", "hot", "a:b", None, "", "～", "😀"]
    texts = [generate_text(30, n) + " É é ～ 😀 A_b1c" * (n % 3) for n in range(300)]
    rows = [
        (0, text, rng.choice(["en", None]), rng.choice(sources), 0) for text in texts
    ]
    rows += [
        (300, "12", "en", "silent", 2),
        (301, "rare", "xx", "one", 4),
        (302, "rare", "xx", "two", 4),
    ]
    audit_df = audit_sources(create_documents_df(spark, rows), top_terms=25)
    assert sorted(map(tuple, audit_df.collect())) == sorted(
        reference_audit(rows, 25, 3)
    )


def test_audit_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    audit_df = audit_sources(odd_docs, top_terms=10, min_docs=2)
    assert sorted(map(tuple, audit_df.collect())) == sorted(
        reference_audit(EDGE_CASE_DOCUMENTS, 10, 2)
    )
    assert audit_sources(no_docs).collect() == []


def test_share_is_exact_for_very_large_counts(spark):
    count, total = 7 * 10**15 + 1, 21 * 10**15 + 7
    (actual,) = (
        spark.range(1).select(divergence.share(F.lit(count), F.lit(total))).first()
    )
    assert actual == 1 + 10**9 * (count + 1) // total


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql.SOURCE_DIVERGENCE).to_arrow_table()
    audit_df = jobs.audit_source_divergence(spark, sample_dir)
    actual = audit_df.toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    assert "Cartesian" not in get_executed_plan(
        audit_df
    ) and "NestedLoop" not in get_executed_plan(audit_df)
