import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairwright.llm import heavy_light, jobs, sql
from pairwright.llm.heavy_light import (
    JaccardThreshold,
    choose_size_boundary,
    find_similar_sets,
)
from pairwright.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_join,
)
from pairwright.llm.shingles import shingle_sets
from pairwright.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import assert_same_rows, collect_records


def shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    )


def brute_force_similar_pairs(texts, n, threshold):
    """Return Jaccard similarities >= threshold between distinct shingle sets, keyed by their first doc IDs."""
    first_ids = {
        shingles(text, n): doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    similarities = {
        tuple(sorted((first_ids[a], first_ids[b]))): Fraction(len(a & b), len(a | b))
        for a, b in combinations(first_ids, 2)
    }
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def components(texts, n, threshold):
    sets = [shingles(text, n) for text in texts]
    labels = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    for pair in brute_force_similar_pairs(texts, n, threshold):
        low, high = sorted(labels[doc_id] for doc_id in pair)
        labels = [low if label == high else label for label in labels]
    return [
        {"doc_id": doc_id, "n_shingles": len(sets[doc_id]), "component_id": label}
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(seed):
    """Generate chains and clusters of near-duplicate texts of varying sizes.

    The vocabulary is small enough that unrelated texts also overlap.
    """
    rng, texts = random.Random(seed), []
    words = [f"w{n}" for n in range(14)]
    for length in (1, 2, 3, 5, 8, 12, 17, 25, 33, 40, 64, 130):
        variants = [rng.choices(words, k=length)]
        for _ in range(rng.choice([3, 10, 45])):
            edited = list(rng.choice([variants[0], variants[-1]]))
            pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
            edited[pos : pos + rng.randrange(2)] = rng.choices(
                words, k=rng.randrange(3)
            )
            variants.append(edited)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\x0b\x1c ", max_size=20), min_size=1, max_size=4
    ),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, n):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), n)
    hashed = [hashes[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))]
    unhashed = [shingles(text, n) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert [len({*a} & {*b}) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(unhashed, 2)
    ]


@pytest.mark.parametrize(
    "n_words, threshold, subset_size, boundary",
    [
        (3, 0.9, 2, 1),
        (3, 0.9, 2, 10**6),
        (2, 0.8, 3, 30),
        (2, 0.5, 2, 12),
        (5, 0.8, 2, None),
    ],
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, n_words, threshold, subset_size, boundary
):
    texts = generate_near_duplicates(seed=n_words)
    result = jaccard_join(
        create_documents_df(spark, texts), n_words, threshold, subset_size, boundary
    )
    expected = brute_force_similar_pairs(texts, n_words, threshold)

    assert len(expected) > 100
    assert sorted(map(tuple, result.pairs.collect())) == sorted(
        (*pair, value) for pair, value in expected.items()
    )
    expected_members = [
        row | {"representative": row["component_id"]}
        for row in components(texts, n_words, 1)
    ]
    assert_same_rows(result.members, expected_members)


@pytest.mark.parametrize("boundary", [None, 50])
def test_groups_are_exact_with_list_splitting_salting_and_pruning(
    spark, monkeypatch, no_broadcasts, boundary
):
    monkeypatch.setattr(heavy_light, "CROWDED_LIST", 4)
    monkeypatch.setattr(heavy_light, "ENTRIES_PER_BLOCK", 5)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 30)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    texts = generate_near_duplicates(seed=7) + [generate_text(30, 0)] * 100
    assert_same_rows(
        jaccard_groups(create_documents_df(spark, texts), 3, 0.9, boundary=boundary),
        components(texts, 3, 0.9),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "A B C D E F G H I",
        "k l m n o p q r s",
        "k l m n o p q r",
        "É",
        "é",
    ]
    groups = collect_records(
        jaccard_groups(create_documents_df(spark, texts), 1, 0.9).orderBy("doc_id")
    )
    assert [row["component_id"] for row in groups] == [0, 0, 2, 3, 4, 5]


def test_near_duplicate_cluster_is_connected_with_linear_edge_count(spark):
    sets = [(n, 100, [*range(99), -n - 1]) for n in range(2000)]
    sets_df = spark.createDataFrame(
        sets, "set bigint, size bigint, shingles array<bigint>"
    )
    edges = find_similar_sets(
        sets_df, JaccardThreshold(Fraction(9, 10)), spanning=True
    ).collect()
    assert len(edges) == 1999 and {node for edge in edges for node in edge[:2]} == set(
        range(2000)
    )


def test_cluster_just_below_threshold_generates_few_candidates(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = []
    verify = heavy_light._verify
    monkeypatch.setattr(
        heavy_light,
        "_verify",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    sets = [
        (n, 200, rng.sample(range(200), 191) + [1000 + 9 * n + i for i in range(9)])
        for n in range(1000)
    ]
    sets_df = spark.createDataFrame(
        sets, "set bigint, size bigint, shingles array<bigint>"
    )

    assert find_similar_sets(
        sets_df, JaccardThreshold(Fraction(9, 10)), spanning=True
    ).isEmpty()
    assert sum(candidate_counts) <= 2 * len(sets)


def test_size_boundary_is_chosen_by_estimated_cost(spark, monkeypatch):
    monkeypatch.setattr(heavy_light, "COST_SAMPLE", 1.0)
    schema = "signature long, set long, size long, reach long, cluster long, n_blocks int, outsider boolean"
    # Small sets form long posting lists but share at most one element per pair; the large sets are identical.
    small = [
        (signature, n, 20, 22, n, 1, True)
        for n in range(100)
        for signature in (n % 10, 10 + n // 10)
    ]
    large = [
        (signature, n, 300, 330, n, 1, True)
        for n in (100, 101)
        for signature in range(50, 80)
    ]

    for rows, expected_boundary in ((small + large, 32), (large, 1)):
        entries_df = spark.createDataFrame(rows, schema).withColumn(
            "parities", F.lit([0] * heavy_light.PARITY_WORDS)
        )
        assert (
            choose_size_boundary(entries_df, JaccardThreshold(Fraction(9, 10)))
            == expected_boundary
        )


def test_edge_case_documents_are_grouped_only_with_duplicates(odd_docs):
    expected = [
        {"doc_id": doc_id, "n_shingles": len(shingles(text, 5)), "component_id": doc_id}
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(jaccard_groups(odd_docs), expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, odd_docs):
    long_text = EDGE_CASE_DOCUMENTS[-1][1]
    null_id_row = EDGE_CASE_DOCUMENTS[-3]
    duplicates = [
        (50, long_text + " and more", None, None, None),
        (51, null_id_row[1].upper(), None, None, None),
    ]
    actual = collect_records(
        drop_near_duplicates(
            odd_docs.unionByName(
                create_documents_df(spark, duplicates), allowMissingColumns=True
            )
        )
    )

    expected = {*EDGE_CASE_DOCUMENTS, duplicates[1]} - {null_id_row}
    assert (
        len(actual) == len(expected)
        and {tuple(row.values())[:5] for row in actual} == expected
    )
    assert preserves_conflicting_columns([row for row in actual if row["doc_id"] != 51])


def test_empty_input_returns_empty_results(no_docs):
    assert jaccard_groups(no_docs).isEmpty() and all(
        df.isEmpty() for df in jaccard_join(no_docs)
    )


def test_job_matches_reference_sql(spark, larger_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    actual = jobs.near_duplicate_groups(spark, larger_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
