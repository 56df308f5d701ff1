import math
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from pairwright.llm import collision_search, jobs, pivot_search, sql, tiles
from pairwright.llm.collision_search import (
    CollisionIndex,
    CollisionSettings,
    nearest_neighbours,
)
from pairwright.llm.pivot_search import PivotTable, top_inner_products
from pairwright.llm.tables import SCHEMAS
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    group_rows,
    load,
    get_executed_plan,
    collect_records,
)

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, None),
    (2, [0.0, 0.0]),
    (3, [1.0, None]),
    (4, [math.nan, 1.0]),
    (5, [-math.inf, 1.0]),
    (6, []),
    (7, [1.0, 0.0, 0.0]),
    (None, [1.0, 0.0]),
    (8, [1.0, -1.0]),
    (9, [1.0, 1.0]),
    (9, [1.0, 1.0]),
    (10, [1.0, 0.0]),
    (11, [-(2.0**100), 0.0]),
]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["embeddings"])


def generate_clustered_vectors(n, width=32, spread=0.05):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, width))
    return (
        (centres[np.arange(n) % 20] + spread * rng.normal(size=(n, width)))
        .astype(np.float32)
        .astype(float)
    )


def search_first_vectors(index, vectors, n, k):
    """Query a shard's index with its first ``n`` vectors, excluding self-matches."""
    candidate_mask = ~np.eye(n, len(vectors), dtype=bool)
    return index.search(
        vectors[:n].astype(float), candidate_mask, np.full(n, np.nan), k
    )


def collect_search_results(results_df):
    return [tuple(row) for row in results_df.orderBy("query_id", "rank").collect()]


def recall(results_df, vectors, query_ids, k=10):
    """Validate every result row and return recall@k, counting ties with the k-th neighbour as hits."""
    rows_by_query = group_rows(collect_records(results_df.orderBy("rank")), "query_id")
    hits = 0
    assert sorted(rows_by_query) == [(query_id,) for query_id in query_ids]
    for (query_id,), rows in rows_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1)) and len(
            {query_id, *ids}
        ) == k + 1
        assert rows == sorted(rows, key=lambda row: (row["score"], row["vec_id"]))
        np.testing.assert_allclose(
            [row["score"] for row in rows], distances[ids], rtol=1e-12
        )
        hits += (distances[ids] <= np.sort(distances)[k]).sum()
    return hits / (k * len(rows_by_query))


@pytest.mark.parametrize("spread, scale", [(0.05, 1), (30, 1), (30, 2.0**-60)])
def test_collision_search_finds_neighbours_across_shards_at_any_scale(
    spark, spread, scale
):
    vectors = scale * generate_clustered_vectors(3000, spread=spread)
    df = table(spark, list(enumerate(vectors.tolist())))
    results_df = nearest_neighbours(
        df, df.filter("vec_id % 31 = 0"), shard_rows=1000, block_rows=40
    )
    assert recall(results_df, vectors, range(0, 3000, 31)) >= 0.95


def test_collision_threshold_prunes_most_candidates():
    vectors = generate_clustered_vectors(4000)
    index = CollisionIndex(vectors, CollisionSettings())
    search_first_vectors(index, vectors, 20, 10)
    assert index.n_verified < 0.06 * 20 * len(vectors)


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    vectors = generate_clustered_vectors(600)
    vectors[::3] = 9.0
    df = table(spark, list(enumerate(vectors.tolist())))
    for search, score in (
        (nearest_neighbours, 0),
        (top_inner_products, 32 * (9 * 256) ** 2),
    ):
        results_df = search(df, df.filter("vec_id = 3"), k=3, shard_rows=100)
        assert collect_search_results(results_df) == [
            (3, 1, 0, score),
            (3, 2, 6, score),
            (3, 3, 9, score),
        ]


@pytest.mark.parametrize("width, scale", [(2, 1.0), (3, 256.0), (32, 256.0), (8, 1e7)])
def test_pivot_search_is_exact_with_ties_and_unequal_norms(spark, width, scale):
    vectors = generate_clustered_vectors(1500, width, spread=0.5)
    df = table(spark, list(enumerate(vectors.tolist())))
    results_df = top_inner_products(
        df, df.filter("vec_id % 25 = 0"), scale=scale, shard_rows=500, block_rows=25
    )

    quantised = np.floor(scale * vectors).astype(np.int64)
    expected = []
    for query_id in range(0, 1500, 25):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((quantised @ quantised[query_id]).tolist())
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert collect_search_results(results_df) == expected


def test_upper_bounds_hold_and_prune_most_clustered_vectors():
    vectors = np.floor(256 * generate_clustered_vectors(4000)).astype(np.int64)
    pivots = PivotTable(vectors, 32)
    assert (
        pivots.score_bounds(vectors[:20].astype(float)) >= vectors[:20] @ vectors.T
    ).all()
    search_first_vectors(pivots, vectors, 20, 5)
    assert pivots.n_scored < 0.1 * 20 * len(vectors)


def test_multi_round_shard_search_preserves_exact_results_ties_and_recall(
    spark, monkeypatch
):
    vectors = generate_clustered_vectors(1500, spread=0.5)
    vectors[::3] = 9.0
    df = table(spark, list(enumerate(vectors.tolist())))
    queries_df = df.filter("vec_id % 25 = 0")
    single_shard_results = collect_search_results(top_inner_products(df, queries_df))

    monkeypatch.setattr(tiles, "WAVE_GROWTH", 2)
    assert (
        collect_search_results(top_inner_products(df, queries_df, shard_rows=250))
        == single_shard_results
    )
    results_df = nearest_neighbours(df, queries_df, shard_rows=250)
    assert recall(results_df, vectors, range(0, 1500, 25)) >= 0.95
    assert [
        vec_id
        for query_id, _, vec_id, _ in collect_search_results(results_df)
        if query_id == 0
    ] == list(range(3, 33, 3))


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_query_with_fewer_than_k_results_has_no_threshold_in_next_round(spark, search):
    # Scale down the last edge-case vector so that all of its scores fit in 64 bits.
    edge_cases = [*EDGE_CASE_VECTORS[:-1], (11, [-(2.0**40), 0.0])]
    df = table(spark, [*edge_cases, *((20 + n, [n + 1.0]) for n in range(6))])
    assert collect_search_results(
        search(df, df, k=5, shard_rows=1)
    ) == collect_search_results(search(df, df, k=5))


def test_threshold_from_other_shards_prunes_most_candidates():
    vectors = np.floor(
        256 * generate_clustered_vectors(64_000, width=8, spread=1)
    ).astype(np.int64)
    shard = vectors[-1000:]
    queries = vectors[:20].astype(float)
    candidate_mask = np.ones((20, 1000), bool)
    no_thresholds = np.full(20, np.nan)
    baseline_index, pruned_index = (
        CollisionIndex(shard, CollisionSettings()) for _ in range(2)
    )
    baseline_table, pruned_table = (PivotTable(shard, 32) for _ in range(2))
    distances = np.array([np.linalg.norm(vectors - query, axis=1) for query in queries])
    baseline_index.search(queries, candidate_mask, no_thresholds, 10)
    pruned_index.search(queries, candidate_mask, np.sort(distances)[:, 10], 10)
    baseline_table.search(queries, candidate_mask, no_thresholds, 5)
    pruned_table.search(queries, candidate_mask, np.sort(queries @ vectors.T)[:, -5], 5)
    assert pruned_index.n_verified < baseline_index.n_verified / 4
    assert pruned_table.n_scored < baseline_table.n_scored / 4


@pytest.mark.parametrize("n", [255, 256, 2000])
@pytest.mark.parametrize(
    "kind, setting", [(CollisionIndex, CollisionSettings()), (PivotTable, 32)]
)
def test_results_are_independent_of_query_batching_and_counting_strategy(
    monkeypatch, n, kind, setting
):
    vectors = np.floor(4 * generate_clustered_vectors(n, width=6, spread=0.5))
    index = kind(vectors, setting)
    query_ids, row_indices, scores = batch_result = search_first_vectors(
        index, vectors, 30, 7
    )
    for query_id in range(30):
        single_result = index.search(
            vectors[[query_id]], np.arange(n)[None] != query_id, np.array([np.nan]), 7
        )
        np.testing.assert_equal(
            single_result[1:],
            (row_indices[query_ids == query_id], scores[query_ids == query_id]),
        )
    for fraction in (0, 1):
        monkeypatch.setattr(collision_search, "_NARROW_SHARE", fraction)
        monkeypatch.setattr(pivot_search, "_SPARSE_SHARE", fraction)
        np.testing.assert_equal(
            search_first_vectors(index, vectors, 30, 7), batch_result
        )


@pytest.mark.parametrize(
    "shard_scale, query_scale", [(1, 2**140), (2**140, 1), (2**140, 2**140), (0, 1)]
)
def test_upper_bounds_hold_beyond_float32_range(shard_scale, query_scale):
    vectors = np.floor(256 * generate_clustered_vectors(200, width=3))
    shard = float(shard_scale) * vectors
    queries = float(query_scale) * vectors
    assert (PivotTable(shard, 32).score_bounds(queries) >= queries @ shard.T).all()


def test_search_handles_edge_case_vectors(spark):
    df = with_conflicting_columns(table(spark, EDGE_CASE_VECTORS))
    queries_df = df.filter("vec_id < 8 or vec_id is null")

    assert collect_search_results(nearest_neighbours(df, queries_df)) == [
        (0, 1, 10, 0),
        (0, 2, 8, 1),
        (0, 3, 9, 1),
        (0, 4, 11, 2.0**100),
    ]
    assert collect_search_results(top_inner_products(df, queries_df, k=4, scale=2)) == [
        *(
            (0, rank, *match)
            for rank, match in enumerate([(8, 4), (9, 4), (10, 4), (2, 0)], 1)
        ),
        *((2, rank, vec_id, 0) for rank, vec_id in enumerate([0, 8, 9, 10], 1)),
    ]


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    large_value = 2.0**100
    vectors = [
        [0.5, 0.1],
        [1e7, 0.0],
        [0.2, 0.1],
        [25 * large_value, -128 * large_value],
        [2.0**47, 1 / 256],
        [-large_value, 0.0],
    ]
    df = table(spark, list(enumerate(vectors)))
    results_df = top_inner_products(df, df.filter("vec_id = 0"), k=6)

    top_matches = [(4, 2**62 + 25), (1, 327_680_000_000), (2, 7_153), (3, 0)]
    assert collect_search_results(results_df.filter("rank <= 4")) == [
        (0, rank, *match) for rank, match in enumerate(top_matches, 1)
    ]
    with pytest.raises(SparkRuntimeException, match="vectors 0 and 5 does not fit"):
        results_df.collect()


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_candidates_per_query_grow_sublinearly_on_clustered_vectors(
    spark, monkeypatch, search
):
    candidate_counts = Counter()
    search_shards = tiles._search_shards

    def count_and_search(sharded_df, routed_df, *args):
        candidate_counts[n] += (
            routed_df.selectExpr("explode(shards) AS shard")
            .join(sharded_df, "shard")
            .count()
        )
        return search_shards(sharded_df, routed_df, *args)

    monkeypatch.setattr(tiles, "_search_shards", count_and_search)
    for n in (800, 6400):
        rng = np.random.default_rng(n)
        vectors = np.repeat(
            rng.normal(size=(n // 50, 3)), 50, axis=0
        ) + 0.01 * rng.normal(size=(n, 3))
        df = table(
            spark,
            list(
                enumerate((vectors / np.linalg.norm(vectors, axis=1)[:, None]).tolist())
            ),
        )
        search(df, df.filter(f"vec_id % {n // 40} = 0"), shard_rows=200)
    assert (
        candidate_counts[6400] < 4 * candidate_counts[800]
        and candidate_counts[6400] < 0.1 * 40 * 6400
    )


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_empty_input_returns_no_rows(spark, search):
    df = table(spark, EDGE_CASE_VECTORS)
    empty_df = table(spark, [])
    assert (
        collect_search_results(search(df, empty_df))
        == collect_search_results(search(empty_df, df))
        == collect_search_results(search(empty_df, empty_df))
        == []
    )


def test_approximate_search_job_meets_recall_target(spark, sample_dir):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                load(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    results_df = jobs.nearest_embeddings(spark, sample_dir)
    assert recall(results_df, vectors, range(0, len(vectors), 100)) >= 0.9
    assert "Join" not in get_executed_plan(
        results_df
    ) and "Cartesian" not in get_executed_plan(results_df)


def test_exact_search_job_matches_sql_reference(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(sql.TOP_EMBEDDING_PRODUCTS).to_arrow_table()
    actual = jobs.top_embedding_products(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
