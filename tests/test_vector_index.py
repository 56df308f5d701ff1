from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from pairwright.operators import cells, vector_index
from pairwright.operators.product_codes import ProductQuantiser, on_grid
from pairwright.operators.vector_index import IndexSettings, VectorIndex, build_index
from pairwright.sources.tables import read_table
from tests import brute_force
from tests.support import group_rows, load, get_executed_plan, collect_records


def validate_and_compute_recall(results, probes, embeddings, k=10):
    """Validate every search result and return recall@k, counting ties with true neighbours as hits."""
    embeddings = {qid: vector for qid, vector in embeddings.items() if vector.any()}
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in embeddings.values()]
    )
    results_by_probe = group_rows(results, "probe_id")
    n_hits = 0
    assert results_by_probe.keys() == {(probe_id,) for probe_id in probes}
    for (probe_id,), rows in results_by_probe.items():
        probe, rows = probes[probe_id], sorted(
            rows, key=lambda row: (-row["cosine"], row["qid"])
        )
        top_k_cosines = np.sort(unit_vectors @ probe / np.linalg.norm(probe))[-k:]
        assert [row["place"] for row in rows] == list(range(1, len(top_k_cosines) + 1))
        assert len({row["qid"] for row in rows}) == len(rows)
        for row in rows:
            assert (
                abs(row["cosine"] - brute_force.cosine(probe, embeddings[row["qid"]]))
                < 1e-12
            )
            n_hits += row["cosine"] >= top_k_cosines[0] - 1e-12
    return n_hits / len(results)


def load_valid_probes(data_dir):
    rows = load(data_dir, "search_probes")
    vectors = {row["probe_id"]: np.array(row["embedding"] or [], float) for row in rows}
    return {
        key: v
        for key, v in vectors.items()
        if len(v) == 64 and np.isfinite(v).all() and v.any()
    }


def table(spark, id_col, vectors):
    return spark.createDataFrame(
        pa.table({id_col: range(len(vectors)), "embedding": list(vectors)})
    )


def get_file_sizes(directory):
    return {
        path: path.stat().st_size
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_quantised_cosines_are_unbiased_and_match_reported_error():
    vectors = np.random.default_rng(0).normal(size=(3000, 30))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantiser = ProductQuantiser.from_bytes(
        ProductQuantiser.fit(unit_vectors[:2000], 1, 4, seed=1).to_bytes()
    )
    holdout = unit_vectors[2000:]
    probes = on_grid(unit_vectors[2000:]).astype(np.float32)
    codes, factors, errors = quantiser.encode(holdout, np.zeros(1000, int))
    dot_products = quantiser.products(probes, 0, codes)

    assert codes.nbytes == 8 * len(holdout)
    assert np.diag(dot_products * factors) == pytest.approx(1, abs=0.01)
    assert (
        (dot_products * factors - holdout @ holdout.T) / errors
    ).std() == pytest.approx(1, abs=0.05)
    assert (quantiser.products(probes[7:8], 0, codes) == dot_products[7]).all()


def test_search_handles_duplicates_near_duplicates_and_sparse_cells(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cells, "MAX_CENTRES_PER_LEVEL", 16)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 16)).astype(np.float32)
    vectors[::3], vectors[1::3] = vectors[0], vectors[1] + 1e-4 * vectors[1::3]
    index = build_index(
        table(spark, "qid", vectors), 16, str(tmp_path), IndexSettings(n_cells=200)
    )
    probes = dict(enumerate(vectors[:30].astype(float)))
    embeddings = dict(enumerate(vectors.astype(float)))

    probes_df = table(spark, "probe_id", vectors[:30])
    results = collect_records(index.search(probes_df).orderBy("place"))
    assert validate_and_compute_recall(results, probes, embeddings) >= 0.95
    assert [row["qid"] for row in results if row["probe_id"] == 9] == list(
        range(0, 30, 3)
    )
    assert (
        validate_and_compute_recall(
            collect_records(index.search(probes_df, n_visits=1)), probes, embeddings
        )
        > 0.5
    )


def create_changes_df(spark, embeddings):
    rows = [
        (qid, None if vector is None else vector.tolist())
        for qid, vector in embeddings.items()
    ]
    return spark.createDataFrame(2 * rows, "qid long, embedding array<float>").coalesce(
        2
    )


def random_embeddings(qids, seed, dim=16):
    vectors = (
        np.random.default_rng(seed).normal(size=(len(qids), dim)).astype(np.float32)
    )
    return dict(zip(qids, vectors.astype(float), strict=True))


def assert_index_matches(index, embeddings):
    stored = sorted((row.qid, row.embedding) for row in index.vectors().collect())
    assert stored == sorted(
        (qid, vector.tolist()) for qid, vector in embeddings.items()
    )
    assert sorted(row.qid for row in index.codes().collect()) == sorted(embeddings)
    assert index.n_questions == len(embeddings)


def test_updates_are_incremental_until_segment_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_index, "MAX_SEGMENTS", 3)
    current = original = random_embeddings(range(400), seed=0)
    initial_index = build_index(create_changes_df(spark, original), 16, str(tmp_path))
    update_cases = [
        (
            random_embeddings(range(380, 440), seed=1)
            | {0: None, 1: original[1], 999: None},
            60,
            1,
        ),
        ({0: original[0], 390: original[390], 430: np.zeros(16)}, 2, 2),
        (random_embeddings([5, 500], seed=2), 440, 0),
    ]
    for changes, n_written, n_earlier_segments in update_cases:
        VectorIndex.load(spark, str(tmp_path)).update(create_changes_df(spark, changes))
        index = VectorIndex.load(spark, str(tmp_path))
        current = {
            qid: vector for qid, vector in (current | changes).items() if np.any(vector)
        }
        assert_index_matches(index, current)
        assert spark.read.parquet(index.version.path("codes")).count() == n_written
        assert len(index.earlier_segments) == n_earlier_segments
        if n_earlier_segments == 2:
            probes = {qid: current[qid] for qid in range(370, 410)}
            result_df = index.search(
                create_changes_df(spark, probes).withColumnRenamed("qid", "probe_id")
            )
            assert (
                validate_and_compute_recall(collect_records(result_df), probes, current)
                >= 0.9
            )
            assert get_executed_plan(result_df).count("PushedFilters: [In(cell") >= 3
    assert_index_matches(initial_index, original)

    file_sizes = get_file_sizes(tmp_path)
    assert (
        index.update(create_changes_df(spark, current), remove_others=True) is index
        and get_file_sizes(tmp_path) == file_sizes
    )


def test_search_returns_remaining_duplicates_after_deletes(spark, tmp_path):
    embeddings = random_embeddings(range(60), seed=0)
    embeddings |= dict.fromkeys(range(40), embeddings[0])
    index = build_index(create_changes_df(spark, embeddings), 16, str(tmp_path))
    probe_df = create_changes_df(spark, {7: embeddings[0]}).withColumnRenamed(
        "qid", "probe_id"
    )
    result_df = index.update(create_changes_df(spark, dict.fromkeys(range(12)))).search(
        probe_df, k=3
    )
    assert [row.qid for row in result_df.orderBy("place").collect()] == [12, 13, 14]
