"""Feature store tests. The pairs and CSV batches defined here are synthetic."""

import shutil
from datetime import timedelta

import pytest

from pairwright.operators import feature_store
from pairwright.operators.feature_store import FeatureStore
from pairwright.operators.features import feature_array
from pairwright.operators.splits import with_stable_split
from pairwright.plans import features
from pairwright.sources.bucketed import write_bucketed
from tests import brute_force
from tests.odd_tables import CSV_HEADER, START_TIME
from tests.support import (
    assert_same_rows,
    load,
    get_executed_plan,
    collect_records,
    read_report,
    write_tables,
)

PAIRS = [
    (n, 100 + n % 3, 200 + n, f"How far is town {n}?", f"Where is town {n}?", n % 2)
    for n in range(60)
]
PAIRS += [(60, 100, 260, None, "Where?", 0), (61, 100, 261, "How?", "Why?", None)]
CSV_BATCHES = [
    "1,101,201,An early text,that is corrected back,1\n5,102,205,An early text,of a pair that goes,1",
    "0,100,200,How far is town 0?,Where is town 0?,1\n2,100,202,How far is town 2?,Where is town 2?,0\n"
    "3,100,203,How far is TOWN 3?,Where is town 3?,1\n60,100,260,Now with a text,Where?,0\n"
    "61,100,261,How?,Why?,\n70,101,270,Brand new,and unlabelled,\n"
    "71,101,271,,never complete,1\nbad,1,2,a,b,0",
    "1,101,201,How far is town 1?,Where is town 1?,1\n5,102,205,,lost a text,1",
]
PAIR_FILES = [
    (
        n,
        "pairs.csv",
        START_TIME + timedelta(days=n),
        "UTF-8",
        CSV_HEADER + b"\n" + text.encode(),
    )
    for n, text in enumerate(CSV_BATCHES)
]


def recompute_features(spark, data_dir, work_dir):
    initial = {pair["id"]: pair for pair in brute_force.pairs_with_texts(data_dir)}
    files = sorted(
        load(data_dir, "pair_files"),
        key=lambda file: (file["delivered_at"], file["file_id"]),
    )
    updates = (
        record for file in files for record in brute_force.delivered_records(file)
    )
    current = initial | {
        record["id"]: dict([*record.items()][1:]) for record in updates
    }
    tables = {
        "question_pairs": current.values(),
        "stop_words": load(data_dir, "stop_words"),
    }
    write_tables(
        work_dir,
        **{
            name: [tuple(row.values()) for row in rows] for name, rows in tables.items()
        },
    )

    status_by_id = {
        key: "kept" if pair == current[key] else "changed"
        for key, pair in initial.items()
    }
    df = with_stable_split(features.compute_pair_features(spark, str(work_dir))).select(
        "*", feature_array()
    )
    return [
        row | {"status": status_by_id.get(row["id"], "new")}
        for row in collect_records(df)
    ]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("store")
    write_tables(
        base_dir, question_pairs=PAIRS, pair_files=PAIR_FILES, stop_words=[("is",)]
    )
    return base_dir, collect_records(
        features.refresh_feature_store(spark, str(base_dir), str(base_dir))
    )


def test_refresh_matches_full_recompute_but_processes_only_new_texts(
    spark, refreshed, tmp_path
):
    base_dir, rows = refreshed
    assert_same_rows(rows, recompute_features(spark, base_dir, tmp_path))
    upserted = {row["id"]: row["status"] for row in rows if row["status"] != "kept"}
    assert upserted == {0: "changed", 2: "changed", 3: "changed", 60: "new", 70: "new"}
    report = read_report(base_dir, "store_refresh")[0]
    assert (report["n_updated"], report["n_recomputed"], report["n_removed"]) == (
        9,
        3,
        1,
    )


def test_refresh_handles_edge_case_pairs_and_files(spark, odd_dir, tmp_path):
    expected = recompute_features(spark, odd_dir, tmp_path)
    assert_same_rows(features.refresh_feature_store(spark, odd_dir), expected)


def test_replaying_batches_writes_no_new_version(spark, refreshed):
    base_dir, rows = refreshed
    assert_same_rows(
        features.refresh_feature_store(spark, str(base_dir), str(base_dir)), rows
    )
    assert len([*(base_dir / "feature_store").iterdir()]) == 2


def test_refresh_tolerates_late_files_and_failed_write_without_shuffling_stored_rows(
    spark, refreshed, tmp_path, monkeypatch, no_broadcasts
):
    base_dir, rows = refreshed
    first_version = min((base_dir / "feature_store").iterdir())
    plans = []
    shutil.copytree(first_version, tmp_path / "store" / first_version.name)

    def refresh(files):
        write_tables(tmp_path, pair_files=files, stop_words=[("is",)])
        return features.refresh_feature_store(
            spark, str(tmp_path), store_dir=str(tmp_path / "store")
        )

    def fail_after_partial_write(merged_df, *args, **kwargs):
        plans.append(get_executed_plan(merged_df))
        write_bucketed(merged_df.limit(1), *args, **kwargs)
        raise ConnectionError("made-up failure before the version is published")

    refresh(PAIR_FILES[2:])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(feature_store, "write_bucketed", fail_after_partial_write)
        refresh(PAIR_FILES[:2])
    assert_same_rows(refresh(PAIR_FILES[:2]), rows)
    store_plan = plans[0][plans[0].rindex("+- Sort") :]
    assert (
        "Bucketed: true" in store_plan
        and "Exchange" not in store_plan
        and "Python" not in store_plan
    )


def test_small_batches_write_only_deltas_and_match_full_recompute(
    spark, refreshed, tmp_path
):
    first_version = min((refreshed[0] / "feature_store").iterdir())
    store_dir = tmp_path / "store"
    shutil.copytree(first_version, store_dir / first_version.name)
    # Reinsert deleted pair 5, relabel already updated pair 3, change the qids of pair 7, delete pair 60.
    next_batch = (
        b"\n5,102,205,How far is town 5?,Where is town 5?,1\n3,100,203,How far is TOWN 3?,Where is town 3?,0"
        b"\n7,999,204,How far is town 7?,Where is town 7?,1\n60,100,260,,Where?,0"
    )
    all_files = [
        *PAIR_FILES,
        (
            9,
            "later.csv",
            START_TIME + timedelta(days=9),
            "UTF-8",
            CSV_HEADER + next_batch,
        ),
    ]
    for files in (PAIR_FILES, all_files):
        write_tables(
            tmp_path, question_pairs=PAIRS, pair_files=files, stop_words=[("is",)]
        )
        result_df = features.refresh_feature_store(
            spark, str(tmp_path), str(tmp_path), str(store_dir), 0.5
        )

    (tmp_path / "afresh").mkdir()
    assert_same_rows(
        result_df, recompute_features(spark, tmp_path, tmp_path / "afresh")
    )
    assert [
        report["n_recomputed"] for report in read_report(tmp_path, "store_refresh")
    ] == [3, 1]
    assert len([*store_dir.glob("*/pairs")]) == 1
    assert spark.read.parquet(str(max(store_dir.iterdir()) / "rows")).count() == 10
    plan = get_executed_plan(result_df.filter("split = 'test'"))
    assert plan.count("PartitionFilters: [isnotnull(split") == 2
    assert plan.count("Exchange") == plan.count("BroadcastExchange")


def test_split_filter_prunes_other_partitions(spark, refreshed, tmp_path):
    base_dir, rows = refreshed
    shutil.copytree(base_dir / "feature_store", tmp_path / "a copy")
    for path in (tmp_path / "a copy").rglob("split=train/*.parquet"):
        path.write_bytes(b"damaged on purpose")
    test_df = (
        FeatureStore(spark, str(tmp_path / "a copy")).read().filter("split = 'test'")
    )
    expected_ids = {row["id"] for row in rows if row["split"] == "test"}
    assert expected_ids and {row.id for row in test_df.collect()} == expected_ids


def test_identically_bucketed_tables_join_without_shuffle(
    spark, refreshed, tmp_path, no_broadcasts
):
    store_df = FeatureStore(spark, str(refreshed[0] / "feature_store")).read()
    scores_df = write_bucketed(
        spark.range(100).selectExpr("id", "id / 100 AS score"), str(tmp_path), 8
    )
    joined_df = store_df.join(scores_df, "id")
    assert len(joined_df.collect()) == len(
        refreshed[1]
    ) and "Exchange" not in get_executed_plan(joined_df)


def test_bucketed_final_features_prunes_partitions_and_avoids_shuffle(
    spark, odd_dir, no_broadcasts
):
    joined_df = features.bucketed_final_features(
        spark, odd_dir, n_buckets=3, split="test"
    )
    expected_df = with_stable_split(
        features.build_final_features(spark, odd_dir)
    ).filter("split = 'test'")
    plan = get_executed_plan(joined_df)
    assert (
        "Exchange" not in plan and plan.count("PartitionFilters: [isnotnull(split") == 2
    )
    assert_same_rows(joined_df, collect_records(expected_df))


def test_missing_store_raises(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        features.refresh_feature_store(spark, odd_dir, store_dir=str(tmp_path))


def test_bucket_size_stays_bounded_as_pair_count_grows(spark, tmp_path, monkeypatch):
    bucket_counts = []
    monkeypatch.setattr(
        feature_store.features, "pair_features", lambda pairs, *_, **__: pairs
    )
    monkeypatch.setattr(
        FeatureStore, "_save", lambda *args: bucket_counts.append(args[-1])
    )
    for n_pairs in (4_000_000, 24_000_000):
        pairs_df = spark.range(n_pairs).selectExpr(
            "id", "'How?' AS question1", "'Why?' AS question2"
        )
        FeatureStore(spark, str(tmp_path)).create(pairs_df, None)
        assert n_pairs / bucket_counts[-1] <= 250_000
