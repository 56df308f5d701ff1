"""Streaming results must match the batch result regardless of file arrival order or restarts."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.functions import array_to_vector

from pairwright.models.scoring import load_model, score
from pairwright.operators.features import FEATURES
from pairwright.plans import features, streams
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.storage import MARK_SUCCESS, shared_folder
from pairwright.sources.tables import read_table, stream_table
from pairwright.streaming import batches, deliveries, keyed_table
from pairwright.streaming.requests import (
    daily_outcomes,
    daily_table,
    start_daily_counts,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_column_arrays,
    load,
    get_executed_plan,
    collect_records,
    write_tables,
)


@pytest.fixture
def run_with_restarts(spark, odd_dir, tmp_path, monkeypatch):
    """Deliver a table as three shuffled files, one per run, with a crash in the second run."""
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 2)
    original_write = batches.BatchTable.write

    def write_and_crash(table, batch_id, df):
        original_write(table, batch_id, df)
        if batch_id >= 0:
            raise ConnectionError("made-up failure before the batch is committed")

    def run(job, table_name):
        data_dir = tmp_path / "data"
        output_dir = str(tmp_path / "out")
        source_dir = data_dir / f"{table_name}.parquet"
        source_dir.mkdir(parents=True)
        for path in Path(odd_dir).glob("*.parquet"):
            if path.name != source_dir.name:
                (data_dir / path.name).symlink_to(path)
        table = pq.read_table(Path(odd_dir, source_dir.name))
        indices = random.Random(8).sample(range(len(table)), len(table))
        for i in range(3):
            duplicates = indices[:2]
            pq.write_table(
                table.take(indices[i::3] + duplicates), source_dir / f"{i}.parquet"
            )
            if i == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(batches.BatchTable, "write", write_and_crash)
                    job(spark, str(data_dir), output_dir)
            result_df = job(spark, str(data_dir), output_dir)
        return result_df

    return run


def test_request_features_match_training_features(spark, data_dir, tmp_path):
    raw_requests = load(data_dir, "pair_requests")
    pairs = brute_force.pairs_with_texts(data_dir)
    requests = {
        row["request_id"]: row
        for row in raw_requests
        if row["question1"] and row["question2"]
    }
    pairs_dir = write_tables(
        tmp_path,
        question_pairs=[
            (key, 0, 0, r["question1"], r["question2"], 0)
            for key, r in requests.items()
        ],
        stop_words=[row.values() for row in load(data_dir, "stop_words")],
    )
    qid_counts = Counter(
        (side, pair[side]) for pair in pairs for side in ("qid1", "qid2")
    )
    expected = []
    for row in collect_records(features.compute_pair_features(spark, pairs_dir)):
        a, b = (
            qid_counts[side, requests[row["id"]][side]] for side in ("qid1", "qid2")
        )
        row |= {
            "freq_qid1": a,
            "freq_qid2": b,
            "freq_diff": abs(a - b),
            "freq_sum": a + b,
        }
        expected.append(
            {"request_id": row["id"], "features": [row[name] for name in FEATURES]}
        )

    assert_same_rows(streams.stream_request_features(spark, data_dir), expected)


def test_merge_keeps_latest_record_per_id(spark, data_dir):
    expected = {
        pair["id"]: pair | {"file_id": None}
        for pair in load(data_dir, "question_pairs")
    }
    for file in sorted(
        load(data_dir, "pair_files"), key=lambda f: (f["delivered_at"], f["file_id"])
    ):
        expected |= {
            record["id"]: record for record in brute_force.delivered_records(file)
        }

    assert_same_rows(
        streams.stream_merge_deliveries(spark, data_dir), list(expected.values())
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (streams.stream_request_features, "pair_requests"),
        (streams.stream_daily_verdicts, "pair_requests"),
        (streams.stream_confusion_counts, "model_logits"),
        (streams.stream_merge_deliveries, "pair_files"),
    ],
)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, odd_dir, run_with_restarts, job, table
):
    assert_same_rows(
        run_with_restarts(job, table), collect_records(job(spark, odd_dir))
    )


def test_each_request_is_classified_once_by_the_saved_model(
    spark, odd_dir, tmp_path, run_with_restarts
):
    result_df = run_with_restarts(streams.stream_classify_requests, "pair_requests")

    model = load_model(spark, str(tmp_path / "out" / "request_model"))
    input_df = streams.stream_request_features(spark, odd_dir).withColumn(
        "inputs", array_to_vector("features")
    )
    rejected = {"status": "rejected", "probability": None, "prediction": None}
    expected = {
        row["request_id"]: row | rejected for row in load(odd_dir, "pair_requests")
    }
    expected |= {
        row["request_id"]: row | {"status": "scored"}
        for row in collect_records(score(model, input_df))
    }
    assert_same_rows(result_df, list(expected.values()))


def test_similar_requests_get_higher_probabilities(spark, larger_dir):
    predictions_df = streams.stream_classify_requests(spark, larger_dir)
    scored = to_column_arrays(
        predictions_df.join(
            streams.stream_request_features(spark, larger_dir), "request_id"
        )
    )
    is_similar = scored["features"][:, FEATURES.index("jaccard")] > 0.5
    assert (
        scored["probability"][is_similar].mean()
        > scored["probability"][~is_similar].mean() + 0.2
    )


def test_running_query_picks_up_new_files(spark, odd_dir, tmp_path):
    source_dir = tmp_path / "pair_requests.parquet"
    output = OutputFolder(spark, str(tmp_path / "out"))
    source_dir.mkdir()
    table = pq.read_table(Path(odd_dir, source_dir.name))
    stream_df = stream_table(spark, str(tmp_path), "pair_requests")
    query = start_daily_counts(
        stream_df, read_table(spark, odd_dir, "question_embeddings"), output, "1 second"
    )
    try:
        for n_requests in (10, 25):
            staged_file = tmp_path / f"{n_requests}.parquet"
            pq.write_table(table.slice(0, n_requests), staged_file)
            (source_dir / staged_file.name).hardlink_to(staged_file)
            query.processAllAvailable()
            assert (
                to_column_arrays(daily_table(output).latest())["n_requests"].sum()
                == n_requests
            )
    finally:
        query.stop()


def test_deduplication_state_uses_rocksdb_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    streams.stream_daily_verdicts(spark, odd_dir, str(tmp_path))
    assert (
        "RocksDB"
        in (tmp_path / "daily_verdicts_progress" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_batches_commit_when_success_markers_are_disabled(spark, tmp_path, request):
    (config_key,) = MARK_SUCCESS
    request.addfinalizer(lambda: spark.conf.unset(config_key))
    spark.conf.set(config_key, "false")
    table = batches.BatchTable(spark, str(tmp_path), "id bigint")
    table.write(0, spark.range(3))
    assert table.read().count() == 3


def test_merge_quarantines_bad_records(spark, odd_dir, tmp_path):
    streams.stream_merge_deliveries(spark, odd_dir, str(tmp_path))
    assert (
        deliveries.quarantine_table(OutputFolder(spark, str(tmp_path))).read().count()
        == 9
    )


def test_uncommitted_batch_is_ignored_and_rewritten(spark, tmp_path):
    table = batches.BatchTable(spark, str(tmp_path), "id bigint")
    table.write(0, spark.range(3))
    uncommitted_dir = tmp_path / "batch-1" / "0"
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(spark.range(3, 4).toArrow(), uncommitted_dir / "half.parquet")
    assert table.read().count() == 3

    table.write(1, spark.range(3, 5))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]


def test_embeddings_are_filtered_by_broadcast_semi_join_before_shuffle(
    spark, odd_dir, no_broadcasts
):
    tables = (
        read_table(spark, odd_dir, name)
        for name in ("pair_requests", "question_embeddings")
    )
    nodes = get_executed_plan(daily_outcomes(*tables)).splitlines()
    scans = [
        i for i, node in enumerate(nodes) if "FileScan" in node and "embedding#" in node
    ]
    assert scans and all(
        "BroadcastHashJoin" in nodes[i - 2] and "LeftSemi" in nodes[i - 2]
        for i in scans
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_daily_verdicts,
        streams.stream_confusion_counts,
        streams.stream_merge_deliveries,
    ],
)
def test_batches_clean_up_rdd_checkpoints_and_cache(spark, odd_dir, tmp_path, job):
    existing_checkpoints = set(Path(shared_folder(spark)).glob("*/rdd-*"))
    job(spark, odd_dir, str(tmp_path))
    assert set(Path(shared_folder(spark)).glob("*/rdd-*")) <= existing_checkpoints
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_snapshot_rewrites_only_changed_buckets_and_deletes_only_own_superseded_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 1)
    monkeypatch.setattr(keyed_table, "N_BUCKETS", 4)

    def open_table(**options):
        return keyed_table.KeyedTable(
            spark,
            str(tmp_path),
            "id bigint, version int",
            ["id"],
            ["version"],
            **options,
        )

    def create_df(condition, version):
        return (
            spark.range(400).filter(condition).selectExpr("id", f"{version} as version")
        )

    def list_partitions(batch_id):
        return sorted(
            path.name
            for path in tmp_path.glob(f"snapshots/batch-{batch_id}/*/bucket=*")
        )

    open_table().initialise(create_df("true", 0))
    table = open_table(drop_superseded=True)
    in_bucket_2 = "pmod(xxhash64(id), 4) = 2"
    table.upsert(0, create_df("id < 3", 9))
    assert list_partitions(0) == ["bucket=-1"]
    for batch_id in (1, 2, 3):
        table.upsert(batch_id, create_df(in_bucket_2, batch_id))

    assert [list_partitions(batch_id) for batch_id in range(4)] == [
        [],
        [],
        *[["bucket=-1", "bucket=2"]] * 2,
    ]
    assert len(list_partitions(-1)) == 4
    assert_same_rows(
        open_table().current(),
        collect_records(create_df("true", f"if(id < 3, 9, if({in_bucket_2}, 3, 0))")),
    )
    replayed_df = open_table().lookup(
        create_df(f"id >= 3 and {in_bucket_2}", 0), before=3
    )
    assert {row.version for row in replayed_df.collect()} == {2}
