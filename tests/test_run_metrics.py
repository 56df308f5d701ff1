from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pairwright.plans import run_metrics, text, training_runs
from pairwright.sources.metrics_table import Counters, MetricsTable
from pairwright.sources.outputs import OutputFolder
from pairwright.streaming.deliveries import record_table
from tests import brute_force
from tests.support import assert_same_rows, load, collect_records


def build_metric_rows(job, run_id, metrics):
    return [
        {"job": job, "run_id": run_id, "metric": name, "value": value}
        for name, value in metrics.items()
    ]


def label_counts(rows):
    labels = Counter(row["is_duplicate"] for row in rows)
    class_counts = {
        "n_duplicate": labels[1],
        "n_non_duplicate": labels[0],
        "n_unlabelled": labels[None],
    }
    return {"n_written": len(rows), **class_counts}


def expected_ingest_results(data_dir):
    files = load(data_dir, "pair_files")
    valid_records = [
        record for file in files for record in brute_force.delivered_records(file)
    ]
    return valid_records, build_metric_rows(
        "ingest", "1", {"n_read": len(files), **label_counts(valid_records)}
    )


def test_jobs_log_to_shared_metrics_table_idempotently(spark, odd_dir, tmp_path):
    n_read = len(load(odd_dir, "question_pairs"))
    valid_pairs = brute_force.pairs_with_texts(odd_dir)
    counts = {
        "n_read": n_read,
        "n_dropped": n_read - len(valid_pairs),
        **label_counts(valid_pairs),
    }
    expected = (
        build_metric_rows("preprocess", "1", counts)
        + expected_ingest_results(odd_dir)[1]
    )
    for row in collect_records(training_runs.evaluate_checkpoints(spark, odd_dir)):
        expected += build_metric_rows(
            "evaluate", f"{row.pop('run_name')}/{row.pop('epoch_no')}", row
        )
    assert any(row["value"] is None for row in expected)

    assert_same_rows(
        run_metrics.log_run_metrics(spark, odd_dir, str(tmp_path)), expected
    )
    written_rows = pq.read_table(tmp_path / "preprocessed_pairs").to_pylist()
    assert_same_rows(text.preprocess_pairs(spark, odd_dir), written_rows)

    files = set((tmp_path / "run_metrics").rglob("*"))
    assert_same_rows(
        run_metrics.log_run_metrics(spark, odd_dir, str(tmp_path)), expected
    )
    assert set((tmp_path / "run_metrics").rglob("*")) == files


def test_stream_counts_rows_exactly_once_on_failure_before_or_after_logging(
    spark, odd_dir, tmp_path, monkeypatch
):
    files = pq.read_table(f"{odd_dir}/pair_files.parquet")
    original_log = MetricsTable.log
    landing_dir = tmp_path / "pair_files.parquet"
    landing_dir.mkdir()

    def failing_log(table, job, run_id, values, batch_no=-1):
        if batch_no != 0:
            original_log(table, job, run_id, values, batch_no)
        if batch_no >= 0:
            raise ConnectionError("made-up failure before the batch is committed")

    for i, batch in enumerate((files[4:], files[:4])):
        pq.write_table(batch, landing_dir / f"{i}.parquet")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(MetricsTable, "log", failing_log)
            run_metrics.log_ingestion(spark, str(tmp_path), str(tmp_path))
        totals_df = run_metrics.log_ingestion(spark, str(tmp_path), str(tmp_path))

    valid_records, expected = expected_ingest_results(odd_dir)
    assert_same_rows(totals_df, expected)
    assert_same_rows(
        record_table(OutputFolder(spark, str(tmp_path)), "1").read(), valid_records
    )


def test_counters_are_collected_during_write_in_single_pass(spark, tmp_path):
    counters = Counters()
    n_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            n_scanned.add(len(batch))
            yield batch

    source_df = counters.watch(
        spark.range(100).mapInArrow(count_scanned_rows, "id long"), n_read=F.count("*")
    )
    counters.watch(source_df.filter("id < 30"), n_written=F.count("*")).write.parquet(
        str(tmp_path / "rows")
    )
    assert (
        counters.values() == {"n_read": 100, "n_written": 30} and n_scanned.value == 100
    )


def test_compaction_preserves_all_entries_including_concurrent_write(
    spark, tmp_path, monkeypatch
):
    table = MetricsTable(spark, str(tmp_path))
    latest_period = MetricsTable._latest_period
    for batch_no in range(3):
        table.log("ingest", "1", {"n": 10**batch_no, "missing": None}, batch_no)
    original_entries = set(table.entries().collect())

    def get_period_then_compact(table, folder):
        """Run a full compaction after the writer selects its period but before it writes."""
        monkeypatch.undo()
        period = latest_period(table, folder)
        table.compact()
        assert (
            set(table.entries().collect()) == original_entries
            and len(table.entries().inputFiles()) == 1
        )
        return period

    monkeypatch.setattr(MetricsTable, "_latest_period", get_period_then_compact)
    table.log("ingest", "1", {"n": 1000}, 3)
    table.log("ingest", "1", {"n": 7}, 0)
    assert table.has("ingest", "1", 0) and len(table.entries().inputFiles()) == 2

    totals_df = run_metrics.compact_run_metrics(spark, str(tmp_path))
    assert_same_rows(
        totals_df, build_metric_rows("ingest", "1", {"n": 1111, "missing": None})
    )
    assert len(totals_df.inputFiles()) == 1


def test_interrupted_compaction_loses_no_data(spark, tmp_path, monkeypatch):
    def failing_read(*args):
        raise ConnectionError("made-up failure after the next period was opened")

    table = MetricsTable(spark, str(tmp_path))
    for batch_no in range(2):
        table.log("ingest", "1", {"n": 1}, batch_no)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MetricsTable, "_read", failing_read)
        table.compact()
    table.log("ingest", "1", {"n": 1}, 2)
    assert_same_rows(table.totals(), build_metric_rows("ingest", "1", {"n": 3}))


def test_bulk_logging_preserves_existing_runs_and_first_concurrent_writer_wins(
    spark, tmp_path, monkeypatch
):
    table = MetricsTable(spark, str(tmp_path))
    for n_runs, value in ((6_000, 1), (8_000, 2)):
        table.log_runs(
            "a",
            spark.range(n_runs).selectExpr(
                "string(id) AS run_id", f"{value} AS x", "0 AS y"
            ),
        )
    assert table.totals().agg(F.count("*"), F.sum("value")).first() == (
        16_000,
        6_000 + 2 * 2_000,
    )

    monkeypatch.setattr(MetricsTable, "has", lambda *args: False)
    for value in (1, 2):
        table.log("b/*", "../{x}", {"n": value})
    (entry,) = table.entries("b/*").collect()
    assert (entry.run_id, entry.value) == ("../{x}", 1) and entry.logged_at
