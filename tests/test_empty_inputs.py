"""Tests that empty input tables produce empty results, zero counts or a clear error."""

import pytest

from pairwright.plans.catalogue import JOBS
from pairwright.sources.schemas import SCHEMAS
from tests.support import collect_records, write_tables

EMPTY_INPUT_ROW_COUNTS = {
    "explore_pairs": 1,
    "pair_table_profile": 6,
    "approx_distinct_counts": 4,
    "contrastive_loss": 1,
    "split_balance": 4,
    "log_preprocessing": 6,
    "log_ingestion": 5,
    "log_run_metrics": 11,
}
KEY_COLUMNS = {
    "column_name",
    "measure",
    "split",
    "is_duplicate",
    "job",
    "run_id",
    "metric",
}
EXTERNAL_PATH_READERS = {
    "ingest_csv_folder",
    "import_pairs_csv",
    "load_csv_file",
    "salvage_csv_file",
    "analyse_feature_table",
    "update_question_index",
    "compact_run_metrics",
}


def needs_model(job_name):
    in_model_module = JOBS[job_name].__module__.endswith(
        ("_models", "batch_scoring", "encoding")
    )
    return (
        in_model_module and job_name != "random_baseline"
    ) or job_name == "stream_classify_requests"


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.mark.parametrize(
    "name", [n for n in JOBS if n not in EXTERNAL_PATH_READERS and not needs_model(n)]
)
def test_empty_tables_produce_no_rows_or_zero_counts(spark, empty_dir, name):
    rows = collect_records(JOBS[name](spark, empty_dir))

    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert not any(row[column] for row in rows for column in row.keys() - KEY_COLUMNS)


@pytest.mark.parametrize("name", ["extract_pair_features"])
def test_handles_empty_partitions(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        question_pairs=[(1, 5, 6, "a", "b", 0), (2, 5, 6, "a", "b", 0)],
        question_embeddings=[(5, [1.0] * 64), (6, [2.0] * 64)],
        stop_words=[],
    )
    assert len(collect_records(JOBS[name](spark, data_dir))) == 2


@pytest.mark.parametrize("name", ["train_from_feature_sheet", "linear_svm"])
def test_training_on_empty_tables_raises_clear_error(spark, empty_dir, name):
    with pytest.raises(ValueError, match="both duplicates and non-duplicates"):
        JOBS[name](spark, empty_dir)
