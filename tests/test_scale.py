"""Scalability tests covering data skew, task size limits, query plans and shared storage."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairwright.functions import text
from pairwright.operators import features, reduction
from pairwright.operators.ordering import with_running_total
from pairwright.operators.profiling import missing_values
from pairwright.operators.sampling import bounded_sample
from pairwright.operators.skew import salted_join, with_blocks
from pairwright.plans.catalogue import JOBS
from pairwright.plans.features import compute_pair_features
from pairwright.sources.storage import shared_folder, stage_table, write_new_file
from tests.support import assert_same_rows, get_executed_plan, collect_records


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and another third have a null key."""
    bucket = F.col("id") % 3
    return spark.range(90_000).withColumn(
        "key", F.when(bucket == 0, 0).when(bucket == 1, F.col("id"))
    )


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, no_broadcasts):
    lookup_df = spark.range(0, 90_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    unsalted_df = skewed.join(lookup_df, "key", "left")
    salted_df = salted_join(skewed, lookup_df, "key", spread_by="id", how="left")

    assert salted_df.count() == 90_000 and salted_df.subtract(unsalted_df).isEmpty()
    assert (
        largest_partition_share(salted_df) < 0.25 < largest_partition_share(unsalted_df)
    )


def test_blocks_limit_group_size(skewed):
    blocks_df = with_blocks(skewed.dropna(), "key", spread_by="id", block_rows=1000)
    sizes = (
        blocks_df.groupBy("key", "block")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert sizes[0] == 60_000 and sizes[1] < 1200


def test_running_total_distributes_group_across_partitions(spark, no_broadcasts):
    df = spark.range(50_000).withColumn("group", F.lit("only"))
    totals_df = with_running_total(df, ["group"], "id", F.col("id"))

    assert (
        totals_df.filter(
            "before = id * (id - 1) / 2 and total = 25000L * 49999"
        ).count()
        == 50_000
    )
    assert largest_partition_share(totals_df.filter("before >= 0")) < 0.6


def test_bounded_sample_fills_but_never_exceeds_limit(spark, skewed):
    first, second = (
        collect_records(bounded_sample(skewed.repartition(n), "id", 50)) for n in (1, 7)
    )
    assert len(first) == 50
    assert_same_rows(first, second)
    assert bounded_sample(spark.range(5), "id", 5).count() == 5
    assert (
        bounded_sample(skewed.withColumn("key", F.col("id") % 3000), "key", 100).count()
        == 90
    )


def test_staging_preserves_rows_and_session_config(spark, skewed):
    original_conf = spark.conf.getAll
    assert stage_table(skewed.groupBy("key").count()).count() == 30_002
    assert spark.conf.getAll == original_conf


def test_exact_split_is_materialised_once(spark, odd_dir, monkeypatch):
    df_class, calls = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: calls.append(df.columns) or checkpoint(df)
    )
    JOBS["split_random"](spark, odd_dir)
    assert calls == [["id", "is_duplicate"]]


def test_partition_sums_use_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr(reduction, "FAN_IN", 3)

    def summarise(batches):
        return np.array([1.0, sum(batch["id"].to_numpy().sum() for batch in batches)])

    df = spark.range(0, 100, numPartitions=20).filter("id >= 10")
    assert reduction.sum_over_partitions(df, summarise).tolist() == [20, 4905]


@pytest.mark.parametrize(
    "name, n_python_steps",
    [
        ("normalise_text", 0),
        ("raw_text_features", 0),
        ("mask_tokens", 0),
        ("pair_cosine", 0),
        ("preprocess_pairs", 1),
        ("word_frequency", 1),
        ("token_overlap_features", 1),
        ("fuzzy_features", 2),
        ("feature_class_means", 2),
    ],
)
def test_plans_minimise_python_udf_steps(spark, odd_dir, name, n_python_steps):
    plan = get_executed_plan(JOBS[name](spark, odd_dir))
    assert plan.count("ArrowEvalPython") == n_python_steps
    assert not any(
        node in plan for node in ("BatchEvalPython", "CartesianProduct", "NestedLoop")
    )


def test_unselected_features_are_pruned(spark, odd_dir):
    plan = get_executed_plan(
        compute_pair_features(spark, odd_dir).select("word_share", "freq_sum")
    )
    assert "EvalPython" not in plan


def test_question_counts_are_broadcast_to_avoid_shuffling_texts(
    spark, odd_dir, no_broadcasts
):
    plan = get_executed_plan(compute_pair_features(spark, odd_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_token_arrays_are_built_once_per_side(spark, odd_dir):
    plan = (
        compute_pair_features(spark, odd_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toJSON()
    )
    assert plan.count("ArrayFilter") == plan.count("RegExpExtractAll") == 2


def test_features_reuse_token_set_operations(spark, odd_dir):
    plan = (
        compute_pair_features(spark, odd_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toJSON()
    )
    # Raw words and content words each need a separate intersection.
    assert [
        plan.count(name) for name in ("ArrayIntersect", "ArrayExcept", "ArrayUnion")
    ] == [3, 2, 0]


def test_normalisation_skips_only_inapplicable_replacements(spark):
    texts = [f"A{contraction.upper()} b" for contraction, _ in text.EXPANSIONS] + [
        "2000000 3000",
        "100",
        "",
        None,
    ]
    fully_normalised = text.shorten_numbers(text.expand_contractions(F.lower("value")))
    expected_col = F.regexp_extract_all(fully_normalised, F.lit(r"\w+"), 0)
    df = spark.createDataFrame(texts, "string").select(
        text.normalised_tokens(F.col("value")), expected_col
    )
    assert all(actual == expected for actual, expected in df.collect())


@pytest.mark.parametrize("kind", ["float", "double"])
def test_detects_missing_vector_values_without_higher_order_functions(spark, kind):
    vectors = [
        [1.0, float("inf")],
        [],
        None,
        [1.0, None],
        [1.0, float("nan")],
        [None, float("nan")],
    ]
    counts_df = missing_values(
        spark.createDataFrame(zip(vectors), f"vector array<{kind}>")
    )
    assert counts_df.collect() == [
        ("vector", 4)
    ] and "lambdafunction" not in get_executed_plan(counts_df)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    assert "EqualTo(stage,validation)" in get_executed_plan(
        JOBS["best_checkpoints"](spark, odd_dir)
    )
    assert "question1" not in get_executed_plan(JOBS["pair_cosine"](spark, odd_dir))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("configured", [None, "hdfs:///shared"])
def test_local_session_uses_default_checkpoint_dir_only_if_unset(configured):
    calls = []
    context = SimpleNamespace(
        master="local", getCheckpointDir=lambda: None, setCheckpointDir=calls.append
    )
    shared_dir = shared_folder(
        SimpleNamespace(conf={"spark.checkpoint.dir": configured}, sparkContext=context)
    )
    assert shared_dir and calls == [configured or shared_dir]


def test_write_new_file_never_overwrites(spark, tmp_path):
    write_new_file(spark, str(tmp_path / "file"), b"first")
    with pytest.raises(FileExistsError):
        write_new_file(spark, str(tmp_path / "file"), b"second")
    assert (tmp_path / "file").read_bytes() == b"first"
