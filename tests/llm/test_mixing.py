import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pairwright.llm import jobs, mixing
from pairwright.llm.mixing import (
    mix_sources,
    poisson_inverse_cdf,
    poisson_table,
    repetition_rates,
)
from pairwright.operators import skew
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    has_no_python_udfs,
)
from tests.support import group_rows, load, collect_records


@pytest.fixture(scope="module")
def skewed(spark):
    """Return equal-length documents skewed by source: 8,000 web, 1,000 books and 1,000 null."""
    source = F.when(F.col("id") < 8000, "web").when(F.col("id") < 9000, "books")
    return spark.range(10_000).select(
        F.col("id").alias("doc_id"),
        F.lit("0123456789").alias("text"),
        source.alias("source"),
    )


def get_rates_by_source(docs, **kwargs):
    return {
        row["source"]: row["rate"]
        for row in collect_records(repetition_rates(docs, **kwargs))
    }


def quantile(rate, probability):
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        for k in range(int(1.5 * rate) + 50)
    ]
    return int(np.searchsorted(np.cumsum(pmf), probability))


def reference_xxhash64(namespace, *values):
    """Reproduce Spark's xxhash64, which uses the running hash as the seed for each value."""
    digest = 42
    for value in (f"{namespace}:42", *(value for value in values if value is not None)):
        encoded = (
            value.encode()
            if isinstance(value, str)
            else (value % 2**64).to_bytes(8, "little")
        )
        digest = xxhash.xxh64_intdigest(encoded, digest)
    return digest


def test_job_matches_reference_rows_and_order(spark, sample_dir):
    docs, sizes, expected = load(sample_dir, "documents"), Counter(), []
    for doc in docs:
        sizes[doc["source"]] += len(doc["text"] or " ")
    for doc in docs:
        rate = (
            sizes.total()
            / sum(map(math.sqrt, sizes.values()))
            / math.sqrt(sizes[doc["source"]])
        )
        doc_hash = reference_xxhash64("document", doc["doc_id"], doc["text"])
        copies = range(quantile(rate, reference_xxhash64("copies", doc_hash) / 2**64))
        expected += [
            (reference_xxhash64("order", doc_hash, copy), doc | {"copy": copy})
            for copy in copies
        ]
    actual = collect_records(jobs.mix_documents(spark, sample_dir).drop("shuffle_key"))
    assert actual == [row for _, row in sorted(expected)]


def test_poisson_inverse_cdf_matches_reference_quantiles(spark):
    cases = [
        (rate, probability)
        for rate in (1e-9, 0.3, 1.0, 7.5, 900.0, 50_000.0)
        for probability in (1e-7, 0.1, 0.5, 0.9, 1 - 1e-7)
    ]

    df = spark.createDataFrame([*cases, (0.0, 1 - 1e-16)], "rate double, draw double")
    actual = df.select(
        poisson_inverse_cdf(poisson_table(F.col("rate")), F.col("draw"))
    ).collect()
    assert [count for (count,) in actual] == [*(quantile(*case) for case in cases), 0]


def test_repetition_rates_scale_sources_to_target_proportions(skewed):
    weights = {"web": 2, "books": 1, None: 1, "absent": 5}
    assert get_rates_by_source(skewed, weights=weights) == pytest.approx(
        {"web": 0.625, "books": 2.5, None: 2.5}
    )
    assert get_rates_by_source(
        skewed, weights={"books": 1}, epochs=0.5
    ) == pytest.approx({"web": 0, "books": 5, None: 0})
    assert get_rates_by_source(skewed, temperature=1) == pytest.approx(
        {"web": 1, "books": 1, None: 1}
    )
    assert get_rates_by_source(skewed, temperature=3) == pytest.approx(
        get_rates_by_source(skewed, weights=weights)
    )
    with pytest.raises(ValueError, match="not negative"):
        get_rates_by_source(skewed, weights={"web": -1})


def test_copy_counts_are_poisson_and_rows_are_shuffled_uniformly(skewed):
    rows = collect_records(
        mix_sources(skewed, {"web": 2, "books": 1, None: 1}).withColumn(
            "task", F.spark_partition_id()
        )
    )
    counts = np.bincount([row["doc_id"] for row in rows], minlength=10_000)

    for group_counts, rate in ((counts[:8000], 0.625), (counts[8000:], 2.5)):
        assert (group_counts.mean(), group_counts.var()) == pytest.approx(
            (rate, rate), rel=0.08
        )
    assert all(
        sorted(row["copy"] for row in copies) == list(range(len(copies)))
        for copies in group_rows(rows, "doc_id").values()
    )
    assert rows == sorted(rows, key=lambda row: row["shuffle_key"])
    assert np.mean([row["source"] == "web" for row in rows[:1000]]) == pytest.approx(
        0.5, abs=0.06
    )
    partition_sizes = Counter(row["task"] for row in rows)
    assert max(partition_sizes.values()) < 1.3 * len(rows) / len(partition_sizes)


def test_result_depends_on_seed_but_not_on_execution_plan(skewed, monkeypatch):
    expected = collect_records(mix_sources(skewed))
    assert collect_records(mix_sources(skewed, seed=1)) != expected

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 100)
    monkeypatch.setattr(mixing, "COPIES_PER_TASK", 2)
    assert collect_records(mix_sources(skewed.repartition(3))) == expected


def test_hot_key_is_balanced_across_partitions_and_keeps_its_proportion(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 100)
    hot_key_df = spark.range(5000).selectExpr(
        "null", "'0123456789'", "'flood'", "map('kind', id % 2)"
    )
    docs = skewed.withColumn("copies", F.expr("map('kind', 2L)")).union(hot_key_df)
    rows = collect_records(
        mix_sources(docs, temperature=1).withColumn("task", F.spark_partition_id())
    )

    kind_counts = Counter(
        dict(row["copies"])["kind"] for row in rows if row["doc_id"] is None
    )
    assert kind_counts == pytest.approx({0: 2500, 1: 2500}, rel=0.08)
    partition_sizes = Counter(row.pop("task") for row in rows)
    assert max(partition_sizes.values()) < 1.3 * len(rows) / len(partition_sizes)
    assert collect_records(mix_sources(docs.repartition(3), temperature=1)) == rows


def test_small_source_is_upsampled_to_match_its_weight(spark):
    docs = create_documents_df(
        spark, [(1, "a" * 99_999, None, "large", None), (2, "b", None, "tiny", None)]
    )
    assert mix_sources(docs, {"large": 1, "tiny": 1}).filter(
        "doc_id = 2"
    ).count() == pytest.approx(50_000, rel=0.02)


def test_edge_case_documents_are_repeated_with_all_columns(odd_docs):
    rows = collect_records(
        mix_sources(
            odd_docs.withColumn("copy", F.lit("replaced")), temperature=1, epochs=12
        )
    )
    counts = Counter(tuple(row.values())[:-2] for row in rows if row["copy"] == 0)

    assert counts == Counter(tuple(row.values()) for row in collect_records(odd_docs))
    assert preserves_conflicting_columns(rows)


def test_empty_input_or_weights_return_no_rows(no_docs, skewed):
    assert mix_sources(no_docs).isEmpty() and mix_sources(skewed, {}).isEmpty()


def test_job_preserves_corpus_size_and_uses_no_python_udfs(spark, larger_dir):
    mixed_df = jobs.mix_documents(spark, larger_dir)
    assert has_no_python_udfs(mixed_df)
    assert mixed_df.count() == pytest.approx(
        len(load(larger_dir, "documents")), rel=0.1
    )
