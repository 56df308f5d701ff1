"""Streaming jobs that process question pair classification requests.

Duplicate requests can arrive arbitrarily late, so deduplication uses no watermark. The state
store holds one small entry per request ID, partitioned across the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairwright.models.scoring import score
from pairwright.operators.embeddings import (
    filter_valid_embeddings,
    with_cosine_prediction,
)
from pairwright.operators.features import (
    feature_array,
    with_frequency_features,
    with_text_features,
)
from pairwright.operators.skew import HotKeys, join_both_sides, lookup_join
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.schemas import vector_width
from pairwright.sources.storage import cached
from pairwright.streaming.batches import BatchTable, start_batches

OUTCOMES = ("rejected", "unscored", "duplicate", "different")

_MICROSECONDS_PER_DAY = 86_400_000_000
_BYTES_PER_REQUEST = 128


def feature_table(output: OutputFolder) -> BatchTable:
    """Return the feature table that ``start_featuring`` appends to."""
    schema = "request_id bigint, features array<double>"
    return BatchTable(output.spark, output.path("request_features"), schema)


def verdict_table(output: OutputFolder) -> BatchTable:
    """Return the prediction table that ``start_classifying`` appends to."""
    schema = "request_id bigint, status string, probability double, prediction int"
    return BatchTable(output.spark, output.path("request_verdicts"), schema)


def daily_table(output: OutputFolder) -> BatchTable:
    """Return the table written by ``start_daily_counts``. Its latest batch holds the current totals."""
    count_schema = ", ".join(f"n_{name} bigint" for name in ("requests", *OUTCOMES))
    return BatchTable(
        output.spark,
        output.path("daily_verdicts"),
        f"request_date date, {count_schema}",
    )


def start_featuring(
    requests: DataFrame,
    side_counts: Sequence[DataFrame],
    stop_words: DataFrame,
    output: OutputFolder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Compute ``request_features`` for new requests and append them to ``feature_table``."""
    table = feature_table(output)

    def process_batch(new_requests: DataFrame, batch_no: int) -> None:
        table.write(batch_no, request_features(new_requests, side_counts, stop_words))

    return _start_on_new_requests(requests, process_batch, table, trigger_interval)


def start_classifying(
    requests: DataFrame,
    model: PipelineModel,
    side_counts: Sequence[DataFrame],
    stop_words: DataFrame,
    output: OutputFolder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``classify_requests`` on new requests and append the results to ``verdict_table``."""
    table = verdict_table(output)

    def process_batch(new_requests: DataFrame, batch_no: int) -> None:
        table.write(
            batch_no, classify_requests(new_requests, model, side_counts, stop_words)
        )

    return _start_on_new_requests(requests, process_batch, table, trigger_interval)


def start_daily_counts(
    requests: DataFrame,
    embeddings: DataFrame,
    output: OutputFolder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Add the ``daily_outcomes`` of new requests to ``daily_table``, including all late arrivals."""
    table = daily_table(output)

    def process_batch(new_requests: DataFrame, batch_no: int) -> None:
        table.add_counts(
            batch_no, daily_outcomes(new_requests, embeddings), ["request_date"]
        )

    return _start_on_new_requests(requests, process_batch, table, trigger_interval)


def request_features(
    requests: DataFrame, side_counts: Sequence[DataFrame], stop_words: DataFrame
) -> DataFrame:
    """Return ``request_id`` and ``features`` for requests where both questions are non-empty.

    Frequency features come from the labelled pairs, so requests are independent of each other.
    """
    valid_requests = requests.filter(_has_both_texts())
    keys = valid_requests.select("request_id", "qid1", "qid2")
    filtered_counts = [
        _filter_requested_keys(table, table.columns[0], keys) for table in side_counts
    ]
    frequencies = with_frequency_features(keys, filtered_counts, "request_id").drop(
        "qid1", "qid2"
    )
    features = with_text_features(valid_requests, stop_words, "request_id").join(
        frequencies, "request_id"
    )
    return features.select("request_id", feature_array())


def classify_requests(
    requests: DataFrame,
    model: PipelineModel,
    side_counts: Sequence[DataFrame],
    stop_words: DataFrame,
) -> DataFrame:
    """Return ``status``, ``probability`` and ``prediction`` for each request.

    Requests with a null or empty question are rejected and get a null probability and prediction.
    """
    inputs = request_features(requests, side_counts, stop_words).select(
        "request_id",
        F.lit("scored").alias("status"),
        array_to_vector("features").alias("inputs"),
    )
    rejected = requests.filter(~_has_both_texts()).select(
        "request_id", F.lit("rejected").alias("status")
    )
    return score(model, inputs).unionByName(rejected, allowMissingColumns=True)


def daily_outcomes(requests: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Count requests and their ``OUTCOMES`` per UTC ``request_date``, classifying by cosine similarity.

    ``embeddings`` is the raw table. Only rows referenced by the requests are validated and shuffled.
    """
    epoch_day = F.floor(F.unix_micros("requested_at") / _MICROSECONDS_PER_DAY).cast(
        "int"
    )
    keys = requests.select(
        "request_id",
        "qid1",
        "qid2",
        F.date_from_unix_date(epoch_day).alias("request_date"),
        _has_both_texts().alias("is_accepted"),
    )
    width = vector_width(requests.sparkSession, "embedding")
    valid_embeddings = filter_valid_embeddings(
        _filter_requested_keys(embeddings, "qid", keys), width
    )
    embedded = join_both_sides(
        keys, valid_embeddings, spread_by="request_id", how="left"
    )
    outcome = (
        F.when(~F.col("is_accepted"), "rejected")
        .when(F.col("prediction") == 1, "duplicate")
        .when(F.col("prediction") == 0, "different")
        .otherwise("unscored")
    )
    classified = with_cosine_prediction(embedded).withColumn("outcome", outcome)
    return classified.groupBy("request_date").agg(
        F.count("*").alias("n_requests"),
        *(F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in OUTCOMES),
    )


def _start_on_new_requests(
    requests: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: BatchTable,
    trigger_interval: str | None,
) -> StreamingQuery:
    def process_cached_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Cache the batch so that each action does not reload and update the state store.
        with cached(batch_df):
            # Force evaluation: a replayed batch may skip its write, but must still update the state.
            batch_df.count()
            process_batch(batch_df, batch_no)

    deduplicated = requests.mapInArrow(
        _drop_adjacent_duplicates, requests.schema
    ).dropDuplicates(["request_id"])
    return start_batches(
        deduplicated,
        process_cached_batch,
        f"{table.location}_progress",
        trigger_interval,
    )


def _drop_adjacent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``request_id`` to limit shuffle skew.

    Streaming deduplication has no map-side combine, so every copy of a request would go to one task.
    """
    for batch in batches:
        yield batch.take(
            np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
        )


def _has_both_texts() -> Column:
    return F.coalesce(
        (F.col("question1") != "") & (F.col("question2") != ""), F.lit(False)
    )


def _filter_requested_keys(
    table: DataFrame, join_key: str, requests: DataFrame
) -> DataFrame:
    """Semi-join a large table to the requested question IDs, so small batches avoid a full shuffle."""
    requested_keys = requests.select(
        F.explode(F.array("qid1", "qid2")).alias(join_key)
    ).distinct()
    table_bytes = requests.count() * _BYTES_PER_REQUEST
    return lookup_join(
        table,
        requested_keys,
        join_key,
        table_bytes=table_bytes,
        spread_by=join_key,
        how="left_semi",
        hot=HotKeys(),
    )
