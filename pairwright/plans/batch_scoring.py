"""Jobs that train and save a model on the 37 lexical features and score newly delivered pairs with it."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.models.experiments import report_metrics
from pairwright.models.linear import fit_logistic_regression
from pairwright.models.scoring import (
    load_with_tables,
    save_model,
    score,
    with_standardisation,
)
from pairwright.operators.cleaning import filter_labelled, drop_null_texts
from pairwright.operators.features import (
    feature_array,
    side_counts,
    with_frequency_features,
    with_text_features,
)
from pairwright.operators.ordering import newest
from pairwright.operators.partitioning import (
    materialise_for_training,
    shuffle_parallelism,
    repartition_small_scan,
)
from pairwright.plans.features import compute_pair_features
from pairwright.sources.deliveries import PRECEDENCE, parse_deliveries, valid_records
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.storage import materialise
from pairwright.sources.tables import read_pairs, read_stop_words, read_table

_COUNT_TABLES = ("side1_counts", "side2_counts")


def train_pair_scorer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression on the standardised features of all labelled pairs, and score them.

    The model is saved as a new version in ``pair_scorer``, with its scaler and the question frequencies.
    """
    train = lexical_training_rows(spark, data_dir)
    model = with_standardisation(fit_logistic_regression)(train)
    counts = side_counts(drop_null_texts(read_pairs(spark, data_dir)))
    model_dir = OutputFolder(spark, output_dir).path("pair_scorer")
    save_model(spark, model, model_dir, dict(zip(_COUNT_TABLES, counts)))
    return score(model, train)


def score_delivered_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the pairs in ``pair_files`` whose id is new, and evaluate on the labelled ones.

    Takes the latest record per id and drops it if either text is null. If ``model_dir`` is set, loads the
    ``pair_scorer`` saved there without training, and raises if it is missing. Otherwise
    ``train_pair_scorer`` runs first. Writes ``scored_pairs`` and the ``metrics`` and ``classes`` reports.
    """
    output = OutputFolder(spark, output_dir)
    if model_dir is None:
        train_pair_scorer(spark, data_dir, output.location)
    model, counts = load_with_tables(
        spark, model_dir or output.path("pair_scorer"), _COUNT_TABLES
    )

    records = valid_records(
        parse_deliveries(
            repartition_small_scan(read_table(spark, data_dir, "pair_files"))
        )
    )
    new_records = newest(records, ["id"], PRECEDENCE).join(
        read_pairs(spark, data_dir), "id", "left_anti"
    )
    pairs = materialise(
        drop_null_texts(new_records).repartition(shuffle_parallelism(spark), "id")
    )
    frequencies = with_frequency_features(
        pairs.select("id", "qid1", "qid2"), counts
    ).drop("qid1", "qid2")
    features = with_text_features(pairs, read_stop_words(spark, data_dir)).join(
        frequencies, "id"
    )
    feature_vector = array_to_vector(feature_array()).alias("inputs")
    inputs = features.select("id", "file_id", "is_duplicate", feature_vector)

    scored = output.save_table("scored_pairs", score(model, inputs))
    report_metrics(
        "pair_scorer",
        filter_labelled(scored).withColumn("split", F.lit("delivered")),
        output,
    )
    return scored


def lexical_training_rows(
    spark: SparkSession, data_dir: str, shards: int | None = None
) -> DataFrame:
    """Return all labelled pairs, materialised for training, with their 37 features as ``inputs``."""
    features = filter_labelled(compute_pair_features(spark, data_dir))
    train = features.select(
        "id", "is_duplicate", array_to_vector(feature_array()).alias("inputs")
    )
    return materialise_for_training(train, "id", shards)
