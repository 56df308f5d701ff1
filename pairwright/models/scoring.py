"""Shared column settings, scoring, scaling and persistence for the classical models.

Every ``fit_*`` function takes training data with ``inputs`` and ``is_duplicate`` and returns a
``PipelineModel``. Its last stage outputs either a ``probability`` or a vector of class probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED, uniform
from pairwright.operators.scaling import fit_standardiser
from pairwright.sources.storage import (
    find_paths,
    join_path,
    timestamped_name,
    write_new_file,
)

Fit = Callable[..., PipelineModel]

# Column parameters for Spark ML estimators. Predictions are derived in ``score``.
ESTIMATOR_COLUMNS = {
    "featuresCol": "inputs",
    "labelCol": "is_duplicate",
    "predictionCol": "",
}
# Output column for the class probability vector of Spark ML models.
VOTES = "votes"

_SAVED_MARKER = "_SAVED"


def validate_and_count_rows(train: DataFrame) -> int:
    """Return the number of training rows, raising ``ValueError`` unless both classes are present."""
    n_rows, n_duplicate = train.agg(F.count("*"), F.sum("is_duplicate")).first()
    if n_duplicate in (None, 0, n_rows):
        raise ValueError("training needs both duplicates and non-duplicates")
    return n_rows


def with_standardisation(fit: Fit) -> Fit:
    """Wrap ``fit`` to standardise its inputs with the training mean and standard deviation."""

    def fit_standardised(train: DataFrame, **params) -> PipelineModel:
        standardiser = fit_standardiser(train, "inputs")
        model = fit(standardiser.transform(train), **params)
        return PipelineModel([*standardiser.stages, *model.stages])

    return fit_standardised


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace ``inputs`` with ``probability`` and ``prediction`` (1 if the probability exceeds 0.5).

    If the model outputs a ``margin``, it is retained and its sign determines the prediction instead.
    If the model outputs ``leaves``, that column is retained.
    """
    scored = model.transform(df)
    output_cols = [name for name in df.columns if name != "inputs"]
    if "margin" in scored.columns:
        prediction = (F.col("margin") > 0).cast("int").alias("prediction")
        return scored.select(*output_cols, "margin", "probability", prediction)
    if "leaves" in scored.columns:
        output_cols.append("leaves")
    if VOTES in scored.columns:
        scored = scored.withColumn("probability", F.get(vector_to_array(VOTES), 1))
    return _with_prediction(scored.select(*output_cols, "probability"))


def score_at_random(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Like ``score``, but assigns a uniform random probability as a baseline."""
    probability = uniform(seed, "baseline", "id")
    return _with_prediction(df.drop("inputs").withColumn("probability", probability))


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    model_dir: str,
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Save a new version of a model and its supporting ``tables``, then write a completion marker."""
    version_dir = join_path(model_dir, timestamped_name())
    model.save(version_dir)
    for name, df in (tables or {}).items():
        df.write.parquet(join_path(version_dir, "tables", name))
    write_new_file(spark, join_path(version_dir, _SAVED_MARKER), b"")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel | None:
    """Load the latest complete version written by ``save_model``, or return None if there is none."""
    version_dir = _find_latest_version(spark, model_dir)
    return version_dir and PipelineModel.load(version_dir)


def load_with_tables(
    spark: SparkSession, model_dir: str, names: Sequence[str]
) -> tuple[PipelineModel, list[DataFrame]]:
    """Load the latest complete version and the named tables saved with it. Raise if no version exists."""
    version_dir = _find_latest_version(spark, model_dir)
    if not version_dir:
        raise FileNotFoundError(f"no saved model in {model_dir}")
    return PipelineModel.load(version_dir), [
        spark.read.parquet(join_path(version_dir, "tables", n)) for n in names
    ]


def _find_latest_version(spark: SparkSession, model_dir: str) -> str | None:
    markers = find_paths(spark, join_path(model_dir, "*", _SAVED_MARKER))
    return markers[-1].removesuffix(f"/{_SAVED_MARKER}") if markers else None


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
