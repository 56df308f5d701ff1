"""Jobs that show how the lexical features differ between duplicates and other pairs.

Each computes the features from the raw pairs, unless ``table_dir`` names a saved ``pair_features``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwright.operators import distributions
from pairwright.operators.cleaning import filter_labelled
from pairwright.operators.features import ANALYSED_FEATURES, FEATURES, MAP_FEATURES
from pairwright.operators.maps import with_principal_components
from pairwright.operators.partitioning import run_concurrently
from pairwright.operators.scaling import min_max_scale
from pairwright.operators.tsne import AXES, Tsne
from pairwright.plans.features import compute_pair_features, extract_pair_features
from pairwright.sources.outputs import OutputFolder
from pairwright.sources.storage import materialise


def feature_class_means(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Compare the mean of each of the 37 features between the classes, in a single pass."""
    return distributions.class_means(
        filter_labelled(_load_or_compute_features(spark, data_dir, table_dir)), FEATURES
    )


def feature_quantiles(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Give mean, extremes and exact quartiles per feature and class, as violin plots show them."""
    return distributions.exact_quartiles(
        filter_labelled(_load_or_compute_features(spark, data_dir, table_dir)),
        ANALYSED_FEATURES,
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Estimate the quartiles per feature and class with sketches of a fixed size."""
    rows = filter_labelled(_load_or_compute_features(spark, data_dir, table_dir))
    return distributions.approx_quartiles(rows, ANALYSED_FEATURES)


def feature_density(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Estimate the density of each feature per class at 200 points, from all rows."""
    return distributions.density_curves(
        filter_labelled(_load_or_compute_features(spark, data_dir, table_dir)),
        ANALYSED_FEATURES,
    )


def feature_histogram_kl(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Rank the features by how much their 50-bin histograms differ between the classes."""
    rows = filter_labelled(_load_or_compute_features(spark, data_dir, table_dir))
    return distributions.histogram_divergence(rows, ANALYSED_FEATURES)


def rank_features_kl(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Rank the features by the divergence of the classes' rows matched in id order, lowest first."""
    rows = filter_labelled(
        _materialised_features(spark, data_dir, table_dir, ANALYSED_FEATURES)
    )
    return distributions.matched_divergence(rows, ANALYSED_FEATURES)


def top_feature_correlation(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Correlate the five best features of ``rank_features_kl`` with each other, per class."""
    rows = filter_labelled(
        _materialised_features(spark, data_dir, table_dir, ANALYSED_FEATURES)
    )
    return _correlate_top_features(
        rows, distributions.matched_divergence(rows, ANALYSED_FEATURES)
    )


def minmax_scale_features(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Scale the fifteen features that maps of the pairs are drawn from to the range 0 to 1."""
    return min_max_scale(
        _materialised_features(spark, data_dir, table_dir, MAP_FEATURES), MAP_FEATURES
    )


def pair_feature_map(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    n_axes: int = 3,
    tsne: bool = False,
    perplexity: float = 30.0,
    iterations: int = 250,
) -> DataFrame:
    """Place every pair at ``x``, ``y`` and, with three axes, ``z`` by its scaled features.

    The axes are the principal ones. With ``tsne`` they are those of a t-SNE layout instead, which keeps
    close pairs together rather than distances.
    """
    scaled = minmax_scale_features(spark, data_dir, table_dir).withColumn(
        "vector", F.array(*MAP_FEATURES)
    )
    if tsne:
        layout = Tsne(perplexity, iterations, n_axes=n_axes).lay_out(
            scaled, "id", "vector"
        )
        return scaled.select("id", "is_duplicate").join(layout, "id")
    placed = with_principal_components(scaled, F.col("vector"), n_axes)
    axes = (
        F.get("components", index).alias(axis)
        for index, axis in enumerate(AXES[:n_axes])
    )
    return placed.select("id", "is_duplicate", *axes)


def analyse_saved_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save ``pair_features`` once, then run ``analyse_feature_table`` on it."""
    output = OutputFolder(spark, output_dir)
    extract_pair_features(spark, data_dir, output.location)
    return analyse_feature_table(spark, output.path("pair_features"), output.location)


def analyse_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Give both medians and both divergences of each feature in the table saved at ``data_dir``.

    No raw pair is read, and a missing table is an error. Also writes ``feature_quantiles``,
    ``feature_density``, ``top_feature_correlation`` and ``minmax_scale_features``.
    """
    output = OutputFolder(spark, output_dir)
    rows = filter_labelled(spark.read.parquet(data_dir))

    def save(job) -> DataFrame:
        return output.save_table(job.__name__, job(spark, data_dir, table_dir=data_dir))

    def keep(job) -> DataFrame:
        return materialise(job(spark, data_dir, table_dir=data_dir))

    quartiles = run_concurrently(
        spark, save, (feature_quantiles, feature_density, minmax_scale_features)
    )[0]
    matched, binned = run_concurrently(
        spark, keep, (rank_features_kl, feature_histogram_kl)
    )
    output.save_table("top_feature_correlation", _correlate_top_features(rows, matched))
    medians = quartiles.groupBy("feature").pivot("is_duplicate", [1, 0]).max("p50")
    return (
        medians.toDF("feature", "duplicate_median", "non_duplicate_median")
        .join(matched.select("feature", "kl", "kl_rank", "is_best"), "feature")
        .join(binned.toDF("feature", "histogram_kl", "histogram_rank"), "feature")
    )


def _load_or_compute_features(
    spark: SparkSession, data_dir: str, table_dir: str | None
) -> DataFrame:
    return (
        spark.read.parquet(table_dir)
        if table_dir
        else compute_pair_features(spark, data_dir)
    )


def _materialised_features(
    spark: SparkSession, data_dir: str, table_dir: str | None, names: tuple[str, ...]
) -> DataFrame:
    """Ids, labels and some features, in a form that is cheap to read several times."""
    rows = _load_or_compute_features(spark, data_dir, table_dir).select(
        "id", "is_duplicate", *names
    )
    return rows if table_dir else materialise(rows)


def _correlate_top_features(rows: DataFrame, ranking: DataFrame) -> DataFrame:
    return distributions.correlations(
        rows, [row.feature for row in ranking.filter("is_best").collect()]
    )
