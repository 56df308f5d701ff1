"""Compare feature distributions between duplicate and non-duplicate pairs.

All functions take a labelled DataFrame and the names of numeric columns. Most pre-aggregate to
counts per distinct value; broadcast tables have one row per feature and class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwright.operators.ordering import with_row_number, with_running_total
from pairwright.operators.partitioning import shuffle_parallelism
from pairwright.sources.storage import materialise

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Added to values and probabilities to avoid log(0) in the KL divergence.
KL_EPSILON = 1e-10

_GROUP_KEYS = ("feature", "is_duplicate")
_MIN_DENSITY = 1e-12
_TAIL_BANDWIDTHS = 3


def class_means(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's class means and their difference in overall standard deviations."""
    value = F.col("value")
    label = F.col("is_duplicate")
    duplicate_mean = F.avg(F.when(label == 1, value))
    non_duplicate_mean = F.avg(F.when(label == 0, value))
    return (
        _unpivot_features(df, features)
        .groupBy("feature")
        .agg(
            duplicate_mean.alias("duplicate_mean"),
            non_duplicate_mean.alias("non_duplicate_mean"),
            F.try_divide(
                duplicate_mean - non_duplicate_mean, F.stddev_pop(value)
            ).alias("standardised_gap"),
        )
    )


def exact_quartiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, min, max and linearly interpolated quartiles per feature and class."""
    ranked = with_running_total(
        _value_counts(df, features), _GROUP_KEYS, "value", F.col("n")
    )

    def quantile(p: float) -> Column:
        position = p * (F.col("total") - 1)
        lower = F.max(F.when(F.col("before") <= F.floor(position), F.col("value")))
        upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col("value")))
        return lower + (upper - lower) * (position - F.floor(position))

    summary = ranked.groupBy(*_GROUP_KEYS, "total").agg(
        (F.sum(F.col("value") * F.col("n")) / F.col("total")).alias("mean_value"),
        F.min("value").alias("min_value"),
        *(quantile(p).alias(name) for name, p in QUARTILES.items()),
        F.max("value").alias("max_value"),
    )
    return summary.withColumnRenamed("total", "n")


def approx_quartiles(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles (within ``rank_error``) in one pass."""
    accuracy = math.ceil(1 / rank_error)
    summary = (
        _unpivot_features(df, features)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return summary.select(*_GROUP_KEYS, "n", "min_value", *quartiles, "max_value")


def density_curves(
    df: DataFrame, features: Sequence[str], smoothing: float = 1.0, n_points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel density per feature and class at ``n_points`` evenly spaced ``x`` values.

    The bandwidth is ``smoothing`` times Scott's rule. Constant features are omitted.
    """
    repartitioned = _value_counts(df, features).repartition(
        shuffle_parallelism(df.sparkSession), "value"
    )
    counts = materialise(repartitioned)
    value = F.col("value")
    n = F.col("n")
    total = F.col("total")
    means = counts.groupBy(*_GROUP_KEYS).agg(
        (F.sum(value * n) / F.sum(n)).alias("mean")
    )
    moments = (
        counts.join(F.broadcast(means), list(_GROUP_KEYS))
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum(n).alias("total"),
            F.sum(n * F.pow(value - F.col("mean"), 2)).alias("squares"),
            F.min(value).alias("lo"),
            F.max(value).alias("hi"),
        )
    )
    bandwidth = smoothing * F.sqrt(F.col("squares") / (total - 1)) * F.pow(total, -0.2)
    tail = _TAIL_BANDWIDTHS * bandwidth
    grids = moments.filter(F.col("lo") < F.col("hi")).select(
        *_GROUP_KEYS,
        "total",
        bandwidth.alias("h"),
        (F.col("lo") - tail).alias("start"),
        ((F.col("hi") - F.col("lo") + 2 * tail) / (n_points - 1)).alias("step"),
    )
    x = F.col("start") + F.col("point") * F.col("step")
    z = (x - value) / F.col("h")
    kernel = n * F.exp(-0.5 * z * z) / (total * F.col("h") * math.sqrt(2 * math.pi))
    density = F.when(F.sum(kernel) >= _MIN_DENSITY, F.sum(kernel)).otherwise(0.0)
    return (
        counts.join(F.broadcast(grids), list(_GROUP_KEYS))
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .groupBy(*_GROUP_KEYS, "point")
        .agg(F.max(x).alias("x"), density.alias("density"))
    )


def histogram_divergence(
    df: DataFrame, features: Sequence[str], bins: int = 50
) -> DataFrame:
    """Rank features by the Kullback-Leibler divergence ``kl`` of their class histograms, largest first."""
    counts = materialise(_value_counts(df, features))
    ranges = counts.groupBy("feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    position = F.try_divide(
        bins * (F.col("value") - F.col("lo")), F.col("hi") - F.col("lo")
    )
    # The small offset stops rounding error from putting a value on a bin edge into the lower bin.
    bin_index = F.least(F.lit(bins - 1), F.coalesce(F.floor(position + 1e-9), F.lit(0)))
    histograms = (
        counts.join(F.broadcast(ranges), "feature")
        .groupBy("feature", bin_index)
        .agg(
            F.sum(F.col("n") * F.col("is_duplicate")).alias("p"),
            F.sum(F.col("n") * (1 - F.col("is_duplicate"))).alias("q"),
        )
    )

    def normalise_counts(name: str) -> Column:
        frequency = F.try_divide(name, F.sum(name).over(Window.partitionBy("feature")))
        return ((frequency + KL_EPSILON) / (1 + bins * KL_EPSILON)).alias(name)

    # Bins that are empty in both classes have equal probabilities and contribute 0, so they need no row.
    divergences = (
        histograms.select("feature", normalise_counts("p"), normalise_counts("q"))
        .groupBy("feature")
        .agg(F.sum(F.col("p") * F.log(F.col("p") / F.col("q"))).alias("kl"))
        .dropna()
    )
    # Round so that equal divergences tie regardless of summation order.
    return with_row_number(
        divergences, F.round("kl", 12).desc(), "feature", place="kl_rank"
    )


def matched_divergence(
    df: DataFrame, features: Sequence[str], n_best: int = 5
) -> DataFrame:
    """Compute each feature's divergence ``kl`` between the two classes' values, aligned in ``id`` order.

    The smallest ranks first. This compares individual rows, so the result depends on the ids;
    ``histogram_divergence`` compares the distributions instead. ``df`` is scanned several times.
    """
    values = F.array(*features).cast("array<double>")
    ranks = with_running_total(df.select("id", "is_duplicate"), ["is_duplicate"], "id")
    ranked = df.withColumn("values", values).join(ranks, ["id", "is_duplicate"])
    duplicates, non_duplicates = (
        ranked.filter(F.col("is_duplicate") == label).select(
            "before", F.col("values").alias(name)
        )
        for label, name in ((1, "p"), (0, "q"))
    )
    matched = duplicates.join(non_duplicates, "before").select(
        F.posexplode("p").alias("index", "p"), "q"
    )
    p = F.col("p") + KL_EPSILON
    q = F.get("q", "index") + KL_EPSILON
    # The formula also normalises both sides to sum to 1, which saves a pass.
    kl = F.sum(p * F.log(p / q)) / F.sum(p) + F.log(F.sum(q) / F.sum(p))
    divergences = matched.groupBy("index").agg(
        F.count("*").alias("n_matched"), kl.alias("kl")
    )
    feature_scores = divergences.select(
        F.get(F.lit(list(features)), "index").alias("feature"),
        "n_matched",
        "kl",
        (1 / (F.col("kl") + KL_EPSILON)).alias("inverse_kl"),
    )
    ranked_features = with_row_number(feature_scores, "kl", "feature", place="kl_rank")
    return ranked_features.withColumn("is_best", F.col("kl_rank") <= n_best)


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations within each class; null if either feature is constant."""
    pair_stats = [
        F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            F.count("*").alias("n"),
            F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias(
                "correlation"
            ),
        )
        for a, b in combinations(sorted(features), 2)
    ]
    stats_type = (
        "array<struct<feature_a:string,feature_b:string,n:bigint,correlation:double>>"
    )
    per_class = df.groupBy("is_duplicate").agg(
        F.array(*pair_stats).cast(stats_type).alias("cells")
    )
    return per_class.select("is_duplicate", F.inline("cells"))


def _unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    values = [F.col(name).cast("double").alias(name) for name in features]
    return df.select("is_duplicate", *values).unpivot(
        "is_duplicate", None, "feature", "value"
    )


def _value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return (
        _unpivot_features(df, features)
        .groupBy(*_GROUP_KEYS, "value")
        .agg(F.count("*").alias("n"))
    )
