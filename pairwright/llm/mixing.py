"""Mix sources to target weights by Poisson replication, using only built-in Spark functions.

A source's repetition rate is its target size divided by its actual size. Each document's copy
count is drawn from a Poisson distribution with that mean, so the same rule downsamples large
sources and upsamples small ones. Draws come from a hash rather than a random number generator,
and the only aggregation by source is the one that computes its total size.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED, uniform
from pairwright.llm.expressions import let, prefix_scan, make_temporary_aliases
from pairwright.llm.repeats import with_shuffle_key, repeat
from pairwright.operators.partitioning import shuffle_parallelism
from pairwright.operators.skew import lookup_join
from pairwright.sources.storage import materialise

# Copies of a document beyond this limit are distributed to other tasks.
COPIES_PER_TASK = 256
CHARS_PER_PARTITION = 64 * 2**20


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample rows so that each ``source`` has its target share of characters, and shuffle the result.

    See ``repetition_rates`` for the shares. The result has the columns of ``docs``, then ``copy``
    (zero-based per document) and ``shuffle_key``, by which it is globally sorted. Input columns
    with these two names are replaced. The rows and their order depend on the seed and the data,
    not on partitioning.

    Each draw is a hash of ``doc_id`` and the full ``text``, either of which may be null, so duplicates
    on both get equal copy counts and tied keys. Rows are sampled independently only when their id is
    a hot key; see ``with_shuffle_key``. Empty input produces no rows.
    """
    rates = repetition_rates(docs, weights, temperature, epochs)
    expected_size = F.sum(F.col("size") * F.col("rate"))
    table_bytes = F.sum(200 + 20 * _half_range(F.col("rate")) + F.length(_source_key()))
    total_size, max_rate, table_bytes = rates.agg(
        expected_size, F.max("rate"), table_bytes
    ).first()
    cdf_tables = rates.select(
        _source_key().alias("source"), poisson_table(F.col("rate")).alias("table")
    )

    aliased_cols, restored_cols = make_temporary_aliases(
        docs.drop("copy", "shuffle_key").columns
    )
    keyed = with_shuffle_key(
        docs, [*aliased_cols, _source_key().alias("source")], seed, "document"
    )
    joined = lookup_join(
        keyed, cdf_tables, "source", table_bytes=table_bytes or 0, spread_by="draw"
    )
    n_copies = poisson_inverse_cdf(F.col("table"), uniform(seed, "copies", "draw"))
    exceeds_task_limit = (max_rate or 0) > COPIES_PER_TASK
    replicated = repeat(
        joined.withColumn("copies", n_copies),
        COPIES_PER_TASK,
        spread=exceeds_task_limit,
    )

    # The keys are uniform, so equal-width range partitions are balanced without a sampling pass.
    n_partitions = max(
        shuffle_parallelism(docs.sparkSession),
        math.ceil((total_size or 0) / CHARS_PER_PARTITION),
    )
    shuffled = (
        replicated.withColumn("shuffle_key", uniform(seed, "order", "draw", "copy"))
        .repartitionById(
            n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
    return shuffled.select(*restored_cols, "copy", "shuffle_key")


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size`` in characters, target ``share`` and repetition ``rate`` of each ``source``.

    Shares are proportional to ``weights``, normalised over the sources present; an unlisted source
    gets zero. Without weights, shares are proportional to ``size ** (1 / temperature)``: a temperature
    of 1 preserves the input distribution and higher values flatten it. The mix is ``epochs`` times the
    input size. Null is treated as its own source, and null or empty text counts as one character.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(not 0 <= value < math.inf for value in (weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    source_sizes = docs.groupBy("source").agg(
        F.sum(F.greatest(F.length("text"), F.lit(1))).alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature) if weights is None else _source_weight(weights)
    )
    weighted_sources = materialise(source_sizes.withColumn("weight", weight))
    total_size, total_weight = weighted_sources.agg(
        F.sum("size"), F.sum("weight")
    ).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return weighted_sources.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def poisson_table(rate: Column) -> Column:
    """Build a Poisson CDF table as a struct of ``first`` and ``cdf``, where ``cdf[i]`` is P(X <= first + i).

    Only counts within ten standard deviations of the mean are listed; the tail probability is below
    the resolution of a draw. Probabilities are computed from log ratios to avoid underflow at any rate.
    """
    min_count = F.greatest(F.floor(rate - _half_range(rate)), F.lit(0))
    counts = F.sequence(
        min_count, F.when(rate > 0, F.ceil(rate + _half_range(rate))).otherwise(0)
    )
    log_ratios = F.transform(
        counts, lambda k: F.when(k > min_count, F.log(rate / k)).otherwise(0.0)
    )
    prefix_sums = prefix_scan(
        F.transform(prefix_scan(log_ratios, operator.add), F.exp), operator.add
    )
    cdf = let(
        prefix_sums,
        lambda sums: F.transform(sums, lambda x: x / F.element_at(sums, -1)),
    )
    return F.struct(min_count.alias("first"), cdf.alias("cdf"))


def poisson_inverse_cdf(table: Column, draw: Column) -> Column:
    """Return the smallest count in a ``poisson_table`` whose CDF value is at least the uniform ``draw``."""
    probs_below_draw = let(
        draw, lambda value: F.filter(table["cdf"], lambda prob: prob < value)
    )
    return table["first"] + F.size(probs_below_draw)


def _half_range(rate: Column) -> Column:
    return 10 * F.sqrt(rate) + 12


def _source_key() -> Column:
    """Return a non-null join key that uniquely identifies the source."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    weights_by_key = {
        "" if name is None else f"={name}": float(weight)
        for name, weight in weights.items()
    }
    lookup = F.map_from_arrays(
        F.lit(list(weights_by_key)), F.lit(list(weights_by_key.values()))
    )
    return (
        F.coalesce(lookup[_source_key()], F.lit(0.0)) if weights_by_key else F.lit(0.0)
    )
