"""Deterministic, size-limited sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED, uniform


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest seeded key hashes, or all rows if within the limit.

    Rows sharing a key are sampled together, so duplicate keys can make the sample smaller but never
    larger. The cutoff is computed from the key column alone and applied as a filter to avoid a shuffle.
    """
    if max_rows < 1:
        raise ValueError(f"a sample needs at least one row, not {max_rows}")
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    key_hash = uniform(seed, "sample", key)
    hashes_df = df.select(key_hash.alias("draw"))
    # The cutoff is almost certainly below this bound, so prefilter to avoid sending every task's top-k.
    upper_bound = min(1.0, (2 * max_rows + 100) / n_rows)
    candidates_df = (
        hashes_df.filter(F.col("draw") < upper_bound)
        .orderBy("draw")
        .limit(max_rows + 1)
    )
    n_candidates, cutoff = candidates_df.agg(F.count("*"), F.max("draw")).first()
    return df.filter(key_hash < (cutoff if n_candidates > max_rows else upper_bound))
