"""Deterministic pseudorandom values.

Each value is a hash of the seed, a purpose label and the row key. Unlike ``rand()``, it does not
depend on row order or partitioning, so task retries and reruns produce the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return a uniform signed 64-bit integer. Distinct values of a single bigint key never collide."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *key_cols)


def uniform(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return a uniform double in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(random_bits(seed, purpose, *key_cols), 12) + 0.5
    ) / float(2**52)
