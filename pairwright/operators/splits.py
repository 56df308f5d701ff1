"""Assign reproducible random splits and folds with exact sizes, without a global sort.

Each id gets a seeded 64-bit hash. A few histogram passes find the hash boundaries between splits.
Rows are then assigned by comparing their hash to those boundaries, which needs no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED, random_bits, uniform
from pairwright.sources.storage import materialise

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
N_FOLDS = 3

# Each histogram pass extends the hash prefix by up to 12 bits.
_SHIFTS = (52, 40, 28, 16, 4, 0)

# Target row counts by stratum, then by split or fold.
Quotas = dict[int, dict[str | int, int]]


@dataclass(frozen=True)
class SplitRule:
    """The fraction of rows to hold out, and the fraction of those to test on. Both counts are rounded up.

    The remaining held-out rows are used for validation. A stratified rule preserves the class ratio
    in both steps, with the number of duplicates rounded half up.
    """

    held_out: Fraction
    test_share: Fraction
    stratified: bool

    def quotas(self, sizes: Mapping[int, int]) -> Quotas:
        """Return the test, validation and train row counts for strata 0 and 1."""
        held_out_sizes = _allocate_proportionally(sizes, self.held_out)
        test_sizes = _allocate_proportionally(held_out_sizes, self.test_share)
        return {
            stratum: {
                TEST: test_sizes[stratum],
                VALIDATION: held_out_sizes[stratum] - test_sizes[stratum],
                TRAIN: size - held_out_sizes[stratum],
            }
            for stratum, size in sizes.items()
        }


RANDOM_85_5_10 = SplitRule(Fraction(15, 100), Fraction(2, 3), stratified=False)
STRATIFIED_90_5_5 = SplitRule(Fraction(1, 10), Fraction(1, 2), stratified=True)
STRATIFIED_90_10_0 = SplitRule(Fraction(1, 10), Fraction(0), stratified=True)
STRATIFIED_70_0_30 = SplitRule(Fraction(3, 10), Fraction(1), stratified=True)


def with_split(df: DataFrame, rule: SplitRule, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` to labelled rows with a unique ``id``. Ids and labels are eagerly materialised."""
    return df.withColumn("split", split_of(_materialise_keys(df), rule, seed))


def split_of(keys_df: DataFrame, rule: SplitRule, seed: int = DEFAULT_SEED) -> Column:
    """Build the split expression. ``keys_df`` must hold every ``id`` and label, and is scanned repeatedly."""
    stratum = F.col("is_duplicate") if rule.stratified else F.lit(0)
    return _assign_by_quota(
        keys_df, stratum, random_bits(seed, "split", "id"), rule.quotas
    )


def with_folds(
    df: DataFrame, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based, stratified ``fold``. Fold sizes within a class differ by at most one row."""

    def compute_quotas(sizes: Mapping[int, int]) -> Quotas:
        return {
            label: {fold: (size + fold) // n_folds for fold in range(n_folds)}
            for label, size in sizes.items()
        }

    id_hash = random_bits(seed, "fold", "id")
    return df.withColumn(
        "fold",
        _assign_by_quota(
            _materialise_keys(df), F.col("is_duplicate"), id_hash, compute_quotas
        ),
    )


def with_stable_split(
    df: DataFrame,
    val_fraction: float = 0.05,
    test_fraction: float = 0.10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` that depends only on id and seed. Split sizes are approximate."""
    id_hash = uniform(seed, "stable split", "id")
    split = (
        F.when(id_hash < test_fraction, TEST)
        .when(id_hash < test_fraction + val_fraction, VALIDATION)
        .otherwise(TRAIN)
    )
    return df.withColumn("split", split)


def part(df: DataFrame, *splits: str) -> DataFrame:
    """Filter rows to the given splits."""
    return df.filter(F.col("split").isin(*splits))


def split_sizes(df: DataFrame) -> DataFrame:
    """Return total and per-label row counts for each non-empty split."""
    return df.groupBy("split").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("is_duplicate") == 1).alias("n_duplicate"),
        F.count_if(F.col("is_duplicate") == 0).alias("n_non_duplicate"),
    )


def class_balance(df: DataFrame, splits: tuple[str, ...]) -> DataFrame:
    """Return the count and proportion of both labels in each of ``splits``, including zero counts."""
    label_stats = []
    for split in splits:
        in_split = F.col("split") == split
        for label in (0, 1):
            n_pairs = F.count_if(in_split & (F.col("is_duplicate") == label))
            fraction = F.try_divide(n_pairs, F.count_if(in_split))
            label_stats.append(F.struct(F.lit(split), F.lit(label), n_pairs, fraction))
    stats_df = df.agg(F.array(*label_stats).alias("cells"))
    return stats_df.select(F.inline("cells")).toDF(
        "split", "is_duplicate", "n_pairs", "share"
    )


def _materialise_keys(df: DataFrame) -> DataFrame:
    return materialise(df.select("id", "is_duplicate"))


def _allocate_proportionally(sizes: Mapping[int, int], fraction: Fraction) -> Counter:
    total = sum(sizes.values())
    n_sampled = math.ceil(fraction * total)
    n_duplicates = (
        (2 * n_sampled * sizes.get(1, 0) + total) // (2 * total) if total else 0
    )
    return Counter({0: n_sampled - n_duplicates, 1: n_duplicates})


@dataclass
class _SplitBoundary:
    """The exclusive upper ``bound`` of a split's hashes, final once the ``missing`` row count is zero."""

    stratum: int
    part: str | int
    missing: int
    bound: int = -(2**63)

    def advance(self, histogram: list[tuple[int, int]]) -> None:
        """Advance the bound to the start of the bucket containing the next split's first row."""
        for bucket_start, n in histogram:
            if bucket_start >= self.bound:
                self.bound = bucket_start
                if n > self.missing:
                    return
                self.missing -= n


def _assign_by_quota(
    keys_df: DataFrame,
    stratum: Column,
    id_hash: Column,
    quota_fn: Callable[[Mapping[int, int]], Quotas],
) -> Column:
    """Build an expression that assigns each row to a split or fold, meeting the quotas exactly."""
    hashes_df = keys_df.select(stratum.alias("stratum"), id_hash.alias("draw"))
    histograms = _count_hash_buckets(hashes_df, _SHIFTS[0])
    sizes = {key: sum(n for _, n in histogram) for key, histogram in histograms.items()}

    boundaries, last_splits = [], {}
    # For empty input, use the quotas for a single row so the expression still has the right type.
    for key, quotas in quota_fn(sizes or {0: 1}).items():
        *splits, last_splits[key] = (split for split, n in quotas.items() if n)
        end_offsets = accumulate(quotas[split] for split in splits)
        boundaries += [
            _SplitBoundary(key, split, end)
            for split, end in zip(splits, end_offsets, strict=True)
        ]

    pending = boundaries
    for shift, next_shift in zip(_SHIFTS, (*_SHIFTS[1:], None), strict=True):
        for boundary in pending:
            boundary.advance(histograms[boundary.stratum])
        pending = [boundary for boundary in pending if boundary.missing]
        if not pending:
            break
        if next_shift is None:
            raise ValueError("exact sizes need a unique id in every row")
        in_pending_bucket = F.shiftright("draw", shift).isin(
            [boundary.bound >> shift for boundary in pending]
        )
        histograms = _count_hash_buckets(
            hashes_df.filter(in_pending_bucket), next_shift
        )

    cases = [
        F.when((stratum == b.stratum) & (id_hash < b.bound), b.part) for b in boundaries
    ]
    return F.coalesce(
        *cases, *(F.when(stratum == key, split) for key, split in last_splits.items())
    )


def _count_hash_buckets(
    hashes_df: DataFrame, shift: int
) -> dict[int, list[tuple[int, int]]]:
    """Return sorted (start, row count) pairs per stratum for hash buckets of width ``2**shift``."""
    bucket_start = F.shiftleft(F.shiftright("draw", shift), shift)
    histograms = defaultdict(list)
    for stratum, bucket, n in sorted(
        hashes_df.groupBy("stratum", bucket_start).count().collect()
    ):
        histograms[stratum].append((bucket, n))
    return histograms
