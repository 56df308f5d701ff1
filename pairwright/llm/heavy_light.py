"""Find pairs of sets whose Jaccard similarity meets a threshold, using a size-aware join.

With each set's elements sorted by ascending frequency, two similar sets share at least c elements
of their prefixes (Wang, Li and Feng, 2012). That overlap is found in one of two ways (Deng, Tao and
Li, "Overlap Set Similarity Joins with Theoretical Guarantees"):

* a light set enumerates every c-element subset of its prefix and is joined on those subsets;
* a heavy set, which would have too many subsets, scans the inverted lists of its prefix and counts
  its matches with each other set.

The size boundary between light and heavy is chosen to minimise the estimated cost. It affects only
performance: every candidate pair is verified against the full sets.

Each inverted list entry carries two lossless filters that prune the join output. Its ``reach`` is
the maximum partner size for which enough overlap is still possible if this element is the c-th
shared one. Its set's ``parities`` give a lower bound on the size of the symmetric difference
(Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwright.functions.randomness import DEFAULT_SEED, uniform
from pairwright.operators.groups import connected_components
from pairwright.operators.skew import (
    HotKeys,
    explode_blocks,
    hot_keys_from_counts,
    join_both_sides,
    salted_join,
)
from pairwright.sources.storage import materialise, stage_table

# Inverted lists longer than this are first searched for near-duplicates of their representative.
CROWDED_LIST = 16
ENTRIES_PER_BLOCK = 1_000
# Fraction of the sets sampled to estimate the join cost.
COST_SAMPLE = 1 / 32
PARITY_WORDS = 16

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold, stored as a fraction so that all comparisons use integer arithmetic."""

    threshold: Fraction
    wanted_subset_size: int = 2

    @property
    def subset_size(self) -> int:
        """The effective c, capped at the minimum overlap of two distinct sets that meet the threshold."""
        if self.threshold == 1:
            return 1
        return min(
            self.wanted_subset_size, math.ceil(self.threshold / (1 - self.threshold))
        )

    def could_link(self, overlap: Column, size: Column) -> Column:
        """Return whether a set of ``size`` can meet the threshold with only ``overlap`` shared elements."""
        return overlap * self.threshold.denominator >= size * self.threshold.numerator

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set similar to one of ``size``, given ``overlap`` shared elements."""
        numerator, denominator = self.threshold.as_integer_ratio()
        scaled = overlap.cast("long") * (numerator + denominator)
        return F.call_function("div", scaled, F.lit(numerator)) - size

    def allows(self, n_different: Column, total_size: Column) -> Column:
        """Return whether two sets with a symmetric difference of ``n_different`` meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return n_different.cast("long") * (denominator + numerator) <= total_size * (
            denominator - numerator
        )


def find_similar_sets(
    sets: DataFrame,
    similarity: JaccardThreshold,
    spanning: bool = False,
    boundary: int | None = None,
) -> DataFrame:
    """Return the similar pairs ``set1 < set2`` with their ``jaccard`` similarity.

    ``sets`` must be deduplicated and cheap to rescan, with a bigint ``set``, its ``size`` and its
    ``shingles``. With ``spanning``, redundant edges within a near-duplicate cluster may be omitted,
    so the connected components stay exact while such a cluster takes linear work. ``boundary``
    overrides the minimum size of a heavy set.
    """
    entries, hot = _build_prefix_index(sets, similarity)
    seed_links = (
        _verify(_pair_with_representatives(entries, hot), sets, similarity)
        if spanning
        else None
    )
    multi_cluster_entries = _filter_multi_cluster_entries(
        _with_cluster(entries, seed_links), hot
    )
    index = materialise(
        multi_cluster_entries.join(_compute_parity_bitmaps(sets), "set")
    )
    if boundary is None:
        boundary = choose_size_boundary(index, similarity)
    logger.info("sets of %d or more elements scan inverted lists", boundary)

    candidates = _generate_light_candidates(index, similarity, boundary).union(
        _generate_heavy_candidates(index, similarity, boundary)
    )
    verified_links = _verify(candidates, sets, similarity)
    return verified_links.union(seed_links) if spanning else verified_links


def choose_size_boundary(entries: DataFrame, similarity: JaccardThreshold) -> int:
    """Return the power-of-two light/heavy boundary that minimises the estimated total row count.

    A prefix of p elements produces p entries or (p choose c) subsets. Two prefixes that share h
    elements match h times in the inverted lists or (h choose c) times in the subsets.
    """

    def estimate_extra_rows(counts: DataFrame, weight: float) -> DataFrame:
        n = F.col("count")
        tier = F.floor(F.log2("size")).alias("tier")
        n_subsets = math.prod((n - i) / (i + 1) for i in range(similarity.subset_size))
        return counts.select(tier, (weight * (n_subsets - n)).alias("extra"))

    sampled = entries.filter(uniform(DEFAULT_SEED, "cost", "set") < COST_SAMPLE)
    match_counts = (
        _join_on_signature(sampled, entries, similarity)
        .groupBy("set1", "set2", "size")
        .count()
    )
    prefix_lengths = entries.groupBy("set", "size").count()
    costs = estimate_extra_rows(prefix_lengths, 1.0).union(
        estimate_extra_rows(match_counts, 1 / COST_SAMPLE)
    )
    tiers = sorted(costs.groupBy("tier").sum("extra").collect())
    totals = accumulate(extra for _, extra in tiers)
    return min(
        [
            (0.0, 1),
            *((total, 2 ** (tier + 1)) for (tier, _), total in zip(tiers, totals)),
        ]
    )[1]


def _build_prefix_index(
    sets: DataFrame, similarity: JaccardThreshold
) -> tuple[DataFrame, HotKeys]:
    """Return the inverted index of prefixes, keyed by ``signature``, and the hot keys that need salting."""
    elements = sets.select("set", "size", F.explode("shingles").alias("signature"))
    shared_counts = stage_table(
        elements.groupBy("signature").count().filter(F.col("count") > 1)
    )
    hot = hot_keys_from_counts(shared_counts)
    with_counts = salted_join(
        elements, shared_counts, "signature", spread_by="set", hot=hot
    )
    # Elements unique to one set sort first, so omitting them does not affect ranks counted from the end.
    reverse_rank = F.row_number().over(
        Window.partitionBy("set").orderBy(F.desc("count"), "signature")
    )
    ranked = with_counts.withColumn(
        "overlap", reverse_rank.cast("long") + similarity.subset_size - 1
    )
    prefixes = ranked.filter(similarity.could_link(F.col("overlap"), F.col("size")))
    max_partner_size = similarity.largest_partner(F.col("overlap"), F.col("size"))
    return (
        stage_table(
            prefixes.select("signature", "set", "size", max_partner_size.alias("reach"))
        ),
        hot,
    )


def _pair_with_representatives(entries: DataFrame, hot: HotKeys) -> DataFrame:
    """Pair each set with up to two representatives, from its longest and shortest eligible inverted lists.

    Only lists longer than ``CROWDED_LIST`` are considered. A list's representative (``typical``) is
    the member with the fewest rarer elements, such as the original in a near-duplicate cluster.
    """
    member = F.struct(
        (F.col("reach") / F.col("size")).alias("lead"), "set", "size", "reach"
    )
    list_stats = entries.groupBy("signature").agg(
        F.count("*").alias("length"), F.max(member).alias("typical")
    )
    long_lists = list_stats.filter(F.col("length") > CROWDED_LIST)
    candidates = salted_join(
        entries, long_lists, "signature", spread_by="set", hot=hot
    ).filter(
        (F.col("typical.set") != F.col("set"))
        & (F.col("typical.size") <= F.col("reach"))
        & (F.col("size") <= F.col("typical.reach"))
    )
    sort_key = F.struct("length", "typical.set")
    selected = candidates.groupBy("set").agg(
        F.array(F.min(sort_key)["set"], F.max(sort_key)["set"]).alias("both")
    )
    return (
        selected.withColumn("other_set", F.explode("both"))
        .select(*_ordered_pair_columns())
        .distinct()
    )


def _with_cluster(entries: DataFrame, links: DataFrame | None) -> DataFrame:
    """Add ``cluster``: the set's connected component in ``links``, or its own id if it has no links."""
    if links is None:
        return entries.withColumn("cluster", F.col("set"))
    components = connected_components(links, "set1", "set2").toDF("set", "cluster")
    return entries.join(components, "set", "left").withColumn(
        "cluster", F.coalesce("cluster", "set")
    )


def _filter_multi_cluster_entries(entries: DataFrame, hot: HotKeys) -> DataFrame:
    """Keep the size-compatible entries of inverted lists that span multiple clusters.

    ``outsider`` flags entries that are not in their list's largest cluster.
    """
    size_bounds = (F.min("size").alias("size"), F.max("reach").alias("reach"))
    cluster_stats = entries.groupBy("signature", "cluster").agg(
        F.count("*").alias("n"), *size_bounds
    )
    list_stats = cluster_stats.groupBy("signature").agg(
        F.count("*").alias("n_clusters"),
        F.ceil(F.sum("n") / ENTRIES_PER_BLOCK).cast("int").alias("n_blocks"),
        F.max(F.struct("n", "cluster"))["cluster"].alias("largest"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
    )
    joined = salted_join(
        entries,
        list_stats.filter(F.col("n_clusters") > 1),
        "signature",
        spread_by="set",
        hot=hot,
    )
    eligible = joined.filter(
        (F.col("reach") >= F.col("min_size")) & (F.col("size") <= F.col("max_reach"))
    )
    outside_largest_cluster = (F.col("cluster") != F.col("largest")).alias("outsider")
    return eligible.select(
        "signature",
        "set",
        "size",
        "reach",
        "cluster",
        "n_blocks",
        outside_largest_cluster,
    )


def _compute_parity_bitmaps(sets: DataFrame) -> DataFrame:
    """Compute a parity bitmap for each set.

    Each element flips one bit, so the Hamming distance is a lower bound on the symmetric difference.
    """
    bits = sets.select("set", F.explode("shingles").alias("element")).withColumn(
        "bit", F.hash("element")
    )
    word_index = F.pmod(F.shiftright("bit", 6), PARITY_WORDS)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", 64))
    words = (
        F.bit_xor(F.when(word_index == n, bit_mask).otherwise(0))
        for n in range(PARITY_WORDS)
    )
    return bits.groupBy("set").agg(F.array(*words).alias("parities"))


def _generate_light_candidates(
    entries: DataFrame, similarity: JaccardThreshold, boundary: int
) -> DataFrame:
    """Generate candidate pairs of light sets by joining on their c-element prefix subsets.

    A subset inherits ``n_blocks`` and ``outsider`` from its rarest element, and ``reach`` from its
    most frequent one.
    """
    element = F.struct("reach", "signature", "n_blocks", "outsider")
    light_sets = entries.filter(F.col("size") < boundary).groupBy(
        "set", "size", "cluster", "parities"
    )
    prefixes = light_sets.agg(
        F.sort_array(F.collect_list(element), asc=False).alias("prefix")
    )
    subsets = prefixes.select("*", F.posexplode("prefix").alias("at", "first")).select(
        "*", "first.*"
    )
    pos, last_pos = F.col("at"), F.size("prefix") - 1
    for _ in range(similarity.subset_size - 1):
        next_element = F.col("prefix")[pos]
        subsets = subsets.withColumn(
            "at", F.explode(F.when(pos < last_pos, F.sequence(pos + 1, last_pos)))
        )
        subsets = subsets.withColumns(
            {
                "signature": F.xxhash64("signature", next_element["signature"]),
                "reach": next_element["reach"],
            }
        )
    subsets = subsets.select(entries.columns)
    return (
        _join_on_signature(subsets, subsets, similarity)
        .select("set1", "set2")
        .distinct()
    )


def _generate_heavy_candidates(
    entries: DataFrame, similarity: JaccardThreshold, boundary: int
) -> DataFrame:
    eligible = entries.filter(
        F.col("size") >= math.ceil(boundary * similarity.threshold)
    )
    counts = (
        _join_on_signature(eligible, eligible, similarity)
        .filter(F.col("size") >= boundary)
        .groupBy("set1", "set2")
        .count()
    )
    return counts.filter(F.col("count") >= similarity.subset_size).select(
        "set1", "set2"
    )


def _join_on_signature(
    probes: DataFrame, entries: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return ``set1``, ``set2`` and the larger ``size`` for each signature match that passes the filters.

    Only ``outsider`` entries probe, which avoids a self-join of each list's largest cluster. Long
    lists are split into blocks that separate tasks scan. The smaller set of a pair must have
    ``reach >= size``, so the ``lane`` join key stops entries that fail this from matching each other.
    """
    can_be_smaller = F.col("reach") >= F.col("size")
    left = probes.filter("outsider").withColumn(
        "block", explode_blocks(F.col("n_blocks"))
    )
    right = entries.select(
        "signature",
        F.pmod(F.hash("set"), "n_blocks").alias("block"),
        F.explode(
            F.when(can_be_smaller, F.lit([True, False])).otherwise(F.lit([True]))
        ).alias("lane"),
        *(F.col(name).alias(f"other_{name}") for name in entries.columns),
    )
    left_bitmap = F.col("parities")
    right_bitmap = F.col("other_parities")
    hamming_distance = sum(
        F.bit_count(left_bitmap[n].bitwiseXOR(right_bitmap[n]))
        for n in range(PARITY_WORDS)
    )
    matches = (
        left.withColumn("lane", can_be_smaller)
        .join(right, ["signature", "block", "lane"])
        .filter(
            (F.col("other_size") <= F.col("reach"))
            & (F.col("size") <= F.col("other_reach"))
            & (F.col("cluster") != F.col("other_cluster"))
            & (~F.col("other_outsider") | (F.col("set") < F.col("other_set")))
            & similarity.allows(hamming_distance, F.col("size") + F.col("other_size"))
        )
    )
    return matches.select(
        *_ordered_pair_columns(), F.greatest("size", "other_size").alias("size")
    )


def _ordered_pair_columns() -> tuple[Column, Column]:
    return F.least("set", "other_set").alias("set1"), F.greatest(
        "set", "other_set"
    ).alias("set2")


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    keyed = materialise(pairs).withColumn("pair", F.hash("set1", "set2"))
    joined = join_both_sides(keyed, sets, "set", spread_by="pair")
    overlap = F.size(F.array_intersect("q1_shingles", "q2_shingles"))
    similar = joined.filter(
        F.col("q2_size") <= similarity.largest_partner(overlap, F.col("q1_size"))
    )
    jaccard = overlap / (F.col("q1_size") + F.col("q2_size") - overlap)
    return stage_table(similar.select("set1", "set2", jaccard.alias("jaccard")))
