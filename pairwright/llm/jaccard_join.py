"""Self-join a corpus on the Jaccard similarity of word shingles, with no false negatives.

Two lossless steps reduce the input to the join in ``heavy_light``:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Sets with too many unique shingles to be similar to any other set are pruned. For most documents,
   sampling a fixed range of hash values finds enough unique shingles to prove this.

All functions read ``doc_id`` and the full ``text``, and ignore other columns regardless of name.
A text that is null or has no words matches nothing, not even another such text. The threshold is
inclusive. Repeated rows are treated like any other duplicates. A row with a null id is included,
but represents a group only if no member has an id. Empty input produces empty results.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.llm.expressions import make_temporary_aliases
from pairwright.llm.heavy_light import JaccardThreshold, find_similar_sets
from pairwright.llm.shingles import to_shingles
from pairwright.operators.groups import connected_components
from pairwright.operators.skew import lookup_join, salted_join
from pairwright.sources.storage import materialise, stage_table

# Fraction of the hash range to sample on top of the allowed fraction of unique shingles (1 - threshold).
_SHARE_MARGIN = 0.15
_BYTES_PER_KEY_ROW = 256


class JaccardJoinResult(NamedTuple):
    """The exact duplicates and similar pairs found by ``jaccard_join``.

    ``members``: each row's ``doc_id``, ``n_shingles`` and the ``representative`` of its exact duplicates.
    ``pairs``: ``doc_id1``, ``doc_id2`` and ``jaccard`` for each pair of similar representatives.
    """

    members: DataFrame
    pairs: DataFrame


class _LinkedCorpus(NamedTuple):
    """Per-row shingle sets, the distinct sets with their ``first`` document, and the links between those."""

    rows: DataFrame
    sets: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    subset_size: int = 2,
    boundary: int | None = None,
) -> JaccardJoinResult:
    """Return all similar pairs of distinct ``n_words``-word shingle sets, and each row's representative.

    A cluster of n near-duplicates produces up to n squared pairs; ``jaccard_groups`` avoids that cost.
    ``subset_size`` and ``boundary`` tune the join's performance and never change its result.
    """
    corpus = _build_linked_corpus(
        docs, n_words, threshold, subset_size, boundary, spanning=False
    )
    doc_ids = corpus.sets.select("set", "first.doc_id")
    pairs = corpus.links
    for side, other in ("12", "21"):
        pairs = salted_join(
            pairs,
            doc_ids.toDF(f"set{side}", f"end{side}"),
            f"set{side}",
            spread_by=f"set{other}",
        )
    sorted_ids = F.sort_array(F.array("end1", "end2"))
    members = _with_first_document(corpus.rows, corpus.sets.filter(F.col("n_rows") > 1))
    return JaccardJoinResult(
        members.select("doc_id", "size", "first.doc_id").toDF(
            "doc_id", "n_shingles", "representative"
        ),
        pairs.select(
            sorted_ids[0].alias("doc_id1"), sorted_ids[1].alias("doc_id2"), "jaccard"
        ),
    )


def jaccard_groups(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    subset_size: int = 2,
    boundary: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
    members = _assign_representatives(
        _build_linked_corpus(
            docs, n_words, threshold, subset_size, boundary, spanning=True
        )
    )
    return members.select("doc_id", "size", "first.doc_id").toDF(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns."""
    members = _assign_representatives(
        _build_linked_corpus(
            docs, n_words, threshold, subset_size=2, boundary=None, spanning=True
        )
    )
    is_representative = (F.col("row_key") == F.col("first.row_key")).alias("stays")
    counts = members.filter("is_grouped").groupBy("row_key", is_representative).count()
    duplicate_keys = materialise(
        counts.filter(~F.col("stays") | (F.col("count") > 1)).select("row_key", "stays")
    )
    n_duplicate_keys, n_repeated_representatives = duplicate_keys.agg(
        F.count("*"), F.count_if("stays")
    ).first()

    aliased_cols, restored_cols = make_temporary_aliases(docs.columns)
    keyed = docs.select(*aliased_cols, _row_key().alias("row_key"))
    flagged = _join_lookup_table(
        keyed, duplicate_keys, "row_key", n_duplicate_keys, "left"
    )
    deduplicated = flagged.filter(F.col("stays").isNull())
    if n_repeated_representatives:
        deduplicated = deduplicated.union(
            flagged.filter("stays").dropDuplicates(["row_key"])
        )
    return deduplicated.select(*restored_cols)


def _build_linked_corpus(
    docs: DataFrame,
    n_words: int,
    threshold: float,
    subset_size: int,
    boundary: int | None,
    spanning: bool,
) -> _LinkedCorpus:
    if n_words < 1 or subset_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n_words and subset_size must be at least 1, and threshold above 0 and at most 1"
        )
    similarity = JaccardThreshold(
        Fraction(threshold).limit_denominator(10**6), subset_size
    )
    texts = docs.select("doc_id", _row_key().alias("row_key"), "text")
    shingled = to_shingles(texts, n_words, share=1 - threshold + _SHARE_MARGIN)
    # The generated ids depend on row order, so they are stable only after they are written.
    rows = stage_table(shingled.withColumn("row", F.monotonically_increasing_id()))
    aggregations = (
        F.min("row").alias("set"),
        F.min(_row_sort_key()).alias("first"),
        F.count("*").alias("n_rows"),
    )
    sets = materialise(
        rows.filter(F.col("size") > 0).groupBy("fingerprint", "size").agg(*aggregations)
    )

    candidates = stage_table(
        _contenders(rows, sets, similarity).select("set", "first.row_key")
    )
    candidate_texts = _join_lookup_table(
        texts, candidates, "row_key", candidates.count()
    ).select("set", "text")
    full_sets = stage_table(
        to_shingles(candidate_texts.dropDuplicates(["set"]), n_words).drop(
            "fingerprint"
        )
    )
    return _LinkedCorpus(
        rows, sets, find_similar_sets(full_sets, similarity, spanning, boundary)
    )


def _contenders(
    rows: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return candidate sets, pruning those with too many unique sampled shingles to meet the threshold."""
    duplicated_sets = sets.filter(F.col("n_rows") > 1).select("fingerprint", "set")
    joined = _join_lookup_table(
        rows, duplicated_sets, "fingerprint", duplicated_sets.count(), "left"
    )
    deduplicated = joined.filter(F.coalesce("set", "row") == F.col("row"))
    sampled_shingles = deduplicated.select(
        "row", F.explode("shingles").alias("shingle")
    )
    shingle_counts = sampled_shingles.groupBy("shingle").agg(
        F.min("row").alias("set"), F.count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.filter(F.col("n") == 1)
        .groupBy("set")
        .agg(F.count("*").alias("n_own"))
    )
    max_overlap = F.col("size") - F.coalesce("n_own", F.lit(0))
    return sets.join(unique_counts, "set", "left").filter(
        similarity.could_link(max_overlap, F.col("size"))
    )


def _assign_representatives(corpus: _LinkedCorpus) -> DataFrame:
    components = connected_components(corpus.links, "set1", "set2").toDF("set", "root")
    joined = corpus.sets.join(components, "set", "left").filter(
        F.col("root").isNotNull() | (F.col("n_rows") > 1)
    )
    grouped = materialise(
        joined.select("fingerprint", "first", F.coalesce("root", "set").alias("root"))
    )
    representatives = grouped.groupBy("root").agg(F.min("first").alias("first"))
    labelled = salted_join(
        grouped.drop("first"), representatives, "root", spread_by="fingerprint"
    )
    return _with_first_document(corpus.rows, labelled)


def _with_first_document(rows: DataFrame, grouped_sets: DataFrame) -> DataFrame:
    """Add ``is_grouped`` and ``first``, the group's representative. Ungrouped rows represent themselves."""
    representatives = grouped_sets.select("fingerprint", "first")
    first = F.col("first")
    joined = salted_join(
        rows, representatives, "fingerprint", spread_by="row", how="left"
    )
    return joined.withColumns(
        {"is_grouped": first.isNotNull(), "first": F.coalesce(first, _row_sort_key())}
    )


def _join_lookup_table(
    rows: DataFrame, lookup: DataFrame, join_key: str, n_keys: int, how: str = "inner"
) -> DataFrame:
    """Join a lookup table, broadcasting it when it is small enough to avoid shuffling wide rows."""
    table_bytes = n_keys * _BYTES_PER_KEY_ROW
    return lookup_join(
        rows, lookup, join_key, table_bytes=table_bytes, spread_by="row_key", how=how
    )


def _row_sort_key() -> Column:
    """Return a struct that sorts rows by ``doc_id``, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key")


def _row_key() -> Column:
    """Hash the id and text into a key that distinguishes rows with null or duplicate ids."""
    return F.md5(
        F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    )
