"""Audit vocabulary divergence between the sources of each language, using exact integer arithmetic.

A term's share p is its smoothed relative frequency in a (lang, source) group, in parts per billion. Its
divergence from another share q is the chi-square term ``(p - q)**2 // q``. The audit reports the
pairwise divergence between a language's sources, and each source's most over-represented terms.

A term's divergence increases with its count in the group and decreases with its count in the language.
Candidates for the top terms can therefore be selected from the two counts alone with a ``skyband``
query, and only those candidates are scored and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwright.llm.batches import letters_only, split_words, slice_text_batches
from pairwright.llm.skyband import skyband
from pairwright.operators.skew import BYTES_PER_NARROW_ROW, lookup_join
from pairwright.sources.storage import materialise, stage_table

SHARE_SCALE = 1_000_000_000

# Each task aggregates and flushes its counts once it has buffered this many, which bounds its memory.
_COUNTS_PER_FLUSH = 1_500_000
_SHARES_PER_STEP = 1 << 20
_COUNT_SCHEMA = "lang string, slot int, term string, count long, n_docs long"


def audit_sources(
    docs: DataFrame, top_terms: int = 200, min_docs: int = 3
) -> DataFrame:
    """Return each group's divergences as ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of ASCII letters and non-ASCII characters in the full ``text``, with A to Z
    lower-cased. A language's vocabulary is the V terms found in at least ``min_docs`` of its rows. Given
    N in-vocabulary occurrences, a term's share is ``1 + SHARE_SCALE * (count + 1) // (N + V)``.

    * Part ``pair``: one item per other source of the language. The value is the divergence from that
      source's shares, summed over the vocabulary, or 0 if the vocabulary is empty.
    * Part ``term``: the group's ``top_terms`` highest-ranked terms whose share exceeds their
      language-wide share, with their divergence from it.

    Ranks start at 1 in descending order of value, with ties broken by item in UTF-8 order. A null text,
    language or source is treated as an empty string. Rows are not deduplicated, other columns are
    ignored, and empty input produces no rows.
    """
    rows = docs.select(
        *(
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("lang", "source", "text")
        )
    )
    source_index = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = materialise(
        rows.select("lang", "source").distinct().withColumn("slot", source_index)
    )
    key_bytes = F.octet_length("lang") + F.octet_length("source")
    table_bytes = groups.agg(F.sum(key_bytes + BYTES_PER_NARROW_ROW)).first()[0] or 0

    vocabulary = stage_table(
        _count_frequent_terms(_with_source_index(rows, groups, table_bytes), min_docs)
    )
    language_stats = materialise(_aggregate_language_stats(groups, vocabulary))

    def with_language_stats(terms: DataFrame, *columns: str) -> DataFrame:
        lookup = language_stats.select("lang", *columns)
        return lookup_join(
            terms, lookup, "lang", table_bytes=table_bytes, spread_by="term"
        )

    term_counts = vocabulary.select("lang", "term", "lang_count", F.inline("cells"))
    candidates = skyband(
        term_counts,
        ["lang", "slot"],
        high="count",
        low="lang_count",
        order="term",
        k=top_terms,
    )
    terms = _compute_term_divergences(
        with_language_stats(candidates, "sources", "totals", "lang_total")
    )
    pairs = _compute_pairwise_divergences(
        with_language_stats(vocabulary, "totals", "floors"), language_stats
    )
    return _rank_values(pairs, "pair").union(
        _rank_values(terms, "term").filter(F.col("rank") <= top_terms)
    )


def share(count: Column, total: Column) -> Column:
    """Return the smoothed share of ``count`` in ``total`` = N + V, using decimals to avoid overflow."""
    return 1 + F.call_function(
        "div", (count + 1).cast("decimal(19,0)") * SHARE_SCALE, total
    )


def divergence(p: Column, q: Column) -> Column:
    """Return the chi-square divergence of share ``p`` from share ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def _with_source_index(
    docs: DataFrame, groups: DataFrame, table_bytes: int
) -> DataFrame:
    """Return ``lang``, ``text`` and ``slot``, the source's 0-based index within its language."""
    join_key = F.concat_ws(":", F.length("lang"), "lang", "source").alias("group")
    texts = docs.select(join_key, "lang", "text")
    source_indices = groups.select(join_key, "slot")
    return lookup_join(
        texts, source_indices, "group", table_bytes=table_bytes, spread_by="text"
    ).drop("group")


def _count_frequent_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """Return ``lang_count`` and the non-zero per-source counts (``cells``) of each language's frequent terms."""
    # Counts are already pre-aggregated within each task, so one shuffle can serve both aggregations.
    partial_counts = texts.mapInArrow(_count_terms, _COUNT_SCHEMA).repartition(
        "lang", "term"
    )
    source_counts = partial_counts.groupBy("lang", "term", "slot").agg(
        F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs")
    )
    terms = source_counts.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("count").alias("lang_count"),
        F.collect_list(F.struct("slot", "count")).alias("cells"),
    )
    return terms.filter(F.col("n_docs") >= min_docs).drop("n_docs")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(count_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(count_batches).group_by(
            ["lang", "slot", "term"], use_threads=False
        )
        sums = grouped.aggregate([("count", "sum"), ([], "count_all")])
        return sums.rename_columns(
            {"count_sum": "count", "count_all": "n_docs"}
        ).to_batches()

    buffer = []
    for batch in slice_text_batches(batches):
        words = split_words(letters_only(batch["text"]))
        doc_indices, term_ids, counts = words.tally()
        columns = [
            *batch.select(["lang", "slot"]).take(doc_indices),
            words.vocabulary.take(term_ids),
            counts,
        ]
        buffer.append(pa.record_batch(columns, ["lang", "slot", "term", "count"]))
        if sum(map(len, buffer)) >= _COUNTS_PER_FLUSH:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _aggregate_language_stats(groups: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each language's ``n_terms``, ``lang_total`` and per-slot ``sources``, ``totals`` and ``floors``.

    A total is N + V, and a floor is the smoothed share of a term with a zero count.
    """
    source_sizes = (
        vocabulary.select("lang", F.posexplode("cells"))
        .groupBy("lang", "col.slot")
        .agg(
            F.sum("col.count").alias("size"),
            F.count_if(F.col("pos") == 0).alias("n_terms"),
        )
    )
    source_stats = groups.join(source_sizes, ["lang", "slot"], "left").fillna(0)
    language_stats = source_stats.groupBy("lang").agg(
        F.sum("n_terms").alias("n_terms"),
        F.sum(F.col("size") + F.col("n_terms")).alias("lang_total"),
        F.sort_array(F.collect_list(F.struct("slot", "source", "size"))).alias(
            "groups"
        ),
    )
    totals = F.transform(
        "groups.size", lambda size: F.greatest(size + F.col("n_terms"), F.lit(1))
    )
    floors = F.transform(totals, lambda total: share(F.lit(0), total))
    source_columns = {
        "sources": F.col("groups.source"),
        "totals": totals,
        "floors": floors,
    }
    return language_stats.withColumns(source_columns).drop("groups")


def _compute_term_divergences(term_counts: DataFrame) -> DataFrame:
    p = share(F.col("count"), F.get("totals", "slot"))
    q = share(F.col("lang_count"), F.col("lang_total"))
    source = F.get("sources", "slot")
    return term_counts.filter(p > q).select("lang", source, "term", divergence(p, q))


def _compute_pairwise_divergences(
    terms: DataFrame, language_stats: DataFrame
) -> DataFrame:
    """Compute each source pair's divergence as a zero-count baseline plus corrections for observed terms."""
    shares = F.transform(
        "cells", lambda cell: share(cell["count"], F.get("totals", cell["slot"]))
    )
    observed_shares = terms.select(
        "lang", "floors", F.col("cells.slot").alias("slots"), shares.alias("shares")
    )
    partial_sums = observed_shares.mapInArrow(
        _compute_corrections, "lang string, slot long, other long, correction long"
    )
    corrections = partial_sums.groupBy("lang", "slot", "other").agg(
        F.sum("correction").alias("correction")
    )

    sources = language_stats.select(
        "*", F.posexplode("sources").alias("slot", "source")
    )
    pairs = sources.select("*", F.posexplode("sources").alias("other", "item")).filter(
        "slot != other"
    )
    baseline = F.col("n_terms") * divergence(
        F.get("floors", "slot"), F.get("floors", "other")
    )
    pair_baselines = pairs.select(
        "lang", "slot", "other", "source", "item", baseline.alias("base")
    )
    value = F.col("base") + F.coalesce("correction", F.lit(0))
    return pair_baselines.join(corrections, ["lang", "slot", "other"], "left").select(
        "lang", "source", "item", value
    )


def _compute_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            terms = batch.filter(pc.equal(batch["lang"], lang))
            floors = terms["floors"][0].values.to_numpy()
            chunk_size = max(1, _SHARES_PER_STEP // len(floors))
            for start in range(0, len(terms), chunk_size):
                for columns in _compute_source_corrections(
                    terms.slice(start, chunk_size), floors
                ):
                    names = ["lang", "slot", "other", "correction"]
                    yield pa.record_batch(
                        [pa.repeat(lang, len(columns[0])), *columns], names
                    )


def _compute_source_corrections(
    terms: pa.RecordBatch, floors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``slot``, ``other`` and ``correction`` arrays in O(non-zero counts * sources) time.

    Each source contributes corrections for the terms it contains: against every other source, and
    also in the reverse direction where the other source lacks the term.
    """

    def chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    rows = np.repeat(
        np.arange(len(terms)), pc.list_value_length(terms["slots"]).to_numpy()
    )
    slots = terms["slots"].flatten().to_numpy()
    all_slots = np.arange(len(floors))
    shares = np.tile(floors, (len(terms), 1))
    is_absent = np.ones((len(terms), len(floors)), bool)
    shares[rows, slots], is_absent[rows, slots] = (
        terms["shares"].flatten().to_numpy(),
        False,
    )
    for slot in np.unique(slots):
        has_term = ~is_absent[:, slot]
        source_slots = np.full(len(floors), slot)
        slot_shares = shares[has_term, slot, None]
        forward = (
            chi_square(slot_shares, shares[has_term]) - chi_square(floors[slot], floors)
        ).sum(axis=0)
        reverse = (
            chi_square(floors, slot_shares) - chi_square(floors, floors[slot])
        ).sum(axis=0, where=is_absent[has_term])
        yield np.hstack(
            [(source_slots, all_slots, forward), (all_slots, source_slots, reverse)]
        )


def _rank_values(values: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    )
    renamed = values.toDF("lang", "source", "item", "value")
    return renamed.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
