"""Identify languages using prediction by partial matching (PPM; Cleary and Witten 1984; Moffat 1990).

Each language has a tree of byte contexts with counts of the bytes that follow them (see
``context_trees``). The counts are not updated during scoring, and the predicted language is the one
that encodes the text in the fewest bits.

The trees grow with the corpus, so only their frequent contexts are broadcast. A code length is a
sum of deltas between each context and the next shorter one. Rare contexts can therefore be stored
in a table and their deltas added with a join. No context is pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwright.llm.batches import slice_bounds, slice_text_batches
from pairwright.llm.context_trees import (
    MAX_ORDER,
    ROOT,
    ContextTree,
    extract_unmatched_ngrams,
    extract_longest_ngrams,
)
from pairwright.llm.expressions import let, make_temporary_aliases
from pairwright.operators.skew import fits_broadcast, salted_join
from pairwright.sources.storage import materialise, stage_table

UNDETERMINED = "und"

_GRAMS_PER_FLUSH = 2_000_000
_ROWS_PER_BATCH = 100_000
_BYTES_PER_KEY = 128
_ROOT_TIER = 64


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree for each of the sorted ``languages``.

    ``name_bits`` is each language's negative log2 prior, based on its share of the training documents.
    ``rare_steps`` holds the code length deltas of the contexts that do not fit in the trees, if any.
    """

    order: int
    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]
    name_bits: np.ndarray
    rare_steps: DataFrame | None = None

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits per text (row) and tree (column), scoring each distinct n-gram once."""
        bits = np.zeros((len(texts), len(self.trees)))
        for text_indices, ngrams in extract_longest_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy()
            ngram_indices = encoded.indices.to_numpy()
            sort_order = np.argsort(distinct_ngrams)
            ngram_bits = np.empty(len(distinct_ngrams))
            for column, tree in enumerate(self.trees):
                ngram_bits[sort_order] = tree.code_lengths(
                    distinct_ngrams[sort_order], self.order
                )
                bits[:, column] += np.bincount(
                    text_indices, ngram_bits[ngram_indices], len(texts)
                )
        return bits


def fit_language_model(
    labelled_docs: DataFrame, order: int = 4, broadcast_grams: int = 4_000_000
) -> LanguageModel:
    """Fit a model by counting contexts of up to ``order`` bytes in each row's full ``text``, by ``lang``.

    Rows with a null language, a null text or no letters are ignored, and duplicate rows are counted
    each time. At most ``broadcast_grams`` n-grams are broadcast and the rest are joined, which affects
    the query plan but not the result. Empty input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")

    def count_ngrams(batches):
        return _count_partition(batches, order)

    rows = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    longest_ngrams = rows.mapInArrow(
        count_ngrams, "lang string, gram bigint, n bigint"
    ).groupBy("lang", "gram")
    all_counts = materialise(
        _with_tier(
            _aggregate_suffix_counts(longest_ngrams.agg(F.sum("n").alias("n")), order)
        )
    )
    is_doc_count = F.col("gram") == ROOT
    doc_counts = dict(
        all_counts.filter(is_doc_count)
        .select("lang", "n")
        .take(broadcast_grams // 256 + 1)
    )
    if 256 * len(doc_counts) > broadcast_grams:
        raise ValueError(
            f"broadcast_grams must be at least 256 for each language, not {broadcast_grams}"
        )

    languages = tuple(sorted(doc_counts))
    counts = all_counts.filter(~is_doc_count)
    rare_tiers = _find_overflow_tiers(counts, broadcast_grams)
    is_rare = F.col("tier").isin(rare_tiers)
    frequent_counts = counts.filter(~is_rare).select("lang", "gram", "n").toArrow()
    per_language = (
        frequent_counts.filter(pc.equal(frequent_counts["lang"], language))
        for language in languages
    )
    trees = tuple(
        ContextTree.from_counts(table["gram"].to_numpy(), table["n"].to_numpy())
        for table in per_language
    )
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    rare_deltas = (
        stage_table(_compute_code_length_deltas(counts, is_rare))
        if rare_tiers
        else None
    )
    return LanguageModel(order, languages, trees, -np.log2(priors), rare_deltas)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the shortest code length for the full ``text``, and ``score``.

    The score is that language's posterior probability. Ties are broken by language name, ascending.
    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has
    no languages. All rows and columns are preserved, except that existing ``lang_pred`` and ``score``
    columns are replaced. Empty input produces empty output.
    """
    aliased_cols, restored_cols = make_temporary_aliases(
        docs.drop("lang_pred", "score").columns
    )
    scored = with_code_lengths(docs.select(*aliased_cols, "text"), model)
    bits = F.col("bits")

    def sum_odds(min_bits: Column) -> Column:
        return F.aggregate(
            bits, F.lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
        )

    language = F.element_at(
        _language_names_literal(model),
        F.array_position(bits, F.array_min(bits)).cast("int"),
    )
    score = 1 / let(F.array_min(bits), sum_odds)
    return scored.select(
        *restored_cols,
        F.coalesce(language, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
    )


def with_code_lengths(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``bits``: the code length of the full ``text`` in each language, including its prior.

    The value is null if the text is null or has no letters, or if the model has no languages.
    """
    local_model = replace(model, rare_steps=None)

    @F.arrow_udf("array<double>")
    def code_lengths(texts: pa.Array) -> pa.Array:
        is_scorable = _has_letter(texts) & bool(local_model.languages)
        bits = np.tile(local_model.name_bits, (len(texts), 1))
        for start, end in slice_bounds(texts):
            rows = start + np.flatnonzero(is_scorable[start:end])
            bits[rows] += local_model.code_lengths(texts.take(rows))
        offsets = np.arange(len(texts) + 1) * len(local_model.languages)
        return pa.ListArray.from_arrays(
            offsets, bits.ravel(), mask=pa.array(~is_scorable)
        )

    aliased_cols, restored_cols = make_temporary_aliases(docs.drop("bits").columns)
    bits = code_lengths("text").alias("bits")
    if model.rare_steps is None:
        return docs.select(*aliased_cols, bits).select(*restored_cols, "bits")

    # The generated ids depend on row order, so they are stable only after they are written.
    scored = stage_table(
        docs.select(*aliased_cols, bits, _text_key()).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_bits = _sum_rare_context_bits(_deduplicate_texts(docs, scored), model)
    joined = salted_join(scored, rare_bits, "text_key", spread_by="row", how="left")
    deltas = F.transform(
        _language_names_literal(model),
        lambda name: F.coalesce(F.col("rare_bits")[name], F.lit(0.0)),
    )
    return joined.select(
        *restored_cols,
        F.zip_with("bits", deltas, lambda base, delta: base + delta).alias("bits"),
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _language_names_literal(model: LanguageModel) -> Column:
    return F.lit(list(model.languages)).cast("array<string>")


def _text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit(""))).alias("text_key")


def _count_partition(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts of the longest n-grams in a partition. The empty n-gram holds the document count."""
    partial_counts = []
    for batch in slice_text_batches(batches):
        valid_rows = batch.filter(_has_letter(batch["text"]))
        for language in pc.unique(valid_rows["lang"]):
            texts = valid_rows["text"].filter(pc.equal(valid_rows["lang"], language))
            ngram_counts = [
                np.unique(ngrams, return_counts=True)
                for _, ngrams in extract_longest_ngrams(texts, order)
            ]
            for ngrams, counts in [*ngram_counts, ([ROOT], [len(texts)])]:
                partial_counts.append(
                    pa.table(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )
                )
        if sum(map(len, partial_counts)) > _GRAMS_PER_FLUSH:
            yield from _sum_counts_by_key(partial_counts, "lang", "gram")
            partial_counts = []
    if partial_counts:
        yield from _sum_counts_by_key(partial_counts, "lang", "gram")


def _sum_counts_by_key(
    partial_counts: list[pa.Table], *key: str
) -> list[pa.RecordBatch]:
    summed = (
        pa.concat_tables(partial_counts)
        .group_by(list(key), use_threads=False)
        .aggregate([("n", "sum")])
    )
    return (
        summed.select([*key, "n_sum"])
        .rename_columns([*key, "n"])
        .to_batches(_ROWS_PER_BATCH)
    )


def _ngram_suffix(n_bytes: int) -> Column:
    return F.col("gram").bitwiseAND(256**n_bytes - 1).bitwiseOR(256**n_bytes)


def _aggregate_suffix_counts(longest_counts: DataFrame, order: int) -> DataFrame:
    """Derive counts for n-grams of every length by summing the longest n-grams' counts by suffix."""
    suffixes = F.array(*map(_ngram_suffix, range(1, order + 2)))
    ngrams = F.explode(
        F.when(F.col("gram") == ROOT, F.array("gram")).otherwise(suffixes)
    )
    return (
        longest_counts.select("lang", ngrams.alias("gram"), "n")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _with_tier(counts: DataFrame) -> DataFrame:
    """Add ``context`` and its ``tier``, the floored log2 of its frequency across all languages.

    No context is more frequent than its suffix, so the highest tiers alone still form valid trees.
    """
    frequency = F.sum("n").over(Window.partitionBy("context"))
    tier = F.when(F.col("context") == ROOT, _ROOT_TIER).otherwise(
        F.floor(F.log2(frequency))
    )
    return counts.withColumn("context", F.shiftright("gram", 8)).withColumn(
        "tier", tier
    )


def _find_overflow_tiers(counts: DataFrame, max_ngrams: int) -> list[int]:
    """Return the tiers that do not fit within ``max_ngrams`` when the highest tiers are taken first."""
    sizes = sorted(counts.groupBy("tier").count().collect(), reverse=True)
    totals = accumulate(size for _, size in sizes)
    return [tier for (tier, _), total in zip(sizes, totals) if total > max_ngrams]


def _compute_code_length_deltas(counts: DataFrame, is_rare: Column) -> DataFrame:
    """Compute the code length delta (``bits``) per ``lang`` and ``step``, relative to shorter contexts.

    A step is either a rare context, stored negated, or one of its n-grams. Matching the context adds
    its escape cost. If the next byte was seen in that context, the n-gram's delta replaces both the
    escape cost and the shorter context's cost with the byte's cost in this context.
    """
    context_window = Window.partitionBy("lang", "context")
    n, weight, suffix_n, suffix_weight = map(
        F.col, ("n", "weight", "suffix_n", "suffix_weight")
    )
    weighted = counts.withColumn("weight", F.sum(n + 1).over(context_window))
    suffix_counts = weighted.select("lang", "gram", n, weight).toDF(
        "lang", "suffix", "suffix_n", "suffix_weight"
    )
    lengths = range(MAX_ORDER, 0, -1)
    suffix = F.coalesce(
        *(
            F.when(F.col("context") >= 256**length, _ngram_suffix(length))
            for length in lengths
        )
    )
    rare_ngrams = (
        weighted.filter(is_rare)
        .withColumn("suffix", suffix)
        .join(suffix_counts, ["lang", "suffix"])
    )

    non_excluded_mass = (
        suffix_weight - F.sum(suffix_n).over(context_window)
    ) / suffix_weight
    escape_bits = -F.log2(
        F.count("*").over(context_window) / weight / non_excluded_mass
    )
    coding_delta = F.log2(suffix_n / suffix_weight) - F.log2(n / weight) - escape_bits
    is_first = F.col("gram") == F.min("gram").over(context_window)
    with_deltas = rare_ngrams.withColumns(
        {"coding": coding_delta, "escape": F.when(is_first, escape_bits)}
    )
    steps = F.explode(
        F.create_map("gram", "coding", -F.col("context"), "escape")
    ).alias("step", "bits")
    return with_deltas.select("lang", steps).dropna()


def _deduplicate_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return distinct ``text_key`` and ``text`` rows, shuffling only duplicates if their keys can be broadcast."""
    texts = docs.select(_text_key(), "text")
    duplicate_keys = materialise(
        keys.groupBy("text_key").count().filter(F.col("count") > 1).select("text_key")
    )
    if not fits_broadcast(duplicate_keys.count() * _BYTES_PER_KEY):
        return texts.dropDuplicates(["text_key"])
    unique_texts, duplicate_texts = (
        texts.join(F.broadcast(duplicate_keys), "text_key", how)
        for how in ("anti", "semi")
    )
    return unique_texts.union(duplicate_texts.dropDuplicates(["text_key"]))


def _sum_rare_context_bits(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``rare_bits`` per ``text_key``: a map from language to the text's total rare-context delta."""
    order = model.order
    frequent_contexts = np.unique(
        np.concatenate([tree.contexts for tree in model.trees])
    )

    def count_steps(batches):
        for batch in slice_text_batches(batches):
            for text_indices, ngrams in extract_unmatched_ngrams(
                frequent_contexts, batch["text"], order
            ):
                base_columns = {"row": text_indices, "n": np.ones_like(ngrams)}
                partial_counts = [
                    pa.table(base_columns | {"step": step})
                    for step in (ngrams, -(ngrams >> 8))
                ]
                for steps in _sum_counts_by_key(partial_counts, "row", "step"):
                    yield steps.set_column(
                        0, "text_key", batch["text_key"].take(steps["row"])
                    )

    step_counts = stage_table(
        texts.mapInArrow(count_steps, "text_key string, step bigint, n bigint")
    )
    with_deltas = salted_join(
        step_counts, model.rare_steps, "step", spread_by="text_key"
    )
    # Decimal sums are order-independent, so ties between languages are deterministic.
    bits = F.sum((F.col("n") * F.col("bits")).cast("decimal(28, 12)")).alias("bits")
    per_language = with_deltas.groupBy("text_key", "lang").agg(bits)
    entries = F.collect_list(F.struct("lang", F.col("bits").cast("double")))
    return per_language.groupBy("text_key").agg(
        F.map_from_entries(entries).alias("rare_bits")
    )
