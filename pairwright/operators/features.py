"""The 37 lexical features of a question pair.

Each ``with_*`` step adds one family of columns. All features except the question frequencies are
computed per row, so they need no shuffle and work in both batch and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.alignment import (
    common_lengths,
    subsequence_length,
    substring_length,
)
from pairwright.functions.text import WHITE_SPACE, question_word_code
from pairwright.operators.cleaning import (
    explode_sides,
    preprocessed_tokens,
    drop_null_texts,
)
from pairwright.operators.partitioning import repartition_small_scan
from pairwright.operators.skew import (
    BYTES_PER_NARROW_ROW,
    find_hot_keys,
    fits_broadcast,
    salted_join,
)
from pairwright.sources.schemas import PAIR_COLUMNS
from pairwright.sources.storage import materialise

FREQUENCY_FEATURES = ("freq_qid1", "freq_qid2", "freq_diff", "freq_sum")
RAW_TEXT_FEATURES = tuple(
    "q1len q2len q1_n_words q2_n_words diff_words word_common word_total word_share".split()
)
TOKEN_FEATURES = tuple(
    """cwc_min cwc_max csc_min csc_max ctc_min ctc_max last_word_eq first_word_eq abs_len_diff
    mean_len first_word_eq_cw last_word_eq_cw abs_len_diff_cw mean_len_cw""".split()
)
FUZZY_FEATURES = (
    "token_set_ratio",
    "token_sort_ratio",
    "fuzz_ratio",
    "fuzz_partial_ratio",
)
SEQUENCE_FEATURES = tuple(
    """longest_substr_ratio lcs_ratio len_ratio common_prefix common_suffix diff_chars
    jaccard""".split()
)

# All features, in the column order used by tables and model inputs.
FEATURES = tuple(
    """freq_qid1 freq_qid2 q1len q2len q1_n_words q2_n_words freq_diff freq_sum word_common word_total
    word_share cwc_min cwc_max csc_min csc_max ctc_min ctc_max last_word_eq first_word_eq abs_len_diff
    mean_len first_word_eq_cw last_word_eq_cw abs_len_diff_cw mean_len_cw token_set_ratio
    token_sort_ratio fuzz_ratio fuzz_partial_ratio longest_substr_ratio lcs_ratio len_ratio
    common_prefix common_suffix diff_words diff_chars jaccard""".split()
)
# The features whose distributions are compared between the classes.
ANALYSED_FEATURES = tuple(name for name in FEATURES if not name.endswith("_cw"))
# The features used for low-dimensional projections of the pairs.
MAP_FEATURES = (*TOKEN_FEATURES[:10], *FUZZY_FEATURES, "longest_substr_ratio")

# Added to the denominators of the overlap ratios to avoid division by zero.
OVERLAP_EPSILON = 0.000001
# Stop word lists up to this size are inlined in the query plan; longer ones are joined.
MAX_INLINE_STOP_WORDS = 2_000

# Pairs of features whose names are swapped in legacy feature tables.
LEGACY_SWAPS = (
    ("csc_min", "csc_max"),
    ("ctc_min", "ctc_max"),
    ("last_word_eq", "first_word_eq"),
)


def pair_features(
    pairs: DataFrame, stop_words: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute all ``FEATURES`` for each pair that has both texts.

    The result also has the pair columns, with texts preprocessed, and the ``keep`` columns.
    """
    df = _with_own_frequencies(drop_null_texts(pairs))
    return with_text_features(df, stop_words).select(*PAIR_COLUMNS, *FEATURES, *keep)


def pair_frequencies(pairs: DataFrame) -> DataFrame:
    """Return ``id`` and ``FREQUENCY_FEATURES``. Only the three id columns are shuffled, never texts."""
    keys = materialise(repartition_small_scan(pairs.select("id", "qid1", "qid2")))
    return with_frequency_features(keys, side_counts(keys)).select(
        "id", *FREQUENCY_FEATURES
    )


def feature_array(element_type: str = "double") -> Column:
    """Assemble all ``FEATURES`` into one array column named ``features``."""
    return F.array(*FEATURES).cast(f"array<{element_type}>").alias("features")


def with_legacy_names(features: DataFrame) -> DataFrame:
    """Apply ``LEGACY_SWAPS`` for models trained on a legacy feature table."""
    swaps = [*LEGACY_SWAPS, *map(reversed, LEGACY_SWAPS)]
    return features.withColumns({target: F.col(source) for target, source in swaps})


def side_counts(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count each question's occurrences on side 1 (``freq_qid1``) and on side 2 (``freq_qid2``)."""
    return (
        pairs.groupBy("qid1").agg(F.count("*").alias("freq_qid1")),
        pairs.groupBy("qid2").agg(F.count("*").alias("freq_qid2")),
    )


def with_frequency_features(
    df: DataFrame, counts: Sequence[DataFrame], row_key: str = "id"
) -> DataFrame:
    """Add ``FREQUENCY_FEATURES`` from ``side_counts``; a null or unknown question has frequency 0."""
    hot_keys = find_hot_keys(df, "qid1", "qid2")
    for join_key, counts_df in zip(("qid1", "qid2"), counts, strict=True):
        df = salted_join(
            df, counts_df, join_key, spread_by=row_key, how="left", hot=hot_keys
        )
    return with_derived_frequencies(df)


def with_derived_frequencies(df: DataFrame) -> DataFrame:
    """Fill nulls in ``freq_qid1`` and ``freq_qid2`` with 0, then add ``freq_diff`` and ``freq_sum``."""
    freq1 = F.col("freq_qid1")
    freq2 = F.col("freq_qid2")
    return df.fillna(0, ["freq_qid1", "freq_qid2"]).withColumns(
        {"freq_diff": F.abs(freq1 - freq2), "freq_sum": freq1 + freq2}
    )


def with_text_features(
    df: DataFrame, stop_words: DataFrame, row_key: str = "id"
) -> DataFrame:
    """Add every feature derived from the two raw texts, and preprocess the text columns."""
    tokenised = with_tokens(with_raw_text_features(df))
    return with_character_features(with_token_features(tokenised, stop_words, row_key))


def with_raw_text_features(df: DataFrame) -> DataFrame:
    """Add ``RAW_TEXT_FEATURES``. Texts are split on every space, so words may be empty."""
    per_side = {}
    for side in (1, 2):
        text = F.col(f"question{side}")
        words = F.split(F.lower(text), " ")
        per_side[f"q{side}len"] = F.length(text)
        trimmed = F.transform(words, lambda word: F.btrim(word, F.lit(WHITE_SPACE)))
        # Most texts are printable ASCII, which needs no trimming.
        per_side[f"words{side}"] = F.when(text.rlike("[^ -~]"), trimmed).otherwise(
            words
        )
    counts = {
        "q1_n_words": F.size("words1"),
        "q2_n_words": F.size("words2"),
        "word_common": _intersection_size("words1", "words2"),
        "word_total": _count_distinct("words1") + _count_distinct("words2"),
    }
    derived = {
        "diff_words": F.abs(F.col("q1_n_words") - F.col("q2_n_words")),
        "word_share": F.col("word_common") / F.col("word_total"),
    }
    return (
        df.withColumns(per_side)
        .withColumns(counts)
        .withColumns(derived)
        .drop("words1", "words2")
    )


def with_tokens(df: DataFrame) -> DataFrame:
    """Preprocess both texts and add their stems as the arrays ``tokens1`` and ``tokens2``.

    The distinct stems are also divided into ``in_both``, ``only_in1`` and ``only_in2``.
    """
    tokens = {
        f"tokens{side}": preprocessed_tokens(F.col(f"question{side}"))
        for side in (1, 2)
    }
    texts = {f"question{side}": F.array_join(f"tokens{side}", " ") for side in (1, 2)}
    return df.withColumns(tokens).withColumns(texts | _token_sets("tokens1", "tokens2"))


def with_token_features(
    tokenised: DataFrame, stop_words: DataFrame, row_key: str = "id"
) -> DataFrame:
    """Add ``TOKEN_FEATURES`` to the result of ``with_tokens``; all are 0 if either text is empty.

    ``cwc``, ``csc`` and ``ctc`` count the distinct shared content words, stop words and tokens, as a
    fraction of the smaller (``_min``) and the larger (``_max``) side. The other features compare the
    first token, last token and token counts, using content words only for the ``_cw`` variants.
    """
    sizes = {
        "n_tokens1": F.size("in_both") + F.size("only_in1"),
        "n_tokens2": F.size("in_both") + F.size("only_in2"),
        "n_content1": _count_distinct("content1"),
        "n_content2": _count_distinct("content2"),
        "shared_tokens": F.size("in_both"),
        "shared_content": _intersection_size("content1", "content2"),
    }
    n_tokens1, n_tokens2, n_content1, n_content2, shared_tokens, shared_content = map(
        F.col, sizes
    )
    length1 = F.size("tokens1")
    length2 = F.size("tokens2")
    features = {
        **_overlap_ratios("cwc", shared_content, n_content1, n_content2),
        **_overlap_ratios(
            "csc",
            shared_tokens - shared_content,
            n_tokens1 - n_content1,
            n_tokens2 - n_content2,
        ),
        **_overlap_ratios("ctc", shared_tokens, length1, length2),
        "last_word_eq": _equal_at("tokens1", "tokens2", -1),
        "first_word_eq": _equal_at("tokens1", "tokens2", 1),
        "abs_len_diff": F.abs(length1 - length2),
        "mean_len": (n_tokens1 + n_tokens2) / 2,
        "first_word_eq_cw": _equal_at("content1", "content2", 1),
        "last_word_eq_cw": _equal_at("content1", "content2", -1),
        "abs_len_diff_cw": F.abs(n_content1 - n_content2),
        "mean_len_cw": (n_content1 + n_content2) / 2,
    }
    has_tokens = F.least(length1, length2) > 0
    guarded_features = {
        name: F.when(has_tokens, expr).otherwise(0) for name, expr in features.items()
    }
    df = _with_content_tokens(tokenised, stop_words, row_key).withColumns(sizes)
    return df.withColumns(guarded_features).drop("content1", "content2", *sizes)


def with_character_features(tokenised: DataFrame) -> DataFrame:
    """Add ``FUZZY_FEATURES`` and ``SEQUENCE_FEATURES`` to the result of ``with_tokens``.

    A fuzzy score is the percentage of two strings covered by their longest common subsequence. It
    compares the texts, their sorted tokens, or the shorter text and its best-matching window in the other.
    """
    length_cols = {
        "length1": F.length("question1"),
        "length2": F.length("question2"),
        "common": common_lengths("question1", "question2"),
        "sorted_common": subsequence_length(
            _sorted_text("tokens1"), _sorted_text("tokens2")
        ),
    }
    length1, length2, common, sorted_common = map(F.col, length_cols)
    min_length = F.least(length1, length2)
    max_length = F.greatest(length1, length2)
    features = {
        "token_sort_ratio": _match_score(sorted_common, length1 + length2),
        "fuzz_ratio": _match_score(common.subsequence, length1 + length2),
        "fuzz_partial_ratio": _match_score(common.best_window, 2 * min_length),
        "longest_substr_ratio": substring_length("question1", "question2")
        / (min_length + 1),
        "lcs_ratio": common.subsequence / (max_length + 1),
        "len_ratio": _safe_divide(length1, length2),
        "common_prefix": common.prefix,
        "common_suffix": common.suffix,
        "diff_chars": max_length - min_length,
        "jaccard": _safe_divide(
            F.size("in_both"),
            F.size("in_both") + F.size("only_in1") + F.size("only_in2"),
        ),
    }
    return (
        _with_set_ratio(tokenised)
        .withColumns(length_cols)
        .withColumns(features)
        .drop(*length_cols)
    )


def with_token_set_ratio(df: DataFrame, left: str, right: str) -> DataFrame:
    """Add ``token_set_ratio`` for two token arrays.

    It is the best pairwise score among three strings: the sorted shared tokens alone, and followed by
    each side's remaining tokens. All three share a prefix, so only the two remainders need aligning.
    """
    token_sets = _token_sets(left, right)
    return _with_set_ratio(df.withColumns(token_sets)).drop(*token_sets)


def _token_sets(left: str, right: str) -> dict[str, Column]:
    """Return the intersection and both differences of two token arrays.

    Set operations on strings are expensive, so these three are reused across features.
    """
    return {
        "in_both": F.array_intersect(left, right),
        "only_in1": F.array_except(left, right),
        "only_in2": F.array_except(right, left),
    }


def _with_set_ratio(df: DataFrame) -> DataFrame:
    temp_cols = {
        "shared_length": F.length(F.array_join("in_both", " ")),
        "rest1": _sorted_text("only_in1"),
        "rest2": _sorted_text("only_in2"),
    }
    shared_length = F.col("shared_length")
    rest_length1 = F.length("rest1")
    rest_length2 = F.length("rest2")
    prefix_length = F.when(shared_length > 0, shared_length + 1).otherwise(0)
    min_rest_length = F.least(rest_length1, rest_length2)
    best_score = F.greatest(
        _match_score(shared_length, shared_length + prefix_length + min_rest_length),
        _match_score(
            prefix_length + subsequence_length("rest1", "rest2"),
            2 * prefix_length + rest_length1 + rest_length2,
        ),
    )
    is_subset = (shared_length > 0) & (min_rest_length == 0)
    ratio = F.when(is_subset, 100).otherwise(best_score)
    return (
        df.withColumns(temp_cols).withColumn("token_set_ratio", ratio).drop(*temp_cols)
    )


def with_question_word_codes(df: DataFrame) -> DataFrame:
    """Add ``q1_code`` and ``q2_code`` for the raw texts, and their absolute difference ``code_diff``."""
    codes = {
        f"q{side}_code": question_word_code(F.col(f"question{side}")) for side in (1, 2)
    }
    difference = F.abs(F.col("q1_code") - F.col("q2_code"))
    return df.withColumns(codes).withColumn("code_diff", difference)


def jaccard(left: str, right: str) -> Column:
    """Return the Jaccard similarity of two token arrays, or 0 if both are empty."""
    return _safe_divide(
        _intersection_size(left, right), F.size(F.array_union(left, right))
    )


def _with_own_frequencies(pairs: DataFrame) -> DataFrame:
    """Add ``FREQUENCY_FEATURES`` computed from the input pairs themselves.

    Only repeated questions need a lookup. If their counts are small enough to broadcast, no text is
    shuffled; otherwise the counts are joined on ids alone, and the raw pairs are shuffled once.
    """
    repeated = materialise(
        explode_sides(pairs).groupBy("side", "qid").count().filter(F.col("count") > 1)
    )
    if not fits_broadcast(repeated.count() * BYTES_PER_NARROW_ROW):
        return pairs.join(pair_frequencies(pairs), "id")
    df = repartition_small_scan(pairs)
    for side in (1, 2):
        join_key = f"qid{side}"
        freq_col = f"freq_qid{side}"
        counts = (
            repeated.filter(F.col("side") == side)
            .select("qid", "count")
            .toDF(join_key, freq_col)
        )
        default_freq = F.col(join_key).isNotNull().cast("long")
        df = df.join(F.broadcast(counts), join_key, "left").withColumn(
            freq_col, F.coalesce(freq_col, default_freq)
        )
    return with_derived_frequencies(df)


def _with_content_tokens(
    tokenised: DataFrame, stop_words: DataFrame, row_key: str
) -> DataFrame:
    """Add ``content1`` and ``content2``: the tokens with stop words removed, in their original order."""

    def remove_stop_words(
        is_stop_word: Callable[[Column], Column],
    ) -> dict[str, Column]:
        return {
            f"content{side}": F.filter(
                f"tokens{side}", lambda token: ~is_stop_word(token)
            )
            for side in (1, 2)
        }

    stop_list = [
        row.word for row in stop_words.dropna().take(MAX_INLINE_STOP_WORDS + 1)
    ]
    if len(stop_list) <= MAX_INLINE_STOP_WORDS:
        return tokenised.withColumns(
            remove_stop_words(lambda token: token.isin(stop_list))
        )
    tokenised = materialise(tokenised)
    exploded = tokenised.select(
        row_key, F.explode(F.array_union("tokens1", "tokens2")).alias("word")
    )
    matched = salted_join(exploded, stop_words, "word", spread_by=row_key)
    row_stop_words = matched.groupBy(row_key).agg(F.collect_list("word").alias("stops"))
    content_cols = remove_stop_words(
        lambda token: F.array_contains("stops", token).eqNullSafe(True)
    )
    return (
        tokenised.join(row_stop_words, row_key, "left")
        .withColumns(content_cols)
        .drop("stops")
    )


def _count_distinct(tokens: str) -> Column:
    return F.size(F.array_distinct(tokens))


def _intersection_size(left: str, right: str) -> Column:
    return F.size(F.array_intersect(left, right))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _overlap_ratios(
    prefix: str, n_shared: Column, size1: Column, size2: Column
) -> dict[str, Column]:
    return {
        f"{prefix}_min": n_shared / (F.least(size1, size2) + OVERLAP_EPSILON),
        f"{prefix}_max": n_shared / (F.greatest(size1, size2) + OVERLAP_EPSILON),
    }


def _equal_at(left: str, right: str, position: int) -> Column:
    is_equal = F.try_element_at(left, F.lit(position)) == F.try_element_at(
        right, F.lit(position)
    )
    return F.when(is_equal, 1).otherwise(0)


def _sorted_text(tokens: Column | str) -> Column:
    return F.array_join(F.sort_array(tokens), " ")


def _match_score(common: Column, total_length: Column) -> Column:
    """Return the matching characters as a percentage (0 to 100) of the combined text length."""
    return F.rint(_safe_divide(200.0 * common, total_length)).cast("int")
