"""Extract the article of a web page as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags negative ones, and a single linear scan finds the contiguous region
with the highest sum. Both scores derive from p, a logistic model's probability that the token belongs to
the article: a word scores p and a tag log p. Tags common in articles therefore carry almost no penalty,
while the penalty for menu and footer tags outweighs the few words they contain.

The model is fitted on pages labelled either manually or from their markup with ``label_by_markup``.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwright.llm.page_tokens import (
    BOX_TAGS,
    WORD,
    Token,
    tokenize_page,
    extract_token_features,
)
from pairwright.operators.newton import minimise
from pairwright.operators.reduction import sum_over_partitions
from pairwright.operators.sampling import bounded_sample
from pairwright.sources.storage import materialise

# Prior log-odds contribution of each feature. Unlisted features start at 0.
PRIOR_WEIGHTS = {
    "size 0": 2.0,
    "size 1": -1.0,
    "size 2": -3.5,
    "size 3": -4.0,
    "headline": 5.0,
    "after headline": 8.0,
    "in article": 6.0,
    "beside article": -5.0,
    "furniture": -9.0,
    "links": -10.0,
    "inset": 20.0,
    **dict.fromkeys(BOX_TAGS, -1.0),
}
# L2 regularisation strength. The per-token penalty is half this times the squared distance from the prior weights.
PRIOR_STRENGTH = 5e-3
# A region scoring below this is unlikely to contain even one article word.
MIN_SCORE = 0.1

_ARTICLE_TAG = r"(?i)(</?)article(?=[\s/>])"


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature contributions to the log-odds that a token belongs to the article."""

    by_feature: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)

    def scores(self, tokens: list[Token]) -> list[float]:
        """Return the score of each token in a page."""
        token_features = extract_token_features(tokens)
        log_probs = {
            features: self._log_chance(features) for features in set(token_features)
        }
        return [
            (
                token.count * math.exp(log_probs[features])
                if token.kind == WORD
                else log_probs[features]
            )
            for token, features in zip(tokens, token_features, strict=True)
        ]

    def _log_chance(self, features: frozenset[str]) -> float:
        log_odds = math.fsum(
            [self.by_feature.get(feature, 0.0) for feature in features]
        )
        return min(log_odds, 0) - math.log1p(math.exp(-abs(log_odds)))


def label_by_markup(pages: DataFrame, max_pages: int = 5_000) -> DataFrame:
    """Return ``html`` and ``main_text`` for up to ``max_pages`` ids of pages with exactly one ``<article>``.

    The tag is given a neutral name to prevent label leakage. Pages with a null id, null html or an article
    without words are dropped. Duplicate rows are preserved, and empty input produces no rows.
    """

    def extract_article_text(page: str) -> str:
        tokens = tokenize_page(page)
        indices = [
            i
            for i, token in enumerate(tokens)
            if "in article" in token.element.features
        ]
        return (
            _extract_region_text(tokens, indices[0], indices[-1] + 1) if indices else ""
        )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_pages = batch["html"].to_pylist()
            masked_pages = [re.sub(_ARTICLE_TAG, r"\1box", page) for page in raw_pages]
            yield pa.record_batch(
                [masked_pages, list(map(extract_article_text, raw_pages))],
                ["html", "main_text"],
            )

    eligible = pages.select("page_id", "html").filter(
        F.regexp_count("html", F.lit(r"(?i)<article[\s>]")) == 1
    )
    sampled_ids = bounded_sample(
        materialise(eligible.select("page_id")), "page_id", max_pages
    )
    sample = eligible.join(F.broadcast(sampled_ids), "page_id", "left_semi")
    return sample.mapInArrow(label_batches, "html string, main_text string").filter(
        F.col("main_text") != ""
    )


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit the logistic model to the tokens of all rows with ``html`` and ``main_text``.

    The article is the span of the page whose text tokens best match ``main_text``. Rows where either
    column is null are ignored. If no rows remain, the prior weights are returned.
    """
    valid_pages = labelled_pages.select("html", "main_text").dropna()
    partial_counts = valid_pages.mapInArrow(
        _count_tokens, "features array<string>, inside boolean, n long"
    )
    token_counts = materialise(
        partial_counts.groupBy("features", "inside").agg(F.sum("n").alias("n"))
    )
    feature_names = sorted(
        name
        for (name,) in token_counts.select(F.explode("features")).distinct().collect()
    )
    if not feature_names:
        return TokenWeights()
    prior = np.array([PRIOR_WEIGHTS.get(name, 0.0) for name in feature_names])

    def evaluate_objective(
        _, deltas: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = prior + deltas[0]
        sums = sum_over_partitions(
            token_counts, lambda batches: _loss_sums(batches, feature_names, weights)
        )
        loss, gradient, hessian = np.split(
            sums[1:] / sums[0], [1, 1 + len(feature_names)]
        )
        return loss, gradient[None], hessian.reshape(1, len(feature_names), -1)

    (delta,) = minimise(
        evaluate_objective,
        np.zeros((1, len(feature_names))),
        l2=PRIOR_STRENGTH,
        tolerance=1e-5,
    )
    return TokenWeights(
        PRIOR_WEIGHTS | dict(zip(feature_names, (prior + delta).tolist(), strict=True))
    )


def with_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Add a ``text`` column by applying ``extract_main_text`` to each row's full ``html``.

    All rows, including duplicates, and all columns are preserved, except that an existing ``text``
    column is replaced. Empty input produces no rows.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py(), weights) for page in html], pa.string()
        )

    return pages.withColumn("text", extract("html"))


def extract_main_text(page: str | None, weights: TokenWeights = TokenWeights()) -> str:
    """Return the text of the top-scoring region, expanded to whole blocks, without embedded forms, adverts, etc.

    Character references are decoded, and blocks and words are joined by single spaces. A page that is null,
    empty or has no likely article words yields an empty string. Ties go to the first region.
    """
    tokens = tokenize_page(page)
    scores = weights.scores(tokens)
    start, end = find_best_region(scores)
    if sum(scores[start:end]) < MIN_SCORE:
        return ""
    return _extract_region_text(
        tokens, *_expand_to_block_boundaries(tokens, start, end)
    )


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the first maximum-sum subarray; empty if no sum is positive."""
    best_sum = 0.0
    best_region = (0, 0)
    current_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, i
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_region = (start, i + 1)
    return best_region


def _extract_region_text(tokens: list[Token], start: int, end: int) -> str:
    """Return a region's text, skipping inserts unless they wrap the whole region (e.g. a page-wide form)."""
    wrapper = tokens[end - 1].element.insert
    while wrapper and wrapper.start >= start:
        wrapper = wrapper.parent.insert
    content_tokens = (
        token
        for token in tokens[start:end]
        if token.kind != WORD or token.element.insert is wrapper
    )
    return " ".join("".join(token.text for token in content_tokens).split())


def _expand_to_block_boundaries(
    tokens: list[Token], start: int, end: int
) -> tuple[int, int]:
    while start > 0 and tokens[start - 1].is_inline:
        start -= 1
    while end < len(tokens) and tokens[end].is_inline:
        end += 1
    return start, end


def _locate_article(tokens: list[Token], text: str) -> range:
    """Return the token range of a labelled article, including the tags of its first and last block.

    If the page has no contiguous match, fall back to the span with the best word-bigram overlap.
    """
    target = "".join(text.split())
    token_texts = ["".join(token.text.split()) for token in tokens]
    target_ngrams = {*text.split(), *pairwise(text.split())}
    match_offset = "".join(token_texts).find(target)

    def score_overlap(token: Token) -> int:
        words = token.text.split()
        return sum(
            1 if ngram in target_ngrams else -1
            for ngram in (pairwise(words) if len(words) > 1 else words)
        )

    if target and match_offset >= 0:
        end_offsets = list(accumulate(map(len, token_texts)))
        start = bisect_right(end_offsets, match_offset)
        end = bisect_left(end_offsets, match_offset + len(target)) + 1
    else:
        start, end = find_best_region(map(score_overlap, tokens))
    if start == end:
        return range(0)
    start, end = _expand_to_block_boundaries(tokens, start, end)
    return range(start - 1, end + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for page, text in zip(batch["html"], batch["main_text"], strict=True):
            tokens = tokenize_page(page.as_py())
            article_range = _locate_article(tokens, text.as_py())
            for i, features in enumerate(extract_token_features(tokens)):
                counts[features, i in article_range] += tokens[i].count
        if rows := [
            (sorted(features), label, count)
            for (features, label), count in counts.items()
            if count
        ]:
            yield pa.record_batch(list(zip(*rows)), ["features", "inside", "n"])


def _loss_sums(
    batches: Iterator[pa.RecordBatch], feature_names: list[str], weights: np.ndarray
) -> np.ndarray:
    """Return a flat array of the token count followed by the summed log loss, gradient and Hessian."""
    sums = np.zeros(2 + len(feature_names) + len(feature_names) ** 2)
    for batch in batches:
        counts = batch["n"].to_numpy()
        labels = batch["inside"].to_numpy(zero_copy_only=False)
        row_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["features"]).to_numpy()
        )
        x = np.zeros((len(batch), len(feature_names)))
        x[
            row_indices,
            pc.index_in(
                batch["features"].flatten(), pa.array(feature_names)
            ).to_numpy(),
        ] = 1
        log_odds = x @ weights
        softplus = np.logaddexp(0, log_odds)
        p = np.exp(log_odds - softplus)
        gradient = counts * (p - labels) @ x
        hessian = (x.T * (counts * p * (1 - p))) @ x
        sums += np.hstack(
            [
                counts.sum(),
                counts @ (softplus - labels * log_odds),
                gradient,
                hessian.ravel(),
            ]
        )
    return sums
