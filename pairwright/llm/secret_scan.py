"""Detect and redact credentials, using only built-in Spark functions and no shuffle.

Known formats are matched by regex. Unknown formats are detected by entropy: every long run of one
character class is a candidate, and it is reported if the Shannon entropy of any sliding window
reaches the class's threshold, unless it matches the allow list.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.llm.expressions import let, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match is reported if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet with its sliding window size and entropy threshold in bits per character."""

    name: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(
        "base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_entropy=4.0,
    ),
    CharacterClass(
        "base32", string.ascii_uppercase + "234567", window=24, min_entropy=3.6
    ),
    CharacterClass("hex", string.hexdigits, window=20, min_entropy=2.95),
)

# High-entropy false positives: placeholders, integrity hashes, UUIDs, plain numbers,
# sequential characters, and identifiers or paths made up of words.
ALLOW_LIST = (
    r"(?i)example|placeholder|changeme|x{6}",
    r"^sha(1|256|384|512)-",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^[0-9]+$",
    r"(?i)abcdefghij|0123456789",
    r"^(?:[A-Za-z][a-z]{2,}+|(?:By|Of|To|In|On)(?![a-z])|[/_-]++[0-9]*+)++$",
    r"^(?:[A-Z]{2,}+_++)++[A-Z0-9]*+$",
)

ENTROPY_KIND = "entropy"

_BLOCK_CHARS = 2048
_MAX_COUNT = 127


def with_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, the spans detected in the full ``text``; see ``find_secret_spans``.

    All rows are preserved, including duplicates, and empty input produces empty output. An existing
    ``secrets`` column is overwritten; all other columns are unchanged, including null values.
    """
    return docs.withColumn(
        "secrets", find_secret_spans(F.col("text"), patterns, classes, allow_list)
    )


def redact_secrets(docs: DataFrame, marker: str = "[SECRET]", **rules) -> DataFrame:
    """Replace every secret in ``text`` with ``marker``; ``rules`` takes the options of ``with_secrets``.

    Overlapping spans are merged into one marker. Null text and text without secrets are unchanged.
    All rows and other columns are preserved.
    """
    text = F.col("text")
    redacted = let(
        find_secret_spans(text, **rules), lambda spans: _redact(text, spans, marker)
    )
    return docs.withColumn("text", redacted)


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of ``(start, end, kind, alphabet, entropy)`` spans for the secrets in ``text``.

    Offsets are zero-based code points, with ``end`` exclusive. Each pattern yields its leftmost
    non-overlapping matches. Each character class yields its high-entropy runs, with kind ``entropy``,
    the class name and the maximum window entropy. Allow list patterns may match anywhere in a run
    and suppress only entropy findings. Spans are sorted by start, with ties broken by rule order.
    Null or empty text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    spans_by_rule = [
        _find_pattern_spans(text, pattern, rule_index)
        for rule_index, pattern in enumerate(patterns)
    ]
    spans_by_rule += [
        _find_high_entropy_spans(text, char_class, allow_list, rule_index)
        for rule_index, char_class in enumerate(classes, len(patterns))
    ]
    return F.transform(
        F.sort_array(F.concat(*spans_by_rule)), lambda span: span.dropFields("rule")
    )


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy, in bits per character, of a candidate at least one window long.

    For character counts c in a window of size w, the entropy is log w - sum(c log c) / w. Very long
    candidates are split into blocks that overlap by w - 1 characters, so no window is missed.
    """
    window = char_class.window
    if not 2 <= window <= _MAX_COUNT:
        raise ValueError(f"a window has 2 to {_MAX_COUNT} characters, not {window}")
    block_pattern = (
        f"(?s)(?=(.{{{window},{_BLOCK_CHARS + window - 1}}})).{{1,{_BLOCK_CHARS}}}"
    )
    blocks = F.array_distinct(F.regexp_extract_all(candidate, F.lit(block_pattern), 1))
    min_sum = F.array_min(
        F.transform(blocks, lambda block: _min_window_sum(block, char_class))
    )
    return F.round(math.log2(window) - min_sum / window, 9)


def _min_window_sum(block: Column, char_class: CharacterClass) -> Column:
    """Return the minimum sum(c log c) over all windows in a block.

    Sliding the window changes only the counts of the incoming and outgoing characters, so the sum
    is updated incrementally instead of being recomputed.
    """
    window = char_class.window

    def increment_delta(count: Column) -> Column:
        return (count + 1) * F.log2(count + 1) - count * F.log2(
            F.greatest(count, F.lit(1))
        )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        decrease = F.when(
            outgoing >= 0, increment_delta(_get_packed_count(counts, outgoing) - 1)
        ).otherwise(0.0)
        delta = F.when(
            incoming != outgoing,
            increment_delta(_get_packed_count(counts, incoming)) - decrease,
        ).otherwise(0.0)
        new_counts = F.transform(
            counts,
            lambda word, i: word
            + _packed_count_increment(incoming, i)
            - _packed_count_increment(outgoing, i),
        )

        def next_state(total: Column) -> Column:
            min_sum = F.least(state["lowest"], F.when(step["is_full"], total))
            return F.struct(
                new_counts.alias("counts"),
                total.alias("total"),
                min_sum.alias("lowest"),
            )

        return let(state["total"] + delta, next_state)

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("enters"),
                F.when(i >= window, symbols[i - window]).otherwise(-1).alias("leaves"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    symbols = F.transform(
        F.split(block, ""), lambda char: F.instr(F.lit(char_class.alphabet), char) - 1
    )
    initial_state = F.struct(
        F.array_repeat(
            F.lit(0).cast("long"), math.ceil(len(char_class.alphabet) / 8)
        ).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(math.inf).alias("lowest"),
    )
    return F.aggregate(let(symbols, build_steps), initial_state, slide_window)["lowest"]


def _get_packed_count(counts: Column, symbol: Column) -> Column:
    """Return a symbol's count. Counts are packed eight per 64-bit word because every step copies the array."""
    shifted = F.call_function(
        "shiftright", counts[F.shiftright(symbol, 3)], symbol % 8 * 8
    )
    return shifted.bitwiseAND(_MAX_COUNT)


def _packed_count_increment(symbol: Column, word_index: Column) -> Column:
    """Return the value to add to a packed word to increment a symbol's count, or 0 for the sentinel -1."""
    increment = F.call_function("shiftleft", F.lit(1).cast("long"), symbol % 8 * 8)
    return F.when(F.shiftright(symbol, 3) == word_index, increment).otherwise(0)


def _find_pattern_spans(text: Column, shape: SecretPattern, rule_index: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = (
            F.regexp_extract(match["value"], shape.pattern, shape.group)
            if shape.group
            else match["value"]
        )
        return F.length(captured) >= shape.min_length

    matches = F.filter(_find_matches(text, shape.pattern), meets_min_length)
    return F.transform(
        matches, lambda match: _build_span(match, rule_index, shape.kind)
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], rule_index: int
) -> Column:
    candidates = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    spans = F.transform(
        candidates,
        lambda match: _build_span(
            match,
            rule_index,
            ENTROPY_KIND,
            char_class.name,
            max_window_entropy(match["value"], char_class),
        ),
    )
    return F.filter(spans, lambda span: span["entropy"] >= char_class.min_entropy)


def _build_span(
    match: Column,
    rule_index: int,
    kind: str,
    alphabet: str | None = None,
    entropy: Column | None = None,
) -> Column:
    return F.struct(
        (match["end"] - F.length(match["value"])).alias("start"),
        F.lit(rule_index).alias("rule"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        F.lit(alphabet).cast("string").alias("alphabet"),
        F.lit(entropy).cast("double").alias("entropy"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``end``. Spark exposes no offsets, so they are summed from lengths."""

    def with_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(segment_lengths, operator.add)
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_end_offsets)


def _redact(text: Column, spans: Column, marker: str) -> Column:
    def replace_spans(blocks: Column, max_ends: Column) -> Column:
        def prefix_and_marker(span: Column, i: Column) -> Column:
            prev_end = F.when(i > 0, max_ends[i - 1]).otherwise(0)
            prefix = _substring_from_blocks(blocks, prev_end, span["start"])
            return F.when(span["start"] >= prev_end, F.concat(prefix, F.lit(marker)))

        suffix = _substring_from_blocks(
            blocks, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat(F.array_join(F.transform(spans, prefix_and_marker), ""), suffix)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    max_ends = prefix_scan(spans["end"], F.greatest)
    redacted = let(
        blocks, lambda parts: let(max_ends, lambda ends: replace_spans(parts, ends))
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from fixed-size blocks, to avoid scanning the text from the start on every call."""
    first_block = F.floor(start / _BLOCK_CHARS)
    last_block = F.floor(end / _BLOCK_CHARS)
    segment = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return segment.substr(start % _BLOCK_CHARS + 1, end - start)
