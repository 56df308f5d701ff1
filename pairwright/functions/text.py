"""Normalise and tokenise question text with built-in expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \N{NEXT LINE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# (search, replacement) pairs for amounts, apostrophes, contractions and symbols, in the order in
# which they are applied.
EXPANSIONS = (
    (",000,000", "m"),
    (",000", "k"),
    ("′", "'"),
    ("’", "'"),
    ("won't", "will not"),
    ("cannot", "can not"),
    ("can't", "can not"),
    ("n't", " not"),
    ("what's", "what is"),
    ("it's", "it is"),
    ("'ve", " have"),
    ("i'm", "i am"),
    ("'re", " are"),
    ("he's", "he is"),
    ("she's", "she is"),
    ("'s", " own"),
    ("%", " percent "),
    ("₹", " rupee "),
    ("$", " dollar "),
    ("€", " euro "),
    ("'ll", " will"),
)

# Text without any of these substrings can skip number shortening and most expansions.
_EXPANSION_TRIGGERS = ("'", "’", "′", "000", "%", "$", "€", "₹")

# Order matters: each question word's index determines its code.
QUESTION_WORDS = ("what", "who", "where", "when", "why", "how")

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def expand_contractions(
    text: Column, expansions: Iterable[tuple[str, str]] = EXPANSIONS
) -> Column:
    """Apply ``expansions`` to lowercase text, replacing all occurrences, including those inside words."""
    for search, replacement in expansions:
        text = F.replace(text, F.lit(search), F.lit(replacement))
    return text


def shorten_numbers(text: Column) -> Column:
    """Abbreviate the last six zeros of a number as ``m``, then the last three as ``k``."""
    # Anchor at a number's first digit to keep matching linear on long digit runs.
    millions = F.regexp_replace(text, "(?<![0-9])([0-9]+)000000", "$1m")
    return F.regexp_replace(millions, "(?<![0-9])([0-9]+)000", "$1k")


def normalised_tokens(text: Column) -> Column:
    """Lowercase and expand the text, then tokenise it into runs of letters, numbers and underscores."""
    fast_path_rules = (
        rule
        for rule in EXPANSIONS
        if not any(trigger in rule[0] for trigger in _EXPANSION_TRIGGERS)
    )
    fully_expanded = shorten_numbers(expand_contractions(F.lower(text)))
    has_trigger = reduce(
        or_, (F.contains(text, F.lit(trigger)) for trigger in _EXPANSION_TRIGGERS)
    )
    expanded = F.when(has_trigger, fully_expanded).otherwise(
        expand_contractions(F.lower(text), fast_path_rules)
    )
    return F.regexp_extract_all(expanded, F.lit(f"{_WORD_CHARACTER}++"), 0)


def normalise(text: Column) -> Column:
    """Join the normalised tokens with single spaces, preserving nulls."""
    return F.array_join(normalised_tokens(text), " ")


def words(text: Column) -> Column:
    """Split on Unicode whitespace into non-empty tokens, leaving punctuation attached."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}++"), 0)


def extract_terms(text: Column) -> Column:
    """Extract runs of two or more word characters from raw text, preserving case. Null gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_WORD_CHARACTER + "{2,}+"), 0
    )


def question_word_code(text: Column) -> Column:
    """Return the first question word's index in ``QUESTION_WORDS`` scaled to [0, 1), or -1 if there is none."""
    pattern = (
        rf"(?<!\P{{IsWhite_Space}})({'|'.join(QUESTION_WORDS)})(?!\P{{IsWhite_Space}})"
    )
    first_match = F.regexp_extract(F.lower(text), pattern, 1)
    codes = [index / len(QUESTION_WORDS) for index in range(len(QUESTION_WORDS))]
    code_by_word = F.map_from_arrays(F.lit(list(QUESTION_WORDS)), F.lit(codes))
    return F.coalesce(F.try_element_at(code_by_word, first_match), F.lit(-1.0))


def to_number(cell: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid.

    A plain cast would also accept ``nan``, ``inf``, ``0.5f`` and hexadecimal literals.
    """
    value = cell.try_cast("double")
    return F.when(cell.rlike(_DECIMAL_NUMBER) & (F.abs(value) < float("inf")), value)
