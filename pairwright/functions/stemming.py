"""Stem tokens as in M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# LRU cache size per Python worker. Frequent words stay cached while rare ones are evicted.
_STEM_CACHE_SIZE = 65_536

# The suffix rules of steps 1a, 2, 3 and 4, in the order of the paper.
_PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONS = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_ENDINGS = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)
# A word must end in one of these suffixes for any rule to apply.
_ALL_SUFFIXES = (
    *_PLURALS,
    *_DOUBLE_SUFFIXES,
    *_DERIVATIONS,
    *_ENDINGS,
    "ed",
    "ing",
    "y",
    "e",
    "ll",
)


@F.arrow_udf(ArrayType(StringType()))
def stem_tokens(token_lists: pa.Array) -> pa.Array:
    """Stem every token in each array, preserving null arrays.

    Each batch is dictionary-encoded and only uncached words are stemmed, so the Python
    work scales with vocabulary size rather than corpus size, and no shuffle is needed.
    """
    tokens = token_lists.values.dictionary_encode()
    stems = pa.array(
        [porter_stem(word) for word in tokens.dictionary.to_pylist()], pa.string()
    )
    return pa.ListArray.from_arrays(
        token_lists.offsets, stems.take(tokens.indices), mask=token_lists.is_null()
    )


@lru_cache(_STEM_CACHE_SIZE)
def porter_stem(word: str) -> str:
    """Return the Porter stem of a lowercase word. Words of one or two characters are unchanged."""
    if len(word) <= 2 or not word.endswith(_ALL_SUFFIXES):
        return word
    word = _strip_participle(_replace_suffix(word, _PLURALS, min_measure=0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, _DERIVATIONS, min_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, _ENDINGS, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _consonant_vowel_pattern(word: str) -> str:
    """Map vowels to ``v`` and consonants to ``c``; y is a vowel only after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(stem: str) -> int:
    return _consonant_vowel_pattern(stem).count("vc")


def _is_short(stem: str) -> bool:
    """Return whether the stem is one short syllable, like ``hop``, and therefore takes a final e."""
    return (
        _measure(stem) == 1
        and _consonant_vowel_pattern(stem).endswith("cvc")
        and stem[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply only the longest matching suffix rule, provided the stem meets ``min_measure``."""
    if not word.endswith(tuple(rules)):
        return word
    suffix = max(filter(word.endswith, rules), key=len)
    stem = word.removesuffix(suffix)
    return (
        stem + rules[suffix]
        if not min_measure or _measure(stem) >= min_measure
        else word
    )


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    stem = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if stem == word or "v" not in _consonant_vowel_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem[-1] == stem[-2:-1] and _consonant_vowel_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if _is_short(stem) else stem
