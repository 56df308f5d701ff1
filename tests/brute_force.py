"""The plainest possible single-machine versions of what the jobs compute."""

import csv
import io
import re
from difflib import SequenceMatcher
from fractions import Fraction
from functools import cache
from itertools import combinations
from os.path import commonprefix

import numpy as np

from pairwright.functions.stemming import porter_stem
from pairwright.functions.text import EXPANSIONS
from pairwright.sources.schemas import PAIR_COLUMNS
from tests.support import load


def normalised_tokens(text):
    text = text.lower()
    for short, spelled_out in EXPANSIONS:
        text = text.replace(short, spelled_out)
    for zeros, letter in (("000000", "m"), ("000", "k")):
        runs = re.split("([0-9]+)", text)
        runs[1::2] = [
            run[0] + letter.join(run[1:].rsplit(zeros, 1)) for run in runs[1::2]
        ]
        text = "".join(runs)
    return re.findall(r"\w+", text)


def stems(text):
    return [porter_stem(token) for token in normalised_tokens(text)]


def subsequence(a, b):
    """The textbook table, one row at a time."""
    row = np.zeros(len(b) + 1, int)
    letters = np.array([ord(letter) for letter in b])
    for letter in a:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (letters == ord(letter)))
        )
    return int(row[-1])


def common_lengths(a, b):
    short, long = sorted((a, b), key=len)
    windows = {
        long[start : start + len(short)] for start in range(len(long) - len(short) + 1)
    }
    return {
        "subsequence": subsequence(short, long),
        "best_window": max(subsequence(short, window) for window in windows),
        "substring": SequenceMatcher(None, a, b, autojunk=False)
        .find_longest_match()
        .size,
        "prefix": len(commonprefix([a, b])),
        "suffix": len(commonprefix([a[::-1], b[::-1]])),
    }


def match_score(a, b):
    return round(Fraction(200 * subsequence(a, b), len(a) + len(b))) if a and b else 0


def token_set_ratio(left, right):
    shared = sorted(set(left) & set(right))
    forms = [
        shared,
        *(shared + sorted(set(side) - set(shared)) for side in (left, right)),
    ]
    return max(match_score(" ".join(x), " ".join(y)) for x, y in combinations(forms, 2))


def jaccard(left, right):
    return len(set(left) & set(right)) / len({*left, *right}) if left and right else 0.0


@cache
def character_features(text1, text2):
    left, right = stems(text1), stems(text2)
    a, b = " ".join(left), " ".join(right)
    common, (shorter, longer) = common_lengths(a, b), sorted((len(a), len(b)))
    return {
        "token_set_ratio": token_set_ratio(left, right),
        "token_sort_ratio": match_score(
            " ".join(sorted(left)), " ".join(sorted(right))
        ),
        "fuzz_ratio": match_score(a, b),
        "fuzz_partial_ratio": round(
            Fraction(100 * common["best_window"], shorter or 1)
        ),
        "longest_substr_ratio": common["substring"] / (shorter + 1),
        "lcs_ratio": common["subsequence"] / (longer + 1),
        "len_ratio": len(a) / len(b) if b else 0.0,
        "common_prefix": common["prefix"],
        "common_suffix": common["suffix"],
        "diff_chars": longer - shorter,
        "jaccard": jaccard(left, right),
    }


def pairs_with_texts(data_dir):
    pairs = load(data_dir, "question_pairs")
    return [
        pair for pair in pairs if None not in (pair["question1"], pair["question2"])
    ]


def trainable_pairs(data_dir):
    return [
        pair for pair in pairs_with_texts(data_dir) if pair["is_duplicate"] in (0, 1)
    ]


def question_stems(data_dir):
    texts = {}
    for pair in load(data_dir, "question_pairs"):
        for side in "12":
            if pair["question" + side] is not None:
                texts.setdefault(pair["qid" + side], []).append(pair["question" + side])
    return {qid: stems(min(versions)) for qid, versions in texts.items()}


def valid_embeddings(data_dir):
    rows = load(data_dir, "question_embeddings")
    vectors = {row["qid"]: np.array(row["embedding"] or [], float) for row in rows}
    return {
        qid: v for qid, v in vectors.items() if len(v) == 64 and np.isfinite(v).all()
    }


def cosine(u, v):
    lengths = np.linalg.norm(u) * np.linalg.norm(v)
    return float(u @ v / lengths) if lengths else 0.0


def delivered_records(file):
    """The valid records of one row of ``pair_files``, read with the standard library."""
    text = (file["csv_bytes"] or b"").decode(file["text_encoding"], "replace")
    # An open quote swallows the added last line, so that record is the one that gets dropped.
    lines = io.StringIO(
        text.removeprefix("\N{BYTE ORDER MARK}") + "\nend", newline="\n"
    )
    valid = []
    for fields in [fields for fields in csv.reader(lines) if fields][1:-1]:
        if len(fields) != 6 or fields[5] not in ("", "0", "1"):
            continue
        if all(
            re.fullmatch("[0-9]+", field) and int(field) < 2**63 for field in fields[:3]
        ):
            label = int(fields[5]) if fields[5] else None
            values = (
                *map(int, fields[:3]),
                fields[3] or None,
                fields[4] or None,
                label,
            )
            valid.append(
                {
                    "file_id": file["file_id"],
                    **dict(zip(PAIR_COLUMNS, values, strict=True)),
                }
            )
    return valid


def auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean(np.sign(differences) / 2 + 0.5)) if differences.size else None


def log_loss(probabilities, labels):
    of_true_class = np.where(
        np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
    )
    return float(-np.log(of_true_class.clip(2.0**-52, 1 - 2.0**-52)).mean())


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -np.asarray(margins)))
