"""Small tables of edge-case rows. All texts and malformed files are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
CSV_HEADER = b"id,qid1,qid2,question1,question2,is_duplicate"

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "?!",
    "NA",
    "null",
    "a",
    "the of and",
    "What's the cost of 5,000 batteries?",
    "WHAT’S  the COST\tof 5000 batteries\n",
    "I can't pay $5,000,000 or €20005, they'll want 10%",
    "why? how\N{NO-BREAK SPACE}who \N{NO-BREAK SPACE} where\N{EM SPACE}",
    'She said "no", then \\"yes\\" \\',
    "line one\r\nline two\rline three\n",
    "<b>Bold</b> &amp; plain_text",
    "Café naïve e\N{COMBINING ACUTE ACCENT}tude İstanbul ΟΔΟΣ straße",
    "日本語 の 質問 \N{MATHEMATICAL BOLD SMALL A}\N{GRINNING FACE} \N{FULLWIDTH LATIN SMALL LETTER Z} ٣٠٠٠ ½",
    "again again again and again",
    "#hash, trailing space ",
)

_WORDS = (
    "how what why is the a of to best way learn learning python spark quickly cheap flights city "
    "visit was running dogs happy organization stopping relational"
).split()


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(_random_sentence(rng, rng.randint(3, 9)) for _ in range(40)),
    ]
    texts += [f"{text} today" for text in texts[-8:]] + texts[-3:]
    texts += [_random_sentence(rng, length) for length in (126, 127, 140, 260)]
    return {
        "question_pairs": _generate_pairs(rng, texts),
        "pretrained_encoder": [],
        "pair_requests": _generate_requests(rng, texts),
        "pair_files": _generate_pair_files(),
        "question_embeddings": _generate_embeddings(rng, len(texts)),
        "search_probes": list(
            enumerate(
                [*_invalid_vectors(64), *(_random_vector(rng, 64) for _ in range(5))]
            )
        ),
        "word_vectors": [
            *(
                (word, _random_vector(rng, 32))
                for word in (*_WORDS[6:], "COST", "Café")
            ),
            *zip(_WORDS, _invalid_vectors(32)[1:]),
        ],
        "stop_words": [
            (word,) for word in "a and how i is not of the to was what why it's".split()
        ],
        "token_states": _generate_token_states(rng),
        "feature_sheet": _generate_sheet_rows(rng),
        "model_logits": _generate_logits(rng),
        "pages": [(index, "url", text) for index, text in enumerate(EDGE_CASE_TEXTS)],
    }


def _random_sentence(rng, length):
    return " ".join(rng.choices(_WORDS, k=length)).capitalize() + "?"


def _qid(index):
    return index * 3_000_000_007 - 5


def _random_vector(rng, dim):
    return [rng.randint(-64, 64) / 64 for _ in range(dim)]


def _invalid_vectors(dim):
    ones = [1.0] * (dim - 1)
    return [
        None,
        [],
        ones,
        [0.0] * dim,
        [NAN, *ones],
        [*ones, -INFINITY],
        [*ones, None],
    ]


def _generate_pairs(rng, texts):
    last = len(texts) - 1
    index_pairs = [(index, (index + 1) % len(texts)) for index in range(len(texts))]
    index_pairs += [(index, index) for index in range(len(EDGE_CASE_TEXTS))]
    index_pairs += [(25, rng.randrange(last - 4)) for _ in range(60)]
    index_pairs += [(last, last - 1), (last - 2, last - 2), (8, 9), (9, 8)]
    rows = [
        (
            2**40 - 7 * row_index,
            _qid(a),
            _qid(b),
            texts[a],
            texts[b],
            rng.choice([0, 0, 0, 1, 1]),
        )
        for row_index, (a, b) in enumerate(index_pairs)
    ]
    return [
        *rows,
        (1, _qid(30), _qid(31), "another text for this question", texts[31], None),
        (2, _qid(32), 2**62, texts[32], "a label that is no class", 2),
        (3, 77, 78, None, None, 1),
    ]


def _generate_requests(rng, texts):
    rows = []
    for request_id in range(60):
        a = rng.randrange(len(texts) - 4)
        b = rng.randrange(len(texts) - 4)
        qid1 = rng.choice([_qid(a), _qid(a), _qid(25), None, 999])
        requested_at = START_TIME + timedelta(hours=rng.randrange(96))
        rows.append((request_id, requested_at, qid1, _qid(b), texts[a], texts[b]))
    return rows + rows[:10]


def _generate_pair_files():
    contents = [
        (
            "UTF-8",
            b"\xef\xbb\xbf"
            + CSV_HEADER
            + b'\r\n1,2,3,"a, ""b""\r\nc",NA,1\r\n\r\n10,2,3,,"",\r\n',
        ),
        (
            "ISO-8859-1",
            CSV_HEADER + b"\n11,2,3,caf\xe9, spaced ,0\n11,2,3,last in file,wins,1",
        ),
        (
            "UTF-8",
            CSV_HEADER
            + b"\n12,2,3,caf\xe9 \xf0\x9f,back\\slash\\,0\n"
            + CSV_HEADER
            + b"\n13,1,2,few,1\n",
        ),
        (
            "UTF-8",
            CSV_HEADER
            + b'\n14,1,2,a,b,1,many\n-1,1,2,a,b,1\n15,1,2,a,b,2\n16,1,2,a,b,"0',
        ),
        (
            "UTF-8",
            CSV_HEADER
            + b"\n9223372036854775807,0,007,a,b,\n9223372036854775808,1,2,a,b,1\n",
        ),
        (
            "UTF-8",
            CSV_HEADER
            + b'\n"17",1,2,5" nail,b,"1"\n 18,1,2,a,b,1\n19,1,2,"cut off,b,1\n20,1,2,a,b,1\n',
        ),
        (
            "UTF-8",
            CSV_HEADER
            + b"\n11,4,5,tied in time,higher file wins,\n1,9,9,older,loses,0\n",
        ),
        ("UTF-8", None),
        ("UTF-8", b""),
        ("UTF-8", CSV_HEADER),
    ]
    hours = [9, 5, 1, 2, 3, 4, 5, 6, 7, 8]
    return [
        (
            file_id,
            f"pairs_{file_id % 6}.csv",
            START_TIME + timedelta(hours=hours[file_id]),
            *content,
        )
        for file_id, content in enumerate(contents)
    ]


def _generate_embeddings(rng, n_questions):
    centroids = [_random_vector(rng, 64) for _ in range(6)]
    vectors = [
        [
            x + noise / 4
            for x, noise in zip(
                rng.choice(centroids), _random_vector(rng, 64), strict=True
            )
        ]
        for _ in range(n_questions - 2)
    ]
    vectors[10:17] = _invalid_vectors(64)
    vectors[40:49] = [centroids[0]] * 9
    rows = [(_qid(index), vector) for index, vector in enumerate(vectors)]
    return rows + rows[::5]


def _generate_token_states(rng):
    def generate_states(n):
        return [_random_vector(rng, 16) for _ in range(n)]

    rows = [
        ([1, 1, 0], generate_states(3)),
        ([0, 1, 1, 0], generate_states(4)),
        ([0, 0], generate_states(2)),
        ([1, None, 2], generate_states(3)),
        ([1], [[-2e9] * 16]),
        ([1, 1], generate_states(3)),
        ([1], None),
        ([], []),
        *(
            ([1, 0], [*generate_states(1), invalid_vector])
            for invalid_vector in _invalid_vectors(16)
        ),
    ]
    return [(qid, *row) for qid, row in enumerate(rows)]


def _generate_sheet_rows(rng):
    edge_case_cells = [
        None,
        "",
        "nan",
        "inf",
        "-Infinity",
        "#N/A",
        "0,125",
        "0.5f",
        "1d",
        "0x1p3",
        "1e999",
    ]
    edge_case_cells += [
        "\t1",
        "1\n",
        "1 2",
        ".",
        "e5",
        "٣",
        " +1.5e-2 ",
        ".5",
        "5.",
        "-0",
        "1E3",
    ]
    rows = []
    for row_id in range(120):
        label = row_id % 2
        cells = [
            f"{rng.gauss(label, 2) * 10 ** (index % 4 - 2):.5g}" for index in range(16)
        ]
        if row_id < len(edge_case_cells):
            cells[row_id % 16] = edge_case_cells[row_id]
        rows.append(
            (
                row_id,
                rng.choice([f"{label}", f"{label}.0"] * 9 + [None, "yes", "2"]),
                *cells,
            )
        )
    return rows + rows[:5]


def _generate_logits(rng):
    rows = []

    def log_outputs(run, epoch, stage, outputs, hour=0):
        logged_at = START_TIME + timedelta(hours=hour)
        rows.extend(
            (pair_id, run, epoch, stage, *output, logged_at)
            for pair_id, output in enumerate(outputs)
        )

    def generate_noisy_outputs(n, n_logits):
        labels = [rng.randint(0, 1) for _ in range(n)]
        return [(y, [0.5, rng.randint(-6, 4) / 2 + y][-n_logits:]) for y in labels]

    extreme_outputs = [
        (0, [800.0]),
        (1, [-800.0]),
        (1, [800.0]),
        (0, [0.0]),
        (1, [-0.0]),
        (0, [37.0]),
    ]
    invalid_outputs = [
        (None, [1.0]),
        (2, [1.0]),
        (1, None),
        (1, []),
        (1, [NAN]),
        (0, [1.0, INFINITY]),
    ]
    invalid_outputs += [(0, [1.0, 2.0, 3.0]), (1, [None, 1.0])]
    for stage in ("validation", "test"):
        for epoch in (1, 2, 4):
            log_outputs(
                "one_logit",
                epoch,
                stage,
                generate_noisy_outputs(30, 1) + extreme_outputs[: 3 * (epoch - 1)],
            )
            log_outputs("two_logits", epoch, stage, generate_noisy_outputs(30, 2))
            log_outputs(
                "learned_nothing",
                epoch,
                stage,
                [(pair_id % 2, [0.0]) for pair_id in range(7 * epoch)],
            )
        log_outputs(
            "two_logits",
            2,
            stage,
            invalid_outputs + generate_noisy_outputs(10, 2),
            hour=5,
        )
        log_outputs("one_class", 1, stage, [(1, [2.0]), (1, [3.0])])
    log_outputs("never_tested", 1, "validation", [(0, [-2.0]), (1, [3.0]), (1, [4.0])])
    log_outputs("withdrawn", 1, "test", generate_noisy_outputs(8, 1))
    log_outputs("withdrawn", 1, "test", invalid_outputs, hour=1)
    rows += rows[::17]
    rng.shuffle(rows)
    return rows
