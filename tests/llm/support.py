"""Helpers for building small test corpora. All texts are synthetic."""

import random

import xxhash

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "order_id",
    "text_hash",
    "hash_a",
    "node",
    "lines",
    "words",
    "copy",
    "spans",
    "a.b",
)


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(str(seed))
    syllables = ["ka", "lo", "mi", "ré", "su", "ta", "vö", "ne", "pi", "do"]
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits, alphabet="xyzé"):
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def edge_case_rows(first_id=10_000):
    """Return rows covering null, blank and very long texts, null IDs, an ID with two texts, and a duplicate row."""
    texts = [
        None,
        "",
        " \n\t\r\n",
        "x",
        generate_text(-1, 40_000),
        "𝒳 東京 🙂 İß " * 30,
        generate_text(-2, 60),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(-3, 60)),
        (None, generate_text(-2, 60)),
        (None, None),
        (-5, generate_text(-4, 30)),
    ]


def sort_in_corpus_order(rows):
    def sort_key(row):
        digest = xxhash.xxh64((row[1] or "").encode(), seed=42).digest()
        return row[0] is None, row[0] or 0, int.from_bytes(digest, "big", signed=True)

    return sorted(rows, key=sort_key)


def normalize_rows(rows):
    return sorted(map(tuple, rows), key=repr)
