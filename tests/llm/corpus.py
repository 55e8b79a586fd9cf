"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

SYLLABLES = {
    "aa": "th er on an ing ly sh wh ed the".split(),
    "bb": "eau oi qu é è ment ier ç aux le".split(),
    "cc": "sch ung keit ü ö ei tz pf ß ver".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row entry words lines windows score kept label draw fields id host digest n".split()

# A null ID, null and blank texts, a duplicate row, one ID with two texts, and unusual characters.
EDGE_CASE_ROWS = [
    (None, "a text without an id", "aa"),
    (9001, None, None),
    (9002, "", "aa"),
    (9003, " \t\r\n\x0b\x0c", "bb"),
    (9004, "the same row twice", "aa"),
    (9004, "the same row twice", "aa"),
    (9005, "12 34 !?", None),
    (
        9006,
        "Ünï\u00a0code ΣΊΣΥΦΟΣ 𝒳 e\u0301 \x00 nul\x00 日本語 <|endoftext|> it's",
        "cc",
    ),
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word deletions, substitutions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"x{seed}x{edit_index}"
        words[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, words[position]]]
        )
    return " ".join(words)


def tokenize_words(text: str | None, lower_case: bool = True) -> list[str]:
    translation_table = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        if lower_case
        else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(translation_table))


def table(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame with extra columns to expose name collisions with operator internals."""
    df = spark.createDataFrame(rows, schema)
    extra_columns = (
        f"'x' AS {name}" for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def make_document_rows(texts, lang: str = "aa") -> list[tuple]:
    return [(doc_id, text, lang) for doc_id, text in enumerate(texts)]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
