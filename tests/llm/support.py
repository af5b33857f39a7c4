"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nÉcole  ÉCOLE   \nécole\x00 😀　\n\u0085 it's 'll\r\n\r\n",
    "a <|endoftext|> b<|endoftext|>  \x1c c ",
    "x" * 30_000,
]


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=5000):
    """Generate seeded random text with ten words per sentence and three sentences per line."""
    rng = Random(seed)
    words = (
        "".join("aeinorstlu"[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(num_words)
    )
    separators = (
        {9: ". ", 19: ". ", 29: ".\n"}.get(i % 30, " ") for i in range(num_words)
    )
    return "".join(word + sep for word, sep in zip(words, separators)).rstrip()


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def make_edge_case_rows():
    """Return edge-case and very long texts, a duplicate row, an id with two texts and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)], -3))
    rows += [(2**62, generate_text(2, 40))] * 2
    return [*rows, (70, "first"), (70, "second"), (None, generate_text(3, 40))]


def get_texts_by_id(rows):
    """Map each non-null id to its max text, matching operators that need one row per id."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[1] or ""
    )
    return dict(sorted({row[0]: row[1] for row in sorted_rows}.items()))


def with_conflicting_columns(df, col_names):
    """Add columns whose names collide with an operator's own, plus one with a dotted name."""
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in [*col_names.split(), "a.b"])
    )
