"""Small synthetic corpora for tests."""

import os
import random
import re
import string
from collections import Counter

from pyspark.sql.functions import lit

from tests.rows import make_df
from wakeline.llm.corpus import DOCUMENTS_SCHEMA

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row rows size shard slot group digest count word place score position fingerprint start stop ids kept a.b"
).split()


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ten", "sur", "é", "bra", "un", "o", "vix"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Covers nulls in every column, blank and very long texts, a very long word, ties, duplicate rows and duplicate ids.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\x0b\x0c\r", "en", "web"),
    (4, "12 + 34 = 46!", "en", None),
    (5, "One", None, "books"),
    (6, "oNE", "en", "books"),
    (7, "Ça ira, ÇA IRA\u00a0ΟΔΟΣ İ 日本語 🙂 e\u0301 \x00\x1f don't", "fr", "Web"),
    (8, generate_text(1, 120), "en", "web"),
    (8, generate_text(1, 120), "en", "web"),
    (8, generate_text(2, 90), "en", "books"),
    (None, generate_text(3, 70), "en", "web"),
    (None, generate_text(4, 60), "de", "é"),
    (None, None, None, None),
    (-(2**63), generate_text(5, 30_000), "en", "web"),
    (2**63 - 1, "x" * 3000 + generate_text(6, 400).replace(" ", ""), "de", "books"),
]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` tuples, optionally extended with a language and a source."""
    records = [
        dict(zip(("doc_id", "text", "lang", "source"), row, strict=False))
        for row in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, records).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
