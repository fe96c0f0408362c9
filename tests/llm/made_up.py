"""Synthetic documents and helpers for the tests."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = [
    "variant",
    "key",
    "row",
    "node",
    "score",
    "digest",
    "start",
    "_salt",
    "_place",
    "ids",
]

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "Two WORDS"),
    (905, "ÉCOLE école İß  \x1c\x85 雨が降る 🙂🙂 é a\x00b it's 12345"),
    (906, "a repeated row of some words"),
    (906, "a repeated row of some words"),
    (906, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (2**62 + 1, "an id that no double can hold"),
    (-5, "z" * 3000),
]


def random_text(seed: int, num_words: int) -> str:
    """Generate text from random words of two to four syllables."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "co",
        "dré",
        "en",
        "fa",
        "gu",
        "hi",
        "ka",
        "lü",
        "mi",
        "no",
        "pe",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(spark, rows, partitions: int = 3):
    """Create a document DataFrame from ``rows``, adding all ``COLLIDING_COLUMN_NAMES``."""
    schema = DOCUMENT_SCHEMA + "".join(
        f", `{name}` string" for name in COLLIDING_COLUMN_NAMES
    )
    padded_rows = [(*row, *COLLIDING_COLUMN_NAMES) for row in rows]
    return spark.createDataFrame(padded_rows, schema).coalesce(partitions)


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def write_table(df, folder, name: str = "documents") -> str:
    """Write a DataFrame as Parquet to a dataset directory and return the directory path."""
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
