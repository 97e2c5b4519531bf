"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

_SYLLABLES = "ka lo mi ne su ra té vü po zi an or eß wy".split()
_EDGE_CASE_TEXT = "It's ΣΟΦΟΣ İ e\u0301 \u0301x 漢字 🙂\u00a0nbsp\u2028line \x1c\x85 nul\x00 12345 <|endoftext|> #$%\n\n\n  end "

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key salt salt_ct spans copies kept lines row_key removed_lines fingerprint leaks host a.b".split()


def generate_text(seed, word_count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at `positions` with placeholders."""
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and duplicate ids."""
    return [
        (5, generate_text(5, 120), "a"),
        (5, generate_text(5, 120), "a"),
        (5, generate_text(6, 90), None),
        (None, generate_text(7, 100), "a"),
        (None, None, None),
        (-3, "", "b"),
        (8, None, "b"),
        (9, " \t\r\n\v\f ", "b"),
        (10, "One", "b"),
        (11, "Two  WORDS", "b"),
        (12, _EDGE_CASE_TEXT, "b"),
        (2**62, generate_text(8, 60_000), "c"),
    ]


def documents(spark, rows) -> DataFrame:
    """Build a multi-partition documents DataFrame, using a default source for rows that omit it."""
    return frame(
        spark, DOCUMENT_SCHEMA, [(*row, "site")[:3] for row in rows]
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def with_conflicting_values(rows) -> Counter:
    return to_multiset(
        (*row, *(f"own {name}" for name in CONFLICTING_COLUMNS)) for row in rows
    )
