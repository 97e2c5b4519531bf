"""Regex patterns and helpers for splitting and matching text."""

import re
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN = r"\p{IsHan}"
OTHER_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]"
WHITE_SPACE = r"\p{IsWhite_Space}"

_MAX_LINEAR_BRANCHES = 8


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def single_line(text: Column | str) -> Column:
    """Replace every carriage return and line feed with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of a Java regex from left to right, or the given capture `group` of each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def longest_term_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches the longest of the literal `terms` at a given position.

    The regex is structured as a prefix trie, so matching follows one path instead of trying every term.
    """
    terms = sorted(set(terms) - {""})
    return _build_trie_pattern(terms) if terms else "(?!)"


def _build_trie_pattern(suffixes: Sequence[str]) -> str:
    groups = groupby(
        (suffix for suffix in suffixes if suffix), key=lambda suffix: suffix[0]
    )
    branches = [
        (re.escape(char), _build_trie_pattern([suffix[1:] for suffix in group]))
        for char, group in groups
    ]
    if not branches:
        return ""
    return (
        f"(?:{_build_alternation(branches)})?"
        if suffixes[0] == ""
        else _build_alternation(branches)
    )


def _build_alternation(branches: Sequence[tuple[str, str]]) -> str:
    """Join branches sorted by first character into an alternation. Long lists use a binary search by character range."""
    if len(branches) == 1:
        return "".join(branches[0])
    if len(branches) <= _MAX_LINEAR_BRANCHES:
        return (
            "(?:" + "|".join(char + subpattern for char, subpattern in branches) + ")"
        )
    halves = branches[: len(branches) // 2], branches[len(branches) // 2 :]
    return (
        "(?:"
        + "|".join(
            f"(?=[{half[0][0]}-{half[-1][0]}]){_build_alternation(half)}"
            for half in halves
        )
        + ")"
    )
