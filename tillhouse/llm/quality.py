"""Document quality filtering: remove per-host boilerplate lines and reject documents with too little content left.

Each text is scanned once to compute its metrics and line hashes. Only those are aggregated and shuffled.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.functions.measures import alias_columns
from tillhouse.llm.frames import (
    Workspace,
    wrap_rows,
    content_key,
    materialize,
    to_utf8_bytes,
)
from tillhouse.llm.shingles import shingles
from tillhouse.llm.tasks import map_rows
from tillhouse.operators.joins import salted_join

# Characters that are rare in prose, and common in markup and spam.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WHITE_SPACE = b" \t\n\v\f\r"
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering and boilerplate detection.

    A document fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    of its words are in repeated windows.

    A line is boilerplate for a host if it appears in more than `max_line_documents` of the host's distinct texts
    and in more than `max_line_share` of them. A document is also rejected if boilerplate removal drops more than
    `max_removed_percent` of its words or leaves fewer than `min_words`.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 4
    max_line_share: float = 0.01
    max_removed_percent: int = 70


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the id, `MEASURES` and rule results for each row of `docs` (`doc_id`, `text` and `host_col`).

    The results are `base_failed`, `kept`, and the boilerplate counts `n_removed_lines` and `n_removed_words`.
    Line comparison ignores case, spacing and digit values. Exact duplicates count once, so duplication alone does
    not make their lines boilerplate. A null host is treated as a separate host. A null text has no words and fails.
    """
    with Workspace(docs.sparkSession) as workspace:
        metrics = workspace.stage(_compute_measures(docs, host_col))
        verdicts = workspace.stage(_compute_verdicts(metrics, rules, workspace))
        doc_keys = metrics.select("doc_id", "key")
        joined = salted_join(
            doc_keys, verdicts, ["key"], verdicts.select("key", "copies"), "doc_id"
        )
        removed_line_count = (
            F.size("removed_lines").cast("long").alias("n_removed_lines")
        )
        return materialize(
            joined.select(
                "doc_id",
                *MEASURES,
                "base_failed",
                "kept",
                removed_line_count,
                "n_removed_words",
            )
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with boilerplate lines removed from `text`."""
    with Workspace(docs.sparkSession) as workspace:
        verdicts = _compute_verdicts(
            _compute_measures(docs, host_col), rules, workspace
        )
        affected = verdicts.filter(~F.col("kept") | (F.col("n_removed_words") > 0))
        affected = materialize(
            affected.select("key", "copies", "kept", "removed_lines")
        )
    keyed_docs = wrap_rows(docs, key=content_key(to_utf8_bytes("text"), host_col))
    joined = salted_join(
        keyed_docs, affected, ["key"], affected.select("key", "copies"), "row.doc_id"
    )
    accepted_docs = joined.filter(F.coalesce("kept", F.lit(True))).withColumn(
        "lines", F.split("row.text", "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    return accepted_docs.select(
        F.col("row")
        .withField("text", F.coalesce(cleaned_text, "row.text"))
        .alias("row")
    ).select("row.*")


def measure(content: bytes) -> tuple[int, ...]:
    """Compute the `MEASURES` of a UTF-8 text, splitting words on ASCII whitespace.

    Returns the counts of words, code points in words, `SYMBOLS`, non-blank lines that duplicate an earlier line,
    and words covered by any `REPEAT_WINDOW_WORDS`-word window that occurs more than once.
    """
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.strip()]
    return (
        len(words),
        len(content.translate(None, _WHITE_SPACE).decode(errors="replace")),
        len(content) - len(content.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    # Materialize and compare only windows with a duplicate hash, to limit memory use on long texts.
    hashes = np.fromiter(map(hash, shingles(words, REPEAT_WINDOW_WORDS)), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidate_starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()

    def get_window(start: int) -> bytes:
        return b" ".join(words[start : start + REPEAT_WINDOW_WORDS])

    window_counts = Counter(map(get_window, candidate_starts))
    repeat_starts = [
        start for start in candidate_starts if window_counts[get_window(start)] > 1
    ]
    return int(
        np.minimum(np.diff([*repeat_starts, len(words)]), REPEAT_WINDOW_WORDS).sum()
    )


def _hash_lines(content: bytes) -> list[tuple[int, int, int]]:
    """Return the line index, normalised-text hash and word count of each non-blank line."""
    normalised = (
        content.decode(errors="replace").lower().encode().translate(_DIGITS_AS_ZERO)
    )
    lines = enumerate(line.split() for line in normalised.split(b"\n"))
    return [
        (i, xxh3_64_intdigest(b" ".join(words)) - (1 << 63), len(words))
        for i, words in lines
        if words
    ]


def _compute_measures(docs: DataFrame, host_col: str) -> DataFrame:
    columns = alias_columns(
        key=content_key(to_utf8_bytes("text"), host_col),
        host=F.xxhash64(host_col),
        content=to_utf8_bytes("text"),
    )
    metrics_ddl = ", ".join(f"{name} long" for name in MEASURES)
    return map_rows(
        docs.select("doc_id", *columns),
        lambda doc_id, key, host_hash, content: (
            doc_id,
            key,
            host_hash,
            *measure(content),
            _hash_lines(content),
        ),
        f"doc_id long, key binary, host long, {metrics_ddl}, lines array<struct<number: int, line: long, words: int>>",
    )


def _compute_verdicts(
    metrics: DataFrame, rules: QualityRules, workspace: Workspace
) -> DataFrame:
    """Evaluate the rules and return one row per `key`, which identifies a (text, host) pair."""
    first_values = (F.first(name).alias(name) for name in ("host", *MEASURES, "lines"))
    distinct_texts = workspace.stage(
        metrics.groupBy("key").agg(F.count("*").alias("copies"), *first_values)
    )
    boilerplate = workspace.stage(
        _find_boilerplate_lines(distinct_texts, rules, workspace)
    )
    lines = distinct_texts.select("key", "host", F.inline("lines"))
    matched_lines = salted_join(
        lines,
        boilerplate.drop("text_ct"),
        ["host", "line"],
        boilerplate,
        "key",
        "inner",
    )
    removals = matched_lines.groupBy("key").agg(
        *alias_columns(
            removed_lines=F.collect_list("number"), n_removed_words=F.sum("words")
        )
    )
    joined = (
        distinct_texts.drop("lines")
        .join(removals, "key", "left")
        .fillna({"n_removed_words": 0})
    )
    return joined.withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "base_failed": _fails_base_rules(rules),
            "kept": ~_fails_base_rules(rules) & ~_fails_removal_limits(rules),
        }
    )


def _find_boilerplate_lines(
    texts: DataFrame, rules: QualityRules, workspace: Workspace
) -> DataFrame:
    """Return the `host`, `line` hash and text count of each line that exceeds both boilerplate thresholds."""
    host_counts = workspace.stage(
        texts.groupBy("host").agg(F.count("*").alias("host_text_ct"))
    )
    lines = texts.select(
        "host", F.explode(F.array_distinct("lines.line")).alias("line")
    )
    line_counts = lines.groupBy("host", "line").agg(F.count("*").alias("text_ct"))
    frequent_lines = salted_join(
        line_counts.filter(F.col("text_ct") > rules.max_line_documents),
        host_counts,
        ["host"],
        host_counts,
        "line",
    )
    exceeds_max_share = F.col("text_ct") > F.col("host_text_ct") * rules.max_line_share
    return frequent_lines.filter(exceeds_max_share).select("host", "line", "text_ct")


def _fails_base_rules(rules: QualityRules) -> Column:
    word_count = F.col("n_words")
    return (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )


def _fails_removal_limits(rules: QualityRules) -> Column:
    word_count = F.col("n_words")
    removed_count = F.col("n_removed_words")
    return (word_count - removed_count < rules.min_words) | (
        100 * removed_count > rules.max_removed_percent * word_count
    )
