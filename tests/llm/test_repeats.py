"""Test the run-length index and its sharding against a brute-force count of every window."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    with_conflicting_values,
)
from tillhouse.llm import bloom
from tillhouse.llm.anchors import find_anchor_runs
from tillhouse.llm.frames import Workspace, materialize
from tillhouse.llm.repeats import find_repeats, remove_repeats
from tillhouse.llm.run_index import RunIndex, build_suffix_array

TEXTS = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababababa"]), max_size=20
).map(b"".join)
DETERMINISTIC_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def reference_repeats(
    texts: list[bytes], window_size: int
) -> list[tuple[tuple, bytes]]:
    """Return each text's repeated spans and the bytes outside those spans."""
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                mask[start : start + window_size] = b"\1" * window_size
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        results.append(
            (
                spans,
                bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
            )
        )
    return results


def assert_repeats(spark, rows, window_size, **options):
    texts = [(row[1] or "").encode() for row in rows]
    expected = [
        (row[0], len(text), *repeats)
        for row, text, repeats in zip(
            rows, texts, reference_repeats(texts, window_size)
        )
    ]
    actual = find_repeats(
        with_conflicting_columns(documents(spark, rows)), window_size, **options
    ).collect()
    assert to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in actual
    ) == to_multiset(expected)


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(1, 3), min_size=1, max_size=80))
def test_suffixes_are_sorted(symbols):
    assert build_suffix_array(np.array(symbols))[0].tolist() == sorted(
        range(len(symbols)), key=lambda n: symbols[n:]
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_matching_statistics_equal_brute_force_longest_matches(texts):
    counts = Counter(
        text[a:b]
        for text in texts
        for a in range(len(text))
        for b in range(a + 1, len(text) + 1)
    )
    expected = [
        sum(counts[text[start:end]] > 1 for end in range(start + 1, len(text) + 1))
        for text in texts
        for start in range(len(text) + 1)
    ]
    assert RunIndex(texts).matching_statistics().tolist() == expected


@DETERMINISTIC_SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_first_copies_cover_each_distinct_window_once(texts):
    spans = RunIndex(texts).first_copies(5)
    windows = [
        texts[n][offset : offset + 5]
        for n, start, end in spans
        for offset in range(start, end - 4)
    ]
    assert sorted(windows) == sorted(
        {text[offset : offset + 5] for text in texts for offset in range(len(text) - 4)}
    )


def test_near_duplicates_add_few_runs():
    texts = [replace_words(generate_text(1, 500), n).encode() for n in range(40)]
    assert len(RunIndex(texts).run_symbols) < 2 * len(RunIndex(texts[:1]).run_symbols)


@DETERMINISTIC_SETTINGS
@given(st.lists(TEXTS, max_size=4), st.integers(1, 8))
def test_each_window_is_in_one_run_and_equal_windows_share_an_anchor(
    texts, anchor_size
):
    anchor_by_window = {}
    for text in (text for text in texts if len(text) >= 8):
        runs = find_anchor_runs(text, 8, anchor_size).tolist()
        windows = [
            (offset, anchor)
            for anchor, start, end, _ in runs
            for offset in range(start, end - 7)
        ]
        assert [offset for offset, _ in windows] == list(range(len(text) - 7))
        assert all(
            anchor_by_window.setdefault(text[offset : offset + 8], anchor) == anchor
            for offset, anchor in windows
        )


def test_find_repeats_handles_edge_cases_and_all_repeat_types(spark):
    passage = generate_text("passage", 90)
    boundary_text = generate_text("edge", 200).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_documents(),
        *(
            (n, f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}")
            for n in range(20, 23)
        ),
        *(
            (n, replace_words(generate_text("near", 900), 100 * n - 2950))
            for n in range(30, 34)
        ),
        (40, f"{generate_text('twice', 80)} and {generate_text('twice', 80)}"),
        (41, "=" * 401),
        (42, "-" * 400),
        (43, "ab " * 30_000 + generate_text(43, 80)),
        (44, f"<{boundary_text[:400]}>{boundary_text[400:799]}<"),
        (45, f"[{boundary_text[:400]}]{boundary_text[400:799]}["),
        (46, generate_text(8, 60_000)[30_000:31_000]),
    ]
    assert_repeats(spark, rows, 400)


@pytest.mark.parametrize(("size", "shard_bytes"), [(48, 400), (1, 50)])
def test_results_are_exact_when_frequent_passage_overflows_shard(
    spark, many_partitions, size, shard_bytes
):
    rng = random.Random(size)

    def generate_noise() -> str:
        return "".join(rng.choices("xy", k=rng.randint(0, 14))) + chr(
            rng.randint(0x100, 0x7FF)
        )

    passages = [generate_text("hot", 30), generate_text("warm", 9)[:38]]
    rows = [
        (n, generate_noise()[::-1] + passages[n % 2] + generate_noise())
        for n in range(300)
    ]
    assert_repeats(spark, rows, size, shard_bytes=shard_bytes)


def measure_shuffle_bytes(df) -> int:
    """Collect `df` and return the number of bytes shuffled. Adaptive query execution must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    shuffle_bytes = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffle_bytes += node.longMetric("dataSize").value()
    return shuffle_bytes


def make_mostly_unique_docs(unique_count: int, word_count: int) -> list[tuple]:
    """Build unique documents, plus two that share a passage and two duplicates. Only those four have negative IDs."""
    overlapping = [
        (n, generate_text(f"start {n}", 30) + generate_text("passage", word_count))
        for n in (-1, -2)
    ]
    duplicates = [(n, generate_text("copy", word_count)) for n in (-3, -4)]
    return [
        *((n, generate_text(n, word_count)) for n in range(unique_count)),
        *overlapping,
        *duplicates,
    ]


def test_texts_without_repeats_are_not_shuffled(spark, configure, monkeypatch):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = make_mostly_unique_docs(200, 600)
    docs_df = materialize(documents(spark, rows))
    original_stage = Workspace.stage
    shuffle_sizes = []
    corpus_bytes = sum(len(text.encode()) for _, text in rows)

    def measure_and_stage(workspace, df):
        shuffle_sizes.append(measure_shuffle_bytes(df))
        return original_stage(workspace, df)

    monkeypatch.setattr(Workspace, "stage", measure_and_stage)
    repeats_df = find_repeats(docs_df, min_bytes=3000)
    assert 0 < sum(shuffle_sizes) < corpus_bytes / 3
    assert 0 < measure_shuffle_bytes(repeats_df) < corpus_bytes / 20
    assert to_multiset(
        (row.doc_id, bool(row.spans)) for row in repeats_df.collect()
    ) == to_multiset((n, n < 0) for n, _ in rows)


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    duplicates = [(1000 + n, generate_text(f"pair {n // 2}", 90)) for n in range(300)]
    assert_repeats(
        spark,
        [*make_mostly_unique_docs(100, 90), *duplicates, (None, None), (7, "")],
        400,
    )


def test_remove_repeats_keeps_valid_utf8_and_drops_fully_repeated_rows(spark):
    shared = "x" + generate_text("shared", 20) + "x"
    # The two characters after the passage share their first UTF-8 byte, so the span ends mid-character.
    rows = [
        (1, f"A{shared}é one", "s"),
        (2, f"B{shared}è two", None),
        (3, shared, "s"),
        (4, None, "s"),
        (5, "", "s"),
    ]
    cleaned_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), min_bytes=50
    )
    assert to_multiset(cleaned_df) == with_conflicting_values(
        [(1, "A one", "s"), (2, "B two", None), *rows[3:]]
    )


def test_empty_input_has_no_repeats(spark):
    assert find_repeats(documents(spark, [])).count() == 0
