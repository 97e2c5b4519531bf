"""Compare the generic operators with plain Python implementations, using skewed data with one hot key and some nulls."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import MARCH_1_MS, frame, collect_sorted_rows
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.joins import lookup, union_by_name, semi_join, anti_join
from tillhouse.operators.keyed import (
    earliest,
    latest,
    partial_update,
    with_field_timestamps,
)
from tillhouse.operators.matching import with_matches
from tillhouse.operators.ordered import with_next, with_previous, with_running_max
from tillhouse.operators.ranking import with_rank
from tillhouse.operators.revisions import retract_revisions
from tillhouse.operators.temporal import as_of_join, interval_join
from tillhouse.operators.windows import aggregate_by_window

EVENT_SCHEMA = "key string, ts_ms bigint, seq bigint, value int"


def make_skewed_events(count: int, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None, *"abcde"]
    values = [None] * 30 + list(range(30))
    return [
        (rng.choice(keys), rng.randrange(-20, 60), seq, rng.choice(values))
        for seq in range(count)
    ]


def group_events_by_key(events) -> list[list[tuple]]:
    by_key = defaultdict(list)
    for event in sorted(events, key=lambda event: event[1:3]):
        by_key[event[0]].append(event)
    return list(by_key.values())


def test_latest_and_earliest_return_full_rows(spark):
    events = make_skewed_events(200)
    df = frame(spark, EVENT_SCHEMA, events)
    assert set(collect_sorted_rows(latest(df, ["key"]))) == {
        group[-1] for group in group_events_by_key(events)
    }
    assert set(collect_sorted_rows(earliest(df, ["key"]))) == {
        min(group, key=lambda row: row[2]) for group in group_events_by_key(events)
    }


def test_late_partial_update_sets_only_fields_left_null_by_newer_updates(spark):
    def make_timestamped_updates(*rows):
        updates_df = frame(
            spark, "id int, ts_ms bigint, seq bigint, a string, b int", rows
        )
        return with_field_timestamps(updates_df, ["a", "b"]).drop("ts_ms", "seq")

    stored_df = partial_update(
        make_timestamped_updates((1, 1, 1, "x", 1), (1, 3, 2, None, 4)), ["id"]
    )
    merged_df = partial_update(
        union_by_name(stored_df, make_timestamped_updates((1, 2, 3, "y", 2))), ["id"]
    )
    assert collect_sorted_rows(merged_df, "id", "a", "b") == [(1, "y", 4)]


def test_lookup_miss_drops_row_or_returns_null_or_default(spark):
    df = frame(spark, "code string", [("known",), ("nameless",), ("unknown",), (None,)])
    lookup_df = frame(
        spark, "code string, name string", [("known", "fine"), ("nameless", None)]
    )
    matched_rows = [("known", "fine"), ("nameless", None)]
    assert collect_sorted_rows(lookup(df, lookup_df, ["code"], "inner")) == matched_rows
    assert collect_sorted_rows(lookup(df, lookup_df, ["code"])) == [
        (None, None),
        *matched_rows,
        ("unknown", None),
    ]
    assert collect_sorted_rows(
        lookup(df, lookup_df, ["code"], default={"name": "?"})
    ) == [(None, "?"), *matched_rows, ("unknown", "?")]


def test_semi_and_anti_joins_are_null_safe(spark):
    df = frame(spark, "a string, b int", [(None, 1), ("k", None), ("k", 1), ("z", 1)])
    keys_df = frame(spark, "a string, b int", [(None, 1), ("k", None), ("k", None)])
    assert collect_sorted_rows(semi_join(df, keys_df)) == [(None, 1), ("k", None)]
    assert collect_sorted_rows(anti_join(df, keys_df)) == [("k", 1), ("z", 1)]
    assert collect_sorted_rows(semi_join(df, keys_df.limit(0))) == []


def test_previous_and_next_rows_are_found_across_range_partitions(
    spark, many_partitions
):
    events = make_skewed_events(400)
    df = frame(spark, EVENT_SCHEMA, events)
    order_by = ["ts_ms", "seq"]
    pairs = {
        (before[2], after[2])
        for group in group_events_by_key(events)
        for before, after in zip(group, group[1:])
    }
    lag_rows = (
        with_previous(df, ["key"], order_by, []).select("previous.seq", "seq").collect()
    )
    lead_rows = (
        with_next(df, ["key"], order_by, ["seq"]).select("seq", "next.seq").collect()
    )
    assert set(map(tuple, lag_rows)) == pairs | {
        (None, group[0][2]) for group in group_events_by_key(events)
    }
    assert set(map(tuple, lead_rows)) == pairs | {
        (group[-1][2], None) for group in group_events_by_key(events)
    }


def test_running_max_propagates_across_all_null_range_partitions(
    spark, many_partitions
):
    events = [
        (key, ts, seq, value if seq % 40 == 0 else None)
        for key, ts, seq, value in make_skewed_events(400)
    ]
    expected = {}
    for group in group_events_by_key(events):
        running_max = accumulate(
            (-1 if event[3] is None else event[3] for event in group), max, initial=-1
        )
        expected |= {
            event[2]: None if value < 0 else value
            for event, value in zip(group, running_max)
        }
    result_df = with_running_max(
        frame(spark, EVENT_SCHEMA, events),
        ["key"],
        ["ts_ms", "seq"],
        F.col("value"),
        "highest",
    )
    assert dict(result_df.select("seq", "highest").collect()) == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_continue_across_range_partitions(spark, many_partitions, keys):
    events = make_skewed_events(400)
    groups = group_events_by_key(
        events if keys else [(None, *event[1:]) for event in events]
    )
    ranked_df = with_rank(frame(spark, EVENT_SCHEMA, events), keys, ["ts_ms", "seq"])
    expected = {
        event[2]: rank for group in groups for rank, event in enumerate(group, start=1)
    }
    assert dict(ranked_df.select("seq", "rank").collect()) == expected


@pytest.mark.parametrize("within_ms", [None, 3])
def test_as_of_join_matches_latest_event_at_or_before_timestamp(
    spark, many_partitions, within_ms
):
    probes = make_skewed_events(200, seed=2)
    events = make_skewed_events(60, seed=3)

    def find_latest_seq(key, as_of_ms):
        earliest_ms = -99 if within_ms is None else as_of_ms - within_ms
        candidates = [
            (ts, seq)
            for event_key, ts, seq, _ in events
            if key and event_key == key and earliest_ms <= ts <= as_of_ms
        ]
        return max(candidates)[1] if candidates else None

    input_dfs = frame(spark, EVENT_SCHEMA, probes), frame(spark, EVENT_SCHEMA, events)
    joined_df = as_of_join(
        *input_dfs, ["key"], F.col("ts_ms"), ["ts_ms", "seq"], "found", within_ms
    )
    assert collect_sorted_rows(joined_df, "seq", "found.seq") == [
        (seq, find_latest_seq(key, ts)) for key, ts, seq, _ in probes
    ]


@pytest.mark.parametrize("within_ms", [0, 4])
def test_interval_join_returns_each_pair_in_range_once(spark, within_ms):
    left = make_skewed_events(80, seed=4)
    right = make_skewed_events(80, seed=5)
    right_df = frame(
        spark, "key string, other_ms bigint, other_seq bigint, other_value int", right
    )
    joined_df = interval_join(
        frame(spark, EVENT_SCHEMA, left),
        right_df,
        ["key"],
        "ts_ms",
        "other_ms",
        within_ms,
    )
    expected = [
        (a[2], b[2])
        for a in left
        for b in right
        if a[0] and a[0] == b[0] and abs(a[1] - b[1]) <= within_ms
    ]
    assert collect_sorted_rows(joined_df, "seq", "other_seq") == expected


def test_revisions_and_retractions_sum_to_latest_values(spark):
    events = [event for event in make_skewed_events(100) if event[0]]
    signed_df = retract_revisions(
        frame(spark, EVENT_SCHEMA, events), ["key"], ["value"]
    )
    totals_df = signed_df.groupBy("key").agg(
        F.sum("sign"), F.coalesce(F.sum("value"), F.lit(0))
    )
    assert set(collect_sorted_rows(totals_df)) == {
        (group[-1][0], 1, group[-1][3] or 0) for group in group_events_by_key(events)
    }


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    df = frame(spark, "ts bigint", [(MARCH_1_MS + offset,) for offset in (-1, 0, 9999)])
    assert collect_sorted_rows(
        aggregate_by_window(df, "ts", "10 seconds", ct=F.count("*"))
    ) == [
        ("2025-02-28 23:59:50", "2025-03-01 00:00:00", "2025-02-28", 1),
        ("2025-03-01 00:00:00", "2025-03-01 00:00:10", "2025-03-01", 2),
    ]


@pytest.mark.parametrize(
    "max_pattern_terms", [1000, 0], ids=["as one pattern", "as a join"]
)
def test_term_matching_is_leftmost_longest(spark, max_pattern_terms):
    rng = random.Random(6)
    alphabet = "ab.+\\]^-&$( 迷雾𠮷😀\n"
    terms = {
        "".join(rng.choices(alphabet, k=rng.randint(2, 3))) for _ in range(300)
    } | {"a", "😀"}
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(alphabet, k=rng.choice((3, 30, 900))))
            for _ in range(30)
        ),
    ]

    def find_matches(text):
        matches, pos = [], 0
        while pos < len(text):
            term = max(
                (term for term in terms if text.startswith(term, pos)),
                key=len,
                default=None,
            )
            matches += [term] if term else []
            pos += len(term) if term else 1
        return matches

    df = frame(spark, "id int, text string", enumerate(texts))
    words_df = frame(spark, "word string", zip(terms))
    matched_df = with_matches(
        df, F.col("text"), words_df, "hits", max_pattern_terms=max_pattern_terms
    )
    assert collect_sorted_rows(matched_df, "id", "hits") == [
        (n, find_matches(text or "")) for n, text in enumerate(texts)
    ]


def test_regex_and_join_matching_apply_same_fallback_to_unmatched_text(spark):
    df = frame(spark, "text string", [("台灯罩 x20灯+led",)])
    words_df = frame(spark, "word string", [("台灯",), ("灯罩",)])
    for max_pattern_terms in (2, 1):
        matched_df = with_matches(
            df,
            F.col("text"),
            words_df,
            "hits",
            r"\p{IsHan}|[a-z0-9]++",
            max_pattern_terms,
        )
        assert matched_df.first().hits == ["台灯", "罩", "x20", "灯", "led"]


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = random.Random(7).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(200, 240)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (9, 9),
    ]
    components_df = connected_components(frame(spark, "a int, b int", edges))
    assert Counter(root for _, root in components_df.collect()) == {
        100: 59,
        200: 40,
        1: 2,
    }


def test_page_rank_matches_closed_form_solution(spark):
    # Nodes 0 and 1 form a rank sink, node 5 is a dangling node, and node 6 has no incoming edges.
    edges = [
        (0, 1, 3),
        (1, 0, 1),
        (2, 0, 1),
        (2, 3, 5),
        (3, 4, 1),
        (4, 2, 2),
        (4, 5, 1),
        (6, 2, 1),
    ]
    weights = np.zeros((7, 7))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[5] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(7) - 0.5 * transition_matrix.T, np.full(7, 0.5 / 7)
    )
    ranked_df = page_rank(
        frame(spark, "source int, target int, weight bigint", edges),
        damping=0.5,
        tolerance=1e-6,
    )
    assert [
        score for _, score in collect_sorted_rows(ranked_df, "node", "score")
    ] == pytest.approx(expected, abs=1e-6)
