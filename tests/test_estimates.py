"""Tests that approximate query results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, select_rows
from tillhouse.plans import quality
from tillhouse.queries.comments import approx_event_dedup
from tillhouse.queries.quality import approx_hot_keys
from tillhouse.queries.traffic import approx_active_devices, approx_dwell_quantiles


@pytest.fixture(params=["sf0.1", "hostile"])
def folder(request, data_root, hostile_folder):
    return hostile_folder if request.param == "hostile" else data_root / request.param


def test_active_device_and_user_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        -- uses: page_views
        SELECT d.cur_date, d.ch, span_days, count(DISTINCT mid), count(DISTINCT uid)
        FROM (SELECT DISTINCT cur_date, ch, unnest([1, 7]) AS span_days FROM page_views) d
        JOIN page_views v ON v.ch IS NOT DISTINCT FROM d.ch
            AND d.cur_date::DATE - v.cur_date::DATE BETWEEN 0 AND span_days - 1
        GROUP BY ALL
    """
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in select_rows(folder, exact_sql)
    }
    assert {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_active_devices(spark, str(folder)))
    } == expected


def test_dwell_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, folder
):
    exact_sql = """
        -- uses: page_views
        SELECT cur_date, page_id, list(during_time ORDER BY during_time)
        FROM page_views WHERE during_time >= 0 GROUP BY ALL
    """
    groups = {
        (day, page): dwell_times
        for day, page, dwell_times in select_rows(folder, exact_sql)
    }
    for day, page, view_ct, *estimates in approx_dwell_quantiles(
        spark, str(folder)
    ).collect():
        dwell_times = groups.pop((day, page))
        assert view_ct == len(dwell_times)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in dwell_times
            assert (
                bisect_left(dwell_times, estimate) <= (quantile + 0.005) * view_ct + 1
            )
            assert (
                bisect_right(dwell_times, estimate) >= (quantile - 0.005) * view_ct - 1
            )
    assert not groups


def assert_hot_keys(hot_keys, exact_counts: Counter):
    totals = Counter(kind for kind, _ in exact_counts.elements())
    for kind, key, key_ct, total_ct in hot_keys:
        assert total_ct == totals[kind]
        assert exact_counts[kind, key] >= 0.005 * total_ct
        assert abs(key_ct - exact_counts[kind, key]) <= math.ceil(0.005 * total_ct)
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[0]]
    } <= {row[:2] for row in hot_keys}


def test_detects_all_hot_keys_above_one_percent(spark, folder):
    occurrences_sql = """
        -- uses: log_records, changes
        SELECT * FROM (
            SELECT 'device', mid AS key FROM log_records
            UNION ALL SELECT 'sku', image['sku_id'] FROM changes WHERE source_table = 'order_detail'
            UNION ALL SELECT 'user', image['user_id'] FROM changes WHERE source_table = 'order_info'
        ) WHERE key IS NOT NULL
    """
    assert_hot_keys(
        collect_sorted_rows(approx_hot_keys(spark, str(folder))),
        Counter(select_rows(folder, occurrences_sql)),
    )


def test_detects_hot_keys_in_long_tail_data_across_merged_sketches(spark, monkeypatch):
    monkeypatch.setattr(quality, "_TASKS_PER_SKETCH", 3)
    row_id = F.col("id")
    key_col = (
        F.when(row_id % 100 == 0, "spread")
        .when(row_id < 2100, "early")
        .when(row_id % 250 == 1, "lukewarm")
    )
    occurrences_df = spark.range(200_000, numPartitions=10).select(
        F.lit("device").alias("kind"),
        key_col.otherwise(row_id.cast("string")).alias("key"),
    )
    hot_keys = collect_sorted_rows(quality.approx_hot_keys(occurrences_df))
    assert [row[1] for row in hot_keys] == ["early", "spread"]
    assert_hot_keys(
        hot_keys,
        Counter(("device", key) for key in occurrences_df.toArrow()["key"].to_pylist()),
    )


def test_event_dedup_keeps_first_occurrences_with_at_most_one_percent_loss(
    spark, folder
):
    exact_sql = """
        -- uses: comment_order_wide
        SELECT order_id, ts_ms, seq, info_seq, id FROM comment_order_wide
        QUALIFY row_number() OVER (PARTITION BY order_id, ts_ms ORDER BY seq, info_seq) = 1
    """
    expected = Counter(select_rows(folder, exact_sql))
    actual = Counter(collect_sorted_rows(approx_event_dedup(spark, str(folder))))
    assert actual <= expected
    assert (expected - actual).total() <= math.ceil(0.01 * expected.total())
