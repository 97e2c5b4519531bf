"""Test business rule boundary conditions on synthetic rows with hand-computed expected results."""

from decimal import Decimal

import pytest

from tests.support import (
    MARCH_1_MS,
    change,
    changes,
    frame,
    log_line,
    records,
    collect_sorted_rows,
)
from tillhouse.functions.times import DAY_MS, MINUTE_MS
from tillhouse.plans import comments, journeys, orders, payments, traffic
from tillhouse.plans.lexicon import LEXICON_SCHEMA
from tillhouse.storage import stage


@pytest.fixture
def dictionary(spark):
    return frame(
        spark,
        "dic_code string, dic_name string",
        [("1101", "card"), ("1301", "broken"), ("1501", "money")],
    )


def update(table, status_column, old_status, new_status, ts_ms=MARCH_1_MS, **image):
    return change(
        table,
        "u",
        ts_ms,
        before={status_column: old_status},
        **{status_column: new_status},
        **image,
    )


def test_payment_joins_from_five_seconds_before_to_thirty_minutes_after_order_line(
    spark, dictionary
):
    delays_ms = {1: -5001, 2: -5000, 3: 30 * MINUTE_MS, 4: 30 * MINUTE_MS + 1}
    payloads = [
        payload
        for n, delay_ms in delays_ms.items()
        for payload in (
            change("order_info", "c", id=n),
            change("order_detail", "c", id=n, order_id=n),
            update(
                "payment_info",
                "payment_status",
                "1601",
                "1602",
                MARCH_1_MS + delay_ms,
                order_id=n,
                payment_type="1101",
            ),
        )
    ]
    changes_df = stage(changes(spark, *payloads))
    paid_lines_df = payments.join_versions_to_payments(
        orders.get_line_versions(changes_df),
        payments.filter_successful_payments(changes_df),
        dictionary,
    )
    fact_rows = collect_sorted_rows(
        payments.payment_success_fact(paid_lines_df),
        "order_detail_id",
        "payment_type_name",
        "ts_ms",
    )
    assert fact_rows == [
        ("2", "card", MARCH_1_MS - 5000),
        ("3", "card", MARCH_1_MS + 1_800_000),
    ]


def test_refund_request_requires_known_codes_and_order_pending_refund(
    spark, dictionary
):
    def make_refund_request(refund_id, order_id, reason_code):
        fields = {
            "refund_type": "1501",
            "refund_reason_type": reason_code,
            "refund_amount": 9.995,
            "create_time": MARCH_1_MS,
        }
        return change(
            "order_refund_info", "c", id=refund_id, order_id=order_id, **fields
        )

    pending_refund_order = update(
        "order_info", "order_status", "1002", "1005", id=1, province_id=4
    )
    received_order = update(
        "order_info", "order_status", "1002", "1004", id=2, province_id=5
    )
    changes_df = changes(
        spark,
        make_refund_request(1, 1, "1301"),
        make_refund_request(2, 1, "1307"),
        make_refund_request(3, 2, "1301"),
        pending_refund_order,
        received_order,
    )
    fact_df = payments.order_refund_fact(stage(changes_df), dictionary)
    columns = (
        "id",
        "province_id",
        "date_id",
        "refund_type_name",
        "refund_reason_type_name",
        "refund_amount",
    )
    assert collect_sorted_rows(fact_df, *columns) == [
        ("1", "4", "2025-03-01", "money", "broken", Decimal("10.00"))
    ]


def test_refund_payment_requires_completed_request_and_refunded_order(
    spark, dictionary
):
    def make_refund_payment(payment_id, order_id, sku_id):
        fields = {
            "sku_id": sku_id,
            "payment_type": "1101",
            "total_amount": "7.5",
            "callback_time": MARCH_1_MS + DAY_MS,
        }
        return update(
            "refund_payment",
            "refund_status",
            "1601",
            "1602",
            id=payment_id,
            order_id=order_id,
            **fields,
        )

    refund_fields = {"sku_id": 8, "refund_num": 2}
    completed_requests = [
        update(
            "order_refund_info",
            "refund_status",
            "0701",
            "0705",
            order_id=n,
            **refund_fields,
        )
        for n in (1, 2)
    ]
    refunded_order = update(
        "order_info", "order_status", "1005", "1006", id=1, user_id=7, province_id=4
    )
    changes_df = changes(
        spark,
        make_refund_payment(1, 1, 8),
        make_refund_payment(2, 1, 9),
        make_refund_payment(3, 2, 8),
        *completed_requests,
        refunded_order,
    )
    fact_df = payments.refund_payment_fact(stage(changes_df), dictionary)
    columns = (
        "id",
        "user_id",
        "province_id",
        "payment_type_name",
        "date_id",
        "refund_num",
        "refund_amount",
    )
    assert collect_sorted_rows(fact_df, *columns) == [
        ("1", "7", "4", "card", "2025-03-02", 2, Decimal("7.50"))
    ]


def test_returning_user_requires_gap_of_at_least_eight_days(spark):
    timestamps = [
        MARCH_1_MS,
        MARCH_1_MS + 8 * DAY_MS - 1,
        MARCH_1_MS + 15 * DAY_MS,
        MARCH_1_MS + 15 * DAY_MS + 1,
    ]
    logins_df = frame(
        spark,
        "uid string, seq bigint, ts bigint",
        [("u", seq, ts) for seq, ts in enumerate(timestamps)],
    )
    gaps = collect_sorted_rows(
        traffic.returning_users(logins_df), "login_date", "gap_days", "is_return"
    )
    assert gaps == [("2025-03-01", None, 0), ("2025-03-08", 7, 0), ("2025-03-16", 8, 1)]


def test_banned_last_segment_is_p0_and_suspect_word_anywhere_is_p1(spark):
    texts = {1: "blick,zorp", 2: "a BLICK b", 3: "zorp,fine"}
    payloads = [
        change("comment_info", "c", id=n, order_id=n, comment_txt=text)
        for n, text in texts.items()
    ]
    changes_df = stage(
        changes(spark, *payloads, *(change("order_info", "c", id=n) for n in texts))
    )
    lexicon_df = frame(
        spark, LEXICON_SCHEMA, [("banned", "zorp"), ("suspect", "blick")]
    )
    moderated_df = comments.comment_moderation(
        comments.join_distinct_comments_to_orders(changes_df), lexicon_df
    )
    grades = collect_sorted_rows(
        moderated_df, "order_id", "is_violation", "violation_grade", "violation_msg"
    )
    assert grades == [(1, 1, "P0", "zorp"), (2, 0, "P1", "blick"), (3, 0, "", "")]


def test_dwell_time_sum_overflow_returns_null(spark):
    lines = (
        log_line("m", page={"last_page_id": "a", "during_time": duration_ms})
        for duration_ms in (2**63 - 1, 1)
    )
    page_views_df = stage(records(spark, *lines))
    assert collect_sorted_rows(
        journeys.page_sessions(page_views_df), "pv_ct", "dur_sum"
    ) == [(2, None)]
    assert collect_sorted_rows(
        traffic.traffic_daily_summary(page_views_df), "pv_ct", "dur_sum"
    ) == [(2, None)]
