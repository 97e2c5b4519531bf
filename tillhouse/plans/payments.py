"""Payment and refund transformations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.times import SECOND_MS, day_text
from tillhouse.functions.values import epoch_millis, money, whole_number
from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import EVENT_ORDER, get_first_per_day, latest
from tillhouse.operators.temporal import as_of_join
from tillhouse.operators.windows import aggregate_by_window
from tillhouse.plans import codes
from tillhouse.plans.catalogue import with_code_name
from tillhouse.plans.orders import LINE_ID_COLUMNS, PAYMENT_TIMEOUT_MS
from tillhouse.sources.changes import (
    INSERTS,
    UPDATES,
    cdc_select,
    field,
    filter_status_transitions,
)
from tillhouse.storage import Stage

PAYMENT_TABLE = "payment_info"
REFUND_TABLES = ("order_refund_info", "order_info")
REFUND_PAYMENT_TABLES = ("refund_payment", *REFUND_TABLES)

# Each table's changes are timestamped independently, so a payment can appear slightly earlier than its order.
CLOCK_SKEW_MS = 5 * SECOND_MS


def filter_successful_payments(changes: DataFrame) -> DataFrame:
    """Return the updates that mark a payment as succeeded."""
    return cdc_select(
        filter_status_transitions(changes, "payment_status", codes.PAYMENT_SUCCEEDED),
        PAYMENT_TABLE,
        UPDATES,
        "order_id",
        "user_id",
        "payment_type",
        payment_id=field("id"),
        total_amount=money(field("total_amount")),
        callback_time=epoch_millis(field("callback_time")),
    )


def join_versions_to_payments(
    versions: DataFrame,
    payments: DataFrame,
    dictionary: DataFrame,
    timeout_ms: int = PAYMENT_TIMEOUT_MS,
    clock_skew_ms: int = CLOCK_SKEW_MS,
    version_order: Sequence[str] = EVENT_ORDER,
    stage: Stage = storage.stage,
) -> DataFrame:
    """Join each line to a `payment` made between `clock_skew_ms` before and `timeout_ms` after the line was written.

    For each line, select the latest in-range payment for its order, then the last matching version by
    `version_order`. A version's best match is the last payment before its range ends, so an as-of join finds
    it without pairing every version with every payment. The remaining columns are joined back only for the
    selected versions. Payments of unknown type are ignored, and unmatched lines are dropped.
    """
    payment_events = payments.select(
        "order_id",
        *EVENT_ORDER,
        "callback_time",
        F.col("payment_type").alias("payment_type_code"),
    )
    valid_payments = with_code_name(
        payment_events, dictionary, "payment_type_code", "payment_type_name"
    )
    range_end = F.col("ts_ms") + timeout_ms
    range_ms = timeout_ms + clock_skew_ms
    version_keys = versions.select("id", "order_id", *version_order)
    joined = as_of_join(
        version_keys,
        valid_payments,
        ["order_id"],
        range_end,
        EVENT_ORDER,
        "payment",
        range_ms,
        stage,
    )
    latest_matches = latest(
        joined.filter(F.col("payment").isNotNull()), ["id"], ["payment", *version_order]
    )
    return versions.join(latest_matches, version_keys.columns)


def payment_success_fact(paid_lines: DataFrame) -> DataFrame:
    """Project full-width `join_versions_to_payments` rows to the payment fact schema, using the payment timestamp."""
    return paid_lines.select(
        F.col("id").alias("order_detail_id"),
        *LINE_ID_COLUMNS,
        "payment.payment_type_code",
        "payment.payment_type_name",
        "payment.callback_time",
        "sku_num",
        "split_original_amount",
        "split_activity_amount",
        "split_coupon_amount",
        F.col("split_total_amount").alias("split_payment_amount"),
        "payment.ts_ms",
    )


def missed_payments(
    payments: DataFrame, lines: DataFrame, paid_lines: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return paid orders missing from the payment fact, each with its latest payment and the reason."""
    unmatched = latest(payments.dropna(subset=["order_id"]), ["order_id"])
    unmatched = unmatched.join(
        paid_lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    unmatched = lookup(
        unmatched,
        lines.select("order_id", F.lit(True).alias("has_lines")).distinct(),
        ["order_id"],
    )
    unmatched = lookup(
        unmatched,
        dictionary.select(F.col("dic_code").alias("payment_type"), "dic_code"),
        ["payment_type"],
    )
    reason = (
        F.when(F.col("has_lines").isNull(), "no_lines")
        .when(F.col("dic_code").isNull(), "unknown_type")
        .otherwise("out_of_range")
    )
    return unmatched.select(
        "order_id",
        "payment_id",
        "payment_type",
        "total_amount",
        "ts_ms",
        reason.alias("reason"),
    )


def first_daily_payments(payments: DataFrame) -> DataFrame:
    """Return each user's first payment per day, flagging their first overall with `is_first_ever`."""
    first_payments = get_first_per_day(
        payments.select("user_id", *EVENT_ORDER).dropna(subset=["user_id"]),
        ["user_id"],
        "ts_ms",
    )
    # Window partitions stay small: each user now has one row per day, regardless of payment volume.
    return first_payments.withColumn(
        "is_first_ever",
        F.col("seq") == F.min("seq").over(Window.partitionBy("user_id")),
    )


def count_paying_users(
    first_payments: DataFrame, window_size: str = "10 seconds"
) -> DataFrame:
    """Count daily unique and first-time paying users per window from `first_daily_payments`."""
    return aggregate_by_window(
        first_payments,
        "ts_ms",
        window_size,
        payment_suc_unique_user_count=F.count("*"),
        payment_suc_new_user_count=F.count_if("is_first_ever"),
    )


def _get_orders_reaching_status(changes: DataFrame, status: str) -> DataFrame:
    updates = filter_status_transitions(changes, "order_status", status)
    return cdc_select(
        updates, "order_info", UPDATES, "user_id", "province_id", order_id=field("id")
    )


def orders_awaiting_refund(changes: DataFrame) -> DataFrame:
    """Return the updates that mark an order as having a refund requested."""
    return _get_orders_reaching_status(changes, codes.ORDER_REFUND_REQUESTED)


def refunded_orders(changes: DataFrame) -> DataFrame:
    """Return the updates that mark an order as refunded."""
    return _get_orders_reaching_status(changes, codes.ORDER_REFUNDED)


def refund_requests(changes: DataFrame) -> DataFrame:
    """Return refund requests from insert events. Later changes are not part of this fact."""
    requests = cdc_select(
        changes,
        "order_refund_info",
        INSERTS,
        "id",
        "user_id",
        "order_id",
        "sku_id",
        "refund_reason_txt",
        refund_type_code=field("refund_type"),
        refund_reason_type_code=field("refund_reason_type"),
        create_time=epoch_millis(field("create_time")),
        refund_num=whole_number(field("refund_num"), "int"),
        refund_amount=money(field("refund_amount")),
    )
    return requests.dropna(subset=["id"])


def join_refund_requests(
    requests: DataFrame, orders: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return refund requests with a known type and reason and a match in `orders`, adding the order's province."""
    for prefix in ("refund_type", "refund_reason_type"):
        requests = with_code_name(
            requests, dictionary, f"{prefix}_code", f"{prefix}_name"
        )
    provinces = latest(orders, ["order_id"]).select("order_id", "province_id")
    matched = latest(lookup(requests, provinces, ["order_id"], "inner"), ["id"])
    return matched.withColumn("date_id", day_text("create_time")).drop("seq")


def order_refund_fact(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return refund requests whose order was marked as awaiting a refund."""
    return join_refund_requests(
        refund_requests(changes), orders_awaiting_refund(changes), dictionary
    )


def refund_payouts(changes: DataFrame) -> DataFrame:
    """Return the updates that mark a refund payment as succeeded."""
    payouts = cdc_select(
        filter_status_transitions(changes, "refund_status", codes.PAYMENT_SUCCEEDED),
        "refund_payment",
        UPDATES,
        "id",
        "order_id",
        "sku_id",
        payment_type_code=field("payment_type"),
        callback_time=epoch_millis(field("callback_time")),
        refund_amount=money(field("total_amount")),
    )
    return payouts.dropna(subset=["id"])


def completed_requests(changes: DataFrame) -> DataFrame:
    """Return the updates that mark a refund request as completed."""
    completed = filter_status_transitions(
        changes, "refund_status", codes.REFUND_COMPLETED
    )
    quantity = whole_number(field("refund_num"), "int")
    return cdc_select(
        completed,
        "order_refund_info",
        UPDATES,
        "order_id",
        "sku_id",
        refund_num=quantity,
    )


def join_refund_payouts(
    payouts: DataFrame, requests: DataFrame, orders: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Inner join payouts of a known payment type to their refund request (on order and SKU) and their order."""
    matched = with_code_name(
        payouts, dictionary, "payment_type_code", "payment_type_name"
    )
    for lookup_df, join_keys in (
        (requests, ["order_id", "sku_id"]),
        (orders, ["order_id"]),
    ):
        matched = lookup(
            matched, latest(lookup_df, join_keys).drop(*EVENT_ORDER), join_keys, "inner"
        )
    latest_payouts = latest(matched, ["id"]).withColumn(
        "date_id", day_text("callback_time")
    )
    return latest_payouts.withColumnRenamed("ts_ms", "ts").drop("seq")


def refund_payment_fact(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return successful refund payouts whose request is completed and whose order is marked as refunded."""
    payouts = refund_payouts(changes)
    requests = completed_requests(changes)
    orders = refunded_orders(changes)
    return join_refund_payouts(payouts, requests, orders, dictionary)
