"""Order transformations: the order-line fact, cancellations, and order lifecycle tracking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.times import MINUTE_MS, day_text
from tillhouse.functions.values import epoch_millis, money, whole_number
from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.operators.keyed import EVENT_ORDER, latest
from tillhouse.operators.revisions import retract_revisions
from tillhouse.plans import codes
from tillhouse.plans.changelog import get_current_rows
from tillhouse.sources.changes import (
    ALL_OPS,
    INSERTS,
    UPDATES,
    WRITES,
    cdc_select,
    field,
    filter_status_transitions,
)

LINE_TABLES = ("order_detail", "order_info")
PROMOTION_TABLES = ("order_detail_activity", "order_detail_coupon")
ORDER_TABLES = (*LINE_TABLES, *PROMOTION_TABLES)

LINE_ID_COLUMNS = (
    "order_id",
    "user_id",
    "sku_id",
    "sku_name",
    "province_id",
    "activity_id",
    "activity_rule_id",
    "coupon_id",
)
AMOUNT_COLUMNS = (
    "split_original_amount",
    "split_activity_amount",
    "split_coupon_amount",
    "split_total_amount",
)

# How long a buyer has to pay for an order.
PAYMENT_TIMEOUT_MS = 30 * MINUTE_MS

# CDC fields read by `get_order_state_changes`, `get_order_settlements` and `normalize_order_changes`, respectively.
STATE_FIELDS = ("user_id", "province_id", "order_status")
SETTLEMENT_FIELDS = ("order_id", "user_id", "order_status", "payment_status")
PART_FIELDS = ("order_id", "total_amount", "split_total_amount")

MILESTONES = {
    "paid_ms": codes.ORDER_PAID,
    "cancelled_ms": codes.ORDER_CANCELLED,
    "received_ms": codes.ORDER_RECEIVED,
    "refund_asked_ms": codes.ORDER_REFUND_REQUESTED,
    "refunded_ms": codes.ORDER_REFUNDED,
}


def order_lines(changes: DataFrame) -> DataFrame:
    """Return every version of each order line, excluding delete events."""
    quantity = whole_number(field("sku_num"), "int")
    created_ms = epoch_millis(field("create_time"))
    lines = cdc_select(
        changes,
        "order_detail",
        WRITES,
        "id",
        "order_id",
        "sku_id",
        "sku_name",
        date_id=day_text(created_ms),
        create_time=created_ms,
        sku_num=quantity,
        split_original_amount=(quantity * money(field("order_price"))).cast(
            "decimal(33,4)"
        ),
        **{name: money(field(name)) for name in AMOUNT_COLUMNS[1:]},
    )
    return lines.dropna(subset=["id", "order_id"])


def order_headers(changes: DataFrame) -> DataFrame:
    """Return order headers from insert events. Snapshot-only orders predate the warehouse and have no header."""
    return cdc_select(
        changes, "order_info", INSERTS, "user_id", "province_id", order_id=field("id")
    )


def line_promotions(changes: DataFrame) -> DataFrame:
    """Return the activities and coupons applied to order lines, as structs that sort in event order."""

    def build_promotion_struct(table: str, *field_names: str) -> Column:
        promotion = F.struct(
            *EVENT_ORDER, *(field(name).alias(name) for name in field_names)
        )
        return F.when(F.col("source_table") == table, promotion)

    inserts = changes.filter(
        F.col("source_table").isin(*PROMOTION_TABLES) & (F.col("op") == "c")
    )
    return inserts.select(
        field("order_detail_id").alias("id"),
        build_promotion_struct(
            "order_detail_activity", "activity_id", "activity_rule_id"
        ).alias("activity"),
        build_promotion_struct("order_detail_coupon", "coupon_id").alias("coupon"),
    )


def _with_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return lookup(
        lines, latest(headers, ["order_id"]).drop(*EVENT_ORDER), ["order_id"], "inner"
    )


def _with_promotions(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    latest_promotions = promotions.groupBy("id").agg(
        F.max("activity").alias("activity"), F.max("coupon").alias("coupon")
    )
    promotion_ids = latest_promotions.select(
        "id", "activity.activity_id", "activity.activity_rule_id", "coupon.coupon_id"
    )
    enriched = lookup(lines, promotion_ids, ["id"])
    return enriched.select(
        "id",
        *LINE_ID_COLUMNS,
        "date_id",
        "create_time",
        "sku_num",
        *AMOUNT_COLUMNS,
        *EVENT_ORDER,
    )


def join_line_versions(
    lines: DataFrame, headers: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Enrich line versions with buyer, province, activity and coupon, dropping those without an order header."""
    return _with_promotions(_with_header(lines, headers), promotions)


def get_line_versions(changes: DataFrame) -> DataFrame:
    """Apply `join_line_versions` to all change events from `ORDER_TABLES`."""
    return join_line_versions(
        order_lines(changes), order_headers(changes), line_promotions(changes)
    )


def get_placed_line_versions(changes: DataFrame, *columns: str) -> DataFrame:
    """Like `get_line_versions`, but skip the promotion join and select only the IDs, `EVENT_ORDER` and `columns`."""
    return _with_header(order_lines(changes), order_headers(changes)).select(
        "id", "order_id", *EVENT_ORDER, *columns
    )


def get_current_lines(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the rows of `order_detail_fact` with only the columns selected by `get_placed_line_versions`."""
    return latest(get_placed_line_versions(changes, *columns), ["id"])


def order_detail_fact(changes: DataFrame) -> DataFrame:
    """Return the latest version of each order line. The header and promotion joins have no time bound."""
    current_lines = latest(
        _with_header(order_lines(changes), order_headers(changes)), ["id"]
    )
    return _with_promotions(current_lines, line_promotions(changes)).drop("seq")


def order_line_retractions(changes: DataFrame) -> DataFrame:
    """Return line versions as a signed changelog, so that summing any amount gives the total net of revisions."""
    signed = retract_revisions(
        get_placed_line_versions(changes, "sku_id", "province_id", *AMOUNT_COLUMNS),
        ["id"],
        AMOUNT_COLUMNS,
    )
    return signed.select(
        "seq",
        "sign",
        "id",
        "order_id",
        "sku_id",
        "province_id",
        "ts_ms",
        *AMOUNT_COLUMNS,
    )


def filter_cancellations(changes: DataFrame) -> DataFrame:
    """Return the updates that change an order's status from open to cancelled."""
    cancellations = filter_status_transitions(
        changes, "order_status", codes.ORDER_CANCELLED, start=codes.ORDER_OPEN
    )
    cancel_time = epoch_millis(field("operate_time"))
    return cdc_select(
        cancellations,
        "order_info",
        UPDATES,
        order_id=field("id"),
        cancel_time=cancel_time,
    )


def order_cancel_fact(lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return the current lines of cancelled orders with the cancellation timestamp. `date_id` remains the order date."""
    joined = lookup(
        lines.drop(*EVENT_ORDER),
        latest(cancellations, ["order_id"]),
        ["order_id"],
        "inner",
    )
    return joined.select(
        "id",
        *LINE_ID_COLUMNS,
        "date_id",
        "cancel_time",
        "sku_num",
        *AMOUNT_COLUMNS,
        "ts_ms",
    )


def get_order_state_changes(changes: DataFrame) -> DataFrame:
    """Return each order change with the resulting state and its timestamp in the matching milestone column."""

    def get_milestone_time(status: str) -> Column:
        return F.when(
            (F.col("op") == "u") & (field("order_status") == status), F.col("ts_ms")
        )

    state_changes = cdc_select(
        changes,
        "order_info",
        ALL_OPS,
        *STATE_FIELDS,
        order_id=field("id"),
        is_deleted=F.col("op") == "d",
        created_ms=F.when(F.col("op") == "c", F.col("ts_ms")),
        **{name: get_milestone_time(status) for name, status in MILESTONES.items()},
    )
    return state_changes.dropna(subset=["order_id"])


def order_milestones(steps: DataFrame) -> DataFrame:
    """Return each order's current state and when it first reached each status. The output can be re-aggregated."""
    current_state = F.max(F.struct(*EVENT_ORDER, *STATE_FIELDS, "is_deleted"))
    milestone_times = (F.min(name).alias(name) for name in ("created_ms", *MILESTONES))
    merged = steps.groupBy("order_id").agg(
        current_state.alias("current"), *milestone_times
    )
    return merged.select("order_id", "current.*", "created_ms", *MILESTONES)


def get_order_settlements(changes: DataFrame) -> DataFrame:
    """Return one row per order with its creation time and buyer (`placed`) and first payment or cancellation time."""
    placement = F.struct(*EVENT_ORDER, field("user_id").alias("user_id"))
    payments = changes.filter(field("payment_status") == codes.PAYMENT_SUCCEEDED)
    cancellations = changes.filter(field("order_status") == codes.ORDER_CANCELLED)
    events = union_by_name(
        cdc_select(
            changes, "order_info", INSERTS, order_id=field("id"), placed=placement
        ),
        cdc_select(
            payments, "payment_info", UPDATES, "order_id", settled_ms=F.col("ts_ms")
        ),
        cdc_select(
            cancellations,
            "order_info",
            UPDATES,
            order_id=field("id"),
            settled_ms=F.col("ts_ms"),
        ),
    )
    return merge_settlements(events.dropna(subset=["order_id"]))


def merge_settlements(settlements: DataFrame) -> DataFrame:
    """Merge partial `get_order_settlements` results into one row per order."""
    return settlements.groupBy("order_id").agg(
        F.min("placed").alias("placed"), F.min("settled_ms").alias("settled_ms")
    )


def unpaid_order_alerts(
    settlements: DataFrame, now_ms: int | None, timeout_ms: int = PAYMENT_TIMEOUT_MS
) -> DataFrame:
    """Return orders whose payment deadline passed before `now_ms` without a payment or cancellation."""
    created_ms = F.col("placed.ts_ms")
    deadline = created_ms + timeout_ms
    overdue = settlements.filter(
        _is_unsettled_at(deadline) & (deadline < F.lit(now_ms))
    )
    return overdue.select(
        "order_id",
        "placed.user_id",
        created_ms.alias("created_ms"),
        deadline.alias("deadline_ms"),
    )


def get_pending_orders(
    settlements: DataFrame, now_ms: int | None, timeout_ms: int = PAYMENT_TIMEOUT_MS
) -> DataFrame:
    """Return orders that are not overdue at `now_ms` but will trigger an alert unless settled by their deadline."""
    deadline = F.col("placed.ts_ms") + timeout_ms
    return settlements.filter(_is_unsettled_at(deadline) & (deadline >= F.lit(now_ms)))


def _is_unsettled_at(deadline: Column) -> Column:
    return F.coalesce(F.col("settled_ms") > deadline, F.lit(True))


def is_header() -> Column:
    """Return a predicate matching changes to the order header, as opposed to its lines or promotions."""
    return F.col("source_table") == "order_info"


def normalize_order_changes(changes: DataFrame) -> DataFrame:
    """Normalize changes to order headers and their child rows to a common schema with `order_id` and `amount`."""
    normalized = changes.select(
        "source_table",
        *EVENT_ORDER,
        field("id").alias("id"),
        F.when(is_header(), field("id")).otherwise(field("order_id")).alias("order_id"),
        money(
            F.when(is_header(), field("total_amount")).otherwise(
                field("split_total_amount")
            )
        ).alias("amount"),
    )
    return normalized.dropna(subset=["order_id"])


def order_amount_reconciliation(changes: DataFrame) -> DataFrame:
    """Return orders whose current header or lines are missing, or whose amounts are unparseable or do not match."""
    normalized = normalize_order_changes(
        get_current_rows(changes.filter(F.col("source_table").isin(*LINE_TABLES)))
    )
    amount = F.col("amount")
    orders = normalized.groupBy("order_id").agg(
        F.bool_or(is_header()).alias("has_header"),
        F.bool_or(amount.isNull()).alias("has_unreadable"),
        F.max(F.when(is_header(), amount)).alias("header_amount"),
        total(F.when(~is_header(), amount)).alias("line_amount"),
        F.count_if(~is_header()).alias("line_ct"),
    )
    problem = (
        F.when(~F.col("has_header"), "no_header")
        .when(F.col("line_ct") == 0, "no_lines")
        .when(F.col("has_unreadable"), "unreadable")
        .when(F.col("header_amount") != F.col("line_amount"), "mismatch")
    )
    invalid_orders = orders.filter(problem.isNotNull())
    return invalid_orders.select(
        "order_id", problem.alias("problem"), "header_amount", "line_amount", "line_ct"
    )
