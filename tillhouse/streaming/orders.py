"""Jobs for the order-line fact table, its downstream fact tables, and order-level tracking."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name, anti_join
from tillhouse.operators.keyed import EVENT_ORDER, latest
from tillhouse.plans import orders, payments
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.changes import field, read_changes, read_writes
from tillhouse.sources.dimensions import Dimensions, read_dimension
from tillhouse.streaming.history import History, find_rows_to_rejoin, append_history
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun, demultiplex_stream, multiplex_streams
from tillhouse.streaming.state import HighWaterMark, StateTable, Timers, merge, replace

_LINE_IDS = ", ".join(f"{name} string" for name in orders.LINE_ID_COLUMNS)
_PRICING_COLUMNS = """sku_num int, split_original_amount decimal(33,4), split_activity_amount decimal(16,2),
    split_coupon_amount decimal(16,2)"""

ORDER_LINES = TableSpec(
    f"""id string, {_LINE_IDS}, date_id string, create_time bigint, {_PRICING_COLUMNS},
    split_total_amount decimal(16,2), ts_ms bigint, seq bigint""",
    key=("id",),
    version=EVENT_ORDER,
    keeps_versions=True,
    helpers=("seq",),
)

# Sort order for a line's changelog entries: the latest version wins, with ties broken by the latest revision.
ENTRY_ORDER = (*EVENT_ORDER, "revision")

CANCELLED_LINES = TableSpec(
    f"""id string, {_LINE_IDS}, date_id string, cancel_time bigint, {_PRICING_COLUMNS},
    split_total_amount decimal(16,2), ts_ms bigint""",
    key=("id",),
)

PAID_LINES = TableSpec(
    f"""order_detail_id string, {_LINE_IDS}, payment_type_code string, payment_type_name string,
    callback_time bigint, {_PRICING_COLUMNS}, split_payment_amount decimal(16,2), ts_ms bigint""",
    key=("order_detail_id",),
)

ORDER_LIFECYCLE = TableSpec(
    """order_id string, user_id string, province_id string, order_status string, is_deleted boolean,
    created_ms bigint, paid_ms bigint, cancelled_ms bigint, received_ms bigint, refund_asked_ms bigint,
    refunded_ms bigint, ts_ms bigint, seq bigint""",
    key=("order_id",),
    served="created_ms IS NOT NULL",
    helpers=EVENT_ORDER,
)

UNPAID_ALERTS = TableSpec(
    "order_id string, user_id string, created_ms bigint, deadline_ms bigint",
    key=("order_id",),
)


def order_detail_fact_job(run: StreamRun, changes: str, output: str) -> UpsertTable:
    """Maintain the order-line fact table, enriching each line with its buyer, province, activity and coupon.

    A line is written once its order header arrives, and again whenever a later update or promotion arrives.
    The join has no time bound.
    """
    table = UpsertTable(run.spark, output, ORDER_LINES)
    changes_df = read_writes(run.messages(changes), orders.ORDER_TABLES)
    run.consume(
        changes_df, output, lambda batch: write_line_versions(batch, batch.rows, table)
    )
    return table


def append_trade_history(
    batch: MicroBatch, changes_df: DataFrame, main_table: str
) -> History:
    """Append changes to the history, indexed by order ID. Changes to the fact's `main_table` are also indexed by `id`.

    Promotions are indexed only by their order line ID.
    """
    source_table = F.col("source_table")
    is_promotion = source_table.isin(*orders.PROMOTION_TABLES)
    order_id = F.when(source_table == "order_info", field("id")).when(
        ~is_promotion, field("order_id")
    )
    fact_id = F.when(source_table == main_table, field("id"))
    if main_table == "order_detail":
        fact_id = fact_id.when(is_promotion, field("order_detail_id"))
    return append_history(batch, "history", changes_df, order_id=order_id, id=fact_id)


def write_line_versions(
    batch: MicroBatch, changes_df: DataFrame, table: UpsertTable
) -> None:
    """Upsert a batch's changes into the order-line fact table, rejoining lines with late headers or promotions."""
    is_relevant = (F.col("source_table") == "order_detail") | (F.col("op") == "c")
    history = append_trade_history(
        batch, changes_df.filter(is_relevant), "order_detail"
    )
    lines_df, headers_df, promotions_df = find_rows_to_rejoin(
        batch,
        history.map(orders.order_lines),
        (history.map(orders.order_headers), ["order_id"]),
        (history.map(orders.line_promotions), ["id"]),
    )
    table.upsert(
        orders.join_line_versions(lines_df, headers_df, promotions_df), batch.id
    )


def order_cancel_fact_job(
    run: StreamRun, changes: str, order_lines: str, output: str
) -> UpsertTable:
    """Maintain the fact table of order lines whose open order was cancelled, with no time limit on cancellation."""
    table = UpsertTable(run.spark, output, CANCELLED_LINES)

    def write_cancelled_lines(
        batch: MicroBatch, changelog_df: DataFrame, events_df: DataFrame
    ) -> None:
        cancelled_lines_df = orders.order_cancel_fact(
            latest(changelog_df, ["id"], ENTRY_ORDER), events_df
        )
        # An update can move a line to another order, so an existing row may need to be deleted.
        replace(batch, table, changelog_df.select("id"), cancelled_lines_df)

    cancellations_df = orders.filter_cancellations(
        read_writes(run.messages(changes), ["order_info"])
    )
    _consume_with_order_lines(
        run, order_lines, cancellations_df, output, write_cancelled_lines
    )
    return table


def payment_success_fact_job(
    run: StreamRun,
    changes: str,
    order_lines: str,
    dimensions: Dimensions,
    output: str,
    pay_within_ms: int = orders.PAYMENT_TIMEOUT_MS,
    clock_skew_ms: int = payments.CLOCK_SKEW_MS,
) -> UpsertTable:
    """Maintain the fact table of order lines paid within the timeout, enriched with the payment type name."""
    table = UpsertTable(run.spark, output, PAID_LINES)

    def write_paid_lines(
        batch: MicroBatch, changelog_df: DataFrame, events_df: DataFrame
    ) -> None:
        dictionary_df = read_dimension(run.spark, dimensions, "dim_base_dic")
        paid_lines_df = payments.join_versions_to_payments(
            changelog_df,
            events_df,
            dictionary_df,
            pay_within_ms,
            clock_skew_ms,
            ENTRY_ORDER,
            batch.stage,
        )
        table.upsert(payments.payment_success_fact(paid_lines_df), batch.id)

    successful_payments_df = payments.filter_successful_payments(
        read_writes(run.messages(changes), [payments.PAYMENT_TABLE])
    )
    _consume_with_order_lines(
        run, order_lines, successful_payments_df, output, write_paid_lines
    )
    return table


def _consume_with_order_lines(
    run: StreamRun,
    order_lines: str,
    events_df: DataFrame,
    output: str,
    write_fn: Callable[[MicroBatch, DataFrame, DataFrame], None],
) -> None:
    """Consume the order-line changelog and an order event stream, passing the lines and events to rejoin to `write_fn`.

    Earlier lines are looked up in the fact table itself, so the history stores only events and order-to-line mappings.
    """
    fact_table = UpsertTable(run.spark, order_lines, ORDER_LINES)

    def process_batch(batch: MicroBatch) -> None:
        multiplexed_df = batch.stage(batch.rows)
        line_keys = F.when(
            F.col("line").isNotNull(), F.struct("line.id", "line.order_id")
        ).alias("line")
        order_id = F.coalesce("line.order_id", "event.order_id")
        history = append_history(
            batch,
            "history",
            multiplexed_df.select(line_keys, "event"),
            is_staged=True,
            order_id=order_id,
        )
        new_lines_df = demultiplex_stream(multiplexed_df, "line")

        def lookup_previous_lines(keys_df: DataFrame) -> DataFrame:
            if keys_df.columns == ["id"]:
                return anti_join(
                    fact_table.changelog(keys_df),
                    new_lines_df.select("id", *ENTRY_ORDER),
                )
            return demultiplex_stream(history.past(keys_df), "line")

        event_history = history.map(lambda df: demultiplex_stream(df, "event"))
        write_fn(
            batch,
            *find_rows_to_rejoin(
                batch,
                History(new_lines_df, lookup_previous_lines),
                (event_history, ["order_id"]),
            ),
        )

    run.consume(
        multiplex_streams(line=run.changelog(fact_table), event=events_df),
        output,
        process_batch,
    )


def order_lifecycle_job(run: StreamRun, changes: str, output: str) -> UpsertTable:
    """Maintain an accumulating snapshot with one row per order, holding its current status and milestone timestamps."""
    table = UpsertTable(run.spark, output, ORDER_LIFECYCLE)

    def process_batch(batch: MicroBatch) -> None:
        merge(
            batch, table, orders.order_milestones(batch.rows), orders.order_milestones
        )

    changes_df = read_changes(
        run.messages(changes), ["order_info"], orders.STATE_FIELDS
    )
    run.consume(orders.get_order_state_changes(changes_df), output, process_batch)
    return table


def unpaid_order_alerts_job(
    run: StreamRun,
    changes: str,
    output: str,
    timeout_ms: int = orders.PAYMENT_TIMEOUT_MS,
) -> UpsertTable:
    """Maintain an alert for each order that was neither paid nor cancelled within `timeout_ms`.

    Deadlines are checked against the maximum event time of all changes. A late-arriving on-time payment retracts the alert.
    """
    run.pin(patience_ms=str(timeout_ms))
    table = UpsertTable(run.spark, output, UNPAID_ALERTS)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        max_event_time = HighWaterMark(batch, "clock")
        now_ms = max_event_time.raise_to(batch_df.agg(F.max("ts_ms")).first()[0])

        updates_df = orders.get_order_settlements(batch_df)
        state = StateTable("orders", ("order_id",)).table(batch, updates_df)
        timers = Timers(batch, "waiting", "order_id")
        if max_event_time.before is not None:
            # Also check orders that have no updates but whose deadline has passed since the last batch.
            expired_df = timers.between(
                max_event_time.before - timeout_ms, now_ms - timeout_ms
            )
            updates_df = orders.merge_settlements(union_by_name(updates_df, expired_df))
        merged_df = merge(batch, state, updates_df, orders.merge_settlements).after
        timers.set(
            orders.get_pending_orders(merged_df, now_ms, timeout_ms),
            F.col("placed.ts_ms"),
        )
        replace(
            batch,
            table,
            merged_df.select("order_id"),
            orders.unpaid_order_alerts(merged_df, now_ms, timeout_ms),
        )

    changes_df = read_changes(run.messages(changes), fields=orders.SETTLEMENT_FIELDS)
    run.consume(
        changes_df.select("source_table", "op", *EVENT_ORDER, "image"),
        output,
        process_batch,
    )
    return table
