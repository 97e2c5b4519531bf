"""Jobs for the refund request and refund payment fact tables. The joins have no time bound."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans import codes, payments
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.changes import field, read_writes
from tillhouse.sources.dimensions import Dimensions, read_dimension
from tillhouse.streaming.history import find_rows_to_rejoin
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.orders import append_trade_history
from tillhouse.streaming.run import StreamRun

REFUND_REQUESTS = TableSpec(
    """id string, user_id string, order_id string, sku_id string, province_id string, date_id string,
    create_time bigint, refund_type_code string, refund_type_name string, refund_reason_type_code string,
    refund_reason_type_name string, refund_reason_txt string, refund_num int, refund_amount decimal(16,2),
    ts_ms bigint""",
    key=("id",),
)

REFUND_PAYMENTS = TableSpec(
    """id string, user_id string, order_id string, sku_id string, province_id string, payment_type_code string,
    payment_type_name string, date_id string, callback_time bigint, refund_num int, refund_amount decimal(16,2),
    ts bigint""",
    key=("id",),
)


def order_refund_fact_job(
    run: StreamRun, changes: str, dimensions: Dimensions, output: str
) -> UpsertTable:
    """Maintain the refund request fact table, enriched with province, refund type and reason."""
    table = UpsertTable(run.spark, output, REFUND_REQUESTS)

    def process_batch(batch: MicroBatch) -> None:
        history = append_trade_history(batch, batch.rows, "order_refund_info")
        requests_df, orders_df = find_rows_to_rejoin(
            batch,
            history.map(payments.refund_requests),
            (history.map(payments.orders_awaiting_refund), ["order_id"]),
        )
        dictionary_df = read_dimension(run.spark, dimensions, "dim_base_dic")
        table.upsert(
            payments.join_refund_requests(requests_df, orders_df, dictionary_df),
            batch.id,
        )

    run.consume(
        _refund_writes(
            run, changes, payments.REFUND_TABLES, codes.ORDER_REFUND_REQUESTED
        ),
        output,
        process_batch,
    )
    return table


def refund_payment_fact_job(
    run: StreamRun, changes: str, dimensions: Dimensions, output: str
) -> UpsertTable:
    """Maintain the refund payment fact table, joining each payout to its completed request and refunded order."""
    table = UpsertTable(run.spark, output, REFUND_PAYMENTS)

    def process_batch(batch: MicroBatch) -> None:
        history = append_trade_history(batch, batch.rows, "refund_payment")
        payouts_df, requests_df, orders_df = find_rows_to_rejoin(
            batch,
            history.map(payments.refund_payouts),
            (history.map(payments.completed_requests), ["order_id", "sku_id"]),
            (history.map(payments.refunded_orders), ["order_id"]),
        )
        dictionary_df = read_dimension(run.spark, dimensions, "dim_base_dic")
        table.upsert(
            payments.join_refund_payouts(
                payouts_df, requests_df, orders_df, dictionary_df
            ),
            batch.id,
        )

    run.consume(
        _refund_writes(
            run, changes, payments.REFUND_PAYMENT_TABLES, codes.ORDER_REFUNDED
        ),
        output,
        process_batch,
    )
    return table


def _refund_writes(
    run: StreamRun, changes: str, tables: Sequence[str], order_status: str
) -> DataFrame:
    """Stream writes to `tables`, filtering orders to `order_status`. Few orders reach it, so the history stays small."""
    changes_df = read_writes(run.messages(changes), tables)
    return changes_df.filter(
        (F.col("source_table") != "order_info")
        | (field("order_status") == order_status)
    )
