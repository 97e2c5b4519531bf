"""Batch jobs that rebuild entire warehouse layers from the raw topics."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import day_text
from tillhouse.operators.keyed import latest
from tillhouse.plans import logs, orders, payments, revenue, sales, traffic
from tillhouse.plans.log_streams import split_log
from tillhouse.sinks.snapshots import DayTable, replace_table, replace_tables
from tillhouse.sources.changes import read_writes, validate_changes
from tillhouse.sources.dimensions import Dimensions, read_dimension
from tillhouse.sources.logs import FULL_RECORD_SCHEMA, parse_log_lines
from tillhouse.sources.topics import read_topic
from tillhouse.storage import ScratchDir

TRADE_TABLES = tuple(
    dict.fromkeys(
        (*orders.ORDER_TABLES, payments.PAYMENT_TABLE, *payments.REFUND_PAYMENT_TABLES)
    )
)


class ValidatedChanges(NamedTuple):
    """The stored valid and quarantined records of a CDC topic."""

    clean: DataFrame
    quarantine: DataFrame


def change_validation_job(
    spark: SparkSession, changes: str, output: str, strict: bool = False
) -> ValidatedChanges:
    """Validate raw messages, storing valid ones as typed envelopes and quarantining the rest as is with a `verdict`.

    The outputs are the `table=clean` and `table=quarantine` partitions of `output`, so both are written in one pass
    and published atomically. If `strict` is set, a message that is not a JSON object fails the job.
    """
    is_valid = F.col("verdict") == "ok"
    validated_df = validate_changes(
        read_topic(spark, changes).select("seq", "arrived_at", "payload"), strict=strict
    )
    routed_df = validated_df.withColumns(
        {
            "table": F.when(is_valid, "clean").otherwise("quarantine"),
            "payload": F.when(~is_valid, F.col("payload")),
        }
    )
    stored_df = replace_table(routed_df, output, partition_by=["table"])
    return ValidatedChanges(
        clean=stored_df.filter(F.col("table") == "clean").drop(
            "table", "payload", "verdict"
        ),
        quarantine=stored_df.filter(F.col("table") == "quarantine").select(
            "seq", "arrived_at", "verdict", "payload"
        ),
    )


def trade_layer_job(
    spark: SparkSession, changes: str, dimensions: Dimensions, output: str
) -> DataFrame:
    """Build the five trade fact tables from raw CDC events, then build and return `trade_daily_summary`."""
    dictionary_df = read_dimension(spark, dimensions, "dim_base_dic")
    with ScratchDir(spark) as scratch:
        trade_df = scratch.stage(read_writes(read_topic(spark, changes), TRADE_TABLES))
        versions_df = scratch.stage(orders.get_line_versions(trade_df))
        lines_df = latest(versions_df, ["id"]).drop("seq")
        paid_df = payments.join_versions_to_payments(
            versions_df,
            payments.filter_successful_payments(trade_df),
            dictionary_df,
            stage=scratch.stage,
        )
        facts = {
            "order_detail_fact": lines_df,
            "order_cancel_fact": orders.order_cancel_fact(
                lines_df, orders.filter_cancellations(trade_df)
            ),
            "payment_success_fact": payments.payment_success_fact(paid_df),
            "order_refund_fact": payments.order_refund_fact(trade_df, dictionary_df),
            "refund_payment_fact": payments.refund_payment_fact(
                trade_df, dictionary_df
            ),
        }
        stored_facts = replace_tables(spark, facts, output)
    return replace_table(
        sales.trade_daily_summary(stored_facts), f"{output}/trade_daily_summary"
    )


def log_layer_job(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Quarantine invalid log lines, repair and split the rest, then build and return `traffic_daily_summary`.

    The quarantine and the five split tables are the `stream=NAME` partitions of `streams`, so all are written
    in one pass and published atomically.
    """
    with ScratchDir(spark) as scratch:
        lines_df = scratch.stage(
            logs.drop_parsed_payloads(
                parse_log_lines(read_topic(spark, log), FULL_RECORD_SCHEMA)
            )
        )
        repaired_df = logs.repair_is_new(
            lines_df,
            scratch.stage(logs.get_device_first_days(lines_df.filter("is_record"))),
        )
        replace_table(
            split_log(repaired_df).drop("shared_json"),
            f"{output}/streams",
            partition_by=["stream"],
        )
        summary_df = traffic.traffic_daily_summary(repaired_df.filter("is_record"))
        return replace_table(summary_df, f"{output}/traffic_daily_summary")


def province_summary_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table of orders and revenue per province and window, partitioned by `cur_date`."""
    return DayTable(spark, path, revenue.PROVINCE_SUMMARY_SCHEMA, "cur_date")


def summary_backfill_job(
    spark: SparkSession,
    changes: str,
    dimensions: Dimensions,
    table: str,
    first_day: str,
    last_day: str,
) -> DayTable:
    """Backfill the province summary for an inclusive date range (yyyy-MM-dd), overwriting only those partitions.

    Reads the full change history, because an update on any later day moves an order line out of the range.
    """
    start_date = date.fromisoformat(first_day)
    end_date = date.fromisoformat(last_day)
    if start_date > end_date:
        raise ValueError(f"the first day {start_date} is after the last day {end_date}")
    days = [
        str(start_date + timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    ]
    summary_table = province_summary_table(spark, table)
    provinces_df = read_dimension(spark, dimensions, "dim_base_province")
    with ScratchDir(spark) as scratch:
        trade_df = scratch.stage(
            read_writes(read_topic(spark, changes), orders.LINE_TABLES)
        )
        lines_df = orders.get_current_lines(
            trade_df, "province_id", "split_total_amount"
        )
        windows_df = revenue.province_order_window(
            lines_df.filter(day_text("ts_ms").between(days[0], days[-1])), provinces_df
        )
        summary_table.replace_days(windows_df, summary_table.next_commit_id(), days)
    return summary_table
