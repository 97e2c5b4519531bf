"""Order and revenue aggregations over time by province, SKU and brand, computed from current order lines.

Distinct orders are counted with a two-stage aggregation: total per order, then count the resulting rows. Both
stages are additive, which avoids skew from a hot province or brand and lets a stream add and retract lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.operators.joins import lookup
from tillhouse.operators.windows import WINDOW, WINDOW_COLUMNS, aggregate_by_window

PROVINCE_SUMMARY_SCHEMA = f"""
    {WINDOW_COLUMNS}, province_id string, province_name string, order_count bigint, order_amount decimal(26,2)"""


def compute_order_window_totals(
    lines: DataFrame, window_size: str = "10 seconds"
) -> DataFrame:
    """Compute the line count and total amount per window and order."""
    keys = ["province_id", "order_id"]
    return aggregate_by_window(
        lines,
        "ts_ms",
        window_size,
        keys,
        line_ct=F.count("*"),
        order_amount=total("split_total_amount"),
    )


def province_totals(order_totals: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_order_window_totals` by window and province."""
    return order_totals.groupBy(*WINDOW, "province_id").agg(
        F.count("*").alias("order_count"),
        F.sum("order_amount").cast("decimal(26,2)").alias("order_amount"),
    )


def with_province_name(totals: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add `province_name`, defaulting to an empty string for provinces missing from the dimension."""
    province_names = provinces.select("id", "name").toDF("province_id", "province_name")
    enriched = lookup(
        totals, province_names, ["province_id"], default={"province_name": ""}
    )
    return enriched.select(
        *WINDOW, "province_id", "province_name", "order_count", "order_amount"
    )


def province_order_window(
    lines: DataFrame, provinces: DataFrame, window_size: str = "10 seconds"
) -> DataFrame:
    """Compute the distinct order count and revenue per window and province."""
    return with_province_name(
        province_totals(compute_order_window_totals(lines, window_size)), provinces
    )


def compute_sku_totals(lines: DataFrame, window_size: str = "1 second") -> DataFrame:
    """Compute order amounts and discounts per window and SKU."""
    return aggregate_by_window(
        lines,
        "ts_ms",
        window_size,
        ["sku_id"],
        line_ct=F.count("*"),
        original_amount=total("split_original_amount"),
        activity_reduce_amount=total("split_activity_amount"),
        coupon_reduce_amount=total("split_coupon_amount"),
        order_amount=total("split_total_amount"),
    )


def daily_increments(order_totals: DataFrame) -> DataFrame:
    """Compute each window's increment to its province's daily totals: revenue and orders not seen earlier that day."""
    first_window = F.min("stt").over(
        Window.partitionBy("cur_date", "province_id", "order_id")
    )
    flagged = order_totals.withColumn("is_new_order", F.col("stt") == first_window)
    return flagged.groupBy(*WINDOW, "province_id").agg(
        F.sum("line_ct").alias("line_ct"),
        F.count_if("is_new_order").alias("new_order_ct"),
        F.sum("order_amount").alias("order_amount"),
    )


def running_totals(increments: DataFrame) -> DataFrame:
    """Compute day-to-date orders and revenue per province. Partitions hold one row per window, regardless of volume."""
    running_window = Window.partitionBy("cur_date", "province_id").orderBy("stt")
    return increments.select(
        *WINDOW,
        "province_id",
        F.sum("new_order_ct").over(running_window).alias("day_order_ct"),
        F.sum("order_amount")
        .over(running_window)
        .cast("decimal(26,2)")
        .alias("day_amount"),
    )


def brand_order_totals(branded_lines: DataFrame) -> DataFrame:
    """Compute the line count and total amount per day, brand and order."""
    return branded_lines.groupBy("date_id", "trademark_id", "order_id").agg(
        F.count("*").alias("line_ct"),
        total("split_total_amount").alias("order_amount"),
    )


def brand_totals(order_totals: DataFrame) -> DataFrame:
    """Aggregate the output of `brand_order_totals` by day and brand."""
    return order_totals.groupBy("date_id", "trademark_id").agg(
        F.count("*").alias("order_ct"),
        F.sum("order_amount").alias("order_amount"),
    )
