"""Reconciliation of summary tables against their source fact tables.

Summaries are maintained incrementally by adding and retracting deltas, so a lost directory or a modified fact
would leave them permanently wrong. Regardless of window size, a summary's daily totals must match those
computed directly from the fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.functions.measures import total, decimal_total
from tillhouse.functions.times import day_text
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.logs import HOME_PAGE, PRODUCT_PAGE, is_event, starts_session

_MEASURE_TYPE = "decimal(38,4)"


def compute_daily_order_totals(lines: DataFrame) -> DataFrame:
    """Compute the expected daily totals for the province and SKU summaries from current order lines."""
    return lines.groupBy(day_text("ts_ms").alias("cur_date")).agg(
        total("split_original_amount").alias("original_amount"),
        total("split_activity_amount").alias("activity_reduce_amount"),
        total("split_coupon_amount").alias("coupon_reduce_amount"),
        total("split_total_amount").alias("order_amount"),
    )


def compute_daily_cart_totals(cart_adds: DataFrame) -> DataFrame:
    """Compute the expected daily totals for the cart user summary from all add-to-cart events."""
    return cart_adds.groupBy(day_text("ts").alias("cur_date")).agg(
        F.count_distinct("user_id").alias("cart_add_uu_ct")
    )


def compute_daily_view_totals(views: DataFrame) -> DataFrame:
    """Compute the expected daily totals for the traffic, landing and login summaries from page views."""
    page_id = F.col("page_id")
    return views.groupBy(day_text("ts").alias("cur_date")).agg(
        F.count("*").alias("pv_ct"),
        F.count_if(starts_session()).alias("sv_ct"),
        decimal_total("during_time").alias("dur_sum"),
        F.count_distinct("mid").alias("uv_ct"),
        F.count_distinct(F.when(page_id == HOME_PAGE, F.col("mid"))).alias(
            "home_uv_ct"
        ),
        F.count_distinct(F.when(page_id == PRODUCT_PAGE, F.col("mid"))).alias(
            "good_detail_uv_ct"
        ),
        F.count_distinct(F.when(is_event("login"), F.col("uid"))).alias("uu_ct"),
    )


def summary_totals(name: str, summary: DataFrame) -> DataFrame:
    """Return the daily `row_ct` and `total` for each numeric `measure` in the summary, labelled with `name`."""
    measures = [
        column.name
        for column in summary.schema
        if isinstance(column.dataType, NumericType)
    ]
    sums = (
        total(F.col(measure).cast(_MEASURE_TYPE)).alias(measure) for measure in measures
    )
    daily_sums = summary.groupBy("cur_date").agg(F.count("*").alias("row_ct"), *sums)
    unpivoted = daily_sums.unpivot(["cur_date", "row_ct"], measures, "measure", "total")
    return unpivoted.select(
        F.lit(name).alias("summary"), "cur_date", "measure", "row_ct", "total"
    )


def reconcile(summary: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Return the summary total, the fact total and whether they match, for each day and shared measure.

    A day missing from one side is treated as 0 on that side.
    """
    measures = [
        name
        for name in daily_totals.drop("cur_date").columns
        if name in summary.columns
    ]
    if not measures:
        raise ValueError(
            f"the summary has none of the measures {', '.join(daily_totals.columns[1:])}"
        )

    def unpivot_daily_sums(df: DataFrame, value_col: str) -> DataFrame:
        daily_sums = df.groupBy("cur_date").agg(
            *(F.sum(name).cast(_MEASURE_TYPE).alias(name) for name in measures)
        )
        return daily_sums.unpivot("cur_date", measures, "measure", value_col)

    combined = union_by_name(
        unpivot_daily_sums(summary, "in_summary"),
        unpivot_daily_sums(daily_totals, "in_fact"),
    )
    compared = combined.groupBy("cur_date", "measure").agg(
        *(total(name).alias(name) for name in ("in_summary", "in_fact"))
    )
    return compared.withColumn("agrees", F.col("in_summary") == F.col("in_fact"))
