"""Sales reports over the trade facts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns, safe_divide, total
from tillhouse.functions.times import day_text
from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.catalogue import skus, with_brand_name, with_categories

CATEGORY_IDS = ("category1_id", "category2_id", "category3_id")


def _pivot_measure(kind: str, measure: str) -> Column:
    """Pivot `measure` for the given `kind` into a column, defaulting to 0 if the group has no such row."""
    return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col(measure))), F.lit(0))


def trade_daily_summary(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate distinct orders and amounts by event date for the five trade fact tables, keyed by name in `facts`."""

    def select_events(
        kind: str, fact_name: str, time_col: str, amount_col: str, *extra_cols: str
    ) -> DataFrame:
        common_cols = alias_columns(
            cur_date=day_text(time_col), kind=F.lit(kind), amount=F.col(amount_col)
        )
        return facts[fact_name].select(*common_cols, "order_id", *extra_cols)

    all_events = union_by_name(
        select_events(
            "order", "order_detail_fact", "ts_ms", "split_total_amount", "user_id"
        ),
        select_events("cancel", "order_cancel_fact", "ts_ms", "split_total_amount"),
        select_events("pay", "payment_success_fact", "ts_ms", "split_payment_amount"),
        select_events("refund", "order_refund_fact", "ts_ms", "refund_amount"),
        select_events("refund_pay", "refund_payment_fact", "ts", "refund_amount"),
    )
    totals_by_kind = all_events.groupBy("cur_date", "kind").agg(
        F.count_distinct("order_id").alias("ct"),
        F.count_distinct("user_id").alias("user_ct"),
        total("amount").alias("amount"),
    )
    metrics = [("order", "ct"), ("order", "user_ct"), ("order", "amount")]
    metrics += [
        (kind, measure)
        for kind in ("cancel", "pay", "refund", "refund_pay")
        for measure in ("ct", "amount")
    ]
    columns = (
        _pivot_measure(kind, measure).alias(f"{kind}_{measure}")
        for kind, measure in metrics
    )
    return totals_by_kind.groupBy("cur_date").agg(*columns)


def category_revenue_rollup(
    lines: DataFrame, sku_info: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up daily orders, buyers and revenue by category, from `depth` 3 (all levels) to 0 (the daily total)."""
    sku_categories = with_categories(skus(sku_info), categories).select(
        "sku_id", *CATEGORY_IDS
    )
    grouping_sets = [
        ["date_id", *CATEGORY_IDS[:depth]] for depth in range(len(CATEGORY_IDS) + 1)
    ]
    return (
        lookup(lines, sku_categories, ["sku_id"])
        .groupingSets(grouping_sets, "date_id", *CATEGORY_IDS)
        .agg(
            (len(CATEGORY_IDS) - F.bit_count(F.grouping_id()))
            .cast("int")
            .alias("depth"),
            F.count_distinct("order_id").alias("order_ct"),
            F.count_distinct("user_id").alias("user_ct"),
            total("split_total_amount").alias("order_amount"),
        )
        .select(
            "date_id", "depth", *CATEGORY_IDS, "order_ct", "user_ct", "order_amount"
        )
    )


def top_skus_by_category(
    lines: DataFrame, sku_info: DataFrame, categories: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top SKUs by revenue for each day and top-level category, breaking ties by ascending SKU id."""
    sales = (
        lines.dropna(subset=["sku_id"])
        .groupBy("date_id", "sku_id")
        .agg(
            total("sku_num").alias("sku_num"),
            total("split_total_amount").alias("order_amount"),
        )
    )
    sku_categories = with_categories(skus(sku_info), categories).select(
        "sku_id", "sku_name", "category1_id"
    )
    order_by = [F.desc("order_amount"), F.asc("sku_id")]
    top_skus = top_per_group(
        lookup(sales, sku_categories, ["sku_id"]),
        ["date_id", "category1_id"],
        order_by,
        top_n,
    )
    return top_skus.select(
        "date_id",
        "category1_id",
        "position",
        "sku_id",
        "sku_name",
        "sku_num",
        "order_amount",
    )


def brand_refund_rates(
    lines: DataFrame, refunds: DataFrame, sku_info: DataFrame, trademarks: DataFrame
) -> DataFrame:
    """Compute each brand's refund rate: orders with a refund request for one of its SKUs, divided by its orders."""
    events = union_by_name(
        lines.select(
            "sku_id",
            "order_id",
            F.lit("order").alias("kind"),
            F.col("split_total_amount").alias("amount"),
        ),
        refunds.select(
            "sku_id",
            "order_id",
            F.lit("refund").alias("kind"),
            F.col("refund_amount").alias("amount"),
        ),
    )
    measures = {
        "order_ct": _pivot_measure("order", "ct"),
        "order_amount": _pivot_measure("order", "amount"),
        "refund_order_ct": _pivot_measure("refund", "ct"),
        "refund_amount": _pivot_measure("refund", "amount"),
    }
    brand_totals = (
        lookup(events, skus(sku_info).select("sku_id", "trademark_id"), ["sku_id"])
        .groupBy("trademark_id", "kind")
        .agg(F.count_distinct("order_id").alias("ct"), total("amount").alias("amount"))
        .groupBy("trademark_id")
        .agg(*alias_columns(**measures))
    )
    refund_rate = safe_divide("refund_order_ct", "order_ct").alias("refund_rate")
    return with_brand_name(brand_totals, trademarks).select(
        "trademark_id", "trademark_name", *measures, refund_rate
    )


def promotion_cost(lines: DataFrame) -> DataFrame:
    """Compute the total discount per activity and coupon, and its share of the affected lines' original amount."""

    def build_promotion_struct(kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("promotion_id"),
            F.col(f"split_{kind}_amount").alias("reduction"),
        )

    return (
        lines.select(
            "order_id",
            "split_original_amount",
            F.inline(
                F.array(
                    build_promotion_struct("activity"), build_promotion_struct("coupon")
                )
            ),
        )
        .dropna(subset=["promotion_id"])
        .groupBy("kind", "promotion_id")
        .agg(
            F.count("*").alias("line_ct"),
            F.count_distinct("order_id").alias("order_ct"),
            total("split_original_amount").alias("original_amount"),
            total("reduction").alias("reduce_amount"),
        )
        .withColumn("subsidy_rate", safe_divide("reduce_amount", "original_amount"))
    )
