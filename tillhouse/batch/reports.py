"""Reports built from the fact tables written by the streaming jobs, to avoid reprocessing raw messages.

`facts` is a directory with one subdirectory per job, named after the job, such as the warehouse's `dwd` directory.
Each report overwrites the table of the same name under `output`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import comments, journeys, sales, search, traffic
from tillhouse.plans.catalogue import HIERARCHY_TABLES
from tillhouse.sinks.snapshots import replace_tables
from tillhouse.sinks.topics import routed_topic
from tillhouse.sinks.upserts import UpsertTable
from tillhouse.sources.dimensions import Dimensions, read_dimension
from tillhouse.sources.logs import read_page_topic
from tillhouse.sources.topics import read_topic
from tillhouse.storage import ScratchDir

TRADE_FACTS = "order_detail_fact order_cancel_fact payment_success_fact order_refund_fact refund_payment_fact".split()


def sales_reports_job(
    spark: SparkSession, facts: str, dimensions: Dimensions, output: str
) -> dict[str, DataFrame]:
    """Rebuild the daily trade, category, promotion, refund and rating reports from the fact tables."""
    skus, products, brands, categories = (
        read_dimension(spark, dimensions, name) for name in HIERARCHY_TABLES
    )
    fact_tables = {
        name: UpsertTable.open(spark, f"{facts}/{name}").read()
        for name in (*TRADE_FACTS, "comment_fact")
    }
    with ScratchDir(spark) as scratch:
        # Five reports read the order lines, so stage them to merge their row versions only once.
        order_lines = scratch.stage(fact_tables["order_detail_fact"])
        reports = {
            "trade_daily_summary": sales.trade_daily_summary(
                fact_tables | {"order_detail_fact": order_lines}
            ),
            "category_revenue_rollup": sales.category_revenue_rollup(
                order_lines, skus, categories
            ),
            "top_skus_by_category": sales.top_skus_by_category(
                order_lines, skus, categories
            ),
            "promotion_cost": sales.promotion_cost(order_lines),
            "brand_refund_rates": sales.brand_refund_rates(
                order_lines, fact_tables["order_refund_fact"], skus, brands
            ),
            "product_rating_summary": comments.product_rating_summary(
                fact_tables["comment_fact"], skus, products
            ),
        }
        return replace_tables(spark, reports, output)


def traffic_reports_job(
    spark: SparkSession, facts: str, output: str
) -> dict[str, DataFrame]:
    """Rebuild the page flow, reach, dwell time, conversion and search reports from the page topic and fact tables."""

    def open_fact_table(name: str) -> UpsertTable:
        return UpsertTable.open(spark, f"{facts}/{name}")

    cart_adds = open_fact_table("cart_add_fact").changelog()
    paid_lines = open_fact_table("payment_success_fact").read()
    page_views = read_page_topic(
        read_topic(spark, routed_topic(f"{facts}/log_split", "page"))
    )
    with ScratchDir(spark) as scratch:
        order_lines = scratch.stage(open_fact_table("order_detail_fact").read())
        reports = {
            "page_flow": journeys.page_flow(page_views),
            "approx_active_devices": traffic.approx_active_devices(page_views),
            "approx_dwell_quantiles": traffic.approx_dwell_quantiles(page_views),
            "conversion_funnel": journeys.conversion_funnel(
                page_views, cart_adds, order_lines, paid_lines
            ),
            "search_order_attribution": search.search_order_attribution(
                search.filter_searches(page_views), order_lines
            ),
        }
        return replace_tables(spark, reports, output)
