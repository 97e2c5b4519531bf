"""Reports on sales, promotions, prices and carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import order_cancel
from tillhouse.plans import carts, catalogue, orders, payments, sales
from tillhouse.queries.workspace import TRAINING_CUTOFF_MS, Workspace


def _load_order_lines(workspace: Workspace, *columns: str) -> DataFrame:
    return orders.get_current_lines(
        workspace.staged_writes(*orders.LINE_TABLES), "sku_id", *columns
    )


def category_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily orders, buyers and revenue at each of the three category levels and in total."""
    workspace = Workspace(spark, folder)
    lines = _load_order_lines(workspace, "user_id", "date_id", "split_total_amount")
    return sales.category_revenue_rollup(
        lines, workspace.table("dim_sku_info"), workspace.table("dim_base_category")
    )


def top_skus_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten SKUs by revenue for each day and top-level category."""
    workspace = Workspace(spark, folder)
    lines = _load_order_lines(workspace, "sku_num", "date_id", "split_total_amount")
    return sales.top_skus_by_category(
        lines, workspace.table("dim_sku_info"), workspace.table("dim_base_category")
    )


def promotion_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count, total discount and subsidy rate of every activity and coupon."""
    return sales.promotion_cost(
        orders.order_detail_fact(
            Workspace(spark, folder).staged_writes(*orders.ORDER_TABLES)
        )
    )


def brand_refund_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each brand's orders that have a refund request."""
    workspace = Workspace(spark, folder)
    writes = workspace.staged_writes(*orders.LINE_TABLES, "order_refund_info")
    lines = orders.get_current_lines(writes, "sku_id", "split_total_amount")
    refunds = payments.order_refund_fact(writes, workspace.table("dim_base_dic"))
    return sales.brand_refund_rates(
        lines,
        refunds,
        workspace.table("dim_sku_info"),
        workspace.table("dim_base_trademark"),
    )


def order_line_retractions(spark: SparkSession, folder: str) -> DataFrame:
    """Return order line versions as a signed changelog, where retractions cancel superseded versions when summed."""
    return orders.order_line_retractions(
        Workspace(spark, folder).staged_writes(*orders.LINE_TABLES)
    )


def order_amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose header and line amounts do not match, or whose header or lines are missing."""
    workspace = Workspace(spark, folder)
    return orders.order_amount_reconciliation(
        workspace.changes(*orders.LINE_TABLES, fields=orders.PART_FIELDS)
    )


def order_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each order line with the catalogue price as of its event time."""
    workspace = Workspace(spark, folder)
    sku_states = catalogue.get_sku_state_changes(
        workspace.table("dim_sku_info"), workspace.changes("sku_info")
    )
    return catalogue.order_price_as_of(
        _load_order_lines(workspace, "sku_num", "split_original_amount"), sku_states
    )


def missed_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paid orders missing from the payment fact table, with the reason for each."""
    workspace = Workspace(spark, folder)
    writes = workspace.staged_writes(*orders.LINE_TABLES, payments.PAYMENT_TABLE)
    dictionary = workspace.table("dim_base_dic")
    successful_payments = payments.filter_successful_payments(writes)
    paid_lines = payments.join_versions_to_payments(
        orders.get_placed_line_versions(writes), successful_payments, dictionary
    )
    return payments.missed_payments(
        successful_payments, orders.get_current_lines(writes), paid_lines, dictionary
    )


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate abandoned cart lines per SKU: those not ordered and inactive for at least a day as of the latest change."""
    workspace = Workspace(spark, folder)
    now_ms = workspace.changes(fields=()).agg(F.max("ts_ms")).scalar()
    cart_changes = workspace.changes(carts.CART_TABLE, fields=carts.LINE_FIELDS)
    return carts.abandoned_carts(cart_changes, workspace.table("dim_sku_info"), now_ms)


def order_cancel_model(
    spark: SparkSession, folder: str, cutoff_ms: int = TRAINING_CUTOFF_MS
) -> DataFrame:
    """Return the predicted cancellation risk and actual outcome of each order placed at or after `cutoff_ms`."""
    return order_cancel.order_cancel_model(
        Workspace(spark, folder).staged_writes(*orders.ORDER_TABLES), cutoff_ms
    )
