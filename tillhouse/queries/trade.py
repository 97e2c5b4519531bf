"""Queries for the cart, order, payment and refund fact tables and their downstream aggregates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.batch.layers import trade_layer_job
from tillhouse.batch.reconciliation import reconcile_job
from tillhouse.queries.workspace import Workspace
from tillhouse.session import run_concurrently
from tillhouse.sources.messages import latest_values
from tillhouse.sources.tables import partition_scan
from tillhouse.sources.topics import read_topic
from tillhouse.streaming import brands, carts, orders, refunds, revenue, serving, users


def _write_order_lines(workspace: Workspace) -> str:
    return orders.order_detail_fact_job(
        workspace.new_run(), workspace.path("db_changes"), workspace.new_output()
    ).path


def cart_add_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each add-to-cart event with the quantity added."""
    workspace = Workspace(spark, folder)
    cart_adds = carts.cart_add_fact_job(
        workspace.new_run(), workspace.path("db_changes"), workspace.new_output()
    )
    return cart_adds.changelog().drop("revision")


def cart_add_uu_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count users making their first cart add of the day, per 3-second window."""
    workspace = Workspace(spark, folder)
    cart_adds = carts.cart_add_fact_job(
        workspace.new_run(), workspace.path("db_changes"), workspace.new_output()
    )
    return carts.cart_add_uu_window_job(
        workspace.new_run(), cart_adds.path, workspace.new_output()
    ).read()


def cart_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cart snapshot lake table, with one row per cart line and day."""
    workspace = Workspace(spark, folder)
    database = workspace.new_database()
    carts.cart_daily_snapshot_job(
        workspace.new_run(),
        workspace.path("db_changes"),
        workspace.new_output(),
        database.name,
    )
    return database.table(carts.SNAPSHOT_TABLE).drop(*carts.SNAPSHOT_HELPER_COLUMNS)


def cart_partition_scan(
    spark: SparkSession,
    folder: str,
    first_day: str = "20250227",
    last_day: str = "20250302",
) -> DataFrame:
    """Read the cart snapshot's daily partitions from `first_day` to `last_day`, inclusive."""
    return partition_scan(cart_daily_snapshot(spark, folder), first_day, last_day)


def order_detail_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order line, with its buyer, province, activity and coupon."""
    workspace = Workspace(spark, folder)
    return orders.order_detail_fact_job(
        workspace.new_run(), workspace.path("db_changes"), workspace.new_output()
    ).read()


def order_line_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order-line fact as a keyed JSON changelog and read it back as a downstream consumer would."""
    workspace = Workspace(spark, folder)
    topic_path = workspace.new_output()
    serving.serve_to_topic_job(
        workspace.new_run(), _write_order_lines(workspace), topic_path
    )
    return latest_values(
        read_topic(spark, topic_path), orders.ORDER_LINES.columns
    ).drop(*orders.ORDER_LINES.helpers)


def order_cancel_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of orders that were cancelled while open."""
    workspace = Workspace(spark, folder)
    input_paths = workspace.path("db_changes"), _write_order_lines(workspace)
    return orders.order_cancel_fact_job(
        workspace.new_run(), *input_paths, workspace.new_output()
    ).read()


def payment_success_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines paid within 30 minutes, enriched with the payment type name."""
    workspace = Workspace(spark, folder)
    input_paths = workspace.path("db_changes"), _write_order_lines(workspace), folder
    return orders.payment_success_fact_job(
        workspace.new_run(), *input_paths, workspace.new_output()
    ).read()


def order_refund_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return refund requests enriched with province, refund type and reason."""
    workspace = Workspace(spark, folder)
    return refunds.order_refund_fact_job(
        workspace.new_run(),
        workspace.path("db_changes"),
        folder,
        workspace.new_output(),
    ).read()


def refund_payment_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return paid refunds joined to the completed request and the refunded order."""
    workspace = Workspace(spark, folder)
    return refunds.refund_payment_fact_job(
        workspace.new_run(),
        workspace.path("db_changes"),
        folder,
        workspace.new_output(),
    ).read()


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its current status and milestone timestamps."""
    workspace = Workspace(spark, folder)
    return orders.order_lifecycle_job(
        workspace.new_run(), workspace.path("db_changes"), workspace.new_output()
    ).read()


def unpaid_order_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that were neither paid nor cancelled within 30 minutes of being placed."""
    workspace = Workspace(spark, folder)
    return orders.unpaid_order_alerts_job(
        workspace.new_run(), workspace.path("db_changes"), workspace.new_output()
    ).read()


def payment_user_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count users making their first payment of the day and first-time payers, per 10-second window."""
    workspace = Workspace(spark, folder)
    return users.payment_user_window_job(
        workspace.new_run(), workspace.path("db_changes"), workspace.new_output()
    ).read()


def province_order_window(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and revenue by province and 10-second window, net of order-line revisions."""
    workspace = Workspace(spark, folder)
    return revenue.province_order_window_job(
        workspace.new_run(),
        _write_order_lines(workspace),
        folder,
        workspace.new_output(),
    ).read()


def sku_order_window(spark: SparkSession, folder: str) -> DataFrame:
    """Sum amounts and discounts per SKU and second, net of line revisions, with product, brand and categories."""
    workspace = Workspace(spark, folder)
    return revenue.sku_order_window_job(
        workspace.new_run(),
        _write_order_lines(workspace),
        folder,
        workspace.new_output(),
    ).read()


def sku_order_window_live_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SKU summary enriched with product, brand and categories from the synced dimensions."""
    workspace = Workspace(spark, folder)
    order_lines_path, dim_store = run_concurrently(
        spark, [lambda: _write_order_lines(workspace), workspace.synced_dimensions]
    )
    return revenue.sku_order_window_job(
        workspace.new_run(),
        order_lines_path,
        [dim_store.folder.path, folder],
        workspace.new_output(),
    ).read()


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily amounts in the province and SKU summaries against the order-line fact."""
    workspace = Workspace(spark, folder)
    order_lines_path = _write_order_lines(workspace)
    jobs = {
        "provinces": revenue.province_order_window_job,
        "skus": revenue.sku_order_window_job,
    }
    summary_paths = {name: workspace.new_output() for name in jobs}
    run_concurrently(
        spark,
        [
            partial(
                job, workspace.new_run(), order_lines_path, folder, summary_paths[name]
            )
            for name, job in jobs.items()
        ],
    )
    return reconcile_job(
        spark, "order_lines", order_lines_path, summary_paths, workspace.new_output()
    )


def running_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return running daily totals of orders and revenue per province, at 10-second intervals."""
    workspace = Workspace(spark, folder)
    return revenue.running_daily_revenue_job(
        workspace.new_run(), _write_order_lines(workspace), workspace.new_output()
    ).read()


def brand_revenue_live_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue per brand, using dimensions updated from the same CDC stream."""
    workspace = Workspace(spark, folder)
    return brands.brand_revenue_job(
        workspace.new_run(), *workspace.routing_inputs(), folder, workspace.new_output()
    ).read()


def trade_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full trade layer once and return daily order, cancellation, payment and refund totals."""
    workspace = Workspace(spark, folder)
    return trade_layer_job(
        spark, workspace.path("db_changes"), folder, workspace.new_output()
    )
