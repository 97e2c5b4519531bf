"""Queries for behaviour log cleaning, traffic aggregates and user journey analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.batch.layers import log_layer_job
from tillhouse.models import recommendations
from tillhouse.operators.joins import union_by_name
from tillhouse.plans import carts, journeys, orders, payments, traffic
from tillhouse.plans.log_streams import QUARANTINE_STREAM
from tillhouse.plans.logs import PRODUCT_PAGE
from tillhouse.queries.workspace import TRAINING_CUTOFF_MS, Workspace
from tillhouse.sinks.topics import routed_topic
from tillhouse.sources.logs import KNOWN_FIELDS_SCHEMA, read_pruned_page_views
from tillhouse.sources.messages import parse_trusted_payloads
from tillhouse.sources.topics import read_topic
from tillhouse.streaming import traffic as summaries
from tillhouse.streaming.logs import log_split_job, new_visitor_repair_job
from tillhouse.streaming.users import login_window_job, returning_users_job
from tillhouse.streaming.watermarked import closed_page_windows_job

# For each split stream, the most informative field of its struct, used to populate the `detail` column.
_DETAIL_FIELD_BY_STREAM = {
    "err": "error_code",
    "start": "entry",
    "page": "item",
    "display": "item",
    "action": "action_id",
}
_SPLIT_MESSAGE_SCHEMA = """common struct<mid string, is_new string>, page struct<page_id string, item string>,
    err struct<error_code string>, start struct<entry string>, display struct<item string>,
    action struct<action_id string>, pos int, ts bigint"""


def log_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the log and return one row per message in the five output topics and the quarantine topic."""
    workspace = Workspace(spark, folder)
    output_path = workspace.new_output()
    log_split_job(workspace.new_run(), workspace.path("app_log"), output_path)

    def read_stream_messages(stream: str) -> DataFrame:
        return read_topic(spark, routed_topic(output_path, stream)).select(
            "seq", F.lit(stream).alias("stream"), "payload"
        )

    detail = F.coalesce(
        *(
            F.when(F.col("stream") == stream, F.col(stream)[field])
            for stream, field in _DETAIL_FIELD_BY_STREAM.items()
        )
    )
    parsed_df = parse_trusted_payloads(
        union_by_name(*map(read_stream_messages, _DETAIL_FIELD_BY_STREAM)),
        _SPLIT_MESSAGE_SCHEMA,
        "seq",
        "stream",
    ).select(
        "seq",
        "stream",
        "pos",
        "common.mid",
        "common.is_new",
        "page.page_id",
        "ts",
        detail.alias("detail"),
    )
    return union_by_name(
        parsed_df, read_stream_messages(QUARANTINE_STREAM).drop("payload")
    ).fillna({"pos": 0})


def new_visitor_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported and corrected new-visitor flags for each log record."""
    workspace = Workspace(spark, folder)
    return new_visitor_repair_job(
        workspace.new_run(), workspace.path("app_log"), workspace.new_output()
    ).read()


def traffic_window(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate visitors, sessions, page views and dwell time per 10-second window.

    Results are grouped by version, channel, area and new-visitor flag.
    """
    workspace = Workspace(spark, folder)
    return summaries.traffic_window_job(
        workspace.new_run(), workspace.page_topic(), workspace.new_output()
    ).read()


def closed_page_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count views and devices per page for each 10-second window closed by a 3-second watermark."""
    workspace = Workspace(spark, folder)
    return closed_page_windows_job(
        workspace.new_run(), workspace.path("app_log"), workspace.new_output()
    ).read()


def home_detail_uv_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count devices on their first visit of the day to the home page and to a product page, per 3-second window."""
    workspace = Workspace(spark, folder)
    return summaries.home_detail_uv_window_job(
        workspace.new_run(), workspace.page_topic(), workspace.new_output()
    ).read()


def login_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count users' first logins of the day and users returning after eight or more days, per 10-second window."""
    workspace = Workspace(spark, folder)
    return login_window_job(
        workspace.new_run(), workspace.page_topic(), workspace.new_output()
    ).read()


def returning_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's first login per day, with the gap since the previous login day."""
    workspace = Workspace(spark, folder)
    return returning_users_job(
        workspace.new_run(), workspace.path("app_log"), workspace.new_output()
    ).read()


def traffic_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full log layer once and return daily traffic by channel and new-visitor flag."""
    workspace = Workspace(spark, folder)
    return log_layer_job(spark, workspace.path("app_log"), workspace.new_output())


def app_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily error rate, affected devices and most frequent error code per app version."""
    return traffic.app_error_rates(Workspace(spark, folder).records())


def new_device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the devices in each daily new-device cohort that are active on each later day."""
    return traffic.new_device_retention(Workspace(spark, folder).records())


def approx_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing seven-day active devices and users per channel."""
    return traffic.approx_active_devices(Workspace(spark, folder).views())


def approx_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of dwell time per day and page."""
    return traffic.approx_dwell_quantiles(Workspace(spark, folder).views())


def page_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session with its length, entry page and exit page."""
    return journeys.page_sessions(Workspace(spark, folder).views())


def page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily page-to-page transitions with each destination's share."""
    return journeys.page_flow(Workspace(spark, folder).views())


def display_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Compute click-through per SKU: how often an impression is directly followed by a view of that product."""
    views_df = Workspace(spark, folder).views(
        schema=f"{KNOWN_FIELDS_SCHEMA}, displays array<string>"
    )
    return journeys.display_click_through(views_df)


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily funnel of users who viewed a product, added to a cart, ordered and paid."""
    workspace = Workspace(spark, folder)
    writes_df = workspace.staged_writes(
        *orders.LINE_TABLES, payments.PAYMENT_TABLE, carts.CART_TABLE
    )
    line_versions_df = orders.get_placed_line_versions(writes_df, "user_id")
    paid_lines_df = payments.join_versions_to_payments(
        line_versions_df,
        payments.filter_successful_payments(writes_df),
        workspace.table("dim_base_dic"),
    )
    return journeys.conversion_funnel(
        views=workspace.views(mentioning=PRODUCT_PAGE),
        cart_adds=carts.cart_add_fact(writes_df),
        lines=orders.get_current_lines(writes_df, "user_id"),
        paid_lines=paid_lines_df.select("user_id", "payment.ts_ms"),
    )


def device_user_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each device and account to a visitor identity through transitive sign-in links."""
    return journeys.device_user_identity(Workspace(spark, folder).records())


def sku_browse_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score SKUs by inbound product-to-product browsing traffic."""
    log_df = Workspace(spark, folder).table("app_log")
    return journeys.sku_browse_rank(
        read_pruned_page_views(log_df, ["page_id", "last_page_id", "item"])
    )


def sku_recommendations(
    spark: SparkSession, folder: str, cutoff_ms: int = TRAINING_CUTOFF_MS, **model
) -> DataFrame:
    """Recommend ten unseen SKUs per user, training on product views before `cutoff_ms` with the `model` options."""
    views_df = Workspace(spark, folder).views(mentioning=PRODUCT_PAGE)
    return recommendations.sku_recommendations(views_df, cutoff_ms, **model)
