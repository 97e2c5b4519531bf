"""User journey analytics: sessions, page flow, click-through, the conversion funnel and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide, decimal_total
from tillhouse.functions.times import millis_to_date, day_text
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.joins import salted_join, union_by_name
from tillhouse.operators.keyed import deduplicate_messages
from tillhouse.operators.ordered import with_next, with_previous, with_running_max
from tillhouse.plans.logs import PRODUCT_PAGE, filter_page_events, starts_session
from tillhouse.storage import stage

VIEW_ORDER = ("ts", "seq")


def _deduplicate_views(views: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate page views, keeping the device ID, ordering columns and `columns`.

    A redelivered message would otherwise count as an extra navigation step.
    """
    return deduplicate_messages(views.select("payload", "mid", *VIEW_ORDER, *columns))


def page_sessions(views: DataFrame) -> DataFrame:
    """Sessionise each device's deduplicated page views. A view with no previous page starts a new session."""
    deduplicated = _deduplicate_views(
        views, "page_id", "during_time", starts_session().alias("opens")
    )
    start_marker = F.when(F.col("opens"), F.struct(*VIEW_ORDER))
    marked = with_running_max(deduplicated, ["mid"], VIEW_ORDER, start_marker, "opened")
    # Views before a device's first session start share a null marker, so they form its first session.
    session_id = F.coalesce(start_marker, "opened")["seq"]
    view = F.struct(*VIEW_ORDER, "page_id")
    sessions = marked.groupBy("mid", session_id).agg(
        F.min(view).alias("first"),
        F.max(view).alias("last"),
        F.count("*").alias("pv_ct"),
        decimal_total("during_time").try_cast("bigint").alias("dur_sum"),
    )
    return sessions.select(
        F.col("first.seq").alias("first_seq"),
        "mid",
        F.col("first.ts").alias("start_ms"),
        F.col("last.ts").alias("end_ms"),
        F.col("first.page_id").alias("entry_page"),
        F.col("last.page_id").alias("exit_page"),
        "pv_ct",
        "dur_sum",
    )


def page_flow(views: DataFrame) -> DataFrame:
    """Count daily page transitions and compute each destination's share of the transitions from a page.

    Session starts have an empty `from_page`.
    """
    transitions = views.groupBy(
        day_text("ts").alias("cur_date"),
        F.coalesce("last_page_id", F.lit("")).alias("from_page"),
        F.col("page_id").alias("to_page"),
    ).agg(F.count("*").alias("view_ct"), F.count_distinct("mid").alias("device_ct"))
    outgoing_total = F.sum("view_ct").over(Window.partitionBy("cur_date", "from_page"))
    return transitions.withColumn("share", F.col("view_ct") / outgoing_total)


def display_click_through(views: DataFrame) -> DataFrame:
    """Compute impressions, clicks and click-through rate per SKU.

    An impression is a view that displayed the SKU. It is a click if the device went directly to that product page.
    """
    displays = F.transform(
        "displays",
        lambda element: F.from_json(element, "item string, item_type string"),
    )
    sku_displays = F.filter(displays, lambda display: display["item_type"] == "sku_id")
    deduplicated = _deduplicate_views(
        views,
        F.array_distinct(F.array_compact(sku_displays["item"])).alias("shown"),
        F.when(
            (F.col("page_id") == PRODUCT_PAGE) & ~starts_session(), F.col("item")
        ).alias("opened"),
    )
    return (
        with_next(deduplicated, ["mid"], VIEW_ORDER, ["opened"])
        .select(F.explode("shown").alias("sku_id"), "next.opened")
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("impression_ct"),
            F.count_if(F.col("opened") == F.col("sku_id")).alias("click_ct"),
        )
        .withColumn("click_rate", safe_divide("click_ct", "impression_ct"))
    )


def build_browse_edges(views: DataFrame) -> DataFrame:
    """Build product-to-product edges, weighted by the number of direct transitions between their pages."""
    deduplicated = _deduplicate_views(
        views,
        F.when(F.col("page_id") == PRODUCT_PAGE, F.col("item")).alias("product"),
        (F.col("last_page_id") == PRODUCT_PAGE).alias("is_from_product"),
    )
    return (
        with_previous(deduplicated, ["mid"], VIEW_ORDER, ["product"])
        .filter(
            F.col("is_from_product") & (F.col("product") != F.col("previous.product"))
        )
        .groupBy(
            F.col("previous.product").alias("source"), F.col("product").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )


def sku_browse_rank(views: DataFrame) -> DataFrame:
    """Compute the PageRank of each SKU in the product-to-product browsing graph."""
    return page_rank(build_browse_edges(views)).withColumnRenamed("node", "sku_id")


def conversion_funnel(
    views: DataFrame, cart_adds: DataFrame, lines: DataFrame, paid_lines: DataFrame
) -> DataFrame:
    """Count daily users who viewed a product, added to a cart, ordered and paid. Each step requires all prior steps."""
    steps = {
        "viewed": filter_page_events(views, "product_view").select("uid", "ts"),
        "added": cart_adds.select("user_id", "ts"),
        "ordered": lines.select("user_id", "ts_ms"),
        "paid": paid_lines.select("user_id", "ts_ms"),
    }
    events = union_by_name(
        *(
            df.toDF("user_id", "ts").withColumn(step, F.lit(True))
            for step, df in steps.items()
        )
    )
    daily_users = (
        events.dropna(subset=["user_id"])
        .groupBy(millis_to_date("ts").alias("day"), "user_id")
        .agg(*(F.bool_or(step).alias(step) for step in steps))
        .filter("viewed")
    )
    return daily_users.groupBy(F.col("day").cast("string").alias("cur_date")).agg(
        F.count("*").alias("view_user_ct"),
        F.count_if(F.col("added")).alias("cart_user_ct"),
        F.count_if(F.col("added") & F.col("ordered")).alias("order_user_ct"),
        F.count_if(F.col("added") & F.col("ordered") & F.col("paid")).alias(
            "pay_user_ct"
        ),
    )


def device_user_identity(records: DataFrame) -> DataFrame:
    """Resolve devices and users transitively linked by sign-ins into visitors, identified by their smallest device ID.

    Each user is first mapped to their smallest device ID, giving a device-only graph with paths half as long.
    Shared accounts, default device IDs and the resulting visitors are hot keys, so each join is salted.
    """
    sign_ins = stage(records.select("mid", "uid").distinct())
    canonical_devices = stage(
        sign_ins.dropna()
        .groupBy("uid")
        .agg(F.min("mid").alias("device"), F.count("*").alias("device_ct"))
    )
    edges = salted_join(
        sign_ins.dropna(),
        canonical_devices,
        ["uid"],
        canonical_devices.select("uid", "device_ct"),
        "mid",
        "inner",
    )
    components = connected_components(
        edges.select("mid", "device").toDF("a", "b")
    ).withColumnRenamed("node", "device")

    devices = (
        sign_ins.select(F.lit("device"), "mid", "mid")
        .toDF("kind", "node_id", "device")
        .distinct()
    )
    users = canonical_devices.select(F.lit("user"), "uid", "device").toDF(
        "kind", "node_id", "device"
    )
    nodes = salted_join(
        union_by_name(devices, users),
        components,
        ["device"],
        canonical_devices.groupBy("device").count(),
        "node_id",
    )
    members = stage(
        nodes.select(
            "kind", "node_id", F.coalesce("root", "device").alias("visitor_id")
        )
    )
    component_sizes = members.groupBy("visitor_id").agg(
        F.count_if(F.col("kind") == "device").alias("device_ct"),
        F.count_if(F.col("kind") == "user").alias("user_ct"),
    )
    member_counts = component_sizes.select(
        "visitor_id", F.col("device_ct") + F.col("user_ct")
    )
    identities = salted_join(
        members, component_sizes, ["visitor_id"], member_counts, "node_id"
    )
    return identities.select("kind", "node_id", "visitor_id", "device_ct", "user_ct")
