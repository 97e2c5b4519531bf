"""Traffic metrics: visitors, logins, errors and dwell time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide, total, decimal_total
from tillhouse.functions.times import millis_to_date, day_text
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.keyed import get_first_per_day
from tillhouse.operators.windows import (
    label_windows,
    aggregate_by_window,
    with_event_time,
)
from tillhouse.plans.logs import (
    HOME_PAGE,
    PRODUCT_PAGE,
    filter_page_events,
    starts_session,
)
from tillhouse.sources.logs import is_page_view

# App version, channel, area and new-visitor flag.
AUDIENCE_COLUMNS = ("vc", "ch", "ar", "is_new")

RETURN_AFTER_DAYS = 8


def get_first_daily_views(views: DataFrame) -> DataFrame:
    """Return each device's first page view per day, used to count unique visitors."""
    return get_first_per_day(
        views.select("mid", "seq", "ts", *AUDIENCE_COLUMNS), ["mid"]
    )


def aggregate_traffic(
    views: DataFrame, first_views: DataFrame, window_size: str = "10 seconds"
) -> DataFrame:
    """Aggregate unique visitors, sessions, page views and dwell time per window and audience.

    Visitors come from `first_views` and the other metrics from `views`. The inputs are unioned
    rather than joined to avoid shuffling page views by device.
    """
    events = union_by_name(
        views.select(
            "ts",
            *AUDIENCE_COLUMNS,
            "during_time",
            F.lit(True).alias("is_view"),
            starts_session().alias("is_start")
        ),
        first_views.select("ts", *AUDIENCE_COLUMNS, F.lit(True).alias("is_visitor")),
    )
    return aggregate_by_window(
        events,
        "ts",
        window_size,
        AUDIENCE_COLUMNS,
        uv_ct=F.count_if("is_visitor"),
        sv_ct=F.count_if("is_start"),
        pv_ct=F.count_if("is_view"),
        dur_total=decimal_total("during_time"),
    )


def with_dwell_time(counts: DataFrame) -> DataFrame:
    """Add `dur_sum` to the `aggregate_traffic` output: `dur_total` as a bigint, or null if an outlier overflows it."""
    return counts.withColumn("dur_sum", F.col("dur_total").try_cast("bigint"))


def aggregate_page_windows(
    views: DataFrame,
    window_size: str = "10 seconds",
    watermark_delay: str | None = None,
) -> DataFrame:
    """Count views and distinct devices per window and page.

    On a stream, a window closes `watermark_delay` after its end. Streaming does not support distinct
    aggregations, so views are grouped by device first and the devices are then counted.
    """
    device_counts = (
        with_event_time(views, "ts", watermark_delay)
        .groupBy(F.window("event_time", window_size), "page_id", "mid")
        .count()
    )
    page_counts = device_counts.groupBy("window", "page_id").agg(
        F.sum("count").alias("pv_ct"), F.count("*").alias("device_ct")
    )
    return label_windows(page_counts)


def get_first_daily_landings(views: DataFrame) -> DataFrame:
    """Return each device's first home page view and first product page view per day."""
    return get_first_per_day(
        filter_page_events(views, "landing").select("mid", "page_id", "seq", "ts"),
        ["mid", "page_id"],
    )


def count_landings(
    first_landings: DataFrame, window_size: str = "3 seconds"
) -> DataFrame:
    """Count unique home page and product page visitors per window from the `get_first_daily_landings` output."""
    return aggregate_by_window(
        first_landings,
        "ts",
        window_size,
        home_uv_ct=F.count_if(F.col("page_id") == HOME_PAGE),
        good_detail_uv_ct=F.count_if(F.col("page_id") == PRODUCT_PAGE),
    )


def logins(views: DataFrame) -> DataFrame:
    """Return the views where a user has just logged in or opened the app while still signed in."""
    return filter_page_events(views, "login").select("uid", "seq", "ts")


def returning_users(
    all_logins: DataFrame, return_after_days: int = RETURN_AFTER_DAYS
) -> DataFrame:
    """Return each user's first login per `login_date`, with the days since the latest login date received before it.

    `gap_days` is null for a user's first ever login, and negative for a late-arriving date.
    """
    first_logins = get_first_per_day(all_logins.select("uid", "seq", "ts"), ["uid"])
    # Logins are already deduplicated to one row per user per day, so window partitions stay small.
    preceding_window = (
        Window.partitionBy("uid")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    login_gaps = first_logins.select(
        "uid",
        F.col("day").cast("string").alias("login_date"),
        "seq",
        "ts",
        F.datediff("day", F.max("day").over(preceding_window)).alias("gap_days"),
    )
    return login_gaps.withColumn(
        "is_return", F.when(F.col("gap_days") >= return_after_days, 1).otherwise(0)
    )


def count_logins(first_logins: DataFrame, window_size: str = "10 seconds") -> DataFrame:
    """Count unique and returning users per window from the `returning_users` output."""
    return aggregate_by_window(
        first_logins, "ts", window_size, back_ct=F.sum("is_return"), uu_ct=F.count("*")
    )


def traffic_daily_summary(records: DataFrame) -> DataFrame:
    """Aggregate devices, sessions, dwell time and counts of each event type by day, channel and new-visitor flag."""
    is_view = is_page_view()
    return records.groupBy(day_text("ts").alias("cur_date"), "ch", "is_new").agg(
        F.count_distinct(F.when(is_view, F.col("mid"))).alias("device_ct"),
        F.count_if(is_view & starts_session()).alias("sv_ct"),
        F.count_if(is_view).alias("pv_ct"),
        decimal_total(F.when(is_view, F.col("during_time")))
        .try_cast("bigint")
        .alias("dur_sum"),
        F.count_if(~is_view).alias("start_ct"),
        F.count_if(F.col("err").isNotNull()).alias("err_ct"),
        total(F.when(is_view, F.array_size("displays"))).alias("display_ct"),
        total(F.when(is_view, F.array_size("actions"))).alias("action_ct"),
    )


def app_error_rates(records: DataFrame) -> DataFrame:
    """Compute the error rate, affected device count and most frequent error code per day and app version."""
    events = records.select(
        day_text("ts").alias("cur_date"),
        "vc",
        F.col("err.error_code").alias("code"),
        F.when(F.col("err").isNotNull(), F.col("mid")).alias("hit_device"),
    )
    # Use grouping sets to count by error code and by affected device in a single scan.
    grouping_sets = [["cur_date", "vc", "code"], ["cur_date", "vc", "hit_device"]]
    counts = events.groupingSets(grouping_sets, *events.columns).agg(
        (F.grouping("code") == 1).alias("is_by_device"),
        F.count("*").alias("ct"),
    )
    code_sort_key = F.when(F.col("code").isNotNull(), F.struct(-F.col("ct"), "code"))
    version_stats = counts.groupBy("cur_date", "vc").agg(
        total(F.when(F.col("is_by_device"), F.col("ct"))).alias("record_ct"),
        total(F.when(F.col("hit_device").isNotNull(), F.col("ct"))).alias("err_ct"),
        F.count("hit_device").alias("err_device_ct"),
        F.min_by("code", code_sort_key).alias("top_error_code"),
    )
    err_rate = safe_divide("err_ct", "record_ct").alias("err_rate")
    return version_stats.select(
        "cur_date",
        "vc",
        "record_ct",
        "err_ct",
        "err_device_ct",
        err_rate,
        "top_error_code",
    )


def new_device_retention(records: DataFrame) -> DataFrame:
    """Compute retention for each daily cohort of new devices: how many are active 0, 1, 2 ... days later."""
    daily_activity = get_first_per_day(
        records.select(
            "mid", "seq", "ts", (F.col("is_new") == "1").alias("claims_new")
        ),
        ["mid"],
    )
    # Window partitions stay small: one row per day for each device here, one per offset for each cohort below.
    first_seen = F.min(F.struct("seq", "claims_new", "day")).over(
        Window.partitionBy("mid")
    )
    retained = (
        daily_activity.withColumn("first", first_seen)
        .filter(F.col("first.claims_new") & (F.col("day") >= F.col("first.day")))
        .groupBy(
            F.col("first.day").cast("string").alias("cohort_date"),
            F.datediff("day", "first.day").alias("day_offset"),
        )
        .agg(F.count("*").alias("retained_ct"))
    )
    cohort_ct = F.first("retained_ct").over(
        Window.partitionBy("cohort_date").orderBy("day_offset")
    )
    cohorts = retained.select(
        "cohort_date", "day_offset", cohort_ct.alias("cohort_ct"), "retained_ct"
    )
    return cohorts.withColumn("retention", safe_divide("retained_ct", "cohort_ct"))


def approx_active_devices(
    views: DataFrame, span_days: int = 7, precision: int = 15
) -> DataFrame:
    """Estimate distinct devices and users per day and channel, for that day and for the trailing `span_days` days.

    HyperLogLog sketches are built once per day and unioned for each trailing window. The standard
    error is about 1.04 / sqrt(2 ** precision), so 0.6% by default.
    """
    daily_sketches = views.groupBy(millis_to_date("ts").alias("day"), "ch").agg(
        F.hll_sketch_agg("mid", precision).alias("devices"),
        F.hll_sketch_agg("uid", precision).alias("users"),
    )
    estimates = (
        daily_sketches.withColumn("span_days", F.explode(F.lit(sorted({1, span_days}))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span_days") - 1)))
        .groupBy(
            F.date_add("day", "age").cast("string").alias("cur_date"), "ch", "span_days"
        )
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("devices", True)).alias("device_ct"),
            F.hll_sketch_estimate(F.hll_union_agg("users", True)).alias("user_ct"),
            (F.min("age") == 0).alias("has_views"),
        )
    )
    return estimates.filter("has_views").drop("has_views")


def approx_dwell_quantiles(views: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of dwell time per day and page."""
    percentiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    valid_views = views.filter(F.col("during_time") >= 0)
    page_stats = valid_views.groupBy(day_text("ts").alias("cur_date"), "page_id").agg(
        F.count("*").alias("view_ct"),
        F.percentile_approx(
            "during_time", list(percentiles.values()), int(1 / rank_error)
        ).alias("quantiles"),
    )
    return page_stats.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(percentiles)}
    ).drop("quantiles")
