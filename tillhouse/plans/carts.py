"""Shopping cart facts, daily snapshots and abandonment metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.times import DAY_MS, partition_day
from tillhouse.functions.values import epoch_millis, whole_number
from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import get_first_per_day, with_field_timestamps
from tillhouse.operators.windows import aggregate_by_window
from tillhouse.plans.catalogue import skus
from tillhouse.plans.changelog import get_current_rows
from tillhouse.sources.changes import cdc_select, field

CART_TABLE = "cart_info"
SNAPSHOT_KEY = ("id", "ds")
SNAPSHOT_FIELDS = (
    "ts_ms",
    "is_ordered",
    "sku_num",
    "create_time",
    "user_id",
    "sku_id",
    "sku_name",
    "operate_time",
)

# Cart line fields read by `abandoned_carts`.
LINE_FIELDS = ("user_id", "sku_id", "sku_num", "is_ordered")


def cart_add_fact(changes: DataFrame) -> DataFrame:
    """Return add-to-cart events: inserts with their quantity, and quantity increases with their delta."""
    quantity = whole_number(field("sku_num"))
    previous_quantity = whole_number(F.col("before")["sku_num"])
    is_insert = F.col("op") == "c"
    cart_adds = cdc_select(
        changes.filter(is_insert | (quantity > previous_quantity)),
        CART_TABLE,
        ("c", "u"),
        "id",
        "user_id",
        "sku_id",
        sku_num=F.when(is_insert, quantity).otherwise(
            F.try_subtract(quantity, previous_quantity)
        ),
    )
    return cart_adds.select(
        "seq", "id", "user_id", "sku_id", "sku_num", F.col("ts_ms").alias("ts")
    )


def get_first_daily_adds(cart_adds: DataFrame) -> DataFrame:
    """Return the first add-to-cart event per user and day, excluding null user IDs."""
    return get_first_per_day(
        cart_adds.select("user_id", "seq", "ts").dropna(subset=["user_id"]), ["user_id"]
    )


def count_cart_users(
    first_adds: DataFrame, window_duration: str = "3 seconds"
) -> DataFrame:
    """Count the users whose first add-to-cart event of the day falls in each window."""
    return aggregate_by_window(
        first_adds, "ts", window_duration, cart_add_uu_ct=F.count("*")
    )


def build_cart_snapshot_rows(changes: DataFrame) -> DataFrame:
    """Convert cart inserts and updates to partial updates for the daily snapshot.

    Missing numbers default to 0 and overwrite the stored value. Missing strings and timestamps stay null,
    which preserves the value from earlier that day.
    """

    def integer_or_zero(name: str, data_type: str) -> Column:
        return F.coalesce(whole_number(field(name), data_type), F.lit(0))

    return cdc_select(
        changes,
        CART_TABLE,
        ("c", "u"),
        "user_id",
        "sku_name",
        id=integer_or_zero("id", "bigint"),
        sku_id=integer_or_zero("sku_id", "bigint"),
        sku_num=integer_or_zero("sku_num", "int"),
        is_ordered=integer_or_zero("is_ordered", "int"),
        create_time=epoch_millis(field("create_time")),
        operate_time=epoch_millis(field("operate_time")),
        ds=partition_day("ts_ms"),
    )


def with_snapshot_timestamps(snapshot_rows: DataFrame) -> DataFrame:
    """Convert `build_cart_snapshot_rows` output to the stored schema so that `partial_update` can merge it."""
    return with_field_timestamps(snapshot_rows, SNAPSHOT_FIELDS).drop("seq")


def abandoned_carts(
    changes: DataFrame, sku_info: DataFrame, now_ms: Column, idle_ms: int = DAY_MS
) -> DataFrame:
    """Aggregate by SKU the cart lines not yet ordered and last changed at least `idle_ms` before `now_ms`."""
    cart_lines = get_current_rows(changes.filter(F.col("source_table") == CART_TABLE))
    abandoned = cart_lines.filter(
        (field("is_ordered") == "0") & (F.col("ts_ms") <= now_ms - idle_ms)
    )
    totals = abandoned.groupBy(field("sku_id").alias("sku_id")).agg(
        F.count("*").alias("line_ct"),
        F.count_distinct(field("user_id")).alias("user_ct"),
        total(whole_number(field("sku_num"))).alias("sku_num"),
    )
    priced = lookup(totals, skus(sku_info).select("sku_id", "price"), ["sku_id"])
    return priced.withColumn(
        "cart_value", (F.col("sku_num") * F.col("price")).try_cast("decimal(26,2)")
    ).drop("price")
