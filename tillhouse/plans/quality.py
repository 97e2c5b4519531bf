"""Data quality checks on the input streams: CDC gaps, schema drift, unknown codes, late data and key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.payloads import drop_null_fields, sorted_fields
from tillhouse.functions.times import SECOND_MS, day_text
from tillhouse.functions.values import digest, epoch_millis, epoch_seconds
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.keyed import EVENT_ORDER, deduplicate_messages
from tillhouse.operators.ordered import with_previous, with_running_max
from tillhouse.operators.windows import WINDOW, aggregate_by_window
from tillhouse.plans.changelog import get_keyed_changes
from tillhouse.sources.changes import field
from tillhouse.sources.messages import parse_or_quarantine

STATUS_FIELDS = {
    "order_info": "order_status",
    "payment_info": "payment_status",
    "order_refund_info": "refund_status",
    "refund_payment": "refund_status",
}

# Fields that the facts use as dimension lookup keys, as (source table, field, dimension).
LOOKUP_FIELDS = (
    ("order_info", "province_id", "dim_base_province"),
    ("order_detail", "sku_id", "dim_sku_info"),
    ("payment_info", "payment_type", "dim_base_dic"),
    ("refund_payment", "payment_type", "dim_base_dic"),
    ("order_refund_info", "refund_type", "dim_base_dic"),
    ("order_refund_info", "refund_reason_type", "dim_base_dic"),
    ("comment_info", "appraise", "dim_base_dic"),
)

# Number of tasks whose sketches are merged into one intermediate sketch before the final merge.
_TASKS_PER_SKETCH = 1000


def change_gap_audit(changes: DataFrame) -> DataFrame:
    """Detect missing CDC events by finding changes inconsistent with the previous change to the same row.

    'insert_on_live': an insert of an existing row. 'after_delete': an update or delete of a deleted
    row. 'stale_before': a `before` image that differs from the previous change's `after` image.
    """
    image_hashes = (
        digest(F.to_json(sorted_fields(F.col(image_col)))).alias(image_col)
        for image_col in ("before", "after")
    )
    hashed = get_keyed_changes(changes).select(
        "payload", "source_table", "row_key", "ts_ms", "seq", "op", *image_hashes
    )
    paired = with_previous(
        deduplicate_messages(hashed),
        ["source_table", "row_key"],
        EVENT_ORDER,
        ["op", "after"],
    )
    row_existed = F.col("previous.op") != "d"
    is_update_or_delete = F.col("op").isin("u", "d")
    problem = (
        F.when((F.col("op") == "c") & row_existed, "insert_on_live")
        .when(is_update_or_delete & ~row_existed, "after_delete")
        .when(
            is_update_or_delete & (F.col("before") != F.col("previous.after")),
            "stale_before",
        )
    )
    return paired.filter(problem.isNotNull()).select(
        "seq",
        F.col("previous.seq").alias("previous_seq"),
        "source_table",
        "row_key",
        problem.alias("problem"),
    )


def source_field_profile(changes: DataFrame) -> DataFrame:
    """Profile each source table's fields: non-null and empty counts, maximum length, and first and last seen times."""
    # Append a null sentinel entry to each change so the same aggregation also counts changes per table.
    entries = F.array_append(
        F.map_entries(drop_null_fields(F.col("after"))), F.lit(None)
    )
    exploded = changes.filter(F.col("op") != "d").select(
        "source_table", "ts_ms", F.inline(entries)
    )
    profile = exploded.groupBy("source_table", F.col("key").alias("field_name")).agg(
        F.count("*").alias("filled_ct"),
        F.count_if(F.col("value") == "").alias("empty_ct"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.max(F.length("value")).alias("max_length"),
    )
    is_sentinel = F.col("field_name").isNull()
    change_ct = F.max(F.when(is_sentinel, F.col("filled_ct"))).over(
        Window.partitionBy("source_table")
    )
    return (
        profile.withColumn("change_ct", change_ct)
        .filter(~is_sentinel)
        .select(
            "source_table",
            "field_name",
            "change_ct",
            "filled_ct",
            "empty_ct",
            "first_ms",
            "last_ms",
            "max_length",
        )
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Count status transitions per day for the tables in `STATUS_FIELDS`."""

    def get_status(image: Column) -> Column:
        per_table = (
            F.when(F.col("source_table") == table, image[name])
            for table, name in STATUS_FIELDS.items()
        )
        return F.coalesce(*per_table)

    transitions = changes.filter(F.col("op") == "u").select(
        day_text("ts_ms").alias("cur_date"),
        "source_table",
        get_status(F.col("before")).alias("from_status"),
        get_status(F.col("image")).alias("to_status"),
        field("id").alias("id"),
    )
    return (
        transitions.dropna(subset=["from_status", "to_status"])
        .groupBy("cur_date", "source_table", "from_status", "to_status")
        .agg(F.count("*").alias("update_ct"), F.count_distinct("id").alias("row_ct"))
    )


def dimension_miss_report(
    changes: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Report `LOOKUP_FIELDS` values that are null or missing from their dimension's key (first) column."""

    def build_lookup_struct(table: str, field_name: str, dimension: str) -> Column:
        lookup_struct = F.struct(
            F.lit(field_name), F.lit(dimension), field(field_name).alias("value")
        )
        return F.when(F.col("source_table") == table, lookup_struct)

    lookups = F.array_compact(
        F.array(*(build_lookup_struct(*spec) for spec in LOOKUP_FIELDS))
    )
    value_counts = (
        changes.filter(F.col("op") != "d")
        .select(
            "source_table",
            "ts_ms",
            F.inline(lookups).alias("field_name", "dimension", "value"),
        )
        .groupBy("source_table", "field_name", "dimension", "value")
        .agg(
            F.count("*").alias("change_ct"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )
    dim_keys = union_by_name(
        *(
            df.select(F.lit(name), df[0]).toDF("dimension", "value")
            for name, df in dimensions.items()
        )
    )
    return value_counts.join(dim_keys, ["dimension", "value"], "left_anti").select(
        "source_table",
        "field_name",
        F.col("value").alias("missing_value"),
        "change_ct",
        "first_ms",
        "last_ms",
    )


def event_time_assignment(messages: DataFrame) -> DataFrame:
    """Return the event time, its source and the arrival lag for each JSON log line.

    `ts` may be in epoch milliseconds or seconds. If it is neither, fall back to the first action's timestamp.
    """
    parsed, _ = parse_or_quarantine(messages, "ts string, actions array<string>")
    candidates = {
        "millis": epoch_millis(F.col("body.ts")),
        "seconds": epoch_seconds(F.col("body.ts")) * SECOND_MS,
        "first_action": epoch_millis(
            F.from_json(F.get("body.actions", 0), "ts string")["ts"]
        ),
    }
    time_source = F.coalesce(
        *(F.when(ts.isNotNull(), name) for name, ts in candidates.items()),
        F.lit("none"),
    )
    event_ms = F.coalesce(*candidates.values())
    return parsed.select(
        "seq",
        time_source.alias("time_source"),
        event_ms.alias("event_ms"),
        (F.unix_millis("arrived_at") - event_ms).alias("lag_ms"),
    )


def late_row_windows(
    views: DataFrame,
    delays_ms: Sequence[int] = (0, 3000),
    window_size_ms: int = 10 * SECOND_MS,
) -> DataFrame:
    """For each watermark delay, count the page views per window that would be kept or dropped as late.

    A view is late when the maximum event time seen before it arrived is at least `delay_ms` past the
    end of its window.
    """
    with_max_ts = with_running_max(
        views.select("seq", "ts"), [], ["seq"], F.col("ts"), "newest_ms"
    )
    per_delay = with_max_ts.withColumn(
        "delay_ms", F.explode(F.lit(list(delays_ms)).cast("array<bigint>"))
    )
    window_end = F.col("ts") - F.col("ts") % window_size_ms + window_size_ms
    late_ct = F.count_if(window_end <= F.col("newest_ms") - F.col("delay_ms"))
    window_size = f"{window_size_ms} milliseconds"
    counts = aggregate_by_window(
        per_delay,
        "ts",
        window_size,
        ["delay_ms"],
        pv_ct=F.count("*") - late_ct,
        late_ct=late_ct,
    )
    return counts.select("delay_ms", *WINDOW, "pv_ct", "late_ct")


def extract_shuffle_keys(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return a (`kind`, `key`) row for every occurrence of a device, an ordered SKU or an ordering user."""
    is_line = F.col("source_table") == "order_detail"
    order_keys = changes.filter(
        F.col("source_table").isin("order_detail", "order_info")
    ).select(
        F.when(is_line, "sku").otherwise("user").alias("kind"),
        F.when(is_line, field("sku_id")).otherwise(field("user_id")).alias("key"),
    )
    return union_by_name(
        records.select(F.lit("device").alias("kind"), F.col("mid").alias("key")),
        order_keys,
    ).dropna()


def approx_hot_keys(occurrences: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every key with at least `min_share` of its kind's occurrences, and none with less than half of that.

    A fixed-size frequent-items sketch avoids shuffling all distinct keys. It is sized to keep the error
    below a tenth of `min_share`, and the filter threshold is midway between the two bounds.
    """
    top_k = int(2 / min_share)
    max_tracked = int(50 / min_share)
    sketches = (
        occurrences.withColumn(
            "task_group", F.floor(F.spark_partition_id() / _TASKS_PER_SKETCH)
        )
        .groupBy("kind", "task_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {max_tracked})").alias("sketch"),
            F.count("*").alias("total_ct"),
        )
        .groupBy("kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total_ct").alias("total_ct"),
        )
    )
    top_keys = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "hot_key", "key_ct"
    )
    return sketches.select("kind", top_keys, "total_ct").filter(
        F.col("key_ct") >= 0.75 * min_share * F.col("total_ct")
    )
