"""Streaming jobs for cart facts, the daily cart snapshot, and unique cart users per window."""

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.key_ranges import key_partition
from tillhouse.operators.keyed import partial_update
from tillhouse.operators.windows import WINDOW, WINDOW_COLUMNS
from tillhouse.plans import carts
from tillhouse.sinks.catalog import Database
from tillhouse.sinks.snapshots import DayTable
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.changes import read_writes
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import StateTable, accumulate, keep_earliest

CART_ADDS = TableSpec(
    "seq bigint, id string, user_id string, sku_id string, sku_num bigint, ts bigint",
    key=("id",),
    version=("ts", "seq"),
    keeps_versions=True,
)

CART_ADD_UU_WINDOW = TableSpec(f"{WINDOW_COLUMNS}, cart_add_uu_ct bigint", key=WINDOW)

SNAPSHOT_TABLE = "cart_daily_snapshot"

# `stamps` records when each field was last written, so that late-arriving changes can be merged.
_VERSION_TYPE = "struct<ts_ms bigint, seq bigint>"
CART_SNAPSHOT_SCHEMA = f"""
    ts_ms bigint, is_ordered int, sku_num int, create_time bigint, user_id string, sku_id bigint, sku_name string,
    id bigint, operate_time bigint,
    stamps struct<
        ts_ms {_VERSION_TYPE}, is_ordered {_VERSION_TYPE}, sku_num {_VERSION_TYPE}, create_time {_VERSION_TYPE},
        user_id {_VERSION_TYPE}, sku_id {_VERSION_TYPE}, sku_name {_VERSION_TYPE}, operate_time {_VERSION_TYPE}
    >,
    ds string, id_range string"""
SNAPSHOT_HELPER_COLUMNS = ("stamps", "id_range")


def cart_add_fact_job(run: StreamRun, changes: str, output: str) -> UpsertTable:
    """Upsert add-to-cart events. The changelog keeps every event, and the table the latest per cart line."""
    table = UpsertTable(run.spark, output, CART_ADDS)
    cart_adds_df = carts.cart_add_fact(
        read_writes(run.messages(changes), [carts.CART_TABLE])
    )
    run.consume(cart_adds_df, output, lambda batch: table.upsert(batch.rows, batch.id))
    return table


def cart_add_uu_window_job(
    run: StreamRun, cart_adds: str, output: str, size: str = "3 seconds"
) -> UpsertTable:
    """Count the users whose first add-to-cart event of the day falls in each window."""
    run.pin(size=size)
    table = UpsertTable(run.spark, output, CART_ADD_UU_WINDOW)

    def aggregate_batch(batch: MicroBatch) -> None:
        first_adds = keep_earliest(
            batch,
            StateTable("first_adds", ("day", "user_id")),
            carts.get_first_daily_adds(batch.rows),
        )
        accumulate(
            batch, table, first_adds.map(lambda df: carts.count_cart_users(df, size))
        )

    run.consume(
        run.changelog(UpsertTable(run.spark, cart_adds, CART_ADDS)),
        output,
        aggregate_batch,
    )
    return table


def cart_daily_snapshot_job(
    run: StreamRun, changes: str, output: str, database: str
) -> DayTable:
    """Keep the day-partitioned table `cart_daily_snapshot`, with one partially updated row per cart line and day.

    Each day is cut into ranges of a million ids. A micro-batch rewrites the ranges that it has changes for, so
    readers get plain partitions with nothing to merge.
    """
    table = DayTable(run.spark, output, CART_SNAPSHOT_SCHEMA, "ds", "id_range")
    catalog = Database(run.spark, database)
    catalog.create_table(
        SNAPSHOT_TABLE, table.schema, table.folder.create().path, table.partition_by
    )
    catalog.point_partitions(SNAPSHOT_TABLE, table.partition_by, table.locations())

    def merge_batch(batch: MicroBatch) -> None:
        updates_df = batch.stage(batch.rows)
        affected_partitions = [
            "/".join(row)
            for row in updates_df.select("ds", key_partition("id")).distinct().collect()
        ]
        versions_df = union_by_name(
            table.read(affected_partitions, before=batch.id),
            carts.with_snapshot_timestamps(updates_df),
        )
        merged_df = partial_update(versions_df, carts.SNAPSHOT_KEY)
        table.replace_days(
            merged_df.withColumn("id_range", key_partition("id")), batch.id
        )
        catalog.point_partitions(
            SNAPSHOT_TABLE, table.partition_by, table.locations(affected_partitions)
        )

    run.consume(
        carts.build_cart_snapshot_rows(
            read_writes(run.messages(changes), [carts.CART_TABLE])
        ),
        output,
        merge_batch,
    )
    return table
