"""Revenue aggregations over the order-line changelog. An updated line moves from its old window to its new one."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import latest
from tillhouse.operators.windows import WINDOW, WINDOW_COLUMNS
from tillhouse.plans import revenue
from tillhouse.plans.catalogue import HIERARCHY_TABLES, sku_hierarchy
from tillhouse.plans.orders import AMOUNT_COLUMNS
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.dimensions import Dimensions, read_dimension
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.orders import ENTRY_ORDER, ORDER_LINES
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import (
    Revision,
    StateTable,
    accumulate,
    merge,
    apply_revision,
)

PROVINCE_ORDER_WINDOW = TableSpec(
    revenue.PROVINCE_SUMMARY_SCHEMA, key=(*WINDOW, "province_id")
)

SKU_ORDER_WINDOW = TableSpec(
    f"""{WINDOW_COLUMNS}, sku_id string, sku_name string, spu_id string, spu_name string, trademark_id string,
    trademark_name string, category1_id string, category1_name string, category2_id string, category2_name string,
    category3_id string, category3_name string, original_amount decimal(38,4), activity_reduce_amount decimal(26,2),
    coupon_reduce_amount decimal(26,2), order_amount decimal(26,2), line_ct bigint""",
    key=(*WINDOW, "sku_id"),
    helpers=("line_ct",),
)

RUNNING_REVENUE = TableSpec(
    f"{WINDOW_COLUMNS}, province_id string, day_order_ct bigint, day_amount decimal(26,2)",
    key=("stt", "province_id"),
)

_COUNTED_LINES = StateTable("lines", ("id",))
_ORDER_WINDOWS = StateTable("order_windows", ("order_id", *WINDOW, "province_id"))
_INCREMENTS = StateTable("increments", ("cur_date", "province_id", "stt", "edt"))


def province_order_window_job(
    run: StreamRun,
    order_lines: str,
    dimensions: Dimensions,
    output: str,
    size: str = "10 seconds",
) -> UpsertTable:
    """Maintain the distinct order count and revenue per window and province."""
    run.pin(size=size)
    table = UpsertTable(run.spark, output, PROVINCE_ORDER_WINDOW)

    def process_batch(batch: MicroBatch) -> None:
        totals = _revise_order_windows(batch, size).map(revenue.province_totals)
        provinces_df = read_dimension(run.spark, dimensions, "dim_base_province")
        accumulate(
            batch,
            table,
            totals,
            describe=lambda df: revenue.with_province_name(df, provinces_df),
        )

    run.consume(_read_line_changelog(run, order_lines), output, process_batch)
    return table


def sku_order_window_job(
    run: StreamRun,
    order_lines: str,
    dimensions: Dimensions,
    output: str,
    size: str = "1 second",
) -> UpsertTable:
    """Maintain order amounts and discounts per window and SKU, enriched with product, brand and categories."""
    run.pin(size=size)
    table = UpsertTable(run.spark, output, SKU_ORDER_WINDOW)

    def process_batch(batch: MicroBatch) -> None:
        line_revision = _revise_lines(batch, ["sku_id", *AMOUNT_COLUMNS])
        totals = line_revision.map(lambda df: revenue.compute_sku_totals(df, size))
        hierarchy_df = batch.stage(
            _lookup_sku_hierarchy(batch, line_revision, dimensions)
        )
        accumulate(
            batch,
            table,
            totals,
            describe=lambda df: lookup(df, hierarchy_df, ["sku_id"]),
        )

    run.consume(_read_line_changelog(run, order_lines), output, process_batch)
    return table


def running_daily_revenue_job(
    run: StreamRun, order_lines: str, output: str, size: str = "10 seconds"
) -> UpsertTable:
    """Maintain daily running totals of orders and revenue per province.

    A late or updated line also corrects all subsequent windows on the same day.
    """
    run.pin(size=size)
    table = UpsertTable(run.spark, output, RUNNING_REVENUE)

    def process_batch(batch: MicroBatch) -> None:
        increments = _revise_order_windows(
            batch, size, by=["order_id", "cur_date"]
        ).map(revenue.daily_increments)
        daily_revision = accumulate(
            batch, _INCREMENTS, increments, by=["cur_date", "province_id"]
        )
        apply_revision(batch, table, daily_revision.map(revenue.running_totals))

    run.consume(_read_line_changelog(run, order_lines), output, process_batch)
    return table


def _read_line_changelog(run: StreamRun, order_lines: str) -> DataFrame:
    return run.changelog(UpsertTable(run.spark, order_lines, ORDER_LINES))


def _revise_lines(batch: MicroBatch, columns: Sequence[str]) -> Revision:
    """Merge the batch's changelog entries into state and return the affected lines before and after the merge."""

    def get_latest_entries(changelog_df: DataFrame) -> DataFrame:
        return latest(changelog_df, _COUNTED_LINES.key, ENTRY_ORDER)

    return merge(
        batch,
        _COUNTED_LINES,
        get_latest_entries(batch.rows.select("id", *ENTRY_ORDER, *columns)),
        get_latest_entries,
    )


def _revise_order_windows(
    batch: MicroBatch, size: str, by: Sequence[str] | None = None
) -> Revision:
    """Update the per-order totals of every window that the batch's lines are added to or retracted from."""
    line_revision = _revise_lines(
        batch, ["order_id", "province_id", "split_total_amount"]
    )
    return accumulate(
        batch,
        _ORDER_WINDOWS,
        line_revision.map(lambda df: revenue.compute_order_window_totals(df, size)),
        by,
    )


def _lookup_sku_hierarchy(
    batch: MicroBatch, line_revision: Revision, dimensions: Dimensions
) -> DataFrame:
    """Look up the hierarchy for only the old and new SKUs of the affected lines, to avoid joining a large catalogue."""
    sku_table, spu_table, *small_tables = HIERARCHY_TABLES
    read_dim = partial(read_dimension, batch.spark, dimensions)
    skus_df = read_dim(
        sku_table, line_revision.either().select(F.col("sku_id").alias("id"))
    )
    return sku_hierarchy(
        skus_df,
        read_dim(spu_table, skus_df.select(F.col("spu_id").alias("id"))),
        *map(read_dim, small_tables),
    )
