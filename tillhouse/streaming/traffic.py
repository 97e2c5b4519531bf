"""Streaming visitor aggregations. `pages` is the page topic produced by the log split."""

from tillhouse.operators.windows import WINDOW, WINDOW_COLUMNS
from tillhouse.plans import traffic
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.logs import read_page_topic
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import Revision, StateTable, accumulate, keep_earliest

TRAFFIC_WINDOW = TableSpec(
    f"""{WINDOW_COLUMNS}, vc string, ch string, ar string, is_new string,
    uv_ct bigint, sv_ct bigint, pv_ct bigint, dur_sum bigint, dur_total decimal(38,0)""",
    key=(*WINDOW, *traffic.AUDIENCE_COLUMNS),
    helpers=("dur_total",),
)

HOME_DETAIL_WINDOW = TableSpec(
    f"{WINDOW_COLUMNS}, home_uv_ct bigint, good_detail_uv_ct bigint", key=WINDOW
)


def traffic_window_job(
    run: StreamRun, pages: str, output: str, size: str = "10 seconds"
) -> UpsertTable:
    """Aggregate visitors, sessions, views and dwell time by window, version, channel, area and new-visitor flag."""
    run.pin(size=size)
    table = UpsertTable(run.spark, output, TRAFFIC_WINDOW)

    def process_batch(batch: MicroBatch) -> None:
        views = batch.rows
        first_views = keep_earliest(
            batch,
            StateTable("first_views", ("day", "mid")),
            traffic.get_first_daily_views(views),
        )
        # Views are append-only, but a visitor's count is retracted when an earlier view of the same day arrives late.
        visitors_before = first_views.map(
            lambda df: traffic.aggregate_traffic(views.limit(0), df, size)
        ).before
        counts = Revision(
            visitors_before, traffic.aggregate_traffic(views, first_views.after, size)
        )
        accumulate(batch, table, counts, describe=traffic.with_dwell_time)

    columns = (
        "seq",
        "mid",
        "ts",
        "last_page_id",
        "during_time",
        *traffic.AUDIENCE_COLUMNS,
    )
    run.consume(
        read_page_topic(run.messages(pages)).select(*columns), output, process_batch
    )
    return table


def home_detail_uv_window_job(
    run: StreamRun, pages: str, output: str, size: str = "3 seconds"
) -> UpsertTable:
    """Count, per window, the devices on their first visit of the day to the home page and to a product page."""
    run.pin(size=size)
    table = UpsertTable(run.spark, output, HOME_DETAIL_WINDOW)
    state = StateTable("first_landings", ("day", "mid", "page_id"))

    def process_batch(batch: MicroBatch) -> None:
        first_landings = keep_earliest(
            batch, state, traffic.get_first_daily_landings(batch.rows)
        )
        accumulate(
            batch,
            table,
            first_landings.map(lambda df: traffic.count_landings(df, size)),
        )

    run.consume(
        read_page_topic(run.messages(pages)).select("seq", "mid", "ts", "page_id"),
        output,
        process_batch,
    )
    return table
