"""Streaming jobs end at the same result however their input is cut, and however often they fail."""

import re
import threading
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.hostile import write_adversarial_tables
from tests.support import assert_same_table, run_sql, started_together
from tillhouse.queries.directory import QUERIES
from tillhouse.queries.expected import load_expected_sql
from tillhouse.queries.workspace import Workspace
from tillhouse.storage import Location
from tillhouse.streaming.run import StreamRun

STREAMING_QUERIES = """
    brand_revenue_live_dimension running_daily_revenue sku_order_window_live_dimension sku_order_window
    province_order_window payment_success_fact order_cancel_fact order_detail_fact order_refund_fact
    refund_payment_fact order_lifecycle unpaid_order_alerts payment_user_window cart_add_fact cart_add_uu_window
    cart_daily_snapshot cart_partition_scan order_line_topic log_split new_visitor_repair traffic_window
    home_detail_uv_window login_window returning_users keyword_window trending_keywords comment_fact
    comment_order_wide comment_moderation dim_sync dim_sync_hashed fact_routing routed_fact_window current_rules
    cdc_ingest topic_replay redelivery_dedup change_money_decoding change_audit_log changelog_compaction log_day_archive
""".split()

# These append what they know when a message arrives, so files out of order would show at once.
ORDER_SENSITIVE_QUERIES = ("log_split", "new_visitor_repair", "redelivery_dedup")
DEFAULT_SHUFFLED_QUERIES = (
    *ORDER_SENSITIVE_QUERIES,
    "order_detail_fact",
    "returning_users",
)

CASES = [
    *((name, "in_order") for name in STREAMING_QUERIES),
    *(
        pytest.param(
            name,
            "shuffled",
            marks=() if name in DEFAULT_SHUFFLED_QUERIES else pytest.mark.exhaustive,
        )
        for name in STREAMING_QUERIES
    ),
]

_thread_state = threading.local()
_first_runs = {}


class PlannedFailure(Exception):
    pass


class FaultInjectingRun(StreamRun):
    """Fails after each write of one micro-batch, and once more at its end, and restarts every time.

    A job that many queries share is made to fail only in the first of them.
    """

    def follow(self, stream, output, handle, commits):
        if (
            _first_runs.setdefault(
                (handle.__qualname__, stream.schema.simpleString()), self
            )
            is not self
        ):
            return super().follow(stream, output, handle, commits)
        # The rule changes are one file, and so one batch.
        failing_batch = 1 if "current_rules" in handle.__qualname__ else 2
        failed_after = []

        def fail_once(write: str) -> None:
            if write not in failed_after:
                failed_after.append(write)
                raise PlannedFailure

        def handle_and_fail(batch):
            if batch.id != failing_batch:
                return handle(batch)
            _thread_state.after_write = fail_once
            try:
                handle(batch)
            finally:
                del _thread_state.after_write
            fail_once("the end")

        while True:
            try:
                super().follow(stream, output, handle_and_fail, commits)
                break
            except StreamingQueryException as failure:
                if PlannedFailure.__name__ not in str(failure):
                    raise
        assert (
            failed_after[1:] and failed_after[-1] == "the end"
        ), f"{handle} failed only after {failed_after}"


def _with_write_hook(publish_as):
    """Every write ends in a rename. A partitioned table's is that of the record that completes its commit."""

    def publish_and_report(draft, target):
        publish_as(draft, target)
        if hasattr(_thread_state, "after_write") and not re.search(
            "/part=|_layout", target.path
        ):
            _thread_state.after_write(re.sub(r"/\w+=.*", "", target.path))

    return publish_and_report


@pytest.fixture(scope="module")
def folders(hostile_folder, tmp_path_factory):
    shuffled = write_adversarial_tables(
        tmp_path_factory.mktemp("shuffled"), seed=2, in_order=False
    )
    return {"in_order": hostile_folder, "shuffled": shuffled}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    new_run = Workspace.new_run

    def one_file_at_a_time(work):
        run = replace(new_run(work), max_bytes=1)
        return (
            FaultInjectingRun(**vars(run))
            if work.folder == str(folders["in_order"])
            else run
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Workspace, "new_run", one_file_at_a_time)
        patch.setattr(Location, "publish_as", _with_write_hook(Location.publish_as))
        with started_together(
            request, lambda name, cut: QUERIES[name](spark, str(folders[cut])).toArrow()
        ) as started:
            yield started


@pytest.mark.parametrize(("name", "cut"), CASES)
def test_cut_and_interrupted_stream_matches_sql(request, results, folders, name, cut):
    assert_same_table(
        results[request.node.nodeid].result(),
        run_sql(folders[cut], load_expected_sql(name)),
    )
