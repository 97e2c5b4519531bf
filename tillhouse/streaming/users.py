"""Streaming login, returning-user and paying-user metrics. Per-user state never expires."""

from pyspark.sql import DataFrame

from tillhouse.operators.windows import WINDOW, WINDOW_COLUMNS
from tillhouse.plans import payments, traffic
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.changes import read_writes
from tillhouse.sources.logs import page_views, read_page_topic
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import (
    Revision,
    StateTable,
    accumulate,
    merge_in_store,
    apply_revision,
)

DAILY_LOGINS = TableSpec(
    "uid string, login_date string, seq bigint, ts bigint, gap_days int, is_return int",
    key=("uid", "login_date"),
)

LOGIN_WINDOW = TableSpec(f"{WINDOW_COLUMNS}, back_ct bigint, uu_ct bigint", key=WINDOW)

PAYMENT_USER_WINDOW = TableSpec(
    f"{WINDOW_COLUMNS}, payment_suc_unique_user_count bigint, payment_suc_new_user_count bigint",
    key=WINDOW,
)


def returning_users_job(
    run: StreamRun,
    log: str,
    output: str,
    return_after_days: int = traffic.RETURN_AFTER_DAYS,
) -> UpsertTable:
    """Track each user's first daily login and the days since the previous one, from the raw log or the page topic."""
    table = UpsertTable(run.spark, output, DAILY_LOGINS)
    logins = traffic.logins(page_views(run.messages(log)))
    run.consume(
        logins,
        output,
        lambda batch: apply_revision(
            batch, table, _merge_logins(batch, return_after_days)
        ),
    )
    return table


def login_window_job(
    run: StreamRun,
    pages: str,
    output: str,
    size: str = "10 seconds",
    return_after_days: int = traffic.RETURN_AFTER_DAYS,
) -> UpsertTable:
    """Count, per window, the users logging in for the first time that day and those returning after long inactivity."""
    run.pin(size=size)
    table = UpsertTable(run.spark, output, LOGIN_WINDOW)

    def process_batch(batch: MicroBatch) -> None:
        first_logins = _merge_logins(batch, return_after_days)
        accumulate(
            batch, table, first_logins.map(lambda df: traffic.count_logins(df, size))
        )

    run.consume(
        traffic.logins(read_page_topic(run.messages(pages))), output, process_batch
    )
    return table


def payment_user_window_job(
    run: StreamRun, changes: str, output: str, size: str = "10 seconds"
) -> UpsertTable:
    """Count, per window, the users paying for the first time that day, and those paying for the first time ever."""
    run.pin(size=size)
    table = UpsertTable(run.spark, output, PAYMENT_USER_WINDOW)
    state = StateTable("first_payments", ("user_id",))

    def process_batch(batch: MicroBatch) -> None:
        batch_payments = payments.first_daily_payments(batch.rows)
        first_payments = merge_in_store(
            batch, state, batch_payments, payments.first_daily_payments
        )
        accumulate(
            batch,
            table,
            first_payments.map(lambda df: payments.count_paying_users(df, size)),
        )

    writes = read_writes(run.messages(changes), [payments.PAYMENT_TABLE])
    run.consume(payments.filter_successful_payments(writes), output, process_batch)
    return table


def _merge_logins(batch: MicroBatch, return_after_days: int) -> Revision:
    """Recompute all login gaps for the batch's users, since a late-arriving login affects the days after it."""

    def compute_login_gaps(logins: DataFrame) -> DataFrame:
        return traffic.returning_users(logins, return_after_days)

    return merge_in_store(
        batch,
        StateTable("logins", ("uid",)),
        compute_login_gaps(batch.rows),
        compute_login_gaps,
    )
