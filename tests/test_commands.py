"""Tests for the CLI, including end-to-end warehouse runs."""

import shutil
import time
import uuid
from pathlib import Path
from threading import Event
from typing import NamedTuple

import pytest

from tests.support import (
    MARCH_1_MS,
    Topic,
    assert_same_table,
    frame,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.batch.reconciliation import reconcile_job
from tillhouse.batch.reports import sales_reports_job, traffic_reports_job
from tillhouse.cli import build_parser, find_jobs, main
from tillhouse.queries.directory import QUERIES
from tillhouse.queries.expected import load_expected_sql, has_sql
from tillhouse.sinks.snapshots import read_replaced_table
from tillhouse.sinks.upserts import UpsertTable
from tillhouse.sources.topics import read_topic
from tillhouse.streaming.carts import (
    CART_ADD_UU_WINDOW,
    CART_ADDS,
    SNAPSHOT_HELPER_COLUMNS,
)
from tillhouse.streaming.ingest import topic_replay_job
from tillhouse.warehouse import Step, run_chains, run_steps


def test_every_command_has_help(capsys):
    parser = build_parser()
    for command in find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert f"tillhouse {command}" in capsys.readouterr().out


def test_options_are_parsed_using_job_parameter_types():
    command_line = "cdc-ingest --changes in --output out --checkpoint c --tables a=x b=y=z --snapshot-ms 5"
    args = build_parser().parse_args(command_line.split())
    assert (args.tables, args.snapshot_ms, args.start_mode) == (
        {"a": "x", "b": "y=z"},
        5,
        "initial",
    )


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["query", "--name", "nothing", "--tables", "nowhere"])
    assert "no query is called nothing" in capsys.readouterr().err


def test_query_command_writes_result(spark, hostile_folder, tmp_path):
    main(
        [
            "query",
            "--name",
            "dim_first_rows",
            "--tables",
            str(hostile_folder),
            "--output",
            str(tmp_path),
        ]
    )
    assert collect_sorted_rows(
        read_replaced_table(spark, str(tmp_path)), "position", "id"
    )[:3] == [(1, "1"), (2, "10"), (3, "2")]


def test_streaming_command_processes_available_data_and_exits(spark, tmp_path):
    topic = Topic(tmp_path / "topic")
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    topic.deliver("a", "b", None)
    main(
        [
            "topic-replay",
            "--source",
            topic.path,
            "--output",
            output,
            "--checkpoint",
            checkpoint,
            "--start-seq",
            "2",
        ]
    )
    assert collect_sorted_rows(read_topic(spark, output), "seq", "payload") == [
        (2, "b")
    ]


class Warehouse(NamedTuple):
    raw: Path
    output: Path
    database: str


@pytest.fixture(
    scope="module", params=[1, pytest.param(2, marks=pytest.mark.exhaustive)]
)
def warehouse(request, spark, hostile_folder, tmp_path_factory) -> Warehouse:
    """Build the full warehouse from the hostile dataset in a single load or two incremental loads."""
    base_dir = tmp_path_factory.mktemp("warehouse")
    raw = base_dir / "raw"
    output = base_dir / "warehouse"
    database = f"db_{uuid.uuid4().hex}"
    for excluded_files in (["0002.parquet"], [])[-request.param :]:
        shutil.copytree(
            hostile_folder,
            raw,
            ignore=shutil.ignore_patterns(*excluded_files),
            dirs_exist_ok=True,
        )
        main(
            [
                "warehouse",
                f"--tables={raw}",
                f"--output={output}",
                "--database",
                database,
                "--stored-dimensions",
            ]
        )
    return Warehouse(raw, output, database)


def test_warehouse_tables_match_reference_sql(spark, warehouse):
    raw, output, database = warehouse
    results = {
        "cart_daily_snapshot": spark.table(f"{database}.cart_daily_snapshot").drop(
            *SNAPSHOT_HELPER_COLUMNS
        )
    }
    for layout_file in output.glob("dw?/*/_layout.json"):
        name = layout_file.parent.name
        table = UpsertTable.open(spark, str(layout_file.parent))
        results[name] = (
            table.changelog().drop("revision")
            if name == "cart_add_fact"
            else table.read()
        )
    assert len(results) == 19
    for name, df in results.items():
        assert_same_table(df.toArrow(), run_sql(raw, load_expected_sql(name)))
    assert not spark.table(f"{database}.dim_sku_info").isEmpty()


def test_reports_from_stored_facts_match_reports_from_raw_tables(
    spark, warehouse, tmp_path
):
    facts_path = f"{warehouse.output}/dwd"
    output = str(tmp_path)
    reports = sales_reports_job(
        spark, facts_path, str(warehouse.raw), output
    ) | traffic_reports_job(spark, facts_path, output)
    for name, df in reports.items():
        if has_sql(name):
            assert_same_table(
                df.toArrow(), run_sql(warehouse.raw, load_expected_sql(name))
            )
        else:
            assert df.count() == QUERIES[name](spark, str(warehouse.raw)).count()


@pytest.mark.parametrize(
    ("kind", "fact", "names"),
    [
        (
            "order_lines",
            "order_detail_fact",
            {"province_order_window", "sku_order_window"},
        ),
        ("cart_adds", "cart_add_fact", {"cart_add_uu_window"}),
        (
            "pages",
            "log_split/topic=page",
            {"traffic_window", "home_detail_uv_window", "login_window"},
        ),
    ],
)
def test_summaries_reconcile_with_fact_tables(
    spark, warehouse, tmp_path, kind, fact, names
):
    summary_paths = {name: f"{warehouse.output}/dws/{name}" for name in names}
    report_df = reconcile_job(
        spark,
        kind,
        f"{warehouse.output}/dwd/{fact}",
        summary_paths,
        str(tmp_path),
        strict=True,
    )
    assert {row.summary for row in report_df.collect()} == names


def test_reconciliation_reports_mismatch_between_summary_and_fact(spark, tmp_path):
    fact_table = UpsertTable(spark, str(tmp_path / "adds"), CART_ADDS)
    fact_table.upsert(
        frame(spark, CART_ADDS.columns, [(1, "1", "7", "1", 1, MARCH_1_MS)]), 1
    )
    summary_table = UpsertTable(spark, str(tmp_path / "summary"), CART_ADD_UU_WINDOW)
    summary_table.upsert(
        frame(spark, CART_ADD_UU_WINDOW.columns, [("start", "end", "2025-03-02", 1)]), 1
    )
    with pytest.raises(ValueError, match="2 daily totals differ"):
        reconcile_job(
            spark,
            "cart_adds",
            fact_table.path,
            {"users": summary_table.path},
            str(tmp_path / "report"),
            strict=True,
        )
    report_df = read_replaced_table(spark, str(tmp_path / "report"))
    assert collect_sorted_rows(report_df, "cur_date", "in_summary", "in_fact") == [
        ("2025-03-01", 0, 1),
        ("2025-03-02", 1, 0),
    ]


def test_streaming_steps_process_new_input_and_all_stop_when_one_fails(spark, tmp_path):
    topic = Topic(tmp_path / "topic")
    replay_path = tmp_path / "ods" / "topic_replay"

    def producer_job(run, output):
        for commit_id in (1, 2):
            topic.deliver(f"message {commit_id}")
            deadline = time.monotonic() + 120
            while (
                not (replay_path / f"commit={commit_id}").exists()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        raise ConnectionError("the producer is gone")

    steps = [Step("ods", topic_replay_job, topic.path), Step("ods", producer_job)]
    with pytest.raises(ConnectionError):
        run_steps(spark, steps, str(tmp_path), interval="200 milliseconds")
    assert collect_sorted_rows(read_topic(spark, str(replay_path)), "payload") == [
        ("message 1",),
        ("message 2",),
    ]
    assert not [
        query for query in spark.streams.active if query.name.startswith(str(tmp_path))
    ]


def test_chains_run_concurrently_and_skip_remaining_steps_on_failure(spark, tmp_path):
    slow_job_started, outcomes = Event(), []

    def slow_job(run, output):
        slow_job_started.set()
        outcomes.append("stopped" if run.stop.wait(60) else "never stopped")

    def quick_job(run, output):
        slow_job_started.wait(60)
        outcomes.append("quick")

    def failing_job(run, output):
        raise ConnectionError("the source is gone")

    slow_steps, quick_steps, failing_steps = (
        [Step("dwd", job)] for job in (slow_job, quick_job, failing_job)
    )
    with pytest.raises(ConnectionError):
        run_chains(
            spark,
            [(slow_steps, quick_steps), (quick_steps, failing_steps)],
            str(tmp_path),
        )
    assert outcomes == ["quick", "stopped"]
