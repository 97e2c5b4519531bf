"""Tests for individual jobs as messages arrive over several runs. All messages, including malformed ones, are synthetic."""

import json
import os
import time
import uuid
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from tests.support import (
    MARCH_1_MS,
    Topic,
    change,
    frame,
    log_line,
    collect_sorted_rows,
    write_table,
)
from tillhouse.batch.catalog import dim_table_lifecycle_job
from tillhouse.batch.layers import (
    change_validation_job,
    log_layer_job,
    summary_backfill_job,
)
from tillhouse.batch.tables import lexicon_load_job, word_frequencies_job
from tillhouse.functions.times import DAY_MS, MINUTE_MS
from tillhouse.plans.log_streams import STREAMS, to_topic_messages, with_shared_json
from tillhouse.sinks.catalog import Database
from tillhouse.sinks.snapshots import read_replaced_table
from tillhouse.sinks.topics import routed_topic, topic_sink
from tillhouse.sources.changes import read_changes
from tillhouse.sources.dimensions import read_dimension
from tillhouse.sources.jdbc import jdbc_scan
from tillhouse.sources.tables import SCHEMAS
from tillhouse.sources.topics import read_topic
from tillhouse.streaming import (
    brands,
    carts,
    changelog,
    comments,
    ingest,
    orders,
    revenue,
    serving,
)
from tillhouse.streaming.dimensions import dim_sync_job
from tillhouse.streaming.logs import log_split_job, new_visitor_repair_job
from tillhouse.streaming.routing import fact_routing_job
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.search import keyword_window_job
from tillhouse.streaming.traffic import traffic_window_job
from tillhouse.streaming.watermarked import (
    closed_page_windows_job,
    ledger_table,
    prompt_comment_orders_job,
    read_view_outcomes,
)

MARCH_3 = datetime(2025, 3, 3, tzinfo=UTC)


@pytest.fixture
def topic(tmp_path):
    return Topic(tmp_path / "topic")


@pytest.fixture
def rule_topic(tmp_path):
    return Topic(tmp_path / "rule_topic")


@pytest.fixture
def run(spark, tmp_path):
    return StreamRun(spark, str(tmp_path / "checkpoint"))


@pytest.fixture
def next_run(spark, tmp_path):
    """Return a run with a separate checkpoint for a test's second job."""
    return StreamRun(spark, str(tmp_path / "next_checkpoint"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def dimensions(hostile_folder):
    return str(hostile_folder)


def read_json_messages(spark, location):
    return [
        payload and json.loads(payload)
        for _, payload in collect_sorted_rows(
            read_topic(spark, location), "seq", "payload"
        )
    ]


def header(order_id=1, ts_ms=MARCH_1_MS):
    return change(
        "order_info",
        "c",
        ts_ms,
        id=order_id,
        user_id=7,
        province_id=1,
        order_status="1001",
    )


def line(amount, ts_ms=MARCH_1_MS, op="c", line_id=1):
    fields = {
        "order_id": 1,
        "sku_id": 1,
        "sku_num": 3,
        "order_price": "19.99",
        "create_time": MARCH_1_MS,
    }
    return change(
        "order_detail", op, ts_ms, id=line_id, split_total_amount=amount, **fields
    )


@pytest.mark.parametrize(("start_mode", "snapshot_ct"), [("initial", 3), ("latest", 0)])
def test_snapshot_is_ingested_once_and_only_in_initial_mode(
    spark, run, topic, output, embedded_database, start_mode, snapshot_ct
):
    spark.range(3, numPartitions=1).write.jdbc(embedded_database, "base_province")
    tables = {"base_province": embedded_database}
    for op in "cu":
        topic.deliver(change("cart_info", op, id=1), None, "not json")
        ingest.cdc_ingest_job(run, topic.path, output, tables, MARCH_1_MS, start_mode)
    assert collect_sorted_rows(read_changes(read_topic(spark, output)), "op") == [
        ("c",),
        *[("r",)] * snapshot_ct,
        ("u",),
    ]
    assert read_changes(read_topic(spark, output), ["cart_info"]).count() == 2


def test_output_rejects_second_checkpoint(run, next_run, topic, output):
    topic.deliver("a")
    ingest.topic_replay_job(run, topic.path, output)
    with pytest.raises(ValueError, match="another checkpoint"):
        ingest.topic_replay_job(next_run, topic.path, output)


def test_checkpoint_rejects_changed_window_size_or_time_zone(
    run, topic, output, configure
):
    traffic_window_job(run, topic.path, output, size="10 seconds")
    with pytest.raises(ValueError, match="started with size '10 seconds'"):
        traffic_window_job(run, topic.path, output, size="1 minute")
    configure({"spark.sql.session.timeZone": "Asia/Shanghai"})
    with pytest.raises(ValueError, match="started with time_zone 'UTC'"):
        traffic_window_job(run, topic.path, output, size="10 seconds")


def test_log_files_are_shipped_once_in_order(spark, run, tmp_path, output):
    log_dir = tmp_path / "watched"
    log_dir.mkdir()
    initial_files = {
        "b +.log": '{"n":3}\n{"n":3}\n',
        "a.log": '{"n":1}\n[]\n\n{"n":\n{"n":2}',
    }
    for files in (initial_files, {"c.log": log_line("m")}, {}):
        for name, text in files.items():
            (log_dir / name).write_text(text)
        ingest.log_file_shipping_job(run, str(log_dir), output)
    assert collect_sorted_rows(
        read_topic(spark, output), "seq", "subject", "key", "payload"
    ) == [
        (1, "a.log", None, '{"n":1}'),
        (2, "a.log", None, '{"n":2}'),
        (3, "b +.log", None, '{"n":3}'),
        (4, "b +.log", None, '{"n":3}'),
        (5, "c.log", "m", log_line("m")),
    ]


def test_backdated_file_is_read_after_restart(spark, run, topic, output):
    for file_index, age_days in enumerate((0, 30)):
        topic.deliver(f"{age_days} days old")
        os.utime(
            f"{topic.path}/{file_index:04}.parquet",
            (time.time() - age_days * 86_400,) * 2,
        )
        ingest.topic_replay_job(run, topic.path, output)
    assert read_topic(spark, output).count() == 2


def test_backlog_is_batched_in_arrival_order_regardless_of_file_order(
    spark, run, tmp_path, output
):
    def write_files(*files):
        for seqs in files:
            rows = [
                (
                    seq,
                    MARCH_3,
                    log_line("m", MARCH_1_MS + seq * DAY_MS, {"is_new": "1"}),
                )
                for seq in seqs
            ]
            write_table(tmp_path / "a topic" / f"{seqs[0]}.parquet", "db_changes", rows)

    write_files([5, 6], [2, 4], [1, 3])
    new_visitor_repair_job(replace(run, max_bytes=1), str(tmp_path / "a topic"), output)
    write_files([8], [7])
    repairs = new_visitor_repair_job(run, str(tmp_path / "a topic"), output)
    commits = [
        [seq for (seq,) in collect_sorted_rows(repairs.read_commit(n), "seq")]
        for n in (1, 2, 3)
    ]
    assert commits == [[1, 2, 3, 4], [5, 6], [7, 8]]
    assert collect_sorted_rows(repairs.read(), "first_day", "is_new") == [
        *[("2025-03-02", "0")] * 7,
        ("2025-03-02", "1"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingest.topic_replay_job,
        ingest.redelivery_dedup_job,
        ingest.cdc_ingest_job,
        ingest.change_money_decoding_job,
    ],
)
def test_ingest_jobs_preserve_message_key(spark, run, topic, output, job):
    keyed_df = frame(
        spark,
        "seq bigint, key string, payload string",
        [(1, "k", change("t", "c", id=1))],
    )
    topic_sink(keyed_df, topic.path, 1)
    job(run, topic.path, output)
    assert collect_sorted_rows(
        read_topic(spark, output), *keyed_df.columns
    ) == collect_sorted_rows(keyed_df)


def test_resent_batch_is_ignored_but_redelivery_is_counted(spark, run, topic, output):
    for commit_id, (seqs, view_ct) in enumerate(
        [([1, 1, 2], 2), ([1, 2], 2), ([2, 3], 3)], start=1
    ):
        views_df = frame(
            spark,
            "seq bigint, payload string",
            [(seq, log_line("m", page={})) for seq in seqs],
        )
        topic_sink(views_df, topic.path, commit_id)
        summary = traffic_window_job(replace(run, resends=True), topic.path, output)
        assert collect_sorted_rows(summary.read(), "uv_ct", "pv_ct") == [(1, view_ct)]


def test_dwell_time_overflow_does_not_fail_window_or_lose_total(run, topic, output):
    for durations, dur_sum in (([2**63 - 1, 5], None), ([-10], 2**63 - 6)):
        topic.deliver(
            *(log_line("m", page={"during_time": millis}) for millis in durations)
        )
        assert collect_sorted_rows(
            traffic_window_job(run, topic.path, output).read(), "dur_sum"
        ) == [(dur_sum,)]


def test_log_split_routes_sections_to_their_topics(spark, run, topic, output):
    page = {"page_id": "home"}
    err = {"error_code": "9"}
    start = {"entry": "icon"}
    element = {"item": "1"}
    array_fields = {"displays": [element], "actions": [element]}
    next_day = MARCH_1_MS + DAY_MS
    topic.deliver(
        log_line("m", MARCH_1_MS, {"is_new": "1"}, start=start, err=err), '{"cut":'
    )
    log_split_job(run, topic.path, output)
    topic.deliver(
        log_line("m", next_day, {"is_new": "1"}, page=page, err=err, **array_fields)
    )
    log_split_job(run, topic.path, output)

    start_event = {
        "common": {"mid": "m", "is_new": "1"},
        "start": start,
        "ts": MARCH_1_MS,
    }
    context = {"common": {"mid": "m", "is_new": "0"}, "page": page}
    assert {
        name: read_json_messages(spark, routed_topic(output, name))
        for name in STREAMS[1:]
    } == {
        "err": [
            start_event | {"err": err},
            context | array_fields | {"err": err, "ts": next_day},
        ],
        "start": [start_event],
        "page": [context | {"ts": next_day}],
        "display": [context | {"ts": next_day, "pos": 1, "display": element}],
        "action": [context | {"pos": 1, "action": element}],
    }
    assert collect_sorted_rows(
        read_topic(spark, routed_topic(output, "dirty")), "payload"
    ) == [('{"cut":',)]


def test_incorrect_is_new_flag_is_repaired_in_any_json_representation(
    spark, run, topic, output
):
    payload = log_line("m", MARCH_1_MS + DAY_MS, {"is_new": "1"})
    variants = [
        '"is_new": "1"',
        '"is_new"\n:1',
        '"is_\\u006eew":"1"',
        '"is_new":"\\u0031"',
    ]
    topic.deliver(
        log_line("m", common={"is_new": "0"}),
        *(payload.replace(variants[0], text) for text in variants),
    )
    log_split_job(run, topic.path, output, topics=["page"])
    assert [
        view["common"]["is_new"]
        for view in read_json_messages(spark, routed_topic(output, "page"))
    ] == ["0"] * 5


def test_batch_log_layer_matches_streaming_output(spark, run, hostile_folder, output):
    log_path = str(hostile_folder / "app_log.parquet")
    log_split_job(run, log_path, f"{output}/topics")
    for _ in range(2):
        log_layer_job(spark, log_path, f"{output}/layer")
    stored_df = to_topic_messages(
        with_shared_json(read_replaced_table(spark, f"{output}/layer/streams"))
    )
    assert collect_sorted_rows(stored_df, "seq", "payload") == collect_sorted_rows(
        read_topic(spark, f"{output}/topics"), "seq", "payload"
    )


def test_watermark_closes_windows_and_records_every_view_outcome(
    spark, run, topic, output
):
    def make_views(*offsets):
        return [
            log_line(f"m{offset % 2}", MARCH_1_MS + offset, page={"page_id": "home"})
            for offset in offsets
        ]

    for batch in (
        make_views(0, 2, 3, 13_000, 365 * DAY_MS),
        make_views(4, 12_000, 60_000),
    ):
        topic.deliver(*batch, arrival=MARCH_3)
        windows = closed_page_windows_job(run, topic.path, output)
    expected = [("2025-03-01 00:00:00", 3, 2), ("2025-03-01 00:00:10", 2, 1)]
    assert collect_sorted_rows(windows.read(), "stt", "pv_ct", "device_ct") == expected
    _, outcomes, payloads = zip(
        *collect_sorted_rows(
            read_view_outcomes(spark, output), "seq", "fate", "payload"
        )
    )
    assert outcomes == (*["counted"] * 4, "future", "late", "counted", "open")
    assert list(filter(None, payloads)) == make_views(365 * DAY_MS, 4)


def test_ledger_stores_sparse_sequence_numbers_in_few_partitions(
    spark, run, tmp_path, output
):
    seqs = [n * step + 1 for step in (10**7, 10**11) for n in range(10, 40)]
    view = log_line("m", page={"page_id": "home"})
    log_path = write_table(
        tmp_path / "sparse" / "log.parquet",
        "db_changes",
        [(seq, MARCH_3, view) for seq in seqs],
    )
    closed_page_windows_job(run, log_path, output)
    ledger = ledger_table(spark, output)
    assert len(ledger.folders()) <= 4
    assert collect_sorted_rows(ledger.read(), "seq", "fate") == [
        (seq, "admitted") for seq in seqs
    ]
    lookup_keys = [(seqs[0],), (seqs[-1],)]
    assert (
        collect_sorted_rows(ledger.read(frame(spark, "seq bigint", lookup_keys)), "seq")
        == lookup_keys
    )


def test_watermarked_join_matches_across_runs_and_records_rejected_events(
    spark, run, topic, output, dimensions
):
    def make_comment(order_id, ts_ms):
        return change("comment_info", "c", ts_ms, id=order_id, order_id=order_id)

    next_day = MARCH_1_MS + DAY_MS
    next_year = MARCH_1_MS + 365 * DAY_MS
    first_batch = [
        header(1),
        header(2, next_day),
        make_comment(9, next_day),
        header(3, next_year),
        make_comment(3, next_year),
    ]
    for batch in (
        first_batch,
        [make_comment(1, MARCH_1_MS), make_comment(2, next_day)],
    ):
        topic.deliver(*batch, arrival=MARCH_3)
        prompt_comment_orders_job(run, topic.path, dimensions, output)
    assert [
        (row["order_id"], row["dic_name"]) for row in read_json_messages(spark, output)
    ] == [(2, "N/A")]
    rejected_df = ledger_table(spark, output).read().filter("fate != 'admitted'")
    assert collect_sorted_rows(rejected_df, "seq", "fate") == [
        (4, "future"),
        (5, "future"),
        (6, "late"),
    ]


def test_order_line_joins_header_of_any_age(run, topic, output):
    for payload in (header(), line("10", MARCH_1_MS + 900 * DAY_MS)):
        topic.deliver(payload)
        fact = orders.order_detail_fact_job(run, topic.path, output)
    assert fact.read().count() == 1


def test_order_line_is_buffered_until_header_arrives_and_changes_window_on_update(
    run, next_run, topic, output, dimensions
):
    def process_batch(*payloads):
        topic.deliver(*payloads)
        fact = orders.order_detail_fact_job(run, topic.path, f"{output}/lines")
        summary = revenue.province_order_window_job(
            next_run, fact.path, dimensions, f"{output}/summary"
        )
        windows = collect_sorted_rows(summary.read(), "stt", "order_amount")
        return (
            collect_sorted_rows(fact.read(), "split_original_amount", "coupon_id"),
            windows,
        )

    assert process_batch(line("10")) == ([], [])
    assert process_batch(header()) == (
        [(Decimal("59.97"), None)],
        [("2025-03-01 00:00:00", 10)],
    )
    updates = line("12", MARCH_1_MS + 10_000, "u"), change(
        "order_detail_coupon", "c", order_detail_id=1, coupon_id=5
    )
    assert process_batch(*updates) == (
        [(Decimal("59.97"), "5")],
        [("2025-03-01 00:00:10", 12)],
    )


def test_unpaid_alert_fires_after_deadline_and_is_retracted_by_late_arriving_payment(
    spark, run, next_run, topic, output
):
    def process_message(payload):
        topic.deliver(payload)
        alerts = orders.unpaid_order_alerts_job(run, topic.path, f"{output}/alerts")
        serving.serve_to_topic_job(next_run, alerts.path, f"{output}/served")
        return collect_sorted_rows(alerts.read(), "order_id")

    deadline = MARCH_1_MS + 30 * MINUTE_MS
    assert process_message(header()) == []
    assert process_message(change("favor_info", "c", deadline + 1, id=1)) == [("1",)]
    assert (
        process_message(
            change("payment_info", "u", deadline, order_id=1, payment_status="1602")
        )
        == []
    )
    alert = {
        "order_id": "1",
        "user_id": "7",
        "created_ms": MARCH_1_MS,
        "deadline_ms": deadline,
    }
    assert read_json_messages(spark, f"{output}/served") == [alert, None]


def test_fact_jobs_read_decoded_amounts(
    run, next_run, topic, rule_topic, output, dimensions
):
    topic.deliver(header(), line("1.23456789E7"), line("BLk=", line_id=2))
    ingest.change_money_decoding_job(run, topic.path, f"{output}/decoded")
    rule_sources = f"{dimensions}/routing_rules.parquet", rule_topic.path
    revenue_by_brand = brands.brand_revenue_job(
        next_run, f"{output}/decoded", *rule_sources, dimensions, f"{output}/brands"
    )
    assert collect_sorted_rows(revenue_by_brand.read(), "order_amount") == [
        (Decimal("12345690.99"),)
    ]


def test_cart_add_fact_exposes_full_changelog_and_latest_add_per_line(
    run, topic, output
):
    steps = [
        ("c", None, 2),
        ("u", 2, 5),
        ("u", 5, 5),
        ("u", 5, 1),
        ("r", None, 1),
        ("d", None, 1),
    ]
    topic.deliver(
        *(
            change("cart_info", op, before={"sku_num": old}, id=1, sku_num=new)
            for op, old, new in steps
        )
    )
    cart_adds = carts.cart_add_fact_job(run, topic.path, output)
    assert collect_sorted_rows(cart_adds.changelog(), "sku_num") == [(2,), (3,)]
    assert collect_sorted_rows(cart_adds.read(), "sku_num") == [(3,)]


def test_changelog_compaction_emits_tombstones_and_ignores_stale_changes(
    spark, run, topic, output
):
    for op, offset in (("c", 0), ("d", 9), ("u", 5)):
        topic.deliver(change("t", op, MARCH_1_MS + offset, id=1))
        table = changelog.changelog_compaction_job(
            run, topic.path, f"{output}/rows", f"{output}/log"
        )
    assert read_json_messages(spark, f"{output}/log") == [{"id": "1"}, None]
    assert table.read().isEmpty()


def test_audit_rows_are_upserted_to_database_without_duplicates(
    spark, run, next_run, topic, output, embedded_database
):
    for name in ("old", "new"):
        topic.deliver(change("t", "c", id=1, name=name))
        changelog.change_audit_log_job(run, topic.path, output)
        serving.serve_to_database_job(
            next_run, output, embedded_database, "audit", connections=1
        )
    audit_df = jdbc_scan(spark, embedded_database, "SELECT * FROM audit")
    assert collect_sorted_rows(audit_df, "id", "op", "log_after") == [
        (f"1_{MARCH_1_MS}", "CREATE", '{"id":"1","name":"new"}')
    ]


def test_dimension_sync_applies_rule_changes_without_restart(
    spark, run, topic, rule_topic, tmp_path, output
):
    rules_path = write_table(tmp_path / "rules.parquet", "routing_rules", [])
    database = Database(spark, f"db_{uuid.uuid4().hex}")

    def apply_rule_change(op, offset, columns):
        rule = {
            "source_table": "t",
            "sink_table": "dim_t",
            "sink_row_key": "id",
            "sink_columns": columns,
        }
        rule_topic.deliver(change("table_process_dim", op, MARCH_1_MS + offset, **rule))
        dim_sync_job(
            run, topic.path, rules_path, rule_topic.path, output, database=database.name
        )
        return dict(database.table("dim_t").collect()) if database.tables() else None

    topic.deliver(
        change("t", "c", id=1, a=1, b=2),
        change("t", "u", MARCH_1_MS + 1, id=1, a=3, b=""),
    )
    assert apply_rule_change("c", 0, "a") == {"1": {"a": "3"}}
    assert apply_rule_change("u", 1, "a, b") == {"1": {"a": "3", "b": "2"}}
    topic.deliver(
        change("t", "d", MARCH_1_MS + 2, id=1),
        change("t", "c", MARCH_1_MS + 3, id=1, a=4),
    )
    assert apply_rule_change("u", 1, "a, b") == {"1": {"a": "4"}}
    assert apply_rule_change("d", 2, "a, b") is None


def test_lookup_uses_synced_dimension_when_available(
    run, next_run, topic, rule_topic, output, dimensions
):
    def process_comment(comment_id):
        topic.deliver(change("comment_info", "c", id=comment_id, appraise="1201"))
        fact = comments.comment_fact_job(
            run, topic.path, [f"{output}/synced", dimensions], f"{output}/fact"
        )
        return collect_sorted_rows(fact.read(), "id", "appraise_name")

    assert process_comment(1) == [("1", "good")]
    topic.deliver(change("base_dic", "u", dic_code="1201", dic_name="great"))
    dim_sync_job(
        next_run,
        topic.path,
        f"{dimensions}/routing_rules.parquet",
        rule_topic.path,
        f"{output}/synced",
    )
    assert process_comment(2) == [("1", "good"), ("2", "great")]


def test_category_rename_preserves_stored_parent_and_level(
    spark, run, topic, rule_topic, tmp_path, output
):
    stored_dir = tmp_path / "stored"
    categories = [("1", 3, "pans", "1"), ("1", 2, "ware", "4")]
    write_table(
        stored_dir / "dim_base_category.parquet", "dim_base_category", categories
    )
    rule = ("base_category3", "dim", None, "dim_base_category3", None, None, "id")
    rules_path = write_table(tmp_path / "rules.parquet", "routing_rules", [rule])
    topic.deliver(
        change("base_category3", "u", id=1, name="woks"),
        change("base_category3", "c", id=2, category2_id=1),
    )
    dim_sync_job(run, topic.path, rules_path, rule_topic.path, output)
    categories_df = read_dimension(
        spark, [output, str(stored_dir)], "dim_base_category"
    )
    assert collect_sorted_rows(categories_df) == [
        ("1", 2, "ware", "4"),
        ("1", 3, "woks", "1"),
        ("2", 3, None, "1"),
    ]


def test_facts_are_routed_by_database_rules(
    spark, run, topic, rule_topic, output, embedded_database
):
    rules_df = frame(
        spark,
        SCHEMAS["routing_rules"],
        [("favor_info", "dwd", "c", "favours", "id", None, None)],
    )
    rules_df.write.jdbc(embedded_database, "routing_rules")
    topic.deliver(
        change("favor_info", "c", id=1, sku_id=2), change("favor_info", "u", id=1)
    )
    fact_routing_job(
        run, topic.path, embedded_database, rule_topic.path, output, strict=True
    )
    assert [
        fact["data"]
        for fact in read_json_messages(spark, routed_topic(output, "favours"))
    ] == [{"id": "1"}]

    topic.deliver("not json")
    with pytest.raises(StreamingQueryException, match="message 3 is not a JSON object"):
        fact_routing_job(
            run, topic.path, embedded_database, rule_topic.path, output, strict=True
        )


def test_revenue_is_reattributed_when_sku_changes_brand(
    run, topic, rule_topic, tmp_path, output, dimensions
):
    sku_rule = ("sku_info", "dim", None, "dim_sku_info", None, None, "id")
    rules_path = write_table(tmp_path / "rules.parquet", "routing_rules", [sku_rule])

    def process_batch(*payloads):
        topic.deliver(*payloads)
        table = brands.brand_revenue_job(
            run, topic.path, rules_path, rule_topic.path, dimensions, output
        )
        return collect_sorted_rows(
            table.read(), "trademark_id", "trademark_name", "order_ct", "order_amount"
        )

    assert process_batch(header(), line("10"), line("5", line_id=2)) == [
        ("1", "Lumo", 1, 15)
    ]
    assert process_batch(
        change("sku_info", "u", MARCH_1_MS + DAY_MS, id=1, tm_id=2)
    ) == [("2", None, 1, 15)]


def test_wide_comments_preserve_unknown_order_fields_and_are_deduplicated_downstream(
    spark, run, next_run, topic, output, dimensions
):
    comment = change("comment_info", "c", id=4, order_id=1, appraise="9999")
    for batch in (
        [
            comment,
            change("order_info", "u", MARCH_1_MS + MINUTE_MS, id=1, gift_note="hi"),
        ],
        [comment],
    ):
        topic.deliver(
            *batch, change("order_info", "u", MARCH_1_MS + MINUTE_MS + 1, id=1)
        )
        comments.comment_order_wide_job(run, topic.path, dimensions, f"{output}/wide")
        events = comments.approx_event_dedup_job(
            next_run, f"{output}/wide", f"{output}/events"
        )
    wide_rows = [
        (row["seq"], row["dic_name"], row["info_gift_note"])
        for row in read_json_messages(spark, f"{output}/wide")
    ]
    assert wide_rows == [(1, "N/A", "hi"), (4, "N/A", "hi")]
    assert collect_sorted_rows(events.read(), "seq", "info_seq") == [(1, 2)]


@pytest.mark.parametrize(("event_ct", "is_overrun"), [(1000, False), (10_000, True)])
def test_approx_dedup_stays_within_error_rate_even_over_capacity(
    spark, run, topic, output, caplog, event_ct, is_overrun
):
    for start, end in (
        (0, 300),
        (300, 600),
        (600, 900),
        (900, event_ct - 50),
        (0, event_ct),
    ):
        topic.deliver(
            *(
                json.dumps({"order_id": n, "ts_ms": MARCH_1_MS, "seq": end})
                for n in range(start, end)
            )
        )
    deduplicated_df = comments.approx_event_dedup_job(
        replace(run, max_bytes=1), topic.path, output, 1000, error_rate=0.1
    ).read()
    assert (
        0.9 * event_ct
        <= deduplicated_df.select("order_id").distinct().count()
        == deduplicated_df.count()
        < event_ct
    )
    assert ("more than the 1000 expected" in caplog.text) == is_overrun


def test_validation_preserves_unknown_fields_and_quarantines_raw_payloads(
    spark, topic, output
):
    topic.deliver(change("t", "c", id=1, surprise="x"), " [cut")
    valid_df, quarantine_df = change_validation_job(spark, topic.path, output)
    assert valid_df.first().after == {"id": "1", "surprise": "x"}
    assert collect_sorted_rows(quarantine_df, "verdict", "payload") == [
        ("not_object", " [cut")
    ]
    with pytest.raises(SparkRuntimeException):
        change_validation_job(spark, topic.path, output, strict=True)


def test_lexicon_load_overwrites_previous_words(spark, tmp_path, output):
    words_path = tmp_path / "word lists" / "banned" / "a b.txt"
    words_path.parent.mkdir(parents=True)
    words_path.with_suffix(".bak").write_text("backup")
    for content in ("old", "﻿zorp\r\n 咕噜 ,zorp\n"):
        words_path.write_bytes(content.encode())
        result = lexicon_load_job(spark, str(tmp_path / "word lists"), output)
    assert collect_sorted_rows(result.words) == [("banned", "zorp"), ("banned", "咕噜")]
    assert (result.file_ct, result.word_ct) == (1, 2)


@pytest.mark.parametrize(
    ("smart", "keywords"), [(False, "2 件 命 研究生"), (True, "2件 生命 研究")]
)
def test_keyword_window_supports_both_segmentation_modes(
    spark, run, topic, tmp_path, output, smart, keywords
):
    words_path = write_table(
        tmp_path / "words.parquet", "word_files", [("search/a.txt", "研究,研究生,生命")]
    )
    lexicon_load_job(spark, words_path, f"{output}/lexicon")
    topic.deliver(
        log_line(
            "m",
            page={
                "last_page_id": "search",
                "item_type": "keyword",
                "item": "研究生命2件",
            },
        )
    )
    counts = keyword_window_job(
        run, topic.path, f"{output}/lexicon", f"{output}/counts", smart=smart
    )
    assert [
        keyword for (keyword,) in collect_sorted_rows(counts.read(), "keyword")
    ] == keywords.split()


def test_smart_segmentation_uses_stored_rather_than_batch_frequencies(
    spark, run, topic, tmp_path, output
):
    def make_searches(*phrases):
        results_page = {"last_page_id": "search", "item_type": "keyword"}
        return [
            log_line("m", page=results_page | {"item": phrase}) for phrase in phrases
        ]

    lexicon_path = f"{output}/lexicon"
    frequencies_path = f"{output}/frequencies"
    lexicon_load_job(
        spark,
        write_table(
            tmp_path / "words.parquet", "word_files", [("search/a.txt", "台灯,灯罩")]
        ),
        lexicon_path,
    )
    topic.deliver(*make_searches("台灯", "罩"))
    word_frequencies_job(spark, topic.path, lexicon_path, frequencies_path)
    topic.deliver(*make_searches("台灯罩", *["灯罩"] * 3))
    counts = keyword_window_job(
        run,
        topic.path,
        lexicon_path,
        f"{output}/counts",
        smart=True,
        word_frequencies=frequencies_path,
    )
    assert collect_sorted_rows(counts.read(), "keyword", "keyword_count") == [
        ("台灯", 2),
        ("灯罩", 3),
        ("罩", 2),
    ]


def test_recreated_dimension_table_starts_empty(spark, rule_topic, tmp_path, output):
    stored_rule = ("t", "dim", None, "dim_t", None, None, "id")
    rules_path = write_table(tmp_path / "rules.parquet", "routing_rules", [stored_rule])
    database = Database(spark, f"db_{uuid.uuid4().hex}")

    def run_and_count_rows():
        dim_table_lifecycle_job(
            spark, rules_path, rule_topic.path, database.name, output
        )
        return database.table("dim_t").count()

    assert run_and_count_rows() == 0
    spark.sql(
        f"INSERT INTO {database.full_name('dim_t')} VALUES ('dim_t', '1', 'a', 'b', 0, 0)"
    )
    assert run_and_count_rows() == 1
    rule = {"source_table": "t", "sink_table": "dim_t"}
    rule_topic.deliver(change("table_process_dim", "u", before=rule, **rule))
    assert run_and_count_rows() == 0


def test_backfill_overwrites_only_its_date_range_and_removes_stale_rows(
    spark, topic, output, dimensions
):
    def backfill(first_day, last_day):
        table = summary_backfill_job(
            spark, topic.path, dimensions, output, first_day, last_day
        )
        return collect_sorted_rows(table.read(), "cur_date", "order_amount")

    topic.deliver(header(), line("1", MARCH_1_MS - DAY_MS), line("2", line_id=2))
    assert backfill("2025-02-28", "2025-03-02") == [
        ("2025-02-28", 1),
        ("2025-03-01", 2),
    ]
    topic.deliver(*(line("5", MARCH_1_MS + DAY_MS, "u", line_id) for line_id in (1, 2)))
    assert backfill("2025-03-01", "2025-03-02") == [
        ("2025-02-28", 1),
        ("2025-03-02", 10),
    ]
    with pytest.raises(ValueError, match="after the last day"):
        backfill("2025-03-02", "2025-03-01")
