"""Tests for optimizations that matter at scale: data skipping, single-pass payload parsing and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import MARCH_1_MS, frame, log_line, collect_sorted_rows
from tillhouse.operators.joins import lookup, salted_join, union_by_name
from tillhouse.operators.key_ranges import MAX_PUSHED_RANGES, key_ranges
from tillhouse.operators.keyed import latest
from tillhouse.operators.ordered import with_previous
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.log_streams import STREAMS, split_log
from tillhouse.plans.logs import get_device_first_days, repair_is_new
from tillhouse.plans.search import filter_searches
from tillhouse.queries.trade import cart_partition_scan
from tillhouse.queries.traffic import app_error_rates
from tillhouse.queries.workspace import Workspace
from tillhouse.sinks.appends import AppendTable
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.changes import read_changes
from tillhouse.sources.logs import FULL_RECORD_SCHEMA, parse_log_lines, read_page_topic
from tillhouse.sources.topics import read_topic
from tillhouse.storage import Location, stage
from tillhouse.streaming.micro_batch import JobState, MicroBatch
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import Timers, merge

COUNTS_LAYOUT = TableSpec("id string, row_ct bigint", key=("id",))


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).otherwise(row_id % 5000)
    return spark.range(60_000, numPartitions=12).select(
        key.alias("key"), row_id.alias("seq"), row_id.alias("ts_ms")
    )


def test_report_reads_only_payload_and_parses_it_once(spark, plan_of, data_root):
    plan = plan_of(app_error_rates(spark, str(data_root / "sf0.001")))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<payload:string>"]
    # The second from_json is nested in the first, in the branch for rare payloads with a fractional nested value.
    _, between_parses, _ = plan.split("from_json")
    assert re.fullmatch(r".*CASE WHEN .* THEN regexp_replace\(.*", between_parses)


def test_source_table_filter_is_pushed_down(spark, plan_of, data_root):
    changes_df = read_changes(
        read_topic(spark, str(data_root / "sf0.001" / "db_changes.parquet")),
        ["cart_info"],
    )
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(subject,cart_info\)", plan_of(changes_df)
    )


def test_lookup_with_sparse_old_keys_scans_similar_row_count_as_history_grows(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})

    def count_scanned_rows(row_count: int) -> int:
        ids_df = spark.range(10**9, 10**9 + row_count).select(
            F.col("id").cast("string")
        )
        table = AppendTable(
            Location(spark, tmp_path / str(row_count)), ids_df.schema, ["id"]
        )
        table.append(ids_df, 1)
        key_offsets = [
            *range(row_count - 2000, row_count),
            *range(0, row_count - 2000, row_count // 100),
        ]
        matched_df = table.read(
            frame(
                spark, "id string", [(str(10**9 + offset),) for offset in key_offsets]
            )
        )
        assert len(matched_df.collect()) == len(key_offsets)
        return (
            matched_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert count_scanned_rows(1_000_000) < 1.2 * count_scanned_rows(50_000)


def test_lookup_prunes_partitions_by_key(spark, tmp_path):
    days_df = frame(
        spark,
        "stt string",
        [(f"2025-{month:02}-15 00:00:00",) for month in range(1, 13)],
    )
    table = AppendTable(Location(spark, tmp_path), days_df.schema, ["stt"])
    table.append(days_df, 1)
    files = table.read(
        days_df.filter("stt < '2025-02' OR stt > '2025-12'")
    ).inputFiles()
    assert sorted(re.findall("part=([^/]+)", " ".join(files))) == [
        "d2025-01-1",
        "d2025-12-1",
    ]


def test_timer_lookup_prunes_partitions_by_time_range(spark, tmp_path):
    timestamps = [
        0,
        123,
        MARCH_1_MS - 10**10,
        MARCH_1_MS - 1,
        MARCH_1_MS,
        MARCH_1_MS + 10**9,
        MARCH_1_MS + 10**9 + 1,
    ]
    df = frame(
        spark,
        "order_id string, ts_ms bigint",
        [(str(order_id), ts_ms) for order_id, ts_ms in enumerate(timestamps)],
    )
    state = JobState(Location(spark, tmp_path))
    first_timers, second_timers = (
        Timers(MicroBatch(df, commit_id, state), "waiting", "order_id")
        for commit_id in (1, 2)
    )
    first_timers.set(df, F.col("ts_ms"))

    due_df = second_timers.between(MARCH_1_MS, MARCH_1_MS + 10**9)
    assert collect_sorted_rows(due_df) == [("4",), ("5",)]
    assert set(re.findall("part=([^/]+)", " ".join(due_df.inputFiles()))) == {
        "t1740",
        "t1741",
    }
    assert collect_sorted_rows(second_timers.between(-5, 123)) == [("0",), ("1",)]
    assert collect_sorted_rows(first_timers.between(0, MARCH_1_MS)) == []


@pytest.mark.parametrize("count", [40, 3 * MAX_PUSHED_RANGES])
def test_key_ranges_cover_edge_case_and_sparse_keys(spark, count):
    keys_df = frame(
        spark,
        "id string",
        zip(
            [
                None,
                "",
                "it's\\",
                "名\n",
                "12\n",
                "-4",
                *(str(7**n) for n in range(count)),
            ]
        ),
    )
    assert collect_sorted_rows(
        keys_df.filter(key_ranges(keys_df).condition)
    ) == collect_sorted_rows(keys_df)


def test_log_split_joins_once_and_only_for_is_new_rows(spark, plan_of, hostile_folder):
    lines_df = stage(
        parse_log_lines(
            read_topic(spark, str(hostile_folder / "app_log.parquet")),
            FULL_RECORD_SCHEMA,
        )
    )
    plan = plan_of(
        split_log(repair_is_new(lines_df, stage(get_device_first_days(lines_df))))
    )
    assert len(re.findall(r"Join \[", plan)) == 1
    assert re.search(r"PushedFilters: \[EqualNullSafe\(is_new,1\)", plan)


def test_page_topic_typed_columns_match_json_and_support_pushdown(
    spark, plan_of, hostile_folder
):
    messages_df = read_topic(spark, Workspace(spark, str(hostile_folder)).page_topic())
    typed_df = read_page_topic(messages_df)
    parsed_df = read_page_topic(messages_df.drop("view"))
    assert collect_sorted_rows(typed_df) == collect_sorted_rows(
        parsed_df, *typed_df.columns
    )

    plan = plan_of(filter_searches(typed_df).select("phrase"))
    assert "EqualTo(view.item_type,keyword)" in plan
    assert (
        "ReadSchema: struct<view:struct<last_page_id:string,item:string,item_type:string>>"
        in plan
    )


def test_day_range_scan_prunes_partitions(spark, plan_of, hostile_folder):
    plan = plan_of(
        cart_partition_scan(spark, str(hostile_folder), "20250228", "20250301")
    )
    assert set(re.findall(r"/ds=(\d{8})", plan)) == {"20250228", "20250301"}


def test_latest_and_top_per_group_reduce_rows_before_shuffle(plan_of, skewed):
    assert re.search(r"(?s)Exchange.*partial_max_by", plan_of(latest(skewed, ["key"])))
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit.*Partial",
        plan_of(top_per_group(skewed, ["key"], ["seq"], 10)),
    )


def test_hot_key_sort_is_distributed_across_tasks(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "30",
        }
    )
    ordered_df = with_previous(skewed, ["key"], ["seq"], [])
    tasks = (
        ordered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("row_ct"), F.max("previous"))
        .collect()
    )
    assert max(task.row_ct for task in tasks) < 60_000 / 5


def test_salted_join_distributes_hot_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    fact_df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id % 5000 END AS key"
    )
    dim_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(
        fact_df, dim_df, ["key"], fact_df.groupBy("key").count(), "id"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", "left")
    )
    tasks = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("row_ct"), F.max("value"))
        .collect()
    )
    assert max(task.row_ct for task in tasks) < 30_000 / 10


def test_micro_batch_uses_skew_join_for_large_dimension(
    spark, plan_of, skewed, configure, tmp_path
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    plans = []

    def join_dimension(batch):
        dim_df = batch.rows.groupBy("key").agg(F.min("seq").alias("first"))
        joined_df = lookup(batch.rows, dim_df, ["key"]).agg(
            F.sum(F.col("seq") - F.col("first"))
        )
        joined_df.collect()
        plans.append(plan_of(joined_df))

    skewed.write.parquet(str(tmp_path / "input"))
    stream = spark.readStream.schema(skewed.schema).parquet(str(tmp_path / "input"))
    StreamRun(spark, str(tmp_path / "checkpoint")).consume(
        stream, str(tmp_path / "output"), join_dimension
    )
    assert "skew=true" in plans[0]


def test_write_partitioned_by_log_stream_requires_no_sort(spark, tmp_path):
    table_ddl = "(seq bigint, stream string) USING parquet PARTITIONED BY (stream)"
    spark.sql(f"CREATE TABLE split_streams {table_ddl} LOCATION '{tmp_path}'")
    try:
        plan = (
            spark.sql(
                "EXPLAIN INSERT INTO split_streams SELECT id, string(id % 6) FROM range(60)"
            )
            .first()
            .plan
        )
    finally:
        spark.sql("DROP TABLE split_streams")
    assert "WriteFiles" in plan and "Sort [" not in plan
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > len(
        STREAMS
    )


def make_counts(spark, start: int, end: int):
    return spark.range(10**9 + start, 10**9 + end).selectExpr(
        "string(id) AS id", "1L AS row_ct"
    )


def count_shuffle_rows(df) -> int:
    """Collect `df` and return the number of shuffle records written. Requires AQE to be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    records_written = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            records_written += node.longMetric("shuffleRecordsWritten").value()
    return records_written


def test_merge_aggregates_only_keys_overlapping_stored_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "out"), COUNTS_LAYOUT)
    state = JobState(Location(spark, tmp_path))
    input_counts = []

    def sum_counts(df):
        input_counts.append(df.count())
        return df.groupBy("id").agg(F.sum("row_ct").alias("row_ct"))

    edge_cases_df = frame(spark, COUNTS_LAYOUT.columns, [(None, 1), ("", 1), ("名", 1)])
    batches = [
        make_counts(spark, 0, 1000),
        make_counts(spark, 990, 3000).union(edge_cases_df),
        edge_cases_df,
    ]
    for commit_id, df in enumerate(batches, start=1):
        with MicroBatch(df, commit_id, state) as batch:
            assert collect_sorted_rows(
                merge(batch, table, df, sum_counts).after, "id"
            ) == collect_sorted_rows(df, "id")
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        union_by_name(*batches).groupBy("id").sum()
    )
    assert input_counts == [20, 6]


def test_table_read_shuffles_only_keys_where_commits_overlap(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = UpsertTable(spark, str(tmp_path), COUNTS_LAYOUT)
    table.upsert(make_counts(spark, 0, 1000), 1)
    table.upsert(make_counts(spark, 990, 3000), 2)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_counts(spark, 0, 3000)
    )
    assert count_shuffle_rows(table.read()) <= 20


def test_last_write_wins_for_nested_overlapping_and_disjoint_key_ranges(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), COUNTS_LAYOUT)
    expected = {}
    for commit_id, (low, high) in enumerate(
        [(10, 50), (20, 30), (22, 24), (28, 35), (45, 60), (60, 60), (70, 80)], 1
    ):
        updates = dict.fromkeys([None, *map(str, range(low, high + 1))], commit_id)
        table.upsert(frame(spark, COUNTS_LAYOUT.columns, updates.items()), commit_id)
        expected |= updates
    assert Counter(collect_sorted_rows(table.read())) == Counter(expected.items())


def test_large_lookup_does_not_shuffle_keys_outside_stored_range(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def make_hourly_keys(start: int, end: int):
        return spark.range(start, end).selectExpr(
            f"string(timestamp_millis({MARCH_1_MS} + id * 3600000)) AS stt"
        )

    table = AppendTable(
        Location(spark, tmp_path), make_hourly_keys(0, 100).schema, ["stt"]
    )
    table.append(make_hourly_keys(0, 100), 1)
    keys_df = make_hourly_keys(90, 4 * MAX_PUSHED_RANGES)
    assert collect_sorted_rows(table.read(keys_df)) == collect_sorted_rows(
        make_hourly_keys(90, 100)
    )
    assert count_shuffle_rows(table.read(keys_df)) <= 30


def test_log_split_transforms_displays_once(spark, plan_of):
    lines_df = stage(
        parse_log_lines(
            frame(spark, "seq bigint, payload string", [(1, log_line("phone"))]),
            FULL_RECORD_SCHEMA,
        )
    )
    assert plan_of(split_log(lines_df)).count("transform(displays#") == 1
