"""Round-trip and idempotency tests for the table, topic, catalog and JDBC sinks."""

import uuid
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import FIRST_ARRIVAL, frame, messages, collect_sorted_rows
from tillhouse.batch.maintenance import log_archive_compaction_job, merge_partitions_job
from tillhouse.sinks.appends import AppendTable
from tillhouse.sinks.archive import day_partitioned_sink, read_day_archive
from tillhouse.sinks.catalog import Database, catalog_name
from tillhouse.sinks.files import write_bucketed
from tillhouse.sinks.jdbc import jdbc_upsert
from tillhouse.sinks.snapshots import DayTable, read_replaced_table, replace_table
from tillhouse.sinks.topics import routed_sink, routed_topic, to_kafka, topic_sink
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.jdbc import jdbc_scan
from tillhouse.sources.topics import from_kafka, kafka_topic, read_topic
from tillhouse.storage import Location, ScratchDir

PAIR_SCHEMA = "key string, value int"
LINE_SCHEMA = "seq bigint, day string, payload string"


def fail_after_renames(patch, count: int, path_substring: str = "") -> None:
    """Patch `Location.publish_as` to raise after `count` renames to paths containing `path_substring`."""
    publish_as, published = Location.publish_as, []

    def publish_and_count(source, target):
        publish_as(source, target)
        published.extend([target] if path_substring in target.path else [])
        if len(published) == count:
            raise InterruptedError

    patch.setattr(Location, "publish_as", publish_and_count)


def test_scratch_dir_defaults_to_checkpoint_dir_and_removes_only_itself(
    spark, tmp_path
):
    (tmp_path / "neighbour").touch()
    with ScratchDir(spark, str(tmp_path)) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert ScratchDir(spark).path.startswith(checkpoint_dir)


def test_topic_commit_is_idempotent(spark, tmp_path):
    for commit_id, payload in ((1, "a"), (2, "b"), (2, "b again")):
        topic_sink(messages(spark, payload), str(tmp_path), commit_id)
    assert collect_sorted_rows(read_topic(spark, str(tmp_path)), "payload") == [
        ("a",),
        ("b",),
    ]


def test_retried_routed_commit_writes_only_missing_topics(spark, tmp_path):
    routed_df = messages(spark, "a", "b").withColumn("topic", F.col("payload"))
    routed_sink(routed_df.limit(1), str(tmp_path), 1)
    routed_sink(routed_df, str(tmp_path), 1)
    for name in "ab":
        assert collect_sorted_rows(
            read_topic(spark, routed_topic(str(tmp_path), name)), "payload"
        ) == [(name,)]


def test_failed_replace_preserves_previous_table(spark, tmp_path):
    replace_table(spark.range(2), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        replace_table(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
            str(tmp_path),
        )
    assert read_replaced_table(spark, str(tmp_path)).count() == 2
    replace_table(spark.range(5), str(tmp_path))
    assert read_replaced_table(spark, str(tmp_path)).count() == 5


def test_commit_is_atomic_across_partitions(spark, tmp_path):
    df = spark.range(0, 3_000_000, 1_000_000)
    table = AppendTable(Location(spark, tmp_path), df.schema, ["id"])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_renames(patch, 2)
        table.append(df, 1)
    assert table.read().isEmpty()
    table.append(df, 1)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read_commit(1))
        == collect_sorted_rows(df)
    )


def test_compaction_rewrites_only_partitions_reaching_min_commits(spark, tmp_path):
    table = AppendTable(
        Location(spark, tmp_path / "lake" / "table"), spark.range(0).schema, ["id"]
    )
    for commit_id, value in enumerate((5_000_000, 2, 3, 4), start=1):
        table.append(spark.range(value, value + 1), commit_id)
    for expected_partitions in (["part=n0"], []):
        assert merge_partitions_job(spark, str(tmp_path), min_commits=2) == {
            table.folder.path: expected_partitions
        }
    table.append(spark.range(5, 6), 5)
    assert {partition: len(paths) for partition, paths in table.folders().items()} == {
        "part=n0": 2,
        "part=n5": 1,
    }
    assert collect_sorted_rows(table.read()) == [(2,), (3,), (4,), (5,), (5_000_000,)]
    assert collect_sorted_rows(table.read(before=4)) == [(2,), (3,), (5_000_000,)]


def test_last_write_wins_and_deletes_survive_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), TableSpec(PAIR_SCHEMA, key=("key",)))
    table.upsert(frame(spark, PAIR_SCHEMA, [("a", 1), ("b", 1), (None, 1)]), 1)
    table.upsert(
        frame(
            spark,
            f"{PAIR_SCHEMA}, is_tombstone boolean",
            [(None, 2, False), ("a", None, True)],
        ),
        2,
    )
    merge_partitions_job(spark, str(tmp_path), min_commits=1)
    table.upsert(frame(spark, PAIR_SCHEMA, [("c", 3)]), 3)
    assert collect_sorted_rows(UpsertTable.open(spark, str(tmp_path)).read()) == [
        (None, 2),
        ("b", 1),
        ("c", 3),
    ]
    assert collect_sorted_rows(table.rows(before=2)) == [(None, 1), ("a", 1), ("b", 1)]


def test_versioned_upsert_ignores_stale_updates(spark, tmp_path):
    spec = TableSpec(
        f"{PAIR_SCHEMA}, ts int",
        key=("key",),
        version=("ts",),
        served="value > 0",
        helpers=("ts",),
    )
    table = UpsertTable(spark, str(tmp_path), spec)
    table.upsert(frame(spark, spec.columns, [("a", 5, 9), ("b", 0, 9)]), 1)
    table.upsert(frame(spark, spec.columns, [("a", 4, 1), ("b", 4, 1)]), 2)
    assert collect_sorted_rows(table.read()) == [("a", 5)]
    with pytest.raises(ValueError, match="versioned"):
        table.upsert(table.rows().withColumn("is_tombstone", F.lit(True)), 3)


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    schema = "value int, day string"
    table = DayTable(spark, str(tmp_path), schema, "day")
    table.replace_days(
        frame(spark, schema, [(1, "01"), (1, "02"), (1, "03")]), table.next_commit_id()
    )
    table.replace_days(
        frame(spark, schema, [(2, "02")]),
        table.next_commit_id(),
        days=["02", "03", "04"],
    )
    assert collect_sorted_rows(table.read()) == [(1, "01"), (2, "02")]


def test_archive_files_stay_near_size_limit(spark, tmp_path):
    lines_df = frame(
        spark, LINE_SCHEMA, [(n, "d", "x" * (n % 200)) for n in range(4000)]
    )
    day_partitioned_sink(lines_df, str(tmp_path), 1, file_bytes=50_000)
    assert max(path.stat().st_size for path in tmp_path.glob("day=d/*/*.txt")) < 60_000
    assert collect_sorted_rows(
        read_day_archive(spark, str(tmp_path))
    ) == collect_sorted_rows(lines_df, "day", "payload")


def test_archive_compaction_preserves_lines_and_bounds_file_count_and_size(
    spark, tmp_path
):
    payloads = [
        "",
        "",
        "名" * 700,
        "y" * 6000,
        "z" * 11_000,
        *("x" * (n % 300) for n in range(500)),
    ]
    lines = [
        (n, day, payload)
        for n, payload in enumerate(payloads)
        for day in ("chosen", "other")
    ]
    for commit_id in range(9, 12):
        day_partitioned_sink(
            frame(spark, LINE_SCHEMA, lines[commit_id % 3 :: 3]),
            str(tmp_path),
            commit_id,
        )
    other_day_files = sorted(tmp_path.glob("day=other/*/*"))

    def compact_and_check_files():
        report_df = log_archive_compaction_job(
            spark, str(tmp_path), ["chosen"], file_bytes=10_000
        )
        files = sorted(tmp_path.glob("day=chosen/commit=*/*.txt"))
        sizes = [path.stat().st_size for path in files]
        stats_df = report_df.filter("day = 'chosen'").select(
            "line_ct", "byte_ct", "file_ct", "max_file_bytes"
        )
        assert collect_sorted_rows(stats_df) == [
            (len(payloads), sum(sizes), len(sizes), 11_001)
        ]
        assert sorted(sizes)[-2] <= 10_000 and len(sizes) <= sum(sizes) / 5000
        return files

    assert compact_and_check_files() == compact_and_check_files()
    assert sorted(tmp_path.glob("day=other/*/*")) == other_day_files
    assert collect_sorted_rows(
        spark.read.text(str(tmp_path)), "day", "value"
    ) == sorted(line[1:] for line in lines)


@pytest.mark.parametrize("copy_ct", [0, 900])
def test_archive_compaction_sorts_only_when_duplicates_cause_skew(
    spark, tmp_path, monkeypatch, capsys, copy_ct
):
    payloads = [*(f"{n:040}" for n in range(3000)), *["x" * 40] * copy_ct]
    day_partitioned_sink(
        frame(
            spark,
            LINE_SCHEMA,
            [(n, "a", payload) for n, payload in enumerate(payloads)],
        ),
        str(tmp_path),
        1,
    )
    write_text = DataFrameWriter.text

    def explain_and_write(writer, path):
        writer._df.explain()
        write_text(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", explain_and_write)
    report = log_archive_compaction_job(spark, str(tmp_path), file_bytes=30_000).first()
    assert ("Window" in capsys.readouterr().out) == bool(copy_ct)
    assert report.max_file_bytes <= 30_000 and report.file_ct <= report.byte_ct / 15_000
    assert collect_sorted_rows(read_day_archive(spark, str(tmp_path)), "payload") == [
        (payload,) for payload in payloads
    ]


@pytest.mark.parametrize("stopped_at", ["lines-", "-merged", "_superseded"])
def test_interrupted_compaction_recovers_and_includes_new_lines(
    spark, tmp_path, stopped_at
):
    def write_archive_commit(commit_id):
        day_partitioned_sink(
            frame(spark, LINE_SCHEMA, [(1, day, str(commit_id)) for day in "ab"]),
            str(tmp_path),
            commit_id,
        )

    write_archive_commit(1)
    write_archive_commit(2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_renames(patch, 1, stopped_at)
        log_archive_compaction_job(spark, str(tmp_path))
    write_archive_commit(3)
    expected = [(day, payload) for day in "ab" for payload in "123"]
    assert collect_sorted_rows(read_day_archive(spark, str(tmp_path))) == expected
    assert (
        collect_sorted_rows(
            log_archive_compaction_job(spark, str(tmp_path)), "line_ct", "file_ct"
        )
        == [(3, 1)] * 2
    )
    assert (
        collect_sorted_rows(spark.read.text(str(tmp_path)), "day", "value") == expected
    )


def test_bucketed_write_creates_one_directory_per_bucket_and_keeps_all_columns(
    spark, tmp_path
):
    df = frame(spark, PAIR_SCHEMA, [("15", 1), ("HOT", 2), (None, 3)])
    stored_df = write_bucketed(df, str(tmp_path), "key", hot_keys=["hot"])
    assert collect_sorted_rows(stored_df) == [
        (None, 3, None),
        ("15", 1, "0115"),
        ("HOT", 2, "9001"),
    ]
    assert len(list(tmp_path.glob("*/bucket=*"))) == 3


def test_kafka_uri_is_parsed_into_connector_options():
    uri = "kafka://one:9092,two:9092/shop_?startingOffsets=latest&maxOffsetsPerTrigger=500"
    assert kafka_topic(routed_topic(uri, "page")).read_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "shop_page",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "includeHeaders": "true",
    }
    assert kafka_topic("hdfs://one/shop") is None


def test_kafka_round_trip_preserves_sequence_numbers(spark):
    sent_df = to_kafka(messages(spark, "名", None).withColumn("topic", F.lit("t")))
    broker_metadata = {
        "partition": F.lit(3),
        "offset": F.lit(1).cast("bigint"),
        "timestamp": F.lit(FIRST_ARRIVAL),
    }
    received_df = sent_df.withColumns(
        broker_metadata | {"value": F.col("value").cast("binary")}
    )
    assert collect_sorted_rows(from_kafka(received_df), "seq", "payload") == [
        (1, "名"),
        (2, None),
    ]


def test_external_kafka_records_are_ordered_by_timestamp_across_partitions_and_offset_within(
    spark,
):
    ordered_records = [
        (0, 7, 900_000),
        (0, 7, 900_001),
        (1, 2, 2**14 - 1),
        (1, 2, 2**14),
        (1, 3, 2**14),
        (10 * 86_400, 0, 3),
    ]
    rows = [
        (FIRST_ARRIVAL + timedelta(seconds=delay), *position, str(n))
        for n, (delay, *position) in enumerate(ordered_records)
    ]
    schema = (
        "timestamp timestamp, partition int, offset bigint, value string, key string"
    )
    received_df = from_kafka(
        frame(spark, f"{schema}, headers array<struct<key string, value binary>>", rows)
    )
    seq_numbers, payloads = zip(*collect_sorted_rows(received_df, "seq", "payload"))
    assert ("".join(payloads), len(set(seq_numbers))) == ("012345", 6)


def test_catalog_names_are_sanitized_without_collisions():
    sanitized = [
        catalog_name(name)
        for name in ("dim_a", "Dim_A", "../dim a", "../dim-a", "名", "")
    ]
    assert sanitized[0] == "dim_a"
    assert len(set(sanitized)) == len(sanitized)
    assert all(name.isascii() and name.isidentifier() for name in sanitized)


def test_drop_table_never_deletes_data(spark, tmp_path):
    database = Database(spark, f"db_{uuid.uuid4().hex}")
    path = str(tmp_path / "it's here")
    spark.range(3).write.parquet(path)
    database.create_table("outside", StructType.fromDDL("id bigint"), path)
    spark.range(3).write.saveAsTable(database.full_name("managed"))
    database.drop_table("outside")
    with pytest.raises(ValueError, match="not an external table"):
        database.drop_table("managed")
    assert database.tables() == ["managed"]
    assert spark.read.parquet(path).count() == 3


def test_jdbc_upsert_and_partitioned_scan_preserve_strings(spark, embedded_database):
    schema = "id int, name string, note string, is_tombstone boolean"
    rows = [
        (n, f"it's {n % 7}", note)
        for n, note in enumerate([None, "", " 名 ", "long " * 2000] * 5)
    ]
    rows.append((None, None, "nameless"))
    changes = [(0, "it's 0", None, True), (None, None, "renamed", False)]
    for batch in ([(*row, False) for row in rows], changes, changes):
        jdbc_upsert(
            frame(spark, schema, batch),
            embedded_database,
            "notes",
            ["id", "name"],
            connections=2,
        )
    for column in ("id", "name"):
        scanned_df = jdbc_scan(
            spark, embedded_database, "SELECT * FROM notes", split_by=column, splits=3
        )
        assert scanned_df.select(F.spark_partition_id()).distinct().count() == 3
        assert collect_sorted_rows(scanned_df) == [(None, None, "renamed"), *rows[1:-1]]
