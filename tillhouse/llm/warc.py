"""Write and read indexed web archives (WARC).

A folder contains `archives/*.warc.gz` and the Parquet table `index`, with each record's file, offset, length,
URL and digest. Readers filter the index like any other table and fetch only the byte ranges of matching records.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.llm import files
from tillhouse.llm.frames import Workspace, content_key, nulls_last_key, to_utf8_bytes
from tillhouse.llm.tasks import map_partitions
from tillhouse.llm.warc_records import (
    REVISIT_PROFILE,
    Record,
    escape_header_uri,
    pack_record,
    sha1_base32,
    unpack_record,
)
from tillhouse.operators.joins import salted_join
from tillhouse.storage import Location

RESPONSE, REVISIT = "response", "revisit"

# `response_id` identifies the record that stores the payload. For a response, it equals `record_id`.
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, response_id string, refers_to long,"
    " payload_digest string, payload_bytes long"
)
_WRITTEN_RECORD_SCHEMA = (
    f"key binary, {_RECORD_SCHEMA}, file string, offset long, length long"
)
_MAX_READ_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`), plus an index, to a new `folder`.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the first row by id (nulls last) and then URL becomes the response, and all others, including
    exact duplicate rows, become revisits. The writer rolls over to a new file once it reaches `file_bytes`.
    """
    root = Location(pages.sparkSession, folder)
    if (root / "index").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_records = partial(
        _write_records, (root / "archives").create().qualified(), date, file_bytes
    )
    columns = alias_columns(url=F.make_valid_utf8("url"), payload=to_utf8_bytes("html"))
    keyed_pages = pages.select(
        content_key(to_utf8_bytes("html")).alias("key"), "page_id", *columns
    )
    should_dedup = F.length("payload") >= min_revisit_bytes
    with Workspace(pages.sparkSession) as workspace:
        first_page = F.min_by(
            F.struct("page_id", "url", "payload"), nulls_last_key("page_id", "url")
        )
        originals = (
            keyed_pages.filter(should_dedup)
            .groupBy("key")
            .agg(first_page.alias("page"))
            .select("key", "page.*")
        )
        if min_revisit_bytes > 0:
            originals = originals.union(keyed_pages.filter(~should_dedup))
        responses = workspace.stage(
            map_partitions(
                originals.withColumn("original", F.lit(None)),
                write_records,
                _WRITTEN_RECORD_SCHEMA,
            )
        )
        revisits = map_partitions(
            _find_revisits(keyed_pages.filter(should_dedup), responses, workspace),
            write_records,
            _WRITTEN_RECORD_SCHEMA,
        )
        responses.union(revisits).drop("key").write.parquet((root / "index").path)


def warc_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per record. Filter it and pass the result to `read_records` or `read_pages`."""
    return spark.read.parquet((Location(spark, folder) / "index").path)


def read_records(
    index_rows: DataFrame, folder: str, max_gap_bytes: int = 64 << 10
) -> DataFrame:
    """Fetch the header fields and `payload` of each record in `index_rows`. The payload is null for revisits.

    Byte ranges are sorted, and those at most `max_gap_bytes` apart are coalesced into one read. A corrupt record
    fails the job. URLs are returned in their escaped header form.
    """
    ranges = index_rows.select("file", "offset", "length")
    sorted_ranges = ranges.repartitionByRange(
        _num_read_partitions(ranges), "file", "offset"
    ).sortWithinPartitions("file", "offset")
    archive_dir = (Location(index_rows.sparkSession, folder) / "archives").qualified()
    return map_partitions(
        sorted_ranges,
        partial(_read_ranges, archive_dir, max_gap_bytes),
        f"{_RECORD_SCHEMA}, payload binary",
    )


def read_pages(
    index_rows: DataFrame, folder: str, max_gap_bytes: int = 64 << 10
) -> DataFrame:
    """Return `page_id`, `url` and `html` for `index_rows`. Each payload is fetched once, from its response record."""
    key_counts = index_rows.groupBy("response_id").count()
    responses = warc_index(index_rows.sparkSession, folder).filter(
        F.col("record_type") == RESPONSE
    )
    records = read_records(
        responses.join(key_counts, "response_id", "left_semi"), folder, max_gap_bytes
    )
    payloads = records.select(
        "response_id", F.col("payload").cast("string").alias("html")
    )
    return salted_join(
        index_rows, payloads, ["response_id"], key_counts, "record_id"
    ).select("page_id", "url", "html")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges into reads. Only a single-range read can exceed `_MAX_READ_BYTES`."""
    group = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap_bytes
            or offset + length - group[0][0] > _MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _num_read_partitions(ranges: DataFrame) -> int:
    """Derive the partition count from the bytes to fetch, since Spark cannot infer the workload from tiny index rows."""
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    return max(
        ranges.sparkSession.sparkContext.defaultParallelism, total_bytes // (64 << 20)
    )


def _find_revisits(
    rows: DataFrame, responses: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return all but the first row for each payload, joined to the `original` response they refer to."""
    visits = workspace.stage(
        rows.drop("payload").withColumn("number", F.monotonically_increasing_id())
    )
    aggregates = alias_columns(
        copies=F.count("*"),
        first=F.min(nulls_last_key("page_id", "url", "number")).number,
    )
    duplicate_keys = workspace.stage(
        visits.groupBy("key").agg(*aggregates).filter(F.col("copies") > 1)
    )
    original = F.struct(
        "page_id", "url", "record_id", "payload_digest", "payload_bytes"
    ).alias("original")
    originals = duplicate_keys.join(responses.select("key", original), "key")
    joined = salted_join(
        visits,
        originals,
        ["key"],
        duplicate_keys.select("key", "copies"),
        "number",
        "inner",
    )
    revisits = joined.filter(F.col("number") != F.col("first"))
    return revisits.select(
        "key", "page_id", "url", F.lit(b"").alias("payload"), "original"
    )


def _write_records(
    folder: str, date: str, file_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for first_row in rows:
        file_name = f"{files.unique_file_name('pages')}.warc.gz"
        offset = 0
        with files.create(f"{folder}/{file_name}") as archive:
            for key, *page in chain([first_row], rows):
                index_entry, gzip_member = _build_record(date, *page)
                archive.write(gzip_member)
                yield key, *index_entry, file_name, offset, len(gzip_member)
                offset += len(gzip_member)
                if offset >= file_bytes:
                    break


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> tuple:
    """Build a page's index entry and compressed record: a revisit if `original` is set, otherwise a response."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    if original:
        record_type = REVISIT
        response_id = original["record_id"]
        refers_to = original["page_id"]
        digest = original["payload_digest"]
        payload_bytes = original["payload_bytes"]
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": response_id,
            "WARC-Refers-To-Target-URI": escape_header_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    else:
        record_type = RESPONSE
        response_id = record_id
        refers_to = None
        digest = sha1_base32(payload)
        payload_bytes = len(payload)
        revisit_fields = {}
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    index_entry = (
        page_id,
        url,
        record_type,
        record_id,
        response_id,
        refers_to,
        digest,
        payload_bytes,
    )
    return index_entry, pack_record(fields | revisit_fields, payload_bytes, payload)


def _read_ranges(
    folder: str, max_gap_bytes: int, ranges: Iterator[tuple]
) -> Iterator[tuple]:
    for file_name, file_ranges in groupby(ranges, itemgetter(0)):
        with files.open_mapped(f"{folder}/{file_name}") as archive:
            for group in coalesce_ranges(
                map(itemgetter(1, 2), file_ranges), max_gap_bytes
            ):
                start = group[0][0]
                buffer = archive.read_at(sum(group[-1]) - start, start)
                for offset, length in group:
                    yield _record_to_row(
                        unpack_record(buffer[offset - start : offset - start + length])
                    )


def _record_to_row(record: Record) -> tuple:
    fields = record.fields
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    is_response = fields["WARC-Type"] == RESPONSE
    return (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        fields.get("WARC-Refers-To", fields["WARC-Record-ID"]),
        refers_to,
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        (
            len(record.payload)
            if is_response
            else int(record.http_fields["Content-Length"])
        ),
        record.payload if is_response else None,
    )
