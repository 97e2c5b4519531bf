"""Test WARC archives with an exact round trip, a sequential reader, and a reference SQL query."""

import base64
import gzip
import hashlib
import re

import duckdb
import pytest

from tests.llm.corpus import (
    PAGE_SCHEMA,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame
from tillhouse.llm.queries import ARCHIVED_RECORD_TYPES_SQL
from tillhouse.llm.warc import (
    coalesce_ranges,
    read_pages,
    read_records,
    warc_index,
    write_warc,
)
from tillhouse.llm.warc_records import pack_record, sha1_base32, unpack_record

PAGES = [
    *(
        (n, f"https://a.example/{n}", f"<p>{generate_text(n % 20, 50)}</p>")
        for n in range(60)
    ),
    *((n, f"https://b.example/{n}", "<p>Not found</p>") for n in range(100, 250)),
    (None, "https://a.example/no-id", "<p>Not found</p>"),
    (None, None, "alone"),
    (
        300,
        "https://c.example/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    *[(301, "https://c.example/twice", "漢字 🙂")] * 2,
    (302, "", None),
    (303, "https://c.example/empty", ""),
    (304, "https://c.example/long", generate_text("long", 200_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    write_warc(
        with_conflicting_columns(frame(spark, PAGE_SCHEMA, PAGES).repartition(3)),
        str(archive_dir),
        file_bytes=5000,
    )
    return archive_dir


def test_read_records_returns_expected_types_and_digests(spark, archive):
    records_df = read_records(warc_index(spark, str(archive)), str(archive))
    expected = (
        duckdb.connect()
        .register("pages", frame(spark, PAGE_SCHEMA, PAGES).toArrow())
        .sql(ARCHIVED_RECORD_TYPES_SQL)
    )
    assert to_multiset(records_df.select(*expected.columns)) == to_multiset(
        expected.fetchall()
    )
    digests = [
        (n, base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode())
        for n, _, html in PAGES
    ]
    assert to_multiset(records_df.select("page_id", "payload_digest")) == to_multiset(
        digests
    )


def test_html_round_trips_for_all_pages_and_selected_revisits(spark, archive):
    index_df = warc_index(spark, str(archive))
    assert to_multiset(read_pages(index_df, str(archive))) == to_multiset(
        (n, url, html or "") for n, url, html in PAGES
    )
    assert to_multiset(
        read_pages(index_df.filter("page_id IN (3, 45, 47)"), str(archive), 0)
    ) == to_multiset(PAGES[n] for n in (3, 45, 47))


def test_files_are_standard_warc_and_indexed_without_gaps(spark, archive):
    entries = warc_index(spark, str(archive)).orderBy("offset").collect()
    paths = list((archive / "archives").glob("*.warc.gz"))
    assert len(paths) > 10
    for path in paths:
        file_entries, remaining = [
            entry for entry in entries if entry.file == path.name
        ], gzip.decompress(path.read_bytes())
        assert [0, *(entry.offset + entry.length for entry in file_entries)] == [
            *(e.offset for e in file_entries),
            path.stat().st_size,
        ]
        for entry in file_entries:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            assert re.findall(rb"(?m)^WARC-Type: (\w+)", header) == [
                entry.record_type.encode()
            ]
            remaining = remaining[
                int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4 :
            ]
        assert remaining == b""


def test_small_payloads_are_never_revisits(spark, tmp_path):
    write_warc(
        frame(spark, PAGE_SCHEMA, [(n, "u", "x" * (4 + n // 2)) for n in range(4)]),
        str(tmp_path),
        min_revisit_bytes=5,
    )
    expected = [
        (0, "response", None),
        (1, "response", None),
        (2, "response", None),
        (3, "revisit", 2),
    ]
    assert to_multiset(
        warc_index(spark, str(tmp_path)).select("page_id", "record_type", "refers_to")
    ) == to_multiset(expected)


def test_nearby_ranges_are_coalesced_up_to_size_limit():
    ranges = [(0, 10), (10, 5), (25, 5), (41, 9), (50, 9 << 20)]
    assert list(coalesce_ranges(ranges, 10)) == [ranges[:3], ranges[3:4], ranges[4:]]


def test_unpack_record_rejects_digest_mismatch():
    # The payload intentionally does not match the digest.
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<a>",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(b'a')}",
    }
    member = pack_record(fields, 1, b"b")
    with pytest.raises(ValueError, match="digest"):
        unpack_record(member)


def test_empty_input_writes_empty_index_that_is_not_overwritten(spark, tmp_path):
    write_warc(frame(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert read_records(warc_index(spark, str(tmp_path)), str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(frame(spark, PAGE_SCHEMA, []), str(tmp_path))
