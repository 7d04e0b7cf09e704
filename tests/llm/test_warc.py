"""The pages and archives in these tests are synthetic, and some archives are deliberately corrupted."""

import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglantern.llm.warc import (
    archive_pages,
    read_archived_pages,
    read_warc,
    write_warc,
)
from loglantern.llm.warc_records import (
    CorruptArchiveError,
    parse_http_message,
    compress_record,
    read_records,
)
from loglantern.llm.warc_source import WarcReader
from tests.llm.support import make_text, table
from tests.support import values


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def record(record_type, block, **headers):
    return compress_record(
        {"WARC-Type": record_type}
        | {f"WARC-{name}": value for name, value in headers.items()},
        block,
        6,
    )


def test_pages_round_trip_through_warc(spark, tmp_path):
    duplicate_html, small_html = "é" * 50, "s" * 99
    embedded_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 10
    rows = [
        (7, "http://a.example/\r\nWARC-Type: forged", duplicate_html, 3),
        (3, None, duplicate_html, None),
        (3, None, duplicate_html, None),
        (9, "http://b.example/ü", duplicate_html, 3),
        (None, "", duplicate_html, None),
        *(
            (page_id, "http://c.example/", html, None)
            for page_id, html in enumerate([small_html, small_html, None, ""], 10)
        ),
        (20, "http://d.example/", embedded_warc, None),
        (21, "http://e.example/", make_text(400_000, "long"), None),
    ]
    archive_dir = tmp_path / "web archive"
    archive_pages(pages(spark, [row[:3] for row in rows]), str(archive_dir))
    archived_df = read_archived_pages(spark, str(archive_dir))
    actual = values(
        archived_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, _, html, refers_to in rows
        for payload in [(html or "").encode()]
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    )
    assert (
        decompressed.count(duplicate_html.encode()) == 3
        and b"\nWARC-Type: forged" not in decompressed
    )


def test_handles_empty_input(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path / "none"))
    assert read_archived_pages(spark, str(tmp_path / "none")).count() == 0


def test_pruned_and_filtered_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        record(
            "resource", make_text(5000, "block").encode(), Date="2001-01-01T00:00:00Z"
        )
    )
    corrupt_record[-2000:-1000] = bytes(1000)
    first = record("metadata", b"first")
    last = record("conversion", b"last", Date="2030-01-01")
    (tmp_path / "a.warc.gz").write_bytes(first + corrupt_record + last)

    def read(*columns, **options):
        return read_warc(spark, str(tmp_path), columns, **options)

    types_df = read("record_type")
    assert types_df.filter("record_type = 'resource'").count() == 1
    assert values(types_df, "record_type") == [
        "metadata",
        "resource",
        "conversion",
    ], "an earlier filter left no trace"
    assert values(
        read(where="record_type != 'resource' AND length(payload) > 4"), "payload"
    ) == [b"first"]
    assert values(
        read(where=~(F.col("record_date") < datetime(2020, 1, 1, tzinfo=UTC))),
        "payload",
    ) == [b"last"]
    assert values(read(ignore_damage=True), "payload") == [b"first"]
    with pytest.raises(Exception, match="a.warc.gz"):
        read().collect()


def test_files_are_rolled_and_packed_into_partitions(spark, tmp_path):
    records_df = spark.range(0, 6, 1, 1).selectExpr(
        "map('WARC-Type', 'resource') AS headers", "binary('x') AS block"
    )
    write_warc(records_df, str(tmp_path), file_bytes=1)
    (file_size,) = {path.stat().st_size for path in tmp_path.iterdir()}
    (tmp_path / "of-a-lost-task.warc.gz.pending").write_bytes(b"cut")
    partitions = WarcReader(
        str(tmp_path), StructType(), 4 * file_size, ignore_damage=False
    ).partitions()
    assert [len(partition.paths) for partition in partitions] == [4, 2]


BLOCKS = [b"", b"one\r\n\r\n", make_text(9000, "big").encode(), b"last"]
MEMBERS = [record("resource", block) for block in BLOCKS]
LAYOUTS = {
    "skippable members": b"".join(MEMBERS),
    "plain members": b"".join(
        gzip.compress(gzip.decompress(member)) for member in MEMBERS
    ),
    "one member": gzip.compress(gzip.decompress(b"".join(MEMBERS))),
    "uncompressed": gzip.decompress(b"".join(MEMBERS)),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_blocks_can_be_read_or_skipped_in_any_layout(layout):
    for indices in ([0, 1, 2, 3], [1, 3], [2]):
        records = enumerate(read_records(io.BytesIO(LAYOUTS[layout])))
        assert [warc_record.block() for i, warc_record in records if i in indices] == [
            BLOCKS[i] for i in indices
        ]
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(LAYOUTS[layout][:5000])))


def test_decodes_http_transfer_and_content_encodings():
    body = gzip.compress(b"hello")
    headers = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\nContent-Encoding:\r\n gzip\r\n\r\n"
    assert parse_http_message(
        headers + b"%x\r\n%s\r\n0\r\n\r\n" % (len(body), body)
    ) == (404, b"hello")
    assert parse_http_message(headers + b"stored decoded") == (404, b"stored decoded")
