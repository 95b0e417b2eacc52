"""Tests for writing and reading WARC files. All pages, records and corruption are synthetic."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from ordertrail.llm.warc import read_warc, with_page_columns, write_warc
from ordertrail.llm.warc_records import compress_record, read_records
from ordertrail.session import create_local_dataframe
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, index_by_key

LISTING_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def make_pages_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return samples.with_conflicting_columns(df, "payload", "original")


def make_resource_record(content: bytes, **headers: str) -> bytes:
    warc_headers = {name.replace("_", "-"): value for name, value in headers.items()}
    return compress_record({"WARC-Type": "resource", **warc_headers}, content, 6)


def make_altered_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(
        gzip.decompress(make_resource_record(b"middle")).replace(old, new)
    )


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    warc_framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    payloads = [
        None,
        "",
        "x" * 999,
        "é" * 500,
        warc_framing * 40,
        samples.generate_text("long", 200_000),
    ]
    html_by_page_id = dict(enumerate(payloads * 3, start=-4))
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in html_by_page_id.items()
    ]

    archives = write_warc(
        make_pages_df(spark, rows), str(tmp_path / "50% crawl")
    ).collect()
    records_df = with_page_columns(read_warc(spark, str(tmp_path)))

    assert_same_rows(
        records_df.select(*LISTING_COLUMNS),
        brute_force.build_archive_listing(html_by_page_id),
    )
    assert sum(archive.n_records for archive in archives) == len(rows)
    records_by_page_id = index_by_key(records_df, "page_id")
    for page_id, url, html in rows:
        record = records_by_page_id[page_id]
        assert record.url == url
        if record.record_type == "response":
            assert record.payload == brute_force.encode_utf8(html)
        else:
            original_record_id = records_by_page_id[record.refers_to].headers[
                "warc-record-id"
            ]
            assert (record.payload, record.headers["warc-refers-to"]) == (
                b"",
                original_record_id,
            )
        with open(record.file.removeprefix("file:"), "rb") as file:
            file.seek(record.offset)
            assert gzip.open(file).read(10) == b"WARC/1.1\r\n"


def test_handles_nulls_ties_and_duplicate_rows(spark, tmp_path):
    html = "x" * 1000
    rows = [
        (7, "a", html),
        (7, "a", html),
        (3, "b c\r\nX: é", html),
        (None, None, html),
    ]
    write_warc(make_pages_df(spark, rows), str(tmp_path))
    records_df = with_page_columns(read_warc(spark, str(tmp_path)))
    assert_same_rows(
        records_df.select("page_id", "url", "record_type", "refers_to"),
        [
            *[(7, "a", "response", None)] * 2,
            (3, "b%20c%0D%0AX:%20%C3%A9", "revisit", 7),
            (None, "about:blank", "revisit", 7),
        ],
    )


def test_empty_input_writes_no_archive(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_altered_record(b"middle", b"muddle"), "warc-block-digest"),
        (
            make_resource_record(b"middle", WARC_Payload_Digest="sha1:" + "0" * 40),
            "warc-payload-digest",
        ),
        (make_resource_record(b"middle", WARC_Payload_Digest="sha1:?"), "unreadable"),
        (make_altered_record(b"Length: 6", b"Length: 5"), "Content-Length"),
        (make_altered_record(b"Length: 6", b"Length: 99999999999"), "Content-Length"),
        (make_altered_record(b"Length: 6", b"Length: six"), "Content-Length"),
        (make_altered_record(b"WARC/1.1", b"HTTP/1.1"), "not a WARC"),
        (make_resource_record(b"middle")[:-6] + bytes(6), "incorrect"),
        (make_resource_record(random.Random(0).randbytes(200_000))[:100_000], ""),
        (b"no gzip here" * 5000, "incorrect"),
    ],
    ids=range(10),
)
def test_reader_reports_corrupt_record_once_and_continues(damaged, problem):
    first_record = make_resource_record(b"first")
    records = list(
        read_records(io.BytesIO(first_record + damaged + make_resource_record(b"last")))
    )
    assert [record.payload for record in records] == [b"first", None, b"last"]
    assert [record.offset for record in records] == [
        0,
        len(first_record),
        len(first_record + damaged),
    ]
    assert problem in records[1].problem


def test_parses_records_from_other_writers():
    block = b"HTTP/1.0 200 OK\n\nbody"
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nX-Note: folded\r\n\tline\r\n"
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'body').hexdigest()}\r\n"
        f"Content-Type: application/http\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    )
    (record,) = read_records(
        io.BytesIO(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    )
    assert (record.payload, record.headers["x-note"], record.problem) == (
        b"body",
        "folded line",
        None,
    )


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_resource_record(b"whole") + make_resource_record(b"cut")[:-12]
    )
    with pytest.raises(PythonException, match="ends within a record"):
        read_warc(spark, str(tmp_path)).collect()
    assert_same_rows(
        read_warc(spark, str(tmp_path), strict=False).select("payload", "problem"),
        [(b"whole", None), (None, "the archive ends within a record")],
    )
