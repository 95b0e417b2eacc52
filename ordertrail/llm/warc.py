"""Read and write web archive (WARC) files. Each file is processed by a single task."""

import hashlib
import string
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
)

from ordertrail.llm.files import (
    create_output_folder,
    open_reader,
    task_file_name,
    open_atomic_writer,
)
from ordertrail.llm.warc_records import (
    CorruptRecordError,
    Record,
    compress_record,
    format_digest,
    parse_digest,
    read_records,
)
from ordertrail.llm.workers import (
    Columns,
    map_batches,
    materialize_with_cleanup,
    encode_utf8,
)

_RECORDS_SCHEMA = (
    "file string, offset long, record_type string, url string, headers map<string, string>,"
    " http_headers string, payload binary, payload_digest string, problem string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Extension headers that preserve page ids in an archive.
_PAGE_ID = "WARC-Page-ID"
_REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
_BYTES_AT_ONCE, _RECORDS_AT_ONCE = 4 << 20, 2048


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to WARC files in an empty folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response record, and the rest become revisit records that reference it and store
    no payload. Rows tied for the largest id are all responses, and null ids sort lowest. Null html
    becomes an empty payload, a null URL becomes `about:blank`, and invalid URL characters are
    percent-encoded. Other columns are not stored.

    Writes one archive per non-empty partition. Returns `file` and `n_records`.
    """
    folder = create_output_folder(pages.sparkSession, path)
    payload = encode_utf8("html")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit("about:blank"))
        .cast("binary")
        .alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    payload_groups = hashed_pages.filter(
        length("payload") >= min_revisit_bytes
    ).groupBy("content")
    original = F.max(struct("page_id", "url")).alias("original")
    payload_counts = payload_groups.agg(original, count("*").alias("n"))
    # Materialize so Spark knows the size and can broadcast it if small, avoiding a page shuffle.
    originals = materialize_with_cleanup(payload_counts.filter(col("n") > 1).drop("n"))
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    records = hashed_pages.join(originals, "content", "left").select(
        "page_id", "url", "payload", when(is_revisit, col("original")).alias("original")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_archive, folder, date, compression_level)
    return materialize_with_cleanup(
        map_batches(records, write_partition, "file string, n_records long")
    )


def read_warc(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Recursively read the `.warc.gz` files at `path`, returning one row per record.

    The columns are `file`, the `offset` of the record's gzip member, `record_type`, `url`, the WARC
    `headers` keyed by lowercase name, `http_headers`, the raw `payload`, and the declared
    `payload_digest` in hex. Lengths and digests are verified. In `strict` mode a corrupt record
    fails the read; otherwise it becomes a row with `problem` set, and reading continues.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return map_batches(
        reader.load(path).select("path"),
        partial(_read_archives, strict),
        _RECORDS_SCHEMA,
    )


def with_page_columns(records: DataFrame) -> DataFrame:
    """Add `page_id`, `payload_bytes` (full size) and `refers_to` from `write_warc` records."""
    content_length = regexp_extract("http_headers", r"(?im)^content-length: *(\d+)", 1)
    is_revisit = col("record_type") == "revisit"
    full_length = when(is_revisit, content_length.try_cast("long")).otherwise(
        length("payload")
    )
    return records.withColumns(
        {
            "page_id": col("headers")[_PAGE_ID.lower()].try_cast("long"),
            "payload_bytes": full_length,
            "refers_to": col("headers")[_REFERS_TO_PAGE_ID.lower()].try_cast("long"),
        }
    )


def _write_archive(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = task_file_name(".warc.gz")
    n_records = 0
    with open_atomic_writer(folder, file_name) as stream:
        for batch in chain([first_batch], batches):
            n_records += len(batch)
            for page in batch.to_pylist():
                stream.write(compress_record(*_build_page_record(page, date), level))
    yield [[f"{folder}/{file_name}"], [n_records]]


def _build_page_record(page: Mapping, date: str) -> tuple[dict, bytes]:
    payload = page["payload"]
    original = page["original"]
    digest = format_digest(hashlib.sha1(payload).digest())
    record_id, url = _get_record_id_and_url(page, digest, date)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        _PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADERS % len(payload)
    if not original:
        return headers, http_headers + payload
    original_id, original_url = _get_record_id_and_url(original, digest, date)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": date,
        _REFERS_TO_PAGE_ID: original["page_id"],
    }
    return headers | revisit_headers, http_headers


def _get_record_id_and_url(page: Mapping, digest: str, date: str) -> tuple[str, str]:
    """Return a page's record id and URL. Deterministic ids let other tasks reference the record."""
    url = quote(page["url"], safe=string.punctuation)
    record_uuid = uuid5(NAMESPACE_URL, f"{page['page_id']} {url} {digest} {date}")
    return f"<{record_uuid.urn}>", url


def _read_archives(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_reader(path) as file:
            for record in read_records(file):
                if record.problem and strict:
                    raise CorruptRecordError(
                        f"{path} at byte {record.offset}: {record.problem}"
                    )
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BYTES_AT_ONCE or len(rows) >= _RECORDS_AT_ONCE:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _record_to_row(path: str, record: Record) -> tuple:
    digest = parse_digest(record.headers.get("warc-payload-digest", ""))
    return (
        path,
        record.offset,
        record.headers.get("warc-type"),
        record.headers.get("warc-target-uri"),
        list(record.headers.items()),
        None if record.http_headers is None else record.http_headers.decode("latin-1"),
        record.payload,
        digest and digest[1].hex(),
        record.problem,
    )
