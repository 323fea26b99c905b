"""Write web pages to WARC archives with payload deduplication, and read archives into DataFrames.

Archives are written with Spark's built-in file writer, so any storage backend works and task retries leave no
partial files. Each archive is read sequentially by a single task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridclime.llm.frames import SLICE_SIZE, bounded_batches
from gridclime.llm.warc_records import (
    Record,
    serialize_record,
    compute_digest,
    gzip_member,
    read_records,
    parse_long,
)
from gridclime.operators.joins import skew_aware_join
from gridclime.session import register_pickle_by_value, materialize_parquet
from gridclime.storage.files import change_suffix

RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, url string, date string, page_id long, "
    "refers_to_record string, refers_to_page long, payload_digest string, payload_bytes long, payload binary, "
    "problem string"
)

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_CHUNK_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    records_per_archive: int = 10_000,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `*.warc.gz` files in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads, all rows with the
    largest id become response records; the rest become revisit records that refer to it. A page with a null id is
    always a response, and a null URL is written as `about:blank`. Other columns are ignored. Empty input produces
    an archive with no records.
    """
    register_pickle_by_value()
    html = coalesce("html", lit(""))
    pages = pages.select("page_id", "url", html.cast("binary").alias("payload"))
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    payload_groups = pages.groupBy("content").agg(
        F.max("page_id").alias("original_id"), count("page_id").alias("pages")
    )
    pages = skew_aware_join(
        pages,
        materialize_parquet(payload_groups.where("pages > 1").drop("pages")),
        ["content"],
        "left",
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = pages.mapInArrow(
        partial(_serialize_pages, date), "value binary"
    ).select(col("value").cast("string"))
    records_df.write.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, compression="none", lineSep="\0"
    )
    change_suffix(pages.sparkSession, output_dir, ".txt", _SUFFIX)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    payloads: bool = True,
    whole_file_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the `*.warc.gz` files under a directory into one `RECORD_SCHEMA` row per record.

    Digests are verified, and `problem` is null for valid records. A corrupt byte range produces one row with only
    `archive`, `offset` and `problem` set, and reading resumes after it. `payload_digest` and `payload_bytes` describe
    the full payload, even for revisit records, whose own `payload` is empty. If `payloads` is False, `payload` is null.

    Spark loads files of up to `whole_file_bytes` into memory. Larger files are streamed through Arrow's file
    systems, so memory usage does not depend on their size.
    """
    register_pickle_by_value()
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    is_small = col("length") <= whole_file_bytes
    large_files = files.where(~is_small).select("path", lit(None).cast("binary"))
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read_batches = partial(_read_record_batches, to_arrow_schema(schema), payloads)
    return (
        files.where(is_small)
        .select("path", "content")
        .union(large_files)
        .mapInArrow(read_batches, schema)
    )


def _serialize_pages(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in bounded_batches(batches, "payload"):
        members = (_build_page_record(date, **page) for page in pages.to_pylist())
        yield pa.record_batch(
            {"value": pa.array(map(_strip_trailing_zero, members), pa.binary())}
        )


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark's text writer adds back as the line separator.

    The last byte is the most significant byte of the uncompressed size, so it is zero below 16 MB. For larger
    members, an empty member is appended first.
    """
    return (member if member[-1] == 0 else member + gzip_member(b""))[:-1]


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original_id: int | None,
) -> bytes:
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, content),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARACTERS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, content),
            "WARC-Refers-To-Page-ID": original_id,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize_record(
        headers, http_header.encode() + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, content: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{content.hex()}').urn}>"


def _read_record_batches(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            with _open_archive(path, content) as stream:
                for record in read_records(
                    iter(partial(stream.read, _CHUNK_BYTES), b"")
                ):
                    rows.append(_row(path, record, payloads))
                    if (
                        batch_bytes := batch_bytes
                        + len(record.payload or b"")
                        + len(path)
                    ) >= SLICE_SIZE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _open_archive(path: str, content: pa.Scalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, file_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), "/:@")
    )
    return file_system.open_input_stream(file_path, compression=None)


def _row(path: str, record: Record, payloads: bool) -> dict:
    headers = record.headers
    payload_bytes = None if record.payload is None else len(record.payload)
    is_revisit = headers.get("warc-type") == "revisit"
    return {
        "archive": path,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": parse_long(headers.get("warc-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to_page": parse_long(headers.get("warc-refers-to-page-id")),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": (
            parse_long(record.http_headers.get("content-length"))
            if is_revisit
            else payload_bytes
        ),
        "payload": record.payload if payloads else None,
        "problem": record.problem,
    }
