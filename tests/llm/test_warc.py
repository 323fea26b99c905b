"""Test WARC round trips, gzip compatibility and recovery from corruption. All pages here are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from gridclime.llm import queries
from gridclime.llm.warc import read_archives, write_archives
from gridclime.llm.warc_records import read_records
from gridclime.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

# A payload that looks like the end of its record and the start of another.
EDGE_CASE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def _write_archive(spark, output_dir, rows, **options) -> str:
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )
    write_archives(pages_df.coalesce(1), str(output_dir), **options)
    return str(output_dir)


def _record(block: bytes, *headers: str, length: int | None = None) -> bytes:
    lines = [
        "WARC/1.0",
        "warc-type: resource",
        *headers,
        f"Content-Length: {length or len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _read_archive(archive: bytes, chunk_size: int = 7) -> list[tuple]:
    chunks = (
        archive[start : start + chunk_size]
        for start in range(0, len(archive), chunk_size)
    )
    return [(record.payload, record.problem) for record in read_records(chunks)]


@pytest.mark.usefixtures("either_join_path")
def test_deduplicates_payloads_and_round_trips_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "http://a.example/é b\r\nX: y", EDGE_CASE_PAYLOAD),
        (9, None, EDGE_CASE_PAYLOAD),
        (9, None, EDGE_CASE_PAYLOAD),
        (None, "u", EDGE_CASE_PAYLOAD),
    ]
    rows += [(2, "u", None), (3, "u", ""), (4, "u", "alone")]
    records_df = read_archives(spark, _write_archive(spark, tmp_path / "new", rows))
    size = len(EDGE_CASE_PAYLOAD.encode())
    payload = EDGE_CASE_PAYLOAD.encode()
    expected = [
        (1, "http://a.example/%C3%A9%20b%0D%0AX:%20y", "revisit", 9, size, b"", None),
        *[(9, "about:blank", "response", None, size, payload, None)] * 2,
        (None, "u", "response", None, size, payload, None),
        (2, "u", "revisit", 3, 0, b"", None),
        (3, "u", "response", None, 0, b"", None),
        (4, "u", "response", None, 5, b"alone", None),
    ]
    columns = [
        "page_id",
        "url",
        "record_type",
        "refers_to_page",
        "payload_bytes",
        "payload",
        "problem",
    ]
    assert_same_rows(records_df.select(columns), expected)
    records_by_page = {row.page_id: row for row in records_df.collect()}
    assert (
        records_by_page[1].refers_to_record
        == records_by_page[9].record_id
        != records_by_page[1].record_id
    )


def test_archives_have_one_gzip_member_per_record_and_can_be_streamed(spark, tmp_path):
    rows = [(n, "u", f"page {n} " * (3_000_000 if n == 2 else 10)) for n in range(5)]
    archive_dir = _write_archive(
        spark, tmp_path / "new folder", rows, records_per_archive=3
    )
    files = sorted((tmp_path / "new folder").glob("*.warc.gz"))
    assert [
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files
    ] == [3, 2]

    streamed_rows = (
        read_archives(spark, archive_dir, whole_file_bytes=0)
        .toArrow()
        .sort_by("page_id")
        .to_pylist()
    )
    assert [row["payload"].decode() for row in streamed_rows] == [
        html for *_, html in rows
    ]
    for row in streamed_rows:
        member = zlib.decompressobj(31).decompress(
            files[row["page_id"] // 3].read_bytes()[row["offset"] :]
        )
        assert (
            member.count(b"WARC/1.1\r\n") == 1 and row["record_id"].encode() in member
        )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_archives(spark, _write_archive(spark, tmp_path / "new", [])).collect()
        == []
    )


def test_reader_validates_digests_and_content_length():
    # Deliberately corrupted records, surrounded by valid ones in the format other WARC writers produce.
    valid_record = _record(
        b"one", "WARC-Block-Digest:", f" SHA-256:{hashlib.sha256(b'one').hexdigest()}"
    )
    wrong_digest = base64.b32encode(hashlib.sha1(b"other").digest()).decode()
    records = [
        valid_record,
        _record(b"two", f"WARC-Block-Digest: sha1:{wrong_digest}"),
        _record(b"three", f"WARC-Payload-Digest: sha1:{wrong_digest}"),
        _record(b"four", length=2),
        b"no record",
        valid_record + valid_record,
    ]
    assert _read_archive(b"".join(map(gzip.compress, records))) == [
        (b"one", None),
        (b"two", "wrong block digest"),
        (b"three", "wrong payload digest"),
        (None, "wrong Content-Length"),
        (None, "not a WARC record"),
        *[(b"one", None)] * 2,
    ]


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_reader_recovers_after_corrupt_gzip_member(chunk):
    # Deliberate corruption: truncated members in the middle and at the end of the file, plus garbage bytes.
    valid_member = gzip.compress(_record(b"good"))
    large_member = gzip.compress(_record(random.Random(0).randbytes(40_000)))
    actual = _read_archive(
        valid_member
        + large_member[:20_000]
        + valid_member
        + b"junk\x1f\x8b" * 9
        + valid_member
        + large_member[:-1],
        chunk,
    )
    assert actual == [(b"good", None), (None, "damaged gzip member")] * 3


def test_archived_pages_query_returns_expected_digests_and_record_types(
    spark, small_dir
):
    pages = {
        row.page_id: row.html.encode()
        for row in queries.read_corpus_table(spark, small_dir, "pages").collect()
    }
    expected = []
    for page_id, payload in pages.items():
        canonical_id = max(other_id for other_id in pages if pages[other_id] == payload)
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert_same_rows(queries.archived_pages(spark, small_dir), expected)
