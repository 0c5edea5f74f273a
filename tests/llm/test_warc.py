"""All pages here, and all damage done to their archives, are made up for the tests."""

import base64
import gzip
import hashlib
import io
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chirplake.llm import warc
from chirplake.llm.warc_records import encode_record, gzip_member, scan
from tests.compare import assert_rows
from tests.llm.corpus import prose

BASE_HEADERS = {"WARC-Type": "resource", "WARC-Date": "2024-01-15T12:00:00Z"}


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_serialized_records(compressed, count=5):
    records = [
        encode_record(BASE_HEADERS | {"WARC-Record-ID": n}, prose(n, 60).encode())
        for n in range(count)
    ]
    return [gzip_member(record, 6) for record in records] if compressed else records


def scan_records(data, max_record_bytes=2**20):
    """Return each entry's record ID or corruption reason, asserting that the entries cover `data` exactly."""
    entries = list(scan(io.BytesIO(data), max_record_bytes))
    assert [*(entry.offset for entry in entries), len(data)] == [
        0,
        *accumulate(entry.length for entry in entries),
    ]
    return [entry.damage or entry.record.headers["warc-record-id"] for entry in entries]


@pytest.mark.parametrize("streamed", [True, False])
def test_pages_round_trip_through_standard_gzip_files(
    spark, workspace, tmp_path, as_if_large, streamed
):
    shared_html = "é" * 50
    nested_warc = make_serialized_records(False)[0].decode()
    large_html = "x" * 2**24
    rows = [(n, f"http://a.example/{n}", shared_html) for n in range(9, 29)] + [
        (None, "http://a.example/", shared_html)
    ]
    rows += [
        (1, None, None),
        (2, "http://a.example/\r\nWARC-Type: é", ""),
        (3, "u", "s" * 99),
        (4, "u", "s" * 99),
    ]
    rows += [(5, "u", nested_warc), (5, "u", nested_warc), (6, "u", large_html)]
    archive_dir = tmp_path / "the 100% crawl"
    warc.write_archives(
        create_pages_df(spark, rows).withColumn("digest", F.lit(1)), str(archive_dir)
    )

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC-Payload-Digest") == len(rows)
        and decompressed.count(shared_html.encode()) == 1
    )
    payload_metadata = F.struct(warc.page_id(), F.md5("payload").alias("md5"))
    resolved = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir), streamed),
        payload_metadata,
        workspace,
    )
    expected = []
    for n, _, html in rows:
        type_and_original_id = (
            ("revisit", 9) if html == shared_html and n != 9 else ("response", n)
        )
        expected.append(
            (n, *type_and_original_id, hashlib.md5((html or "").encode()).hexdigest())
        )
    assert_rows(resolved.select("page_id", "record_type", "facts.*"), expected)


@pytest.mark.parametrize("compressed", [True, False])
@settings(deadline=None, max_examples=300)
@given(
    start=st.integers(0, 700), length=st.integers(0, 700), junk=st.binary(max_size=20)
)
def test_corrupt_record_does_not_affect_other_records(compressed, start, length, junk):
    records = make_serialized_records(compressed)
    records[2] = records[2][:start] + junk + records[2][start + length :]
    result = scan_records(b"".join(records))
    assert result[:2] == ["0", "1"] and result[-2:] == ["3", "4"]


def test_each_validation_reports_its_corruption_reason():
    uncompressed = make_serialized_records(False)
    compressed = make_serialized_records(True)
    corrupt_records = {
        "no version line": bytes(16_380),
        "digest does not match": uncompressed[1].replace(b"ka", b"KA"),
        "record does not end where it should": uncompressed[1].replace(
            b"Content-Length: ", b"Content-Length: 9"
        ),
        "required header is missing or unreadable": uncompressed[1].replace(
            b"WARC-Date", b"Wrong"
        ),
        "header line is malformed": uncompressed[1][:25],
        "gzip member is corrupt": compressed[1][:-8] + bytes(8),
        "record is too large": gzip_member(bytes(2**21), 9),
    }
    for reason, data in corrupt_records.items():
        assert scan_records(compressed[0] + data + uncompressed[2] + compressed[3]) == [
            "0",
            reason,
            "2",
            "3",
        ]
    assert scan_records(compressed[0] + compressed[1][:-1]) == [
        "0",
        "gzip member is cut off",
    ]
    assert scan_records(b"") == []


def test_parses_format_variants_from_other_warc_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: a\r\n b\r\nWARC-Date: 2024\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
        % digest
    )
    assert scan_records(record + record.replace(b"body", b"bodY")) == [
        "a b",
        "digest does not match",
    ]
    assert len(list(scan(io.BytesIO(gzip.compress(record * 3)), 2**20))) == 3


def test_ingestion_stores_valid_records_and_quarantines_corrupt_ranges(spark, tmp_path):
    first, second, third = make_serialized_records(True, 3)
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(first + second[:50] + third)
    records, corrupt_ranges = warc.ingest_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_rows(
        records.select("record_id", "payload"),
        [(str(n), prose(n, 60).encode()) for n in (0, 2)],
    )
    assert_rows(corrupt_ranges.select("offset", "length"), [(len(first), 50)])


def test_empty_input(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), str(tmp_path / "crawl"))
    assert warc.read_archives(spark, str(tmp_path / "crawl")).collect() == []
