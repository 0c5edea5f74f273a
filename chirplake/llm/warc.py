"""Write pages as WARC web archives and read them back, recovering from corrupt records."""

import io
import logging
import time
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake.llm import warc_records
from chirplake.llm.frames import join_lookup
from chirplake.llm.tasks import map_rows, sanitise_text
from chirplake.operators.groups import broadcast_if_small
from chirplake.sources import folders
from chirplake.workspace import Workspace, temporary_workspace

log = logging.getLogger(__name__)

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
ENTRY_SCHEMA = (
    "file string, offset long, length long, damage string, record_type string, record_id string, url string, "
    "headers map<string, string>, http_head string, payload binary"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 2**22


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime | None = None, level: int = 1
) -> None:
    """Write one gzipped record per (page_id, url, html) row to .warc.gz files in the new directory `path`.

    Identical html of at least 100 bytes is deduplicated: the lowest page_id becomes a response record and the rest
    become revisit records with no payload. The id is stored in the Page-ID header. Null html is written as empty, a
    null url as about:blank, and a null page_id sorts last. Duplicate rows produce duplicate records, other columns
    are ignored, and empty input produces a directory with no records.
    """
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        sanitise_text(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    hashed_pages = hashed_pages.withColumn(
        "name", F.unhex(F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256))
    )
    date = time.strftime(
        "%Y-%m-%dT%H:%M:%SZ", (captured_at or datetime.now(UTC)).utctimetuple()
    )

    def encode_members(captures: Iterator[tuple]) -> Iterator[tuple]:
        for capture in captures:
            yield (
                warc_records.gzip_member(_encode_page_record(date, *capture), level),
            )

    with temporary_workspace(pages.sparkSession, "warc") as workspace:
        captures = hashed_pages.join(
            broadcast_if_small(_find_revisits(hashed_pages, workspace)), "name", "left"
        )
        captures = captures.select(
            "name", "original", "page_id", "url", "digest", "payload"
        )
        _write_gzip_members(map_rows(captures, encode_members, "member binary"), path)


def read_archives(
    spark: SparkSession,
    path: str,
    streamed: bool | None = None,
    max_record_bytes: int = 2**28,
) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into one row per valid record or corrupt byte range.

    Every row has a file, byte offset and byte length. Corrupt ranges are logged and give the reason in `damage`;
    records have record_type, record_id, url, headers, http_head and payload. A record or gzip member larger than
    `max_record_bytes` uncompressed is reported as corrupt. Empty files and directories produce no rows.

    With `streamed`, the default on mounted storage, files are read a few megabytes at a time through Arrow's
    filesystems. Otherwise Spark reads them, which works on any storage it supports but loads each file into memory.
    """
    if streamed is None:
        streamed = folders.qualify_path(spark, path).startswith("file:")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )

    def scan_files(file_rows: Iterator[tuple]) -> Iterator[tuple]:
        for uri, content in file_rows:
            with _open(uri) if streamed else io.BytesIO(content) as file:
                yield from (
                    _entry_to_row(uri, entry)
                    for entry in warc_records.scan(file, max_record_bytes)
                )

    return map_rows(
        files.select("path", F.lit(b"") if streamed else "content"),
        scan_files,
        ENTRY_SCHEMA,
    )


def ingest_archives(
    spark: SparkSession, path: str, target: str
) -> tuple[DataFrame, DataFrame]:
    """Load archives in one pass into a new Parquet table at `target`; return its records and quarantined ranges."""
    entries = read_archives(spark, path).withColumn(
        "quarantined", F.col("damage").isNotNull()
    )
    entries.write.partitionBy("quarantined").parquet(target)
    stored = spark.read.schema(entries.schema).parquet(target)
    records = stored.filter("NOT quarantined").drop("quarantined", "damage")
    return records, stored.filter("quarantined").select(
        "file", "offset", "length", "damage"
    )


def resolve_revisits(
    records: DataFrame, attributes: Column, workspace: Workspace
) -> DataFrame:
    """Return each record's page_id and record_type, with the `attributes` of the response that holds its payload.

    `attributes` should be a narrow struct. It is returned as `facts`, which is null if a revisit's response is missing.
    """
    is_revisit = F.col("record_type") == "revisit"
    metadata = records.select(
        page_id(),
        "record_type",
        F.when(is_revisit, F.col("headers")["warc-refers-to"])
        .otherwise(F.col("record_id"))
        .alias("response"),
        F.when(~is_revisit, attributes).alias("facts"),
    )
    metadata = workspace.store(metadata)
    responses = metadata.groupBy("response").agg(
        F.count_if(is_revisit).alias("revisits"), F.min("facts").alias("facts")
    )
    revisited = workspace.store(responses.filter("revisits > 0"))
    resolved = join_lookup(
        metadata.filter(is_revisit).drop("facts"),
        revisited,
        "response",
        count="revisits",
    ).drop("revisits")
    return metadata.filter(~is_revisit).unionByName(resolved).drop("response")


def page_id() -> Column:
    """Extract the page id from the Page-ID header written by `write_archives`."""
    return F.col("headers")["page-id"].try_cast("long").alias("page_id")


def _find_revisits(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each revisit's record hash (`name`) to that of its `original`, comparing only payload digests."""
    digests = pages.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).select(
        "digest", "page_id", "name"
    )
    digests = workspace.store(digests)
    original_hash = F.min(F.struct(F.col("page_id").isNull(), "page_id", "name"))[
        "name"
    ]
    digest_groups = digests.groupBy("digest").agg(
        F.count("*").alias("pages"), original_hash.alias("original")
    )
    duplicates = join_lookup(
        digests,
        workspace.store(digest_groups.filter("pages > 1")),
        "digest",
        "inner",
        count="pages",
    )
    return workspace.store(
        duplicates.filter("name <> original").select("name", "original").distinct()
    )


def _encode_page_record(
    date: str,
    record_hash: bytes,
    original_hash: bytes | None,
    source_page_id: int | None,
    url: str,
    digest: str,
    payload: bytes,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original_hash else "response",
        "WARC-Record-ID": _record_id(record_hash),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation),
        "WARC-Refers-To": original_hash and _record_id(original_hash),
        "WARC-Profile": original_hash and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": source_page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_records.encode_record(
        headers, _HTTP_HEAD % len(payload) + (b"" if original_hash else payload)
    )


def _record_id(record_hash: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_hash[:16], version=4).urn}>"


def _write_gzip_members(members: DataFrame, path: str) -> None:
    """Write concatenated gzip members with Spark's text writer, which commits each task's files exactly once.

    The writer appends a separator to every row. A member ends with its uncompressed size, whose last byte is zero
    below 16 MB, so that byte is stripped and restored by a NUL separator. A larger member is padded with an empty
    member so that it also ends in zero.
    """
    member = F.col("member")
    empty_member = F.lit(warc_records.gzip_member(b"", 0))
    padded = F.when(F.substr(member, F.lit(-1)) == F.lit(b"\0"), member).otherwise(
        F.concat(member, empty_member)
    )
    rows = members.select(
        F.substr(padded, F.lit(1), F.octet_length(padded) - 1).cast("string")
    )
    rows.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, compression="none", lineSep="\0"
    )

    filesystem, folder = folders.resolve_path(members.sparkSession, path)
    for name in folders.list_entry_names(members.sparkSession, path):
        archive = folder.suffix(f"/{name.removesuffix('.txt')}.warc.gz")
        if name.endswith(".txt") and not filesystem.rename(
            folder.suffix(f"/{name}"), archive
        ):
            raise OSError(f"Could not create {archive.toString()}.")


def _open(uri: str) -> BinaryIO:
    scheme, _, location = uri.partition(":")
    filesystem, path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _entry_to_row(file: str, entry: warc_records.Entry) -> tuple:
    if entry.record is None:
        log.warning(
            "Quarantined %d bytes at offset %d of %s: %s",
            entry.length,
            entry.offset,
            file,
            entry.damage,
        )
        return file, entry.offset, entry.length, entry.damage, *[None] * 6
    headers, (http_head, payload) = entry.record.headers, entry.record.split()
    header_values = (
        headers["warc-type"],
        headers["warc-record-id"],
        headers.get("warc-target-uri"),
    )
    return (
        file,
        entry.offset,
        entry.length,
        None,
        *header_values,
        headers,
        http_head and http_head.decode("latin-1"),
        payload,
    )
