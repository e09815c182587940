"""Reader and writer for WARC 1.1 archives (ISO 28500), with payload deduplication.

Each record is a separate gzip member, which allows random access from an offset index.
"""

import base64
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha1,
    struct,
    timestamp_add,
    translate,
    unix_seconds,
    when,
)

from foldscan.llm.corpus import split_batches, text_or_empty
from foldscan.operators.groups import skew_safe_join
from foldscan.storage import list_directory, rename

EXTENSION = ".warc.gz"

# Standard profile for a revisit record whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension header that stores the page id.
PAGE_ID = "WARC-Page-ID"

_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A WARC record with its compressed offset and length, headers keyed by lowercase name, and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Parse the content block as an HTTP response and return its headers and payload."""
        return _split_message(self.block)


def _encode_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    lines = [
        start_line,
        *[f"{name}: {value}" for name, value in headers.items() if value is not None],
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _encode_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    return zlib.compress(
        _encode_message(
            "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
        ),
        4,
        _GZIP,
    )


def _capture_identifiers(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, target URI and date. The id is content-derived, so it is stable across retries."""
    target_uri = re.sub(
        r"[\x00-\x20\x7F]",
        lambda match: quote(match[0]),
        capture["url"] or "about:blank",
    )
    uuid_name = f"{capture['page_id']} {capture['date']} {digest} {target_uri}"
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        target_uri,
        capture["date"],
    )


def _encode_page_record(page: dict) -> bytes:
    digest = "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()
    is_revisit = page["original"] not in (None, page["capture"])
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
                _capture_identifiers(page["capture"], digest),
            )
        ),
        "WARC-Payload-Digest": digest,
        PAGE_ID: page["capture"]["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            **dict(zip(header_names, _capture_identifiers(page["original"], digest))),
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    return _encode_gzip_member(
        warc_headers,
        _encode_message(
            "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else page["payload"]
        ),
    )


def _batch_into_archives(
    members: Iterator[bytes], archive_bytes: int
) -> Iterator[bytes]:
    """Concatenate gzip members into archives, ensuring each ends in a zero byte (members under 16 MiB already do)."""
    for first_member in members:
        archive = bytearray(first_member)
        while len(archive) < archive_bytes and (member := next(members, None)):
            archive += member
        yield bytes(
            archive + zlib.compress(b"", wbits=_GZIP) if archive[-1] else archive
        )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: Column | datetime = datetime.fromtimestamp(0, timezone.utc),
    min_shared_bytes: int = 0,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to archives in a new directory.

    Identical payloads of at least ``min_shared_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes a response record, and the rest become revisit records that refer to it.
    ``fetched_at`` is a timestamp column or a constant for all rows. The writer rolls over to a new
    archive once the current one reaches ``archive_bytes``.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, a null timestamp becomes the
    Unix epoch, and null ids sort first. Ties are broken by latest timestamp, then greatest URL. Identical
    rows produce identical records. Long pages are not truncated, and other columns are ignored. Empty
    input produces a directory with no records.
    """
    timestamp = lit(fetched_at).cast("timestamp")
    utc_timestamp = timestamp_add(
        "SECOND",
        coalesce(unix_seconds(timestamp), lit(0)),
        lit("1970").cast("timestamp_ntz"),
    )
    date = concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
        "date"
    )
    capture = struct(col("page_id").cast("long").alias("page_id"), date, "url")
    payload = text_or_empty("html")
    captures = pages.select(capture, sha1(payload), payload.cast("binary")).toDF(
        "capture", "digest", "payload"
    )
    digest_groups = captures.filter(F.length("payload") >= min_shared_bytes).groupBy(
        "digest"
    )
    originals = digest_groups.agg(
        when(count("*") > 1, F.max("capture")).alias("original")
    ).dropna()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page_record(page)
            for batch in split_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for archive in _batch_into_archives(members, archive_bytes):
            yield pa.record_batch({"line": pa.array([archive[:-1]], pa.binary())})

    # Write each archive as one line, with its trailing zero byte as the line separator. Spark's text writer
    # preserves raw bytes, supports every file system, and commits only the output of successful task attempts.
    lines = skew_safe_join(captures, originals, ["digest"], "left").mapInArrow(
        encode_partition, "line binary"
    )
    lines.select(col("line").cast("string")).write.options(
        lineSep="\0", maxRecordsPerFile=1
    ).text(output_dir)
    for name in list_directory(pages.sparkSession, output_dir):
        if name.endswith(".txt"):
            rename(
                pages.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{EXTENSION}",
            )


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``path`` and ``content`` of each archive in a directory."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(input_dir)
    )
    return files.select("path", "content")


def read_records(archive: bytes) -> Iterator[Record]:
    """Yield the records in an archive or in an indexed byte range of one. Raise ``ValueError`` on corrupt data."""
    view, end = memoryview(archive), 0
    while (offset := end) < len(view):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        try:
            while not decompressor.eof and end < len(view):
                chunks.append(decompressor.decompress(view[end : end + _READ_BYTES]))
                end = min(end + _READ_BYTES, len(view)) - len(decompressor.unused_data)
        except zlib.error as error:
            raise ValueError(
                f"the record at byte {offset} is damaged: {error}"
            ) from error
        message = b"".join(chunks)
        if decompressor.eof and not message:
            continue
        headers, body = _split_message(message)
        content_length = len(body) - len(_BLANK_LINE)
        if not (
            decompressor.eof
            and message.startswith(b"WARC/")
            and headers.get("content-length") == str(content_length)
        ):
            raise ValueError(f"no whole WARC record starts at byte {offset}")
        yield Record(offset, end - offset, headers, body[:content_length])
