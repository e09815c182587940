"""Index the captures in a folder of WARC archives by URL key and timestamp, using an external merge sort.

Each archive is materialized as one sorted run. The runs are range-partitioned with a bounded number of
captures per partition, and each task merges its slice of every run with a loser tree. A partition boundary
may fall within a URL's history, so a hot key with a third of all captures is spread across many tasks.
"""

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when
from pyspark.sql.pandas.types import from_arrow_schema

from foldscan.llm.arrays import run_starts
from foldscan.llm.loser_tree import merge_runs
from foldscan.llm.warc import PAGE_ID, Record, read_archive_files, read_records
from foldscan.operators.groups import skew_safe_join, with_group_totals
from foldscan.storage import Scratch

# Readers rely on ordering by the first two columns. The rest are tiebreakers that give a total order.
SORT_KEY = ["url_key", "timestamp", "record_id", "archive", "offset"]

_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "record_id": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_record": pa.string(),
    }
)

_URL = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d+))?([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key that sorts a site's pages together: ``com,example)/a?x=1``.

    Case, scheme, user info, ``www``, default port, fragment, trailing slashes and parameter order are ignored.
    """
    scheme, host, port, path, query = _URL.match(url.lower()).groups("")
    reversed_host = ",".join(
        reversed(re.sub(r"^www\d*\.", "", host).strip(".").split("."))
    )
    port = "" if port in ("", _DEFAULT_PORTS.get(scheme)) else f":{port}"
    parameters = "&".join(sorted(filter(None, query.split("&"))))
    return f"{reversed_host}{port}){path.rstrip('/') or '/'}{'?' if parameters else ''}{parameters}"


def _parse_capture(archive: str, record: Record) -> tuple:
    """Parse a WARC record into an index row.

    For responses, compute the digest and size from the payload and validate any SHA-1 digest in the header.
    """
    fields, (http_headers, payload) = record.fields, record.http()
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    size = (
        int(http_headers["content-length"])
        if http_headers.get("content-length", "").isdecimal()
        else None
    )
    if fields["warc-type"] == "response":
        expected_digest = digest
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        size = len(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"the payload at byte {record.offset} of {archive} does not have its digest"
            )
    url = fields["warc-target-uri"]
    record_id = fields["warc-record-id"]
    page_id = fields.get(PAGE_ID.lower())
    key = (
        url_key(url),
        re.sub(r"\D", "", fields["warc-date"])[:14],
        record_id,
        archive,
        record.offset,
    )
    content = fields["warc-type"], digest, size, fields.get("warc-refers-to", record_id)
    return *key, record.length, url, page_id and int(page_id), *content


def _read_sorted_runs(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records = read_records(content.as_buffer())
            run = [
                _parse_capture(path, record)
                for record in records
                if record.fields["warc-type"] in ("response", "revisit")
            ]
            if run:
                run_batch = pa.record_batch(
                    list(map(list, zip(*sorted(run)))), _CAPTURE_SCHEMA
                )
                yield run_batch.append_column("place", pa.array(np.arange(len(run))))


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range partition, which arrives as concatenated slices of sorted runs, and renumber its rows."""
    if not (batches := list(batches)):
        return
    slices = pa.Table.from_batches(batches)
    keys = list(
        zip(
            *[slices[name].to_numpy().tolist() for name in SORT_KEY], range(len(slices))
        )
    )
    bounds = [*np.flatnonzero(run_starts(slices["archive"].to_numpy())), len(slices)]
    order = [
        key[-1]
        for key in merge_runs([keys[start:end] for start, end in pairwise(bounds)])
    ]
    merged = slices.drop_columns("place").take(order)
    yield from merged.append_column(
        "place", pa.array(np.arange(len(order)))
    ).to_batches()


def build_capture_index(
    spark: SparkSession, archive_dir: str, range_captures: int = 50_000
) -> DataFrame:
    """Return one row per response or revisit in the archives, with a 0-based ``ordinal`` in :data:`SORT_KEY` order.

    ``archive``, ``offset`` and ``length`` locate the record, and ``payload_record`` is the id of the record
    containing its payload. The 14-digit ``timestamp`` is UTC. Each task merges about ``range_captures``
    captures. Duplicate records are retained, and a directory with no records gives an empty DataFrame.
    """
    schema = from_arrow_schema(_CAPTURE_SCHEMA).add("place", "long")
    with Scratch() as scratch:
        runs = scratch.table(
            read_archive_files(spark, archive_dir).mapInArrow(_read_sorted_runs, schema)
        )
        partitioned = runs.repartitionByRange(
            max(math.ceil(runs.count() / range_captures), 1), *SORT_KEY
        )
        # Shuffles do not preserve order. Restore each slice's order by its position in the run to avoid comparing URLs.
        merged = partitioned.sortWithinPartitions("archive", "place").mapInArrow(
            _merge_slices, schema
        )
        shards = scratch.result(merged.withColumn("shard", spark_partition_id()))
    shard_offset = F.sum(count("*")).over(Window.orderBy("shard")) - count("*")
    with_offsets = skew_safe_join(
        shards, shards.groupBy("shard").agg(shard_offset.alias("before")), ["shard"]
    )
    return with_offsets.select(
        (col("before") + col("place")).alias("ordinal"), *_CAPTURE_SCHEMA.names
    )


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add history columns per URL key to the output of :func:`build_capture_index`.

    Adds a 1-based ``capture_number``, the total ``n_captures``, and whether the payload ``changed`` since
    the previous capture (null for the first). For revisits, ``refers_to`` is the ``page_id`` of the
    original response, or null if that response is not in the index.
    """
    url_aggs = F.min("ordinal").alias("first_ordinal"), count("*").alias("n_captures")
    previous = index.select(col("ordinal") + 1, "url_key", "payload_digest").toDF(
        "ordinal", "url_key", "before"
    )
    responses = (
        index.where("record_type = 'response'")
        .groupBy("payload_record")
        .agg(F.max("page_id").alias("holder"))
    )
    histories = with_group_totals(index, ["url_key"], *url_aggs).join(
        previous, ["ordinal", "url_key"], "left"
    )
    return skew_safe_join(histories, responses, ["payload_record"], "left").select(
        *index.columns,
        (col("ordinal") - col("first_ordinal") + 1).alias("capture_number"),
        "n_captures",
        (col("payload_digest") != col("before")).alias("changed"),
        when(col("record_type") == "revisit", col("holder")).alias("refers_to"),
    )
