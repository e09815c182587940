"""Builders for small test inputs. All members, hosts, addresses and cookies in the tests are synthetic."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

HTTP = "p-http_access-json-1"
SYSLOG = "p-syslog-json-1"
API = "p-api_access-json-1"
TERM_TYPES = ("skills", "locations", "companies")

# Monday, 2026-01-05, at midnight UTC.
MONDAY_MS = 1_767_571_200_000
MINUTE_MS = 60_000
DAY_MS = 86_400_000

CELL_SCHEMA = pa.schema(
    {
        "rowkey": pa.string(),
        "family": pa.string(),
        "qualifier": pa.string(),
        "cell_ts": pa.int64(),
        "payload": pa.binary(),
    }
)
TERM_FILE_SCHEMA = pa.schema({"id": pa.string(), "term": pa.string()})
TERM_SCHEMA = TERM_FILE_SCHEMA.append(pa.field("type", pa.string()))
EDIT_SCHEMA = pa.schema(
    {
        "edit_id": pa.int64(),
        "edited_at": pa.timestamp("us"),
        "term_type": pa.string(),
        "id": pa.string(),
        "term": pa.string(),
        "op": pa.string(),
    }
)


def make_row_key(
    event_id: str,
    timestamp_ms: int | str = MONDAY_MS,
    host: str = "web",
    prefix: str = "front-httpd",
    salt="1",
) -> str:
    return f"{salt}-{prefix}-{timestamp_ms}-{host}-{event_id}"


def make_cell(
    rowkey: str,
    payload,
    qualifier: str = SYSLOG,
    cell_ts: int = MONDAY_MS,
    family: str = "system",
) -> tuple:
    """Build a row for one cell version. The payload may be bytes, text or a dict, which is serialized as JSON."""
    serialized = json.dumps(payload) if isinstance(payload, dict) else payload
    return (
        rowkey,
        family,
        qualifier,
        cell_ts,
        serialized.encode() if isinstance(serialized, str) else serialized,
    )


def make_syslog_payload(message: str | None = "ok", severity: int | str = 6) -> dict:
    return {"facility": "1", "severity": severity, "message": message}


def make_http_payload(
    path="/",
    session=None,
    token=None,
    status="200",
    query="",
    referer="-",
    forwarded=None,
    **extra_fields,
) -> dict:
    headers = {
        "Referer": referer,
        "X-Forwarded-For": forwarded,
        "Cookie": {"JSESSIONID": session, "rememberMe": token},
    }
    response = {
        "status": status,
        "duration": extra_fields.pop("duration", "10"),
        "size": extra_fields.pop("size", "5"),
    }
    return {
        "request": {"path": path, "query": query, "headers": headers},
        "response": response,
        **extra_fields,
    }


def timestamp_at_minute(minute: int) -> datetime.datetime:
    return datetime.datetime(2026, 1, 5) + datetime.timedelta(minutes=minute)


def make_edit(
    edit_id: int, minute: int, member_id, term, op="add", term_type="skills"
) -> tuple:
    return edit_id, timestamp_at_minute(minute), term_type, member_id, term, op


def table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def create_integer_df(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    """Create a DataFrame whose columns are all 64-bit integers."""
    return create_df(spark, rows, pa.schema(dict.fromkeys(columns, pa.int64())))


def create_skills_df(spark: SparkSession, *terms: str | None) -> DataFrame:
    """Create a DataFrame of terms with type ``skills``, each with a distinct member ID."""
    return create_df(
        spark,
        [(str(member_id), term, "skills") for member_id, term in enumerate(terms)],
        TERM_SCHEMA,
    )


def write_file(path: Path, rows: Iterable[tuple], schema: pa.Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema), path)
    return str(path)
