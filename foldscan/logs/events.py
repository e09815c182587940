"""Parse stored cells into log events.

An event is the latest version of a log cell, provided that its row key is well formed and its
payload can be parsed. There is no fallback to an older version if the latest is malformed. Payloads
are parsed before versions are deduplicated, so only the required fields are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
    year,
)

from foldscan.functions.columns import select_case
from foldscan.functions.keys import (
    ROWKEY_SEGMENTS,
    event_millis,
    is_event_key,
    is_qualifier,
    is_rowkey,
    is_versioned_qualifier,
    qualifier_segment,
    rowkey_segment,
)
from foldscan.functions.payloads import payload_text
from foldscan.functions.text import non_empty, tab_separated
from foldscan.functions.times import calendar_date
from foldscan.logs.formats import (
    ARCHIVED_FORMATS,
    HTTP_ACCESS,
    LogFormat,
    get_qualifiers,
)
from foldscan.operators.groups import latest_per_key
from foldscan.operators.rows import with_column_once
from foldscan.sources.event_store import filter_log_cells

CELL_KEY_COLUMNS = ("rowkey", "qualifier")

# The store only contains production logs, so every event header uses this environment.
ENVIRONMENT = "production"

# The ``reason`` for a cell with an empty payload, which is neither an event nor a reject.
EMPTY = "empty"
REJECT_REASONS = (
    "bad_rowkey",
    "bad_qualifier",
    "unregistered_type",
    "bad_timestamp",
    "bad_version",
    "unscanned_column",
    "bad_json",
)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate log cells, keeping the version with the highest ``cell_ts``."""
    return latest_per_key(versions, CELL_KEY_COLUMNS, "cell_ts")


def parse_cell_attributes(cells: DataFrame) -> DataFrame:
    """Return row key segments, qualifier segments and payload as strings for cells with a valid row key."""
    return cells.filter(is_rowkey()).select(
        *[rowkey_segment(name).alias(name) for name in ROWKEY_SEGMENTS],
        *[
            qualifier_segment(name).alias(name)
            for name in ("type", "format", "version")
        ],
        payload_text(col("payload")).alias("payload"),
    )


def with_envelope(cells: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the header columns common to all formats. Event time comes from the row key, never the payload."""
    header_columns = {
        "h_environment": lit(ENVIRONMENT),
        "h_type": qualifier_segment("type"),
        "h_version": qualifier_segment("version").try_cast("int"),
        "h_timestamp": event_millis(),
        "h_id": rowkey_segment("id"),
    }
    date = calendar_date(col("h_timestamp"), zone)
    return cells.withColumns(header_columns).withColumns(
        {"h_year": year(date), "h_yearmonthday": date.cast("string")}
    )


def extract_envelopes(cells: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return headers for log cells with a valid key and qualifier whose latest payload is non-empty."""
    versions = (
        filter_log_cells(cells)
        .filter(is_event_key() & is_versioned_qualifier())
        .select(
            *CELL_KEY_COLUMNS, "cell_ts", (octet_length("payload") > 0).alias("filled")
        )
    )
    return with_envelope(
        get_latest_versions(versions).filter("filled").select(*CELL_KEY_COLUMNS), zone
    )


def _with_texts(
    cells: DataFrame, formats: Sequence[LogFormat]
) -> tuple[DataFrame, dict[str, LogFormat]]:
    """Add a text column per format, null for other formats' cells. Also return the column-to-format mapping."""
    formats_by_column = {
        f"_text_{index}": log_format for index, log_format in enumerate(formats)
    }
    qualifier = col("qualifier")
    payload = col("payload")
    texts = {
        name: when(qualifier == fmt.qualifier, fmt.text(payload))
        for name, fmt in formats_by_column.items()
    }
    return cells.withColumns(texts), formats_by_column


def with_values(cells: DataFrame, formats: Sequence[LogFormat]) -> DataFrame:
    """Add ``values``, a string array of the fields in each cell's format, or null if no format can parse it."""
    cells, formats_by_column = _with_texts(cells, formats)
    values_by_qualifier = {
        fmt.qualifier: fmt.values(text) for text, fmt in formats_by_column.items()
    }
    return with_column_once(
        cells, "values", select_case(col("qualifier"), values_by_qualifier)
    ).drop(*formats_by_column)


def current_events(
    cells: DataFrame, formats: Sequence[LogFormat] = ARCHIVED_FORMATS
) -> DataFrame:
    """Return events in the given formats with their ``values``, for jobs that do not track rejects."""
    versions = with_values(
        filter_log_cells(cells, get_qualifiers(formats)).filter(is_event_key()), formats
    )
    return get_latest_versions(versions.drop("payload")).filter(isnotnull("values"))


def decode(
    cells: DataFrame, formats: Sequence[LogFormat] = ARCHIVED_FORMATS
) -> DataFrame:
    """Parse and validate log cells for all formats in a single pass.

    Valid events have ``values`` and a null ``reason``. All other cells retain their payload, with
    ``reason`` set to ``EMPTY`` or the first matching entry in ``REJECT_REASONS``.
    """
    checks = {
        "bad_rowkey": is_rowkey(),
        "bad_qualifier": is_qualifier(),
        "unregistered_type": qualifier_segment("type").isin(
            [log_format.type for log_format in formats]
        ),
        "bad_timestamp": is_event_key(),
        "bad_version": is_versioned_qualifier(),
        "unscanned_column": col("qualifier").isin(get_qualifiers(formats)),
        "bad_json": isnotnull("values"),
    }
    is_event = checks["bad_json"] & checks["bad_timestamp"]
    reason = when(is_event, None).when(octet_length("payload") == 0, EMPTY)
    for name in REJECT_REASONS:
        reason = reason.when(~checks[name], name)
    return (
        with_values(cells, formats)
        .withColumn("reason", reason)
        .withColumn("payload", when(isnotnull("reason"), col("payload")))
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded cells that are valid events."""
    return decoded.filter(isnull("reason"))


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the non-empty decoded cells that failed validation."""
    return decoded.filter(col("reason") != EMPTY).drop("values")


def find_rejects(
    cells: DataFrame, formats: Sequence[LogFormat] = ARCHIVED_FORMATS
) -> DataFrame:
    """Return the latest cell versions that a migration would reject, without shuffling valid cells' contents."""
    return filter_rejected(
        get_latest_versions(decode(filter_log_cells(cells), formats).drop("values"))
    )


def event_line(values: Column | str = "values") -> Column:
    """Format an event as a tab-separated archive line of ID, timestamp and values. Requires the envelope."""
    return tab_separated(
        concat(array("h_id", col("h_timestamp").cast("string")), values)
    ).alias("line")


def _by_record_column(formats: Sequence[LogFormat]) -> dict[str, LogFormat]:
    return {f"record_{index}": log_format for index, log_format in enumerate(formats)}


def _parse_records(cells: DataFrame, formats: Sequence[LogFormat]) -> DataFrame:
    """Parse every version with a valid event key into one record column per format. At most one is non-null."""
    versions, text_columns = _with_texts(
        filter_log_cells(cells, get_qualifiers(formats)).filter(is_event_key()), formats
    )
    for text, (name, log_format) in zip(
        text_columns, _by_record_column(formats).items()
    ):
        versions = with_column_once(
            versions, name, when(isnotnull(text), log_format.record(text))
        )
    return versions.drop("payload", *text_columns)


def _flatten_records(records: DataFrame, formats: Sequence[LogFormat]) -> DataFrame:
    columns = {
        "pool": rowkey_segment("pool"),
        "host": rowkey_segment("host"),
        "h_id": rowkey_segment("id"),
        "h_timestamp": event_millis(),
    }
    formats_by_column = _by_record_column(formats)
    for name, log_format in formats_by_column.items():
        columns |= log_format.unpack(name)
    return (
        records.dropna("all", subset=list(formats_by_column))
        .withColumns(columns)
        .select("rowkey", *columns)
    )


def log_events(cells: DataFrame, *formats: LogFormat) -> DataFrame:
    """Return events with ``rowkey``, ``pool``, ``host``, ``h_id``, ``h_timestamp`` and each format's fields.

    All formats are read in one scan and must have distinct field names. Other formats' fields are null.
    """
    return _flatten_records(
        get_latest_versions(_parse_records(cells, formats)), formats
    )


def log_versions(cells: DataFrame, *formats: LogFormat) -> DataFrame:
    """Like :func:`log_events`, but return every parseable version. Requires no shuffle or streaming state."""
    return _flatten_records(_parse_records(cells, formats), formats)


def flatten(cells: DataFrame, log_format: LogFormat) -> DataFrame:
    """Flatten one format's events into ``rowkey``, ``h_id``, ``h_timestamp`` and one column per field."""
    return log_events(cells, log_format).select(
        "rowkey", "h_id", "h_timestamp", *log_format.fields
    )


def parse_requests(cells: DataFrame, *fields: str, **extra_paths: str) -> DataFrame:
    """Parse access log events into the given fields plus ``event_date``. Empty cookies become null."""
    return _parse_access_log(cells, HTTP_ACCESS.reading(*fields, **extra_paths))


def parse_requests_by_prefix(
    cells: DataFrame, path_prefixes: Sequence[str], *fields: str
) -> DataFrame:
    """Like :func:`parse_requests`, but filter by ``path`` prefix. Most non-matching payloads are never parsed."""
    prefix_pattern = "|".join(map(re.escape, path_prefixes))
    prefiltered_format = HTTP_ACCESS.reading("path", *fields).only_if(
        "path", prefix_pattern
    )
    return _parse_access_log(cells, prefiltered_format).filter(
        col("path").rlike(rf"\A(?:{prefix_pattern})")
    )


def _parse_access_log(cells: DataFrame, log_format: LogFormat) -> DataFrame:
    cookies = {
        name: non_empty(col(name))
        for name in ("jsessionid", "rememberme")
        if name in log_format.fields
    }
    return log_events(cells, log_format).withColumns(
        {**cookies, "event_date": calendar_date(col("h_timestamp"))}
    )
