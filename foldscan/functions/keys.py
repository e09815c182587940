"""Column expressions that validate and parse the event store's hyphen-delimited row keys and qualifiers.

A ``rowkey`` is ``salt-pool-source-timestamp-host-id`` and a ``qualifier`` is ``p-type-format-version``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, rlike, substring_index

ROWKEY_SEGMENTS = ("salt", "pool", "source", "timestamp", "host", "id")
QUALIFIER_SEGMENTS = ("marker", "type", "format", "version")
TIME_DIGITS = 13
VERSION_DIGITS = 9

_SEGMENT = "[^-]+"
_TIME = f"[0-9]{{1,{TIME_DIGITS}}}"
_VERSION = f"[0-9]{{1,{VERSION_DIGITS}}}"


def _matches_segments(col_name: str, *patterns: str) -> Column:
    return rlike(col_name, lit(rf"\A{'-'.join(patterns)}\z"))


def is_rowkey() -> Column:
    """Check whether the row key has exactly six segments, all non-empty."""
    return _matches_segments("rowkey", *[_SEGMENT] * len(ROWKEY_SEGMENTS))


def is_event_key() -> Column:
    """Whether the key is well formed and its time is a number of epoch milliseconds."""
    return _matches_segments(
        "rowkey", _SEGMENT, _SEGMENT, _SEGMENT, _TIME, _SEGMENT, _SEGMENT
    )


def has_hyphenated_host() -> Column:
    """Check whether the row key has a hyphenated hostname but is otherwise a valid event key."""
    host_pattern = f"{_SEGMENT}-(?s:.+)"
    return _matches_segments(
        "rowkey", _SEGMENT, _SEGMENT, _SEGMENT, _TIME, host_pattern, _SEGMENT
    ) & ~col("rowkey").contains("--")


def is_qualifier() -> Column:
    """Check whether the qualifier has exactly four segments, all non-empty."""
    return _matches_segments("qualifier", *[_SEGMENT] * len(QUALIFIER_SEGMENTS))


def is_versioned_qualifier() -> Column:
    """Check whether the qualifier is well formed and has a numeric version."""
    return _matches_segments("qualifier", _SEGMENT, _SEGMENT, _SEGMENT, _VERSION)


def _segment(col_name: str, position: int) -> Column:
    return substring_index(substring_index(col_name, "-", position + 1), "-", -1)


def rowkey_segment(segment: str) -> Column:
    """Extract a segment of a well-formed row key as a string. The ID is last regardless of segment count."""
    if segment == "id":
        return substring_index("rowkey", "-", -1)
    return _segment("rowkey", ROWKEY_SEGMENTS.index(segment))


def full_hostname() -> Column:
    """Extract the hostname, including any hyphens, from between the row key's timestamp and ID."""
    return regexp_extract("rowkey", r"\A(?:[^-]*-){4}((?s:.*))-", 1)


def qualifier_segment(segment: str) -> Column:
    """Extract a segment of a well-formed qualifier as a string."""
    return _segment("qualifier", QUALIFIER_SEGMENTS.index(segment))


def event_millis() -> Column:
    """The time of an event key in epoch milliseconds."""
    return rowkey_segment("timestamp").try_cast("bigint")
