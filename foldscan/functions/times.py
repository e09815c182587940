"""Calendar arithmetic on epoch milliseconds. The session's time zone never affects it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    from_utc_timestamp,
    substring,
    timestamp_millis,
    unix_date,
    unix_millis,
    when,
)

from foldscan.functions.columns import floor_div

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Matches a server timestamp such as 2026-01-05T09:30:00+0100, with a UTC offset of at most 18 hours.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)\z"
)


def calendar_date(millis: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in the given time zone."""
    if time_zone != "UTC":
        millis = unix_millis(from_utc_timestamp(timestamp_millis(millis), time_zone))
    return date_from_unix_date(floor_div(millis, DAY_MS).cast("int"))


def parse_epoch_seconds(timestamp: Column) -> Column:
    """Parse a server timestamp into epoch seconds; return null unless it is valid and matches the format exactly."""

    def parse_two_digits(position: int) -> Column:
        return substring(timestamp, position, 2).try_cast("bigint")

    epoch_days = unix_date(substring(timestamp, 1, 10).try_cast("date")).cast("bigint")
    local_seconds = (
        epoch_days * 86_400
        + parse_two_digits(12) * 3600
        + parse_two_digits(15) * 60
        + parse_two_digits(18)
    )
    sign = when(substring(timestamp, 20, 1) == "-", -1).otherwise(1)
    offset_seconds = sign * (parse_two_digits(21) * 3600 + parse_two_digits(23) * 60)
    return when(timestamp.rlike(_TIMESTAMP_PATTERN), local_seconds - offset_seconds)
