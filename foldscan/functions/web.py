"""Column expressions for HTTP request and response fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
    trim,
    try_url_decode,
    when,
)

from foldscan.functions.text import non_empty


def has_status_class(status: Column, first_digit: int) -> Column:
    """Check whether the status is a three-digit code starting with ``first_digit``; return false for null."""
    return coalesce(status.rlike(rf"\A{first_digit}[0-9]{{2}}\z"), lit(False))


def normalize_endpoint(path: Column) -> Column:
    """Replace every run of digits in the path with ``N``."""
    return regexp_replace(path, "[0-9]+", "N")


def first_forwarded_address(forwarded_for: Column) -> Column:
    """The client's entry of an X-Forwarded-For header; null if it is empty."""
    return non_empty(trim(substring_index(forwarded_for, ",", 1)))


def ipv4_network(address: Column) -> Column:
    """Zero the last octet of a dotted-quad address to get its /24 network; return null for any other input."""
    prefix = regexp_extract(address, r"\A((?:[0-9]{1,3}\.){3})[0-9]{1,3}\z", 1)
    return concat(non_empty(prefix), lit("0"))


def url_host(url: Column) -> Column:
    """Extract the lowercased host from an HTTP or HTTPS URL; return null if there is none."""
    return non_empty(lower(regexp_extract(url, r"\A(?i:https?)://([^/:?#]*)", 1)))


def same_origin_path(url: Column, origin: str) -> Column:
    """Extract the path of a URL on ``origin``, without the query or fragment; return null for other origins."""
    return non_empty(regexp_extract(url, rf"\A{re.escape(origin)}(/[^?#]*)", 1))


def query_parameter(query: Column, name: str) -> Column:
    """Return the first value of a query parameter, still URL-encoded, or an empty string if it is absent."""
    return regexp_extract(query, rf"(?:\A\??|&){re.escape(name)}=([^&]*)", 1)


def form_decode(value: Column) -> Column:
    """Decode percent escapes and plus signs; return null if a ``%`` is not followed by two hex digits."""
    return when(~value.rlike("%(?![0-9A-Fa-f]{2})"), try_url_decode(value))


def pseudonymize(value: Column, secret: str) -> Column:
    """Return the hex SHA-256 of ``secret + value`` as a deterministic pseudonym, or null if the value is empty."""
    return sha2(concat(lit(secret), non_empty(value)), 256)
