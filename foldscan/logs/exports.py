"""Redacted and sampled exports of the access log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from foldscan.functions.web import first_forwarded_address, ipv4_network, pseudonymize
from foldscan.logs.events import parse_requests
from foldscan.logs.visitors import session_requests
from foldscan.sinks.folders import rebalance_for_write, overwrite_and_read

_SAMPLING_BUCKETS = 1_000_000


def export_redacted(cells: DataFrame, output_path: str, secret: str) -> DataFrame:
    """Write and return requests, partitioned by date, without raw cookies, query strings or full IP addresses.

    Cookies are pseudonymized consistently across exports that use the same ``secret``.
    """
    redacted = parse_requests(
        cells, "path", "status", "jsessionid", "rememberme", "x_forwarded_for"
    ).select(
        "rowkey",
        "h_timestamp",
        "path",
        "status",
        pseudonymize(col("jsessionid"), secret).alias("session_hash"),
        pseudonymize(col("rememberme"), secret).alias("token_hash"),
        ipv4_network(first_forwarded_address(col("x_forwarded_for"))).alias(
            "client_net"
        ),
        "event_date",
    )
    return overwrite_and_read(
        rebalance_for_write(redacted, ["event_date"]), output_path, ["event_date"]
    )


def sample_sessions(cells: DataFrame, share: float, seed: int) -> DataFrame:
    """Return all requests for a sampled ``share`` of sessions. Sampling depends only on the cookie and seed."""
    if not 0 <= share <= 1:
        raise ValueError("the share must lie between 0 and 1")
    bucket = pmod(
        xxhash64(lit(seed).cast("bigint"), "jsessionid"), lit(_SAMPLING_BUCKETS)
    )
    sampled = session_requests(cells, "path").filter(bucket < share * _SAMPLING_BUCKETS)
    return sampled.select("rowkey", "jsessionid", "h_timestamp", "path")
