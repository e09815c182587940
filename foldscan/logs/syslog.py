"""Incidents and message patterns from the system log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from foldscan.functions.text import mask_numbered_words
from foldscan.functions.times import MINUTE_MS
from foldscan.functions.web import has_status_class
from foldscan.logs.events import log_events
from foldscan.logs.formats import HTTP_ACCESS, SYSLOG
from foldscan.operators.rows import with_column_once
from foldscan.operators.timelines import asof_join, sessionize
from foldscan.storage import checkpoint_rows

# Severities range from 0 (emergency) to 7 (debug). Levels 0 to 3 (error) count as severe.
SEVERITIES = tuple("01234567")
SEVERE = SEVERITIES[:4]

# Prefiltered access log and syslog formats for jobs that only need errors.
FAILURE_LOG = HTTP_ACCESS.reading("status").only_if("status", "5")
FAULT_LOG = SYSLOG.reading("severity", "message").only_if("severity", "|".join(SEVERE))


def parse_syslog_entries(cells: DataFrame) -> DataFrame:
    """Return syslog events with their severity and message."""
    return log_events(cells, SYSLOG.reading("severity", "message"))


def is_severe() -> Column:
    """Return whether an entry's ``severity`` is error or worse."""
    return col("severity").isin(*SEVERE)


def message_words(message: Column) -> Column:
    """Tokenize the first line of a message, ignoring later lines such as stack traces."""
    return regexp_extract_all(
        regexp_extract(message, r"\A[^\r\n]*", 0), lit(r"[^ \t]+"), 0
    )


def error_bursts(
    cells: DataFrame, max_gap_ms: int = 2 * MINUTE_MS, min_entries: int = 5
) -> DataFrame:
    """Find bursts of at least ``min_entries`` severe entries per host, with no gap longer than ``max_gap_ms``."""
    min_exprs = {
        "worst_severity": col("severity").try_cast("int"),
        "first": struct("h_timestamp", "rowkey", "message"),
    }
    return (
        sessionize(
            log_events(cells, FAULT_LOG).filter(is_severe()),
            ["host"],
            "h_timestamp",
            max_gap_ms,
            min_exprs,
        )
        .filter(col("n") >= min_entries)
        .select(
            "host",
            "start_ms",
            "end_ms",
            col("n").alias("n_entries"),
            "worst_severity",
            col("first.message").alias("first_message"),
        )
    )


def pattern_counts(cells: DataFrame) -> DataFrame:
    """Return the entry count, host count, worst severity and time range of each message pattern."""
    severity = when(col("severity").isin(*SEVERITIES), col("severity").try_cast("int"))
    return (
        with_column_once(
            parse_syslog_entries(cells),
            "pattern",
            mask_numbered_words(message_words(col("message")), "*"),
        )
        .filter(col("pattern") != "")
        .groupBy("pattern")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("host").alias("n_hosts"),
            F.min(severity).alias("worst_severity"),
            F.min("h_timestamp").alias("first_ms"),
            F.max("h_timestamp").alias("last_ms"),
        )
    )


def failures_with_causes(cells: DataFrame, lookback_ms: int = MINUTE_MS) -> DataFrame:
    """As-of join each 5xx request to its host's latest severe syslog entry within ``lookback_ms``."""
    is_server_error = has_status_class(col("status"), 5)
    error_events = checkpoint_rows(
        log_events(cells, FAILURE_LOG, FAULT_LOG).filter(is_server_error | is_severe())
    )
    failed_requests = error_events.filter(is_server_error).select(
        "rowkey", "host", "h_timestamp", "status"
    )
    severe_entries = error_events.filter(is_severe()).select(
        "host", "h_timestamp", "rowkey", "message"
    )
    return asof_join(
        failed_requests,
        severe_entries,
        ["host"],
        "h_timestamp",
        lookback_ms,
        into="cause",
    ).select(
        "rowkey",
        "host",
        "h_timestamp",
        col("status").try_cast("int"),
        col("cause.rowkey").alias("cause_rowkey"),
        "cause.message",
        (col("h_timestamp") - col("cause.h_timestamp")).alias("lead_ms"),
    )
