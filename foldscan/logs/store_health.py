"""Event store profiling and data quality checks for writer issues that affect a migration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    max_by,
    min_by,
    octet_length,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
    xxhash64,
)

from foldscan.functions.columns import floor_div
from foldscan.functions.keys import (
    TIME_DIGITS,
    event_millis,
    is_event_key,
    is_rowkey,
    rowkey_segment,
)
from foldscan.functions.times import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    calendar_date,
    parse_epoch_seconds,
)
from foldscan.logs.events import (
    CELL_KEY_COLUMNS,
    get_latest_versions,
    parse_requests,
    with_values,
)
from foldscan.logs.formats import ARCHIVED_FORMATS, LogFormat, get_qualifiers
from foldscan.logs.store import CELL_COORDINATES
from foldscan.operators.groups import skew_safe_join
from foldscan.operators.percentiles import exact_percentiles
from foldscan.operators.timelines import find_gaps
from foldscan.sources.event_store import (
    LOG_FAMILY,
    SCANNED_QUALIFIERS,
    filter_log_cells,
)
from foldscan.sources.key_scan import SALTS


def column_inventory(cells: DataFrame) -> DataFrame:
    """Report each column's size and age, and whether the migration exports, only scans or skips it."""
    qualifier = col("qualifier")
    route = (
        when(col("family") != LOG_FAMILY, "unscanned")
        .when(qualifier.isin(get_qualifiers(ARCHIVED_FORMATS)), "exported")
        .when(qualifier.isin(*SCANNED_QUALIFIERS), "scanned_only")
        .otherwise("unscanned")
    )
    return (
        cells.select(
            *CELL_COORDINATES, "cell_ts", octet_length("payload").alias("size")
        )
        .distinct()
        .groupBy(*CELL_COORDINATES)
        .agg(
            count("*").alias("versions"),
            max_by("size", "cell_ts").alias("current_size"),
            F.sum("size").alias("total_size"),
            F.min("cell_ts").alias("first"),
            F.max("cell_ts").alias("last"),
        )
        .groupBy("family", "qualifier", route.alias("route"))
        .agg(
            count("*").alias("n_cells"),
            F.sum("versions").alias("n_versions"),
            F.sum("current_size").alias("current_bytes"),
            F.sum(col("total_size") - col("current_size")).alias("stale_bytes"),
            F.min("first").alias("first_cell_ts"),
            F.max("last").alias("last_cell_ts"),
        )
    )


def salt_distribution(cells: DataFrame) -> DataFrame:
    """Report the skew across salts and the number of rows no scan can reach, per scan prefix.

    ``imbalance`` ranges from 1 for a uniform distribution to the number of salts when one salt holds all rows.
    """
    salt = rowkey_segment("salt")
    prefix = concat_ws("-", rowkey_segment("pool"), rowkey_segment("source"))
    has_valid_salt = col("salt").isNotNull()
    reachable_count = when(has_valid_salt, col("count"))
    return (
        cells.select("rowkey")
        .filter(is_rowkey())
        .distinct()
        .groupBy(
            prefix.alias("prefix"),
            when(salt.isin(*SALTS), salt.try_cast("int")).alias("salt"),
        )
        .count()
        .groupBy("prefix")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(has_valid_salt, 0).otherwise(col("count"))).alias(
                "n_unreachable"
            ),
            count("salt").cast("int").alias("n_salts"),
            max_by("salt", struct(reachable_count, -col("salt"))).alias("busiest_salt"),
            (len(SALTS) * F.max(reachable_count) / F.sum(reachable_count)).alias(
                "imbalance"
            ),
        )
    )


def write_delays(cells: DataFrame) -> DataFrame:
    """Summarize the lag between event time and first write time per pool, source and date."""
    event_ms = event_millis()
    write_ms = col("written")
    lags = (
        filter_log_cells(cells)
        .filter(is_event_key())
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(F.min("cell_ts").alias("written"))
        .select(
            rowkey_segment("pool").alias("pool"),
            rowkey_segment("source").alias("source"),
            calendar_date(event_ms).alias("event_date"),
            (write_ms - event_ms).alias("lag"),
            (floor_div(write_ms, DAY_MS) > floor_div(event_ms, DAY_MS)).alias(
                "after_midnight"
            ),
        )
    )
    aggregates = {
        "n_cells": count("*"),
        "n_early": count_if(col("lag") < 0),
        "n_after_midnight": count_if("after_midnight"),
    }
    percentiles = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}
    return exact_percentiles(
        lags, ["pool", "source", "event_date"], "lag", percentiles, aggregates
    )


def rewrite_stats(
    cells: DataFrame, formats: Sequence[LogFormat] = ARCHIVED_FORMATS
) -> DataFrame:
    """Summarize the change type and delay of exported cell rewrites, to show how long a date receives updates.

    Each cell's first and latest versions are compared using a hash of the exported fields.
    """
    values_hash = when(isnotnull("values"), xxhash64(to_json("values")))
    versions = with_values(
        filter_log_cells(cells, get_qualifiers(formats)).filter(is_event_key()), formats
    )
    first_hash = col("first")
    last_hash = col("last")
    change_type = (
        when(first_hash == last_hash, "unchanged")
        .when(first_hash != last_hash, "amended")
        .when(last_hash.isNotNull(), "repaired")
        .when(first_hash.isNotNull(), "withdrawn")
        .otherwise("unreadable")
    )
    rewritten_cells = (
        versions.groupBy(*CELL_KEY_COLUMNS)
        .agg(
            min_by(values_hash, "cell_ts").alias("first"),
            max_by(values_hash, "cell_ts").alias("last"),
            (F.max("cell_ts") - F.min("cell_ts")).alias("delay"),
        )
        .filter(col("delay") > 0)
        .withColumn("change", change_type)
    )
    percentiles = {"p50_delay_ms": 50, "p99_delay_ms": 99, "max_delay_ms": 100}
    return exact_percentiles(
        rewritten_cells,
        ["qualifier", "change"],
        "delay",
        percentiles,
        {"n_cells": count("*")},
    )


def clock_offsets(cells: DataFrame) -> DataFrame:
    """Measure the clock skew between access log timestamps and row key timestamps per host."""
    log_timestamp = col("clock")
    rowkey_ms = col("h_timestamp")
    offsets = (
        parse_requests(cells, clock="timestamp")
        .withColumn("clock", parse_epoch_seconds(log_timestamp))
        .select(
            "host",
            (log_timestamp - floor_div(rowkey_ms, SECOND_MS)).alias("skew"),
            (
                floor_div(log_timestamp * SECOND_MS, DAY_MS)
                != floor_div(rowkey_ms, DAY_MS)
            ).alias("other_date"),
        )
    )
    aggregates = {
        "n_requests": count("*"),
        "n_unreadable": count_if(isnull("skew")),
        "n_other_date": count_if("other_date"),
    }
    return exact_percentiles(
        offsets, ["host"], "skew", {"median_skew_s": 50}, aggregates
    ).select("host", "n_requests", "n_unreadable", "median_skew_s", "n_other_date")


def find_redelivered_events(cells: DataFrame) -> DataFrame:
    """Return cells that duplicate an earlier cell under a different salt or ID, with the original's row key.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    rowkey = col("rowkey")
    digest = when(octet_length("payload") > 0, unhex(sha2("payload", 256)))
    versions = (
        filter_log_cells(cells)
        .filter(is_rowkey())
        .select(*CELL_KEY_COLUMNS, "cell_ts", digest.alias("digest"))
    )
    key_without_salt_and_id = substring_index(substring_index(rowkey, "-", 5), "-", -4)
    latest_cells = (
        get_latest_versions(versions)
        .filter(col("digest").isNotNull())
        .withColumn("origin", key_without_salt_and_id)
    )

    dedup_keys = ["qualifier", "origin", "digest"]
    originals = (
        latest_cells.groupBy(*dedup_keys)
        .agg(
            F.min(struct("cell_ts", "rowkey")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return (
        skew_safe_join(latest_cells, originals, dedup_keys)
        .filter(rowkey != col("original.rowkey"))
        .select(
            *CELL_KEY_COLUMNS,
            col("original.rowkey").alias("original_rowkey"),
            (col("cell_ts") - col("original.cell_ts")).alias("delay_ms"),
        )
    )


def find_logging_gaps(cells: DataFrame, threshold_ms: int = 2 * HOUR_MS) -> DataFrame:
    """Find periods in which a host logged no events. Keys mistakenly timestamped in seconds are ignored."""
    valid_cells = cells.filter(
        is_event_key() & (length(rowkey_segment("timestamp")) == TIME_DIGITS)
    )
    event_times = valid_cells.select(
        rowkey_segment("host").alias("host"), event_millis().alias("time")
    )
    return find_gaps(event_times, ["host"], "time", threshold_ms)
