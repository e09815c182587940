"""Raw event store access: latest cell versions, scans and scan request sizing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    exists,
    explode,
    length,
    lit,
    max_by,
    nvl2,
    posexplode,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    when,
)

from foldscan.functions.keys import TIME_DIGITS, rowkey_segment
from foldscan.functions.text import is_digits
from foldscan.operators.groups import skew_safe_join, latest_per_key
from foldscan.sinks.folders import every_folder, overwrite_and_read
from foldscan.sources.event_store import SCANNED_QUALIFIERS, filter_log_cells
from foldscan.sources.key_scan import SALTS, KeyScan

CELL_COORDINATES = ("rowkey", "family", "qualifier")

# Timestamps that share this many leading digits fall in the same bucket of about 17 minutes.
_PERIOD_DIGITS = 7


def current_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell, with its version count and first write timestamp."""
    # A distinct count shuffles twice. Computing it separately keeps payloads out of the second shuffle.
    version_stats = (
        cells.groupBy(*CELL_COORDINATES)
        .agg(
            count_distinct("cell_ts").alias("n_versions"),
            F.min("cell_ts").alias("first_cell_ts"),
        )
        .filter(col("n_versions") > 1)
    )
    return (
        latest_per_key(cells, CELL_COORDINATES, "cell_ts")
        .join(version_stats.hint("merge"), list(CELL_COORDINATES), "left")
        .fillna({"n_versions": 1})
        .withColumn("first_cell_ts", coalesce("first_cell_ts", "cell_ts"))
    )


def compact_store(cells: DataFrame, output: str) -> DataFrame:
    """Write and return a compacted copy of the store, optimized for scans.

    The copy holds only the latest version of each cell, partitioned by family and sorted by row key.
    Each file and row group then covers a narrow key range, which enables data skipping.
    """
    sorted_cells = latest_per_key(cells, CELL_COORDINATES, "cell_ts").orderBy(
        "family", "rowkey", "qualifier"
    )
    return overwrite_and_read(sorted_cells, output, ["family"], owns=every_folder)


def scan_rows(
    cells: DataFrame, scan: KeyScan, qualifiers: Sequence[str] = SCANNED_QUALIFIERS
) -> DataFrame:
    """Pivot the scanned cells to one row per key, with a column per qualifier holding its latest payload."""

    def latest_payload(qualifier: str) -> Column:
        return max_by(
            "payload", when(col("qualifier") == qualifier, col("cell_ts"))
        ).alias(qualifier)

    return (
        scan.select(filter_log_cells(cells, qualifiers))
        .groupBy("rowkey")
        .agg(*map(latest_payload, qualifiers))
    )


def check_scan_requests(scan_requests: DataFrame) -> DataFrame:
    """Parse each request's ``prefixes`` into a trimmed, deduplicated array and add a validation ``status``.

    The rules match the argument validation in :class:`KeyScan`.
    """
    start, end = col("start_ms"), col("end_ms")
    entries = split(coalesce("prefixes", lit("")), ",")
    trimmed = transform(
        entries, lambda entry: regexp_replace(entry, r"(?U)\A\s+|\s+\z", "")
    )
    has_valid_bounds = (
        is_digits(start, TIME_DIGITS)
        & is_digits(end, TIME_DIGITS)
        & (length(start) == length(end))
    )
    prefix_status = when(size("prefixes") > 0, "ok").otherwise("no_prefix")
    return scan_requests.withColumn(
        "prefixes", array_except(trimmed, array(lit("")))
    ).withColumn(
        "status",
        when(has_valid_bounds & (start <= end), prefix_status).otherwise("bad_time"),
    )


def size_scan_requests(scan_requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Validate scan requests and count the rows each would fetch, in one pass over the store's keys.

    Keys are pre-aggregated by prefix and time bucket before the join to the requests. Exact timestamps
    are kept only in buckets where a request starts or ends, so additional requests cost very little.
    """
    checked_requests = check_scan_requests(scan_requests)
    ranges = checked_requests.filter(col("status") == "ok").withColumn(
        "prefix", explode(_disjoint_prefixes())
    )

    def time_bucket(time_col: str) -> Column:
        return substring(time_col, 1, _PERIOD_DIGITS)

    boundary_buckets = ranges.select(
        explode(array(time_bucket("start_ms"), time_bucket("end_ms"))).alias("period")
    ).distinct()
    matching_keys = skew_safe_join(
        _explode_key_prefixes(cells),
        ranges.select("prefix").distinct(),
        ["prefix"],
        "left_semi",
    )
    key_counts = (
        skew_safe_join(
            matching_keys.withColumn("period", time_bucket("rest")),
            boundary_buckets.withColumn("bound", lit(True)),
            ["period"],
            "left",
        )
        .groupBy("prefix", nvl2("bound", "rest", "period").alias("time"))
        .count()
    )
    request_sizes = (
        skew_safe_join(key_counts, ranges, ["prefix"])
        .filter((col("time") >= col("start_ms")) & (col("time") < col("end_ms")))
        .groupBy("request_id")
        .agg(F.sum("count").alias("n_rows"))
    )
    return checked_requests.join(request_sizes, "request_id", "left").select(
        "request_id",
        "status",
        size("prefixes").alias("n_prefixes"),
        when(col("status") == "ok", coalesce("n_rows", lit(0))).alias("n_rows"),
    )


def _disjoint_prefixes() -> Column:
    """Return a request's prefixes, excluding any fully covered by the key range of a shorter prefix."""

    def is_covered(prefix: Column) -> Column:
        key_prefix = concat(prefix, lit("-"))
        return exists(
            "prefixes",
            lambda other: (key_prefix >= concat_ws("-", other, "start_ms"))
            & (key_prefix < concat_ws("-", other, "end_ms")),
        )

    return F.filter("prefixes", lambda prefix: ~is_covered(prefix))


def _explode_key_prefixes(cells: DataFrame) -> DataFrame:
    """Explode each scannable key into every ``salt-prefix-rest`` split where ``rest`` starts with a digit.

    A key usually has one or two such splits.
    """
    keys = (
        filter_log_cells(cells, SCANNED_QUALIFIERS)
        .filter(rowkey_segment("salt").isin(*SALTS))
        .select("rowkey")
        .distinct()
    )
    position = col("position")
    return (
        keys.select(split("rowkey", "-").alias("segments"))
        .select("segments", posexplode("segments").alias("position", "segment"))
        .filter((position >= 2) & substring("segment", 1, 1).between("0", "9"))
        .select(
            array_join(F.slice("segments", 2, position - 1), "-").alias("prefix"),
            array_join(F.slice("segments", position + 1, size("segments")), "-").alias(
                "rest"
            ),
        )
    )
