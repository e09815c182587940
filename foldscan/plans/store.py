"""Plans that scan and profile the event store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from foldscan.logs import field_profile, store, store_health
from foldscan.plans.migrations import SCAN_END_MS, SCAN_START_MS
from foldscan.plans.tables import Tables
from foldscan.sources.key_scan import KeyScan
from foldscan.storage import new_scratch_path


def cells_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each cell.

    An export contains every version, while reads from the store return only the latest.
    """
    return store.current_cells(Tables(spark, folder).cells())


def store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest cells sorted by key for fast scans, and return the copy's cell and byte counts per column.

    Use a compacted copy when the store is scanned frequently.
    """
    compacted = store.compact_store(
        Tables(spark, folder).cells(), new_scratch_path(spark, "compacted")
    )
    return compacted.groupBy("family", "qualifier").agg(
        count("*").alias("n_cells"), F.sum(octet_length("payload")).alias("n_bytes")
    )


def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Scan three weeks of raw logs for three prefixes, returning one wide row per row key.

    The result is exactly the input to a migration of that range.
    """
    scan = KeyScan.of(
        SCAN_START_MS,
        SCAN_END_MS,
        "front-httpd, back-gateway,,front-unknown,front-httpd",
    )
    return store.scan_rows(Tables(spark, folder).cells(), scan).toDF(
        "rowkey", "api_access", "http_access", "syslog"
    )


def scan_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the scan requests and count the rows that each would fetch.

    This catches malformed and oversized requests before any scan runs.
    """
    tables = Tables(spark, folder)
    return store.size_scan_requests(tables.read("scan_requests"), tables.cells())


def qualifier_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the store's columns, their sizes, and whether the migration exports them.

    This reveals unarchived logs and storage used by stale versions.
    """
    return store_health.column_inventory(Tables(spark, folder).cells())


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and value types observed in each log format.

    This reveals schema drift in producers and provides the field paths needed to register a new format.
    """
    return field_profile.profile_fields(Tables(spark, folder).cells())


def salt_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how evenly each prefix's rows are distributed across salt buckets.

    A skewed prefix creates a hotspot in the store, and rows with invalid salts are missed by every scan.
    """
    return store_health.salt_distribution(Tables(spark, folder).cells())


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the ingestion lag between event time and write time.

    Use it to decide how long to wait after midnight before migrating a date.
    """
    return store_health.write_delays(Tables(spark, folder).cells())


def cell_rewrite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count exported cells that were later amended, repaired or withdrawn, and measure the rewrite delay.

    Use it to size the archive's lookback window for upserts.
    """
    return store_health.rewrite_stats(Tables(spark, folder).cells())


def host_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skew between each host's clock and its row key timestamps.

    Clock skew can put a host's events in unexpected date partitions.
    """
    return store_health.clock_offsets(Tables(spark, folder).cells())


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate events that a producer redelivered under a new ID.

    The migration cannot distinguish them from new events, so they inflate counts unless excluded.
    """
    return store_health.find_redelivered_events(Tables(spark, folder).cells())


def host_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than two hours between a host's consecutive events.

    Gaps indicate outages or lost logs, so reports covering those hours are incomplete.
    """
    return store_health.find_logging_gaps(Tables(spark, folder).cells())
