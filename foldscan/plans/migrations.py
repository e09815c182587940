"""Plans that migrate logs out of the event store."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, octet_length, when

from foldscan.functions.keys import has_hyphenated_host
from foldscan.logs import events, reconciliation, registry
from foldscan.logs.event_archive import EventArchive, recover_hyphenated_hosts
from foldscan.logs.formats import API_ACCESS, HTTP_ACCESS, SYSLOG
from foldscan.logs.migration import Migration
from foldscan.logs.quarantine import Quarantine
from foldscan.logs.text_archive import TextArchive, load_access_table
from foldscan.plans.tables import Tables
from foldscan.sources.event_store import unpivot_rows
from foldscan.storage import new_scratch_path

# Three-week scan range starting 2025-12-22 and initial load cutoff (2026-01-01), in epoch milliseconds.
SCAN_START_MS = 1766361600000
SCAN_END_MS = 1768176000000
FIRST_LOAD_UNTIL_MS = 1767225600000


def migration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive three weeks of logs for three prefixes as tab-separated files, and read the lines back.

    This moves logs out of the expensive event store into files that any tool can read.
    """
    output_path = new_scratch_path(spark, "archive")
    prefixes = "front-httpd,front-daemon,back-gateway"
    Migration(Tables(spark, folder).cells()).run(
        output_path, SCAN_START_MS, SCAN_END_MS, prefixes
    )
    return TextArchive(spark, output_path).read()


def migration_from_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Run the text archive migration on wide-format input.

    Event store scans return rows in this format.
    """
    output_path = new_scratch_path(spark, "archive")
    prefixes = "front-httpd,front-daemon,back-daemon"
    Migration(Tables(spark, folder).read("event_rows")).run(
        output_path, SCAN_START_MS, SCAN_END_MS, prefixes
    )
    return TextArchive(spark, output_path).read()


def migration_incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cells written before 2026-01-01, upsert the rest, and report each event's outcome.

    This keeps an archive up to date without a full reload.
    """
    cells = Tables(spark, folder).cells()
    archive = EventArchive(spark, new_scratch_path(spark, "events"))
    archive.catch_up(cells, until=FIRST_LOAD_UNTIL_MS)
    archive.catch_up(cells)
    from_first_load = col("cell_ts") < FIRST_LOAD_UNTIL_MS
    outcome = (
        when(from_first_load, "kept")
        .when(col("replaced"), "replaced")
        .otherwise("inserted")
    )
    detail = coalesce("status", "message").alias("detail")
    return archive.read().select(
        "rowkey",
        "h_type",
        "h_yearmonthday",
        "cell_ts",
        detail,
        outcome.alias("outcome"),
    )


def migration_by_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate every format registered in the ``log_fields`` table.

    Teams can onboard a log format by adding rows to that table, without a release of this library.
    """
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "registered")
    registry.migrate_registered(tables.cells(), tables.read("log_fields"), output_path)
    return registry.read_registered(spark, output_path)


def migration_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the whole store, then reconcile against the output files to verify that no rows were lost.

    This check is required before deleting anything from the store.
    """
    return reconciliation.migrate_and_reconcile(
        Tables(spark, folder).cells(), new_scratch_path(spark, "reconciled")
    )


def archive_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all requests, then load the week starting 2025-12-29 from the text archive into a typed table.

    Analysts can query that table without parsing lines.
    """
    scratch_path = new_scratch_path(spark, "access-week")
    archive = TextArchive(spark, f"{scratch_path}/archive")
    Migration(Tables(spark, folder).cells(), formats=[HTTP_ACCESS]).run_all(
        archive.path
    )
    date_range = datetime.date(2025, 12, 29), datetime.date(2026, 1, 4)
    return load_access_table(
        archive, *date_range, f"{scratch_path}/table", f"{scratch_path}/quarantine"
    )


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine all log cells that a full migration cannot export, and return them with rejection reasons.

    The raw bytes are preserved, so a cell can be replayed once the root cause is fixed.
    """
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.update(events.find_rejects(Tables(spark, folder).cells()))
    return (
        quarantine.read()
        .withColumn("n_bytes", octet_length("payload").cast("bigint"))
        .drop("payload")
    )


def reject_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the whole store, recover events with hyphenated hostnames, and read them back from the archive.

    Their row keys have too many segments, but the events themselves are valid.
    """
    scratch_path = new_scratch_path(spark, "replayed")
    archive = EventArchive(spark, f"{scratch_path}/events")
    quarantine = Quarantine(spark, f"{scratch_path}/quarantine")
    archive.load(Tables(spark, folder).cells(), quarantine)
    recover_hyphenated_hosts(archive, quarantine)
    recovered_events = archive.read().filter(has_hyphenated_host())
    return recovered_events.select(
        "rowkey", "h_type", "host", "h_id", "h_timestamp", "h_yearmonthday"
    )


def extract_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot wide rows into one record per populated column, parsing the row key and column name.

    Payloads are left unparsed, so malformed ones can be inspected too.
    """
    return events.parse_cell_attributes(
        unpivot_rows(Tables(spark, folder).read("event_rows"))
    )


def log_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the common header of every stored log event, with dates in New York time.

    This allows events of all formats to be counted and partitioned without parsing their payloads.
    """
    return events.extract_envelopes(
        Tables(spark, folder).cells(), zone="America/New_York"
    )


def flatten_http_access(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the access log into a table with one column per exported field.

    Unlike the text archive, it preserves tabs and line breaks, and distinguishes nulls from empty strings.
    """
    return events.flatten(Tables(spark, folder).cells(), HTTP_ACCESS)


def flatten_syslog(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten syslog entries into a table of facility, severity and message.

    Unlike the text archive, it preserves line breaks in stack traces.
    """
    return events.flatten(Tables(spark, folder).cells(), SYSLOG)


def flatten_api_access(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the API log into a typed table, using a handler instead of a list of field paths.

    The migration does not export this log by default; its handler is the reference for adding new formats.
    """
    return events.flatten(Tables(spark, folder).cells(), API_ACCESS)
