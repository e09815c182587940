"""Plans that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from foldscan.logs.event_archive import EventArchive
from foldscan.plans.tables import TERM_TYPES, Tables
from foldscan.storage import new_scratch_path
from foldscan.streaming.cells import (
    ErrorRates,
    LiveVisits,
    maintain_archive,
    pair_failures,
    read_failure_pairs,
)
from foldscan.streaming.edits import (
    NewTerms,
    maintain_index,
    read_tagged_additions,
    tag_additions,
)
from foldscan.streaming.running import process_available
from foldscan.terms.live_index import LiveIndex


def stream_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all cells into the archive and return its lines.

    The archive stays consistent across rewrites, redelivery and restarts, without a nightly batch job.
    """
    work_dir = new_scratch_path(spark, "stream-archive")
    archive = EventArchive(spark, f"{work_dir}/events")
    job = maintain_archive(
        Tables(spark, folder).cell_stream(), archive, f"{work_dir}/quarantine"
    )
    process_available(job, f"{work_dir}/checkpoint")
    return archive.lines()


def stream_criteria_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the search index incrementally from the edit stream, starting with an empty index.

    New spellings become searchable within one micro-batch.
    """
    work_dir = new_scratch_path(spark, "stream-index")
    index = LiveIndex(spark, f"{work_dir}/index")
    job = maintain_index(
        Tables(spark, folder).edit_stream(), TERM_TYPES, index, f"{work_dir}/ledger"
    )
    process_available(job, f"{work_dir}/checkpoint")
    return index.documents().drop("doc_id")


def stream_canonical_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each streamed addition with the preferred spelling from the term files.

    This lets the site suggest that spelling to the member immediately.
    """
    tables = Tables(spark, folder)
    work_dir = new_scratch_path(spark, "stream-tagged")
    job = tag_additions(
        tables.edit_stream(), tables.terms(), TERM_TYPES, f"{work_dir}/table"
    )
    process_available(job, f"{work_dir}/checkpoint")
    return read_tagged_additions(spark, f"{work_dir}/table")


def stream_new_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalized keys that are missing from the term files and were added by at least three distinct members.

    The threshold separates new vocabulary from a single member's typo.
    """
    tables = Tables(spark, folder)
    work_dir = new_scratch_path(spark, "stream-new-terms")
    new_terms = NewTerms(spark, f"{work_dir}/table", min_members=3)
    process_available(
        new_terms.maintain(tables.edit_stream(), tables.terms(), TERM_TYPES),
        f"{work_dir}/checkpoint",
    )
    return new_terms.read()


def stream_http_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pool's HTTP error rate over ten-minute sliding windows.

    This table is used for alerting. Late-arriving cells still update their windows.
    """
    work_dir = new_scratch_path(spark, "stream-error-rates")
    error_rates = ErrorRates(spark, f"{work_dir}/table")
    process_available(
        error_rates.maintain(Tables(spark, folder).cell_stream()),
        f"{work_dir}/checkpoint",
    )
    return error_rates.read()


def stream_visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize all streamed requests into visits per session cookie.

    A late-arriving request that bridges an inactivity gap merges two visits into one.
    """
    work_dir = new_scratch_path(spark, "stream-visits")
    visits = LiveVisits(spark, f"{work_dir}/table")
    process_available(
        visits.maintain(Tables(spark, folder).cell_stream()), f"{work_dir}/checkpoint"
    )
    return visits.read()


def stream_error_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Join failed requests to severe syslog entries from the same host within five seconds.

    On-call engineers see the failure and its cause together, regardless of which log arrives first.
    """
    work_dir = new_scratch_path(spark, "stream-pairs")
    process_available(
        pair_failures(Tables(spark, folder).cell_stream(), f"{work_dir}/table"),
        f"{work_dir}/checkpoint",
    )
    return read_failure_pairs(spark, f"{work_dir}/table")
