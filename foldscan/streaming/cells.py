"""Streaming jobs that process event store cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count_if,
    equal_null,
    exists,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    unix_millis,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from foldscan.functions.columns import floor_div
from foldscan.functions.keys import event_millis, rowkey_segment
from foldscan.functions.times import MINUTE_MS, SECOND_MS, calendar_date
from foldscan.functions.web import has_status_class
from foldscan.logs.event_archive import EventArchive
from foldscan.logs.events import (
    get_latest_versions,
    decode,
    log_versions,
    filter_rejected,
)
from foldscan.logs.formats import HTTP_ACCESS, get_qualifiers
from foldscan.logs.syslog import FAILURE_LOG, FAULT_LOG, is_severe
from foldscan.logs.visitors import VISIT_TIMEOUT_MS
from foldscan.operators.timelines import merge_time_buckets, summarize_time_buckets
from foldscan.sinks.folders import overwrite_partitions, stage_with_partition_filter
from foldscan.sinks.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from foldscan.sources.event_store import filter_log_cells
from foldscan.sources.files import read_or_empty
from foldscan.storage import checkpoint_and_observe
from foldscan.streaming.deliveries import deduplicate_rows, deduplicate_by_key
from foldscan.streaming.running import append_to_parquet, for_each_batch

PAIR_SCHEMA = (
    "request_rowkey string, syslog_rowkey string, host string, offset_ms bigint"
)


def maintain_archive(
    cells: DataFrame, archive: EventArchive, quarantine_path: str
) -> DataStreamWriter:
    """Merge each batch into ``archive`` and write its rejected versions to ``quarantine_path/batch=<n>``.

    The archive tracks the version of every cell, so the stream itself is stateless.
    """

    def merge_batch(decoded: DataFrame, batch_id: int) -> None:
        rejected = (
            filter_rejected(decoded).distinct().withColumn("batch", lit(batch_id))
        )
        overwrite_partitions(rejected, quarantine_path, ["batch", "reason"])
        archive.merge(get_latest_versions(archive.archivable(decoded).drop("payload")))

    return for_each_batch(
        decode(
            filter_log_cells(cells, get_qualifiers(archive.formats)), archive.formats
        ),
        merge_batch,
    )


class ErrorRates:
    """A table of request and failure counts per pool and sliding window, partitioned by date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length_ms: int = 10 * MINUTE_MS,
        slide_ms: int = 5 * MINUTE_MS,
    ):
        schema = "pool string, window_start_ms bigint, n_requests bigint, n_failed bigint, date date"
        self._table = KeyedTable(
            spark, path, schema, keys=("pool", "window_start_ms"), folder_by=("date",)
        )
        self._window = f"{length_ms} milliseconds", f"{slide_ms} milliseconds"

    def read(self) -> DataFrame:
        """Return the counts and error rate for each pool and window that has requests."""
        windows = self._table.read().drop("date")
        return windows.withColumn("error_rate", col("n_failed") / col("n_requests"))

    def maintain(self, cells: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates this table. A request failed if any version has a 5xx status.

        Each version emits a "seen" fact and possibly a "failed" fact, deduplicated per row key.
        A rewrite can therefore mark a request as failed without retracting earlier counts.
        """
        failed = when(has_status_class(col("status"), 5), "failed")
        fact = explode(array_compact(array(lit("seen"), failed))).alias("fact")
        facts = log_versions(cells, HTTP_ACCESS.reading("status")).select(
            "rowkey", fact
        )
        return for_each_batch(deduplicate_rows(facts), self._take_in)

    def _take_in(self, facts: DataFrame, batch_id: int) -> None:
        deltas = (
            facts.withColumn(
                "window", window(timestamp_millis(event_millis()), *self._window)
            )
            .groupBy(
                rowkey_segment("pool").alias("pool"),
                unix_millis("window.start").alias("window_start_ms"),
            )
            .agg(
                *[
                    count_if(col("fact") == name).alias(name)
                    for name in ("seen", "failed")
                ]
            )
        )
        deltas, date_filter = stage_with_partition_filter(
            deltas.withColumn("date", calendar_date(col("window_start_ms"))), ["date"]
        )
        windows = deltas.join(
            self._table.read(date_filter).drop("date"), list(self._table.keys), "left"
        )
        delta_cols = {"n_requests": "seen", "n_failed": "failed"}
        totals = windows.withColumns(
            {
                total: zeroifnull(total) + col(delta)
                for total, delta in delta_cols.items()
            }
        )
        self._table.merge(totals, batch_id)


class LiveVisits:
    """A table of visits per session, where a late-arriving request can merge two visits.

    A visit summarizes its hits, so each batch is sessionized together with the nearby stored visits. The
    table is partitioned by first and last date, and only visits overlapping the batch's dates are read.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_pause_ms: int = VISIT_TIMEOUT_MS
    ):
        schema = "jsessionid string, start_ms bigint, end_ms bigint, n bigint, first_date date, last_date date"
        keys = ("jsessionid", "start_ms", "first_date", "last_date")
        self._visits = KeyedTable(spark, path, schema, keys, folder_by=keys[2:])
        self._max_pause_ms = max_pause_ms

    def read(self) -> DataFrame:
        """Return all visits, including those still open."""
        return self._visits.read().select(
            "jsessionid", "start_ms", "end_ms", col("n").alias("n_hits")
        )

    def maintain(self, cells: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates this table."""
        versions = log_versions(cells, HTTP_ACCESS.reading("jsessionid")).filter(
            col("jsessionid") != ""
        )
        return for_each_batch(
            deduplicate_rows(versions.select("rowkey", "jsessionid")), self._take_in
        )

    def _take_in(self, hits: DataFrame, batch_id: int) -> None:
        session_keys = ["jsessionid"]
        start = col("start_ms")
        end = col("end_ms")
        max_gap = self._max_pause_ms
        buckets = summarize_time_buckets(
            hits.withColumn("time", event_millis()), session_keys, "time", max_gap
        ).drop("slot")
        date_range = sequence(
            calendar_date(start - max_gap), calendar_date(end + max_gap)
        )
        buckets, date_ranges = checkpoint_and_observe(buckets, collect_set(date_range))
        dates = lit(sorted(set().union(*date_ranges))).cast("array<date>")
        date_filter = exists(
            dates, lambda date: date.between(col("first_date"), col("last_date"))
        )
        existing = self._visits.read(date_filter).join(
            buckets, session_keys, "left_semi"
        )

        merged = merge_time_buckets(
            buckets.union(existing.select(*buckets.columns)).withColumn("slot", start),
            session_keys,
            max_gap,
        )
        updated = merged.withColumns(
            {"first_date": calendar_date(start), "last_date": calendar_date(end)}
        )
        # Hits are append-only, so a visit with the same start and count is unchanged.
        joined = updated.join(
            existing.drop("end_ms").withColumnRenamed("n", "old_n"),
            list(self._visits.keys),
            "full",
        )
        self._visits.merge(
            joined.filter(~equal_null("n", "old_n")).withColumn(
                TOMBSTONE_COLUMN, isnull("n")
            ),
            batch_id,
        )


def pair_failures(
    cells: DataFrame, output_path: str, within_ms: int = 5 * SECOND_MS, n_salts: int = 1
) -> DataStreamWriter:
    """Join failed requests to severe syslog entries on the same host at most ``within_ms`` apart.

    Each pair is appended once. The streams are joined on host and time bucket, which distributes a busy
    host's state across tasks and compares each event only with those close in time. If individual buckets
    are known to cause skew, ``n_salts`` splits each that many ways per side, multiplying the state size
    by the same factor.
    """
    event_time = col("h_timestamp")
    bucket_ms = 2 * within_ms + 1

    def prepare_join_side(
        events: DataFrame, prefix: str, other_prefix: str
    ) -> DataFrame:
        return deduplicate_by_key(events.select("rowkey"), "rowkey").select(
            col("rowkey").alias(f"{prefix}_rowkey"),
            rowkey_segment("host").alias("host"),
            event_millis().alias("h_timestamp"),
            pmod(F.hash("rowkey"), lit(n_salts)).alias(f"{prefix}_salt"),
            explode(sequence(lit(0), lit(n_salts - 1))).alias(f"{other_prefix}_salt"),
        )

    failures = prepare_join_side(
        log_versions(cells, FAILURE_LOG).filter(has_status_class(col("status"), 5)),
        "request",
        "syslog",
    )
    faults = prepare_join_side(
        log_versions(cells, FAULT_LOG).filter(is_severe()), "syslog", "request"
    )
    candidate_buckets = sequence(
        floor_div(event_time - within_ms, bucket_ms),
        floor_div(event_time + within_ms, bucket_ms),
    )
    pairs = (
        failures.withColumn("slot", floor_div(event_time, bucket_ms))
        .withColumnRenamed("h_timestamp", "failed_ms")
        .join(
            faults.withColumn("slot", explode(candidate_buckets)),
            ["host", "slot", "request_salt", "syslog_salt"],
        )
        .select(
            "request_rowkey",
            "syslog_rowkey",
            "host",
            (event_time - col("failed_ms")).alias("offset_ms"),
        )
        .filter(F.abs("offset_ms") <= within_ms)
    )
    return append_to_parquet(pairs, output_path)


def read_failure_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the pairs written by :func:`pair_failures`."""
    return read_or_empty(spark, output_path, PAIR_SCHEMA)
