"""Tab-separated text log archive, partitioned by type, version, year and date."""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    equal_null,
    get,
    isnotnull,
    isnull,
    size,
    split,
    when,
)

from foldscan.functions.text import non_empty, whole_number
from foldscan.logs.events import event_line, with_envelope
from foldscan.logs.formats import HTTP_ACCESS, LogFormat
from foldscan.sinks.folders import (
    partition_path,
    rebalance_for_write,
    overwrite_and_read,
    overwrite_partitions,
    stage_with_partition_filter,
    list_partitions,
)
from foldscan.sinks.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from foldscan.sources.files import read_or_empty
from foldscan.sources.key_scan import KeyScan
from foldscan.storage import has_data_files

PARTITION_COLUMNS = ("h_type", "h_version", "h_year", "h_yearmonthday")
SCHEMA = "h_type string, h_version int, h_year int, h_yearmonthday string, line string"


def to_keyed_lines(cells: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return each decoded cell's ``rowkey``, partition columns and ``line`` (null if it is not a valid event)."""
    line = when(isnotnull("values"), event_line()).alias("line")
    return with_envelope(cells, timezone).select("rowkey", *PARTITION_COLUMNS, line)


def to_archive_lines(events: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return the partition columns and line of each decoded event."""
    return to_keyed_lines(events, timezone).drop("rowkey")


@dataclass(frozen=True)
class TextArchive:
    """Archive of lines holding an ID, a timestamp and a format's fields, without quoting or escaping.

    A line does not identify its event, so the ``_events`` Parquet table stores each line with its row key.
    Runs update that table first and then rebuild the text partitions from it, so an interruption loses no data.
    """

    spark: SparkSession
    path: str

    @property
    def _events(self) -> KeyedTable:
        schema = f"rowkey string, {SCHEMA}"
        keys = ("rowkey", *PARTITION_COLUMNS)
        return KeyedTable(
            self.spark,
            f"{self.path}/_events",
            schema,
            keys,
            PARTITION_COLUMNS,
            keep_tombstones=True,
        )

    def read(self) -> DataFrame:
        """Read all lines with their partition columns. Filters on those columns enable partition pruning."""
        return read_or_empty(self.spark, self.path, SCHEMA, "text")

    def replace(self, lines: DataFrame) -> None:
        """Overwrite each partition in ``lines`` (from :func:`to_keyed_lines`), even if all its lines are null."""
        if not self._start_with(lines):
            lines, partition_filter = stage_with_partition_filter(
                lines, PARTITION_COLUMNS
            )
            self._renew(lines, lambda events: events.filter(partition_filter))

    def add(
        self, lines: DataFrame, scan: KeyScan, formats: Sequence[LogFormat]
    ) -> None:
        """Replace events of ``formats`` in the key ranges of ``scan`` with ``lines`` (from :func:`to_keyed_lines`).

        Other events are preserved, so scans can be rerun in any order and can share a date partition. Raises
        ``ValueError`` if a target partition was written externally, because without row keys its lines
        cannot be distinguished from the scan's.
        """
        if self._start_with(lines):
            return
        lines, partition_filter = stage_with_partition_filter(lines, PARTITION_COLUMNS)
        existing_partitions = {
            "/".join(values)
            for values in list_partitions(self.spark, self.path, PARTITION_COLUMNS)
        }
        if untracked := (
            existing_partitions & _collect_partition_paths(lines)
        ) - _collect_partition_paths(self._events.stored(partition_filter)):
            raise ValueError(
                f"{self.path} has no row keys for {sorted(untracked)}; migrate those dates whole first"
            )
        format_filter = partition_path(PARTITION_COLUMNS[:2]).isin(
            [f"{fmt.type}/{fmt.version}" for fmt in formats]
        )
        self._renew(lines, lambda events: scan.select(events.filter(format_filter)))

    def _start_with(self, lines: DataFrame) -> bool:
        """Run the initial load, which needs no diff, if the archive is new. Return whether it ran."""
        if self._events.exists() or has_data_files(self.spark, self.path):
            return False
        self._events.merge(lines.dropna(subset="line"))
        overwrite_partitions(
            self._events.read().drop("rowkey"), self.path, PARTITION_COLUMNS, "text"
        )
        return True

    def _renew(
        self, lines: DataFrame, filter_in_scope: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the events selected by ``filter_in_scope`` with ``lines``.

        Rewrites every partition that contains or previously contained an in-scope event.
        """
        existing_lines = filter_in_scope(self._events.read()).withColumnRenamed(
            "line", "before"
        )
        changes = lines.join(existing_lines, list(self._events.keys), "full").filter(
            ~equal_null("line", "before")
        )
        self._events.merge(changes.withColumn(TOMBSTONE_COLUMN, isnull("line")))
        partitions = _collect_partition_paths(
            filter_in_scope(self._events.stored())
            .drop(TOMBSTONE_COLUMN)
            .unionByName(lines)
        )
        output_lines = rebalance_for_write(
            self._events.read(partition_path(PARTITION_COLUMNS).isin(partitions)).drop(
                "rowkey"
            ),
            PARTITION_COLUMNS,
        )
        overwrite_partitions(
            output_lines,
            self.path,
            PARTITION_COLUMNS,
            "text",
            owns=lambda *values: "/".join(values) in partitions,
        )

    def parse(
        self, log_format: LogFormat, start_date: datetime.date, end_date: datetime.date
    ) -> tuple[DataFrame, DataFrame]:
        """Parse one format's lines in an inclusive date range.

        Returns the parsed rows, with fields as strings, and the malformed lines with the wrong field count.
        """
        column_names = ["h_id", "h_timestamp", *log_format.fields]
        lines = self.read().filter(
            (col("h_type") == log_format.type)
            & (col("h_version") == log_format.version)
            & col("h_yearmonthday").between(
                start_date.isoformat(), end_date.isoformat()
            )
        )
        split_lines = lines.withColumn("fields", split("line", "\t"))
        is_well_formed = size("fields") == len(column_names)
        parsed_rows = split_lines.filter(is_well_formed).select(
            *[
                non_empty(col("fields")[position]).alias(name)
                for position, name in enumerate(column_names)
            ],
            col("h_yearmonthday").cast("date").alias("event_date"),
        )
        return parsed_rows, split_lines.filter(~is_well_formed).drop("fields")


def _collect_partition_paths(lines: DataFrame) -> set[str]:
    return {
        path
        for (path,) in lines.select(partition_path(PARTITION_COLUMNS))
        .distinct()
        .collect()
    }


def load_access_table(
    archive: TextArchive,
    start_date: datetime.date,
    end_date: datetime.date,
    output: str,
    quarantine: str,
) -> DataFrame:
    """Load archived requests in an inclusive date range into a typed, date-partitioned table and return it.

    Lines with the wrong field count are written to ``quarantine``, using the archive's partition layout.
    """

    def is_in_date_range(*partition_values: str) -> bool:
        return start_date.isoformat() <= partition_values[-1] <= end_date.isoformat()

    parsed_rows, malformed_lines = archive.parse(HTTP_ACCESS, start_date, end_date)
    overwrite_partitions(
        rebalance_for_write(malformed_lines, PARTITION_COLUMNS),
        quarantine,
        PARTITION_COLUMNS,
        "text",
        owns=is_in_date_range,
    )
    typed_rows = parsed_rows.select(
        "h_id",
        col("h_timestamp").try_cast("bigint"),
        "event_date",
        "path",
        "user_agent",
        whole_number(col("status")).cast("int").alias("status"),
        whole_number(col("duration")).alias("duration"),
        whole_number(col("size")).alias("size"),
        "content_type",
    )
    return overwrite_and_read(
        rebalance_for_write(typed_rows, ["event_date"]),
        output,
        ["event_date"],
        owns=is_in_date_range,
    )


def summarize_partitions(archive: TextArchive) -> DataFrame:
    """Compute each partition's line count, distinct ID count and time range directly from the text files."""
    fields = split("line", "\t", 3)
    event_ms = get(fields, 1).try_cast("bigint")
    return (
        archive.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("n_lines"),
            count_distinct(fields[0]).alias("n_ids"),
            F.min(event_ms).alias("first_ms"),
            F.max(event_ms).alias("last_ms"),
        )
    )
