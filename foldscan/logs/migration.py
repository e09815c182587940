"""Migrate logs from the event store to the text archive."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from foldscan.functions.keys import is_event_key
from foldscan.logs.events import REJECT_REASONS, get_latest_versions, decode
from foldscan.logs.formats import ARCHIVED_FORMATS, LogFormat, get_qualifiers
from foldscan.logs.quarantine import Quarantine
from foldscan.logs.text_archive import TextArchive, to_keyed_lines
from foldscan.sources.event_store import (
    select_cell_columns,
    filter_log_cells,
    unpivot_rows,
)
from foldscan.sources.key_scan import KeyScan
from foldscan.storage import ObservedMetrics, checkpoint_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MigrationReport:
    """Counts of archived events, and of skipped cells by reason, for a single run.

    These are observed metrics and can overcount when lost tasks are recomputed. The output files are
    unaffected, and reconciliation takes its counts from those files.
    """

    archived: int
    skipped: dict[str, int]


@dataclass(frozen=True)
class Migration:
    """A job that exports logs from ``store``, which contains either versioned cells or wide rows.

    ``formats`` selects the logs to export and ``zone`` is the time zone for date partitions. Cells that
    cannot be exported are counted and skipped, and also written to the ``quarantine`` path if set.
    """

    store: DataFrame
    formats: Sequence[LogFormat] = ARCHIVED_FORMATS
    zone: str = "UTC"
    quarantine: str | None = None

    def run(
        self,
        output_path: str,
        start: int | str,
        end: int | str,
        prefixes: str | Iterable[str],
    ) -> MigrationReport:
        """Archive events for the given prefixes from ``start`` (inclusive) to ``end`` (exclusive).

        Times are epoch milliseconds and ``prefixes`` are comma-separated ``pool-source`` pairs.
        Invalid arguments or missing store columns raise ``ValueError`` before any data is read.
        """
        return self.run_scan(output_path, KeyScan.of(start, end, prefixes))

    def run_scan(self, output_path: str, scan: KeyScan) -> MigrationReport:
        """Archive events in the key ranges of ``scan``, which may use salts other than the default ten.

        Overwrites all archived data within those ranges and leaves the rest unchanged.
        """
        archive = TextArchive(self.store.sparkSession, output_path)
        decoded = self._decode(scan.select(self.store), get_qualifiers(self.formats))
        return self._export(
            decoded, lambda lines: archive.add(lines, scan, self.formats)
        )

    def run_all(self, output_path: str) -> MigrationReport:
        """Archive all events regardless of salt or prefix, overwriting their date partitions.

        Dates with no cells in the store are unchanged. Cells in other formats go to the quarantine, if set.
        """
        decoded = self._decode(
            self.store, None if self.quarantine else get_qualifiers(self.formats)
        )
        return self._export(
            decoded, TextArchive(self.store.sparkSession, output_path).replace
        )

    def _decode(self, store: DataFrame, qualifiers: Sequence[str] | None) -> DataFrame:
        if "qualifier" in store.columns:
            cells = filter_log_cells(select_cell_columns(store), qualifiers)
            return get_latest_versions(decode(cells, self.formats))
        # Wide rows only contain the latest values, so no deduplication is needed.
        cells = unpivot_rows(store, get_qualifiers(self.formats)).withColumn(
            "cell_ts", lit(None).cast("bigint")
        )
        return decode(cells, self.formats)

    def _export(
        self, decoded: DataFrame, write_lines: Callable[[DataFrame], None]
    ) -> MigrationReport:
        spark = self.store.sparkSession
        reason = col("reason")
        skip_counts = {name: count_if(reason == name) for name in REJECT_REASONS}
        metrics = ObservedMetrics(
            decoded, archived=count_if(reason.isNull()), **skip_counts
        )
        decoded = metrics.rows
        if self.quarantine:
            decoded = checkpoint_rows(decoded)
            Quarantine(spark, self.quarantine).update(decoded)
        is_routed = col("qualifier").isin(get_qualifiers(self.formats))
        partitionable_cells = decoded.filter(
            reason.isNull() | (is_routed & is_event_key())
        )
        write_lines(to_keyed_lines(partitionable_cells, self.zone))

        totals = metrics.totals()
        report = MigrationReport(
            totals["archived"],
            {name: totals[name] for name in skip_counts if totals[name]},
        )
        if report.skipped:
            log.warning(
                "archived %d events and skipped %s", report.archived, report.skipped
            )
        return report
