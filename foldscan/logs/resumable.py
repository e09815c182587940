"""Resumable migration of the full event store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from foldscan.functions.keys import event_millis, is_event_key
from foldscan.functions.times import calendar_date
from foldscan.logs.events import get_latest_versions, with_values
from foldscan.logs.formats import ARCHIVED_FORMATS, LogFormat, get_qualifiers
from foldscan.logs.text_archive import TextArchive, to_keyed_lines
from foldscan.sinks.folders import rebalance_for_write
from foldscan.sources.event_store import filter_log_cells
from foldscan.storage import ProgressMarkers, Scratch


class ResumableMigration:
    """Archives the store in batches of dates, marking each completed date in ``output/_finished``.

    A date is marked only after its partitions are written, and unmarked dates are overwritten in full,
    so a run can be resumed from any point without losing or duplicating lines.
    """

    def __init__(
        self,
        cells: DataFrame,
        output: str,
        formats: Sequence[LogFormat] = ARCHIVED_FORMATS,
    ):
        self.archive = TextArchive(cells.sparkSession, output)
        self._finished = ProgressMarkers(cells.sparkSession, f"{output}/_finished")
        self._formats = formats
        self._versions = filter_log_cells(cells, get_qualifiers(formats)).filter(
            is_event_key()
        )

    def pending_dates(self) -> list[str]:
        """Return the dates not yet migrated, in ascending order, without reading payloads."""
        stored_dates = {
            date
            for (date,) in self._versions.select(_event_date()).distinct().collect()
        }
        return sorted(stored_dates - self._finished.names())

    def lines_of(self, dates: Sequence[str]) -> DataFrame:
        """Build the keyed archive lines for ``dates``. Only cells from those dates are parsed and shuffled."""
        versions = self._versions.filter(_event_date().isin(list(dates)))
        return to_keyed_lines(
            get_latest_versions(with_values(versions, self._formats).drop("payload"))
        )

    def run(self, dates_per_step: int = 16, max_dates: int | None = None) -> list[str]:
        """Migrate the pending dates, or only the first ``max_dates``, and return the dates completed.

        Multi-batch runs stage their lines by date first, so the store is read once rather than per batch.
        """
        if dates_per_step < 1:
            raise ValueError("a step must cover at least one date")
        dates = self.pending_dates()[:max_dates]
        with Scratch() as scratch:
            lines, partition_cols = self.lines_of(dates), ["h_yearmonthday"]
            if len(dates) > dates_per_step:
                lines = scratch.table(
                    rebalance_for_write(lines, partition_cols), folder_by=partition_cols
                )
            for offset in range(0, len(dates), dates_per_step):
                batch_dates = dates[offset : offset + dates_per_step]
                self.archive.replace(
                    lines.filter(col("h_yearmonthday").isin(batch_dates))
                )
                for date in batch_dates:
                    self._finished.add(date)
        return dates


def _event_date() -> Column:
    return calendar_date(event_millis()).cast("string")
