"""An incrementally updated log archive that handles late-arriving, overwritten and recovered cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, isnull, lit

from foldscan.functions.columns import select_case, floor_div
from foldscan.functions.keys import has_hyphenated_host, is_event_key, full_hostname
from foldscan.functions.times import HOUR_MS
from foldscan.logs.events import (
    CELL_KEY_COLUMNS,
    get_latest_versions,
    decode,
    event_line,
    with_envelope,
    with_values,
)
from foldscan.logs.formats import ARCHIVED_FORMATS, LogFormat, get_qualifiers
from foldscan.logs.quarantine import Quarantine
from foldscan.operators.groups import skew_safe_join
from foldscan.sinks.folders import stage_with_partition_filter
from foldscan.sinks.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from foldscan.sources.event_store import LOG_FAMILY, filter_log_cells
from foldscan.storage import ProgressMarkers, Scratch, ObservedMetrics, checkpoint_rows

HEADER_SCHEMA = (
    "rowkey string, qualifier string, cell_ts bigint, replaced boolean, "
    "h_type string, h_yearmonthday string, host string, h_id string, h_timestamp bigint"
)


class EventArchive:
    """A Parquet table of flattened events, one row per cell, partitioned by type and date.

    ``cell_ts`` identifies the row's version, and ``replaced`` is true if it overwrote an archived
    version. Malformed versions are stored as tombstones so that older versions cannot be reinserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        formats: Sequence[LogFormat] = ARCHIVED_FORMATS,
    ):
        self.formats = formats
        self._fields = list(
            dict.fromkeys(name for log_format in formats for name in log_format.fields)
        )
        schema = ", ".join(
            [HEADER_SCHEMA, *[f"`{name}` string" for name in self._fields]]
        )
        self._table = KeyedTable(
            spark,
            path,
            schema,
            CELL_KEY_COLUMNS,
            ("h_type", "h_yearmonthday"),
            keep_tombstones=True,
        )
        self._positions = ProgressMarkers(spark, f"{path}/_read_until")
        checksum_schema = "hour bigint, n_cells bigint, checksum bigint, family string"
        self._hours = KeyedTable(
            spark, f"{path}/_read_hours", checksum_schema, ("hour",), ("family",)
        )

    def read(self) -> DataFrame:
        """Read the archived events. Fields not defined by an event's format are null."""
        return self._table.read()

    def lines(self) -> DataFrame:
        """Return the archived events formatted as text archive lines."""
        values = {fmt.qualifier: array(*fmt.fields) for fmt in self.formats}
        return self.read().select(
            "rowkey",
            "h_type",
            "h_yearmonthday",
            event_line(select_case(col("qualifier"), values)),
        )

    def merge(self, versions: DataFrame) -> None:
        """Upsert one version per cell, treating malformed versions (null ``values``) as deletes.

        Only changes are written. Versions that are not newer than the archived version are ignored.
        """
        changes = with_envelope(versions).withColumns(
            {
                **{name: self._field(name) for name in self._fields},
                "host": full_hostname(),
                "replaced": lit(False),
                TOMBSTONE_COLUMN: col("values").isNull(),
            }
        )
        if not self._table.exists():
            self._table.merge(changes)
            return

        changes, partition_filter = stage_with_partition_filter(
            changes.drop("values", "payload"), self._table.folder_by
        )
        archived = self._table.stored(partition_filter).select(
            *CELL_KEY_COLUMNS, "cell_ts", TOMBSTONE_COLUMN
        )
        newer_versions = (
            changes.join(
                archived.toDF(*CELL_KEY_COLUMNS, "archived_ts", "was_deleted"),
                list(CELL_KEY_COLUMNS),
                "left",
            )
            .filter(isnull("archived_ts") | (col("cell_ts") > col("archived_ts")))
            .withColumn("replaced", col("was_deleted").eqNullSafe(False))
        )
        self._table.merge(newer_versions)

    def archivable(self, cells: DataFrame) -> DataFrame:
        """Filter to log cells with a supported qualifier and a valid event key, regardless of payload."""
        return cells.filter(
            col("qualifier").isin(get_qualifiers(self.formats)) & is_event_key()
        )

    def load(self, cells: DataFrame, quarantine: Quarantine) -> None:
        """Run a full load of the store, archiving events and routing rejected cells to ``quarantine``."""
        decoded = checkpoint_rows(
            get_latest_versions(decode(filter_log_cells(cells), self.formats))
        )
        quarantine.update(decoded)
        self.merge(self.archivable(decoded))

    def read_position(self) -> int | None:
        """Return the ``cell_ts`` high-water mark of :meth:`catch_up`, or ``None`` if none is recorded yet."""
        return max(map(int, self._positions.names()), default=None)

    def catch_up(self, cells: DataFrame, until: int | None = None) -> None:
        """Incrementally merge unprocessed cells, optionally limited to ``cell_ts < until``.

        Clock skew between writers means a cell can arrive with a timestamp below the high-water mark.
        The archive therefore stores an hourly checksum of processed cells and reprocesses any hour whose
        checksum has changed. Change detection does not read payloads, and the merge is idempotent.
        """
        cell_ts = col("cell_ts")
        versions = self.archivable(filter_log_cells(cells)).withColumn(
            "hour", floor_div(cell_ts, HOUR_MS)
        )
        versions = versions if until is None else versions.filter(cell_ts < until)
        checksum_aggs = count("*").alias("n_cells"), F.sum(
            F.hash(*CELL_KEY_COLUMNS, cell_ts)
        ).alias("checksum")
        hourly_checksums = versions.groupBy("hour").agg(
            *checksum_aggs, F.max(cell_ts).alias("last_ts")
        )
        changed_hours = hourly_checksums.join(
            self._hours.read(), ["hour", "n_cells", "checksum"], "left_anti"
        )
        metrics = ObservedMetrics(
            changed_hours, first_hour=F.min("hour"), last_ts=F.max("last_ts")
        )
        with Scratch() as scratch:
            changed_hours, bounds = scratch.table(metrics.rows), metrics.totals()
            if bounds["last_ts"] is None:
                return
            recent = versions.filter(cell_ts >= bounds["first_hour"] * HOUR_MS)
            pending = skew_safe_join(
                recent, changed_hours.select("hour"), ["hour"], "left_semi"
            ).drop("hour")
            self.merge(
                get_latest_versions(with_values(pending, self.formats).drop("payload"))
            )
            self._positions.add(str(bounds["last_ts"] if until is None else until))
            self._hours.merge(changed_hours.withColumn("family", lit(LOG_FAMILY)))

    def _field(self, name: str) -> Column:
        indices = {
            fmt.qualifier: fmt.fields.index(name)
            for fmt in self.formats
            if name in fmt.fields
        }
        return select_case(
            col("qualifier"),
            {qualifier: get("values", index) for qualifier, index in indices.items()},
        )


def recover_hyphenated_hosts(archive: EventArchive, quarantine: Quarantine) -> None:
    """Replay events that were quarantined only for a hyphenated hostname into the archive.

    Events are removed from quarantine last, so an interrupted replay can be retried without data loss.
    """
    quarantined = quarantine.read().filter(
        (col("reason") == "bad_rowkey") & has_hyphenated_host()
    )
    recovered = checkpoint_rows(
        with_values(quarantined, archive.formats).filter(col("values").isNotNull())
    )
    archive.merge(recovered)
    quarantine.release(recovered)
