"""Quarantine for cells that a migration could not export, with their reject reason and raw payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit

from foldscan.logs.events import CELL_KEY_COLUMNS, filter_rejected
from foldscan.sinks.keyed_table import TOMBSTONE_COLUMN, KeyedTable

SCHEMA = (
    "rowkey string, qualifier string, reason string, cell_ts bigint, payload binary"
)


class Quarantine:
    """A table with one row per rejected cell, partitioned by reason."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            SCHEMA,
            keys=(*CELL_KEY_COLUMNS, "reason"),
            folder_by=("reason",),
        )

    def read(self) -> DataFrame:
        """Read the quarantined cells."""
        return self._table.read()

    def update(self, decoded: DataFrame) -> None:
        """Upsert rejects from the latest decoded cells and delete entries whose reason no longer applies."""
        changes = filter_rejected(decoded).withColumn(TOMBSTONE_COLUMN, lit(False))
        if self._table.exists():
            new_reasons = decoded.select(
                *CELL_KEY_COLUMNS, col("reason").alias("verdict")
            )
            stale = (
                self.read()
                .join(new_reasons, list(CELL_KEY_COLUMNS))
                .filter(~equal_null("reason", "verdict"))
            )
            changes = changes.unionByName(_to_tombstones(stale.drop("verdict")))
        self._table.merge(changes)

    def release(self, cells: DataFrame) -> None:
        """Delete the given cells, which must have been read from this quarantine."""
        self._table.merge(_to_tombstones(cells))


def _to_tombstones(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {"payload": lit(None).cast("binary"), TOMBSTONE_COLUMN: lit(True)}
    )
