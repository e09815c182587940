"""Row count reconciliation to verify that a full migration accounted for every source row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    octet_length,
)

from foldscan.functions.columns import select_case
from foldscan.logs.events import CELL_KEY_COLUMNS
from foldscan.logs.formats import ARCHIVED_FORMATS, LogFormat, get_qualifiers
from foldscan.logs.migration import Migration
from foldscan.logs.quarantine import Quarantine
from foldscan.logs.text_archive import TextArchive
from foldscan.sinks.folders import every_folder, overwrite_and_read
from foldscan.sources.event_store import LOG_FAMILY, filter_log_cells

CLASSES = (
    "n_repeated",
    "n_superseded",
    "n_empty",
    "n_unrouted",
    "n_rejected",
    "n_archived",
)


class ReconciliationError(RuntimeError):
    """Raised when archive and quarantine row counts do not reconcile with the store."""


def build_reconciliation_report(
    cells: DataFrame,
    archive: TextArchive,
    quarantine: Quarantine,
    formats: Sequence[LogFormat] = ARCHIVED_FORMATS,
) -> DataFrame:
    """Return the source row count per qualifier, broken down by the categories in ``CLASSES``.

    Archived and rejected rows are counted from the output files and the rest from the store, without
    parsing payloads. A missing or duplicated line therefore sets ``balanced`` to false.
    """
    is_routed = col("qualifier").isin(get_qualifiers(formats))
    source_counts = (
        filter_log_cells(cells)
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(
            count("*").alias("rows"),
            count_distinct("cell_ts").alias("versions"),
            max_by(octet_length("payload") == 0, "cell_ts").alias("empty"),
        )
        .groupBy("qualifier")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum(col("rows") - col("versions")).alias("n_repeated"),
            F.sum(col("versions") - 1).alias("n_superseded"),
            count_if("empty").alias("n_empty"),
            count_if(~col("empty") & ~is_routed).alias("n_unrouted"),
        )
    )
    rejected_counts = (
        quarantine.read()
        .filter(is_routed)
        .groupBy("qualifier")
        .agg(count("*").alias("n_rejected"))
    )
    qualifier_by_partition = {
        f"{fmt.type}/{fmt.version}": lit(fmt.qualifier) for fmt in formats
    }
    qualifier = select_case(
        concat_ws("/", "h_type", "h_version"), qualifier_by_partition
    )
    archived_counts = (
        archive.read()
        .groupBy(qualifier.alias("qualifier"))
        .agg(count("*").alias("n_archived"))
    )
    return (
        source_counts.join(rejected_counts, "qualifier", "full")
        .join(archived_counts, "qualifier", "full")
        .fillna(0)
        .select(
            "qualifier",
            "n_rows",
            *CLASSES,
            (sum(map(col, CLASSES)) == col("n_rows")).alias("balanced"),
        )
    )


def write_and_validate_report(report_df: DataFrame, report_path: str) -> DataFrame:
    """Write the report to ``report_path`` and return it. Raise ``ReconciliationError`` on a count mismatch."""
    report_df = report_df.withColumn("family", lit(LOG_FAMILY))
    written = overwrite_and_read(
        report_df, report_path, ["family"], "json", owns=every_folder
    ).drop("family")
    if not written.filter(~col("balanced")).isEmpty():
        raise ReconciliationError(
            f"some stored rows are not accounted for; see {report_path}"
        )
    return written


def migrate_and_reconcile(cells: DataFrame, output_path: str) -> DataFrame:
    """Migrate and reconcile a full store, writing ``archive``, ``quarantine`` and ``report`` under ``output_path``."""
    spark = cells.sparkSession
    archive_path = f"{output_path}/archive"
    quarantine_path = f"{output_path}/quarantine"
    Migration(cells, quarantine=quarantine_path).run_all(archive_path)
    report_df = build_reconciliation_report(
        cells, TextArchive(spark, archive_path), Quarantine(spark, quarantine_path)
    )
    return write_and_validate_report(report_df, f"{output_path}/report")
