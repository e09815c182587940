"""Migration driven by a log format registry, so new formats can be added without code changes."""

import logging
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from foldscan.logs.events import (
    CELL_KEY_COLUMNS,
    current_events,
    event_line,
    with_envelope,
)
from foldscan.logs.formats import PathFormat, get_qualifiers
from foldscan.sinks.folders import (
    every_folder,
    rebalance_for_write,
    overwrite_partitions,
)
from foldscan.sources.event_store import LOG_FAMILY, filter_log_cells
from foldscan.sources.files import read_or_empty, require_columns
from foldscan.storage import ObservedMetrics

log = logging.getLogger(__name__)

REGISTRY_COLUMNS = {
    "qualifier": "string",
    "field_id": ("bigint", "int"),
    "field_name": "string",
    "field_path": "string",
}
LINE_SCHEMA = "rowkey string, qualifier string, h_yearmonthday string, line string"
COVERAGE_SCHEMA = "family string, qualifier string, registered boolean, n_rows bigint"

# The registry is embedded in the query plan, so cap it at the size of a hand-maintained table.
MAX_REGISTRY_ROWS = 10_000


def registered_formats(registry: DataFrame) -> list[PathFormat]:
    """Build one format per registry qualifier, with its fields ordered by ``field_id``."""
    rows = require_columns(registry, REGISTRY_COLUMNS, "the format registry").take(
        MAX_REGISTRY_ROWS + 1
    )
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError(f"the format registry has more than {MAX_REGISTRY_ROWS} rows")
    formats = []
    for qualifier, fields in groupby(sorted(rows), key=lambda row: row.qualifier):
        names, paths = zip(*[(row.field_name, row.field_path) for row in fields])
        formats.append(PathFormat(qualifier, names, paths))
    return formats


def migrate_registered(cells: DataFrame, registry: DataFrame, output: str) -> None:
    """Write the row key and line of each event in a registered format to ``output/lines``.

    Lines are partitioned by qualifier and date. ``output/coverage`` lists each stored qualifier
    with its row count and whether it is registered.
    """
    formats = registered_formats(registry)
    if formats:
        partition_cols = ["qualifier", "h_yearmonthday"]
        qualifiers = get_qualifiers(formats)
        lines = with_envelope(current_events(cells, formats)).select(
            *CELL_KEY_COLUMNS, "h_yearmonthday", event_line()
        )
        overwrite_partitions(
            rebalance_for_write(lines, partition_cols),
            f"{output}/lines",
            partition_cols,
            owns=lambda qualifier, date: qualifier in qualifiers,
        )

    is_registered = col("qualifier").isin(get_qualifiers(formats))
    qualifier_counts = (
        filter_log_cells(cells).groupBy("qualifier").agg(count("*").alias("n_rows"))
    )
    coverage = qualifier_counts.withColumns(
        {"family": lit(LOG_FAMILY), "registered": is_registered}
    )
    metrics = ObservedMetrics(coverage, unregistered=count_if(~col("registered")))
    overwrite_partitions(
        metrics.rows, f"{output}/coverage", ["family"], owns=every_folder
    )
    if n_unregistered := metrics.totals()["unregistered"]:
        log.warning(
            "%d stored qualifiers are not registered; see %s/coverage",
            n_unregistered,
            output,
        )


def read_registered(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines written by :func:`migrate_registered`."""
    return read_or_empty(spark, f"{output}/lines", LINE_SCHEMA)


def unregistered_qualifiers(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored qualifiers that were missing from the registry in the last :func:`migrate_registered` run."""
    coverage = read_or_empty(spark, f"{output}/coverage", COVERAGE_SCHEMA)
    return coverage.filter(~col("registered")).select("qualifier", "n_rows")
