"""Readers for the event store's two export formats: versioned cells and wide rows of current values.

Jobs operate on cells, ``(rowkey, family, qualifier, cell_ts, payload)``. Any connector that returns
these columns can replace the readers in this module.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from foldscan.sources.files import (
    read_file,
    read_stream,
    require_columns,
    to_ddl_schema,
)

CELL_COLUMNS = {
    "rowkey": "string",
    "family": "string",
    "qualifier": "string",
    "cell_ts": "bigint",
    "payload": "binary",
}
CELL_SCHEMA = to_ddl_schema(CELL_COLUMNS)

# The column family that holds the logs, and the qualifiers that a scan fetches from it.
LOG_FAMILY = "system"
SCANNED_QUALIFIERS = ("p-api_access-json-1", "p-http_access-json-1", "p-syslog-json-1")


def select_cell_columns(df: DataFrame) -> DataFrame:
    """Select the cell columns from ``df``, raising ``ValueError`` if one is missing or has the wrong type.

    Row key, family and qualifier may be binary, the store's native type, and are then decoded as UTF-8.
    """
    allowed_types = {
        name: (dtype, "binary") if dtype == "string" else dtype
        for name, dtype in CELL_COLUMNS.items()
    }
    cells_df = require_columns(df, allowed_types, "the cell table")
    binary_cols = [
        name for name, dtype in cells_df.dtypes if dtype != CELL_COLUMNS[name]
    ]
    return cells_df.withColumns(
        {name: make_valid_utf8(col(name).cast("string")) for name in binary_cols}
    )


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored versions of every cell."""
    return select_cell_columns(read_file(spark, path))


def stream_cells(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read cell versions as a streaming DataFrame."""
    return read_stream(spark, path, CELL_SCHEMA, files_per_batch)


def filter_log_cells(
    cells_df: DataFrame, qualifiers: Sequence[str] | None = None
) -> DataFrame:
    """Filter cells to the log family and, optionally, to ``qualifiers``. Both filters are pushed down to the scan."""
    logs_df = cells_df.filter(col("family") == LOG_FAMILY).drop("family")
    return (
        logs_df
        if qualifiers is None
        else logs_df.filter(col("qualifier").isin(list(qualifiers)))
    )


def unpivot_rows(
    wide_df: DataFrame, qualifiers: Sequence[str] = SCANNED_QUALIFIERS
) -> DataFrame:
    """Unpivot wide rows into ``(rowkey, qualifier, payload)``, with one row per non-empty payload.

    Each payload column is named after its qualifier, using either hyphens or underscores. Raises
    ``ValueError`` if the row key column or a payload column is missing.
    """
    payload_cols = {
        name: name if name in wide_df.columns else name.replace("-", "_")
        for name in qualifiers
    }
    expected_types = dict.fromkeys(
        ["rowkey", *payload_cols.values()], ("binary", "string")
    )
    return (
        require_columns(wide_df, expected_types, "the wide event table")
        .select(
            col("rowkey").cast("string"),
            *[
                col(column).cast("binary").alias(qualifier)
                for qualifier, column in payload_cols.items()
            ],
        )
        .unpivot("rowkey", list(payload_cols), "qualifier", "payload")
        .filter(octet_length("payload") > 0)
    )
