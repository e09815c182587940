"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BLOB": "binary",
    "TIMESTAMP": "timestamp_ntz",
}


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        map(_normalize_value, (df.select(*columns) if columns else df).collect())
    )


def row_multiset(*rows: tuple) -> Counter:
    """Build a multiset of expected rows for comparison with :func:`collect_row_multiset`."""
    return Counter(rows)


def get_data_file_mtimes(data_dir: Path) -> dict[str, int]:
    """Map each data file under ``data_dir`` to its modification time, to detect whether a job rewrote it."""
    return {
        str(path.relative_to(data_dir)): path.stat().st_mtime_ns
        for path in data_dir.rglob("part-*")
    }


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(
            zip(relation.columns, types)
        ), f"{df.dtypes} against {relation.columns} {types}"
        expected = relation.fetchall()

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual, expected = (
        sorted(map(_normalize_value, rows), key=non_float_sort_key)
        for rows in (df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} against {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"
