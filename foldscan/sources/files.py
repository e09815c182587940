"""File readers for any Spark format, with validation that fails before a job writes any output."""

import posixpath
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldscan.storage import exists, has_data_files, is_directory

# Spark 4 ships the Avro reader and writer, but registers their short name only with an extra package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

FORMAT_BY_EXTENSION = {
    ".avro": AVRO,
    ".parquet": "parquet",
    ".orc": "orc",
    ".json": "json",
    ".jsonl": "json",
}


def resolve_format(name: str) -> str:
    """Return the Spark data source name for a file format or connector."""
    return AVRO if name == "avro" else name


def to_ddl_schema(type_by_column: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in type_by_column.items())


def read_file(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read a file or directory. By default, infer the format from the extension and fall back to Parquet."""
    if not path or not exists(spark, path):
        raise ValueError(f"no such file: {path!r}")
    extension = posixpath.splitext(path.rstrip("/"))[1].lower()
    return spark.read.load(
        path,
        resolve_format(file_format or FORMAT_BY_EXTENSION.get(extension, "parquet")),
        schema,
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .selectExpr(f"cast(null as struct<{schema}>) as row")
        .select("row.*")
        .limit(0)
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a job's output with the declared schema, or return an empty DataFrame if it has no data files."""
    if not has_data_files(spark, path):
        return empty_dataframe(spark, schema)
    # Spark puts partition columns last regardless of their position in the schema, so restore the declared order.
    ordered_cols = [f"`{name}`" for name in StructType.fromDDL(schema).names]
    return spark.read.load(path, resolve_format(file_format), schema).select(
        *ordered_cols
    )


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a Parquet directory or single file in micro-batches of at most ``files_per_batch`` files."""
    if not exists(spark, path):
        raise ValueError(f"no such file: {path!r}")
    if not is_directory(spark, path):
        # The streaming file source accepts only directories and globs, so build a glob that matches just this file.
        parent_dir, filename = posixpath.split(path)
        path = posixpath.join(
            parent_dir, "{" + re.sub(r"([\\*?\[\]{},])", r"\\\1", filename) + "}"
        )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str | tuple[str, ...]], source_name: str
) -> DataFrame:
    """Select the expected columns, raising ``ValueError`` if one is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    for name, types in expected_types.items():
        allowed = (types,) if isinstance(types, str) else types
        if actual_types.get(name) not in allowed:
            raise ValueError(
                f"{source_name} needs a {' or '.join(allowed)} column {name!r}; it has {actual_types}"
            )
    return df.select(*expected_types)
