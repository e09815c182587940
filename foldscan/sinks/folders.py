"""Helpers for writing partitioned output with dynamic partition overwrite."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, concat_ws

from foldscan.sources.files import read_or_empty, to_ddl_schema, resolve_format
from foldscan.storage import (
    ObservedMetrics,
    checkpoint_and_observe,
    list_directory,
    rename,
)

# Readers ignore names that start with an underscore. The output's owner decides when to clean up this directory.
RETIRED_DIR = "_retired"

# Takes a partition's values as strings and returns whether the job owns all data in that partition.
PartitionPredicate = Callable[..., bool]


def every_folder(*values: str) -> bool:
    """Match every partition. Pass this as ``owns`` for a job that always writes its whole table."""
    return True


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns before writing many partitions, such as one per date.

    Otherwise every task would write a small file to every partition. Rebalancing produces one file
    for a small partition and splits a large one across tasks according to its size.
    """
    return df.hint("rebalance", *partition_cols)


def list_partitions(
    spark: SparkSession, path: str, partition_cols: Sequence[str]
) -> dict[tuple[str, ...], str]:
    """Map each partition's values to its ``column=value`` directory, relative to ``path``."""
    partitions = {(): ""}
    for column in partition_cols:
        partitions = {
            (*values, unquote(name.removeprefix(f"{column}="))): f"{parent}/{name}"
            for values, parent in partitions.items()
            for name in list_directory(spark, path + parent)
            if name.startswith(f"{column}=")
        }
    return partitions


def retire_partitions(
    spark: SparkSession, path: str, partition_dirs: Iterable[str]
) -> None:
    """Remove partitions from the table by moving their directories, relative to ``path``, under ``_retired``."""
    archive_path = f"{path}/{RETIRED_DIR}/{uuid.uuid4().hex}"
    for subdir in partition_dirs:
        rename(spark, path + subdir, archive_path + subdir)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    owns: PartitionPredicate | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, overwriting the partitions that receive rows.

    Existing partitions that receive no rows are retired if they match ``owns``. Everything else under
    ``path`` is left untouched.
    """
    if not partition_cols:
        raise ValueError("name at least one column to form folders by")
    existing = list_partitions(df.sparkSession, path, partition_cols) if owns else {}
    owned = {values: subdir for values, subdir in existing.items() if owns(*values)}
    metrics = ObservedMetrics(
        df,
        filled=collect_set(
            array(*[col(name).cast("string") for name in partition_cols])
        ),
    )
    writer = (
        (metrics.rows if owned else df)
        .write.format(resolve_format(file_format))
        .partitionBy(*partition_cols)
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(path)
    if owned:
        written = set(map(tuple, metrics.totals()["filled"]))
        retire_partitions(
            df.sparkSession,
            path,
            [subdir for values, subdir in owned.items() if values not in written],
        )


def overwrite_and_read(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    owns: PartitionPredicate | None = None,
) -> DataFrame:
    """Write ``df`` with :func:`overwrite_partitions`, then read the whole table back."""
    overwrite_partitions(df, path, partition_cols, file_format, owns)
    return read_or_empty(
        df.sparkSession, path, to_ddl_schema(dict(df.dtypes)), file_format
    )


def partition_path(partition_cols: Sequence[str]) -> Column:
    """Join a row's partition values with ``/``. Filtering on the result enables partition pruning."""
    return concat_ws("/", *partition_cols)


def stage_with_partition_filter(
    df: DataFrame, partition_cols: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Checkpoint ``df`` and return it with a filter that matches the partitions of its rows."""
    df, partition_paths = checkpoint_and_observe(
        df, collect_set(partition_path(partition_cols))
    )
    return df, partition_path(partition_cols).isin(partition_paths)
