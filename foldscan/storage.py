"""Durable intermediate storage on the cluster's shared file system.

All state that must survive executor loss (checkpoints, intermediate tables, progress markers) is
written through this module. It only deletes scratch tables created by the current process.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Without this, the shuffle files from a table write remain on disk until a JVM garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Below this limit, a task writes both partitions concurrently without sorting. Each writer gets half the usual buffer.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(64 << 20)}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names of the direct children of ``directory``, or nothing if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    fs, source = _resolve_hadoop_path(spark, path)
    target = _resolve_hadoop_path(spark, new_path)[1]
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path!r} to {new_path!r}")


def has_data_files(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has entries visible to readers, ignoring marker and staging files."""
    return any(
        not name.startswith(("_", ".")) for name in list_directory(spark, directory)
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="foldscan-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/foldscan/{name}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


class Scratch:
    """Context manager that tracks the scratch tables written in its scope and deletes them on exit.

    Tables written outside any ``with`` block are deleted when the process exits.
    """

    def __init__(self):
        self._written = {}

    def __enter__(self) -> "Scratch":
        self._outer = _current_scratch.get()
        _current_scratch.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _current_scratch.set(self._outer)
        self.release_all()

    def table(
        self,
        df: DataFrame,
        options: Mapping[str, str] | None = None,
        folder_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as Parquet to a new scratch directory and read it back."""
        spark = df.sparkSession
        path = new_scratch_path(spark, "scratch")
        with changed_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.options(**(options or {})).parquet(path, partitionBy=folder_by)
        table = spark.read.schema(df.schema).parquet(path)
        self._written[table] = _resolve_hadoop_path(spark, path)
        return table

    def result(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write a scratch table in the enclosing scope so that it outlives this one."""
        return self._outer.table(df, options)

    def release(self, table: DataFrame) -> None:
        """Delete one of this scope's tables early. It must not be read afterwards."""
        fs, hadoop_path = self._written.pop(table)
        fs.delete(hadoop_path, True)

    def release_all(self) -> None:
        """Delete all of this scope's tables, unless the JVM has already shut down."""
        with suppress(Py4JError, ConnectionError):
            for table in list(self._written):
                self.release(table)


_current_scratch: ContextVar[Scratch] = ContextVar("scratch_owner", default=Scratch())
atexit.register(_current_scratch.get().release_all)


def write_scratch_table(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table.

    Unlike :func:`checkpoint_rows`, this gives the planner accurate size statistics and allows column
    pruning. The table is deleted when the innermost active :class:`Scratch` exits.
    """
    return _current_scratch.get().table(df, options)


def write_partitioned_scratch_table(df: DataFrame, flag_col: str) -> DataFrame:
    """Write a scratch table partitioned by the boolean column ``flag_col``, so filters on it prune partitions."""
    with changed_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        return _current_scratch.get().table(
            df, _SMALL_ROW_GROUP_OPTIONS, folder_by=[flag_col]
        )


def split_to_scratch_tables(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Write a scratch table partitioned on ``condition`` and return the matching and the remaining rows."""
    table = write_partitioned_scratch_table(
        df.withColumn("_meets", condition.eqNullSafe(True)), "_meets"
    )
    return table.filter("_meets").drop("_meets"), table.filter(~col("_meets")).drop(
        "_meets"
    )


class ObservedMetrics:
    """Named aggregates collected during an action on ``self.rows``, without an extra pass over the data."""

    def __init__(self, df: DataFrame, **aggregates: Column):
        self._source = df
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._aggregates)

    def totals(self) -> dict:
        """Return the aggregate values. Call this after the action has run."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # When no rows reach the action, Spark prunes the plan, including the observation.
            return self._source.agg(*self._aggregates).first().asDict()


def checkpoint_and_observe(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, object]:
    """Checkpoint ``df`` and return it with the value of ``aggregate``, computed in the same pass."""
    metrics = ObservedMetrics(df, value=aggregate)
    return checkpoint_rows(metrics.rows), metrics.totals()["value"]


@dataclass(frozen=True)
class ProgressMarkers:
    """A durable set of names, stored as empty marker files so that each is recorded atomically."""

    spark: SparkSession
    folder: str

    def add(self, name: str) -> None:
        """Create the marker for ``name``. This is idempotent."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, f"{self.folder}/{name}")
        fs.createNewFile(hadoop_path)

    def names(self) -> set[str]:
        """Return all recorded marker names."""
        return set(list_directory(self.spark, self.folder))
