"""Upserts and deletes on an append-only set of immutable Parquet files."""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from foldscan.operators.groups import latest_per_key
from foldscan.sinks.folders import rebalance_for_write
from foldscan.sources.files import empty_dataframe
from foldscan.storage import ProgressMarkers, ObservedMetrics

TOMBSTONE_COLUMN = "deleted"

# Compaction threshold: a commit is compacted with all later commits once there are at least this many
# of them and together they hold at least this many times its row count.
_FOLLOWERS = 3


class _Commit(NamedTuple):
    """Metadata for the commit directory that holds the merges numbered ``first`` through ``last``."""

    first: int
    last: int
    n_rows: int
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where a merge writes only the changed rows.

    Each merge writes its rows and tombstones to a new directory, which becomes visible only once its
    marker is added to ``_commits``, so a job can safely fail at any point. Reads return the latest row
    per key. Compaction also writes a new directory, and retains the old ones for in-flight readers.

    Keys must be non-null, a key's partition values (``folder_by``) must never change, and concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    folder_by: tuple[str, ...]
    keep_tombstones: bool = False

    @property
    def _marks(self) -> ProgressMarkers:
        return ProgressMarkers(self.spark, f"{self.path}/_commits")

    def _commits(self) -> list[_Commit]:
        """Return the commits not superseded by a compaction, oldest first."""
        all_commits = [
            _Commit(*map(int, name.split(".")[:3]), name.split(".")[3])
            for name in self._marks.names()
        ]
        live_commits = []
        for commit in sorted(all_commits, key=lambda c: (c.first, -c.last)):
            if not live_commits or commit.first > live_commits[-1].last:
                live_commits.append(commit)
        return live_commits

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._marks.names())

    def has_merged(self, number: int) -> bool:
        """Return whether merge ``number``, or a later one, has been committed."""
        return any(commit.last >= number for commit in self._commits())

    def live_folders(self) -> list[str]:
        """Return the live commit directories. The table's owner may delete any other ``commit=`` directory."""
        return [self._folder(commit.folder) for commit in self._commits()]

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a ``predicate`` on key and partition columns."""
        return (
            self.stored(predicate).filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        )

    def stored(self, predicate: Column | None = None) -> DataFrame:
        """Like :meth:`read`, but include tombstones, which are flagged by the ``deleted`` column."""
        return self._current(self._commits(), predicate)

    def merge(self, changes_df: DataFrame, number: int | None = None) -> None:
        """Upsert ``changes_df``, which must have at most one row per key. Rows flagged ``deleted`` delete their key.

        Streaming jobs pass the batch ID as ``number``, so that already committed batches are skipped.
        """
        commits = self._commits()
        next_number = commits[-1].last + 1 if commits else 0
        number = next_number if number is None else number
        if number < next_number:
            return
        df = (
            changes_df
            if TOMBSTONE_COLUMN in changes_df.columns
            else changes_df.withColumn(TOMBSTONE_COLUMN, lit(False))
        )
        self._commit(df, number, number)
        commits = self._commits()
        for index, commit in enumerate(commits[:-_FOLLOWERS]):
            if (
                sum(later.n_rows for later in commits[index + 1 :])
                >= _FOLLOWERS * commit.n_rows
            ):
                self._compact(commits[index:], is_whole=index == 0)
                break

    def compact(self) -> None:
        """Compact the whole table into one commit. Merges do this automatically as newer commits outgrow the oldest."""
        if len(commits := self._commits()) > 1:
            self._compact(commits, is_whole=True)

    def _compact(self, commits: list[_Commit], is_whole: bool) -> None:
        df = self._current(commits)
        retained_df = (
            df.filter(~col(TOMBSTONE_COLUMN))
            if is_whole and not self.keep_tombstones
            else df
        )
        self._commit(retained_df, commits[0].first, commits[-1].last)

    def _commit(self, df: DataFrame, first: int, last: int) -> None:
        # Zero-padding sorts IDs in commit order, and the UUID isolates a failed attempt in its own directory.
        commit_id = f"{last:012}-{uuid.uuid4().hex}"
        metrics = ObservedMetrics(
            rebalance_for_write(df.to(self._stored_schema()), self.folder_by),
            n_rows=count("*"),
        )
        metrics.rows.write.partitionBy(*self.folder_by).parquet(self._folder(commit_id))
        if (n_rows := metrics.totals()["n_rows"]) or first < last:
            self._marks.add(".".join(map(str, _Commit(first, last, n_rows, commit_id))))

    def _current(
        self, commits: list[_Commit], predicate: Column | None = None
    ) -> DataFrame:
        """Return the latest row per key. The oldest commit, usually the largest, only needs an anti join."""
        commits = [commit for commit in commits if commit.n_rows]
        if not commits:
            return empty_dataframe(self.spark, self._stored_schema().toDDL())
        df = self._scan(commits[:1], predicate)
        if len(commits) > 1:
            delta_df = self._scan(commits[1:], predicate)
            latest_df = (
                latest_per_key(
                    delta_df, list(dict.fromkeys(self.keys + self.folder_by)), "commit"
                )
                if commits[2:]
                else delta_df
            )
            df = df.join(delta_df, list(self.keys), "left_anti").unionByName(latest_df)
        return df.select(*[f"`{name}`" for name in self._stored_schema().names])

    def _scan(self, commits: list[_Commit], predicate: Column | None) -> DataFrame:
        reader = self.spark.read.schema(
            self._stored_schema().add("commit", "string")
        ).option("basePath", self.path)
        df = reader.parquet(*[self._folder(commit.folder) for commit in commits])
        return df if predicate is None else df.filter(predicate)

    def _folder(self, commit_id: str) -> str:
        return f"{self.path}/commit={commit_id}"

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, {TOMBSTONE_COLUMN} boolean")
