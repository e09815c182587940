"""Hash partitioning of a keyed table into a fixed number of shards."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from foldscan.storage import ProgressMarkers

DEFAULT_SHARDS = 4


class Shards:
    """Assigns each row of the table at ``path`` to a shard by hashing its key columns.

    A key must always map to the same shard, so the shard count is persisted on the first write and
    never changes. Opening the table with a different ``count`` raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, path: str, count: int | None = None):
        self._record = ProgressMarkers(spark, f"{path}/_shards")
        stored_count = max(map(int, self._record.names()), default=None)
        if count is not None and count < 1:
            raise ValueError("a table needs at least one shard")
        if count and stored_count and count != stored_count:
            raise ValueError(f"{path} has {stored_count} shards, not {count}")
        self.count = stored_count or count or DEFAULT_SHARDS

    def of(self, *key_cols: str) -> Column:
        """Compute a row's shard number from the given key columns."""
        return pmod(xxhash64(*key_cols), lit(self.count)).cast("int")

    def record(self) -> None:
        """Persist the shard count. Call this before each write."""
        self._record.add(str(self.count))
