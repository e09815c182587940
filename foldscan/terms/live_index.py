"""A search index that is updated incrementally instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, zeroifnull

from foldscan.operators.groups import skew_safe_join
from foldscan.sinks.folders import stage_with_partition_filter
from foldscan.sinks.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from foldscan.sinks.shards import Shards
from foldscan.sources.term_files import TermFiles
from foldscan.storage import ProgressMarkers, write_scratch_table
from foldscan.terms.clusters import (
    CLUSTER_KEYS,
    DOCUMENT_COLUMNS,
    DOCUMENT_SCHEMA,
    SPELLING_KEYS,
    count_spellings,
    flag_preferred,
    with_normalized_key,
)
from foldscan.terms.criteria import document_id
from foldscan.terms.edits import apply_edits, latest_edits
from foldscan.terms.search_engine import write_bulk

CHANGE_COLUMNS = (
    "type",
    "origin",
    "normalized",
    "action",
    "was_preferred",
    "preferred",
)


class LiveIndex:
    """A table of search documents with stable ids and the count ``n`` that determines each ``preferred`` flag.

    The table is partitioned by type and shard, with ``shards`` shards per type. Each cluster is stored in a
    single partition, so an update reads only the partitions of the affected clusters.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int | None = None):
        self._shards = Shards(spark, path, shards)
        self._progress = ProgressMarkers(spark, f"{path}/_progress")
        schema = f"doc_id string, {DOCUMENT_SCHEMA}, n bigint, shard int"
        self._table = KeyedTable(
            spark, path, schema, keys=("doc_id",), folder_by=("type", "shard")
        )

    def is_loaded(self) -> bool:
        """Return whether a :meth:`load` has completed."""
        return "loaded" in self._progress.names()

    def documents(self) -> DataFrame:
        """Return the current documents."""
        return self._table.read().select("doc_id", *DOCUMENT_COLUMNS, "n")

    def load(self, terms: DataFrame) -> None:
        """Populate a new index from term rows, or resume an interrupted load."""
        self.apply(self.changes(count_spellings(terms)))
        self._progress.add("loaded")

    def changes(self, spellings: DataFrame, added: bool = False) -> DataFrame:
        """Compute the document changes caused by the given ``(type, normalized, term, n)`` counts.

        The counts replace the stored ones, or increment them if ``added`` is true. Only the affected clusters
        are recomputed. ``action`` is ``insert``, ``delete`` (the count is 0), ``update`` (the ``preferred``
        flag changes) or ``recount`` (only the count changes, which does not affect search results).
        """
        if not self._table.exists():
            documents = flag_preferred(spellings.filter(col("n") > 0))
            inserts = documents.withColumns(
                {"action": lit("insert"), "was_preferred": lit(None).cast("boolean")}
            )
            return inserts.select(*CHANGE_COLUMNS, "n")

        spellings, partition_filter = stage_with_partition_filter(
            self._with_shard(spellings), self._table.folder_by
        )
        stored = self._table.read(partition_filter)
        before = skew_safe_join(
            stored,
            spellings.select(*CLUSTER_KEYS).distinct(),
            CLUSTER_KEYS,
            "left_semi",
        ).select(
            *CLUSTER_KEYS,
            col("origin").alias("term"),
            col("n").alias("old_n"),
            col("preferred").alias("was_preferred"),
        )
        new_count = (
            zeroifnull("n") + zeroifnull("old_n") if added else coalesce("n", "old_n")
        )
        after = before.join(spellings, [*CLUSTER_KEYS, "term"], "full").withColumn(
            "n", new_count
        )

        was_preferred = col("was_preferred")
        is_preferred = col("preferred")
        action = (
            when(was_preferred.isNull() & is_preferred.isNotNull(), "insert")
            .when(was_preferred.isNotNull() & is_preferred.isNull(), "delete")
            .when(was_preferred != is_preferred, "update")
            .when(col("old_n") != col("n"), "recount")
        )
        return (
            flag_preferred(after)
            .withColumn("preferred", when(col("n") > 0, is_preferred))
            .withColumn("action", action)
            .filter(isnotnull("action"))
            .select(*CHANGE_COLUMNS, "n")
        )

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the changes of this streaming micro-batch have been committed."""
        return self._table.has_merged(batch_id)

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge the result of :meth:`changes` into the index. The merge is atomic and idempotent."""
        is_delete = col("action") == "delete"
        documents = self._with_shard(
            changes.select("*", document_id(), is_delete.alias(TOMBSTONE_COLUMN))
        )
        self._shards.record()
        self._table.merge(documents, batch_id)

    def _with_shard(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", self._shards.of("normalized"))


def apply_and_send(
    index: LiveIndex,
    changes: DataFrame,
    bulk_dir: str | None,
    batch_id: int | None = None,
) -> DataFrame:
    """Apply changes to the index and return those that must be sent to the search engine.

    If ``bulk_dir`` is set, they are written there first, so that a crash cannot lose them.
    """
    changes = write_scratch_table(changes)
    visible_changes = changes.filter(col("action") != "recount").drop("n")
    if bulk_dir:
        write_bulk(visible_changes.select(document_id(), "*"), bulk_dir)
    index.apply(changes, batch_id)
    return visible_changes


def update_index(
    index: LiveIndex, files: TermFiles, edits: DataFrame, bulk_dir: str | None = None
) -> DataFrame:
    """Apply ``edits`` to the index of ``files`` and return the changes to send to the search engine.

    ``edits`` must contain every edit since the snapshot in ``files``, including those already applied.
    Only edited spellings are recounted, and the resulting index matches a full rebuild.
    """
    resolved_edits = write_scratch_table(latest_edits(edits, files.types))
    edited_keys = resolved_edits.select(*SPELLING_KEYS).distinct()
    remaining = apply_edits(
        skew_safe_join(files.merged(), edited_keys, SPELLING_KEYS), resolved_edits
    )
    # Add a zero-weight row per edited spelling, so that a spelling with no remaining rows gets a count of 0.
    weighted = remaining.select(*SPELLING_KEYS, lit(1).alias("n")).union(
        edited_keys.withColumn("n", lit(0))
    )
    counts = weighted.groupBy(*SPELLING_KEYS).agg(F.sum("n").alias("n"))
    return apply_and_send(index, index.changes(with_normalized_key(counts)), bulk_dir)
