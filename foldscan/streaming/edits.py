"""Streaming jobs that process the member edit feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    count_if,
    current_timestamp,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from foldscan.operators.groups import skew_safe_join, top_per_group
from foldscan.sinks.folders import overwrite_partitions, stage_with_partition_filter
from foldscan.sinks.keyed_table import KeyedTable
from foldscan.sinks.shards import Shards
from foldscan.sources.files import read_or_empty
from foldscan.storage import checkpoint_rows
from foldscan.streaming.deliveries import (
    combine_copies,
    deduplicate_by_key,
    track_groups,
)
from foldscan.streaming.running import for_each_batch
from foldscan.terms.clusters import (
    CLUSTER_KEYS,
    SPELLING_KEYS,
    count_spellings,
    drop_empty_keys,
    summarize_clusters,
    with_normalized_key,
)
from foldscan.terms.edits import (
    EDIT_ORDER,
    ENTRY_KEYS,
    delivered_additions,
    valid_edits,
)
from foldscan.terms.live_index import LiveIndex, apply_and_send

TAGGED_SCHEMA = "edit_id bigint, type string, id string, term string, normalized string, canonical string, status string"


def maintain_index(
    edits: DataFrame,
    types: Sequence[str],
    index: LiveIndex,
    bulk_path: str | None = None,
) -> DataStreamWriter:
    """Keep ``index`` in sync with the clusters of members' current terms, according to ``edits``.

    For each member and spelling, the streaming state holds the candidate latest edits from each batch.
    These determine the current batch's delta (-1, 0 or 1), which is added to the spelling's stored member
    count. If ``bulk_path`` is set, search engine updates are written to ``bulk_path/batch=<n>``.
    """

    def active_flag(history: Column) -> Column:
        return array_max(history).op.eqNullSafe("add").cast("int")

    def update_index(batch_df: DataFrame, batch_id: int) -> None:
        if not index.has_applied(batch_id):
            deltas = (
                batch_df.groupBy(*SPELLING_KEYS)
                .agg(F.sum("change").alias("n"))
                .filter(col("n") != 0)
            )
            apply_and_send(
                index,
                index.changes(with_normalized_key(deltas), added=True),
                bulk_path and f"{bulk_path}/batch={batch_id}",
                batch_id,
            )

    # In a stream, current_timestamp() is constant within a batch and stable across retries.
    edit_struct = struct(*EDIT_ORDER, "op", current_timestamp().alias("batch_time"))
    candidates = combine_copies(
        valid_edits(edits, types), ENTRY_KEYS, *EDIT_ORDER
    ).withColumn("decision", edit_struct)
    entries = candidates.groupBy(*ENTRY_KEYS).agg(
        collect_set("decision").alias("decisions")
    )
    previous_edits = F.filter(
        "decisions", lambda edit: edit.batch_time != current_timestamp()
    )
    delta = active_flag(col("decisions")) - active_flag(previous_edits)
    return for_each_batch(
        entries.select(*SPELLING_KEYS, delta.alias("change")), update_index
    )


def tag_additions(
    edits: DataFrame, terms: DataFrame, types: Sequence[str], output_path: str
) -> DataStreamWriter:
    """Append deduplicated additions to ``output_path``, tagged with their cluster's preferred spelling in ``terms``."""
    preferred = checkpoint_rows(
        summarize_clusters(terms).select(
            *CLUSTER_KEYS, col("preferred_term").alias("canonical")
        )
    )
    status = (
        when(col("canonical").isNull(), "unknown")
        .when(col("canonical") == col("term"), "preferred")
        .otherwise("variant")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged = skew_safe_join(
            with_normalized_key(batch_df), preferred, CLUSTER_KEYS, "left"
        )
        overwrite_partitions(
            tagged.withColumns({"status": status, "batch": lit(batch_id)}),
            output_path,
            ["batch"],
        )

    return for_each_batch(
        deduplicate_by_key(delivered_additions(edits, types), "edit_id"), write_batch
    )


def read_tagged_additions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the additions written by :func:`tag_additions`."""
    return read_or_empty(spark, output_path, TAGGED_SCHEMA)


class NewTerms:
    """A table of normalized keys that members have added but that appear in no term file.

    Each row stores a key's member count and its first few members. This is enough to merge any
    later batch incrementally, without rereading all members of a popular key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_members: int = 3,
        shards: int | None = None,
    ):
        schema = (
            "type string, normalized string, n_members bigint, "
            "pioneers array<struct<edited_at:timestamp_ntz,id:string>>, shard int"
        )
        self._table = KeyedTable(
            spark, path, schema, keys=CLUSTER_KEYS, folder_by=("shard",)
        )
        self._shards = Shards(spark, path, shards)
        self._min_members = min_members

    def read(self) -> DataFrame:
        """Return the keys with at least ``min_members``, with when each first appeared and reached that threshold."""
        return (
            self._table.read()
            .filter(col("n_members") >= self._min_members)
            .select(
                *CLUSTER_KEYS,
                "n_members",
                get("pioneers.edited_at", 0).alias("first_at"),
                get("pioneers.edited_at", self._min_members - 1).alias("reached_at"),
            )
        )

    def maintain(
        self, edits: DataFrame, terms: DataFrame, types: Sequence[str]
    ) -> DataStreamWriter:
        """Return a stream writer that updates this table from ``edits``, excluding keys already in ``terms``."""
        known_keys = checkpoint_rows(
            count_spellings(terms).select(*CLUSTER_KEYS).distinct()
        )
        additions = drop_empty_keys(
            with_normalized_key(delivered_additions(edits, types))
        )
        members = track_groups(
            additions, [*CLUSTER_KEYS, "id"], F.min("edited_at").alias("edited_at")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._take_in(
                skew_safe_join(batch_df, known_keys, CLUSTER_KEYS, "left_anti"),
                batch_id,
            )

        return for_each_batch(members, process_batch)

    def _take_in(self, members: DataFrame, batch_id: int) -> None:
        members, shard_filter = stage_with_partition_filter(
            members.withColumn("shard", self._shards.of(*CLUSTER_KEYS)), ["shard"]
        )
        deltas = members.groupBy(*CLUSTER_KEYS, "shard").agg(
            count_if("is_new").alias("n_joined")
        )
        joined = deltas.join(
            self._table.read(shard_filter), [*CLUSTER_KEYS, "shard"], "left"
        )
        totals = joined.select(
            *CLUSTER_KEYS,
            "shard",
            (zeroifnull("n_members") + col("n_joined")).alias("n_members"),
        )

        candidates = joined.select(*CLUSTER_KEYS, inline("pioneers")).unionByName(
            members.drop("is_new", "shard")
        )
        first_additions = candidates.groupBy(*CLUSTER_KEYS, "id").agg(
            F.min("edited_at").alias("edited_at")
        )
        earliest_members = (
            top_per_group(
                first_additions, CLUSTER_KEYS, ["edited_at", "id"], self._min_members
            )
            .groupBy(*CLUSTER_KEYS)
            .agg(sort_array(collect_list(struct("edited_at", "id"))).alias("pioneers"))
        )
        self._shards.record()
        self._table.merge(totals.join(earliest_members, list(CLUSTER_KEYS)), batch_id)
