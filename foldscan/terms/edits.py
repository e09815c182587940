"""Validate member edits (additions and removals) and apply them to the term files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, struct, when

from foldscan.operators.groups import skew_safe_join, latest_per_key
from foldscan.sinks.folders import every_folder, overwrite_partitions, list_partitions
from foldscan.sources.files import read_or_empty
from foldscan.sources.term_files import TermFiles
from foldscan.storage import write_scratch_table
from foldscan.terms.clusters import (
    CLUSTER_KEYS,
    SPELLING_KEYS,
    drop_empty_keys,
    with_normalized_key,
)

ENTRY_KEYS = ("type", "id", "term")
EDIT_ORDER = ("edited_at", "edit_id")
MERGED_SCHEMA = "type string, id string, term string, edited_at timestamp_ntz"


def _rejection_reason(types: Sequence[str]) -> Column:
    def is_invalid(col_name: str, allowed: Sequence[str]) -> Column:
        return col(col_name).isNull() | ~col(col_name).isin(list(allowed))

    return (
        when(is_invalid("op", ["add", "remove"]), "unknown_op")
        .when(is_invalid("term_type", types), "unknown_type")
        .when(col("id").isNull(), "missing_id")
        .when(col("term").isNull(), "missing_term")
    )


def valid_edits(edits: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the additions and removals for ``types`` that have an ID and a term. Duplicates are kept."""
    return edits.filter(_rejection_reason(types).isNull()).withColumnRenamed(
        "term_type", "type"
    )


def invalid_edits(edits: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the distinct invalid edits, with the first failed check as ``reason``."""
    return (
        edits.withColumn("reason", _rejection_reason(types))
        .filter(col("reason").isNotNull())
        .distinct()
    )


def delivered_additions(edits: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the valid additions, including redelivered duplicates."""
    return valid_edits(edits, types).filter(col("op") == "add").drop("op")


def deduplicated_additions(edits: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the distinct valid additions. Redelivered edits are identical in all columns."""
    return delivered_additions(edits, types).distinct()


def latest_edits(edits: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the latest valid edit for each ``(type, id, term)``, by event time."""
    return latest_per_key(valid_edits(edits, types), ENTRY_KEYS, *EDIT_ORDER)


def apply_edits(terms: DataFrame, final_edits: DataFrame) -> DataFrame:
    """Apply each entry's latest edit to ``terms``: an addition leaves exactly one row and a removal leaves none.

    Entries without an edit keep all their rows, with a null ``edited_at``.
    """
    additions = final_edits.filter(col("op") == "add").select(*ENTRY_KEYS, "edited_at")
    # Spark would repeat an anti-join for each file of a union; it runs an outer join only once.
    unedited = skew_safe_join(
        terms, final_edits.select(*ENTRY_KEYS, "op"), ENTRY_KEYS, "left"
    ).filter(isnull("op"))
    return additions.unionByName(unedited.select(*ENTRY_KEYS), allowMissingColumns=True)


def merge_term_files(
    files: TermFiles, edits: DataFrame, output_path: str, quarantine_path: str
) -> None:
    """Write the edited terms to ``output_path/type=<type>``, as term files for the next clustering run.

    Invalid edits are not applied and are written to ``quarantine_path``, partitioned by reason.
    """
    overwrite_partitions(
        invalid_edits(edits, files.types),
        quarantine_path,
        ["reason"],
        owns=every_folder,
    )
    final_edits = write_scratch_table(latest_edits(edits, files.types))
    merged = apply_edits(files.merged(), final_edits)
    overwrite_partitions(
        merged, output_path, ["type"], owns=lambda term_type: term_type in files.types
    )
    # A type without rows still needs a term file, or the next clustering run would keep its stale documents.
    for term_type in set(files.types) - {
        value for (value,) in list_partitions(files.spark, output_path, ["type"])
    }:
        merged.limit(0).drop("type").write.parquet(f"{output_path}/type={term_type}")


def read_merged_terms(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the terms written by :func:`merge_term_files`."""
    return read_or_empty(spark, output_path, MERGED_SCHEMA)


def preference_history(additions: DataFrame) -> DataFrame:
    """Return the validity periods of each cluster's preferred spellings, based on end-of-day counts.

    Counts only increase, so the preferred spelling on a date is the one with the highest running count
    so far. Each window partition therefore holds at most one row per date, regardless of cluster size.
    """
    daily_counts = additions.groupBy(
        *SPELLING_KEYS, col("edited_at").cast("date").alias("valid_from")
    ).count()
    running_count = F.sum("count").over(
        Window.partitionBy(*SPELLING_KEYS).orderBy("valid_from")
    )
    ranked = drop_empty_keys(with_normalized_key(daily_counts)).withColumn(
        "standing", struct((-running_count).alias("rank"), "term")
    )

    cluster_window = Window.partitionBy(*CLUSTER_KEYS).orderBy("valid_from")
    return (
        ranked.groupBy(*CLUSTER_KEYS, "valid_from")
        .agg(F.min("standing").alias("standing"))
        .withColumn("preferred_term", F.min("standing").over(cluster_window)["term"])
        .withColumn(
            "unchanged",
            lag("preferred_term")
            .over(cluster_window)
            .eqNullSafe(col("preferred_term")),
        )
        .filter(~col("unchanged"))
        .select(
            *CLUSTER_KEYS,
            "valid_from",
            lead("valid_from").over(cluster_window).alias("valid_to"),
            "preferred_term",
        )
    )
