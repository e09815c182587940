"""Synchronize a search engine's index using bulk-format files, which support both upserts and deletes."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count_if,
    from_json,
    get,
    isnull,
    lit,
    split,
    struct,
    to_json,
    when,
)

from foldscan.sinks.folders import every_folder, overwrite_partitions
from foldscan.sources.files import empty_dataframe, require_columns
from foldscan.storage import write_scratch_table, has_data_files
from foldscan.terms.clusters import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from foldscan.terms.criteria import document_id

# Spellings and keys must match exactly. As text fields, the analyzer would normalize them a second time.
FIELD_TYPES = {
    "origin": "keyword",
    "type": "keyword",
    "normalized": "keyword",
    "preferred": "boolean",
}
FIELD_MAPPING = {
    "mappings": {
        "properties": {name: {"type": dtype} for name, dtype in FIELD_TYPES.items()}
    }
}

EXPORT_COLUMNS = dict.fromkeys(["doc_id", *DOCUMENT_COLUMNS], "string") | {
    "preferred": "boolean"
}


def write_bulk(changes: DataFrame, output_dir: str) -> None:
    """Write changes as JSON Lines to the partitions ``step=mapping``, ``step=delete`` and ``step=index``.

    The search engine loads them in that order. ``changes`` holds documents with a ``doc_id`` and an ``action``;
    any action other than ``delete`` upserts the document by id. Loading the files is idempotent.
    """

    def action_json(name: str):
        return to_json(struct(struct(col("doc_id").alias("_id")).alias(name)))

    is_delete = col("action") == "delete"
    doc = to_json(struct(*DOCUMENT_COLUMNS))
    lines = changes.select(
        when(is_delete, "delete").otherwise("index").alias("step"),
        when(is_delete, action_json("delete"))
        .otherwise(concat_ws("\n", action_json("index"), doc))
        .alias("value"),
    )
    mapping = changes.sparkSession.range(0, 1, 1, 1).select(
        lit("mapping"), lit(json.dumps(FIELD_MAPPING))
    )
    overwrite_partitions(
        lines.union(mapping), output_dir, ["step"], "text", owns=every_folder
    )


def _read_bulk_actions(spark: SparkSession, bulk_dir: str, step: str) -> DataFrame:
    """Read one step's bulk actions, returning each ``doc_id`` and the ``document`` on the following line."""
    path = f"{bulk_dir}/step={step}"
    prefix = f'{{"{step}":'
    # Quotes inside JSON strings are escaped, so this prefix only occurs at the start of an action.
    entries = (
        spark.read.text(path, lineSep=prefix)
        if has_data_files(spark, path)
        else empty_dataframe(spark, "value string")
    )
    lines = split("value", "\n")
    return entries.filter(col("value") != "").select(
        from_json(concat(lit(prefix), lines[0]), f"`{step}` struct<_id: string>")[step][
            "_id"
        ].alias("doc_id"),
        from_json(get(lines, 1), DOCUMENT_SCHEMA).alias("document"),
    )


def apply_bulk(export: DataFrame, bulk_dir: str) -> DataFrame:
    """Return the exported index with the files from :func:`write_bulk` applied."""
    deletes, upserts = (
        _read_bulk_actions(export.sparkSession, bulk_dir, step)
        for step in ("delete", "index")
    )
    unchanged = export.join(
        deletes.union(upserts).select("doc_id"), "doc_id", "left_anti"
    )
    return unchanged.unionByName(upserts.select("doc_id", "document.*"))


def compute_repairs(export: DataFrame, target: DataFrame) -> DataFrame:
    """Compute the minimal changes that reconcile an exported index with the ``target`` documents.

    Each exported row must have a unique ``doc_id``. One exact match per target document is retained, and all
    other rows get the ``action`` delete. Unmatched target documents get insert, with their stable id.
    """
    export = require_columns(export, EXPORT_COLUMNS, "the exported index")
    fields = list(DOCUMENT_COLUMNS)
    matches = write_scratch_table(
        target.join(
            export.groupBy(*fields).agg(F.min("doc_id").alias("doc_id")), fields, "left"
        )
    )
    deletes = export.join(
        matches.select("doc_id").dropna(), "doc_id", "left_anti"
    ).withColumn("action", lit("delete"))
    inserts = matches.filter(isnull("doc_id")).select(
        document_id(), *fields, lit("insert").alias("action")
    )
    return deletes.unionByName(inserts)


def repair_index(export: DataFrame, target: DataFrame, output_dir: str) -> DataFrame:
    """Write the :func:`compute_repairs` changes to ``output_dir/bulk`` and the repaired index to ``output_dir/index``.

    Returns one row per spelling with its copy counts ``n_found`` and ``n_deleted``, whether it was ``inserted``,
    and its ``preferred`` flag in the repaired index (null if removed). ``output_dir/index`` must not already exist.
    """
    changes = compute_repairs(export, target)
    write_bulk(changes, f"{output_dir}/bulk")
    repaired = apply_bulk(export.select(*EXPORT_COLUMNS), f"{output_dir}/bulk")
    repaired.write.parquet(f"{output_dir}/index")
    repaired = export.sparkSession.read.schema(repaired.schema).parquet(
        f"{output_dir}/index"
    )

    action, audit_records = col("action"), changes
    for label, documents in {
        "found": export.select(*EXPORT_COLUMNS),
        "left": repaired,
    }.items():
        audit_records = audit_records.unionByName(
            documents.withColumn("action", lit(label))
        )
    return audit_records.groupBy("type", "origin", "normalized").agg(
        count_if(action == "found").alias("n_found"),
        count_if(action == "delete").alias("n_deleted"),
        bool_or(action == "insert").alias("inserted"),
        F.max(when(action == "left", col("preferred"))).alias("preferred"),
    )
