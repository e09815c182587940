"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, when, xxhash64

from foldscan.llm.corpus import select_texts


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used for evaluation; false for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` distinct full texts, with ``doc_id``, ``label`` and a deterministic hash ``draw``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, as are documents
    and duplicate texts with conflicting labels. The sampled ids are broadcast, so only their texts are shuffled.
    """
    unanimous_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    id_hash = xxhash64("doc_id")
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).filter("label IN (0, 1)")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(unanimous_label)
        .dropna()
        .join(select_texts(docs), "doc_id", "left_semi")
    )
    sampled_labels = doc_labels.orderBy(id_hash, "doc_id").limit(max_examples)
    by_text = (
        select_texts(docs).join(broadcast(sampled_labels), "doc_id").groupBy("text")
    )
    return (
        by_text.agg(F.min("doc_id").alias("doc_id"), unanimous_label)
        .dropna()
        .withColumn("draw", id_hash)
    )
