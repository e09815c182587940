"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, decontamination and packing.

Each stage takes a SparkSession, the previous stage's output and the table directory. Stages operate on full
texts and return no rows for empty input. All but the last pass extra columns through unchanged, regardless
of name. Null IDs sort last, and duplicate rows are preserved until near-duplicate removal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from foldscan.llm.decontamination import remove_contaminated
from foldscan.llm.packing import pack
from foldscan.llm.quality_classifier import fit_quality, remove_low_quality
from foldscan.llm.queries import END_OF_DOCUMENT
from foldscan.llm.simhash import remove_near_duplicates
from foldscan.llm.suffix_dedup import deduplicate_substrings
from foldscan.llm.tables import CorpusTables
from foldscan.llm.tokens import default_tokenizer
from foldscan.storage import Scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in ``sf_dir``; keep all if none exist."""
    tables = CorpusTables(spark, sf_dir)
    return remove_low_quality(
        docs, fit_quality(tables.documents(), tables.training_labels("quality"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash cluster. Null and blank texts form a single cluster."""
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of substrings of at least 100 bytes, and drop documents that become blank.

    Recomputes ``n_chars`` if present. Null text becomes an empty string.
    """
    deduped_df = deduplicate_substrings(docs, min_bytes=100)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    return remove_contaminated(docs, CorpusTables(spark, sf_dir).test_items())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's tokens, checksum and position.

    Empty text yields a single end-of-document token.
    """
    chunks_df = pack(docs, default_tokenizer(), END_OF_DOCUMENT, capacity=2048)
    return chunks_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor only recomputes
    work in the current stage. A stage's tables are deleted as soon as the next output is written.
    """
    with Scratch() as scratch:
        docs = source_df = CorpusTables(spark, sf_dir).documents()
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            materialize = (
                scratch.result if stage_number == len(STAGES) else scratch.table
            )
            with Scratch():
                previous_df, docs = docs, materialize(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                scratch.release(previous_df)
        return docs
