"""Predefined queries built on the operators. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
)

from foldscan.llm.capture_index import with_capture_history, build_capture_index
from foldscan.llm.decontamination import find_leaks
from foldscan.llm.labelled import held_out
from foldscan.llm.licenses import KEY_PHRASES, scan_licenses
from foldscan.llm.packing import pack
from foldscan.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    fit_quality,
    quality_scores,
)
from foldscan.llm.quality_rules import (
    MINIMAL,
    STANDARD,
    compute_ablations,
    evaluate_rules,
)
from foldscan.llm.simhash import near_duplicate_groups
from foldscan.llm.suffix_dedup import remove_repeats
from foldscan.llm.tables import CorpusTables
from foldscan.llm.tokens import default_tokenizer
from foldscan.llm.toxicity import fit_toxicity, toxicity_scores
from foldscan.llm.warc import write_archives
from foldscan.storage import new_scratch_path

END_OF_DOCUMENT = 1


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that leak benchmark test items and would contaminate evaluations, with supporting evidence."""
    tables = CorpusTables(spark, sf_dir)
    return find_leaks(tables.documents(), tables.test_items()).select(
        "document.doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        _join_with_commas("leaks.item_id").alias("items"),
        _join_with_commas("leaks.extent").alias("extents"),
        *[
            _max_or_zero(f"leaks.{name}").alias(name)
            for name in ("bm25_share", "question_overlap", "answer_overlap")
        ],
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(
        CorpusTables(spark, sf_dir).documents(), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics, failed rules and results under the minimal and standard policies."""
    return evaluate_rules(CorpusTables(spark, sf_dir).documents()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~MINIMAL.keeps()).alias("base_failed"),
        STANDARD.keeps().alias("kept"),
        "failures",
    )


def quality_rule_ablations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the documents and words affected by enabling or disabling each rule under each policy."""
    return compute_ablations(evaluate_rules(CorpusTables(spark, sf_dir).documents()))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled neighbours."""
    tables = CorpusTables(spark, sf_dir)
    scores_df = toxicity_scores(
        tables.documents(),
        fit_toxicity(tables.documents(), tables.training_labels("toxic")),
    )
    n_toxic = size(array_remove("evidence.label", 0)).alias("toxic_neighbours")
    max_cosine = _max_or_zero("evidence.cosine").alias("nearest_cosine")
    return scores_df.select(
        *_prediction_columns(0.5),
        n_toxic,
        max_cosine,
        _join_with_commas("evidence.example_id").alias("examples"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its tokens."""
    pieces_df = pack(
        CorpusTables(spark, sf_dir).documents(),
        default_tokenizer(),
        END_OF_DOCUMENT,
        capacity=2048,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back the ordered capture history of each URL."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        CorpusTables(spark, sf_dir).read("pages"), archive_dir, min_shared_bytes=0
    )
    return with_capture_history(build_capture_index(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "ordinal",
        "capture_number",
        "n_captures",
        "changed",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more; return each document's removed byte count and a digest of the rest."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(
        CorpusTables(spark, sf_dir).documents(), min_bytes=100
    ).select(
        "document.doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document, both by key phrases alone and by all templates."""
    phrase_matches = F.filter(
        "matches", lambda match: match.template < len(KEY_PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    return scan_licenses(CorpusTables(spark, sf_dir).documents()).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches.start).alias("first_word"),
        array_max(phrase_matches.start).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        _max_or_zero("matches.score").alias("score"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the byte-level classifier and return each document's probability of being high quality."""
    tables = CorpusTables(spark, sf_dir)
    model = fit_quality(tables.documents(), tables.training_labels("quality"))
    return quality_scores(tables.documents(), model).select(
        *_prediction_columns(MIN_QUALITY_SCORE)
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), held_out().alias("held_out"), col("score"), predicted]


def _max_or_zero(array_col: str) -> Column:
    return coalesce(array_max(array_col), lit(0.0))


def _join_with_commas(array_col: str) -> Column:
    return array_join(col(array_col).cast("array<string>"), ",")
