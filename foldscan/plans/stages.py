"""Plans that expose the output of each stage of the two main jobs, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if

from foldscan.functions.text import ascii_key, text_function
from foldscan.logs import events
from foldscan.logs.formats import SYSLOG
from foldscan.logs.migration import Migration
from foldscan.logs.text_archive import PARTITION_COLUMNS, TextArchive, to_archive_lines
from foldscan.plans.tables import Tables
from foldscan.sources.event_store import unpivot_rows
from foldscan.storage import new_scratch_path
from foldscan.terms import cluster_functions, clusters, criteria


def typed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of the validated term files, each labelled with its source file name."""
    return Tables(spark, folder).term_files().merged()


def merge_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and distinct spellings per type in the merged input."""
    by_type = Tables(spark, folder).terms().groupBy("type")
    return by_type.agg(
        count("*").alias("n_rows"), count_distinct("term").alias("n_terms")
    )


def fold_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized key of each distinct spelling."""
    return clusters.with_normalized_key(
        Tables(spark, folder).terms().select("term").distinct()
    )


def fold_terms_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ``fold_terms`` keys with the Python normalizer that a search front end applies to queries."""
    return clusters.with_normalized_key(
        Tables(spark, folder).terms().select("term").distinct(),
        text_function(ascii_key),
    )


def preferred_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the search documents before they are written, excluding the empty-key cluster."""
    return clusters.search_documents(Tables(spark, folder).terms(), drop_empty=True)


def preferred_variants_grouped_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Build the search documents by applying a grouped Python UDF to each cluster."""
    return cluster_functions.documents_by_function(Tables(spark, folder).terms())


def criteria_sink_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the index as JSON documents, read it back, and count clusters and spellings per type."""
    index_path = new_scratch_path(spark, "index")
    criteria.build_index(
        spark, Tables(spark, folder).term_paths(), index_path, index_format="json"
    )
    by_type = criteria.read_index(spark, index_path, "json").groupBy("type")
    return by_type.agg(
        count_if("preferred").alias("n_groups"), count("*").alias("n_variants")
    )


def filter_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide table's syslog records with unparsed payloads. Columns for other log types are not read."""
    return events.parse_cell_attributes(
        unpivot_rows(Tables(spark, folder).read("event_rows"), [SYSLOG.qualifier])
    )


def tsv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID and TSV archive line of each syslog event."""
    syslog_events = events.with_envelope(
        events.current_events(Tables(spark, folder).cells(), [SYSLOG])
    )
    return syslog_events.select("h_id", events.event_line().alias("value"))


def migration_all(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the full migration in one pass over all formats, returning each event's partition and archive line."""
    return to_archive_lines(events.current_events(Tables(spark, folder).cells()))


def migration_sink_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the whole store and count the lines in each output partition."""
    archive = TextArchive(spark, new_scratch_path(spark, "archive"))
    Migration(Tables(spark, folder).cells()).run_all(archive.path)
    return archive.read().groupBy(*PARTITION_COLUMNS).agg(count("*").alias("n_lines"))
