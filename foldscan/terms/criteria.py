"""The criteria job, which builds one search document per spelling from labelled term files."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, sha2

from foldscan.functions.text import Normalizer, fold
from foldscan.sinks.folders import overwrite_partitions
from foldscan.sources.files import read_or_empty
from foldscan.sources.term_files import TermFiles
from foldscan.terms.clusters import DOCUMENT_SCHEMA, search_documents


def document_id() -> Column:
    """Return the document ID, a hash of the type and spelling that is stable across rebuilds."""
    return sha2(concat_ws("/", "type", "origin"), 256).alias("doc_id")


def build_index(
    spark: SparkSession,
    paths: Iterable[str] | None,
    index: str,
    *,
    normalizer: Normalizer = fold,
    drop_empty: bool = False,
    index_format: str = "parquet",
) -> None:
    """Cluster the term files at ``paths`` and write their documents to the table at ``index``.

    The files are validated before anything is written. A rerun overwrites the partitions of the input
    types, even if they now have no documents, and leaves all other partitions unchanged.
    """
    files = TermFiles(spark, paths)
    documents = search_documents(files.merged(), normalizer, drop_empty)
    overwrite_partitions(
        documents,
        index,
        ["type"],
        index_format,
        owns=lambda term_type: term_type in files.types,
    )


def read_index(
    spark: SparkSession, index: str, index_format: str = "parquet"
) -> DataFrame:
    """Read the documents written by :func:`build_index`."""
    return read_or_empty(spark, index, DOCUMENT_SCHEMA, index_format)


def send_documents(
    documents: DataFrame, connector: str, options: Mapping[str, str]
) -> None:
    """Write documents to a search engine through its Spark connector.

    Each document has a ``doc_id``. Set it as the connector's ID field in ``options`` so that resent
    documents are upserted rather than duplicated. A connector cannot delete spellings that no longer
    exist; use the files written by :mod:`foldscan.terms.search_engine` for that.
    """
    documents.select(document_id(), "*").write.format(connector).options(
        **options
    ).mode("append").save()
