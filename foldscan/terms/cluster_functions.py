"""Apply a user-defined Python function to each cluster."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldscan.operators.groups import skew_safe_join, with_group_totals
from foldscan.storage import checkpoint_and_observe, checkpoint_rows
from foldscan.terms.clusters import CLUSTER_KEYS, DOCUMENT_SCHEMA, count_spellings

# Default number of spellings per chunk. All cluster functions in this module support chunking.
CHUNK_SIZE = 200_000

COVERAGE_SCHEMA = "type string, normalized string, term string, place int, n bigint, cumulative_n bigint, cluster_rows bigint"

_OUTPUT_BATCH_ROWS = 10_000


class Cluster(NamedTuple):
    """A cluster's key and totals, plus the row and spelling counts of any preceding chunks."""

    type: str
    normalized: str
    n_rows: int
    n_spellings: int
    rows_before: int
    spellings_before: int


class Spelling(NamedTuple):
    """A term exactly as entered, and its row count."""

    term: str
    n: int


ClusterFunction = Callable[[Cluster, Iterator[Spelling]], Iterable[tuple]]


def map_clusters(
    terms: DataFrame,
    func: ClusterFunction,
    schema: StructType | str,
    min_spellings: int = 1,
    piece_size: int | None = None,
) -> DataFrame:
    """Call ``func`` once per cluster and return the tuples it emits as rows of ``schema``.

    The function receives the cluster's totals and an iterator over its spellings, ordered by count
    descending and then by code point. Spark counts and sorts, and the spellings are streamed, so no
    cluster is ever held in memory. Clusters with fewer than ``min_spellings`` never reach Python.

    If ``piece_size`` is set, clusters with more spellings are split into consecutive chunks of about
    that size, and the function is called on them in parallel. Set it whenever the function needs
    nothing from the other chunks beyond the totals in :class:`Cluster`.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_type = pa.struct(list(to_arrow_schema(schema)))
    n_cluster_fields = len(Cluster._fields)

    def generate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for cluster, group in groupby(rows, key=lambda row: row[:n_cluster_fields]):
            yield from func(
                Cluster(*cluster), (Spelling(*row[n_cluster_fields:]) for row in group)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = generate_rows(batches)
        while batch_rows := list(islice(output_rows, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    totals = F.sum("n").alias("n_rows"), count("*").alias("n_spellings")
    spellings = (
        with_group_totals(count_spellings(terms), CLUSTER_KEYS, *totals)
        .where(col("n_spellings") >= min_spellings)
        .withColumns({"rows_before": lit(0), "spellings_before": lit(0)})
    )
    return (
        (_split_into_chunks(spellings, piece_size) if piece_size else spellings)
        .select(*Cluster._fields, *Spelling._fields)
        .repartition(*CLUSTER_KEYS, "spellings_before")
        .sortWithinPartitions(*CLUSTER_KEYS, desc("n"), "term")
        .mapInArrow(process_partition, schema)
    )


def _split_into_chunks(spellings: DataFrame, piece_size: int) -> DataFrame:
    """Range-partition large clusters into chunks and attach each chunk's row and spelling offsets."""
    is_large = col("n_spellings") > piece_size
    spellings, n_large = checkpoint_and_observe(spellings, count_if(is_large))
    if not n_large:
        return spellings

    partitioned = spellings.where(is_large).repartitionByRange(
        n_large // piece_size + 1, *CLUSTER_KEYS, desc("n"), "term"
    )
    chunked = checkpoint_rows(
        partitioned.withColumn("piece", spark_partition_id()).drop(
            "rows_before", "spellings_before"
        )
    )
    running_window = Window.partitionBy(*CLUSTER_KEYS).orderBy("piece")
    sizes = {"rows_before": F.sum("n"), "spellings_before": count("*")}
    offsets = chunked.groupBy(*CLUSTER_KEYS, "piece").agg(
        *[
            (F.sum(size).over(running_window) - size).alias(name)
            for name, size in sizes.items()
        ]
    )
    return spellings.where(~is_large).unionByName(
        skew_safe_join(chunked, offsets, [*CLUSTER_KEYS, "piece"]).drop("piece")
    )


def documents_by_function(terms: DataFrame, piece_size: int = CHUNK_SIZE) -> DataFrame:
    """Build search documents with a cluster function. Use this as a template for custom preference rules."""

    def mark_first_preferred(
        cluster: Cluster, spellings: Iterator[Spelling]
    ) -> Iterator[tuple]:
        for position, spelling in enumerate(spellings, start=cluster.spellings_before):
            yield position == 0, spelling.term, cluster.type, cluster.normalized

    return map_clusters(
        terms, mark_first_preferred, DOCUMENT_SCHEMA, piece_size=piece_size
    )


def covering_spellings(
    terms: DataFrame, percent: int = 90, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """For each cluster with multiple spellings, return the fewest spellings that cover ``percent`` of its rows."""

    def take_until_covered(
        cluster: Cluster, spellings: Iterator[Spelling]
    ) -> Iterator[tuple]:
        cumulative_n = cluster.rows_before
        for rank, (term, n) in enumerate(spellings, start=cluster.spellings_before + 1):
            if cumulative_n * 100 >= cluster.n_rows * percent:
                return
            cumulative_n += n
            yield cluster.type, cluster.normalized, term, rank, n, cumulative_n, cluster.n_rows

    return map_clusters(
        terms,
        take_until_covered,
        COVERAGE_SCHEMA,
        min_spellings=2,
        piece_size=piece_size,
    )
