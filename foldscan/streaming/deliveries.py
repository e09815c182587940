"""Deduplication for streams with at-least-once delivery.

Streaming ``dropDuplicates`` shuffles every duplicate, so a producer that keeps resending one row would
overload a single task. These helpers combine duplicates map-side, before the shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def track_groups(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the groups updated by each batch, with cumulative ``aggregates`` and an ``is_new`` flag.

    In a stream, ``current_timestamp()`` is constant within a batch and stable across retries,
    so it identifies the batch. This must be the stream's last stateful operator.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *aggregates)
    )


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the first batch containing it. All columns are stored in state, so keep rows narrow."""
    return track_groups(stream, stream.columns).filter("is_new").drop("is_new")


def combine_copies(
    stream: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow batch, keeping the row with the greatest ``version_cols``."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = (
                batch.sort_by([(name, "ascending") for name in version_cols])
                if version_cols
                else batch
            )
            indexed_keys = pa.table(batch.select(list(keys))).append_column(
                "_place", pa.array(np.arange(len(batch)))
            )
            last_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_place", "max")])
            yield batch.take(last_indices["_place_max"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_by_key(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, storing only the keys in state. Unlike an aggregation, any stateful operator may follow."""
    return combine_copies(stream, keys).dropDuplicates(list(keys))
