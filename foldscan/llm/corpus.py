"""Document helpers for operators: text columns, document keys, and Python UDFs over size-bounded chunks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from foldscan.llm.arrays import to_byte_buffer, row_slices

# Bytes of text passed to a Python function per call. Its intermediate arrays are tens of times larger.
CHUNK_BYTES = 1 << 20

# The key columns that `with_doc_keys` adds to identify and order documents.
DOC_KEY_COLUMNS = ["doc_order", "text_hash"]


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def with_doc_keys(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and add non-null join keys.

    ``doc_order`` is the document id, and ``text_hash`` distinguishes texts that share an id. Rows with a
    null id get a hash-based key that sorts after all ids below 2**62, which avoids skew on a single key.
    Rows with the same id and text are treated as the same document.
    """
    text_hash = xxhash64(text_or_empty())
    order = coalesce(
        col("doc_id").cast("long"), shiftrightunsigned(text_hash, 2).bitwiseOR(1 << 62)
    )
    return docs.select(
        order.alias("doc_order"),
        text_hash.alias("text_hash"),
        struct("*").alias("document"),
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` bytes in ``column``."""
    for batch in batches:
        for rows in row_slices(to_byte_buffer(batch[column])[1], chunk_bytes):
            yield batch[rows]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply a vectorized function as an Arrow UDF, returning one value per text.

    ``func`` receives chunks of complete texts, with nulls replaced by empty strings.
    """

    def on_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch[rows])
                for rows in row_slices(to_byte_buffer(batch)[1], CHUNK_BYTES)
            ]
        )

    return arrow_udf(on_batch, return_type)(text_or_empty(column))


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values in linear time. Spark's casts preserve invalid UTF-8."""
    return array_join(parts.cast("array<string>"), "").cast("binary")
