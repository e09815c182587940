"""Exact substring deduplication with a suffix array (based on Lee et al., ACL 2022).

Suffixes that share their first ``min_bytes`` bytes are adjacent in the array, and every occurrence of
that prefix except the earliest is marked for removal. A prefilter keeps the array small: a passage
with many copies is indexed at most once, and windows known to be unique are skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from foldscan.functions.columns import evaluate_once, sum_if
from foldscan.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    interval_mask,
    true_runs,
)
from foldscan.llm.corpus import (
    DOC_KEY_COLUMNS,
    split_batches,
    with_doc_keys,
    concat_binary,
    text_or_empty,
)
from foldscan.llm.difference_cover import (
    LARGE_ROW_PARQUET_OPTIONS,
    MAX_BUCKETS,
    sort_suffixes,
)
from foldscan.llm.repeat_screen import RepeatPrefilter
from foldscan.storage import Scratch, ObservedMetrics, write_scratch_table

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
_PIECE_DTYPE = np.dtype([(name, "<i8") for name in (*_POSITION_COLUMNS, "offset")])
_PIECE_WINDOWS = 1 << 14

# Sharding produces shorter pieces with more overlap, so the shards total a few times the unsharded size.
_SHARE_GROWTH = 4


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans per document and ``keys``."""
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS, *keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    runs = flagged.withColumn("run", F.sum("opens").over(window_spec)).groupBy(
        *DOC_KEY_COLUMNS, *keys, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _collect_spans_by_document(spans: DataFrame, *extra_columns: str) -> DataFrame:
    return spans.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end", *extra_columns))).alias("spans")
    )


def _split_into_pieces(
    texts: DataFrame, windows: DataFrame, min_bytes: int
) -> DataFrame:
    """Split runs of windows into bounded-size pieces with ``group`` and ``data``. Each window is in exactly one piece."""
    piece_start = explode(sequence("start", col("end") - 1, lit(_PIECE_WINDOWS)))
    piece_spans = windows.withColumn("start", piece_start).withColumn(
        "end", least("end", col("start") + _PIECE_WINDOWS)
    )

    def extract_pieces(data: Column) -> Column:
        def extract_piece(span: Column) -> Column:
            size = span.end - span.start + min_bytes - 1
            return struct(
                span.start,
                span.group,
                substring(data, span.start.cast("int") + 1, size.cast("int")),
            )

        return transform("spans", extract_piece)

    texts_with_spans = texts.join(
        _collect_spans_by_document(piece_spans, "group"), DOC_KEY_COLUMNS
    )
    return texts_with_spans.select(
        *DOC_KEY_COLUMNS, inline(evaluate_once(col("data"), extract_pieces))
    ).toDF(*_POSITION_COLUMNS, "group", "data")


def _build_blocks(
    pieces: DataFrame, prefilter: RepeatPrefilter, n_bytes: int, block_bytes: int
) -> DataFrame:
    """Prefilter the pieces and pack them into blocks, marking the suffixes that start a window as ``wanted``.

    Pieces are sorted by group, then by corpus position. Identical windows therefore keep their order and
    usually share a block, which emits their sort key only once.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filtered = map(prefilter.narrowed, split_batches(batches, "data", block_bytes))
        for block_id, batch in enumerate(
            split_batches(filtered, "data", block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            data, offsets = to_byte_buffer(batch["data"])
            suffix_mask = np.packbits(
                interval_mask(
                    offsets[:-1], offsets[1:] - prefilter.length + 1, len(data)
                )
            )
            positions = np.rec.fromarrays(
                [*[batch[name].to_numpy() for name in _POSITION_COLUMNS], offsets[:-1]],
                _PIECE_DTYPE,
            )
            buffers = {"wanted": suffix_mask, "symbols": data, "pieces": positions}
            columns = {
                name: to_binary_array(value, [0, len(value)])
                for name, value in buffers.items()
            }
            yield pa.record_batch({"block": [block_id], "size": [len(data)], **columns})

    sort_columns = ["group", *_POSITION_COLUMNS]
    partitioned = pieces.repartitionByRange(
        math.ceil(n_bytes / (4 * block_bytes)), *sort_columns
    )
    sorted_pieces = partitioned.dropDuplicates(sort_columns).sortWithinPartitions(
        *sort_columns
    )
    schema = "block long, size long, wanted binary, symbols binary, pieces binary"
    return write_scratch_table(
        sorted_pieces.mapInArrow(pack_blocks, schema), LARGE_ROW_PARQUET_OPTIONS
    )


def _spans_by_suffix_array(
    pieces: DataFrame, prefilter: RepeatPrefilter, n_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the byte spans of the windows in ``pieces`` that have an earlier occurrence."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            repeated = np.unpackbits(np.frombuffer(block["wanted"], np.uint8)).view(
                bool
            )
            repeated[np.flatnonzero(repeated)] = np.frombuffer(block["repeated"], bool)
            starts, ends = true_runs(repeated)
            positions = np.frombuffer(block["pieces"], _PIECE_DTYPE)
            positions = positions[
                np.searchsorted(positions["offset"], starts, "right") - 1
            ]
            shift = positions["start"] - positions["offset"]
            bounds = {
                "start": starts + shift,
                "end": ends + shift + prefilter.length - 1,
            }
            yield pa.record_batch(
                {**{name: positions[name] for name in DOC_KEY_COLUMNS}, **bounds}
            )

    with Scratch() as scratch:
        blocks = _build_blocks(pieces, prefilter, n_bytes, block_bytes)
        flagged_blocks = sort_suffixes(
            blocks, prefilter.length, n_bytes, block_bytes, "repeated"
        )
        return scratch.result(
            flagged_blocks.mapInArrow(
                extract_spans, "doc_order long, text_hash long, start long, end long"
            )
        )


def _find_repeated_spans(
    texts: DataFrame,
    n_bytes: int,
    prefilter: RepeatPrefilter,
    block_bytes: int,
    max_blocks: int,
) -> DataFrame:
    """Return spans whose union covers exactly the repeated windows in the prefilter's shard."""
    is_duplicate = isnull("group")
    byte_end = col("end") + prefilter.length - 1
    with Scratch() as scratch:
        bytes_to_sort = sum_if(~is_duplicate, "size")
        runs = _merge_spans(prefilter.verdicts(texts, n_bytes), "group").withColumn(
            "size", byte_end - col("start")
        )
        metrics = ObservedMetrics(runs, size=bytes_to_sort)
        windows = scratch.table(metrics.rows)
        size = metrics.totals()["size"] or 0
        spans = [
            windows.filter(is_duplicate).select(
                *_POSITION_COLUMNS, byte_end.alias("end")
            )
        ]
        n_arrays = math.ceil(size / (block_bytes * max_blocks))
        if n_arrays > 1 and prefilter.n_shares == 1:
            n_shards = _SHARE_GROWTH * n_arrays
            shards = (
                replace(prefilter, share=shard_id, n_shares=n_shards)
                for shard_id in range(n_shards)
            )
            spans = [
                _find_repeated_spans(texts, n_bytes, shard, block_bytes, max_blocks)
                for shard in shards
            ]
        elif n_arrays:
            pieces = scratch.table(
                _split_into_pieces(
                    texts, windows.filter(~is_duplicate), prefilter.length
                )
            )
            spans.append(_spans_by_suffix_array(pieces, prefilter, size, block_bytes))
        return scratch.result(reduce(DataFrame.unionByName, spans))


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove ``spans`` from ``data``. With ``whole_characters``, also drop any partial UTF-8 characters left behind."""

    def align_to_boundary(offset: Column, step: int) -> Column:
        aligned = offset + 3 * step
        for distance in (2, 1, 0):
            is_continuation = substring(data, offset + distance * step + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            aligned = when(is_continuation, aligned).otherwise(offset + distance * step)
        return aligned if whole_characters else offset

    def extract_gap(index: Column) -> Column:
        start = align_to_boundary(
            coalesce(get(spans, index - 1).end.cast("int"), lit(0)), 1
        )
        end = align_to_boundary(
            coalesce(get(spans, index).start.cast("int"), length(data)), -1
        )
        return substring(data, start + 1, greatest(end - start, lit(0)))

    return concat_binary(transform(sequence(lit(0), F.size(spans)), extract_gap))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = 1 << 19,
    max_blocks: int = MAX_BUCKETS,
    combine_copies: bool = True,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the input.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches may overlap but never cross
    documents. Each output row has the input row as a ``document`` struct, its ``n_bytes``, the removed
    ``spans`` (``start`` and ``end``), the ``kept_bytes``, and the ``kept_text``, which also omits any
    partially removed characters.

    Each task sorts about ``block_bytes`` suffixes at a time. If more than ``max_blocks`` blocks are needed,
    the windows are sharded across several suffix arrays, with identical windows in the same shard.
    Disabling ``combine_copies`` sorts every copy too, which avoids relying on hash equality but costs
    several times as much. None of these three parameters affects the result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Null ids sort last.
    Different texts with the same id are ordered by hash, and rows with the same id and text get the same
    result. Long texts are sorted in overlapping pieces. Other columns are preserved in ``document``.
    Empty input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    keyed_docs = with_doc_keys(docs)
    data = text_or_empty("document.text").cast("binary")
    texts = keyed_docs.select(*DOC_KEY_COLUMNS, data.alias("data"))
    n_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    prefilter = RepeatPrefilter(min_bytes, combine_copies=combine_copies)
    repeated_spans = _find_repeated_spans(
        texts, n_bytes, prefilter, block_bytes, max_blocks
    )
    spans = coalesce("spans", array())
    return keyed_docs.join(
        _collect_spans_by_document(_merge_spans(repeated_spans)),
        DOC_KEY_COLUMNS,
        "left",
    ).select(
        "document",
        length(data).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        evaluate_once(
            data,
            lambda text_bytes: _remove_spans(text_bytes, spans, whole_characters=False),
        ).alias("kept_bytes"),
        evaluate_once(
            data,
            lambda text_bytes: _remove_spans(text_bytes, spans, whole_characters=True),
        )
        .cast("string")
        .alias("kept_text"),
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Replace each text with its ``kept_text`` from :func:`remove_repeats`, dropping rows that become blank as a result."""
    deduplicated = remove_repeats(docs, min_bytes).filter(
        (F.size("spans") == 0) | col("kept_text").rlike(r"\S")
    )
    return deduplicated.select(
        col("document").withField("text", col("kept_text")).alias("document")
    ).select("document.*")
