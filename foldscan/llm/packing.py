"""Pack documents into training sequences with little padding and few splits.

Packing is planned as a cutting-stock problem using only the length histogram. Pieces are then ranked
within each length bucket, and the rank determines a piece's pattern and sequence. Pieces left over after
rounding, or that would need too much padding, are concatenated and split at sequence boundaries.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from foldscan.functions.columns import floor_div
from foldscan.llm.arrays import sizes_to_offsets
from foldscan.llm.corpus import concat_binary
from foldscan.llm.cutting_stock import solve_lp_relaxation, round_pattern_counts
from foldscan.llm.tokens import TOKEN_DTYPE, tokenize_documents
from foldscan.storage import Scratch, write_scratch_table

# Lengths are rounded up into this many buckets to bound the size of the linear program.
LENGTH_CLASSES = 256

_SORT_COLUMNS = ["doc_id", "start", "piece"]
_TOKEN_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}


def _with_prefix_sum(
    pieces_df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per key, in a hash-based order that mixes documents.

    Each key is salted into one bucket per shuffle partition, and only bucket totals are combined across buckets.
    """
    salted_keys = [*keys, "stripe"]
    n_salts = int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = pieces_df.withColumn(
        "stripe", pmod(xxhash64(coalesce("doc_id", "piece"), "start"), lit(n_salts))
    )
    running_total = F.sum(F.sum(value)).over(
        Window.partitionBy(*keys).orderBy("stripe")
    )
    offsets_df = salted_df.groupBy(*salted_keys).agg(
        (running_total - F.sum(value)).alias("base")
    )
    local_sum = (
        F.sum(value).over(Window.partitionBy(*salted_keys).orderBy(*_SORT_COLUMNS))
        - value
    )
    return salted_df.join(offsets_df, salted_keys).select(
        *pieces_df.columns, (col("base") + local_sum).alias(output_col)
    )


def _plan_packing(
    pieces_df: DataFrame, capacity: int, n_widths: int, max_padding: float
) -> tuple[DataFrame, int]:
    """Return the rank range assigned to each pattern and width, and the number of planned sequences."""
    histogram = (
        pieces_df.groupBy("width")
        .agg(count("*"), avg("length"))
        .toArrow()
        .sort_by("width")
    )
    widths, demand, mean_length = (column.to_numpy() for column in histogram.columns)
    patterns, pattern_counts = solve_lp_relaxation(widths, demand, n_widths)
    within_padding_limit = patterns @ mean_length >= (1 - max_padding) * capacity
    pattern_counts = round_pattern_counts(
        patterns, pattern_counts * within_padding_limit, demand
    )
    piece_counts = patterns * pattern_counts[:, None]
    pattern_indices, width_indices = np.nonzero(piece_counts)
    end_rank = piece_counts.cumsum(axis=0)[pattern_indices, width_indices]
    slots = {
        "slot_width": widths[width_indices],
        "first_rank": end_rank - piece_counts[pattern_indices, width_indices],
        "end_rank": end_rank,
        "per_sequence": patterns[pattern_indices, width_indices],
        "first_sequence": sizes_to_offsets(pattern_counts)[pattern_indices],
    }
    return pieces_df.sparkSession.createDataFrame(pa.table(slots)), int(
        pattern_counts.sum()
    )


def _pack_contiguously(
    pieces_df: DataFrame, capacity: int, first_sequence_id: int
) -> DataFrame:
    """Pack pieces without gaps, splitting any piece that crosses a sequence boundary."""
    position = col("position")
    length = col("length")
    seq_index = col("number")
    seq_indices = sequence(
        floor_div(position, capacity), floor_div(position + length - 1, capacity)
    )
    parts_df = _with_prefix_sum(pieces_df, [], length, "position").withColumn(
        "number", explode(seq_indices)
    )
    start = greatest(position, seq_index * capacity)
    end = least(position + length, (seq_index + 1) * capacity)
    return parts_df.select(
        "piece", start - position, end - start, seq_index + first_sequence_id
    )


def compute_placements(
    pieces_df: DataFrame, capacity: int, max_padding: float
) -> DataFrame:
    """Assign pieces of at most ``capacity`` tokens to sequences, using only their lengths.

    ``pieces_df`` has a unique numeric ``piece`` ID, ``doc_id``, ``start`` and ``length``. Each output row places
    ``taken`` tokens of a piece, starting after the first ``skipped``, at ``offset`` in ``sequence_id``.
    """
    bucket_size = math.ceil(capacity / LENGTH_CLASSES)
    width = least(
        floor_div(col("length") + bucket_size - 1, bucket_size),
        lit(capacity // bucket_size),
    )
    bucketed_df = pieces_df.select(*_SORT_COLUMNS, "length", width.alias("width"))
    slots_df, n_planned = _plan_packing(
        bucketed_df, capacity, capacity // bucket_size, max_padding
    )

    rank = col("rank")
    join_condition = (
        (col("width") == col("slot_width"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    ranked_df = _with_prefix_sum(bucketed_df, ["width"], lit(1), "rank").join(
        broadcast(slots_df), join_condition, "left"
    )
    sequence_id = expr("first_sequence + (rank - first_rank) div per_sequence").alias(
        "sequence_id"
    )
    with Scratch() as scratch:
        assignments_df = scratch.table(
            ranked_df.select(*_SORT_COLUMNS, "length", sequence_id)
        )
        planned_df = assignments_df.dropna(subset="sequence_id").select(
            "piece", lit(0), "length", "sequence_id"
        )
        remainder_df = _pack_contiguously(
            assignments_df.filter(col("sequence_id").isNull()), capacity, n_planned
        )
        placements_df = planned_df.union(remainder_df).toDF(
            "piece", "skipped", "taken", "sequence_id"
        )
        running_total = F.sum("taken").over(
            Window.partitionBy("sequence_id").orderBy(desc("taken"), "piece")
        )
        return scratch.result(
            placements_df.withColumn("offset", running_total - col("taken"))
        )


def pack(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and pack the tokens into sequences of at most ``capacity``.

    Every token appears in exactly one piece. A piece has ``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, its ``offset`` in that sequence and binary ``token_ids``. Sequences are numbered from 0
    and have no gaps. Patterns whose padding fraction would exceed ``max_padding`` are not used.

    Null or empty text yields a single ``end_id``. Long texts are split into full sequences and a remainder.
    Duplicate rows and null IDs are packed normally. Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenized_df = tokenize_documents(
        docs_df, tokenizer_path, end_id, capacity
    ).withColumn("piece", monotonically_increasing_id())
    pieces_df = write_scratch_table(tokenized_df, _TOKEN_PARQUET_OPTIONS)
    byte_offset, byte_length = (
        col(name).cast("int") * TOKEN_DTYPE.itemsize for name in ("skipped", "taken")
    )
    # Build a shuffle hash join on the narrow placements table to avoid sorting the token data.
    return pieces_df.join(
        compute_placements(pieces_df, capacity, max_padding).hint("shuffle_hash"),
        "piece",
    ).select(
        "doc_id",
        (col("start") + col("skipped")).alias("start"),
        col("taken").alias("length"),
        "doc_tokens",
        "sequence_id",
        "offset",
        substring("token_ids", byte_offset + 1, byte_length).alias("token_ids"),
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate :func:`pack` output into one row per sequence with ``n_tokens``, ``piece_offsets`` and ``token_ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, which is already a valid batch shape.
    """
    parts = sort_array(collect_list(struct("offset", "token_ids"))).alias("parts")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    n_tokens = col("n_tokens")
    n_pad_tokens = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = array_repeat(lit(np.array(pad_id, TOKEN_DTYPE).tobytes()), n_pad_tokens)
    token_ids = concat_binary(concat("parts.token_ids", padding)).alias("token_ids")
    return sequences_df.select(
        "sequence_id", "n_tokens", col("parts.offset").alias("piece_offsets"), token_ids
    )
