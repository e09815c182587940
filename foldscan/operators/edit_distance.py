"""Find all pairs of strings at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    overlay,
    sequence,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from foldscan.operators.rows import repartition_for_fanout


def one_edit_pairs(
    df: DataFrame, group_col: str, text_col: str, id_col: str, block_size: int = 256
) -> DataFrame:
    """Return pairs of rows in the same group whose strings differ by one insertion, deletion or substitution.

    ``text_col`` must be ASCII and unique within each group, and ``id_col`` must be a unique numeric ID.
    Each pair has two structs, ``a`` and ``b``, holding the full rows, with the smaller string first.

    Each string is hashed in full and once per single-character deletion. A deletion variant that matches
    a full string indicates an insertion; variants that match at the same position indicate a substitution.
    The number of strings sharing a variant at one position is bounded by the alphabet size, so no bucket
    grows with the input. The join uses hashes only, and candidate pairs are then verified on the strings.
    """
    hashes = _deletion_hashes(df, group_col, text_col, id_col, block_size)
    position = col("position")
    other_position = col("other_position")
    candidates = (
        hashes.toDF("cut", "one_id", "position")
        .join(hashes.toDF("cut", "other_id", "other_position").hint("merge"), "cut")
        .filter(col("one_id") < col("other_id"))
        .filter((position == other_position) | (least(position, other_position) == 0))
        .groupBy("one_id", "other_id")
        .agg(F.max(greatest(position, other_position)).alias("position"))
    )

    records = df.select(
        id_col, struct(text_col, *[name for name in df.columns if name != text_col])
    )
    left, right = col("one"), col("other")

    def delete_char_unless_shorter(text: Column, other_text: Column) -> Column:
        return when(F.length(text) < F.length(other_text), text).otherwise(
            overlay(text, lit(""), position, 1)
        )

    return (
        candidates.join(records.toDF("one_id", "one"), "one_id")
        .join(records.toDF("other_id", "other"), "other_id")
        .filter(left[group_col] == right[group_col])
        .filter(
            delete_char_unless_shorter(left[text_col], right[text_col])
            == delete_char_unless_shorter(right[text_col], left[text_col])
        )
        .select(least(left, right).alias("a"), greatest(left, right).alias("b"))
    )


def _deletion_hashes(
    df: DataFrame, group_col: str, text_col: str, id_col: str, block_size: int
) -> DataFrame:
    """Return each deletion variant's hash with its row ID and deleted position (0 for the full string).

    The prefix and suffix around a block are hashed once for all deletions in it, which keeps long strings cheap.
    The full string is also hashed once per block, split the way a longer string would be after a deletion there.
    """
    text_bytes = col(text_col).cast("binary")
    start = col("start")
    offset = col("place")

    def hash_context(length: int) -> Column:
        return xxhash64(
            group_col,
            substring(text_bytes, 1, start - 1),
            substr(text_bytes, start + length),
        )

    blocks = df.withColumn(
        "start", explode(sequence(lit(1), F.length(text_bytes) + 1, lit(block_size)))
    ).select(
        id_col,
        start,
        substring(text_bytes, start, block_size).alias("block"),
        hash_context(block_size).alias("around"),
        xxhash64(
            hash_context(block_size - 1), substring(text_bytes, start, block_size - 1)
        ).alias("whole"),
    )
    deletion_hash = xxhash64("around", overlay("block", lit(b""), offset, 1))
    return (
        repartition_for_fanout(blocks, "whole")
        .withColumn("place", explode(sequence(lit(0), F.length("block"))))
        .withColumn("position", when(offset == 0, 0).otherwise(start + offset - 1))
        .select(
            when(offset == 0, col("whole")).otherwise(deletion_hash), id_col, "position"
        )
    )
