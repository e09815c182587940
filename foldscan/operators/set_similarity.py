"""Exact Jaccard self-join using prefix filtering, with longer prefixes for oversized buckets.

With tokens sorted by ascending frequency, two similar sets have their first common token in a short
prefix of both (Chaudhuri, Ganti and Kaushik, ICDE 2006), and likewise their second and third. Sets
are bucketed by each possible first common token. An oversized bucket is split by the possible next
common tokens instead of being compared pairwise, which introduces no false negatives.

A bucket entry describes its set only by size and a 64-bit signature. These prune nearly all
candidate pairs, and the full token arrays are joined in only for the remaining ones.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    bit_count,
    col,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    xxhash64,
)

from foldscan.functions.columns import floor_div
from foldscan.operators.groups import skew_safe_join
from foldscan.operators.rows import repartition_for_fanout, with_row_ids
from foldscan.storage import write_scratch_table, checkpoint_and_observe

# Sets that still share a bucket at this depth overlap heavily, so splitting would only replicate them.
_MAX_DEPTH = 4


def similar_sets(
    tokens: DataFrame, threshold: Fraction, max_bucket_load: int = 32
) -> DataFrame:
    """Return ``(item_a, item_b, similarity)`` for all pairs with Jaccard similarity of at least ``threshold``.

    ``tokens`` contains ``(item, token)`` rows and may have duplicates; each item's set must fit in a row.
    A bucket is split if its set count exceeds ``max_bucket_load`` times the split's replication factor.
    """
    token_sets = _encode_tokens_by_frequency(tokens)
    pairs = _candidate_pairs(
        _bucket_entries(token_sets, threshold, max_bucket_load), threshold
    )
    for side in "ab":
        pairs = skew_safe_join(
            pairs,
            token_sets.select("item", "tokens").toDF(f"item_{side}", side),
            [f"item_{side}"],
        )

    overlap = F.size(array_intersect("a", "b"))
    sum_of_sizes = F.size("a") + F.size("b")
    similar_pairs = pairs.filter(_meets_threshold(overlap, sum_of_sizes, threshold))
    return similar_pairs.select(
        "item_a", "item_b", (overlap / (sum_of_sizes - overlap)).alias("similarity")
    )


def _meets_threshold(
    overlap: Column, sum_of_sizes: Column, threshold: Fraction
) -> Column:
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= sum_of_sizes * threshold.numerator
    )


def _encode_tokens_by_frequency(tokens: DataFrame) -> DataFrame:
    """Encode each item's distinct ``tokens`` as sorted IDs, rarest first, with a bitmap signature in ``bits``."""
    ranks = with_row_ids(
        tokens.groupBy("token").count().orderBy("count", "token"), "rank"
    )
    ranked_tokens = repartition_for_fanout(
        skew_safe_join(tokens, ranks, ["token"]).select("item", "rank"), "item"
    )
    signature = expr("bit_or(shiftleft(1L, hash(rank) & 63))").alias("bits")
    return write_scratch_table(
        ranked_tokens.groupBy("item").agg(
            sort_array(collect_set("rank")).alias("tokens"), signature
        )
    )


def _bucket_entries(
    token_sets: DataFrame, threshold: Fraction, max_bucket_load: int
) -> DataFrame:
    """Assign each set to every candidate ``bucket``, keyed by ``depth`` tokens of which the last is at ``position``."""
    size = col("size")
    depth = col("depth")
    position = col("position")
    min_overlap = -floor_div(-size * threshold.numerator, threshold.denominator)
    # Enough tokens must follow the next common token to reach the minimum overlap.
    max_position = least(size - min_overlap + depth + 1, size).cast("int")

    def split_buckets(entries: DataFrame) -> DataFrame:
        return (
            entries.filter(position < max_position)
            .withColumn("position", explode(sequence(position + 1, max_position)))
            .withColumns(
                {
                    "bucket": xxhash64("bucket", element_at("tokens", position)),
                    "depth": depth + 1,
                }
            )
            .drop("tokens")
        )

    initial_cols = {
        "size": F.size("tokens"),
        **dict.fromkeys(["bucket", "position", "depth"], lit(0)),
    }
    entries, finalized_entries = split_buckets(token_sets.withColumns(initial_cols)), []
    for _ in range(1, _MAX_DEPTH):
        bucket_loads = entries.groupBy("bucket").agg(
            (count("*") / (avg(max_position - position) + 1)).alias("load")
        )
        oversized_buckets, n_oversized = checkpoint_and_observe(
            bucket_loads.filter(col("load") > max_bucket_load), count("*")
        )
        if not n_oversized:
            break
        flagged_entries = write_scratch_table(
            skew_safe_join(entries, oversized_buckets, ["bucket"], "left")
        )
        # Small sets that need no further common token are compared at this depth, even in oversized buckets.
        finalized_entries.append(
            flagged_entries.filter(isnull("load") | (min_overlap <= depth)).drop("load")
        )
        entries = split_buckets(
            flagged_entries.filter(isnotnull("load"))
            .drop("load")
            .join(token_sets.drop("bits"), "item")
        )
    return reduce(DataFrame.unionByName, [*finalized_entries, entries])


def _candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share a bucket and whose positional and bitmap overlap bounds meet the threshold."""
    sum_of_sizes = col("a.size") + col("b.size")
    positional_bound = expr("a.depth + least(a.size - a.position, b.size - b.position)")
    # Each bit set in only one signature implies at least one token that is in only that set.
    bitmap_bound = (
        sum_of_sizes - bit_count(col("a.bits").bitwiseXOR(col("b.bits")))
    ) / 2
    return (
        entries.alias("a")
        .join(entries.alias("b").hint("merge"), "bucket")
        .filter(
            (col("a.item") < col("b.item"))
            & _meets_threshold(
                least(positional_bound, bitmap_bound), sum_of_sizes, threshold
            )
        )
        .select("a.item", "b.item")
        .toDF("item_a", "item_b")
        .distinct()
    )
