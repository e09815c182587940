"""Exact percentiles per group, without sorting or buffering a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    expr,
    lit,
    shiftright,
    when,
)

from foldscan.operators.groups import skew_safe_join
from foldscan.storage import checkpoint_rows


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    additive_aggs: Mapping[str, Column] | None = None,
    bucket_bits: int = 16,
) -> DataFrame:
    """Compute each named percentile ``p`` per group, as a column with the value at rank ``ceil(p * n / 100)``.

    Values must be integers, and null values are ignored. Keys must not be null. ``additive_aggs``
    are extra additive aggregates, such as counts and sums, computed in the same pass.

    A coarse histogram locates the bucket containing each rank, and only those buckets are scanned by
    value. A window partition thus holds a group's buckets, or up to ``2 ** bucket_bits`` values of one bucket.
    """
    additive_aggs = additive_aggs or {}
    bucket_keys = [*keys, "_bucket"]
    value_counts = checkpoint_rows(
        df.groupBy(*keys, value_col)
        .agg(
            count(value_col).alias("_n"),
            *[agg_expr.alias(name) for name, agg_expr in additive_aggs.items()],
        )
        .withColumn("_bucket", coalesce(shiftright(value_col, bucket_bits), lit(0)))
    )

    group_window = Window.partitionBy(*keys)
    count_below = col("_below")
    frequency = col("_n")
    ranks = {
        name: expr(f"greatest((_total * {percentile} + 99) div 100, 1)")
        for name, percentile in percentiles.items()
    }
    contains_rank = exists(
        array(*ranks.values()),
        lambda rank: (rank > count_below) & (rank <= count_below + frequency),
    )
    target_buckets = (
        value_counts.groupBy(*bucket_keys)
        .agg(*[F.sum(name).alias(name) for name in ["_n", *additive_aggs]])
        .withColumns({name: F.sum(name).over(group_window) for name in additive_aggs})
        .withColumns(
            {
                "_total": F.sum(frequency).over(group_window),
                "_below": F.sum(frequency).over(group_window.orderBy("_bucket"))
                - frequency,
            }
        )
        .filter(contains_rank | (col("_total") == 0))
        .drop("_n")
    )
    cumulative_count = count_below + F.sum(frequency).over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    return (
        skew_safe_join(value_counts.drop(*additive_aggs), target_buckets, bucket_keys)
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            *[F.max(name).alias(name) for name in additive_aggs],
            *[
                F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            ],
        )
    )
