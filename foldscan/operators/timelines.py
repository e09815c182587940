"""Time-series operators over each key's events. Timestamps are integers, usually milliseconds.

A window over all events of a key would put a hot key, such as a busy host or bot, into one task. These
operators bucket by time first, so a window holds one row per bucket, or per distinct timestamp in a bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lit,
    sequence,
    struct,
    when,
)

from foldscan.functions.columns import floor_div
from foldscan.operators.groups import skew_safe_join

# Bucket width in lookback intervals. About one in this many rows is replicated to the next bucket.
_LOOKBACKS_PER_BUCKET = 8


def summarize_time_buckets(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap: int, *aggs: Column
) -> DataFrame:
    """Compute ``start_ms``, ``end_ms`` and count ``n`` per key and time bucket; no gap within one exceeds ``max_gap``."""
    return events.groupBy(
        *keys, floor_div(col(time_col), max_gap + 1).alias("slot")
    ).agg(
        F.min(time_col).alias("start_ms"),
        F.max(time_col).alias("end_ms"),
        count("*").alias("n"),
        *aggs,
    )


def _time_ordered_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("slot")


def merge_time_buckets(
    buckets: DataFrame, keys: Sequence[str], max_gap: int, *aggs: Column
) -> DataFrame:
    """Merge bucket summaries that overlap or are within ``max_gap`` into sessions, numbered per key in ``run_no``."""
    window = _time_ordered_window(keys)
    previous_max_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("start_ms") - previous_max_end <= max_gap
    return (
        buckets.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("run_no", F.sum("_opens").over(window).cast("int"))
        .groupBy(*keys, "run_no")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("n").alias("n"),
            *aggs,
        )
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    least: Mapping[str, Column] | None = None,
    greatest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Split each key's events into sessions at gaps longer than ``max_gap``.

    Each session has ``run_no``, ``start_ms``, ``end_ms``, its event count ``n``, and the minimum of each
    named expression in ``least`` and the maximum of each in ``greatest``.
    """
    agg_specs = [(F.min, *item) for item in (least or {}).items()]
    agg_specs += [(F.max, *item) for item in (greatest or {}).items()]
    buckets = summarize_time_buckets(
        events,
        keys,
        time_col,
        max_gap,
        *[agg_fn(expr).alias(name) for agg_fn, name, expr in agg_specs],
    )
    return merge_time_buckets(
        buckets,
        keys,
        max_gap,
        *[agg_fn(name).alias(name) for agg_fn, name, _ in agg_specs],
    )


def find_gaps(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Find each key's consecutive timestamps ``last_seen_ms`` and ``next_seen_ms`` more than ``max_gap`` apart."""
    return (
        summarize_time_buckets(events, keys, time_col, max_gap)
        .select(
            *keys,
            lag("end_ms").over(_time_ordered_window(keys)).alias("last_seen_ms"),
            col("start_ms").alias("next_seen_ms"),
        )
        .withColumn("gap_ms", col("next_seen_ms") - col("last_seen_ms"))
        .filter(col("gap_ms") > max_gap)
    )


def _time_bucket(timestamp: Column, lookback: int) -> Column:
    return floor_div(timestamp, max(lookback, 1) * _LOOKBACKS_PER_BUCKET)


def _explode_lookback_buckets(timestamp: Column, lookback: int) -> Column:
    """Emit a row for the timestamp's bucket, and another for the next bucket if it starts within ``lookback``."""
    return explode(
        sequence(
            _time_bucket(timestamp, lookback),
            _time_bucket(timestamp + lookback, lookback),
        )
    )


def trailing_counts(
    events: DataFrame, keys: Sequence[str], time_col: str, lookback: int
) -> DataFrame:
    """Count events per key and distinct timestamp ``t``: ``n`` at ``t``, and ``load`` in ``(t - lookback, t]``."""
    timestamp = col(time_col)
    window = Window.partitionBy(*keys, "_slot").orderBy(time_col)

    def cumulative_count(offset: int) -> Column:
        return coalesce(
            F.sum("n").over(window.rangeBetween(Window.unboundedPreceding, offset)),
            lit(0),
        )

    # The two expanding frames each cost one addition per row; a sliding frame is recomputed for every row.
    return (
        events.groupBy(*keys, time_col)
        .agg(count("*").alias("n"))
        .withColumn("_slot", _explode_lookback_buckets(timestamp, lookback))
        .withColumn("load", cumulative_count(0) - cumulative_count(-lookback))
        .filter(col("_slot") == _time_bucket(timestamp, lookback))
        .drop("_slot")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    into: str,
) -> DataFrame:
    """As-of join each ``left`` row to the latest ``right`` row that precedes it by 0 to ``tolerance``.

    The ``into`` column holds a struct of the matched row's timestamp and other non-key columns, or null
    if there is no match. Timestamp ties are broken by the greatest values of those other columns.
    """
    timestamp = col(time_col)
    right_struct = struct(
        time_col, *[name for name in right.columns if name not in (*keys, time_col)]
    )
    candidates = right.select(
        *keys,
        time_col,
        right_struct.alias(into),
        _explode_lookback_buckets(timestamp, tolerance).alias("_slot"),
    )
    lookup_keys = left.select(
        *keys,
        time_col,
        _time_bucket(timestamp, tolerance).alias("_slot"),
        lit(True).alias("_asked"),
    )

    latest_candidate = last(into, ignorenulls=True).over(
        Window.partitionBy(*keys, "_slot").orderBy(time_col)
    )
    matches = (
        candidates.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(*keys, "_slot", time_col)
        .agg(F.max(into).alias(into), F.max("_asked").alias("_asked"))
        .withColumn(into, latest_candidate)
        .filter("_asked")
        .filter(timestamp - col(into)[time_col] <= tolerance)
        .select(*keys, time_col, into)
    )
    return skew_safe_join(left, matches, [*keys, time_col], "left")
