"""Per-group operations that never need all rows of a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, xxhash64

_KEY_HASH = "_key_hash"


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, tolerating arbitrary key skew in ``left``.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime and otherwise splits skewed
    partitions, but only if both sides come directly from a shuffle. A side that was just aggregated by
    ``keys`` does not. Adding a hash of the keys as an extra join key forces a separate shuffle on each side.
    """
    key_hash = xxhash64(*[col(key).cast("string") for key in keys])
    joined = left.withColumn(_KEY_HASH, key_hash).join(
        right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, like a window function but with map-side aggregation.

    The keys must not be null.
    """
    return skew_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. Each task shuffles one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*version_cols))
    return df.groupBy(*keys).agg(latest.alias("_newest")).select(*keys, "_newest.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
