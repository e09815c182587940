"""Row-level helpers for avoiding repeated evaluation, repartitioning and numbering rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    monotonically_increasing_id,
    spark_partition_id,
)

from foldscan.operators.groups import skew_safe_join
from foldscan.storage import write_scratch_table


def with_column_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, at this point in the query plan.

    Catalyst inlines a plain projection into every filter that references it, and pushes those
    filters below aggregations. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(col_name, explode(array(expr)))


def repartition_for_fanout(
    df: DataFrame, *keys: str, at_most: int | None = None
) -> DataFrame:
    """Hash-partition rows before a fan-out, using the shuffle partition count capped at ``at_most``.

    Adaptive query execution sizes tasks by their input, which underestimates the cost of a fan-out.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(n_partitions, at_most or n_partitions), *keys)


def with_row_ids(df: DataFrame, col_name: str) -> DataFrame:
    """Add a unique numeric row ID, which is cheaper to shuffle and compare than strings.

    The result is materialized, so task recomputation cannot change the IDs.
    """
    return write_scratch_table(df.withColumn(col_name, monotonically_increasing_id()))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], col_name: str
) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order_by``, without moving all rows to one partition.

    Each sorted partition numbers its own rows; the global window only processes per-partition counts.
    """
    sorted_df = with_row_ids(
        df.orderBy(*order_by).withColumn("_partition", spark_partition_id()), "_counter"
    )
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_partition"))
    offsets = sorted_df.groupBy("_partition").agg(
        (cumulative_count - F.max("_counter")).alias("_offset")
    )
    row_number = col("_counter") + col("_offset")
    return write_scratch_table(
        skew_safe_join(sorted_df, offsets, ["_partition"]).select(
            *df.columns, row_number.alias(col_name)
        )
    )
