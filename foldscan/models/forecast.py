"""Forecast hourly requests per pool from daily and weekly seasonality."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from foldscan.functions.columns import floor_div
from foldscan.functions.times import HOUR_MS
from foldscan.logs.events import parse_requests
from foldscan.storage import checkpoint_rows

# Request count at which an hour-of-week mean gets the same weight as the seasonal baseline.
_SHRINKAGE_PRIOR = 300


def hourly_requests(cells: DataFrame) -> DataFrame:
    """Return ``n_requests`` per ``pool`` and ``hour`` (hours since the epoch)."""
    hour = floor_div(col("h_timestamp"), HOUR_MS).alias("hour")
    return (
        parse_requests(cells).groupBy("pool", hour).agg(count("*").alias("n_requests"))
    )


def forecast_hours(
    hourly_counts: DataFrame,
    train_start: datetime.date,
    forecast_start: datetime.date,
    hours: int = 168,
) -> DataFrame:
    """Return forecast and actual counts for ``hours`` hours from ``forecast_start``, per pool seen in training.

    The seasonal baseline is the hour-of-day mean scaled by a day-of-week factor. The forecast shrinks
    the hour-of-week mean towards this baseline, with less shrinkage at higher request volumes. Hours
    without requests count as 0, and each window partition holds at most one pool's hours.
    """
    start, cutoff = (
        (date - datetime.date(1970, 1, 1)).days * 24
        for date in (train_start, forecast_start)
    )
    hourly_counts = checkpoint_rows(hourly_counts)
    hour = col("hour")
    pools = (
        hourly_counts.filter(hour.between(start, cutoff - 1))
        .groupBy("pool")
        .agg(F.sum("n_requests").alias("total"))
    )
    series = (
        pools.withColumn(
            "hour",
            explode(sequence(lit(start).cast("bigint"), lit(cutoff + hours - 1))),
        )
        .join(hourly_counts, ["pool", "hour"], "left")
        .fillna({"n_requests": 0})
    )
    train_requests = when(hour < cutoff, col("n_requests"))

    def seasonal_mean(season: Column) -> Column:
        return avg(train_requests).over(Window.partitionBy("pool", season))

    weekday_factor = coalesce(
        seasonal_mean(floor_div(hour, 24) % 7) * (cutoff - start) / col("total"),
        lit(1.0),
    )
    baseline = seasonal_mean(hour % 24) * weekday_factor
    volume = baseline * (cutoff - start) / 168
    forecast = baseline + (
        coalesce(seasonal_mean(hour % 168), baseline) - baseline
    ) * volume / (volume + _SHRINKAGE_PRIOR)
    return (
        series.repartition("pool")
        .withColumn("forecast", forecast)
        .filter(hour >= cutoff)
        .select(
            "pool", (hour * HOUR_MS).alias("hour_start_ms"), "n_requests", "forecast"
        )
    )
