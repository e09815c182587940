"""Site traffic reports built from the access log."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    percentile_approx,
    regexp_extract,
)

from foldscan.functions.columns import most_frequent
from foldscan.functions.text import non_empty, whole_number
from foldscan.functions.times import MINUTE_MS
from foldscan.functions.web import (
    normalize_endpoint,
    first_forwarded_address,
    has_status_class,
    same_origin_path,
    url_host,
)
from foldscan.logs.events import parse_requests, parse_requests_by_prefix
from foldscan.operators.groups import top_per_group
from foldscan.operators.pagerank import pagerank
from foldscan.operators.percentiles import exact_percentiles
from foldscan.operators.timelines import trailing_counts

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _rollup_level(*level_names: str) -> Column:
    """Return the name of a rollup row's level, given ``level_names`` ordered from finest to coarsest."""
    return lit(list(level_names))[bit_count(grouping_id())].alias("grain")


def traffic_totals(cells: DataFrame) -> DataFrame:
    """Aggregate requests, errors, bytes and exact distinct sessions by date, pool and host, with subtotals.

    Requests are pre-aggregated per session, so the rollup expands session rows rather than request rows.
    """
    dimensions = ["event_date", "pool", "host"]
    measures = {
        "n_requests": F.count("*"),
        "n_4xx": count_if(has_status_class(col("status"), 4)),
        "n_5xx": count_if(has_status_class(col("status"), 5)),
        "n_bytes": F.sum(coalesce(whole_number(col("size")), lit(0))),
    }
    return (
        parse_requests(cells, "jsessionid", "status", "size")
        .groupBy(*dimensions, "jsessionid")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .rollup(*dimensions)
        .agg(
            _rollup_level("host", "pool", "date", "total"),
            *[F.sum(name).alias(name) for name in measures],
            count_distinct("jsessionid").alias("n_sessions"),
        )
        .select("grain", *dimensions, *measures, "n_sessions")
    )


def _requests_with_duration(cells: DataFrame, *fields: str) -> DataFrame:
    return (
        parse_requests(cells, "duration", *fields)
        .withColumn("duration", whole_number(col("duration")))
        .dropna(subset=["duration", *fields])
    )


def endpoint_latencies(cells: DataFrame) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of response time per endpoint and date."""
    keys = ["endpoint", "event_date"]
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    aggregates = {
        "n_requests": F.count("*"),
        "total_us": F.sum(col("duration").cast("double")),
    }
    requests = _requests_with_duration(cells, "path").withColumn(
        "endpoint", normalize_endpoint(col("path"))
    )
    return exact_percentiles(
        requests, keys, "duration", percentiles, aggregates
    ).select(
        *keys,
        "n_requests",
        (col("total_us") / col("n_requests")).alias("mean_us"),
        *percentiles,
    )


def approx_latencies(cells: DataFrame) -> DataFrame:
    """Estimate response time quantiles per host and site-wide, using mergeable sketches."""
    quantiles = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
    estimates = percentile_approx(
        "duration", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        _requests_with_duration(cells)
        .rollup("host")
        .agg(
            _rollup_level("host", "total"),
            F.count("*").alias("n_requests"),
            estimates.alias("estimates"),
        )
        .select(
            "grain",
            "host",
            "n_requests",
            *[col("estimates")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def top_viewed_profiles(cells: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` member profiles per date, ranked by distinct sessions with a successful view."""
    member_id = non_empty(regexp_extract("path", r"\A/profile/([0-9]+)\z", 1))
    view_counts = (
        parse_requests_by_prefix(cells, ["/profile/"], "jsessionid", "status")
        .filter(
            (col("status") == "200")
            & col("jsessionid").isNotNull()
            & member_id.isNotNull()
        )
        .groupBy("event_date", member_id.alias("member_id"))
        .agg(
            count_distinct("jsessionid").alias("n_sessions"),
            F.count("*").alias("n_views"),
        )
    )
    return top_per_group(
        view_counts,
        ["event_date"],
        [desc("n_sessions"), desc("n_views"), "member_id"],
        count,
    ).select("event_date", "place", "member_id", "n_sessions", "n_views")


def external_referrers(cells: DataFrame, site: str) -> DataFrame:
    """Summarize traffic by referrer host, excluding the host of ``site``."""
    referrer_host = url_host(col("referer"))
    return (
        parse_requests(cells, "referer", "jsessionid")
        .filter(referrer_host != urlsplit(site).hostname)
        .groupBy(referrer_host.alias("referrer_host"))
        .agg(
            F.count("*").alias("n_requests"),
            count_distinct("jsessionid").alias("n_sessions"),
            F.min("h_timestamp").alias("first_ms"),
            F.max("h_timestamp").alias("last_ms"),
        )
    )


def high_rate_clients(
    cells: DataFrame, min_peak: int = 10, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Find client IPs with at least ``min_peak`` requests within ``window_ms``, and when each first peaked."""
    client_ip = coalesce(
        first_forwarded_address(col("x_forwarded_for")), non_empty(col("remote"))
    )
    requests = (
        parse_requests(cells, "x_forwarded_for", remote="ip.remote")
        .withColumn("client", client_ip)
        .dropna(subset="client")
    )
    return (
        trailing_counts(requests, ["client"], "h_timestamp", window_ms)
        .groupBy("client")
        .agg(
            F.max("load").alias("peak"),
            most_frequent("h_timestamp", "load").alias("peak_ms"),
            F.sum("n").alias("n_requests"),
        )
        .filter(col("peak") >= min_peak)
    )


def page_ranks(cells: DataFrame, site: str, iterations: int = 20) -> DataFrame:
    """Compute PageRank for the pages of ``site``, using page transition counts as edge weights."""
    source = same_origin_path(col("referer"), site)
    target = col("path")
    transitions = (
        parse_requests(cells, "path", "referer")
        .filter((source != target) & ~target.startswith("/static/"))
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(transitions, iterations).withColumnRenamed("node", "path")
