"""Usage reports for the API access log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from foldscan.functions.web import normalize_endpoint
from foldscan.logs.events import log_events
from foldscan.logs.formats import API_ACCESS
from foldscan.operators.percentiles import exact_percentiles


def usage_by_app(cells: DataFrame) -> DataFrame:
    """Aggregate calls, server errors, cache hits and exact latency percentiles by client app and endpoint.

    A null app or endpoint is grouped under the empty string.
    """
    calls = log_events(cells, API_ACCESS).fillna("", ["app", "endpoint"])
    aggregations = {
        "n_calls": count("*"),
        "n_failed": count_if(col("status").between(500, 599)),
        "n_cached": count_if("cached"),
    }
    normalized = calls.withColumn("endpoint", normalize_endpoint(col("endpoint")))
    return exact_percentiles(
        normalized,
        ["app", "endpoint"],
        "latency_ms",
        {"p50_ms": 50, "p95_ms": 95},
        aggregations,
    )
