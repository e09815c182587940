"""Plans that report on the access log and syslog."""

from pyspark.sql import DataFrame, SparkSession

from foldscan.logs import api_calls, exports, searches, syslog, traffic, visitors
from foldscan.plans.tables import SITE, TERM_TYPES, Tables
from foldscan.storage import new_scratch_path


def http_traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up requests, errors, bytes and sessions by date, pool and host, with subtotals.

    One table then supports dashboard drill-down from the whole site to a single host.
    """
    return traffic.traffic_totals(Tables(spark, folder).cells())


def endpoint_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily latency percentiles per endpoint.

    Each percentile is an observed duration, so it can be checked against an SLA.
    """
    return traffic.endpoint_latencies(Tables(spark, folder).cells())


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate latency percentiles per host and for the whole site.

    This is a cheap way to identify slow hosts across the full history.
    """
    return traffic.approx_latencies(Tables(spark, folder).cells())


def top_profiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most viewed member profiles per date, ranked by distinct sessions.

    Counting sessions prevents one visitor's repeat views from inflating a profile's popularity.
    """
    return traffic.top_viewed_profiles(Tables(spark, folder).cells(), count=10)


def referrer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Report traffic by external referrer.

    This shows which links and campaigns bring visitors.
    """
    return traffic.external_referrers(Tables(spark, folder).cells(), SITE)


def client_rate_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find client IP addresses that sent ten or more requests within a minute.

    These clients are potential scrapers.
    """
    return traffic.high_rate_clients(Tables(spark, folder).cells(), min_peak=10)


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the site's pages by running PageRank on the visitor navigation graph.

    The score can be used to order search results and choose which pages to cache.
    """
    return traffic.page_ranks(Tables(spark, folder).cells(), SITE, iterations=20)


def search_term_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Match search queries in the access log to term clusters.

    This shows which terms are in demand and which queries return no results.
    """
    tables = Tables(spark, folder)
    return searches.search_demand(tables.cells(), tables.terms(), TERM_TYPES)


def search_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a spelling correction for each zero-result query that is one edit away from a cluster.

    Search can show the suggestion instead of an empty results page.
    """
    tables = Tables(spark, folder)
    return searches.suggest_corrections(tables.cells(), tables.terms(), TERM_TYPES)


def api_usage_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate calls, errors, cache hits and latency by client app and API endpoint.

    This shows which apps depend on an endpoint and the quality of service they receive.
    """
    return api_calls.usage_by_app(Tables(spark, folder).cells())


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Split each session's requests into visits at inactivity gaps of over thirty minutes.

    A cookie can persist for weeks, so visits are the unit for behavioural analysis.
    """
    return visitors.sessionize_requests(Tables(spark, folder).cells())


def search_to_contact_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion funnel from search to profile view to contact request.

    This is the success metric for changes to search.
    """
    return visitors.contact_funnel(Tables(spark, folder).cells())


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention for visitors with a remember-me token.

    This distinguishes sustained growth from one-time visits.
    """
    return visitors.weekly_retention(Tables(spark, folder).cells())


def visitor_identity_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Stitch session cookies into visitor identities using shared remember-me tokens.

    This allows counting unique visitors instead of cookies.
    """
    return visitors.stitch_visitors(Tables(spark, folder).cells())


def approx_rolling_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch of each date's sessions, and estimate daily and seven-day counts from the sketches.

    Adding a date requires only that date's logs; older logs are never rescanned.
    """
    sketches = visitors.store_session_sketches(
        Tables(spark, folder).cells(), new_scratch_path(spark, "session-sketches")
    )
    return visitors.rolling_session_counts(sketches, days=7)


def redacted_access_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the access log by date, with pseudonymized cookies and truncated client IP addresses.

    The export can be shared with other teams without enabling session hijacking.
    """
    output_path = new_scratch_path(spark, "redacted")
    return exports.export_redacted(
        Tables(spark, folder).cells(), output_path, secret="export-1:"
    ).drop("event_date")


def session_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return all requests for a deterministic 10% sample of sessions.

    The result is a small access log that still supports session-level analysis.
    """
    return exports.sample_sessions(Tables(spark, folder).cells(), share=0.1, seed=1)


def syslog_error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of high-severity syslog entries per host.

    Each burst represents an incident.
    """
    return syslog.error_bursts(Tables(spark, folder).cells())


def syslog_message_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count syslog messages by pattern, masking tokens that contain digits.

    This reduces millions of entries to a readable summary.
    """
    return syslog.pattern_counts(Tables(spark, folder).cells())


def http_errors_with_syslog(spark: SparkSession, folder: str) -> DataFrame:
    """Join each failed request to the high-severity syslog entry that likely explains it.

    Unmatched failures suggest a problem in the application rather than the host.
    """
    return syslog.failures_with_causes(Tables(spark, folder).cells())
