"""Session and visitor analytics built from the access log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    weekday,
    when,
)

from foldscan.functions.times import MINUTE_MS, calendar_date
from foldscan.logs.events import parse_requests, parse_requests_by_prefix
from foldscan.operators.components import connected_components
from foldscan.operators.groups import skew_safe_join, with_group_totals
from foldscan.operators.timelines import sessionize
from foldscan.sinks.folders import overwrite_and_read
from foldscan.storage import checkpoint_rows

VISIT_TIMEOUT_MS = 30 * MINUTE_MS

# A daily HyperLogLog sketch has 2 ** 14 registers: at most 16 KB, for a standard error of 0.8%.
SKETCH_BITS = 14


def session_requests(cells: DataFrame, *fields: str, **extra_paths: str) -> DataFrame:
    """Return the requests that have a session cookie."""
    return parse_requests(cells, "jsessionid", *fields, **extra_paths).filter(
        col("jsessionid").isNotNull()
    )


def sessionize_requests(
    cells: DataFrame, max_gap_ms: int = VISIT_TIMEOUT_MS
) -> DataFrame:
    """Split sessions into visits at gaps longer than ``max_gap_ms``, with each visit's entry and exit path."""
    request = struct("h_timestamp", "rowkey", "path")
    return sessionize(
        session_requests(cells, "path"),
        ["jsessionid"],
        "h_timestamp",
        max_gap_ms,
        least={"entry": request},
        greatest={"exit": request},
    ).select(
        "jsessionid",
        col("run_no").alias("visit_no"),
        "start_ms",
        "end_ms",
        col("n").alias("n_requests"),
        col("entry.path").alias("entry_path"),
        col("exit.path").alias("exit_path"),
    )


def contact_funnel(cells: DataFrame) -> DataFrame:
    """Count sessions reaching each ordered funnel step (search, profile view, contact request) by first search date."""
    path = col("path")
    event_ms = col("h_timestamp")
    step = col("step")
    search, profile, contact = funnel_paths = "/search", "/profile/", "/contact/request"
    step_from_path = (
        when(path == search, 1)
        .when(path.startswith(profile), 2)
        .when(path == contact, 3)
    )
    requests = parse_requests_by_prefix(cells, funnel_paths, "jsessionid")
    funnel_events = checkpoint_rows(
        requests.select("jsessionid", event_ms, step_from_path.alias("step")).dropna()
    )

    def get_step_conversions(previous_step: DataFrame, step_number: int) -> DataFrame:
        later_events = skew_safe_join(
            funnel_events.filter(step == step_number),
            previous_step.drop("step"),
            ["jsessionid"],
        ).filter(event_ms > col("reached"))
        return later_events.groupBy("jsessionid", "step", "searched").agg(
            F.min(event_ms).alias("reached")
        )

    searches_by_session = funnel_events.filter(step == 1).groupBy("jsessionid", "step")
    first_searches = searches_by_session.agg(
        F.min(event_ms).alias("searched"), F.min(event_ms).alias("reached")
    )
    first_views = checkpoint_rows(get_step_conversions(first_searches, 2))
    return (
        first_searches.union(first_views)
        .union(get_step_conversions(first_views, 3))
        .groupBy(calendar_date(col("searched")).alias("search_date"))
        .agg(
            count_if(step == 1).alias("n_searched"),
            count_if(step == 2).alias("n_viewed"),
            count_if(step == 3).alias("n_contacted"),
            avg(when(step == 3, col("reached") - col("searched"))).alias(
                "mean_contact_ms"
            ),
        )
    )


def weekly_retention(cells: DataFrame) -> DataFrame:
    """Compute weekly cohort retention for visitors identified by a remember-me token."""
    week_start = date_sub("event_date", weekday("event_date"))
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    # Both windows hold one row per week. Every member is active in week 0, so max(n_active) is the cohort size.
    return (
        parse_requests(cells, "rememberme")
        .filter(col("rememberme").isNotNull())
        .select("rememberme", week_start.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("rememberme")))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def stitch_visitors(cells: DataFrame) -> DataFrame:
    """Assign each session a visitor ID, shared by all sessions transitively linked by remember-me tokens.

    Each token links its sessions to their minimum session ID, so the graph has at most one edge per
    session-token pair, and none for the many tokens that appear in only one session.
    """
    session_tokens = checkpoint_rows(
        session_requests(cells, "rememberme")
        .select("jsessionid", "rememberme")
        .distinct()
    )
    edges = with_group_totals(
        session_tokens.dropna(), ["rememberme"], F.min("jsessionid").alias("anchor")
    )
    components = connected_components(edges, "jsessionid", "anchor").withColumnRenamed(
        "node", "jsessionid"
    )

    anchor_token_counts = (
        edges.filter(col("jsessionid") == col("anchor")).groupBy("jsessionid").count()
    )
    sessions = checkpoint_rows(
        session_tokens.select("jsessionid")
        .distinct()
        .join(anchor_token_counts, "jsessionid", "left")
        .join(components, "jsessionid", "left")
        .withColumn("component", coalesce("component", "jsessionid"))
    )
    return with_group_totals(
        sessions,
        ["component"],
        F.min("jsessionid").alias("visitor_id"),
        count("*").alias("n_sessions"),
        coalesce(F.sum("count"), lit(0)).alias("n_tokens"),
    ).select("jsessionid", "visitor_id", "n_sessions", "n_tokens")


def store_session_sketches(cells: DataFrame, output: str) -> DataFrame:
    """Write a HyperLogLog sketch of session IDs for each date in ``cells``, and return all stored sketches."""
    sketch = hll_sketch_agg("jsessionid", SKETCH_BITS).alias("sessions")
    return overwrite_and_read(
        session_requests(cells).groupBy("event_date").agg(sketch),
        output,
        ["event_date"],
    )


def rolling_session_counts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct sessions per date and over a trailing window of ``days`` days, using only the sketches."""
    window_end = explode(sequence("event_date", date_add("event_date", days - 1)))
    daily_estimate = when(
        col("event_date") == col("window_end"), hll_sketch_estimate("sessions")
    )
    return (
        sketches.withColumn("window_end", window_end)
        .groupBy("window_end")
        .agg(
            F.max(daily_estimate).alias("sessions_1d"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias(f"sessions_{days}d"),
        )
        .filter(col("sessions_1d").isNotNull())
        .withColumnRenamed("window_end", "event_date")
    )
