"""Classify sessions as robot or human from behavioural features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, log, log1p, when

from foldscan.functions.times import SECOND_MS
from foldscan.functions.web import has_status_class
from foldscan.logs.visitors import session_requests
from foldscan.models.cross_fitting import out_of_fold_scores

# Substrings commonly found in the user agents of crawlers and monitoring tools.
ROBOT_USER_AGENT_PATTERN = r"(?i)bot|crawl|spider|fetch|check|monitor|https?://"


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one ``robot`` label per session, null if its labels conflict or are all null."""
    return labels.groupBy("jsessionid").agg(
        when(F.min("robot") == F.max("robot"), F.min("robot")).alias("robot")
    )


def session_features(cells: DataFrame) -> DataFrame:
    """Compute ``n_requests`` and ``features`` per session. All features support map-side aggregation."""
    path = col("path")
    referer = col("referer")
    user_agent = col("user_agent")
    epoch_seconds = col("h_timestamp") / SECOND_MS
    n_requests = count("*")
    duration = F.max(epoch_seconds) - F.min(epoch_seconds)

    def rate_and_indicator(condition: Column) -> list[Column]:
        return [count_if(condition) / n_requests, count_if(condition) > 0]

    request_flags = [
        path.startswith("/static/"),
        path.startswith("/profile/"),
        path == "/",
        path == "/search",
        col("method") == "POST",
        referer.contains("://"),
        col("rememberme").isNotNull(),
        has_status_class(col("status"), 4),
        user_agent.rlike(ROBOT_USER_AGENT_PATTERN),
    ]
    features = [
        log(n_requests),
        n_requests == 1,
        log1p(duration),
        log1p(duration / n_requests),
        *[feature for flag in request_flags for feature in rate_and_indicator(flag)],
    ]
    return (
        session_requests(
            cells,
            "path",
            "referer",
            "user_agent",
            "rememberme",
            "status",
            method="request.method",
        )
        .groupBy("jsessionid")
        .agg(
            n_requests.alias("n_requests"),
            array(*[x.cast("double") for x in features]).alias("features"),
        )
    )


def score_sessions(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every session with its label, if any, and its predicted robot probability as ``score``."""
    sessions = session_features(cells).join(
        resolve_labels(labels), "jsessionid", "left"
    )
    scored = out_of_fold_scores(sessions, "features", "robot", unit=col("jsessionid"))
    return scored.select("jsessionid", "n_requests", "robot", "score")
