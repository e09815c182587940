"""Plans that train and apply a model."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from foldscan.logs.syslog import parse_syslog_entries
from foldscan.models import (
    forecast,
    recommendations,
    robots,
    skill_space,
    templates,
    term_matching,
    term_types,
)
from foldscan.plans.tables import TERM_TYPES, Tables


def term_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each key's type from its text, to flag terms entered in the wrong field.

    A key's own label does not leak into its prediction.
    """
    return term_types.predict_types(Tables(spark, folder).terms(), TERM_TYPES)


def term_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the match probability for each pair of spellings, labeled or unlabeled.

    This generalizes a few manual labels to all merge candidates.
    """
    return term_matching.score_pairs(
        Tables(spark, folder).read("term_pairs"), TERM_TYPES
    )


def skill_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten skills per member and evaluate them against one held-out skill.

    Accepted recommendations help complete profiles, and the hit rate measures their quality.
    """
    return recommendations.recommend_with_holdout(
        Tables(spark, folder).terms("skills"), count=10
    )


def skill_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an embedding for each skill cluster to support semantic search.

    Skills that co-occur in member profiles get similar vectors, regardless of spelling.
    """
    return skill_space.embed_skills(Tables(spark, folder).terms("skills"))


def skill_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group skill clusters into occupations to form a browsable taxonomy.

    Each occupation is named after its most common skill.
    """
    return skill_space.group_into_occupations(Tables(spark, folder).terms("skills"))


def robot_session_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each session comes from a bot.

    Visitor reports can then exclude bots, including those that do not identify themselves.
    """
    tables = Tables(spark, folder)
    return robots.score_sessions(tables.cells(), tables.read("session_labels"))


def traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each pool's hourly requests for the week starting 2026-01-08 from the previous three weeks.

    The forecast supports capacity planning; actual counts are included to assess its accuracy.
    """
    hourly_counts = forecast.hourly_requests(Tables(spark, folder).cells())
    return forecast.forecast_hours(
        hourly_counts, datetime.date(2025, 12, 18), datetime.date(2026, 1, 8), hours=168
    )


def syslog_template_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Return each syslog entry with its mined template and parameter values.

    Unlike message patterns, templates also mask tokens without digits, such as usernames.
    """
    return templates.assign_templates(
        parse_syslog_entries(Tables(spark, folder).cells())
    )
