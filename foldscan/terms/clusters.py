"""Cluster spellings by normalized key.

Terms ``(id, term, type)`` with the same type and normalized key form a cluster. Its preferred spelling is
the most frequent one, with ties broken by ascending code point. Rows are pre-aggregated by spelling, so
the normalizer runs once per spelling and a frequent spelling is a single row in all downstream steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    lit,
    negate,
    struct,
)

from foldscan.functions.columns import most_frequent
from foldscan.functions.text import Normalizer, fold
from foldscan.operators.groups import with_group_totals
from foldscan.operators.rows import with_column_once
from foldscan.storage import checkpoint_rows

CLUSTER_KEYS = ("type", "normalized")
# The term comes first because Spark sorts fastest when the leading key has high cardinality.
SPELLING_KEYS = ("term", "type")
DOCUMENT_COLUMNS = ("preferred", "origin", "type", "normalized")
DOCUMENT_SCHEMA = "preferred boolean, origin string, type string, normalized string"


def with_normalized_key(terms: DataFrame, normalizer: Normalizer = fold) -> DataFrame:
    """Add each term's key as ``normalized``, using an empty string where the normalizer returns null."""
    return with_column_once(
        terms, "normalized", coalesce(normalizer(col("term")), lit(""))
    )


def drop_empty_keys(df: DataFrame) -> DataFrame:
    """Drop rows with an empty normalized key, which would group unrelated terms together."""
    return df.filter(col("normalized") != "")


def count_spellings(
    terms: DataFrame, *aggregates: Column, normalizer: Normalizer = fold
) -> DataFrame:
    """Return each spelling's row count ``n``, extra ``aggregates`` and normalized key. Null terms are skipped."""
    counts = (
        terms.filter(col("term").isNotNull())
        .groupBy(*SPELLING_KEYS)
        .agg(count("*").alias("n"), *aggregates)
    )
    return with_normalized_key(counts, normalizer)


def summarize_clusters(terms: DataFrame) -> DataFrame:
    """Return ``preferred_term`` and ``n_rows`` for each cluster with a non-empty key."""
    preferred = most_frequent("term", "n").alias("preferred_term")
    return (
        drop_empty_keys(count_spellings(terms))
        .groupBy(*CLUSTER_KEYS)
        .agg(preferred, F.sum("n").alias("n_rows"))
    )


def distinct_member_keys(terms: DataFrame) -> DataFrame:
    """Return the distinct ``(type, normalized, id)`` rows, excluding empty keys."""
    return (
        drop_empty_keys(with_normalized_key(terms))
        .select(*CLUSTER_KEYS, "id")
        .distinct()
    )


def member_item_pairs(terms: DataFrame) -> DataFrame:
    """Return distinct member ID and normalized key pairs as ``(holder, item)``. Expects terms of a single type."""
    return distinct_member_keys(terms).select("id", "normalized").toDF("holder", "item")


def count_members(terms: DataFrame) -> DataFrame:
    """Return the distinct member count ``n_members`` for each cluster with a non-empty key."""
    return (
        distinct_member_keys(terms)
        .groupBy(*CLUSTER_KEYS)
        .agg(count("*").alias("n_members"))
    )


def flag_preferred(spellings: DataFrame, *tie_breakers: str) -> DataFrame:
    """Convert spelling counts to documents by renaming ``term`` to ``origin`` and adding a ``preferred`` flag.

    A window per cluster would send all spellings of a skewed cluster, such as the empty key's, to one
    task. Instead, the top spellings are found by aggregation and joined back on the unique spelling key.
    Both sides of that join use the same columns, so they share one scan and one shuffle of the terms.
    """
    sort_key = struct(negate("n"), *tie_breakers)
    top_spellings = spellings.groupBy(*CLUSTER_KEYS).agg(
        F.min(struct(sort_key.alias("best"), "term")).alias("winner")
    )
    return (
        spellings.join(
            top_spellings.select("type", "winner.*"), list(SPELLING_KEYS), "left"
        )
        .withColumn("preferred", equal_null(sort_key, "best"))
        .withColumnRenamed("term", "origin")
        .drop("best")
    )


def search_documents(
    terms: DataFrame, normalizer: Normalizer = fold, drop_empty: bool = False
) -> DataFrame:
    """Build one document ``(preferred, origin, type, normalized)`` per spelling.

    ``normalizer`` can be any column function; wrap plain Python functions in ``text_function``. Terms with
    an empty key form a regular cluster unless ``drop_empty`` is set.
    """
    spellings = count_spellings(terms, normalizer=normalizer)
    return flag_preferred(
        drop_empty_keys(spellings) if drop_empty else spellings
    ).select(*DOCUMENT_COLUMNS)


def first_reached_documents(terms: DataFrame, *order_cols: str) -> DataFrame:
    """Build documents with counts, breaking ties by which spelling reached the top count first.

    A spelling reaches its total at its last row, so there is no need to replay rows by ``order_cols``:
    the tied spelling with the earliest last row is preferred.
    """
    spellings = count_spellings(terms, F.max(struct(*order_cols)).alias("reached"))
    return flag_preferred(spellings, "reached").select(*DOCUMENT_COLUMNS, "n")


def spelling_shares(terms: DataFrame) -> DataFrame:
    """Return each spelling's row count, distinct member count and share of its cluster's rows."""
    spellings = checkpoint_rows(
        count_spellings(terms, count_distinct("id").alias("n_members"))
    )
    return with_group_totals(
        spellings, CLUSTER_KEYS, F.sum("n").alias("cluster_rows")
    ).select(
        *CLUSTER_KEYS,
        "term",
        "n",
        "n_members",
        "cluster_rows",
        (col("n") / col("cluster_rows")).alias("share")
    )
