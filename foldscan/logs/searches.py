"""Match search queries from the access log against term clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, isnotnull, isnull

from foldscan.functions.columns import explode_symmetric_pair
from foldscan.functions.web import form_decode, query_parameter
from foldscan.logs.events import parse_requests_by_prefix
from foldscan.operators.groups import top_per_group
from foldscan.operators.rows import with_row_ids
from foldscan.terms.clusters import (
    CLUSTER_KEYS,
    count_members,
    drop_empty_keys,
    summarize_clusters,
    with_normalized_key,
)
from foldscan.terms.similarity import MIN_TYPO_LENGTH, typo_links


def count_searches_by_key(cells: DataFrame, types: Sequence[str]) -> DataFrame:
    """Count searches per type and non-empty normalized key as ``n_searches``."""
    query = col("query")
    searches = (
        parse_requests_by_prefix(cells, ["/search"], "query")
        .filter(col("path") == "/search")
        .select(
            query_parameter(query, "type").alias("type"),
            form_decode(query_parameter(query, "q")).alias("term"),
        )
        .filter(col("type").isin(list(types)))
    )
    return (
        drop_empty_keys(with_normalized_key(searches))
        .groupBy(*CLUSTER_KEYS)
        .agg(count("*").alias("n_searches"))
    )


def search_demand(
    cells: DataFrame, terms: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Return the search count and the number of matching members for each searched key."""
    return (
        count_searches_by_key(cells, types)
        .join(count_members(terms), list(CLUSTER_KEYS), "left")
        .fillna({"n_members": 0})
    )


def suggest_corrections(
    cells: DataFrame,
    terms: DataFrame,
    types: Sequence[str],
    min_length: int = MIN_TYPO_LENGTH,
) -> DataFrame:
    """For each zero-result search key, suggest the preferred spelling of the most used cluster at edit distance 1."""
    keys = with_row_ids(
        count_searches_by_key(cells, types).join(
            summarize_clusters(terms), list(CLUSTER_KEYS), "full"
        ),
        "node",
    )
    candidates = (
        typo_links(keys, min_length)
        .select(explode_symmetric_pair("a", "b", "typed", "meant"))
        .filter(isnull("typed.n_rows") & isnotnull("meant.n_rows"))
        .select(
            "typed.type",
            "typed.normalized",
            "typed.n_searches",
            "meant.preferred_term",
            "meant.n_rows",
        )
        .toDF(*CLUSTER_KEYS, "n_searches", "suggestion", "suggestion_rows")
    )
    return top_per_group(
        candidates, CLUSTER_KEYS, [desc("suggestion_rows"), "suggestion"], 1
    ).drop("place")
