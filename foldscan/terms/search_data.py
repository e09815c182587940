"""Datasets that support the search index: canonical terms, member documents, synonyms and facets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from foldscan.operators.cooccurrence import top_cooccurring_items
from foldscan.operators.groups import skew_safe_join, top_per_group
from foldscan.operators.rows import with_column_once
from foldscan.sinks.folders import every_folder, overwrite_and_read
from foldscan.storage import write_scratch_table, checkpoint_rows
from foldscan.terms.clusters import (
    CLUSTER_KEYS,
    count_members,
    count_spellings,
    member_item_pairs,
    distinct_member_keys,
    drop_empty_keys,
    summarize_clusters,
    with_normalized_key,
)


def canonical_terms(terms: DataFrame) -> DataFrame:
    """Deduplicate each member's terms by cluster and map them to the preferred spelling.

    ``rewritten`` is true if the member never entered that spelling.
    """
    preferred = summarize_clusters(terms).select(
        *CLUSTER_KEYS, col("preferred_term").alias("canonical")
    )
    return (
        skew_safe_join(
            drop_empty_keys(with_normalized_key(terms)), preferred, CLUSTER_KEYS
        )
        .groupBy("type", "id", "normalized", "canonical")
        .agg(
            F.count("*").alias("n_rows"),
            bool_and(col("term") != col("canonical")).alias("rewritten"),
        )
    )


def export_canonical_terms(terms: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the whole table with :func:`canonical_terms`, partitioned by type, and return the written rows."""
    return overwrite_and_read(
        canonical_terms(terms), output_dir, ["type"], owns=every_folder
    )


def split_pasted_lists(terms: DataFrame, min_items: int = 3) -> DataFrame:
    """Extract known terms from lists that members pasted into a single field, where they are not searchable.

    A term is a list if it has at least ``min_items`` non-blank items delimited by commas, semicolons,
    pipes or line breaks. Returns one row per member and listed cluster, with the preferred spelling as
    ``canonical``. Clusters that the member already has as a standalone term are excluded.
    """
    items = regexp_extract_all("term", lit(r"[^,;|\x00-\x20][^,;|\r\n]*"), 0)
    lists = with_column_once(
        terms.filter(col("term").rlike(r"[,;|\r\n]")), "items", items
    )
    exploded = lists.filter(size("items") >= min_items).select(
        "id", "type", explode("items").alias("term")
    )

    listed_keys = write_scratch_table(distinct_member_keys(exploded))
    existing_keys = distinct_member_keys(
        skew_safe_join(terms, listed_keys.select("id").distinct(), ["id"])
    )
    new_keys = listed_keys.join(existing_keys, [*CLUSTER_KEYS, "id"], "left_anti")
    return skew_safe_join(new_keys, summarize_clusters(terms), CLUSTER_KEYS).select(
        "type", "id", "normalized", col("preferred_term").alias("canonical")
    )


def member_documents(terms: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return one row per member with an array of preferred spellings for each type, ordered by key.

    Entries are deduplicated before the shuffle, so a member's aggregation state is no larger than their document.
    """
    member_keys = with_normalized_key(terms).select("id", *CLUSTER_KEYS)
    entry = when(
        col("preferred_term").isNotNull(), struct(*CLUSTER_KEYS, "preferred_term")
    )

    def get_spellings(term_type: str) -> Column:
        return F.filter("entries", lambda item: item["type"] == term_type)[
            "preferred_term"
        ].alias(term_type)

    return (
        skew_safe_join(member_keys, summarize_clusters(terms), CLUSTER_KEYS, "left")
        .groupBy("id")
        .agg(sort_array(collect_set(entry)).alias("entries"))
        .select("id", *map(get_spellings, types))
    )


def export_member_documents(
    terms: DataFrame, types: Sequence[str], output_dir: str
) -> DataFrame:
    """Write :func:`member_documents` as JSON Lines to ``output_dir/index=members`` and return them."""
    documents = member_documents(terms, types).withColumn("index", lit("members"))
    return overwrite_and_read(
        documents, output_dir, ["index"], "json", owns=every_folder
    ).drop("index")


def build_synonyms(terms: DataFrame) -> DataFrame:
    """For each cluster with multiple spellings, return the preferred one and the rest by descending frequency.

    Spellings are pre-aggregated, so a cluster's aggregation state is no larger than its output row.
    """
    ranked_spellings = sort_array(
        collect_list(struct((-col("n")).alias("rank"), "term"))
    )["term"]
    return (
        drop_empty_keys(count_spellings(terms))
        .groupBy(*CLUSTER_KEYS)
        .agg(ranked_spellings.alias("spellings"), F.sum("n").alias("n_rows"))
        .filter(size("spellings") > 1)
        .select(
            *CLUSTER_KEYS,
            col("spellings")[0].alias("preferred_term"),
            F.slice("spellings", 2, size("spellings")).alias("synonyms"),
            "n_rows",
        )
    )


def export_synonyms(terms: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`build_synonyms`, partitioned by type, and return it.

    Uses JSON Lines to preserve tabs and line breaks.
    """
    return overwrite_and_read(
        build_synonyms(terms), output_dir, ["type"], "json", owns=every_folder
    )


def build_completions(
    terms: DataFrame, longest_prefix: int = 4, count: int = 5
) -> DataFrame:
    """For each type and short key prefix, return the preferred spellings of the top clusters by member count."""
    prefix_lengths = sequence(lit(1), least(length("normalized"), lit(longest_prefix)))
    candidates = (
        summarize_clusters(terms)
        .join(count_members(terms), list(CLUSTER_KEYS))
        .withColumn("length", explode(prefix_lengths))
        .withColumn("prefix", left("normalized", "length"))
    )
    return top_per_group(
        candidates, ["type", "prefix"], [desc("n_members"), "normalized"], count
    ).select(
        "type",
        "prefix",
        "place",
        "normalized",
        col("preferred_term").alias("suggestion"),
        "n_members",
    )


def skill_facets(locations: DataFrame, skills: DataFrame, count: int = 5) -> DataFrame:
    """Return the most common skills per location, with the share of its members who have each skill."""
    member_locations, member_skills = (
        checkpoint_rows(member_item_pairs(terms)) for terms in (locations, skills)
    )
    location_counts = member_locations.groupBy("item").count()
    return (
        top_cooccurring_items(member_locations, member_skills, count)
        .join(location_counts, "item")
        .select("item", "place", "partner", "n_shared", col("n_shared") / col("count"))
        .toDF("location_key", "place", "skill_key", "n_members", "share")
    )
