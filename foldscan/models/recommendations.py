"""Recommend skills that a member probably has but did not list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    equal_null,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    min_by,
    sequence,
    when,
    xxhash64,
)

from foldscan.operators.communities import choose_communities, find_communities
from foldscan.operators.groups import skew_safe_join, top_per_group, with_group_totals
from foldscan.operators.rows import number_rows
from foldscan.storage import write_scratch_table
from foldscan.terms.clusters import member_item_pairs


def recommend(
    holder_items: DataFrame, members: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` new items for each ``holder`` in ``members`` as ``(holder, place, item)``.

    ``holder_items`` must contain distinct ``(holder, item)`` rows with numeric holder IDs. Communities are
    detected on all rows, and items are ranked by how many holders in the member's community have them.
    Ties, and items absent from the community, fall back to global popularity, so a member gets fewer than
    ``count`` recommendations only if no items are left.
    """
    # Use each item's popularity rank as its ID; the final join restores the item text.
    item_ranks = number_rows(
        holder_items.groupBy("item").count(), [desc("count"), "item"], "rank"
    )
    edges = skew_safe_join(holder_items, item_ranks, ["item"]).select(
        "holder", col("rank").alias("item")
    )
    edges = write_scratch_table(
        with_group_totals(edges, ["holder"], F.count("*").alias("holder_size"))
    )
    items = find_communities(edges.drop("holder_size"))
    holders = write_scratch_table(
        choose_communities(edges, items, "holder", "item", edges.count())
    )

    item_counts = (
        skew_safe_join(edges, holders.select("holder", "community"), ["holder"])
        .groupBy("community", "item")
        .count()
    )
    community_rankings = number_rows(
        item_counts, ["community", desc("count"), "item"], "row"
    )
    row_ranges = community_rankings.groupBy("community").agg(
        F.min("row").alias("first_row"), F.max("row").alias("last_row")
    )

    # Over-fetch so that ``count`` candidates remain after excluding the member's existing items.
    limit = col("holder_size") + count
    first_row = col("first_row")
    existing_items = skew_safe_join(edges, members, ["holder"], "left_semi")
    member_ranges = skew_safe_join(
        holders.join(members, "holder", "left_semi"), row_ranges, ["community"]
    )
    candidate_rows = member_ranges.select(
        "holder",
        explode(sequence(first_row, least(first_row + limit - 1, "last_row"))).alias(
            "row"
        ),
    )
    popular_items = (
        existing_items.drop("item")
        .distinct()
        .select("holder", explode(sequence(lit(1), limit)).alias("item"))
    )
    candidates = (
        skew_safe_join(candidate_rows, community_rankings, ["row"])
        .select("holder", "item", "count")
        .unionByName(popular_items, allowMissingColumns=True)
        .unionByName(
            existing_items.selectExpr("holder", "item", "true AS held"),
            allowMissingColumns=True,
        )
        .groupBy("holder", col("item").alias("rank"))
        .agg(F.max("count").alias("peers"), F.max("held").alias("held"))
        .filter(isnull("held"))
    )
    top_candidates = top_per_group(
        candidates, ["holder"], [desc_nulls_last("peers"), "rank"], count
    )
    return skew_safe_join(top_candidates, item_ranks, ["rank"]).select(
        "holder", "place", "item"
    )


def recommend_with_holdout(
    skills: DataFrame, min_skills: int = 3, count: int = 10
) -> DataFrame:
    """Hold out one skill per member with at least ``min_skills``, train on the rest, and flag the hits.

    The held-out skill has the lowest MD5 hash of member ID and skill key, so the split is deterministic.
    """
    member_skills = write_scratch_table(
        member_item_pairs(skills).withColumnRenamed("holder", "id")
    )
    holdout = when(
        F.count("*") >= min_skills, min_by("item", md5(concat_ws(":", "id", "item")))
    )
    members = write_scratch_table(
        member_skills.groupBy("id")
        .agg(holdout.alias("hidden"))
        .withColumn("holder", xxhash64("id"))
    )
    is_holdout = equal_null("item", "hidden")
    training = write_scratch_table(
        skew_safe_join(member_skills, members, ["id"])
        .filter(~is_holdout)
        .select("holder", "item")
    )

    recommendations = recommend(training, members.filter(isnotnull("hidden")), count)
    return recommendations.join(members, "holder").select(
        "id", "place", col("item").alias("skill_key"), is_holdout.alias("hit")
    )
