"""Community detection on holder-item graphs using bipartite modularity (Barber, Physical Review E, 2007).

The input is distinct ``(holder, item)`` edges with numeric IDs. Every step is linear in the number of
edges: item pairs are never materialized, and only the edge count is collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, sqrt, struct, zeroifnull

from foldscan.functions.columns import explode_symmetric_pair
from foldscan.operators.components import connected_components
from foldscan.operators.groups import skew_safe_join, with_group_totals
from foldscan.storage import Scratch, ObservedMetrics


def find_communities(holder_items: DataFrame) -> DataFrame:
    """Return ``(item, item_size, community, affinity)`` for every item that co-occurs with another.

    ``item_size`` counts the item's holders that have more than one item, and ``affinity`` is the fraction of
    them in the item's community. Each item starts in its own community. Each iteration assigns holders to
    communities and merges every community with its best partner, until no merge increases modularity.
    Finally, each item is reassigned based on the communities of its holders.
    """
    with Scratch() as scratch:
        with_degree = with_group_totals(
            holder_items, ["holder"], count("*").alias("holder_size")
        )
        metrics = ObservedMetrics(
            with_degree.filter(col("holder_size") > 1), n_holdings=count("*")
        )
        edges, n_edges = scratch.table(metrics.rows), metrics.totals()["n_holdings"]
        items = edges.groupBy("item").agg(
            count("*").alias("item_size"), first("item").alias("community")
        )
        while True:
            items = scratch.table(items)
            holders = scratch.table(
                choose_communities(edges, items, "holder", "item", n_edges)
            )
            merged = connected_components(
                _best_merge_partners(edges, holders, items, n_edges),
                "community",
                "partner",
            )
            if merged.isEmpty():
                break
            items = skew_safe_join(
                items, merged.toDF("community", "merged"), ["community"], "left"
            )
            items = items.select(
                "item", "item_size", coalesce("merged", "community").alias("community")
            )
        edges = skew_safe_join(edges, items.drop("community"), ["item"])
        return scratch.result(
            choose_communities(edges, holders, "item", "holder", n_edges)
        )


def choose_communities(
    edges: DataFrame, assignments: DataFrame, side: str, other_side: str, n_edges: int
) -> DataFrame:
    """Assign each node on ``side`` to the ``community`` where its edge count most exceeds the expected count.

    ``edges`` has both node columns and ``<side>_size``. ``assignments`` has each node on ``other_side`` with its
    ``<other_side>_size`` and ``community``. ``affinity`` is the fraction of a node's edges into its community.
    """
    degree = col(f"{side}_size")
    edge_count = col("count")
    with_volume = with_group_totals(
        assignments, ["community"], F.sum(f"{other_side}_size").alias("volume")
    )
    community_edges = skew_safe_join(
        edges, with_volume.select(other_side, "community", "volume"), [other_side]
    )
    candidate = struct(
        (edge_count - degree / n_edges * col("volume")).alias("gain"),
        "community",
        edge_count,
    )
    best = (
        community_edges.groupBy(side, degree, "community", "volume")
        .count()
        .groupBy(side, degree)
        .agg(F.max(candidate).alias("best"))
    )
    return best.select(
        side, degree, "best.community", (col("best.count") / degree).alias("affinity")
    )


def _best_merge_partners(
    edges: DataFrame, holders: DataFrame, items: DataFrame, n_edges: int
) -> DataFrame:
    """Return the best merge ``partner`` for each ``community`` that has one with a positive modularity gain."""
    endpoints = skew_safe_join(
        edges, holders.select("holder", col("community").alias("source")), ["holder"]
    )
    endpoints = skew_safe_join(
        endpoints, items.select("item", col("community").alias("target")), ["item"]
    ).filter("source <> target")
    pairs = (
        endpoints.select(
            explode_symmetric_pair("source", "target", "community", "partner")
        )
        .groupBy("community", "partner")
        .count()
    )

    degree_sums = [
        zeroifnull(F.sum(f"{side}_size")).alias(side) for side in ("holder", "item")
    ]
    volumes = (
        holders.unionByName(items, allowMissingColumns=True)
        .groupBy("community")
        .agg(struct(*degree_sums))
    )
    for join_key, volume_col in {"community": "own", "partner": "other"}.items():
        pairs = skew_safe_join(pairs, volumes.toDF(join_key, volume_col), [join_key])

    volume = col("own")
    partner_volume = col("other")
    gain = (
        col("count")
        - volume.holder / n_edges * partner_volume.item
        - partner_volume.holder / n_edges * volume.item
    )
    # Normalize by partner volume; with raw gain, the largest community would absorb the others before they form.
    merge_score = struct(
        gain / sqrt(partner_volume.holder + partner_volume.item), "partner"
    )
    return (
        pairs.filter(gain > 0)
        .groupBy("community")
        .agg(F.max(merge_score).partner.alias("partner"))
    )
