"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from foldscan.operators.groups import skew_safe_join
from foldscan.operators.rows import repartition_for_fanout
from foldscan.storage import checkpoint_and_observe

# Every iteration pays task startup overhead, so avoid over-partitioning small graphs.
_MIN_EDGES_PER_TASK = 25_000


def pagerank(
    edges: DataFrame, iterations: int, damping: float = 0.85, lane_size: int = 100_000
) -> DataFrame:
    """Compute ``(node, score)`` from distinct ``(source, target, weight)`` edges, starting from uniform scores.

    Dangling nodes distribute their score evenly across all nodes. Contributions from incoming edges
    are stored in a DataFrame; the remaining base score is the same for all nodes and is kept as a scalar.

    Edges are partitioned once and cached, so only scores are shuffled. A node with more than
    ``lane_size`` outgoing edges has them salted into buckets (lanes), with its score replicated to each.
    """
    edges, n_edges = checkpoint_and_observe(edges, count("*"))
    nodes, n_nodes = checkpoint_and_observe(
        _build_nodes(edges, lane_size), greatest(count("*"), lit(1))
    )
    salted_edges = repartition_for_fanout(
        _salt_edges(edges, nodes),
        "source",
        "lane",
        at_most=n_edges // _MIN_EDGES_PER_TASK + 1,
    ).persist()

    base_score = 1 / n_nodes
    inflows = nodes.select(
        "node", col("lanes").alias("target_lanes"), lit(0.0).alias("inflow")
    )
    try:
        for _ in range(iterations):
            inflows, total_inflow = checkpoint_and_observe(
                _propagate_scores(salted_edges, inflows, base_score, damping),
                F.sum("inflow"),
            )
            base_score = (1 - (total_inflow or 0)) / n_nodes
    finally:
        salted_edges.unpersist()

    score = coalesce("inflow", lit(0.0)) + base_score
    return (
        nodes.select("node")
        .join(inflows, "node", "left")
        .select("node", score.alias("score"))
    )


def _build_nodes(edges: DataFrame, lane_size: int) -> DataFrame:
    """Return each node with its ``total`` outgoing edge weight and number of salt buckets (``lanes``)."""
    return (
        edges.select(col("source").alias("node"), "weight")
        .union(edges.select("target", lit(None)))
        .groupBy("node")
        .agg(
            F.sum("weight").alias("total"),
            ceil(count("weight") / lane_size).alias("lanes"),
        )
    )


def _salt_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge with its salt (``lane``), weight normalized per source, and target's salt bucket count."""
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.select("node", "lanes").toDF("target", "target_lanes")
    return skew_safe_join(
        skew_safe_join(edges, sources, ["source"]), targets, ["target"]
    ).select(
        "source",
        (pmod(xxhash64("target"), greatest("lanes", lit(1))) + 1).alias("lane"),
        try_divide("weight", "total").alias("share"),
        "target",
        "target_lanes",
    )


def _propagate_scores(
    salted_edges: DataFrame, inflows: DataFrame, base_score: float, damping: float
) -> DataFrame:
    source_inflows = inflows.filter("target_lanes > 0")
    replicated_inflows = source_inflows.selectExpr(
        "node AS source", "explode(sequence(1, target_lanes)) AS lane", "inflow"
    )
    return (
        salted_edges.join(
            replicated_inflows.hint("shuffle_hash"), ["source", "lane"], "left"
        )
        .groupBy(expr("target AS node"), "target_lanes")
        .agg(
            expr(
                f"sum({damping!r}D * share * (coalesce(inflow, 0) + {base_score!r}D)) AS inflow"
            )
        )
    )
