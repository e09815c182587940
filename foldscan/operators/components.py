"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from foldscan.operators.groups import skew_safe_join
from foldscan.storage import (
    write_scratch_table,
    checkpoint_and_observe,
    checkpoint_rows,
)


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, batches_per_chunk: int = 100
) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge to another; a component's ID is one of its nodes.

    Each iteration maps every node to the lowest-hash node that any task finds it connected to. This
    shrinks the graph by a constant factor regardless of topology, so even long chains converge in
    O(log n) iterations, and the edge count never grows. Edges are partitioned by both endpoints, so
    high-degree nodes cause no skew, and a task holds at most ``batches_per_chunk`` Arrow batches at a time.
    """
    graph = checkpoint_rows(_clean_edges(edges, src_col, dst_col))
    mappings = []
    for seed in count():
        proposals = _propose_roots(graph, seed, batches_per_chunk).groupBy("node")
        has_conflict = F.min("root") != F.max("root")
        mapping = proposals.agg(
            min_by("root", "hash").alias("component"), has_conflict.alias("disputed")
        )
        mapping, any_conflicts = checkpoint_and_observe(mapping, F.max("disputed"))
        mappings.append(mapping.drop("disputed"))
        if not any_conflicts:
            break
        for endpoint in ("a", "b"):
            graph = skew_safe_join(
                graph, mappings[-1].toDF(endpoint, f"moved_{endpoint}"), [endpoint]
            )
        # A checkpoint would inherit the joins' size estimate, which becomes too large to compute within a few iterations.
        graph = write_scratch_table(_clean_edges(graph, "moved_a", "moved_b"))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = skew_safe_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = labels.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _clean_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias(
        "b"
    )
    return edges.where(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _propose_roots(edges: DataFrame, seed: int, batches_per_chunk: int) -> DataFrame:
    """For each node in each chunk of edges, return the ``root`` with the lowest ``hash`` reachable in that chunk."""

    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, batches_per_chunk)):
            codes, nodes = pd.factorize(
                np.concatenate(
                    [batch[endpoint].to_numpy() for endpoint in "ab" for batch in chunk]
                )
            )
            hashes = pd.util.hash_array(
                pd.util.hash_array(nodes) + np.uint64(seed)
            ).view(np.int64)
            order = np.argsort(hashes)
            roots = order[
                min_component_labels(
                    *np.argsort(order)[codes].reshape(2, -1), size=len(nodes)
                )
            ]
            yield pd.DataFrame(
                {"node": nodes[order], "root": nodes[roots], "hash": hashes[roots]}
            )

    node_type = dict(edges.dtypes)["a"]
    return edges.mapInPandas(
        find_local_roots, f"node {node_type}, root {node_type}, hash bigint"
    )


def min_component_labels(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node index in its connected component."""
    roots = np.arange(size)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
