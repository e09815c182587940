"""Link 64-bit fingerprints within a Hamming distance threshold using a self-join of binary tries.

Trie nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its paths
exceeds the threshold. The top of the traversal is distributed: a node pair is a set of rows, and Spark
splits it into child pairs until each fits in one task, which completes the traversal locally.

Each row assigns a ``fingerprint`` to a node pair. ``path`` masks the bits that lead to the two nodes,
and ``apart`` masks the subset of those bits in which the nodes differ.
"""

import math
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from foldscan.llm.arrays import sizes_to_offsets, ranges, run_starts
from foldscan.operators.components import min_component_labels
from foldscan.operators.groups import skew_safe_join
from foldscan.storage import write_scratch_table

_NODE_PAIR_KEYS = ["path", "apart", "lower_node"]
_BITS_PER_SPLIT = 4
_ROWS_PER_CALL = 50_000
_PAIR_BATCH_SIZE = 1 << 17


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_pair_rows: int = 20_000
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` has a distinct long ``fingerprint`` per row. Tasks return spanning trees instead of all
    matching pairs, and no task receives a node pair with more than ``max_pair_rows`` fingerprints.
    """
    if not 0 <= max_distance < 32 or max_pair_rows < 2:
        raise ValueError(
            "max_distance must be between 0 and 31, and pair_rows at least 2"
        )
    n_fingerprints = fingerprints.count()
    paths = _root_paths(max_distance, n_fingerprints)
    path = explode(array(*[lit(_to_signed_long(mask)).cast("long") for mask in paths]))
    members = _assign_nodes(
        fingerprints.select(
            "fingerprint", path.alias("path"), lit(0).cast("long").alias("apart")
        )
    )
    n_members = n_fingerprints * len(paths)
    edge_dfs = []
    for first_bit in count(0, _BITS_PER_SPLIT):
        is_paired = (col("apart") == 0) | (F.min("node") != F.max("node"))
        pair_sizes = members.groupBy(*_NODE_PAIR_KEYS).agg(
            F.count("*").alias("size"), is_paired.alias("paired")
        )
        oversized_pairs = write_scratch_table(
            pair_sizes.filter(col("size") > max_pair_rows)
        )
        if oversized_pairs.isEmpty():
            return reduce(
                DataFrame.union,
                edge_dfs,
                _traverse_in_tasks(members, n_members, max_distance),
            )
        flagged_members = write_scratch_table(
            skew_safe_join(members, oversized_pairs, _NODE_PAIR_KEYS, "left")
        )
        edge_dfs.append(
            _traverse_in_tasks(
                flagged_members.filter(col("size").isNull()), n_members, max_distance
            )
        )
        members = _expand_child_pairs(
            flagged_members.filter("paired"), first_bit, max_distance
        )
        n_members = members.count()


def _to_signed_long(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _root_paths(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return each trie's prefix mask. Only nodes that match exactly on these bits need to be paired.

    Two fingerprints within the threshold match on at least ``n`` of ``max_distance + n`` bands, so there is
    one trie per combination of ``n`` bands. Larger inputs use a larger ``n`` to keep the subtrees small.
    """
    viable_counts = (
        n for n in (1, 2) if n_fingerprints <= 256 << 64 * n // (max_distance + n)
    )
    n_matching_bands = next(viable_counts, 3)
    n_bands = max_distance + n_matching_bands
    band_masks = [
        (1 << 64 * (band + 1) // n_bands) - (1 << 64 * band // n_bands)
        for band in range(n_bands)
    ]
    return [sum(masks) for masks in combinations(band_masks, n_matching_bands)]


def _assign_nodes(members: DataFrame) -> DataFrame:
    node = col("fingerprint").bitwiseAND(col("path"))
    lower_node = least(node, node.bitwiseXOR(col("apart")))
    return members.select(
        "fingerprint",
        "path",
        "apart",
        node.alias("node"),
        lower_node.alias("lower_node"),
    )


def _expand_child_pairs(
    members: DataFrame, first_bit: int, max_distance: int
) -> DataFrame:
    """Split node pairs on the next ``_BITS_PER_SPLIT`` bits, keeping the child pairs within ``max_distance``."""
    flips = [
        lit(_to_signed_long(flip << first_bit)).cast("long")
        for flip in range(1 << _BITS_PER_SPLIT)
    ]
    flip = col("flip")
    exploded = members.withColumn("flip", explode(array(*flips))).filter(
        flip.bitwiseAND(col("path")) == 0
    )
    children = exploded.withColumns(
        {
            "path": col("path").bitwiseOR(flips[-1]),
            "apart": flip.bitwiseOR(col("apart")),
        }
    )
    return _assign_nodes(children.filter(bit_count("apart") <= max_distance))


def _traverse_in_tasks(
    members: DataFrame, n_members: int, max_distance: int
) -> DataFrame:
    n_buckets = max(math.ceil(n_members / _ROWS_PER_CALL), 1)
    bucket = pmod(xxhash64(*_NODE_PAIR_KEYS), lit(n_buckets)).alias("call")
    grouped = members.select(bucket, *_NODE_PAIR_KEYS, "node", "fingerprint").groupBy(
        "call"
    )
    return grouped.applyInArrow(
        lambda table: _spanning_trees(table, max_distance), "a long, b long"
    )


def _spanning_trees(members: pa.Table, max_distance: int) -> pa.Table:
    """Finish traversing a batch of node pairs and link each fingerprint to its component's representative."""
    columns = [
        members[name].to_numpy().view(np.uint64)
        for name in (*_NODE_PAIR_KEYS, "node", "fingerprint")
    ]
    order = np.lexsort(columns[::-1])
    path, diff_mask, lower_node, node, keys = (column[order] for column in columns)
    is_pair_start = run_starts(path) | run_starts(diff_mask) | run_starts(lower_node)
    starts = np.flatnonzero(is_pair_start | run_starts(node))
    tries = _Tries(keys, path)
    roots = tries.grow(starts, np.append(starts[1:], len(keys)))
    self_join_roots = roots[diff_mask[starts] == 0]
    right_idx = np.flatnonzero(~is_pair_start[starts])

    distinct_keys, key_ids = np.unique(keys.view(np.int64), return_inverse=True)
    labels = np.arange(len(distinct_keys))
    pairs = np.append(self_join_roots, roots[right_idx - 1]), np.append(
        self_join_roots, roots[right_idx]
    )
    for left, right in tries.close_leaves(*pairs, max_distance):
        labels = min_component_labels(
            labels[key_ids[left]], labels[key_ids[right]], len(distinct_keys)
        )[labels]
    needs_edge = labels != np.arange(len(distinct_keys))
    return pa.table(
        {"a": distinct_keys[needs_edge], "b": distinct_keys[labels[needs_edge]]}
    )


class _Tries:
    """Path-compressed binary tries over sorted ranges of keys. A leaf's id is the index of its key.

    Each node stores a representative ``_key`` from its subtree and an ``_open`` mask of bits not fixed by its path.
    """

    def __init__(self, keys: np.ndarray, path_masks: np.ndarray):
        self._decided = path_masks
        self._key = np.tile(keys, 2)
        self._open = np.zeros(2 * len(keys), np.uint64)
        self._zero, self._one = np.zeros((2, 2 * len(keys)), np.int64)

    def grow(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build a trie over each range, one level at a time across all ranges, and return the roots."""
        roots = starts.copy()
        is_internal = ends - starts > 1
        if is_internal.any():
            starts = starts[is_internal]
            ends = ends[is_internal]
            suffix_mask = self._key[starts] ^ self._key[ends - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            sizes = ends - starts
            has_split_bit = (
                self._key[ranges(starts, sizes)]
                & np.repeat(suffix_mask ^ (suffix_mask >> 1), sizes)
            ) != 0
            splits = ends - np.add.reduceat(
                has_split_bit, sizes_to_offsets(sizes)[:-1], dtype=np.int64
            )
            roots[is_internal] = nodes = len(self._decided) + splits
            self._open[nodes] = suffix_mask & ~self._decided[starts]
            children = self.grow(np.append(starts, splits), np.append(splits, ends))
            self._zero[nodes], self._one[nodes] = np.split(children, 2)
        return roots

    def close_leaves(self, left: np.ndarray, right: np.ndarray, max_distance: int):
        """Yield batches of leaf pairs under the given node pairs that differ in at most ``max_distance`` bits."""
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            open_left = self._open[left]
            open_right = self._open[right]
            open_bits = open_left | open_right
            within_distance = (
                np.bitwise_count((self._key[left] ^ self._key[right]) & ~open_bits)
                <= max_distance
            )
            if (is_match := within_distance & (open_bits == 0) & (left != right)).any():
                yield left[is_match], right[is_match]

            # Split the node with the higher branching bit. A node paired with itself yields three pairs, not four.
            active = np.flatnonzero(within_distance & (open_bits != 0))
            left = left[active]
            right = right[active]
            swap = open_left[active] < open_right[active]
            parent = np.where(swap, right, left)
            other = np.where(swap, left, right)
            zero = self._zero[parent]
            one = self._one[parent]
            is_self = parent == other
            left = np.concatenate([zero, one, zero[is_self]])
            right = np.concatenate(
                [
                    np.where(is_self, zero, other),
                    np.where(is_self, one, other),
                    one[is_self],
                ]
            )
            for start in range(0, len(left), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        left[start : start + _PAIR_BATCH_SIZE],
                        right[start : start + _PAIR_BATCH_SIZE],
                    )
                )
