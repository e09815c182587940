"""A block-max inverted index that stores the maximum weight of each posting block (Ding and Suel, SIGIR 2011).

Top-k and threshold search are both exact: a block is skipped only when its upper bound rules out
every entry in it. Queries in a batch advance in lockstep, so each step is a few NumPy operations.
"""

from typing import NamedTuple

import numpy as np

from foldscan.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_starts,
)

# Slack added to upper bounds so that floating-point rounding never prunes a valid result.
_TOLERANCE = 1e-7

_QUERY_BATCH_SIZE = 128

# Posting lists covering more than this fraction of the entries are faster to score as dense matrix rows.
_LONG_LIST_SHARE = 1 / 16


class Vectors(NamedTuple):
    """Sparse vectors in CSR format; row ``i`` has the terms and weights at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def counted(cls, rows: np.ndarray, terms: np.ndarray, n_rows: int) -> "Vectors":
        """Build term-frequency vectors from (row, term) pairs."""
        pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
        return cls(
            sizes_to_offsets(np.bincount(pairs >> 32, minlength=n_rows)),
            pairs & 0xFFFFFFFF,
            counts.astype(float),
        )

    @property
    def n_rows(self) -> int:
        """The number of vectors."""
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "Vectors":
        """Select vectors by row index, in the given order."""
        sizes = np.diff(self.offsets)[rows]
        indices = ranges(self.offsets[rows], sizes)
        return Vectors(
            sizes_to_offsets(sizes), self.terms[indices], self.weights[indices]
        )

    def normalized(self, power: int) -> "Vectors":
        """Return the vectors scaled to unit L1 (``power=1``) or L2 (``power=2``) norm."""
        row = offsets_to_row_indices(self.offsets)
        return self._replace(
            weights=self.weights
            / np.bincount(row, self.weights**power)[row] ** (1 / power)
        )


class NearestIndex:
    """An index for top-k search by dot product. All weights must be positive.

    Blocks cover the same ``block_size`` consecutive entries in every posting list.
    """

    def __init__(self, entries: Vectors, n_terms: int, block_size: int):
        self._block_size = block_size
        self._n_blocks = entries.n_rows // block_size + 2
        self._stride = self._n_blocks * block_size
        entry_ids = offsets_to_row_indices(entries.offsets).astype(np.int32)
        order = np.argsort(entries.terms * np.int64(self._stride) + entry_ids)
        self._entries = entry_ids[order]
        self._weights = entries.weights[order]
        self._list_offsets = sizes_to_offsets(
            np.bincount(entries.terms, minlength=n_terms)
        )
        # Built lazily, because threshold search does not need them.
        self._long_lists = None

    def _spread_long_lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert the long posting lists to dense arrays.

        Return each term's dense row (-1 for short lists), the weights indexed by (block, dense row, entry),
        and the block maxima.
        """
        terms = np.flatnonzero(
            np.diff(self._list_offsets) > _LONG_LIST_SHARE * self._stride
        )
        term_to_row = np.full(len(self._list_offsets) - 1, -1)
        weights = np.zeros((self._n_blocks, len(terms), self._block_size))
        for row, term in enumerate(terms):
            postings = slice(*self._list_offsets[term : term + 2])
            block, entry = np.divmod(self._entries[postings], self._block_size)
            term_to_row[term], weights[block, row, entry] = row, self._weights[postings]
        return term_to_row, weights, weights.max(axis=2)

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` entries and their scores, one row per query, by descending score.

        Ties go to the earlier entry. If fewer than ``k`` entries share a term with the query, the rows are
        padded with entry -1 and score 0.
        """
        entries = np.full((queries.n_rows, k), -1)
        scores = np.zeros((queries.n_rows, k))
        nonempty_rows = np.flatnonzero(np.diff(queries.offsets))
        for start in range(0, len(nonempty_rows), _QUERY_BATCH_SIZE):
            rows = nonempty_rows[start : start + _QUERY_BATCH_SIZE]
            ids, top_scores = _top_k_entries(
                self._promising_scores(queries.take(rows), k), k
            )
            entries[rows, : ids.shape[1]], scores[rows, : ids.shape[1]] = (
                np.where(top_scores > 0, ids, -1),
                top_scores,
            )
        return entries, scores

    def _promising_scores(self, queries: Vectors, k: int) -> np.ndarray:
        """Compute scores by (query, block, entry), exact in every block that could contain a top-k entry.

        Summing the maxima of all terms in a text gives a bound too loose to prune many blocks. Short
        posting lists are therefore scored in full, and only the long ones use upper bounds.
        """
        if self._long_lists is None:
            self._long_lists = self._spread_long_lists()
        term_to_row, weights, block_maxima = self._long_lists
        dense_rows = term_to_row[queries.terms]
        is_long = dense_rows >= 0
        dense_queries = np.zeros((queries.n_rows, weights.shape[1]))
        np.add.at(
            dense_queries,
            (offsets_to_row_indices(queries.offsets)[is_long], dense_rows[is_long]),
            queries.weights[is_long],
        )

        scores = self._partial_scores(queries, ~is_long).reshape(
            queries.n_rows, self._n_blocks, self._block_size
        )
        partial_maxima = scores.max(axis=2)
        # The last block is empty, so the threshold is zero unless at least `k` blocks have a score.
        thresholds = np.sort(partial_maxima)[:, -k:].min(axis=1)
        for block, is_candidate in enumerate(
            partial_maxima.T + block_maxima @ dense_queries.T + _TOLERANCE >= thresholds
        ):
            scores[is_candidate, block] += dense_queries[is_candidate] @ weights[block]
        return scores

    def _partial_scores(self, queries: Vectors, term_mask: np.ndarray) -> np.ndarray:
        """Compute scores by (query, entry) using only the terms selected by ``term_mask``.

        Queries are processed one at a time so that their postings fit in the CPU cache.
        """
        starts = self._list_offsets[queries.terms]
        sizes = (self._list_offsets[queries.terms + 1] - starts) * term_mask
        scores = np.empty((queries.n_rows, self._stride))
        for row, term_slice in enumerate(
            map(slice, queries.offsets, queries.offsets[1:])
        ):
            postings = ranges(starts[term_slice], sizes[term_slice])
            products = (
                np.repeat(queries.weights[term_slice], sizes[term_slice])
                * self._weights[postings]
            )
            scores[row] = np.bincount(self._entries[postings], products, self._stride)
        return scores


class BlockMaxIndex(NearestIndex):
    """Extends :class:`NearestIndex` with threshold search, at the cost of several times the memory."""

    def __init__(self, entries: Vectors, n_terms: int, block_size: int):
        super().__init__(entries, n_terms, block_size)
        keys = offsets_to_row_indices(self._list_offsets) * self._stride + self._entries
        # Append a sentinel posting so that seeks past the end stay in bounds.
        self._keys = np.append(keys, (n_terms + 1) * self._stride)
        self._weights = np.append(self._weights, 0.0)
        self._terms, self._entries = np.divmod(self._keys, self._stride)

        block_starts = np.flatnonzero(run_starts(self._keys // block_size))
        self._block_keys = self._keys[block_starts] // block_size
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self.list_max = np.zeros(n_terms)
        np.maximum.at(self.list_max, entries.terms, entries.weights)

    def _seek(self, terms: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        """Find each term's first posting at or after the given entry, or a later term's posting if none exists."""
        return np.searchsorted(self._keys, terms * self._stride + entries)

    def _block_bounds(self, terms: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        keys = terms * self._n_blocks + blocks
        indices = np.searchsorted(self._block_keys, keys)
        return np.where(
            self._block_keys[indices] == keys, self._block_max[indices], 0.0
        )

    def above(
        self, queries: Vectors, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, entry and score of every pair scoring at least ``threshold``, using block-max WAND.

        The threshold must be positive.
        """
        query = offsets_to_row_indices(queries.offsets)
        term = queries.terms
        weight = queries.weights
        cursor = self._seek(term, 0)
        is_active = self._terms[cursor] == term
        matches = [(query[:0], query[:0], weight[:0])]
        while len(active_idx := np.flatnonzero(is_active)):
            active_idx = active_idx[
                np.argsort(
                    query[active_idx] * self._stride + self._entries[cursor[active_idx]]
                )
            ]
            query = query[active_idx]
            term = term[active_idx]
            weight = weight[active_idx]
            cursor = cursor[active_idx]
            entry = self._entries[cursor]
            is_start = run_starts(query)
            starts = np.flatnonzero(is_start)
            group = np.cumsum(is_start) - 1

            # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
            bounds = weight * self.list_max[term]
            cum_bounds = np.cumsum(bounds)
            meets_threshold = (
                cum_bounds - (cum_bounds - bounds)[starts][group]
                >= threshold - _TOLERANCE
            )
            pivot = np.minimum.reduceat(
                np.where(meets_threshold, entry, self._stride), starts
            )
            is_active = (pivot < self._stride)[group]
            in_prefix = is_active & (entry <= pivot[group])
            next_entry = np.minimum.reduceat(
                np.where(in_prefix, self._stride, entry), starts
            )

            prefix = np.flatnonzero(in_prefix)
            block = pivot // self._block_size
            block_bounds = weight[prefix] * self._block_bounds(
                term[prefix], block[group[prefix]]
            )
            is_candidate = (
                np.bincount(group[prefix], block_bounds, len(starts))
                >= threshold - _TOLERANCE
            )

            to_score = prefix[is_candidate[group[prefix]]]
            posting = self._seek(term[to_score], pivot[group[to_score]])
            has_term = (
                self._keys[posting]
                == term[to_score] * self._stride + pivot[group[to_score]]
            )
            scores = np.bincount(
                group[to_score],
                has_term * weight[to_score] * self._weights[posting],
                len(starts),
            ).round(12)
            hits = np.flatnonzero(scores >= threshold)
            matches.append((query[starts[hits]], pivot[hits], scores[hits]))

            target = np.where(
                is_candidate,
                pivot + 1,
                np.minimum((block + 1) * self._block_size, next_entry),
            )
            cursor[prefix] = self._seek(term[prefix], target[group[prefix]])
            is_active &= self._terms[cursor] == term
        return tuple(map(np.concatenate, zip(*matches)))


def _top_k_entries(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` entries and scores. They lie in its top ``k`` blocks, so only those are sorted."""
    n_queries, _, block_size = scores.shape
    blocks = np.sort(np.argsort(-scores.max(axis=2).round(12), kind="stable")[:, :k])
    entries = (blocks[:, :, None] * block_size + np.arange(block_size)).reshape(
        n_queries, -1
    )
    scores = np.take_along_axis(scores.reshape(n_queries, -1), entries, 1).round(12)
    top_idx = np.argsort(-scores, kind="stable")[:, :k]
    return np.take_along_axis(entries, top_idx, 1), np.take_along_axis(
        scores, top_idx, 1
    )
