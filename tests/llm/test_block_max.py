"""Check the block-max index's threshold and top-k searches against a brute-force score matrix."""

import numpy as np
import pytest

from foldscan.llm.arrays import sizes_to_offsets
from foldscan.llm.block_max import BlockMaxIndex, Vectors


def random_vectors(rng, n_rows: int, n_terms: int) -> tuple[np.ndarray, Vectors]:
    """Generate vectors in dense and sparse form, with some empty rows and few distinct weights to force ties."""
    mask = rng.random((n_rows, n_terms)) < 1 / np.arange(2, n_terms + 2)
    dense = mask * rng.integers(1, 5, mask.shape) / 4
    return dense, Vectors(
        sizes_to_offsets(mask.sum(axis=1)), np.nonzero(mask)[1], dense[mask]
    )


@pytest.mark.parametrize("n_entries, block_size", [(0, 4), (1, 1), (64, 8), (300, 7)])
def test_searches_match_brute_force(n_entries, block_size):
    rng = np.random.default_rng(n_entries)
    (entries, sparse_entries), (queries, sparse_queries) = random_vectors(
        rng, n_entries, 60
    ), random_vectors(rng, 200, 60)
    index = BlockMaxIndex(sparse_entries, 60, block_size)
    scores = queries @ entries.T

    for threshold in (0.0625, 0.75, 1.5):
        expected = [
            (*pair, scores[pair]) for pair in zip(*np.nonzero(scores >= threshold))
        ]
        assert sorted(zip(*index.above(sparse_queries, threshold))) == expected

    for query_scores, top_ids, top_scores in zip(
        scores, *index.nearest(sparse_queries, 5)
    ):
        expected = [
            entry
            for entry in np.argsort(-query_scores, kind="stable")[:5]
            if query_scores[entry]
        ]
        assert top_ids.tolist() == expected + [-1] * (5 - len(expected))
        assert top_scores[: len(expected)].tolist() == query_scores[expected].tolist()
