"""Tests for tokenization, the cutting-stock solver, and lossless sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.normalizers import Strip

from foldscan.llm.cutting_stock import (
    best_patterns,
    solve_lp_relaxation,
    round_pattern_counts,
)
from foldscan.llm.packing import pack, assemble_sequences
from foldscan.llm.queries import packed_pieces
from foldscan.llm.tokens import TOKEN_DTYPE, Encoder, default_tokenizer
from tests.llm.support import documents, edge_case_rows
from tests.support.comparison import connect_duckdb


@pytest.fixture
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def sequence_lengths(pieces: list) -> list[int]:
    """Return each sequence's token count, asserting that IDs are consecutive from 0 and pieces are contiguous."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@pytest.mark.parametrize(
    "normalizer, as_text", [(None, False), (None, True), (Strip(), False)]
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, normalizer, as_text):
    rng = random.Random(2)
    parts = [
        *"  \n\t\r.,'a1é日😀\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)]
    tokenizer.normalizer, tokenizer.encode_special_tokens = normalizer, as_text
    encoder = Encoder(tokenizer.to_str(), as_text)
    for batch in (texts, [""], ["a"]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_knapsack_finds_optimal_pattern_containing_each_width():
    widths = np.array([3, 5, 7, 11])
    feasible = np.array(
        [pattern for pattern in product(range(8), repeat=4) if widths @ pattern <= 23]
    )
    for prices in np.random.default_rng(1).normal(0.3, 0.4, (50, 4)):
        for item, best in enumerate(best_patterns(widths, prices, 23)):
            candidates = feasible[feasible[:, item] > 0]
            assert widths @ best <= 23 and prices @ best == pytest.approx(
                (candidates @ prices).max()
            )


def test_lp_relaxation_reaches_known_optimum_and_rounding_stays_within_demand():
    # The textbook example from Chvátal, Linear Programming, chapter 13.
    widths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_lp_relaxation(widths, demand, 100)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)
    residual_demand = (
        demand - round_pattern_counts(patterns, pattern_counts, demand) @ patterns
    )
    assert (
        (patterns @ widths <= 100).all()
        and residual_demand.min() >= 0
        and residual_demand @ widths < 400
    )


def test_packs_sample_corpus_losslessly_with_high_utilization(
    spark, data_dir, tokenizer
):
    input_dir = str(data_dir / "sf0.01")
    texts = dict(
        connect_duckdb(input_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {
        doc_id: np.array([*encoding.ids, 1], TOKEN_DTYPE)
        for doc_id, encoding in zip(texts, encoded)
    }
    pieces = sorted(packed_pieces(spark, input_dir).collect())
    doc_offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048
    assert len(pieces) < 1.1 * sum(
        -(-len(token_ids) // 2048) for token_ids in ids.values()
    )


def test_preserves_all_tokens_of_edge_case_rows(spark, tokenizer):
    pieces = pack(
        documents(spark, edge_case_rows()), default_tokenizer(), end_id=7, capacity=300
    ).collect()
    assert max(sequence_lengths(pieces)) <= 300
    indexed_tokens = [
        (row.doc_id, enumerate(np.frombuffer(row.token_ids, TOKEN_DTYPE), row.start))
        for row in pieces
    ]
    packed = [(doc_id, *token) for doc_id, tokens in indexed_tokens for token in tokens]
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 7])
        for doc_id, text in edge_case_rows()
    ]
    assert Counter(packed) == Counter(
        (doc_id, *token) for doc_id, ids in expected for token in enumerate(ids)
    )


@pytest.mark.parametrize(
    "n_documents, last_size",
    [(20, 16), (21, 64)],
    ids=["a power of two", "another rest"],
)
def test_splits_documents_that_fit_no_pattern_and_fills_all_but_last_sequence(
    spark, n_documents, last_size
):
    pieces = pack(
        documents(spark, [(n, " a" * 35) for n in range(n_documents)]),
        default_tokenizer(),
        1,
        capacity=64,
    )
    *full, last = sorted(assemble_sequences(pieces, pad_id=0, capacity=64).collect())
    assert [(row.n_tokens, len(row.token_ids)) for row in full] == [(64, 256)] * 11
    ids = np.frombuffer(last.token_ids, TOKEN_DTYPE)
    assert (
        len(ids) == last_size
        and np.count_nonzero(ids) == last.n_tokens == n_documents * 36 % 64
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack(documents(spark, []), default_tokenizer(), end_id=1).collect() == []
