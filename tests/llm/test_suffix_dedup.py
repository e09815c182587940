"""Tests comparing suffix sorting and substring deduplication with brute-force results."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foldscan.llm import suffix_dedup
from foldscan.llm.difference_cover import sort_suffixes
from foldscan.llm.queries import repeated_passages
from foldscan.llm.repeat_screen import RepeatPrefilter
from foldscan.llm.suffix_dedup import remove_repeats, deduplicate_substrings
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.comparison import row_multiset, collect_row_multiset, connect_duckdb
from tests.support.samples import create_df

BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "size": pa.int64(),
        "wanted": pa.binary(),
        "symbols": pa.binary(),
    }
)


def brute_force_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list, list[bytes]]]:
    """Return the removed spans and retained byte segments for each text, in input order."""
    seen, results = set(), []
    for data in [(text or "").encode() for text in texts]:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained = [
            data[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        ]
        results.append(
            ([run.span() for run in re.finditer(b"\1+", removal_mask)], retained)
        )
    return results


def generate_overlapping_texts(seed: int, n_texts: int, length: int) -> list[str]:
    """Generate texts from random, periodic and copied segments, many slightly shorter or longer than ``length``."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 200)]
    for _ in range(n_texts):
        text = ""
        for _ in range(rng.randrange(6)):
            size = rng.choice([*range(length - 2, length + 2), 3, 9 * length])
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            random_text = "".join(rng.choices("ab\0é", [9, 9, 1, 1], k=size))
            periodic = (random_text[: rng.randint(1, 7)] * size)[:size]
            copied = source[start : start + size]
            text += rng.choice([random_text, periodic, copied, copied])
        texts.append(rng.choice([text] * 5 + [texts[-1]]))
    return texts


@pytest.mark.parametrize("depth", [7, 12, 100])
def test_ranks_order_suffixes_by_fixed_length_prefix(spark, depth):
    rng, rows, prefixes = random.Random(depth), [], []
    for block in range(3):
        data = "".join(generate_overlapping_texts(1, 12, depth)).encode()[block:]
        suffix_mask = [
            start + depth <= len(data) and rng.random() < 0.8
            for start in range(len(data))
        ]
        rows.append((block, len(data), np.packbits(suffix_mask).tobytes(), data))
        prefixes += [
            data[start : start + depth] for start in np.flatnonzero(suffix_mask)
        ]
    n_bytes = sum(row[1] for row in rows)
    ranked = sorted(
        sort_suffixes(
            create_df(spark, rows, BLOCK_SCHEMA), depth, n_bytes, n_bytes // 8, "ranks"
        ).collect()
    )
    ranks = np.frombuffer(b"".join(row.ranks for row in ranked), np.uint8).reshape(
        len(prefixes), -1
    )
    pairs = sorted(set(zip(map(bytes, ranks), prefixes)))
    assert [prefix for _, prefix in pairs] == sorted(set(prefixes)) and len(
        dict(pairs)
    ) == len(pairs)
    assert len({rank[0] for rank, _ in pairs}) > 2


@pytest.mark.parametrize(
    "length, combine_copies", [(2, True), (14, True), (100, True), (100, False)]
)
def test_removes_exactly_the_repeated_bytes(spark, length, combine_copies):
    texts = generate_overlapping_texts(length, 150, length) + [
        "z" * 40_000,
        "é" * 99 + "è",
        "x" + "ĩé" + "é" * 120,
    ]
    docs = documents(spark, list(enumerate(texts))[::-1])
    deduped_df = remove_repeats(
        docs, length, block_bytes=150 * length, combine_copies=combine_copies
    )
    expected = [
        (
            doc_id,
            tuple(spans),
            b"".join(retained),
            "".join(part.decode(errors="ignore") for part in retained),
        )
        for doc_id, (spans, retained) in enumerate(brute_force_dedup(texts, length))
    ]
    assert collect_row_multiset(
        deduped_df, "document.doc_id", "spans", "kept_bytes", "kept_text"
    ) == row_multiset(*expected)


def test_prefilter_shards_partition_results_and_colocate_identical_windows(spark):
    texts = [text.encode() for text in generate_overlapping_texts(5, 60, 20)]
    schema = pa.schema(
        {"doc_order": pa.int64(), "text_hash": pa.int64(), "data": pa.binary()}
    )
    df = create_df(
        spark, [(order, 0, data) for order, data in enumerate(texts)], schema
    )

    def collect_windows(prefilter: RepeatPrefilter) -> dict[tuple, bytes]:
        spans = prefilter.verdicts(df, 10**7).collect()
        positions = [
            (row.doc_order, start)
            for row in spans
            for start in range(row.start, row.end)
        ]
        return {
            (order, start): texts[order][start : start + 20]
            for order, start in positions
        }

    first_shard, second_shard = (
        collect_windows(RepeatPrefilter(20, shard, 2)) for shard in range(2)
    )
    assert (
        first_shard
        and second_shard
        and first_shard | second_shard == collect_windows(RepeatPrefilter(20))
    )
    assert set(first_shard.values()).isdisjoint(second_shard.values())


def test_shards_windows_that_exceed_one_suffix_array(spark, monkeypatch):
    def spy_sort_suffixes(blocks, depth, n_bytes, *args):
        sizes.append(n_bytes)
        return sort_suffixes(blocks, depth, n_bytes, *args)

    sizes = []
    texts = generate_overlapping_texts(8, 100, 8)
    monkeypatch.setattr(suffix_dedup, "sort_suffixes", spy_sort_suffixes)
    monkeypatch.setattr(suffix_dedup, "_SHARE_GROWTH", 1)
    deduped_df = remove_repeats(
        documents(spark, enumerate(texts)), 8, block_bytes=2000, max_blocks=1
    )
    expected = [
        (doc_id, tuple(spans))
        for doc_id, (spans, _) in enumerate(brute_force_dedup(texts, 8))
    ]
    assert (
        collect_row_multiset(deduped_df, "document.doc_id", "spans")
        == row_multiset(*expected)
        and len(sizes) > 1
    )


def test_sort_receives_few_windows_that_are_unique_within_their_block(
    spark, monkeypatch
):
    def spy_sort_suffixes(blocks, depth, *args):
        for block in blocks.collect():
            starts = np.flatnonzero(
                np.unpackbits(np.frombuffer(block.wanted, np.uint8))
            )
            counts.extend(
                Counter(
                    bytes(block.symbols[start : start + depth]) for start in starts
                ).values()
            )
        return sort_suffixes(blocks, depth, *args)

    counts, texts = [], [generate_text(seed, 300) for seed in range(60)]
    texts += [re.sub("(.{200}).", r"\1#", text) for text in texts]
    monkeypatch.setattr(suffix_dedup, "sort_suffixes", spy_sort_suffixes)
    deduped_df = remove_repeats(documents(spark, enumerate(texts)), block_bytes=40_000)
    expected = [
        (doc_id, tuple(spans))
        for doc_id, (spans, _) in enumerate(brute_force_dedup(texts, 100))
    ]
    assert collect_row_multiset(deduped_df, "document.doc_id", "spans") == row_multiset(
        *expected
    )
    assert counts.count(1) < sum(counts) / 10


def test_line_repeated_across_blocks_is_removed_consistently_with_duplicate_and_edge_case_rows(
    spark,
):
    rng = random.Random(3)
    line = generate_text(2, 40).encode("ascii", "ignore").decode()[:96]
    texts = [
        f"{rng.randrange(10**6):06}{line}{rng.randrange(10**6):06}" for _ in range(400)
    ] + [None, ""]
    rows = [*enumerate(texts), (None, texts[7])]
    deduped_df = remove_repeats(
        documents(spark, rows[::-1] + rows[::3]), block_bytes=4000
    )
    reference = brute_force_dedup([text for _, text in rows], 100)
    expected = [
        (doc_id, tuple(spans)) for (doc_id, _), (spans, _) in zip(rows, reference)
    ]
    assert collect_row_multiset(deduped_df, "document.doc_id", "spans") == row_multiset(
        *expected, *expected[::3]
    )


def test_deduplication_matches_brute_force_on_sample_corpus(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    rows = (
        connect_duckdb(input_dir)
        .sql("SELECT doc_id, text, strlen(text) FROM documents ORDER BY doc_id")
        .fetchall()
    )
    expected = [
        (
            doc_id,
            size,
            size - sum(map(len, retained)),
            len(spans),
            hashlib.sha256(b"".join(retained)).hexdigest(),
        )
        for (doc_id, _, size), (spans, retained) in zip(
            rows, brute_force_dedup([row[1] for row in rows], 100)
        )
    ]
    assert collect_row_multiset(repeated_passages(spark, input_dir)) == row_multiset(
        *expected
    )


def test_preserves_edge_case_rows_and_removes_later_duplicates(spark):
    passage = generate_text(1, 60)
    docs = documents(
        spark,
        [*edge_case_rows(), (None, f"{passage}!"), (5, passage), (6, f" {passage}\n")],
    )
    deduped_df = deduplicate_substrings(docs)
    assert deduped_df.columns == docs.columns
    unchanged = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert collect_row_multiset(deduped_df, "doc_id", "text") == row_multiset(
        *unchanged, (None, "!"), (5, passage)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
