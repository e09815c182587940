"""Tests comparing SimHash fingerprints and near-duplicate groups with brute-force results."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from foldscan.llm.hamming_join import find_spanning_edges
from foldscan.llm.queries import near_duplicate_documents
from foldscan.llm.simhash import near_duplicate_groups, remove_near_duplicates
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.comparison import row_multiset, collect_row_multiset, connect_duckdb
from tests.support.samples import create_integer_df


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    bit_counts = [
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def connected_groups(nodes: list[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def brute_force_hamming_pairs(
    values: list[int], distance: int
) -> list[tuple[int, int]]:
    bits = np.array(values, np.uint64)
    return [
        (values[i], values[j])
        for i, j in zip(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= distance))
    ]


@pytest.mark.parametrize(
    "distance, pair_rows", [(0, 1000), (4, 1000), (9, 1000), (3, 150)]
)
def test_spanning_edges_produce_same_components_as_brute_force(
    spark, distance, pair_rows
):
    rng, values = random.Random(distance), [0, 2**63, 2**64 - 1]
    for _ in range(700):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        values.append(rng.choice(values) ^ flip_mask)
    values = list({*values, *[0xABC << 52 | rng.getrandbits(22) for _ in range(300)]})
    signed_df = create_integer_df(
        spark, [(value - (value >> 63 << 64),) for value in values], "fingerprint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(signed_df, distance, pair_rows).collect()
    ]
    assert connected_groups(values, edges) == connected_groups(
        values, brute_force_hamming_pairs(values, distance)
    )


def test_groups_match_brute_force_on_sample_corpus(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    rows = (
        connect_duckdb(input_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    groups = connected_groups(
        list(fingerprints.values()),
        brute_force_hamming_pairs(list(fingerprints.values()), 4),
    )
    members = {
        value: [doc_id for doc_id in fingerprints if fingerprints[doc_id] in group]
        for value, group in groups.items()
    }
    expected = [
        (doc_id, f"{value:016x}", min(members[value]), len(members[value]))
        for doc_id, value in fingerprints.items()
    ]
    assert collect_row_multiset(
        near_duplicate_documents(spark, input_dir)
    ) == row_multiset(*expected)


def test_fingerprints_edge_case_rows_and_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    rows = [
        *edge_case_rows(),
        (3, long_text),
        (2, f"{long_text} more"),
        (None, long_text.replace("k", "K").replace(" ", "\t\n")),
    ]
    docs = documents(spark, rows)
    grouped = near_duplicate_groups(docs).collect()
    expected = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    assert row_multiset(
        *[(row.doc_id, row.fingerprint % 2**64) for row in grouped]
    ) == row_multiset(*expected)
    assert {
        row.component_id: row.group_size for row in grouped if row.group_size > 1
    } == {2: 3, 1000: 4, 1010: 2}

    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_multiset(deduped_df, "doc_id") == row_multiset(
        *zip([2, 1000, 1003, 1004, 1005, 1010, 1011, 1011, None])
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
