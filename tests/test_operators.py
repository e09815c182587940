"""Test the distributed operators against brute-force results, with size thresholds low enough to cover every branch."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, desc

from foldscan.operators import timelines
from foldscan.operators.components import connected_components
from foldscan.operators.cooccurrence import shared_holders, top_cooccurring_items
from foldscan.operators.edit_distance import one_edit_pairs
from foldscan.operators.pagerank import pagerank
from foldscan.operators.percentiles import exact_percentiles
from foldscan.operators.rows import number_rows
from foldscan.operators.set_similarity import similar_sets
from foldscan.terms import similarity
from tests.support.comparison import row_multiset, collect_row_multiset
from tests.support.samples import create_df, create_integer_df


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so that small inputs still run as multiple tasks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def generate_skewed_baskets(chance: random.Random) -> dict[int, list[int]]:
    sizes = [60, 60, 45, 30, 30, 12] + [chance.randint(1, 6) for _ in range(80)]
    return {
        holder: sorted(chance.sample(range(70), size))
        for holder, size in enumerate(sizes)
    }


def create_baskets_df(spark, baskets: dict[int, list[int]]):
    return create_integer_df(
        spark,
        [(holder, item) for holder, items in baskets.items() for item in items],
        "holder",
        "item",
    )


def test_connected_components_of_long_chain_hub_and_isolated_pairs(
    spark, chance, many_tasks
):
    chain = chance.sample(range(1000), 1000)
    spokes = range(2001, 2500)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, spoke) for spoke in spokes],
        (-1, -2),
        (-2, -1),
        (-3, -3),
        (-4, None),
    ]
    components = defaultdict(set)
    for node, component_id in connected_components(
        create_integer_df(spark, edges, "x", "y"), "x", "y"
    ).collect():
        components[component_id].add(node)
    assert sorted(map(sorted, components.values())) == [
        [-2, -1],
        sorted(chain),
        [2000, *spokes],
    ]
    assert all(component_id in nodes for component_id, nodes in components.items())


@pytest.mark.parametrize("min_shared, giant_size", [(1, 10), (3, 10), (2, 1000)])
def test_cooccurrence_counts_are_exact_with_and_without_oversized_baskets(
    spark, chance, min_shared, giant_size
):
    baskets = generate_skewed_baskets(chance)
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(items, 2)
    )
    result_df = shared_holders(
        create_baskets_df(spark, baskets),
        min_shared,
        block_size=4,
        giant_size=giant_size,
    )
    assert collect_row_multiset(result_df) == row_multiset(
        *[(*pair, n) for pair, n in counts.items() if n >= min_shared]
    )


def test_identical_large_baskets_yield_exact_related_skills_without_pair_explosion(
    spark, monkeypatch
):
    def spy_shared_holders(baskets_df, min_shared):
        pair_counts.append((pairs_df := shared_holders(baskets_df, min_shared)).count())
        return pairs_df

    pair_counts = []
    skills = [f"skill {n:04}" for n in range(3000)]
    rows = [
        (member, skill, "skills") for member in "abc" for skill in [*skills, "wide"]
    ] + [("d", "wide", "skills")]
    monkeypatch.setattr(similarity, "shared_holders", spy_shared_holders)
    related_df = similarity.companion_skills(
        spark.createDataFrame(rows, "id string, term string, type string")
    )
    expected = [
        (skill, rank, other, 3, 0.75 if skill == "wide" else 1.0)
        for skill in [*skills, "wide"]
        for rank, other in enumerate(
            [other for other in skills[:11] if other != skill][:10], start=1
        )
    ]
    assert collect_row_multiset(related_df) == row_multiset(
        *expected
    ) and pair_counts == [1]


@pytest.mark.parametrize("giant_size", [10, 1000])
def test_top_cooccurring_items_are_exact_with_and_without_oversized_baskets(
    spark, chance, giant_size
):
    right_baskets = generate_skewed_baskets(chance)
    left_baskets = {
        holder: chance.sample(range(120), 20 if holder < 6 else 1)
        for holder in right_baskets
    }
    cooccurrences = defaultdict(Counter)
    for holder, items in left_baskets.items():
        for item in items:
            cooccurrences[item].update(right_baskets[holder])
    expected = [
        (item, other_item, counts[other_item], rank)
        for item, counts in cooccurrences.items()
        for rank, other_item in enumerate(
            sorted(counts, key=lambda x: (-counts[x], x))[:4], start=1
        )
    ]
    assert collect_row_multiset(
        top_cooccurring_items(
            create_baskets_df(spark, left_baskets),
            create_baskets_df(spark, right_baskets),
            4,
            giant_size,
        )
    ) == row_multiset(*expected)


@pytest.mark.parametrize("block_size", [1, 3, 256])
def test_one_edit_pairs_returns_each_pair_exactly_once(spark, chance, block_size):
    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words = [
        "".join(letters)
        for length in range(6)
        for letters in product("ab ", repeat=length)
    ]
    groups = {
        name: sorted(chance.sample(words, 200) + ["x" * 2000, "x" * 1999 + "y"])
        for name in ("one", "two")
    }
    expected = [
        (name, a, b)
        for name, texts in groups.items()
        for a, b in combinations(texts, 2)
        if is_one_edit_apart(*sorted([a, b], key=len))
    ]
    rows = enumerate((name, word) for name, texts in groups.items() for word in texts)
    schema = pa.schema({"id": pa.int64(), "kind": pa.string(), "word": pa.string()})
    result_df = one_edit_pairs(
        create_df(spark, [(n, *row) for n, row in rows], schema),
        "kind",
        "word",
        "id",
        block_size,
    )
    assert collect_row_multiset(
        result_df, "a.kind", "a.word", "b.word"
    ) == row_multiset(*expected)


@pytest.mark.parametrize(
    "threshold, crowding",
    [(Fraction(3, 4), 1), (Fraction(1, 2), 1), (Fraction(3, 4), 1000)],
)
def test_similar_sets_are_exact_regardless_of_bucket_splitting(
    spark, chance, threshold, crowding
):
    sets = [set(chance.sample(range(12), chance.randint(1, 10))) for _ in range(150)]
    expected = [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    tokens = [
        (item, token) for item, token_set in enumerate(sets) for token in token_set
    ]
    result_df = similar_sets(
        create_integer_df(spark, tokens + tokens[:50], "item", "token"),
        threshold,
        crowding,
    )
    assert collect_row_multiset(result_df) == row_multiset(*expected)


def test_percentiles_are_exact_across_buckets(spark, chance):
    values = {
        1: [chance.randint(-500, 500) for _ in range(997)] + [7] * 500 + [None],
        2: [-(2**62), 2**62],
        3: [None],
    }
    percentiles = {"least": 0, "p1": 1, "p50": 50, "p99": 99, "greatest": 100}

    def compute_nearest_rank_percentiles(group: list) -> list:
        sorted_values = sorted(value for value in group if value is not None) or [None]
        return [
            sorted_values[max(math.ceil(Fraction(p * len(sorted_values), 100)), 1) - 1]
            for p in percentiles.values()
        ]

    df = create_integer_df(
        spark,
        [(name, value) for name, group in values.items() for value in group],
        "name",
        "value",
    )
    result_df = exact_percentiles(
        df, ["name"], "value", percentiles, {"n": count("*")}, bucket_bits=3
    )
    assert collect_row_multiset(result_df) == row_multiset(
        *[
            (name, len(group), *compute_nearest_rank_percentiles(group))
            for name, group in values.items()
        ]
    )


def test_pagerank_matches_power_iteration_when_hub_is_split(spark, chance):
    n_nodes = 30
    weights = np.zeros((n_nodes, n_nodes), int)
    weights[0, 1:] = 1
    for _ in range(60):
        weights[chance.randrange(20), chance.randrange(n_nodes)] = chance.randint(1, 9)
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(n_nodes, 1 / n_nodes)
    for _ in range(4):
        scores = 0.15 / n_nodes + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    edges = [
        (source, target, weights[source, target])
        for source, target in zip(*weights.nonzero())
    ]
    result_df = pagerank(
        create_integer_df(spark, edges, "source", "target", "weight"),
        iterations=4,
        lane_size=4,
    )
    assert [score for _, score in sorted(result_df.collect())] == pytest.approx(
        scores, rel=1e-12
    )


def test_rows_are_numbered_across_partitions(spark, chance, many_tasks):
    values = chance.sample(range(10_000), 500)
    result_df = number_rows(
        create_integer_df(spark, zip(values), "value"), [desc("value")], "number"
    )
    assert collect_row_multiset(result_df, "number", "value") == row_multiset(
        *enumerate(sorted(values, reverse=True), start=1)
    )


@pytest.fixture
def events(chance) -> list[tuple[int, int]]:
    """Return ``(key, time)`` events with ties, negative timestamps and one hot key."""
    return [
        (chance.choice([1, 1, 1, 2, 3]), chance.randint(-500, 1500)) for _ in range(700)
    ]


def test_sessions_split_at_inactivity_gaps(spark, events):
    sessions = []
    for key, time in sorted(events):
        if sessions and sessions[-1][0] == key and time - sessions[-1][1][-1] <= 10:
            sessions[-1][1].append(time)
        else:
            sessions.append((key, [time]))
    events_df = create_integer_df(spark, events, "name", "time")
    assert collect_row_multiset(
        timelines.sessionize(events_df, ["name"], "time", 10),
        "name",
        "start_ms",
        "end_ms",
        "n",
    ) == row_multiset(
        *[(key, times[0], times[-1], len(times)) for key, times in sessions]
    )
    assert collect_row_multiset(
        timelines.find_gaps(events_df, ["name"], "time", 10),
        "name",
        "last_seen_ms",
        "next_seen_ms",
    ) == row_multiset(
        *[
            (key, times[-1], next_times[0])
            for (key, times), (next_key, next_times) in zip(sessions, sessions[1:])
            if key == next_key
        ]
    )


def test_trailing_counts_include_previous_time_bucket(spark, events):
    expected = [
        (key, time, sum(k == key and time - 10 < t <= time for k, t in events))
        for key, time in set(events)
    ]
    result_df = timelines.trailing_counts(
        create_integer_df(spark, events, "name", "time"), ["name"], "time", 10
    )
    assert collect_row_multiset(result_df, "name", "time", "load") == row_multiset(
        *expected
    )


def test_asof_join_matches_latest_row_within_tolerance(spark, chance, events):
    right_rows = [
        (chance.choice([1, 2]), chance.randint(-500, 1500), tag) for tag in range(400)
    ]

    def find_latest_match(key: int, time: int) -> tuple | None:
        return max(
            ((t, tag) for k, t, tag in right_rows if k == key and 0 <= time - t <= 10),
            default=None,
        )

    left_df = create_integer_df(spark, events, "name", "time")
    right_df = create_integer_df(spark, right_rows, "name", "time", "tag")
    result_df = timelines.asof_join(
        left_df, right_df, ["name"], "time", 10, into="match"
    )
    assert collect_row_multiset(result_df) == row_multiset(
        *[(*event, find_latest_match(*event)) for event in events]
    )
