"""Tests that compare sketch estimates and samples with exact results."""

import datetime
import math
import random
from collections import Counter

import pytest

from foldscan.logs.exports import sample_sessions
from foldscan.logs.traffic import approx_latencies
from foldscan.logs.visitors import rolling_session_counts, store_session_sketches
from foldscan.terms.quality import approx_frequent_keys
from tests.support.comparison import collect_row_multiset
from tests.support.samples import (
    CELL_SCHEMA,
    DAY_MS,
    HTTP,
    MONDAY_MS,
    make_cell,
    create_df,
    make_row_key,
    make_http_payload,
    create_skills_df,
)

# Synthetic rows that must be ignored: a missing session, an empty session, a truncated payload and a malformed row key.
IGNORED_CELLS = [
    make_cell(make_row_key("none"), make_http_payload(duration="-"), HTTP),
    make_cell(
        make_row_key("empty"), make_http_payload(session="", duration=None), HTTP
    ),
    make_cell(make_row_key("broken"), '{"request":', HTTP),
    make_cell(
        make_row_key("odd", host="a-b"), make_http_payload(session="unseen"), HTTP
    ),
]


def test_rolling_counts_from_separately_stored_sketches_are_within_five_percent(
    spark, tmp_path
):
    sessions_by_day = {
        0: range(9000),
        1: range(6000, 15_000),
        6: range(3),
        7: range(14_000, 16_000),
        20: range(1),
    }
    for days in ([0, 1], [6, 7, 20]):
        cells = [
            make_cell(
                make_row_key(f"a{n}", MONDAY_MS + day * DAY_MS),
                make_http_payload(session=f"s{n}"),
                HTTP,
            )
            for day in days
            for n in sessions_by_day[day]
        ]
        sketches = store_session_sketches(
            create_df(spark, cells + cells[:99] + IGNORED_CELLS, CELL_SCHEMA),
            str(tmp_path),
        )

    estimates = {
        (row[0] - datetime.date(2026, 1, 5)).days: row
        for row in rolling_session_counts(sketches).collect()
    }
    assert estimates.keys() == sessions_by_day.keys()
    for day, row in estimates.items():
        window_sessions = {
            n
            for window_day in range(day - 6, day + 1)
            for n in sessions_by_day.get(window_day, ())
        }
        assert row.sessions_1d == pytest.approx(len(sessions_by_day[day]), rel=0.05)
        assert row.sessions_7d == pytest.approx(len(window_sessions), rel=0.05)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(6)
    durations = {
        "busy": [int(rng.lognormvariate(10, 1)) for _ in range(20_000)],
        "idle": [5],
        "flat": [3] * 50,
    }
    cells = [
        make_cell(
            make_row_key(f"a{n}", host=host), make_http_payload(duration=duration), HTTP
        )
        for host, values in durations.items()
        for n, duration in enumerate(values)
    ]
    durations[None] = sum(durations.values(), [])

    rows = approx_latencies(
        create_df(spark, cells + cells[:99] + IGNORED_CELLS, CELL_SCHEMA)
    ).collect()
    assert {row.host: row.n_requests for row in rows} == {
        host: len(values) for host, values in durations.items()
    }
    for row in rows:
        sorted_durations, n = sorted(durations[row.host]), row.n_requests
        assert row.grain == ("host" if row.host else "total")
        for quantile, estimate in [
            (0.5, row.p50_us),
            (0.9, row.p90_us),
            (0.99, row.p99_us),
        ]:
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    counts = {
        "hot": 30_000,
        "just enough": 500,
        "too few": 399,
        **{f"rare {n}": 1 for n in range(69_101)},
    }
    terms = [
        term.upper() if n % 2 else term
        for term, count in counts.items()
        for n in range(count)
    ] + ["日本"] * 900
    random.Random(7).shuffle(terms)
    heavy_hitters = approx_frequent_keys(
        create_skills_df(spark, *terms), min_share=0.005, tolerance=0.001
    ).collect()
    assert sorted(row.normalized for row in heavy_hitters) == ["hot", "just enough"]
    assert all(
        row.n_total == 100_000 and abs(row.n_estimate - counts[row.normalized]) <= 100
        for row in heavy_hitters
    )


def test_sampling_keeps_whole_sessions_and_depends_only_on_cookie_and_seed(spark):
    def collect_sample(n_sessions: int, seed: int) -> Counter:
        hits = [
            (session, hit)
            for session in range(n_sessions)
            for hit in range(session % 3 + 1)
        ]
        cells = [
            make_cell(
                make_row_key(f"{session}x{hit}"),
                make_http_payload(session=str(session)),
                HTTP,
            )
            for session, hit in hits
        ]
        return collect_row_multiset(
            sample_sessions(
                create_df(spark, cells * 2 + IGNORED_CELLS, CELL_SCHEMA), 0.1, seed
            ),
            "jsessionid",
        )

    sampled_sessions = collect_sample(2500, seed=1)
    assert abs(len(sampled_sessions) - 250) <= 61
    assert all(n == int(session) % 3 + 1 for (session,), n in sampled_sessions.items())
    assert collect_sample(1000, seed=1) == {
        row: n for row, n in sampled_sessions.items() if int(row[0]) < 1000
    }
    assert collect_sample(2500, seed=2) != sampled_sessions
