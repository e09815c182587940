"""Tests for the ML models: quality on held-out data and invariants on small synthetic inputs."""

import datetime
import hashlib
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from foldscan.models import (
    forecast,
    recommendations,
    robots,
    skill_space,
    templates,
    term_matching,
    term_types,
)
from foldscan.models.cross_fitting import out_of_fold_scores
from foldscan.plans import learning
from foldscan.plans.tables import Tables
from foldscan.terms.clusters import member_item_pairs
from tests.support.comparison import row_multiset, collect_row_multiset
from tests.support.samples import (
    CELL_SCHEMA,
    HTTP,
    MONDAY_MS,
    TERM_SCHEMA,
    TERM_TYPES,
    make_cell,
    create_df,
    make_row_key,
    create_integer_df,
    make_http_payload,
)

HOUR_MS = 3_600_000


def area_under_curve(scored: pd.DataFrame, label_col: str) -> float:
    labeled = scored.dropna(subset=label_col)
    positive = labeled[label_col].astype(bool)
    return (labeled.score.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def test_out_of_fold_scores_do_not_leak_labels(spark):
    def compute_scores(flipped_id: int | None) -> dict:
        df = spark.range(0, 90, numPartitions=2).select(
            "id",
            array(col("id") / 90, lit(1.0)).alias("features"),
            ((col("id") > 45) != col("id").eqNullSafe(flipped_id)).alias("label"),
        )
        return dict(
            out_of_fold_scores(df, "features", "label", col("id"))
            .select("id", "score")
            .collect()
        )

    baseline = compute_scores(None)
    flipped = compute_scores(80)
    assert baseline[80] > 0.9 > 0.1 > baseline[10]
    assert flipped[80] == pytest.approx(baseline[80])
    assert flipped != pytest.approx(baseline)


def test_term_type_classifier_accuracy_on_held_out_keys(spark, data_dir):
    predictions = learning.term_type_classifier(
        spark, str(data_dir / "sf0.01")
    ).toPandas()
    assert (
        predictions.normalized.is_unique
        and predictions.predicted_type.isin(TERM_TYPES).all()
        and predictions.confidence.between(0, 1).all()
    )
    assert (predictions.actual_type == predictions.predicted_type).groupby(
        predictions.actual_type
    ).mean().mean() >= 0.85


def test_mislabeled_key_is_flagged_without_label_leakage(spark):
    def predict_with_label(assigned_type: str) -> dict:
        suffixes = {"skills": "script", "locations": "ville", "companies": " group"}
        rows = [
            ("1", stem + suffix, term_type)
            for term_type, suffix in suffixes.items()
            for stem in ("ab", "cd", "ef", "gh")
        ]
        rows += [
            ("1", "Zuville", assigned_type),
            ("1", "x", "skills"),
            ("2", "X", "companies"),
            ("3", "日本", "skills"),
        ]
        return {
            row.normalized: row
            for row in term_types.predict_types(
                create_df(spark, rows * 2, TERM_SCHEMA), TERM_TYPES
            ).collect()
        }

    as_skill = predict_with_label("skills")
    as_company = predict_with_label("companies")
    assert as_skill["zuville"][1:3] == ("skills", "locations")
    assert as_skill["zuville"][2:] == as_company["zuville"][2:]
    assert as_skill["x"].actual_type is None and "" not in as_skill


def test_pair_scores_are_accurate_and_symmetric(spark, data_dir):
    source_df = Tables(spark, str(data_dir / "sf0.01")).read("term_pairs")
    edge_cases_df = spark.createDataFrame(
        [(10**6, None, "", "😀", None), (10**6 + 1, "skills", None, "a", True)],
        source_df.schema,
    )
    pairs_df = source_df.union(edge_cases_df)
    swapped_df = pairs_df.selectExpr(
        "-pair_id - 1", "term_type", "term_b", "term_a", "NULL"
    )
    scored = (
        term_matching.score_pairs(pairs_df.union(swapped_df), TERM_TYPES)
        .toPandas()
        .set_index("pair_id")
    )
    assert area_under_curve(scored, "same") >= 0.9
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    assert scored.score.to_list() == scored.score[-scored.index - 1].to_list()
    assert 10**6 in scored.index and 10**6 + 1 not in scored.index


def test_edit_distance_is_exact_for_long_and_dissimilar_strings(spark):
    prefix, suffix = "é😀" * 10_000, "z" * 20_000
    expected_distances = {
        (f"{prefix}{'a' * 65}{suffix}", f"{prefix}{'b' * 65}{suffix}"): 65,
        ("ab" * 1000, "ac" * 1000): 1000,
        ("a" * 300, "a" * 100): 200,
        ("", "x" * 70): 70,
        ("kitten", "sitting"): 3,
    }
    pairs_df = create_df(
        spark, expected_distances, pa.schema({"a": pa.string(), "b": pa.string()})
    )
    distances_df = pairs_df.select(term_matching.edit_distance(col("a"), col("b")))
    assert [distance for (distance,) in distances_df.collect()] == list(
        expected_distances.values()
    )


def test_robot_classifier_auc_on_held_out_sessions(spark, data_dir):
    sessions = learning.robot_session_classifier(
        spark, str(data_dir / "sf0.1")
    ).toPandas()
    assert sessions.jsessionid.is_unique and sessions.score.between(0, 1).all()
    assert area_under_curve(sessions, "robot") >= 0.9


def test_session_is_labeled_only_when_labels_agree(spark):
    minimal_payloads = [
        {"request": {"headers": {"Cookie": {"JSESSIONID": session}}}}
        for session in ("agreed", "disputed", "new")
    ]
    cells = [
        make_cell(make_row_key(f"a{n}"), payload, HTTP)
        for n, payload in enumerate(
            [*minimal_payloads, make_http_payload(session="new"), make_http_payload()]
        )
    ]
    label_rows = [
        ("agreed", True),
        ("agreed", None),
        ("disputed", True),
        ("disputed", False),
        ("absent", False),
    ]
    labels_df = create_df(
        spark, label_rows, pa.schema({"jsessionid": pa.string(), "robot": pa.bool_()})
    )
    scored_df = robots.score_sessions(
        create_df(spark, cells * 2, CELL_SCHEMA), labels_df
    ).where(col("score").between(0, 1))
    assert collect_row_multiset(scored_df.drop("score")) == row_multiset(
        ("agreed", 1, True), ("disputed", 1, None), ("new", 2, None)
    )


def test_recommendations_beat_popularity_baseline_on_held_out_skills(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    known_skills = defaultdict(set)
    held_out = {}
    for member, skill in member_item_pairs(
        Tables(spark, tables_dir).terms("skills")
    ).collect():
        known_skills[member].add(skill)
    for member, skills in known_skills.items():
        if len(skills) >= 3:
            held_out[member] = min(
                (hashlib.md5(f"{member}:{skill}".encode()).digest(), skill)
                for skill in skills
            )[1]
            skills.remove(held_out[member])
    popular_skills = [
        skill
        for skill, _ in Counter(
            skill for skills in known_skills.values() for skill in skills
        ).most_common(300)
    ]
    baseline_hits = sum(
        skill in [s for s in popular_skills if s not in known_skills[member]][:10]
        for member, skill in held_out.items()
    )

    recommended = learning.skill_recommendations(spark, tables_dir).collect()
    assert {(row.id, row.place) for row in recommended} == {
        (member, n + 1) for member in held_out for n in range(10)
    }
    assert len(
        {
            (row.id, row.skill_key)
            for row in recommended
            if row.skill_key not in known_skills[row.id]
        }
    ) == len(recommended)
    assert all(row.hit == (row.skill_key == held_out[row.id]) for row in recommended)
    assert sum(row.hit for row in recommended) >= 1.5 * baseline_hits


def test_recommendation_list_is_short_only_when_candidates_are_exhausted(spark):
    baskets = {1: [1], 2: [1, 2], 3: [1, 2], 4: [3], 5: [3], 6: [3], 7: [1, 2, 3, 4]}
    baskets_df = create_integer_df(
        spark,
        [(holder, item) for holder, items in baskets.items() for item in items],
        "holder",
        "item",
    )
    recommended_df = recommendations.recommend(
        baskets_df, create_integer_df(spark, [(1,), (7,)], "holder")
    )
    assert collect_row_multiset(recommended_df) == row_multiset(
        (1, 1, 2), (1, 2, 3), (1, 3, 4)
    )


def test_forecast_beats_mean_baseline_on_held_out_week(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    week = learning.traffic_forecast(spark, tables_dir).toPandas()
    assert (
        (week.groupby("pool").size() == 168).all()
        and np.isfinite(week.forecast).all()
        and week.forecast.min() >= 0
    )

    front = week[week.pool == "front"]
    cutoff_hour = int(week.hour_start_ms.min()) // HOUR_MS
    hourly_df = forecast.hourly_requests(Tables(spark, tables_dir).cells()).where(
        "pool = 'front'"
    )
    train_mean = (
        hourly_df.where(col("hour").between(cutoff_hour - 504, cutoff_hour - 1))
        .agg(F.sum("n_requests"))
        .first()[0]
        / 504
    )
    assert (front.forecast - front.n_requests).abs().mean() < 0.8 * (
        train_mean - front.n_requests
    ).abs().mean()


def test_high_traffic_forecast_mae_is_at_most_70_percent_of_mean_baseline(spark):
    hours = np.arange(4 * 168)
    rates = (
        500
        * (1 + 0.6 * np.sin(hours * np.pi / 12))
        * np.where(hours % 168 < 120, 1, 0.6)
    )
    counts = np.random.default_rng(5).poisson(
        rates * np.random.default_rng(6).lognormal(0, 0.15, len(hours))
    )
    rows = [(1, MONDAY_MS // HOUR_MS + hour, n) for hour, n in zip(hours, counts)]
    hourly_df = create_integer_df(spark, rows, "pool", "hour", "n_requests")
    week = forecast.forecast_hours(
        hourly_df, datetime.date(2026, 1, 5), datetime.date(2026, 1, 26)
    ).toPandas()
    assert counts[:504].sum() >= 200_000
    assert (week.forecast - week.n_requests).abs().mean() <= 0.7 * (
        counts[:504].mean() - week.n_requests
    ).abs().mean()


def test_forecast_captures_seasonality_without_leaking_future_data(spark):
    start_hour = MONDAY_MS // HOUR_MS
    weekly_pattern = [
        (hour % 24 >= 8) * (200 if hour < 120 else 50) for hour in range(168)
    ]
    history = [
        (1, start_hour + hour, n) for hour, n in enumerate(weekly_pattern * 2) if n
    ]
    hourly_df = create_integer_df(
        spark,
        [*history, (1, start_hour + 340, 10**6), (2, start_hour + 340, 5)],
        "pool",
        "hour",
        "n_requests",
    )
    week = sorted(
        forecast.forecast_hours(
            hourly_df, datetime.date(2026, 1, 5), datetime.date(2026, 1, 19)
        ).collect()
    )
    assert [row.forecast for row in week] == pytest.approx(weekly_pattern)
    assert [row.n_requests for row in week] == [0] * 4 + [10**6] + [0] * 163


def generate_five_skill_clusters() -> list[tuple]:
    """Generate five clusters of members with occasional cross-cluster skills, plus one member with an isolated skill."""
    rng = random.Random(8)
    rows = [("loner", "Solitaire", "skills"), ("loner", "日本", "skills")] * 2
    for member in range(1500):
        clusters = [member % 5] * 4 + [rng.randrange(5)] * (rng.random() < 0.3)
        rows += [
            (str(member), f"{cluster} Skill {int(30 * rng.random() ** 2)}", "skills")
            for cluster in clusters
        ]
    return rows


def generate_disjoint_clusters(n_clusters: int) -> list[tuple]:
    rng = random.Random(n_clusters)
    members = range(30 * n_clusters)
    return [
        (str(member), f"{member // 30} {n}", "skills")
        for member in members
        for n in rng.sample(range(10), 5)
    ]


def generate_clusters_with_shared_skill() -> list[tuple]:
    rng, rows = random.Random(10), []
    for member, cluster in enumerate(
        rng.choices(range(10), [1 / n for n in range(1, 11)], k=4000)
    ):
        skills = [f"{cluster} skill {rng.randrange(8)}" for _ in range(3)] + [
            "typing"
        ] * (member % 2)
        rows += [(str(member), skill, "skills") for skill in skills]
    return rows


def generate_clusters_with_rare_skills() -> list[tuple]:
    common_rows = [
        (str(member), f"{member % 2} common {n}", "skills")
        for member in range(400)
        for n in range(3)
    ]
    return common_rows + [
        (f"rare {member}", f"niche {n}", "skills")
        for member in range(4)
        for n in range(4)
        if n != member
    ]


@pytest.fixture(scope="module")
def grouped(spark):
    """Cluster the skills in each synthetic dataset concurrently, since one small input leaves most cores idle."""

    def cluster_skills(rows: list[tuple]) -> list:
        return skill_space.group_into_occupations(
            create_df(spark, rows, TERM_SCHEMA)
        ).collect()

    datasets = {
        "five": generate_five_skill_clusters(),
        "typing": generate_clusters_with_shared_skill(),
        "niche": generate_clusters_with_rare_skills(),
    }
    datasets |= {
        n_clusters: generate_disjoint_clusters(n_clusters) for n_clusters in (20, 600)
    }
    with ThreadPoolExecutor(len(datasets)) as pool:
        return dict(zip(datasets, pool.map(cluster_skills, datasets.values())))


def test_skill_embeddings_are_closer_within_clusters_than_across_clusters(spark):
    embeddings_df = skill_space.embed_skills(
        create_df(spark, generate_five_skill_clusters(), TERM_SCHEMA), dimensions=8
    )
    vectors = dict(embeddings_df.select("skill_key", "embedding").collect())
    assert not any(vectors.pop("solitaire"))
    matrix = np.array(list(vectors.values()))
    cluster_ids = np.array([name[0] for name in vectors])
    similarities = matrix @ matrix.T
    same_cluster = cluster_ids[:, None] == cluster_ids
    assert similarities.diagonal() == pytest.approx([1] * 150, abs=1e-5)
    assert similarities[same_cluster].min() > similarities[~same_cluster].max()


def test_recovers_synthetic_clusters(grouped):
    clusters = defaultdict(set)
    for row in grouped["five"]:
        clusters[row.trade, row.trade_skills].add(row.skill_key[0])
    assert clusters == {
        **{(f"{n} skill 0", 30): {str(n)} for n in range(5)},
        ("solitaire", 1): {"s"},
    }


@pytest.mark.parametrize("n_trades", [20, 600])
def test_recovers_disjoint_clusters_regardless_of_cluster_count(grouped, n_trades):
    assert len({row.trade for row in grouped[n_trades]}) == n_trades
    assert all(
        row.trade_skills == 10 and row.trade.split()[0] == row.skill_key.split()[0]
        for row in grouped[n_trades]
    )


def test_widely_shared_skill_does_not_merge_large_clusters(grouped):
    assignments = {
        (row.skill_key[0], row.trade)
        for row in grouped["typing"]
        if row.skill_key != "typing"
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 10


def test_rare_skills_form_own_cluster_with_distinct_embeddings(spark, grouped):
    assert Counter(row.trade for row in grouped["niche"]) == {
        "0 common 0": 3,
        "1 common 0": 3,
        "niche 0": 4,
    }
    embeddings_df = skill_space.embed_skills(
        create_df(spark, generate_clusters_with_rare_skills(), TERM_SCHEMA)
    )
    vectors = dict(embeddings_df.select("skill_key", "embedding").collect())
    intra_cluster, inter_cluster = (
        np.dot(vectors["niche 0"], vectors[other])
        for other in ("niche 1", "0 common 0")
    )
    assert intra_cluster > 0.9 > 0.1 > inter_cluster


def test_templates_mask_names_without_digits_and_collapse_stack_traces(spark):
    names = ["ada", "bo", "cy", "di", "ed"]
    messages = {
        **{
            f"in {name}": f"login granted to {name} on port {n}"
            for n, name in enumerate(names)
        },
        "out": "login refused for  ada",
        "plain": "heartbeat ok",
        "trace": "\njob 7 failed"
        + "".join(f"\r\n\tat {name}.run line {n}" for n, name in enumerate(names)),
        "blank": " ",
        "null": None,
    }
    entries_df = create_df(
        spark,
        messages.items(),
        pa.schema({"rowkey": pa.string(), "message": pa.string()}),
    )
    assert collect_row_multiset(
        templates.assign_templates(entries_df).drop("template_id")
    ) == row_multiset(
        *[
            (f"in {name}", "login granted to <*> on port <*>", (name, str(n)), ())
            for n, name in enumerate(names)
        ],
        ("out", "login refused for <*>", ("ada",), ()),
        ("plain", "heartbeat ok", (), ()),
        ("trace", "job <*> failed", ("7",), ("at <*> line <*>",)),
        ("blank", "", (), ()),
        ("null", "", (), ()),
    )
