"""Tests for detecting benchmark items injected into documents. All items and documents are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from foldscan.llm.decontamination import (
    BenchmarkIndex,
    LeakRule,
    as_completions,
    find_leaks,
    remove_contaminated,
)
from foldscan.llm.queries import benchmark_leaks
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import row_multiset, collect_row_multiset, connect_duckdb
from tests.support.samples import create_df, table

ITEM_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "question": pa.string(), "answer": pa.string()}
)
BENCHMARK_ITEMS = [
    (n, generate_text(n, 15 + 3 * n), generate_text(100 + n, 1 + n)) for n in range(40)
]


def detect_leaks(texts: list[str], items=BENCHMARK_ITEMS) -> list[list[tuple]]:
    leaks_per_text = (
        BenchmarkIndex(table(items, ITEM_SCHEMA), LeakRule())
        .leaks(pa.array(texts))
        .to_pylist()
    )
    return [
        [(leak["item_id"], leak["extent"]) for leak in leaks]
        for leaks in leaks_per_text
    ]


def test_detects_item_at_any_passage_offset():
    cases = [
        (BENCHMARK_ITEMS[offset % 40], generate_text(offset, offset))
        for offset in range(200, 440)
    ]
    texts = [
        f"{prefix} {question}? Answer: {answer}. {generate_text(7000, 9)}"
        for (_, question, answer), prefix in cases
    ]
    assert detect_leaks(texts) == [[(item[0], "item")] for item, _ in cases]


def test_classifies_leak_extent_from_matched_text():
    _, question, answer = BENCHMARK_ITEMS[20]
    edited = question.split()
    edited[10::15] = ["changed"] * len(edited[10::15])
    extent_by_text = {
        f"“{question.upper()}”—{answer}": "item",
        f"{' '.join(edited)} {answer}": "item",
        question: "question",
        answer: "answer",
        " ".join(question.split()[:30]): "excerpt",
        " ".join(sorted(f"{question} {answer}".split())): None,
        f"{generate_text(500, 300)} {BENCHMARK_ITEMS[2][2]}": None,
    }
    assert detect_leaks(list(extent_by_text)) == [
        [(20, extent)] if extent else [] for extent in extent_by_text.values()
    ]


def test_detects_question_or_answer_of_short_item():
    items = [
        (n, generate_text(n, 12 + n % 5), generate_text(100 + n, 12 + n % 4))
        for n in range(40)
    ]
    assert detect_leaks([question for _, question, _ in items], items) == [
        [(n, "question")] for n in range(40)
    ]
    assert detect_leaks([answer for _, _, answer in items], items) == [
        [(n, "answer")] for n in range(40)
    ]


def test_detects_minimum_length_excerpts_even_when_fragmented():
    words = BENCHMARK_ITEMS[39][1].split()
    excerpts = [" ".join(words[start : start + 12]) for start in range(len(words) - 11)]
    fragmented = (" filler" * 130 + " ").join(
        " ".join(words[start : start + 4]) for start in (0, 60, 120)
    )
    texts = excerpts + ["filler " * offset + fragmented for offset in range(0, 1000, 7)]
    assert detect_leaks(texts) == [[(39, "excerpt")]] * len(texts)


def brute_force_max_matches(
    words: list[str], item_parts: list[list[str]], rule: LeakRule
) -> int:
    """Scan every passage and return the highest matched-word count among those the rule accepts."""
    sizes, max_matches = list(map(len, item_parts)), 0
    for start in range(0, len(words), 96):
        window = f" {' '.join(words[max(start - sum(sizes), 0) : start + 128 + sum(sizes)])} "
        match_counts = []
        for part in item_parts:
            width = min(rule.gram_words, len(part))
            match_starts = [
                i
                for i in range(len(part) - width + 1)
                if f" {' '.join(part[i : i + width])} " in window
            ]
            match_counts.append(
                len({i + offset for i in match_starts for offset in range(width)})
            )
        if rule.extent(match_counts, sizes):
            max_matches = max(max_matches, sum(match_counts))
    return max_matches


@pytest.mark.parametrize(
    "rule",
    [
        LeakRule(),
        LeakRule(gram_words=2, overlap=0.3, min_words=7),
        LeakRule(gram_words=6, overlap=1.0),
    ],
)
def test_retrieval_matches_brute_force(rule):
    rng = random.Random(1)
    sizes = [0, 1, 2, 3, 5, 8, 12, 16, 30, 70]
    items = [
        [generate_text(seed + n, rng.choice(sizes)).split() for seed in (0, 100)]
        for n in range(40)
    ]
    texts = [[] for _ in range(120)]
    for n, text in enumerate(texts):
        for part in rng.choices(items[n % 40], k=4):
            start = rng.randrange(len(part) // 2 + 1)
            text += generate_text(
                rng.randrange(1000, 9000), rng.choice([0, 5, 90, 200])
            ).split()
            text += part[start : start + rng.choice([4, 6, 12, 16])]

    index = BenchmarkIndex(
        table(
            [(n, *map(" ".join, parts)) for n, parts in enumerate(items)], ITEM_SCHEMA
        ),
        rule,
    )
    actual = {}
    for text_index, leaks in enumerate(
        index.leaks(pa.array(map(" ".join, texts))).to_pylist()
    ):
        for leak in leaks:
            overlaps = zip(
                (leak["question_overlap"], leak["answer_overlap"]),
                items[leak["item_id"]],
            )
            actual[text_index, leak["item_id"]] = sum(
                round(overlap * len(part)) for overlap, part in overlaps if part
            )
    expected = {
        (i, n): brute_force_max_matches(text, item, rule)
        for i, text in enumerate(texts)
        for n, item in enumerate(items)
    }
    assert len(actual) > 50
    assert actual == {
        pair: n_matched for pair, n_matched in expected.items() if n_matched
    }


def test_detects_item_containing_only_stop_words():
    items = [(n, f"to be or not {generate_text(n, 9)}", "") for n in range(30)] + [
        (99, "to be or not", "to be")
    ]
    assert detect_leaks(["So: to be, or not to be."], items) == [[(99, "item")]]


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 8000], ids=["one index", "several indexes"]
)
def test_handles_edge_case_documents_and_items(spark, index_bytes):
    edge_case_items = [
        (50, None, None),
        (51, "", "?"),
        (None, generate_text(600, 20), None),
        BENCHMARK_ITEMS[3],
    ]
    items = with_conflicting_columns(
        create_df(spark, BENCHMARK_ITEMS + edge_case_items, ITEM_SCHEMA)
    )
    two_item_text = f"{generate_text(601, 30_000)} {' '.join(BENCHMARK_ITEMS[3][1:] + BENCHMARK_ITEMS[30][1:])}"
    rows = [
        *edge_case_rows(),
        (1, two_item_text),
        (1, two_item_text),
        (None, generate_text(600, 20)),
    ]
    leaks_df = find_leaks(documents(spark, rows), items, index_bytes=index_bytes)
    clean = [(doc_id, ()) for doc_id, _ in edge_case_rows()]
    assert collect_row_multiset(
        leaks_df, "document.doc_id", "leaks.item_id"
    ) == row_multiset(*clean, *[(1, (3, 30))] * 2, (None, (None,)))


def test_scores_do_not_depend_on_the_number_of_indexes(spark):
    items = create_df(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[3], (50, None, None)], ITEM_SCHEMA
    )
    docs = documents(
        spark,
        [(n, " ".join(question.split()[:14])) for n, question, _ in BENCHMARK_ITEMS],
    )
    single_index_leaks, multi_index_leaks = (
        dict(
            find_leaks(docs, items, index_bytes=size)
            .select("document.doc_id", "leaks")
            .collect()
        )
        for size in (1 << 20, 8000)
    )
    assert all(0 < leak.bm25_share < 1 for (leak,) in single_index_leaks.values())
    assert multi_index_leaks == single_index_leaks


def test_empty_tables(spark):
    docs = documents(spark, edge_case_rows())
    assert collect_row_multiset(
        remove_contaminated(docs, create_df(spark, [], ITEM_SCHEMA))
    ) == collect_row_multiset(docs)
    assert (
        remove_contaminated(
            documents(spark, []), create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_as_completions_splits_text_in_half(spark):
    items = documents(spark, [(1, "a b\nc"), (2, None)]).withColumn(
        "item_id", col("doc_id")
    )
    assert collect_row_multiset(as_completions(items)) == row_multiset(
        (1, "a b", "c"), (2, "", "")
    )


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, data_dir
):
    input_dir = str(data_dir / "sf0.01")
    reference_sql = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text[:80])"
    flagged_df = benchmark_leaks(spark, input_dir).filter("contaminated")
    assert collect_row_multiset(flagged_df, "doc_id") == row_multiset(
        *connect_duckdb(input_dir).sql(reference_sql).fetchall()
    )
