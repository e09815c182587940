"""Tests comparing license scans with a brute-force search. The text surrounding the notices is synthetic."""

import random
import re

import pytest

from foldscan.llm import licenses
from foldscan.llm.licenses import KEY_PHRASES, TEMPLATES, Template, scan_licenses
from foldscan.llm.queries import license_notices
from tests.llm.support import DOCUMENT_SCHEMA, documents, edge_case_rows, generate_text
from tests.support.comparison import row_multiset, collect_row_multiset
from tests.support.samples import write_file


def summarize_phrase_matches(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.label, phrase.text.split()) for phrase in KEY_PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for label, ngram in phrases
        if words[i : i + len(ngram)] == ngram
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_finds_all_key_phrase_occurrences(spark, tmp_path):
    rng = random.Random(4)
    parts = [
        "CC",
        "by",
        "cc-BY",
        "All rights",
        "reserved",
        "general_public",
        "License",
        "rights",
        "é",
        "\u00a0",
        "\n",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)]
    rows = [
        *edge_case_rows(),
        *enumerate(texts),
        (None, "cc by"),
        *[(-1, f"{generate_text(1, 30_000)} {'cc by ' * 500}")] * 2,
    ]
    write_file(tmp_path / "documents.parquet", rows, DOCUMENT_SCHEMA)
    actual = license_notices(spark, str(tmp_path)).collect()
    assert row_multiset(*[row[:6] for row in actual]) == row_multiset(
        *[(doc_id, *summarize_phrase_matches(text)) for doc_id, text in rows]
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, float(row.n_base > 0))
        for row in actual
    )


def test_each_template_matches_its_own_text_without_python_udfs(spark, capsys):
    scanned_df = scan_licenses(
        documents(
            spark,
            [
                (n, f"Some words. {template.text}")
                for n, template in enumerate(TEMPLATES)
            ],
        )
    )
    for row in scanned_df.collect():
        assert (
            2,
            row.n_words,
            row.doc_id,
            TEMPLATES[row.doc_id].label,
            1.0,
        ) in row.matches
    scanned_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_plan_scans_and_splits_text_once_without_regex_or_python_udfs(
    spark, tmp_path, capsys, explained_writes
):
    write_file(
        tmp_path / "documents.parquet", [(1, "All rights reserved.")], DOCUMENT_SCHEMA
    )
    license_notices(spark, str(tmp_path)).explain()
    plans = capsys.readouterr().out
    assert (
        len(re.findall("FileScan.*text:string", plans))
        == plans.count("split(translate(coalesce(")
        == 1
    )
    assert not re.search("regexp|Python", plans)


@pytest.mark.parametrize("broadcast_words", [0, 1000])
def test_splits_and_case_folds_ascii_only_and_preserves_edge_case_rows(
    spark, configure, monkeypatch, broadcast_words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(licenses, "_BROADCAST_WORDS", broadcast_words)
    texts = [
        f"{char}CC{char}{char}by{char}"
        for char in map(chr, [*range(256), 0x2028, 0x1F600])
    ]
    rows = [
        *enumerate(texts),
        *[
            (None, None),
            (None, "cc by"),
            (7, ""),
            (7, "..."),
            (8, "\u212a\u00e9 K\u00c9"),
        ]
        * 2,
    ]
    scanned_df = scan_licenses(
        documents(spark, [*rows, (9, "K\u00e9")]),
        [*KEY_PHRASES, Template("own", "k\u00e9")],
    )
    expected = [(doc_id, *summarize_phrase_matches(text)[:2]) for doc_id, text in rows]
    assert collect_row_multiset(
        scanned_df.selectExpr("doc_id", "n_words", "size(matches)")
    ) == row_multiset(*expected, (9, 1, 1))


def test_matches_edited_notice_across_adjacent_diagonals_and_rejects_reordered_notice(
    spark,
):
    words = [f"w{n}" for n in range(40)]
    texts = [
        [*words[:10], "extra", "words", *words[10:25], *words[26:]],
        words + words,
        words[:29],
        words[20:] + words[:20],
        [*words[:20], *["far"] * 30, *words[20:]],
    ]
    scanned_df = scan_licenses(
        documents(spark, enumerate(map(" ".join, texts))),
        [Template("own", " ".join(words))],
    )
    spans = {
        row.doc_id: [(match.start, match.end, match.score) for match in row.matches]
        for row in scanned_df.collect()
    }
    assert spans == {
        0: [(0, 41, 39 / 41)],
        1: [(0, 40, 1.0), (40, 80, 1.0)],
        2: [],
        3: [],
        4: [],
    }


def test_empty_input_returns_no_rows_and_template_without_words_raises(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="must have a word"):
        scan_licenses(documents(spark, []), [Template("none", "...")])
