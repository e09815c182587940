"""Tests for quality rules (checked against SQL), policies and ablations. The low-quality texts are synthetic."""

import re

import pytest

from foldscan.llm.__main__ import main
from foldscan.llm.quality_rules import (
    MINIMAL,
    POLICIES,
    RULES,
    Policy,
    Rule,
    compute_ablations,
    evaluate_rules,
)
from foldscan.llm.queries import quality_ledger
from foldscan.llm.queries_sql import RULE_LEDGER
from tests.llm.support import DOCUMENT_SCHEMA, documents, edge_case_rows, generate_text
from tests.support.comparison import (
    assert_matches_sql,
    row_multiset,
    collect_row_multiset,
)
from tests.support.samples import create_integer_df, write_file

FAILING_TEXT_BY_RULE = {
    "too_short": "just five words stand here",
    "repetitive": f"{generate_text(1, 8)} and {generate_text(2, 30)} then {generate_text(1, 8)}",
    "many_symbols": generate_text(3, 40).replace(" ", "## "),
    "repeated_lines": "\nmenu\n".join(generate_text(seed, 9) for seed in range(6)),
    "odd_word_length": " ".join(f"{n}{'x' * 30}" for n in range(12)),
    "shouting": generate_text(4, 40).upper(),
    "many_digits": " ".join(map(str, range(1000, 1040))),
}


def test_rule_results_match_sql_on_sample_corpus(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    assert_matches_sql(quality_ledger(spark, input_dir), RULE_LEDGER, input_dir)


def test_rule_results_match_sql_on_edge_cases(spark, tmp_path):
    edge_cases = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e f b c d e f",
        "x\n \n \nx\nx\r\n",
        *FAILING_TEXT_BY_RULE.values(),
    ]
    write_file(
        tmp_path / "documents.parquet",
        [*edge_case_rows(), *enumerate(edge_cases)],
        DOCUMENT_SCHEMA,
    )
    assert_matches_sql(quality_ledger(spark, str(tmp_path)), RULE_LEDGER, tmp_path)


def test_each_rule_sets_its_own_bit_without_python_udfs_or_shuffle(spark, capsys):
    results_df = evaluate_rules(
        documents(
            spark,
            [
                (-1, generate_text(5, 200)),
                *[(rule.bit, FAILING_TEXT_BY_RULE[rule.name]) for rule in RULES],
            ],
        )
    )
    assert collect_row_multiset(results_df, "doc_id", "failures") == row_multiset(
        (-1, 0), *[(rule.bit, 1 << rule.bit) for rule in RULES]
    )
    results_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_ablations_match_effect_of_toggling_each_rule(spark):
    rows = [
        (failures, failures + 3)
        for failures in range(1 << len(RULES))
        for _ in range(failures % 3)
    ]
    expected = []
    for policy in POLICIES:
        for rule in RULES:
            toggled_mask = policy.mask() ^ 1 << rule.bit
            changed = [
                n
                for failures, n in rows
                if bool(failures & policy.mask()) != bool(failures & toggled_mask)
            ]
            n_failing = sum(failures >> rule.bit & 1 for failures, _ in rows)
            case = policy.version, rule.name, rule.name in policy.enforced
            expected.append((*case, n_failing, len(changed), sum(changed)))
    assert collect_row_multiset(
        compute_ablations(create_integer_df(spark, rows, "failures", "n_words"))
    ) == row_multiset(*expected)


def test_cli_writes_ablations(spark, tmp_path):
    write_file(
        tmp_path / "documents.parquet",
        enumerate(FAILING_TEXT_BY_RULE.values()),
        DOCUMENT_SCHEMA,
    )
    main(["quality_rule_ablations", str(tmp_path), f"{tmp_path}/out"])
    standard_policy_df = spark.read.parquet(f"{tmp_path}/out").filter("policy = 'v2'")
    assert collect_row_multiset(
        standard_policy_df, "rule", "n_decided"
    ) == row_multiset(*[(name, 1) for name in FAILING_TEXT_BY_RULE])


def test_empty_input_returns_no_rule_results(spark):
    results_df = evaluate_rules(documents(spark, []))
    assert (
        results_df.filter(MINIMAL.keeps()).collect()
        == compute_ablations(results_df).collect()
        == []
    )


def test_rejects_unknown_rules_and_duplicate_bits(spark):
    with pytest.raises(ValueError, match="unknown rules"):
        Policy("draft", ("too_long",)).mask()
    with pytest.raises(ValueError, match="distinct bits"):
        evaluate_rules(
            documents(spark, []), [*RULES, Rule(0, "too_long", "n_words > 9")]
        )
