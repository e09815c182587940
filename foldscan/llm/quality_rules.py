"""Evaluate quality rules into a ledger of per-document metrics and a bitmask of failed rules.

Metrics are computed once, so policies and ablation reports never reread the texts. Everything runs in the JVM.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from foldscan.functions.columns import evaluate_once, sum_if
from foldscan.llm.corpus import select_texts
from foldscan.operators.rows import with_column_once

WINDOW_WORDS = 5

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the text metrics that is true when a text fails. Stored ledgers depend on its ``bit``."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 10"),
    Rule(1, "repetitive", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "n_symbols > 5 AND 100 * n_symbols > 15 * n_words"),
    Rule(3, "repeated_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(5, "shouting", "100 * n_capitals > 40 * word_chars"),
    Rule(6, "many_digits", "100 * n_digits > 50 * word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject texts. Published versions must not be modified."""

    version: str
    enforced: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        """Return the bitmask of the enforced rules."""
        bits_by_name = {rule.name: rule.bit for rule in rules}
        if unknown := set(self.enforced) - set(bits_by_name):
            raise ValueError(
                f"policy {self.version} names unknown rules: {sorted(unknown)}"
            )
        return sum(1 << bits_by_name[name] for name in set(self.enforced))

    def keeps(self, rules: Sequence[Rule] = RULES) -> Column:
        """Return a predicate that is true for ledger rows passing every enforced rule."""
        return col("failures").bitwiseAND(self.mask(rules)) == 0


MINIMAL = Policy("v1", ("too_short", "repetitive"))
STANDARD = Policy("v2", tuple(rule.name for rule in RULES[:7]))
POLICIES = (MINIMAL, STANDARD)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *[words[start + offset] for offset in range(WINDOW_WORDS)]
        ),
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(ngrams, i - 1).text == ngram.text) | (
                get(ngrams, i + 1).text == ngram.text
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda start, i: least(start - get(positions, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    # Distinct hashes rule out duplicates, so n-grams are only sorted and compared when a hash repeats.
    exact_count = evaluate_once(
        evaluate_once(
            sort_array(transform(starts, build_ngram)), find_duplicate_starts
        ),
        count_covered_words,
    )
    all_distinct = size(array_distinct(hashes)) == size(words) - WINDOW_WORDS + 1
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(all_distinct, 0)
        .otherwise(exact_count)
    )


def compute_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the metrics used by the quality rules.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a 5-gram repeated in the text.
    """
    words, lines = col("words"), col("lines")
    parsed_df = with_column_once(
        select_texts(docs_df),
        "lines",
        F.filter(split("text", "\n"), lambda line: line.rlike(_WORD)),
    )
    parsed_df = with_column_once(
        parsed_df, "words", regexp_extract_all("text", lit(_WORD), 0)
    )
    parsed_df = with_column_once(
        parsed_df, "marks", regexp_replace("text", "[^#*$%&|<>A-Z0-9]+", "")
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": length(regexp_replace("marks", "[A-Z0-9]+", "")),
        "n_capitals": length(regexp_replace("marks", "[^A-Z]+", "")),
        "n_digits": length(regexp_replace("marks", "[^0-9]+", "")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return parsed_df.select(
        "doc_id", *[metric.cast("long").alias(name) for name, metric in metrics.items()]
    )


def evaluate_rules(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the output of :func:`compute_text_metrics` with a ``failures`` bitmask of the failed rules.

    Null text is treated as empty: all its metrics are zero, so it fails ``too_short``. Rows are evaluated
    independently, so duplicates and null IDs are preserved, and empty input gives an empty ledger. Texts
    are never truncated, a metric exactly at its threshold passes, and extra columns are ignored.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("rules need distinct bits between 0 and 62")
    flags = [when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules]
    return compute_text_metrics(docs_df).withColumn(
        "failures", reduce(operator.add, flags, lit(0).cast("long"))
    )


def compute_ablations(
    ledger_df: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """For each policy and rule, count the failing texts, and the texts and words affected by toggling the rule.

    Affected texts would be kept if an ``enforced`` rule were disabled, or dropped if an unenforced one were
    enabled. The ledger is pre-aggregated by bitmask, so later steps scale with the number of distinct bitmasks.
    """
    cases = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(rule.name in policy.enforced).alias("enforced"),
            lit(1 << rule.bit).cast("long").alias("own"),
            lit(policy.mask(rules) & ~(1 << rule.bit)).cast("long").alias("others"),
        )
        for policy in policies
        for rule in rules
    ]
    totals_df = ledger_df.groupBy("failures").agg(
        count("*").alias("n_texts"), F.sum("n_words").alias("n_words")
    )
    fails_rule = col("failures").bitwiseAND(col("own")) != 0
    is_only_failure = fails_rule & (col("failures").bitwiseAND(col("others")) == 0)
    by_case = totals_df.select("*", inline(array(*cases))).groupBy(
        "policy", "rule", "enforced"
    )
    return by_case.agg(
        sum_if(fails_rule, "n_texts").alias("n_failing"),
        sum_if(is_only_failure, "n_texts").alias("n_decided"),
        sum_if(is_only_failure, "n_words").alias("decided_words"),
    )
