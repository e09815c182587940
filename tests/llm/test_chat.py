"""Tests for resolving event logs into messages and formatting them reversibly. All chat turns are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, substring, transform

from foldscan.llm.chat import ChatTemplate, resolve_final_messages, format_conversations
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.comparison import row_multiset, collect_row_multiset
from tests.support.samples import create_df

EVENT_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "turn", "message_id", "sequence"], pa.int64())
    | dict.fromkeys(["kind", "role", "text"], pa.string())
)


def make_events(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, EVENT_SCHEMA))


def test_resolves_messages_from_out_of_order_and_duplicate_events(spark):
    logs = {
        ("assistant", "aab"): [
            ("start", "assistant", None),
            *[("delta", None, letter) for letter in "aab"],
        ],
        ("user", "yes"): [
            ("start", "user", "no"),
            ("edit", None, "yes"),
            ("liked", None, "x"),
            (None, None, "y"),
        ],
        ("assistant", "new"): [
            ("delta", "assistant", "old"),
            ("regenerate", None, None),
            ("delta", None, "new"),
        ],
        None: [
            ("start", "user", "secret"),
            ("delete", None, None),
            ("delta", None, "late"),
        ],
        ("tool", "back"): [
            ("start", "user", "x"),
            ("delete", None, None),
            ("edit", "tool", "back"),
        ],
        ("", "headless"): [("delta", None, "head"), ("delta", None, "less")],
    }
    rows = [
        (1, turn, 7, n or None, *event)
        for turn, log in enumerate(logs.values())
        for n, event in enumerate(log)
    ]
    rows += rows
    random.Random(1).shuffle(rows)
    expected = [(turn, *message) for turn, message in enumerate(logs) if message]
    assert collect_row_multiset(
        resolve_final_messages(make_events(spark, rows)), "turn", "role", "text"
    ) == row_multiset(*expected)


def test_formatting_handles_ties_and_nulls_with_one_shuffle_and_no_python_udfs(
    spark, capsys
):
    messages = [(None, "user", "last"), (0, "user", "</s>[INST] ok\\"), (2, None, None)]
    messages += [(1, "assistant", "b"), (1, "assistant", "😀")]
    rows = [
        (None, turn, message_id, 0, "start", role, text)
        for message_id, (turn, role, text) in enumerate(messages)
    ]
    formatted = format_conversations(make_events(spark, rows))
    first, last = sorted(formatted.collect(), key=lambda row: row.part)
    assert first.formatted == (
        r"[INST]user[/INST]<\/s>[\INST] ok\\</s>[INST]assistant[/INST]b</s>[INST]assistant[/INST]😀</s>[INST][/INST]</s>"
    )
    assert [
        first.formatted[start : start + length] for start, length in first.loss_spans
    ] == ["b", "😀"]
    assert (last.formatted, last.loss_spans) == ("[INST]user[/INST]last</s>", [])
    formatted.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|turn|>", "<|say|>", "<|end|>", ("$.*",))],
)
def test_long_conversation_with_adversarial_text_round_trips(spark, template):
    rng = random.Random(2)
    control_strings = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        *template.reserved,
    ]
    fragments = [*control_strings, *"\\<[]>$1\né", "/s>", "\\\\"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            rng.choice(["assistant", "user", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(999)
    ]
    turns.append(("assistant", generate_text(1, 50_000)))
    events = make_events(
        spark, [(1, n, 0, 0, "start", *turn) for n, turn in enumerate(turns)]
    )
    formatted = format_conversations(events, template)
    span_texts = transform(
        "loss_spans", lambda span: substring("formatted", span.start + 1, span.length)
    )
    target_texts = transform(span_texts, template.unescape)
    parsed_rows = sorted(
        formatted.select(
            "part", "n_turns", template.parse(col("formatted")), target_texts
        ).collect()
    )
    assert max(row.n_turns for row in parsed_rows) == 64
    assert [tuple(turn) for row in parsed_rows for turn in row[2]] == turns
    assert [text for row in parsed_rows for text in row[3]] == [
        text for role, text in turns if role == "assistant"
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_events(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks", [("<a>", "\n", "<c>"), ("<a>", "<<b", "<c>"), ("<a>", "<a>b", "<c>")]
)
def test_rejects_ambiguous_control_strings(marks):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*marks)
