"""Reconstruct conversations from event logs and render them for training, entirely in the JVM.

Each event has a ``conv_id``, its message's ``turn``, a ``message_id``, a ``sequence`` number, a ``kind``,
and an optional ``role`` and ``text``. Conversations are split into parts with a fixed number of turns,
so long conversations are distributed across many tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from foldscan.functions.columns import evaluate_once, floor_div
from foldscan.llm.corpus import text_or_empty
from foldscan.operators.rows import with_column_once

# A delta appends to the message text. Every other kind discards the accumulated text.
START, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "start",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

PART_TURNS = 64

_MAX_LONG = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Delimiters and ``reserved`` strings in a role or text are escaped with a backslash after their first
    character, and literal backslashes are doubled. Escaping is lossless and prevents turn injection.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)
    trained_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls
        suffix_chars = set().union(*[control[1:] for control in controls])
        if any(
            len(control) < 2 or control[0] in suffix_chars or "\\" in control
            for control in controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and a first one that none has inside"
            )
        if sum(
            control.startswith(prefix) for control in controls for prefix in controls
        ) > len(controls):
            raise ValueError("no control string may start with another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self._controls
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation or part into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            segments = [substring_index(turn, self.role_end, side) for side in (1, -1)]
            role = substr(segments[0], lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(segments[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def turn_to_part(turns_per_part: int = PART_TURNS) -> Column:
    """Map each row's ``turn`` to its conversation ``part``. Null turns go in the last part."""
    return coalesce(
        floor_div(col("turn").cast("long"), turns_per_part), lit(_MAX_LONG)
    ).alias("part")


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = PART_TURNS
) -> DataFrame:
    """Return the final state of each message: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Events may be duplicated or out of order. They are applied in ``sequence`` order, nulls first, with
    ties broken by kind, role and text. The latest non-null role is used. Deleted messages are dropped unless
    a later start, edit or regenerate event restores them. Events with an unknown or null kind are ignored.

    Null roles and texts become empty strings, null turns sort last, and null conversation or message ids
    are treated as ordinary grouping keys.
    """
    part = turn_to_part(turns_per_part)
    event = struct("sequence", "kind", "role", text_or_empty().alias("text")).alias(
        "event"
    )
    valid_events = events.filter(col("kind").isin(*KINDS)).select(
        "conv_id", part, "turn", "message_id", event
    )
    # A single shuffle covers both the per-message aggregation and the per-part rendering.
    by_message = valid_events.repartition("conv_id", "part").groupBy(
        "conv_id", "part", "turn", "message_id"
    )
    logs = by_message.agg(sort_array(collect_set("event")).alias("log"))
    log = col("log")

    last_reset = array_max(
        transform(log, lambda entry, idx: when(entry.kind != DELTA, idx).otherwise(0))
    )
    compacted = with_column_once(logs, "live", F.slice(log, last_reset + 1, size(log)))
    role = coalesce(try_element_at(array_compact(log.role), lit(-1)), lit(""))
    return compacted.filter(col("live")[0].kind != DELETE).select(
        "conv_id",
        "part",
        "turn",
        role.alias("role"),
        array_join("live.text", "").alias("text"),
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = PART_TURNS,
) -> DataFrame:
    """Render conversations, returning ``n_turns``, ``formatted`` and ``loss_spans`` per ``conv_id`` and ``part``.

    Messages come from :func:`resolve_final_messages`. Concatenating the parts in order gives the full
    conversation. Loss spans (0-based ``start`` and ``length``, in code points) cover the escaped texts of
    the trained role. Messages that share a turn are all retained, ordered by role and text.
    Long texts are not truncated, and extra columns are ignored. Conversations with no remaining messages
    are omitted, so empty input gives an empty DataFrame.
    """
    role, text = col("role"), col("text")
    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    ).alias("head")
    message = struct(
        isnull("turn"), "turn", role, text, header, template.escape(text).alias("body")
    )
    by_part = resolve_final_messages(events, turns_per_part).groupBy("conv_id", "part")
    parts = by_part.agg(sort_array(collect_list(message)).alias("turns"))
    turns = col("turns")

    def add_turn(acc: Column, turn: Column) -> Column:
        span = struct(
            (acc.end + length(turn.head)).alias("start"),
            length(turn.body).alias("length"),
        )

        def update_accumulator(body: Column) -> Column:
            is_trained_role = turn.role == template.trained_role
            spans = when(is_trained_role, array_append(acc.spans, body)).otherwise(
                acc.spans
            )
            return struct(
                (body.start + body.length + len(template.turn_end)).alias("end"),
                spans.alias("spans"),
            )

        return evaluate_once(span, update_accumulator)

    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    rendered = transform(
        turns, lambda turn: concat(turn.head, turn.body, lit(template.turn_end))
    )
    return parts.select(
        "conv_id",
        "part",
        size(turns).alias("n_turns"),
        array_join(rendered, "").alias("formatted"),
        aggregate(turns, initial, add_turn).spans.alias("loss_spans"),
    )
