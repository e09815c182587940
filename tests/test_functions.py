"""Tests for column expressions, checked against Python reference implementations or explicit expected values."""

import datetime
import json
import random
import sys
from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from foldscan.functions import text
from foldscan.functions.columns import floor_div, sql_text
from foldscan.functions.payloads import json_fields, payload_text, string_items
from foldscan.functions.times import calendar_date
from foldscan.logs.events import flatten
from foldscan.logs.formats import SYSLOG
from tests.support.awkward import (
    MALFORMED_PAYLOADS,
    EDGE_CASE_JSON_OBJECTS,
    EDGE_CASE_TERMS,
)
from tests.support.samples import CELL_SCHEMA, make_cell, create_df, make_row_key


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to values and collects the results in input order."""

    def apply(column_fn: Callable[[Column], Column], values) -> list:
        values = list(values)
        df = spark.createDataFrame(
            pa.table({"position": range(len(values)), "value": values})
        )
        return [
            result
            for _, result in sorted(
                df.select("position", column_fn(col("value"))).collect()
            )
        ]

    return apply


def test_fold_lowercases_strips_accents_and_trims_whitespace(evaluate):
    expected_keys = {
        "Jâva": "java",
        "Œuvre": "uvre",
        "Straße": "strae",
        "Łódź": "odz",
        "ǺK≠": "ak=",
        "é": "e",
        "\t a b\n": "a b",
        "  x  ": "x",
        "日本": "",
        None: None,
    }
    assert evaluate(text.fold, expected_keys) == list(expected_keys.values())


def test_fold_matches_unicode_decomposition_for_all_characters(evaluate):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "|".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ] + EDGE_CASE_TERMS
    assert evaluate(text.fold, texts) == [text.ascii_key(value) for value in texts]


def test_fold_is_idempotent(evaluate):
    keys = evaluate(text.fold, EDGE_CASE_TERMS)
    assert evaluate(text.fold, keys) == keys


@pytest.mark.parametrize(
    "term, key",
    [
        (" Sales,  Marketing & SALES ", "marketing sales"),
        ("Straße Œuvre Łódź Ærø İıi", "aero iii lodz oeuvre strasse"),
        ("C++/C#", "c# c++"),
        ("ﬁn_２", "2 fin"),
        ("Москва 東京", "москва 東京"),
        ("😀 -", ""),
    ],
)
def test_word_set_key_preserves_non_latin_scripts_and_ignores_word_order(term, key):
    assert text.word_set_key(term) == key


def test_text_udf_skips_nulls(evaluate):
    assert evaluate(text.text_function(str.upper), ["a", None, ""]) == ["A", None, ""]


def test_whole_number_accepts_only_ascii_digits(evaluate):
    texts = [
        "007",
        "999999999",
        "1000000000",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "",
        "١",
        None,
    ]
    assert evaluate(text.whole_number, texts) == [7, 999_999_999] + [None] * 9


def test_tab_separated_preserves_field_positions_with_nulls_and_delimiters(evaluate):
    lines = evaluate(
        text.tab_separated, [["a", None, "", "b"], [None, "x\ty\r\nz", None]]
    )
    assert lines == ["a\t\t\tb", "\tx y  z\t"]


def test_character_ngrams(evaluate):
    ngrams = evaluate(
        lambda value: text.character_ngrams(value, 3), ["ababa", "abc", "ab", ""]
    )
    assert ngrams == [["aba", "bab"], ["abc"], [], []]


def test_sql_literal_round_trips_special_characters(spark):
    texts = ["it's", "back\\slash\\", "${spark.master}", "\\u0041", "a\nb%_", "😀"]
    assert list(spark.range(1).selectExpr(*map(sql_text, texts)).first()) == texts


def test_floor_division_is_exact_for_large_and_negative_numbers(evaluate):
    numbers = [-8, -7, -1, 0, 6, 7, 2**62 + 3]
    assert evaluate(lambda value: floor_div(value, 7), numbers) == [
        number // 7 for number in numbers
    ]


@pytest.mark.parametrize(
    "millis, zone, date",
    [
        (0, "UTC", "1970-01-01"),
        (-1, "UTC", "1969-12-31"),
        (1365783845643, "UTC", "2013-04-12"),
        (1365783845643, "Asia/Tokyo", "2013-04-13"),
        (1767243599999, "America/New_York", "2025-12-31"),
        (1782878400000, "America/New_York", "2026-07-01"),
    ],
)
def test_calendar_date_uses_given_time_zone(evaluate, millis, zone, date):
    assert evaluate(lambda value: calendar_date(value, zone), [millis]) == [
        datetime.date.fromisoformat(date)
    ]


@pytest.fixture
def garbled() -> list[bytes]:
    """Generate random sequences of bytes that UTF-8 decoders tend to handle differently."""
    rng = random.Random(1)
    edge_case_bytes = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe9\xed\xf0\xf4\xf5\xff"
    return [
        bytes(rng.choices(edge_case_bytes, k=rng.randrange(7))) for _ in range(20_000)
    ]


def test_invalid_utf8_decoding_matches_python(evaluate, garbled):
    assert evaluate(payload_text, garbled) == [
        payload.decode(errors="replace") for payload in garbled
    ]


def test_invalid_utf8_decoding_in_json_field_matches_python(spark, garbled):
    cells = [
        make_cell(make_row_key(str(index)), b'{"message": "' + message + b'"}')
        for index, message in enumerate(garbled)
    ]
    messages = {
        int(row.h_id): row.message
        for row in flatten(create_df(spark, cells, CELL_SCHEMA), SYSLOG).collect()
    }
    assert messages == {
        index: message.decode(errors="replace") for index, message in enumerate(garbled)
    }


def extract_expected_fields(document: str, paths: list[str]) -> list | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def extract_field(node, path: str):
        for key in path.split("."):
            node = node.get(key) if isinstance(node, dict) else None
        return json.dumps(node) if isinstance(node, int) else node

    try:
        parsed = json.loads(document, parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        [extract_field(parsed, path) for path in paths]
        if isinstance(parsed, dict)
        else None
    )


def generate_json_object(rng: random.Random, depth: int = 0) -> str:
    """Generate random JSON with duplicate keys, keys differing only by case, and scalars where objects are expected."""
    scalars = ['"v"', '""', '"\\t\\u00e9"', "12", "-3", "true", "null"]
    members = []
    for key in rng.choices(["a", "A", "b", "x", "X"], k=rng.randrange(5)):
        if key in "xX" or depth == 2 or rng.random() < 0.25:
            value = rng.choice(scalars)
        else:
            value = rng.choice(["{}", "{}", "{}", "[{}]"]).format(
                generate_json_object(rng, depth + 1)
            )
        members.append(f'"{key}": {value}')
    return "{" + ", ".join(members) + "}"


def test_json_fields_matches_python_on_random_and_truncated_documents(evaluate):
    rng = random.Random(2)
    documents = [generate_json_object(rng) for _ in range(3000)]
    documents += [
        document[: rng.randrange(len(document))] for document in documents[:1000]
    ]
    paths = ["x", "X", "a.x", "A.x", "a.b.x", "a.b.X", "b.a.x", "a.x"]
    assert evaluate(lambda _: json_fields("value", paths), documents) == [
        extract_expected_fields(d, paths) for d in documents
    ]


def test_json_fields_matches_python_on_malformed_and_edge_case_documents(evaluate):
    documents = [
        document
        for document in MALFORMED_PAYLOADS + EDGE_CASE_JSON_OBJECTS
        if isinstance(document, str)
    ]
    documents.append('{"it\'s `odd`": {"${x} \\\\": "found"}}')
    paths = [
        "id",
        "request.path",
        "request.query",
        "severity",
        "message",
        "a.b",
        "it's `odd`.${x} \\",
    ]
    assert evaluate(lambda _: json_fields("value", paths), documents) == [
        extract_expected_fields(d, paths) for d in documents
    ]


def test_json_fields_does_not_parse_strings_as_objects_and_preserves_negative_zero(
    evaluate,
):
    expected_fields = {
        r'{"a": {"b": "first"}, "a": "{\"b\": \"forged\"}"}': [None, None],
        r'{"a": "{\"b\": \"forged\"}", "a": {"b": "last"}}': ["last", None],
        '{"a": {"b" : -0}, "c": 0}': ["-0", "0"],
        r'{"a": {"b": "\": -0, "}, "c":-0 }': ['": -0, ', "-0"],
    }
    assert evaluate(
        lambda _: json_fields("value", ["a.b", "c"]), list(expected_fields)
    ) == list(expected_fields.values())


def test_json_fields_extracts_both_parent_and_child_paths(evaluate):
    fields = evaluate(
        lambda _: json_fields("value", ["a", "a.b"]),
        ['{"a": "text"}', '{"a": {"b": 1}}'],
    )
    assert fields[0] == ["text", None]
    assert fields[1][1] == "1"


def test_string_items_returns_only_string_array_elements(evaluate):
    items = [
        "1",
        1,
        "",
        "true",
        True,
        None,
        'a"b\\',
        "$1",
        ["nested"],
        {"s": "s"},
        "\\" * 20_000,
    ]
    strings = [item for item in items if isinstance(item, str)]
    assert evaluate(string_items, [json.dumps(items), "[]", "{}", "7", None]) == [
        strings,
        [],
        None,
        None,
        None,
    ]
