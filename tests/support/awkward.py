"""Edge-case input rows for the jobs. All data, including the corrupted text, is synthetic."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.samples import (
    API,
    DAY_MS,
    HTTP,
    MONDAY_MS,
    SYSLOG,
    make_cell,
    make_edit,
    make_syslog_payload,
    make_row_key,
    make_http_payload,
    table,
)

SCAN_START = 1766361600000
SCAN_END = 1768176000000
NEW_YEAR = 1767225600000
SITE_URL = "https://www.guild.example"

EDGE_CASE_TERMS = [
    *[
        "",
        " ",
        "\t",
        " ",
        "日本",
        "😀",
        "𝒳 ray",
        "한국어",
        "Œuvre",
        "Straße",
        "Łódź",
        "K",
        "a≠b",
    ],
    *[
        "Café",
        "Café",
        "cafe",
        "CAFE ",
        "\tcafe\n",
        " cafe",
        "ca fe",
        'say "hi"\\',
        "null",
        "a\r\nb",
    ],
    *[
        "zz～",
        "zz😀",
        "abcde",
        "bbcde",
        "abcdef",
        "abcdf",
        "bacde",
        "abcd",
        "aaaaa",
        "aaaaaa",
        "aaaaaaa",
    ],
    *[
        "long " * 300 + "tail",
        "long " * 300 + "tall",
        "Brightwater Holdings",
        "Brightwater Holdings SA",
    ],
]

MALFORMED_PAYLOADS = [
    *[
        "",
        "  ",
        "not json",
        "[1]",
        "[{}]",
        "null",
        '"text"',
        "7",
        '{"id":"x"',
        "{'id':'x'}",
        '{"a":NaN}',
        '{"a":1,}',
    ],
    *[
        '{"a":"raw\ttab"}',
        '{"a":01}',
        '{"a":"\\x"}',
        '{"a":[1,}',
        "﻿{}",
        b"\x00\xff\xfe",
        '{"request":{"path":"',
    ],
]

EDGE_CASE_JSON_OBJECTS = [
    *[
        "{}",
        " \n{} ",
        '{"request":"text","response":[1],"client":7}',
        '{"request":null,"message":null}',
    ],
    '{"request":"{\\"path\\":\\"/inside-a-string\\"}","id":"kept"}',
    '{"request":{"path":"/first"},"request":"later text","response":{"status":503}}',
    '{"request":7,"request":{"path":"/second","headers":{"Cookie":""}}}',
    '{"request":{"path":"/a","query":"?lost"},"request":{"path":"/b","path":"/c"},"severity":1,"severity":5}',
    '{"Request":{"path":"/upper"},"MESSAGE":"upper","id":12345678901,"facility":true,"severity":-3}',
    '{"id":"tab\\there\\r\\nand \\"quotes\\" \\\\ \\u00e9","message":" \\t\\n","a.b":1,"a":{"b":2,"":{}}}',
    b'{"id":"caf\xe9 \xf0\x9f\x98 \xc0\xaf","message":"caf\xe9 1\\nsecond line"}',
    '{"request":{"p\\u0061th":"\\/search","query":"type=skills&q=x"},"response":{"status":"\\u003500"}}',
    '{"request":{"path"\n:\t"/search","query":"type=skills&q=y"},"response":{"status" : 501},"severity"\r: 3}',
    '{"path":"/search","status":500,"inner":{"severity":0}}',
    '{"status":"404","latency_ms":-1,"cached":"true","scopes":["b",1,"a",null,"b",["c"],true]}',
    '{"status":1234567890,"latency_ms":"007","cached":false,"scopes":"read"}',
    '{"scopes":["a",{"x":1,"x":2}],"cached":true,"cached":false}',
    '{"scopes":"[\\"inside a string\\"]","cached":true,"cached":0}',
]

EDGE_CASE_ROW_KEYS = [
    *[
        make_row_key("e1", SCAN_START),
        make_row_key("e2", SCAN_END),
        make_row_key("e3", SCAN_END - 1),
        make_row_key("e4", 1767000000),
        make_row_key("e5", "0012"),
    ],
    *[
        make_row_key("e6", "17670000000a0"),
        make_row_key("e7", 17670000000000),
        make_row_key("e8", salt="x"),
        make_row_key("e9", salt=12),
        make_row_key(""),
    ],
    *[
        make_row_key("ea", host="web-a-b"),
        make_row_key("eb", host="web--b"),
        make_row_key("ec", host=""),
        make_row_key("ed", prefix="FRONT-httpd"),
    ],
    *[
        make_row_key("ee", 9999999999999),
        make_row_key("ef", prefix="lost-source", salt="x"),
        make_row_key("f0", prefix="front-1767-x"),
        "",
        "-",
    ],
]

EDGE_CASE_TIMESTAMPS = [
    *[
        "2026-01-05T01:00:00+0100",
        "2026-01-04T06:00:00-1800",
        "2026-01-05T00:00:00+1801",
        "2026-02-30T00:00:00+0000",
    ],
    *[
        "2026-01-05T00:00:00Z",
        "2026-01-05T00:00:00+0160",
        "1969-12-31T23:59:59+0000",
        "2026-01-05T00:00:00+0000\n",
        5,
    ],
]

SEARCH_QUERY_STRINGS = [
    *[
        "?type=skills&q=Caf%C3%A9",
        "q=ca+fe&type=skills&q=other",
        "?type=skills&q=100%",
        "?type=skills&q=caf%E9e",
    ],
    *[
        "?type=people&type=skills&q=cafe",
        "?type=skills&faq=cafe",
        "?type=skills&q=",
        "??type=skills&q=cafe",
    ],
    *[
        "?type=skills&q=%+1",
        "?type=companies&q=a=b%2Bc",
        "?type=skills&q=XBCDE",
        "?type=skills&q=xbcdz",
    ],
]

REFERERS = [
    *[
        "HTTP://Other.Example:80/x",
        "https://?q",
        "ftp://other.example",
        "https://WWW.guild.example",
        None,
    ],
    *[
        f"{SITE_URL}/a?x#y",
        f"{SITE_URL}/",
        f"{SITE_URL}/landing",
        f"{SITE_URL}.other.example/",
    ],
]

FORWARDED_FOR_HEADERS = [
    " 192.0.2.7 , 10.0.0.1",
    ",192.0.2.8",
    "unknown",
    "1.2.3.4567",
    "\t192.0.2.9",
    "2001:db8::1",
]


def _payload_cells() -> list[tuple]:
    payloads = enumerate(MALFORMED_PAYLOADS + EDGE_CASE_JSON_OBJECTS)
    cells = [
        make_cell(make_row_key(f"a{n}", NEW_YEAR), payload, qualifier)
        for n, payload in payloads
        for qualifier in (HTTP, SYSLOG, API)
    ]
    http_cases = [
        *[{"timestamp": timestamp} for timestamp in EDGE_CASE_TIMESTAMPS],
        *[{"path": "/search", "query": query} for query in SEARCH_QUERY_STRINGS],
        *[{"path": "/landing", "referer": referer} for referer in REFERERS],
        *[
            {"forwarded": forwarded, "ip": {"remote": "192.0.2.1"}}
            for forwarded in FORWARDED_FOR_HEADERS
        ],
        *[
            {"status": status, "duration": status, "size": status}
            for status in (500, "5000", " 500", "500\n", "٥٠٠")
        ],
        *[
            {"path": path, "session": "S"}
            for path in ("/profile/007", "/profile/7/", "/profile/", "/static/a", None)
        ],
    ]
    return cells + [
        make_cell(make_row_key(f"b{n}"), make_http_payload(**overrides), HTTP)
        for n, overrides in enumerate(http_cases)
    ]


def _key_and_version_cells() -> list[tuple]:
    qualifiers = [
        "p-syslog-json",
        "p--json-1",
        "p-syslog-json-x",
        "p-syslog-json-01",
        "x-syslog-xml-2",
        "p-x-json-1",
    ]
    version_pairs = [
        (make_syslog_payload("old"), make_syslog_payload("new")),
        (make_syslog_payload("old"), "{"),
        ("{", make_syslog_payload("new")),
        (make_syslog_payload("old"), ""),
    ]
    return [
        *[
            make_cell(rowkey, payload, qualifier)
            for rowkey in EDGE_CASE_ROW_KEYS
            for payload, qualifier in [(make_syslog_payload(), SYSLOG), ("{", HTTP)]
        ],
        *[
            make_cell(make_row_key("c0"), make_syslog_payload(), qualifier)
            for qualifier in qualifiers
        ],
        make_cell(
            make_row_key("c0"),
            make_syslog_payload("other family"),
            family="application",
        ),
        *[
            make_cell(make_row_key(f"d{n}"), old, cell_ts=NEW_YEAR - 1)
            for n, (old, _) in enumerate(version_pairs)
        ],
        *[
            make_cell(make_row_key(f"d{n}"), new, cell_ts=NEW_YEAR)
            for n, (_, new) in enumerate(version_pairs)
        ],
        *[
            make_cell(
                make_row_key("twin", host=host), make_syslog_payload("equal lines")
            )
            for host in ("one", "two")
        ],
        *[
            make_cell(
                make_row_key(f"retry{n}", salt=n),
                make_syslog_payload("sent again"),
                cell_ts=MONDAY_MS + n // 2,
            )
            for n in range(4)
        ],
        *[make_cell(make_row_key("copied"), make_http_payload(session="C"), HTTP)]
        * 300,
    ]


def _timeline_cells() -> list[tuple]:
    page_views = [
        (0, "/search"),
        (0, "/profile/1"),
        (1_800_000, "/profile/2"),
        (3_600_001, "/contact/request"),
    ]
    session_token_pairs = [
        ("s1", "t1"),
        ("s2", "t1"),
        ("s2", "t2"),
        ("s3", "t2"),
        ("s4", "s1"),
        ("s5", ""),
        ("", "t1"),
        (None, "t9"),
    ]
    syslog_error_offsets = enumerate([0, 0, 120_000, 240_000, 360_000, 480_001])
    http_error_offsets = [-5_001, -5_000, 0, 5_000, 60_000, 60_001]
    bot_payload = make_http_payload("/health", "ROBOT", forwarded="192.0.2.99")
    return [
        *[
            make_cell(
                make_row_key(f"v{n}", MONDAY_MS - 5 + ms),
                make_http_payload(path, "V"),
                HTTP,
            )
            for n, (ms, path) in enumerate(page_views)
        ],
        *[
            make_cell(
                make_row_key(f"w{n}", NEW_YEAR + n * DAY_MS),
                make_http_payload("/", *pair),
                HTTP,
            )
            for n, pair in enumerate(session_token_pairs)
        ],
        *[
            make_cell(
                make_row_key(f"x{n}", MONDAY_MS + ms, "ill"),
                make_syslog_payload(f"disk {n}" if n else None, 2),
            )
            for n, ms in syslog_error_offsets
        ],
        *[
            make_cell(
                make_row_key("x1", MONDAY_MS + ms, "ill"),
                make_http_payload(status=502),
                HTTP,
            )
            for ms in http_error_offsets
        ],
        *[
            make_cell(
                make_row_key(f"y{n}", MONDAY_MS + n // 2 * 6_000, "busy"),
                bot_payload,
                HTTP,
            )
            for n in range(400)
        ],
    ]


def _terms(seed: str, n_skewed_rows: int) -> list[tuple]:
    skewed_rows = [
        ("giant", hashlib.md5(f"{seed}{n}".encode()).hexdigest()[:9])
        for n in range(n_skewed_rows)
    ]
    shared_term_rows = [
        (member_id, term)
        for member_id in ("giant", "odd-1", "odd-2", "")
        for term in EDGE_CASE_TERMS
    ]
    delimited_rows = [
        ("paster", "CAFÉ, abcde;unheard of |Łódź\nabcde,"),
        ("paster", "abcde"),
        ("pair", "cafe, , abcde"),
    ]
    return (
        skewed_rows
        + shared_term_rows
        + delimited_rows
        + [("only-blank", " ")]
        + [("odd-1", "cafe")] * 300
    )


def _edit_rows() -> list[tuple]:
    edit_args = [
        *[
            (minute, f"m{minute}", term)
            for minute, term in enumerate(["tie", "Tie", "tie", "Tie"])
        ],
        *[
            (1440 * day, f"n{day}", term)
            for day, term in enumerate(["lead", "Lead", "lead", "Lead", "Lead"])
        ],
        *[
            (0, "odd-1", "cafe", "remove"),
            (1, "odd-1", "cafe"),
            (5, "odd-2", "Café"),
            (5, "odd-2", "Café", "remove"),
        ],
        *[
            (0, member_id, "Straße", "remove")
            for member_id in ("giant", "odd-1", "odd-2", "")
        ],
        *[(0, f"p{n}", term) for n in range(3) for term in ("brand new", "中文", "")],
        *[
            (0, None, "x"),
            (0, "q", None),
            (0, "q", "x", "ADD"),
            (0, "q", "x", None),
            (0, "q", "x", "add", None),
        ],
    ]
    return [make_edit(10**9 + n, *args) for n, args in enumerate(edit_args)] * 2


def _edge_case_rows() -> dict[str, list[tuple]]:
    payloads = [
        make_cell("", payload)[-1]
        for payload in MALFORMED_PAYLOADS + EDGE_CASE_JSON_OBJECTS
    ]
    scans = [
        *[
            ("1", "9", "front,front-1767,front-1767-x,front-httpd"),
            ("1767", "1768", "\tfront-httpd ,front-httpd,"),
        ],
        *[
            (str(MONDAY_MS), str(MONDAY_MS + 6_001), "front-httpd"),
            ("5", "5", "front-httpd"),
            ("1", "10", "a-b"),
        ],
        *[(None, "1", None), ("1", "2", " , "), (" 1", "22", "a-b")],
    ]
    return {
        "skills": _terms("skills", 1_100),
        "locations": _terms("locations", 20),
        "companies": _terms("companies", 0),
        "term_edits": _edit_rows(),
        "term_pairs": [
            (10**9, None, "", "", None),
            (10**9 + 1, "skills", None, "a", True),
        ],
        "event_cells": _payload_cells() + _key_and_version_cells() + _timeline_cells(),
        "event_rows": [
            (make_row_key(f"a{n}"), None, payload, payload)
            for n, payload in enumerate(payloads)
        ]
        + [(rowkey, b"", None, b"{}") for rowkey in EDGE_CASE_ROW_KEYS],
        "session_labels": [
            ("ROBOT", True),
            ("V", True),
            ("V", False),
            ("C", None),
            ("never seen", True),
        ],
        "log_fields": [
            (-1, SYSLOG, "upper", "MESSAGE"),
            (10**9, SYSLOG, "message", "message"),
            (-2, API, "x", "a.b"),
        ],
        "scan_requests": [(10**9 + n, *scan) for n, scan in enumerate(scans)],
    }


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``output_dir``, appending the edge-case rows."""
    for name, rows in _edge_case_rows().items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([source_table, table(rows, source_table.schema)]),
            output_dir / f"{name}.parquet",
        )


def write_empty_tables(source_dir: Path, output_dir: Path) -> None:
    """Write empty tables to ``output_dir`` with the same schemas as those in ``source_dir``."""
    for name in _edge_case_rows():
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
