"""Round-trip tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import timestamp_seconds

from foldscan.llm.capture_index import (
    SORT_KEY,
    with_capture_history,
    build_capture_index,
    url_key,
)
from foldscan.llm.loser_tree import merge_runs
from foldscan.llm.queries import archived_captures
from foldscan.llm.warc import read_records, write_archives
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.comparison import row_multiset, collect_row_multiset
from tests.support.samples import create_df, write_file

PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "seconds": pa.int64(),
    }
)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for n_runs in range(20):
        runs = [
            sorted(rng.choices(range(30), k=rng.randrange(8))) for _ in range(n_runs)
        ]
        assert list(merge_runs(runs)) == sorted(sum(runs, []))
    assert list(map(type, merge_runs([[1.0], [1], [True]]))) == [float, int, bool]


@pytest.mark.parametrize(
    "url, key",
    [
        ("HTTPS://user@WWW.Example.com:443/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://[::1]/a?", "[::1])/a"),
        ("no url", "no url)/"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_duplicate_payloads_are_stored_once_under_max_page_id(spark, tmp_path):
    injection_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    long_html = generate_text(1, 100_000)
    pages = {
        1: (injection_html, 5),
        5: (injection_html, None),
        3: (injection_html, 5),
        None: (injection_html, 5),
    }
    pages |= {6: (None, 7), 7: ("", None), 0: (long_html, None)}
    urls = [
        "http://a.example/x\r\nWARC-Type: forged",
        None,
        "",
        "http://日本.example/\u2028",
    ]
    rows = [
        (page_id, urls[n % 4], html, 0)
        for n, (page_id, (html, _)) in enumerate(pages.items())
    ]
    write_file(tmp_path / "pages.parquet", rows + rows[:2], PAGE_SCHEMA)
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, (html, original_id) in pages.items()
    ]
    captures = archived_captures(spark, str(tmp_path))
    assert collect_row_multiset(captures, *captures.columns[:5]) == row_multiset(
        *expected, *expected[:2]
    )


def test_capture_history_is_globally_sorted_and_offsets_locate_records(spark, tmp_path):
    rng = random.Random(3)
    sites = ["hot.example"] * 10 + [f"www.site{n}.example" for n in range(20)]
    timestamps = rng.sample(range(10**9), 300)
    rows = [
        (n, f"http://{rng.choice(sites)}/", "x" * rng.randrange(6), ts)
        for n, ts in enumerate(timestamps)
    ]
    pages = with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA))
    archive_dir = tmp_path / "archives"
    write_archives(
        pages,
        str(archive_dir),
        timestamp_seconds("seconds"),
        min_shared_bytes=3,
        archive_bytes=9000,
    )
    files = list(archive_dir.glob("*.warc.gz"))
    assert (
        len(files) > 5
        and sum(
            gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files
        )
        == 300
    )

    captures = sorted(
        with_capture_history(
            build_capture_index(spark, str(archive_dir), range_captures=60)
        ).collect()
    )
    assert [row.ordinal for row in captures] == list(range(300))
    assert captures == sorted(
        captures, key=lambda row: [row[name] for name in SORT_KEY]
    )
    for row in captures:
        _, url, html, ts = rows[row.page_id]
        history = sorted((page[3], page[2]) for page in rows if page[1] == url)
        position = history.index((ts, html))
        assert (row.capture_number, row.n_captures) == (position + 1, len(history))
        assert row.changed == (html != history[position - 1][1] if position else None)
        (record,) = read_records(
            Path(urlparse(row.archive).path).read_bytes()[
                row.offset : row.offset + row.length
            ]
        )
        has_payload = len(html) < 3 or row.page_id == max(
            page[0] for page in rows if page[2] == html
        )
        expected = ("response", html.encode()) if has_payload else ("revisit", b"")
        assert (record.fields["warc-type"], record.http()[1]) == expected


def test_dates_are_utc_and_corrupt_archives_raise(spark, tmp_path):
    pages = create_df(
        spark,
        [(1, "http://a.example/", "<p>", 1772937000), (2, None, "", None)],
        PAGE_SCHEMA,
    ).coalesce(1)
    write_archives(pages, f"{tmp_path}/out", timestamp_seconds("seconds"))
    archive = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    dates = {record.fields["warc-date"] for record in read_records(archive)}
    assert dates == {"2026-03-08T02:30:00Z", "1970-01-01T00:00:00Z"}
    # These archives are corrupted on purpose.
    for corrupt_archive in (
        archive[:-1],
        archive[:30] + b"???" + archive[33:],
        gzip.compress(b"WARC/1.1\r\n\r\n"),
    ):
        with pytest.raises(ValueError, match="record"):
            list(read_records(corrupt_archive))


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(create_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/out")
    assert (
        with_capture_history(build_capture_index(spark, f"{tmp_path}/out")).collect()
        == []
    )
