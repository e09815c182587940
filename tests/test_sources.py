"""Tests for input validation and read behavior of term files, wide rows and key scans."""

import pyarrow as pa
import pytest

from foldscan.sources.event_store import read_cells, unpivot_rows
from foldscan.sources.files import resolve_format
from foldscan.sources.key_scan import KeyScan
from foldscan.sources.term_files import TermFiles, term_type
from tests.support.comparison import row_multiset, collect_row_multiset
from tests.support.samples import (
    CELL_SCHEMA,
    HTTP,
    SYSLOG,
    TERM_FILE_SCHEMA,
    make_cell,
    create_df,
    make_row_key,
    write_file,
)

ROW_KEY_SCHEMA = pa.schema({"rowkey": pa.string()})


@pytest.mark.parametrize(
    "path, expected",
    [
        ("/in/skill.avro", "skill"),
        ("a.b.avro", "a.b"),
        ("/in/skills/", "skills"),
        ("out/type=a%3Ab.c", "a:b.c"),
    ],
)
def test_term_type_is_derived_from_path(path, expected):
    assert term_type(path) == expected


@pytest.mark.parametrize("paths", [None, [], [None], [""], ["/no/such/skill.avro"]])
def test_missing_term_files_are_rejected(spark, paths):
    with pytest.raises(ValueError):
        TermFiles(spark, paths)


@pytest.mark.parametrize(
    "columns", [{"id": pa.string()}, {"id": pa.int64(), "term": pa.string()}]
)
def test_term_files_require_string_id_and_term_columns(spark, tmp_path, columns):
    path = write_file(tmp_path / "skill.parquet", [], pa.schema(columns))
    with pytest.raises(ValueError, match="needs a string column"):
        TermFiles(spark, [path])


def test_merges_term_files_across_all_formats(spark, tmp_path):
    formats = ["avro", "orc", "json", "parquet"]
    for fmt in formats:
        create_df(spark, [("1", " Jâva\t")] * 2, TERM_FILE_SCHEMA).write.save(
            f"{tmp_path}/{fmt}.{fmt}", resolve_format(fmt)
        )
    files = TermFiles(spark, [tmp_path / f"{fmt}.{fmt}" for fmt in formats])
    assert collect_row_multiset(files.merged()) == row_multiset(
        *[("1", " Jâva\t", fmt) for fmt in formats * 2]
    )


def test_preserves_file_order_and_reads_files_with_duplicate_names(spark, tmp_path):
    names = ["x/skill.parquet", "x/city.parquet", "y/skill.parquet"]
    files = TermFiles(
        spark,
        [
            write_file(tmp_path / name, [("1", name)], TERM_FILE_SCHEMA)
            for name in names
        ],
    )
    assert files.types == ["skill", "city"]
    assert [df.first().term for df in files.in_order()] == names
    assert collect_row_multiset(files.by_type()["skill"], "term") == row_multiset(
        (names[0],), (names[2],)
    )


def test_read_cells_accepts_cell_export_and_rejects_other_schemas(spark, tmp_path):
    cell = make_cell(make_row_key("a"), "{}")
    assert collect_row_multiset(
        read_cells(spark, write_file(tmp_path / "cells.parquet", [cell], CELL_SCHEMA))
    ) == row_multiset(cell)
    with pytest.raises(ValueError, match="'family'"):
        read_cells(spark, write_file(tmp_path / "keys.parquet", [], ROW_KEY_SCHEMA))


def test_unpivot_emits_one_cell_per_non_empty_column(spark):
    schema = pa.schema(
        {"rowkey": pa.binary(), HTTP: pa.string(), "p_syslog_json_1": pa.binary()}
    )
    wide_df = create_df(
        spark, [(b"both", "h", b"s"), (b"one", "", b" "), (b"none", None, b"")], schema
    )
    assert collect_row_multiset(unpivot_rows(wide_df, [HTTP, SYSLOG])) == row_multiset(
        ("both", HTTP, b"h"), ("both", SYSLOG, b"s"), ("one", SYSLOG, b" ")
    )
    with pytest.raises(ValueError, match="p_api_access_json_1"):
        unpivot_rows(wide_df)


@pytest.mark.parametrize(
    "arguments",
    [
        ("x", "9", "a-b"),
        ("-1", "10", "a-b"),
        ("9", "10", "a-b"),
        (20, 10, "a-b"),
        (1, 2, " , "),
        (1, 2, None),
    ],
)
def test_invalid_scan_arguments_are_rejected(arguments):
    with pytest.raises(ValueError):
        KeyScan.of(*arguments)


def test_each_prefix_is_scanned_once_per_salt():
    scan = KeyScan.of(10, 20, "a-b, a-b,,c-d ")
    assert scan.prefixes == ("a-b", "c-d")
    assert len(set(scan.ranges())) == len(scan.ranges()) == 20


def test_scan_is_start_inclusive_and_end_exclusive(spark):
    included_keys = [
        make_row_key("a", 10),
        make_row_key("a", 19, salt=9),
        make_row_key("a", "15x"),
        make_row_key("a", 15, prefix="it's-odd\\"),
    ]
    excluded_keys = [
        make_row_key("a", 20),
        make_row_key("a", "09"),
        make_row_key("a", 15, salt="x"),
        make_row_key("a", 15, prefix="front-httpdx"),
    ]
    df = create_df(
        spark, [(rowkey,) for rowkey in included_keys + excluded_keys], ROW_KEY_SCHEMA
    )
    scan = KeyScan.of(10, 20, ["front-httpd", "it's-odd\\"])
    assert collect_row_multiset(scan.select(df)) == row_multiset(*zip(included_keys))
    assert scan.select(
        df.withColumn("rowkey", df.rowkey.cast("binary"))
    ).count() == len(included_keys)
    assert collect_row_multiset(
        KeyScan.of(10, 20, "front-httpd", salts="x").select(df)
    ) == row_multiset((excluded_keys[2],))


def test_scan_with_many_and_nested_prefixes_matches_brute_force(spark):
    prefixes = ["a", "a-15", "a-15-b", "a-3", "a!", *[f"p-{n}" for n in range(20)]]
    scan = KeyScan.of(10, 20, prefixes[:-5], salts="012")
    keys = [
        make_row_key("x", time, prefix=prefix, salt=salt)
        for salt in "0123"
        for prefix in prefixes
        for time in (10, 19, 20)
    ]
    expected = [
        (rowkey,)
        for rowkey in keys
        if any(low <= rowkey < high for low, high in scan.ranges())
    ]
    assert collect_row_multiset(
        scan.select(create_df(spark, zip(keys), ROW_KEY_SCHEMA))
    ) == row_multiset(*expected)
