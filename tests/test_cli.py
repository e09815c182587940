"""End-to-end CLI tests covering argument parsing, output files and exit codes."""

import json
import shlex

import pytest

from foldscan.cli import BAD_INPUT, UNBALANCED, main
from foldscan.logs.event_archive import EventArchive
from tests.support.comparison import (
    row_multiset,
    get_data_file_mtimes,
    collect_row_multiset,
)
from tests.support.samples import (
    CELL_SCHEMA,
    EDIT_SCHEMA,
    HTTP,
    MONDAY_MS,
    TERM_FILE_SCHEMA,
    make_cell,
    make_edit,
    make_syslog_payload,
    make_row_key,
    make_http_payload,
    write_file,
)

SCAN_ARGS = f"{MONDAY_MS} {MONDAY_MS + 1} front-httpd"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with a directory of sample inputs."""
    cells = [
        make_cell(make_row_key("a"), make_syslog_payload(severity=2)),
        make_cell(make_row_key("b"), make_http_payload(session="S", status=500), HTTP),
        make_cell(make_row_key("c", host="web-1"), make_syslog_payload()),
    ]
    write_file(tmp_path / "cells/0.parquet", cells, CELL_SCHEMA)
    write_file(
        tmp_path / "edits/0.parquet",
        [make_edit(1, 0, "3", "go"), make_edit(2, 0, "3", "Rust")],
        EDIT_SCHEMA,
    )
    write_file(
        tmp_path / "skills.parquet", [("1", "Go"), ("2", "go")], TERM_FILE_SCHEMA
    )
    return lambda line: main(shlex.split(line.replace("@", str(tmp_path))))


@pytest.mark.parametrize(
    "target", ["--index @/out --format json", "--connector json --option path=@/out"]
)
def test_criteria_publishes_to_table_or_connector(spark, run, tmp_path, target):
    assert run(f"criteria {target} @/skills.parquet") == 0
    assert collect_row_multiset(
        spark.read.json(f"{tmp_path}/out"), "origin", "preferred"
    ) == row_multiset(("Go", True), ("go", False))


def test_update_index_writes_changed_documents(spark, run, tmp_path):
    line = "update-index --edits @/edits --index @/index --shards 1 --changes @/out @/skills.parquet"
    assert run(line) == 0
    changes = collect_row_multiset(
        spark.read.json(f"{tmp_path}/out"), "origin", "action", "preferred"
    )
    assert changes == row_multiset(
        ("Go", "update", False), ("go", "update", True), ("Rust", "insert", True)
    )
    assert run(line) == BAD_INPUT


def test_migrate_reports_counts_and_feeds_downstream_commands(
    spark, run, tmp_path, capsys
):
    assert (
        run(f"migrate --store @/cells --quarantine @/held @/archive {SCAN_ARGS}") == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "archived": 2,
        "skipped": {"bad_rowkey": 1},
    }
    assert (
        run(
            "load-access --quarantine @/misfits @/archive @/typed 2026-01-05 2026-01-05"
        )
        == 0
    )
    assert collect_row_multiset(
        spark.read.parquet(f"{tmp_path}/typed"), "status"
    ) == row_multiset((500,))
    assert run("replay-rejects --quarantine @/held @/events") == 0
    assert collect_row_multiset(
        EventArchive(spark, f"{tmp_path}/events").read(), "host"
    ) == row_multiset(("web-1",))


@pytest.mark.parametrize(
    "line",
    [
        "migrate --store @/cells @/out 1 2",
        f"migrate --store @/cells @/out {SCAN_ARGS} more",
    ],
)
def test_migrate_requires_exactly_four_positional_arguments(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == BAD_INPUT


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("migrate --store @/cells @/out monday 2 a-b", "epoch milliseconds"),
        ("migrate --store @/cells @/out 1 2 ' , '", "at least one prefix"),
        (
            "catch-up --store @/skills.parquet @/out",
            "needs a string or binary column 'rowkey'",
        ),
        ("criteria --index @/out @/absent.avro", "no such file"),
    ],
)
def test_invalid_input_reports_error_and_writes_nothing(
    run, tmp_path, capsys, line, complaint
):
    assert run(line) == BAD_INPUT
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_migrate_checked_fails_on_unexpected_archive_row(run, tmp_path):
    extra_partition = (
        tmp_path
        / "out/archive/h_type=syslog/h_version=1/h_year=2020/h_yearmonthday=2020-01-01"
    )
    extra_partition.mkdir(parents=True)
    (extra_partition / "part-stray.txt").write_text("x\t1\t1\t1\tstray\n")
    assert run("migrate-checked --store @/cells @/out") == UNBALANCED


@pytest.mark.parametrize(
    "line",
    [
        f"migrate --connector parquet --option path=@/cells --log syslog @/out {SCAN_ARGS}",
        "migrate-dates --store @/cells @/out",
        "catch-up --store @/cells @/out",
        "take-over --store @/cells --report @/report @/out",
        "update-index --edits @/edits --index @/index --bulk @/out @/skills.parquet",
        "compact-store --store @/cells @/out",
        "merge-edits --edits @/edits --output @/out --quarantine @/held @/skills.parquet",
        "stream-cells archive @/cells @/out",
        "stream-edits tagged @/edits @/out @/skills.parquet",
    ],
)
def test_command_writes_output(run, tmp_path, line):
    assert run(line) == 0
    assert get_data_file_mtimes(tmp_path / "out")


def test_plans_are_listed_and_run_by_name(run, awkward_tables, capsys):
    with pytest.raises(SystemExit):
        run("plan --help")
    assert "salt_balance" in capsys.readouterr().out
    assert run(f"plan salt_balance {awkward_tables}") == 0
    assert "front-httpd" in capsys.readouterr().out
