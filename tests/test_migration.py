"""Tests for migrations to the tab-separated archive. All payloads are synthetic except the acceptance example."""

import datetime
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from foldscan.logs import reconciliation, registry
from foldscan.logs.events import find_rejects
from foldscan.logs.exports import export_redacted
from foldscan.logs.formats import (
    API_ACCESS,
    ARCHIVED_FORMATS,
    HandledFormat,
    PathFormat,
    python_handler,
)
from foldscan.logs.migration import Migration, MigrationReport
from foldscan.logs.plain_archive import PlainArchive, repair_archive
from foldscan.logs.quarantine import Quarantine
from foldscan.logs.resumable import ResumableMigration
from foldscan.logs.text_archive import (
    TextArchive,
    load_access_table,
    summarize_partitions,
)
from tests.support.comparison import (
    row_multiset,
    get_data_file_mtimes,
    collect_row_multiset,
)
from tests.support.samples import (
    API,
    CELL_SCHEMA,
    DAY_MS,
    HTTP,
    MONDAY_MS,
    SYSLOG,
    make_cell,
    make_syslog_payload,
    create_df,
    make_row_key,
    make_http_payload,
)

MONDAY_RANGE_MS = (MONDAY_MS, MONDAY_MS + DAY_MS)

# The acceptance example, copied verbatim: one request and its expected output line.
AGENT = "Mozilla/5.0 (Windows NT 5.1) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/27.0.1453.94 Safari/537.36"
ACCESS_DOCUMENT = {
    "id": "-",
    "timestamp": "2020-01-01T00:00:00+0100",
    "request": {
        "method": "GET",
        "path": "/foo",
        "query": "?ts=1369824779796",
        "protocol": "HTTP/1.1",
        "headers": {
            "Referer": "http://www.boo.com/fr/company",
            "User-Agent": AGENT,
            "X-Forwarded-For": "196.217.151.196, 93.184.214.111, 46.22.78.50",
            "Cookie": {
                "JSESSIONID": "53059F00AF23EDB8BD3FE4C4119BC919",
                "rememberMe": "0031bysgg6zayraw",
            },
        },
    },
    "response": {
        "status": "200",
        "duration": "4157",
        "size": "26",
        "Content-Type": "text/plain",
    },
}
ACCESS_LINE = (
    f"573df45f\t1365783845643\t-\t/foo\t?ts=1369824779796\tHTTP/1.1\thttp://www.boo.com/fr/company\t{AGENT}\t"
    "196.217.151.196, 93.184.214.111, 46.22.78.50\t53059F00AF23EDB8BD3FE4C4119BC919\t0031bysgg6zayraw\t"
    "200\t4157\t26\ttext/plain"
)


def read_lines_by_folder(output_dir: Path) -> dict[str, list[str]]:
    """Return the sorted lines of each partition folder, read without Spark."""
    folders = {file.parent for file in output_dir.glob("[!_]*/**/part-*")}
    return {
        str(folder.relative_to(output_dir)): sorted(
            line
            for file in folder.glob("part-*")
            for line in file.read_text().splitlines()
        )
        for folder in folders
    }


def read_last_fields(output_dir: Path) -> list[str]:
    return sorted(
        line.split("\t")[-1]
        for lines in read_lines_by_folder(output_dir).values()
        for line in lines
    )


def test_migration_partitions_by_format_and_is_idempotent(spark, tmp_path):
    cells = [
        make_cell("1-pool-apache-1365783845643-myhost-573df45f", ACCESS_DOCUMENT, HTTP),
        make_cell(
            "1-pool-unknown-1365783845643-myhost-573df45c",
            make_syslog_payload("boo", "1"),
            SYSLOG,
        ),
    ]
    migration = Migration(create_df(spark, cells, CELL_SCHEMA))
    for _ in range(2):
        report = migration.run(
            str(tmp_path), "1365783845642", "1365783845644", "pool-apache,pool-unknown"
        )
        assert report == MigrationReport(archived=2, skipped={})
        assert read_lines_by_folder(tmp_path) == {
            "h_type=http_access/h_version=1/h_year=2013/h_yearmonthday=2013-04-12": [
                ACCESS_LINE
            ],
            "h_type=syslog/h_version=1/h_year=2013/h_yearmonthday=2013-04-12": [
                "573df45c\t1365783845643\t1\t1\tboo"
            ],
        }


def test_scans_upsert_events_into_shared_date_partition(spark, tmp_path):
    (tmp_path / "_notes").write_text("not the job's")
    cells = [
        make_cell(make_row_key("a"), make_syslog_payload("old")),
        make_cell(
            make_row_key("b", prefix="back-daemon"), make_syslog_payload("other")
        ),
    ]
    for prefix in ("front-httpd", "back-daemon"):
        Migration(create_df(spark, cells, CELL_SCHEMA)).run(
            str(tmp_path), *MONDAY_RANGE_MS, prefix
        )
    cells.append(
        make_cell(
            make_row_key("a"), make_syslog_payload("amended"), cell_ts=MONDAY_MS + 1
        )
    )
    Migration(create_df(spark, cells, CELL_SCHEMA)).run(
        str(tmp_path), *MONDAY_RANGE_MS, "front-httpd"
    )
    assert read_last_fields(tmp_path) == ["amended", "other"]
    assert (tmp_path / "_notes").exists()


@pytest.mark.parametrize(
    "scans",
    [
        ["front-httpd", "back-daemon"],
        ["back-daemon", "front-httpd,back-daemon", "back-daemon"],
    ],
)
def test_events_with_same_id_and_timestamp_are_preserved_in_any_scan_order(
    spark, tmp_path, scans
):
    cells = [
        make_cell(make_row_key("a", prefix=prefix), make_syslog_payload("twin"))
        for prefix in ("front-httpd", "back-daemon")
    ]
    for prefixes in scans:
        Migration(create_df(spark, cells, CELL_SCHEMA)).run(
            str(tmp_path), *MONDAY_RANGE_MS, prefixes
        )
    assert read_last_fields(tmp_path) == ["twin", "twin"]


def test_rerun_deletes_only_events_with_cleared_payloads(spark, tmp_path):
    cleared_keys = [
        make_row_key("a"),
        make_row_key("alone on its date", MONDAY_MS + DAY_MS),
    ]
    retained_keys = [
        make_row_key("b"),
        make_row_key("a", prefix="back-daemon"),
        make_row_key("later", MONDAY_MS + 2 * DAY_MS),
    ]
    cells = [
        make_cell(
            rowkey,
            make_syslog_payload("blanked" if rowkey in cleared_keys else "stays"),
            cell_ts=1,
        )
        for rowkey in cleared_keys + retained_keys
    ]
    Migration(create_df(spark, cells, CELL_SCHEMA)).run_all(str(tmp_path))
    cells = cells[:3] + [make_cell(rowkey, "", cell_ts=2) for rowkey in cleared_keys]
    Migration(create_df(spark, cells, CELL_SCHEMA)).run(
        str(tmp_path), MONDAY_MS, MONDAY_MS + 2 * DAY_MS, "front-httpd"
    )
    assert (
        read_last_fields(tmp_path) == ["stays"] * 3
        and len(read_lines_by_folder(tmp_path)) == 2
    )


def test_scan_rejects_existing_partition_without_row_keys(spark, tmp_path):
    folder = (
        tmp_path / "h_type=syslog/h_version=1/h_year=2026/h_yearmonthday=2026-01-05"
    )
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text("x\t1\t1\t1\tforeign\n")
    with pytest.raises(ValueError, match="no row keys"):
        Migration(
            create_df(
                spark,
                [make_cell(make_row_key("a"), make_syslog_payload())],
                CELL_SCHEMA,
            )
        ).run(str(tmp_path), *MONDAY_RANGE_MS, "front-httpd")
    assert read_last_fields(tmp_path) == ["foreign"]


def test_scan_supports_binary_key_columns(spark, tmp_path):
    cells_df = create_df(
        spark,
        [
            make_cell(make_row_key("é"), make_syslog_payload("in range")),
            make_cell(make_row_key("b", prefix="back-daemon"), make_syslog_payload()),
        ],
        CELL_SCHEMA,
    )
    binary_df = cells_df.withColumns(
        {name: col(name).cast("binary") for name in ("rowkey", "family", "qualifier")}
    )
    Migration(binary_df).run(str(tmp_path), *MONDAY_RANGE_MS, "front-httpd")
    assert list(read_lines_by_folder(tmp_path).values()) == [
        [f"é\t{MONDAY_MS}\t1\t6\tin range"]
    ]


def test_repair_rewrites_only_mismatched_partitions(spark, tmp_path):
    def make_line(day: int) -> str:
        return f"a\t{MONDAY_MS + day * DAY_MS}\t1\t6\tok"

    unchanged_partitions = {
        "syslog/1/2026/2026-01-05": [make_line(0)],
        "mail/1/2026/2026-01-05": ["another format"],
    }
    mismatched_partitions = {
        "syslog/1/2026/2026-01-06": [make_line(1), "stale"],
        "syslog/1/2026/2026-01-07": [make_line(2)],
    }
    for folder, lines in (unchanged_partitions | mismatched_partitions).items():
        (tmp_path / "old" / folder).mkdir(parents=True)
        (tmp_path / "old" / folder / "part-00000").write_text("\n".join(lines) + "\n")
    cells = [
        make_cell(
            make_row_key("a", MONDAY_MS + day * DAY_MS, salt=salt),
            make_syslog_payload(),
        )
        for day, salt in [(0, 1), (1, 1), (1, 2)]
    ]
    archive = PlainArchive(spark, f"{tmp_path}/old")
    cells_df = create_df(spark, cells, CELL_SCHEMA)
    mtimes_before = get_data_file_mtimes(tmp_path)

    counts = collect_row_multiset(
        repair_archive(archive, cells_df, f"{tmp_path}/first").drop("folder")
    )
    assert counts == row_multiset((1, 0, 0, 1), (1, 1, 1, 2), (0, 0, 1, 0))
    assert read_lines_by_folder(tmp_path / "old") == unchanged_partitions | {
        "syslog/1/2026/2026-01-06": [make_line(1)] * 2
    }
    assert len(mtimes_before.items() & get_data_file_mtimes(tmp_path).items()) == len(
        unchanged_partitions
    )
    report_rows = collect_row_multiset(
        spark.read.json(f"{tmp_path}/first"), "line", "n_stale"
    )
    assert report_rows == row_multiset(
        (make_line(1), 0), ("stale", 1), (make_line(2), 1)
    )
    assert (
        repair_archive(archive, cells_df, f"{tmp_path}/second")
        .filter("n_missing + n_stale > 0")
        .isEmpty()
    )


def test_repair_report_scans_only_mismatched_lines(
    spark, tmp_path, capsys, monkeypatch, explained_writes
):
    archive = PlainArchive(spark, f"{tmp_path}/old")
    cells = [
        make_cell(make_row_key(event_id), make_syslog_payload()) for event_id in "abc"
    ]
    repair_archive(
        archive, create_df(spark, cells[:2], CELL_SCHEMA), f"{tmp_path}/first"
    )
    cells_df = create_df(spark, cells, CELL_SCHEMA)
    capsys.readouterr()
    with monkeypatch.context() as patch:
        patch.setattr(
            type(cells_df),
            "collect",
            lambda _: pytest.fail("the differing folders need no pass of their own"),
        )
        summary_df = repair_archive(archive, cells_df, f"{tmp_path}/second")
    report_filters, _ = re.findall(
        r"FileScan parquet .*n_missing.*PartitionFilters: (\[.*?\])",
        capsys.readouterr().out,
    )
    assert "differs" in report_filters
    assert collect_row_multiset(summary_df.drop("folder")) == row_multiset((2, 1, 0, 3))
    assert spark.read.json(f"{tmp_path}/second").columns == [
        "folder",
        "line",
        "n_missing",
        "n_stale",
    ]


def test_plain_archive_reads_only_date_partitions_without_regexp_extract(
    spark, tmp_path, capsys
):
    date_folder = "/syslog/1/2026/2026-01-05"
    for folder in (
        date_folder,
        f"{date_folder}/deeper",
        f"{date_folder}x",
        "/syslog/1",
        "/syslog/1/2026",
        "/syslog/1/old/2026-01-05",
    ):
        Path(f"{tmp_path}{folder}").mkdir(parents=True, exist_ok=True)
        Path(f"{tmp_path}{folder}/part-00000").write_text("a\n\na\n")
    lines_df = PlainArchive(spark, str(tmp_path)).read()
    assert collect_row_multiset(lines_df) == row_multiset(
        (date_folder, "a"), (date_folder, ""), (date_folder, "a")
    )
    lines_df.explain()
    assert "regexp_extract" not in capsys.readouterr().out


def test_repair_handles_nulls_duplicates_and_empty_source_or_archive(spark, tmp_path):
    def repair_and_collect_counts(cells: list[tuple], report_name: str):
        summary_df = repair_archive(
            PlainArchive(spark, f"{tmp_path}/old"),
            create_df(spark, cells, CELL_SCHEMA),
            f"{tmp_path}/{report_name}",
        )
        return collect_row_multiset(summary_df.drop("folder"))

    valid_cell = make_cell(make_row_key("a"), make_syslog_payload())
    edge_case_cells = [
        valid_cell,
        valid_cell,
        (None, *valid_cell[1:]),
        (*make_cell(make_row_key("b"), make_syslog_payload())[:-1], None),
    ]
    assert repair_and_collect_counts([], "nothing") == row_multiset()
    assert repair_and_collect_counts(edge_case_cells, "filled") == row_multiset(
        (0, 1, 0, 1)
    )
    assert repair_and_collect_counts(edge_case_cells, "matching") == row_multiset(
        (1, 0, 0, 1)
    )
    assert repair_and_collect_counts([], "emptied") == row_multiset((0, 0, 1, 0))


def test_malformed_cells_are_reported_and_quarantined_with_raw_payload(
    spark, tmp_path, caplog
):
    cells = [
        make_cell(make_row_key("good"), make_syslog_payload()),
        make_cell(make_row_key("blank"), ""),
        make_cell(make_row_key("broken"), make_syslog_payload("superseded"), cell_ts=1),
        make_cell(make_row_key("broken"), b"\xff{", cell_ts=2),
        make_cell(make_row_key("x", host="web-1"), "{}"),
        make_cell(make_row_key("y", f"{MONDAY_MS}z"), "{}"),
    ]
    migration = Migration(
        create_df(spark, cells * 2, CELL_SCHEMA), quarantine=f"{tmp_path}/held"
    )
    report = migration.run(f"{tmp_path}/out", *MONDAY_RANGE_MS, "front-httpd")
    assert report == MigrationReport(
        1, {"bad_rowkey": 1, "bad_timestamp": 1, "bad_json": 1}
    )
    assert "bad_json" in caplog.text
    quarantined_rows = collect_row_multiset(
        Quarantine(spark, f"{tmp_path}/held").read(), "reason", "payload"
    )
    assert quarantined_rows == row_multiset(
        ("bad_json", b"\xff{"), ("bad_rowkey", b"{}"), ("bad_timestamp", b"{}")
    )


def test_reject_reason_is_first_failed_validation(spark):
    expected_reasons = {
        ("1-front-httpd-12-web-", "p-syslog"): "bad_rowkey",
        ("1-front-httpd-12-a", SYSLOG): "bad_rowkey",
        (make_row_key("a", "12a"), "p-syslog-json"): "bad_qualifier",
        (make_row_key("a", "12a"), API): "unregistered_type",
        (make_row_key("a", "12a"), "p-syslog-json-x"): "bad_timestamp",
        (make_row_key("a"), "p-syslog-json-x"): "bad_version",
        (make_row_key("a"), "p-syslog-json-2"): "unscanned_column",
        (make_row_key("a"), SYSLOG): "bad_json",
    }
    cells_df = create_df(
        spark,
        [
            make_cell(rowkey, "{'id':'x'}", qualifier)
            for rowkey, qualifier in expected_reasons
        ],
        CELL_SCHEMA,
    )
    assert {
        (row.rowkey, row.qualifier): row.reason
        for row in find_rejects(cells_df).collect()
    } == expected_reasons


def test_scan_without_valid_events_reports_skipped_counts(spark, tmp_path):
    report = Migration(
        create_df(spark, [make_cell(make_row_key("a"), "{")], CELL_SCHEMA)
    ).run(str(tmp_path), *MONDAY_RANGE_MS, "front-httpd")
    assert report == MigrationReport(0, {"bad_json": 1})
    assert TextArchive(spark, str(tmp_path)).read().isEmpty()


@pytest.mark.parametrize("missing", ["rowkey", "payload", "qualifier"])
def test_missing_required_column_raises(spark, tmp_path, missing):
    with pytest.raises(ValueError, match="needs a"):
        Migration(create_df(spark, [], CELL_SCHEMA).drop(missing)).run(
            f"{tmp_path}/out", *MONDAY_RANGE_MS, "front-httpd"
        )
    assert not (tmp_path / "out").exists()


def test_date_partitions_use_configured_time_zone(spark, tmp_path):
    Migration(
        create_df(
            spark,
            [make_cell(make_row_key("a", 1767225599999), make_syslog_payload())],
            CELL_SCHEMA,
        ),
        zone="Asia/Tokyo",
    ).run_all(str(tmp_path))
    assert list(read_lines_by_folder(tmp_path)) == [
        "h_type=syslog/h_version=1/h_year=2026/h_yearmonthday=2026-01-01"
    ]


def test_custom_formats_migrate_alongside_builtin_formats(spark, tmp_path):
    def parse_job(document: dict) -> tuple:
        return document["name"].upper(), len(document["steps"])

    mail_format = PathFormat.of("p-mail-json-2", {"recipient": "envelope.to"})
    job_format = HandledFormat(
        "p-job-json-1",
        ("name", "n_steps"),
        python_handler(parse_job, "name string, n_steps int"),
    )
    cells = [
        make_cell(make_row_key("a"), make_syslog_payload()),
        make_cell(
            make_row_key("b"), {"envelope": {"to": "nobody"}}, mail_format.qualifier
        ),
        make_cell(
            make_row_key("c"), {"name": "sweep", "steps": [1, 2]}, job_format.qualifier
        ),
        make_cell(
            make_row_key("d"), {"method": "GET", "status": 200, "cached": True}, API
        ),
        *[
            make_cell(make_row_key(f"e{index}"), invalid_payload, job_format.qualifier)
            for index, invalid_payload in enumerate(
                [{"name": "no steps"}, {"name": 1}, "[]"]
            )
        ],
    ]
    report = Migration(
        create_df(spark, cells, CELL_SCHEMA),
        [*ARCHIVED_FORMATS, API_ACCESS, mail_format, job_format],
    ).run_all(str(tmp_path))
    assert report == MigrationReport(4, {"bad_json": 3})
    assert collect_row_multiset(
        TextArchive(spark, str(tmp_path)).read(), "h_type", "h_version", "line"
    ) == row_multiset(
        ("syslog", 1, f"a\t{MONDAY_MS}\t1\t6\tok"),
        ("mail", 2, f"b\t{MONDAY_MS}\tnobody"),
        ("job", 1, f"c\t{MONDAY_MS}\tSWEEP\t2"),
        ("api_access", 1, f"d\t{MONDAY_MS}\t\tGET\t\t200\t\ttrue\t"),
    )


def test_interrupted_migration_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    timestamps = [MONDAY_MS + day * DAY_MS for day in range(4)]
    cells_df = create_df(
        spark,
        [
            make_cell(make_row_key("a", timestamp), make_syslog_payload(f"day {day}"))
            for day, timestamp in enumerate(timestamps)
        ]
        * 2,
        CELL_SCHEMA,
    )
    interrupted = ResumableMigration(cells_df, str(tmp_path))
    assert interrupted.run(max_dates=1) == ["2026-01-05"]
    first_run_mtimes = get_data_file_mtimes(tmp_path)
    interrupted.archive.replace(
        interrupted.lines_of(["2026-01-06"]).withColumn("line", lit("torn"))
    )

    resumed = ResumableMigration(cells_df, str(tmp_path))
    assert resumed.run(dates_per_step=2) == ["2026-01-06", "2026-01-07", "2026-01-08"]
    assert read_last_fields(tmp_path) == ["day 0", "day 1", "day 2", "day 3"]
    assert collect_row_multiset(
        summarize_partitions(resumed.archive), "n_lines", "first_ms"
    ) == row_multiset(*[(1, timestamp) for timestamp in timestamps])
    final_mtimes = get_data_file_mtimes(tmp_path)
    assert first_run_mtimes.items() <= final_mtimes.items()
    assert resumed.run() == []
    assert get_data_file_mtimes(tmp_path) == final_mtimes


def test_registry_defines_formats_and_field_order_and_reports_unregistered_qualifiers(
    spark, tmp_path, caplog
):
    string_columns = dict.fromkeys(
        ["qualifier", "field_name", "field_path"], pa.string()
    )
    schema = pa.schema({"field_id": pa.int64(), **string_columns})
    fields = [
        (10, "p-new-json-1", "b", "b.c"),
        (9, "p-new-json-1", "a", "a"),
        (1, "p-unused-json-1", "a", "a"),
    ]
    cells = [
        make_cell(make_row_key("a"), {"a": 1, "b": {"c": "x\ty"}}, "p-new-json-1"),
        make_cell(make_row_key("b"), make_syslog_payload()),
    ]
    registry.migrate_registered(
        create_df(spark, cells, CELL_SCHEMA),
        create_df(spark, fields, schema),
        str(tmp_path),
    )
    assert collect_row_multiset(
        registry.read_registered(spark, str(tmp_path)), "line"
    ) == row_multiset((f"a\t{MONDAY_MS}\t1\tx y",))
    assert collect_row_multiset(
        registry.unregistered_qualifiers(spark, str(tmp_path))
    ) == row_multiset((SYSLOG, 1))
    assert "1 stored qualifiers are not registered" in caplog.text


def test_reconciliation_fails_when_line_is_missing(spark, tmp_path):
    cells = [
        make_cell(make_row_key("a"), make_syslog_payload()),
        make_cell(make_row_key("b"), make_syslog_payload()),
    ]
    Migration(create_df(spark, cells[:1], CELL_SCHEMA)).run_all(f"{tmp_path}/archive")
    archive = TextArchive(spark, f"{tmp_path}/archive")
    quarantine = Quarantine(spark, f"{tmp_path}/held")
    report_df = reconciliation.build_reconciliation_report(
        create_df(spark, cells, CELL_SCHEMA), archive, quarantine
    )
    with pytest.raises(reconciliation.ReconciliationError):
        reconciliation.write_and_validate_report(report_df, f"{tmp_path}/report")
    assert collect_row_multiset(
        spark.read.json(f"{tmp_path}/report"), "n_rows", "n_archived", "balanced"
    ) == row_multiset((2, 1, False))


def test_full_rerun_reconciles_after_cells_are_fixed_or_corrupted(spark, tmp_path):
    initial_cells = [
        make_cell(make_row_key("a"), "{", cell_ts=1),
        make_cell(make_row_key("b"), "{", cell_ts=1),
        make_cell(make_row_key("c"), make_syslog_payload(), cell_ts=1),
    ]
    updated_cells = [
        make_cell(make_row_key("a"), make_syslog_payload("fixed"), cell_ts=2),
        make_cell(make_row_key("b"), "", cell_ts=2),
        make_cell(make_row_key("c"), "[", cell_ts=2),
    ]
    for cells in (initial_cells, initial_cells + updated_cells):
        reconciliation.migrate_and_reconcile(
            create_df(spark, cells, CELL_SCHEMA), str(tmp_path)
        )
    assert read_last_fields(tmp_path / "archive") == ["fixed"]
    assert collect_row_multiset(
        Quarantine(spark, f"{tmp_path}/quarantine").read(), "payload"
    ) == row_multiset((b"[",))


def test_full_rerun_reconciles_after_date_partition_becomes_empty(spark, tmp_path):
    initial_cells = [
        make_cell(make_row_key("a"), make_syslog_payload(), cell_ts=1),
        make_cell(make_row_key("b", MONDAY_MS + DAY_MS), make_syslog_payload("stays")),
    ]
    for cells in (
        initial_cells,
        [*initial_cells, make_cell(make_row_key("a"), "{", cell_ts=2)],
    ):
        reconciliation.migrate_and_reconcile(
            create_df(spark, cells, CELL_SCHEMA), str(tmp_path)
        )
    assert read_last_fields(tmp_path / "archive") == ["stays"]


def test_source_read_count_is_independent_of_step_count(spark, tmp_path):
    def count_rows_read(dates_per_step: int) -> int:
        rows_read = spark.sparkContext.accumulator(0)

        def count_batch_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        cells_df = create_df(
            spark,
            [
                make_cell(
                    make_row_key("a", MONDAY_MS + day * DAY_MS), make_syslog_payload()
                )
                for day in range(3)
            ],
            CELL_SCHEMA,
        )
        ResumableMigration(
            cells_df.mapInArrow(count_batch_rows, cells_df.schema),
            f"{tmp_path}/{dates_per_step}",
        ).run(dates_per_step)
        return rows_read.value

    assert count_rows_read(1) == count_rows_read(3)


def test_typed_table_excludes_lines_with_wrong_field_count(spark, tmp_path):
    archive = TextArchive(spark, f"{tmp_path}/archive")
    monday = datetime.date(2026, 1, 5)
    Migration(
        create_df(
            spark,
            [make_cell(make_row_key("a"), make_http_payload('/"a\\\tb '), HTTP)],
            CELL_SCHEMA,
        )
    ).run_all(archive.path)
    next(tmp_path.rglob("part-*.txt")).with_name("part-torn.txt").write_text(
        "too\tshort\n"
    )
    access_df = load_access_table(
        archive, monday, monday, f"{tmp_path}/table", f"{tmp_path}/misfits"
    )
    assert collect_row_multiset(
        access_df, "event_date", "path", "user_agent", "status"
    ) == row_multiset((monday, '/"a\\ b ', None, 200))
    assert read_last_fields(tmp_path / "misfits") == ["short"]


def test_export_redacts_cookies_query_strings_and_ip_addresses(spark, tmp_path):
    sensitive_fields = {
        "session": "made-up-session",
        "token": "made-up-token",
        "query": "?q=private",
        "forwarded": "192.0.2.77",
    }
    cells = [
        make_cell(
            make_row_key("a", MONDAY_MS + day * DAY_MS),
            make_http_payload(**sensitive_fields),
            HTTP,
        )
        for day in range(2)
    ]
    export_redacted(
        create_df(spark, cells, CELL_SCHEMA), str(tmp_path), secret="made-up:"
    )
    exported_rows = spark.read.parquet(str(tmp_path)).collect()
    assert not [
        value for value in sensitive_fields.values() if value in str(exported_rows)
    ]
    assert len({row.event_date for row in exported_rows}) == 2
    assert (
        len(
            {
                (row.session_hash, row.token_hash, row.client_net)
                for row in exported_rows
            }
        )
        == 1
    )
