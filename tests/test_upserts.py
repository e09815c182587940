"""Tests for keyed tables and the event archive. The malformed payloads are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull

from foldscan.logs.event_archive import EventArchive, recover_hyphenated_hosts
from foldscan.logs.quarantine import Quarantine
from foldscan.sinks.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from foldscan.storage import ProgressMarkers
from tests.support.comparison import (
    row_multiset,
    get_data_file_mtimes,
    collect_row_multiset,
)
from tests.support.samples import (
    CELL_SCHEMA,
    DAY_MS,
    MONDAY_MS,
    make_cell,
    make_syslog_payload,
    create_df,
    make_row_key,
    create_integer_df,
)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, value bigint, folder bigint",
        ("id",),
        ("folder",),
    )


def changes(spark, *rows):
    """Build a DataFrame of changes to the test table, marking rows with a null value as tombstones."""
    return create_integer_df(spark, rows, "id", "value", "folder").withColumn(
        TOMBSTONE_COLUMN, isnull("value")
    )


def test_merge_upserts_and_deletes_including_last_row_in_partition(spark, table):
    assert table.read().isEmpty()
    table.merge(changes(spark, (1, 10, 1), (2, 20, 1), (3, 30, 2)))
    for _ in range(2):
        table.merge(changes(spark, (2, 21, 1), (3, None, 2), (4, 40, 3)))
        assert collect_row_multiset(table.read()) == row_multiset(
            (1, 10, 1), (2, 21, 1), (4, 40, 3)
        )


def count_parquet_rows(base_dir, files) -> int:
    return sum(pq.read_metadata(base_dir / path).num_rows for path in files)


def test_merge_writes_only_changed_rows(spark, table, tmp_path):
    table.merge(changes(spark, *[(n, n, n % 4) for n in range(1000)]))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    table.merge(changes(spark, *[(n, n % 2 or None, n % 4) for n in range(995, 1005)]))
    assert initial_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    assert (
        count_parquet_rows(
            tmp_path, get_data_file_mtimes(tmp_path).keys() - initial_mtimes.keys()
        )
        == 10
    )


@pytest.mark.parametrize(
    "failing_mark, survivors",
    [("3.3.", (1, 2)), ("0.3.", (1, 2, 3))],
    ids=["commit", "compaction"],
)
def test_interrupt_before_progress_marker_loses_no_data(
    spark, table, monkeypatch, failing_mark, survivors
):
    def add_or_interrupt(
        markers: ProgressMarkers, name: str, original_add=ProgressMarkers.add
    ) -> None:
        if name.startswith(failing_mark):
            raise KeyboardInterrupt
        original_add(markers, name)

    for rows in ([(0, 0, 0)], [(0, None, 0), (1, 1, 1)], [(2, 2, 2)]):
        table.merge(changes(spark, *rows))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ProgressMarkers, "add", add_or_interrupt)
        table.merge(changes(spark, (3, 3, 3)), number=3)
    assert collect_row_multiset(table.read(), "id") == row_multiset(*zip(survivors))

    for commit_number in (3, 4):
        table.merge(
            changes(spark, (commit_number, commit_number, commit_number)), commit_number
        )
    assert collect_row_multiset(table.read(), "value") == row_multiset(
        (1,), (2,), (3,), (4,)
    )
    assert len(table.live_folders()) <= 2


def test_catch_up_writes_only_to_changed_date_partitions(spark, tmp_path):
    def make_cell_version(name: str, day_offset: int, payload, cell_ts: int) -> tuple:
        return make_cell(
            make_row_key(name, MONDAY_MS + day_offset * DAY_MS),
            payload,
            cell_ts=cell_ts,
        )

    initial_cells = [
        make_cell_version(name, day_offset, make_syslog_payload(name), 1)
        for day_offset, name in enumerate(["amended", "broken", "joined", "alone"])
    ]
    incremental_cells = [
        make_cell_version("amended", 0, make_syslog_payload("new"), 5),
        make_cell_version("broken", 1, "{", 6),
        make_cell_version("late", 2, make_syslog_payload("late"), 7),
    ]
    cells_df = create_df(spark, initial_cells + incremental_cells, CELL_SCHEMA)
    archive = EventArchive(spark, str(tmp_path))

    archive.catch_up(cells_df, until=5)
    initial_mtimes = get_data_file_mtimes(tmp_path)
    assert archive.read_position() == 5
    archive.catch_up(cells_df)
    merged_mtimes = get_data_file_mtimes(tmp_path)
    assert collect_row_multiset(archive.read(), "message", "replaced") == row_multiset(
        ("new", True), ("joined", False), ("late", False), ("alone", False)
    )
    added_files = [
        path
        for path in merged_mtimes.keys() - initial_mtimes.keys()
        if path.startswith("commit=")
    ]
    assert (
        initial_mtimes.items() <= merged_mtimes.items()
        and count_parquet_rows(tmp_path, added_files) == 3
    )
    assert {path.split("/")[2] for path in added_files} == {
        f"h_yearmonthday=2026-01-0{day}" for day in (5, 6, 7)
    }

    reopened_archive = EventArchive(spark, str(tmp_path))
    assert reopened_archive.read_position() == 7
    reopened_archive.catch_up(cells_df)
    assert get_data_file_mtimes(tmp_path) == merged_mtimes


def test_catch_up_archives_late_arriving_cells_below_watermark(spark, tmp_path):
    timestamps = {
        "ahead": MONDAY_MS,
        "an hour before": MONDAY_MS - 1,
        "in that hour": MONDAY_MS - 2,
        "long ago": 3,
    }
    archive = EventArchive(spark, str(tmp_path))
    cells = []
    for index, (message, cell_ts) in enumerate(timestamps.items()):
        cells.append(
            make_cell(
                make_row_key(str(index)), make_syslog_payload(message), cell_ts=cell_ts
            )
        )
        if index != 2:
            archive.catch_up(create_df(spark, cells, CELL_SCHEMA))
    assert collect_row_multiset(archive.read(), "message") == row_multiset(
        *zip(timestamps)
    )


def test_load_ignores_stale_cell_versions(spark, tmp_path):
    archive = EventArchive(spark, f"{tmp_path}/events")
    quarantine = Quarantine(spark, f"{tmp_path}/held")
    newer_cells = [
        make_cell(make_row_key("a"), make_syslog_payload("new"), cell_ts=2),
        make_cell(make_row_key("b"), "", cell_ts=2),
    ]
    older_cells = [
        make_cell(make_row_key("a"), make_syslog_payload("old"), cell_ts=1),
        make_cell(make_row_key("b"), make_syslog_payload("old"), cell_ts=1),
    ]
    for cells in (newer_cells, older_cells):
        archive.load(create_df(spark, cells, CELL_SCHEMA), quarantine)
    assert collect_row_multiset(archive.read(), "message") == row_multiset(("new",))


def test_replay_moves_recoverable_events_out_of_quarantine_idempotently(
    spark, tmp_path
):
    archive = EventArchive(spark, f"{tmp_path}/events")
    quarantine = Quarantine(spark, f"{tmp_path}/held")
    unrecoverable_cells = [
        make_cell(make_row_key("c", host="web-1"), "{"),
        make_cell(make_row_key("d", host="web--1"), make_syslog_payload()),
    ]
    cells = [
        make_cell(make_row_key("a"), make_syslog_payload("plain")),
        make_cell(make_row_key("b", host="web-eu-1"), make_syslog_payload("recovered")),
        *unrecoverable_cells,
    ]
    archive.load(create_df(spark, cells, CELL_SCHEMA), quarantine)
    for _ in range(2):
        recover_hyphenated_hosts(archive, quarantine)
        assert collect_row_multiset(archive.read(), "host", "message") == row_multiset(
            ("web", "plain"), ("web-eu-1", "recovered")
        )
        assert collect_row_multiset(quarantine.read(), "rowkey") == row_multiset(
            *[row[:1] for row in unrecoverable_cells]
        )
