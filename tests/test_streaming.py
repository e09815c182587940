"""Streaming jobs under shuffled arrival, redelivery, restarts and a batch that is run twice."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foldscan.logs.event_archive import EventArchive
from foldscan.plans import streams_sql
from foldscan.plans.tables import Tables
from foldscan.sinks.keyed_table import KeyedTable
from foldscan.sources.event_store import stream_cells
from foldscan.sources.term_files import stream_edits
from foldscan.streaming.cells import (
    ErrorRates,
    LiveVisits,
    maintain_archive,
    pair_failures,
    read_failure_pairs,
)
from foldscan.streaming.edits import (
    NewTerms,
    maintain_index,
    read_tagged_additions,
    tag_additions,
)
from foldscan.streaming.running import process_available, follow
from foldscan.terms.live_index import LiveIndex
from tests.support.comparison import (
    assert_matches_sql,
    row_multiset,
    collect_row_multiset,
)
from tests.support.samples import (
    CELL_SCHEMA,
    DAY_MS,
    EDIT_SCHEMA,
    HTTP,
    MINUTE_MS,
    MONDAY_MS,
    TERM_TYPES,
    make_cell,
    make_edit,
    make_row_key,
    make_http_payload,
    write_file,
)


def archive_job(spark, stream, terms, output):
    archive = EventArchive(spark, f"{output}/table")
    return maintain_archive(stream, archive, f"{output}/quarantine"), archive.lines


def error_rates_job(spark, stream, terms, output):
    return ErrorRates(spark, output).maintain(stream), ErrorRates(spark, output).read


def visits_job(spark, stream, terms, output):
    return LiveVisits(spark, output).maintain(stream), LiveVisits(spark, output).read


def failure_pairs_job(spark, stream, terms, output):
    return pair_failures(stream, output), lambda: read_failure_pairs(spark, output)


def index_job(spark, stream, terms, output):
    index = LiveIndex(spark, f"{output}/table")
    return maintain_index(
        stream, TERM_TYPES, index, f"{output}/bulk"
    ), lambda: index.documents().drop("doc_id")


def tagging_job(spark, stream, terms, output):
    return tag_additions(
        stream, terms, TERM_TYPES, output
    ), lambda: read_tagged_additions(spark, output)


def new_terms_job(spark, stream, terms, output):
    return (
        NewTerms(spark, output).maintain(stream, terms, TERM_TYPES),
        NewTerms(spark, output).read,
    )


SOURCES = {"event_cells": stream_cells, "term_edits": stream_edits}
JOBS = {
    archive_job: ("event_cells", streams_sql.KEYED_LINES),
    error_rates_job: ("event_cells", streams_sql.ERROR_RATES),
    visits_job: ("event_cells", streams_sql.LIVE_VISITS),
    failure_pairs_job: ("event_cells", streams_sql.FAILURE_PAIRS),
    index_job: ("term_edits", streams_sql.LIVE_INDEX_DOCUMENTS),
    tagging_job: ("term_edits", streams_sql.TAGGED_ADDITIONS),
    new_terms_job: ("term_edits", streams_sql.NEW_TERMS),
}


def run_roughly(spark, make_job, tables: str, folder: Path) -> None:
    """Deliver a table in three overlapping random parts, with a crash just before the second is committed."""
    name, statement = JOBS[make_job]
    rows = pq.read_table(f"{tables}/{name}.parquet")
    order = random.Random(4).sample(range(len(rows)), len(rows))
    third = len(rows) // 3
    (folder / "input").mkdir()
    for part in range(3):
        pq.write_table(
            rows.take(order[part * third : (part + 1) * third + 50]),
            folder / f"input/{part}.parquet",
        )
        stream = SOURCES[name](spark, f"{folder}/input")
        job, read = make_job(
            spark, stream, Tables(spark, tables).terms(), f"{folder}/output"
        )
        process_available(job, f"{folder}/checkpoint")
        if part == 1:
            for commit in ("1", ".1.crc"):
                (folder / "checkpoint/commits" / commit).unlink()
    assert_matches_sql(read(), statement, tables)


@pytest.fixture(scope="module")
def rough_runs(spark, awkward_tables, tmp_path_factory):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        folders = {job: tmp_path_factory.mktemp(job.__name__) for job in JOBS}
        return {
            job: pool.submit(run_roughly, spark, job, awkward_tables, folder)
            for job, folder in folders.items()
        }


@pytest.mark.parametrize("job", JOBS)
def test_the_result_does_not_depend_on_how_the_input_arrived(rough_runs, job):
    rough_runs[job].result()


def test_the_stored_rows_that_a_batch_reads_stay_flat_over_ten_equal_batches(
    spark, tmp_path, monkeypatch, configure
):
    def counting_scan(table, commits, where, scan=KeyedTable._scan):
        rows = scan(table, commits, where)
        job = Path(table.path).relative_to(tmp_path).parts[0]
        if where is not None:
            assert (
                "DataFilters: []"
                in rows._jdf.queryExecution().executedPlan().toString()
            ), "folders must be skipped"
            n_read[job][
                len(list(tmp_path.glob(f"{job}/checkpoint/commits/[0-9]")))
            ] += rows.count()
        return rows

    def run(make_job) -> int:
        name = JOBS[make_job][0]
        folder = tmp_path / make_job.__name__
        job, read = make_job(
            spark,
            SOURCES[name](spark, f"{tmp_path}/{name}", 1),
            None,
            f"{folder}/output",
        )
        process_available(job, f"{folder}/checkpoint")
        assert "RocksDB" in (folder / "checkpoint/offsets/9").read_text()
        return read().count()

    for day in range(10):
        noon = MONDAY_MS + day * DAY_MS + DAY_MS // 2
        cells = [
            make_cell(make_row_key(name, noon), make_http_payload(session=name), HTTP)
            for name in "abc"
        ]
        edits = [
            make_edit(3 * day + number, day, f"member {day}", name)
            for number, name in enumerate("abc")
        ]
        write_file(tmp_path / f"event_cells/{day}.parquet", cells, CELL_SCHEMA)
        write_file(tmp_path / f"term_edits/{day}.parquet", edits, EDIT_SCHEMA)
    jobs = [error_rates_job, visits_job, index_job]
    n_read = {job.__name__: [0] * 10 for job in jobs}
    configure({"spark.sql.shuffle.partitions": 1})
    monkeypatch.setattr(KeyedTable, "_scan", counting_scan)
    with ThreadPoolExecutor(len(jobs)) as pool:
        assert list(pool.map(run, jobs)) == [20, 30, 3]
    # No earlier date is read, and compaction leaves at most three versions of each of the three spellings.
    assert [max(counts) for counts in n_read.values()] == [0, 0, 9]


def test_a_late_request_joins_two_visits_across_midnight(spark, tmp_path):
    def deliver(*minutes: int) -> None:
        cells = [
            make_cell(
                make_row_key("a", MONDAY_MS + minute * MINUTE_MS),
                make_http_payload(session="S"),
                HTTP,
            )
            for minute in minutes
        ]
        write_file(tmp_path / f"input/{minutes[-1]}.parquet", cells, CELL_SCHEMA)
        process_available(
            visits.maintain(stream_cells(spark, f"{tmp_path}/input")),
            f"{tmp_path}/checkpoint",
        )

    visits = LiveVisits(spark, f"{tmp_path}/visits")
    deliver(-30, 30)
    assert collect_row_multiset(visits.read(), "n_hits") == row_multiset((1,), (1,))
    deliver(0)
    assert collect_row_multiset(visits.read()) == row_multiset(
        ("S", MONDAY_MS - 30 * MINUTE_MS, MONDAY_MS + 30 * MINUTE_MS, 3)
    )


def test_removing_the_preferred_spelling_promotes_the_next(spark, tmp_path):
    index = LiveIndex(spark, f"{tmp_path}/index")
    batches = [
        [make_edit(1, 0, "m", "Go"), make_edit(2, 0, "n", "go")],
        [make_edit(3, 9, "m", "Go", "remove"), make_edit(4, 5, "m", "Go")],
    ]
    for number, edits in enumerate(batches):
        write_file(tmp_path / f"input/{number}.parquet", edits, EDIT_SCHEMA)
        job = maintain_index(
            stream_edits(spark, f"{tmp_path}/input"),
            TERM_TYPES,
            index,
            f"{tmp_path}/bulk",
        )
        process_available(job, f"{tmp_path}/checkpoint")
    assert collect_row_multiset(
        index.documents(), "origin", "preferred", "n"
    ) == row_multiset(("go", True, 1))


def test_a_running_migration_quarantines_what_it_cannot_parse_and_goes_on(
    spark, tmp_path
):
    # The cut-off payload is made up for the test.
    write_file(
        tmp_path / "input/0.parquet",
        [make_cell(make_row_key("a"), "{"), make_cell(make_row_key("b"), "{}")],
        CELL_SCHEMA,
    )
    archive = EventArchive(spark, f"{tmp_path}/events")
    job = maintain_archive(
        stream_cells(spark, f"{tmp_path}/input"), archive, f"{tmp_path}/held"
    )
    query = follow(job, f"{tmp_path}/checkpoint", "100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_row_multiset(archive.read(), "h_id") == row_multiset(("b",))
    assert collect_row_multiset(
        spark.read.parquet(f"{tmp_path}/held"), "reason", "payload"
    ) == row_multiset(("bad_json", b"{"))
