"""CLI subcommands for the event store and log archives."""

import dataclasses
import datetime
import json
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from foldscan.cli.arguments import (
    add_command,
    add_path_or_connector,
    add_stream_arguments,
    require_new_paths,
    run_stream,
)
from foldscan.logs.event_archive import EventArchive, recover_hyphenated_hosts
from foldscan.logs.formats import API_ACCESS, ARCHIVED_FORMATS
from foldscan.logs.migration import Migration
from foldscan.logs.plain_archive import PlainArchive, repair_archive
from foldscan.logs.quarantine import Quarantine
from foldscan.logs.reconciliation import migrate_and_reconcile
from foldscan.logs.registry import migrate_registered
from foldscan.logs.resumable import ResumableMigration
from foldscan.logs.store import compact_store
from foldscan.logs.text_archive import TextArchive, load_access_table
from foldscan.sources.event_store import select_cell_columns, stream_cells
from foldscan.sources.files import read_file
from foldscan.streaming.cells import (
    ErrorRates,
    LiveVisits,
    maintain_archive,
    pair_failures,
)

FORMATS = {
    log_format.type: log_format for log_format in (*ARCHIVED_FORMATS, API_ACCESS)
}


def _read_store(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.connector:
        return spark.read.format(args.connector).options(**dict(args.option)).load()
    return read_file(spark, args.store)


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a time range of logs from the event store to tab-separated files."""
    formats = [FORMATS[name] for name in dict.fromkeys(args.log)] or ARCHIVED_FORMATS
    migration = Migration(_read_store(spark, args), formats, args.zone, args.quarantine)
    report = migration.run(args.output, args.start, args.end, args.prefixes)
    print(json.dumps(dataclasses.asdict(report)))


def migrate_dates(spark: SparkSession, args: Namespace) -> None:
    """Migrate the whole store date by date, resuming where an earlier run stopped."""
    migration = ResumableMigration(
        select_cell_columns(_read_store(spark, args)), args.output
    )
    print(json.dumps({"finished": migration.run(args.dates_per_step, args.max_dates)}))


def migrate_checked(spark: SparkSession, args: Namespace) -> None:
    """Migrate the whole store, and fail if the output does not reconcile with the source rows."""
    migrate_and_reconcile(
        select_cell_columns(_read_store(spark, args)), args.output
    ).show(truncate=False)


def migrate_by_registry(spark: SparkSession, args: Namespace) -> None:
    """Migrate every log format defined in a registry table."""
    migrate_registered(
        select_cell_columns(_read_store(spark, args)),
        read_file(spark, args.registry),
        args.output,
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge cells that arrived since the last run into an event archive."""
    archive = EventArchive(spark, args.output)
    archive.catch_up(select_cell_columns(_read_store(spark, args)), args.until)
    print(json.dumps({"read_until": archive.read_position()}))


def take_over_archive(spark: SparkSession, args: Namespace) -> None:
    """Reconcile an archive with non-Hive-style partitions against the store, repairing or backfilling them."""
    require_new_paths(spark, args.report)
    report_df = repair_archive(
        PlainArchive(spark, args.output), _read_store(spark, args), args.report
    )
    report_df.filter("n_missing + n_stale > 0").orderBy("folder").show(truncate=False)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy the current cells sorted by key so that later scans can skip most files."""
    compact_store(select_cell_columns(_read_store(spark, args)), args.output)


def replay_rejects(spark: SparkSession, args: Namespace) -> None:
    """Move quarantined events with hyphenated hostnames into an event archive."""
    recover_hyphenated_hosts(
        EventArchive(spark, args.archive), Quarantine(spark, args.quarantine)
    )


def load_access(spark: SparkSession, args: Namespace) -> None:
    """Load a date range from the tab-separated access archive into a typed table."""
    load_access_table(
        TextArchive(spark, args.archive),
        args.first,
        args.last,
        args.output,
        args.quarantine,
    )


def follow_cells(spark: SparkSession, args: Namespace) -> None:
    """Update the archive, error rates, visits or failure pairs from a stream of cells."""
    cells_df = stream_cells(spark, args.input, args.files_per_batch)
    table_path = f"{args.output}/table"
    if args.job == "archive":
        writer = maintain_archive(
            cells_df, EventArchive(spark, table_path), f"{args.output}/quarantine"
        )
    elif args.job == "error-rates":
        writer = ErrorRates(spark, table_path).maintain(cells_df)
    elif args.job == "visits":
        writer = LiveVisits(spark, table_path).maintain(cells_df)
    else:
        writer = pair_failures(cells_df, table_path)
    run_stream(writer, args)


def add_commands(subparsers) -> None:
    """Register the log subcommands and their arguments."""

    def add_store_command(name: str, handler) -> ArgumentParser:
        parser = add_command(subparsers, name, handler)
        add_path_or_connector(parser, "--store", "an export of the event store")
        parser.add_argument("output", help="folder to write to")
        return parser

    migrate_parser = add_store_command("migrate", migrate)
    migrate_parser.add_argument("start", help="first time, in epoch milliseconds")
    migrate_parser.add_argument(
        "end", help="time before which the range ends, in epoch milliseconds"
    )
    migrate_parser.add_argument("prefixes", help="comma-separated pool-source pairs")
    migrate_parser.add_argument(
        "--log",
        choices=list(FORMATS),
        action="append",
        default=[],
        help="a log to export",
    )
    migrate_parser.add_argument(
        "--zone", default="UTC", help="time zone of the folders' dates"
    )
    migrate_parser.add_argument(
        "--quarantine", metavar="PATH", help="folder that keeps the skipped cells"
    )

    dates_parser = add_store_command("migrate-dates", migrate_dates)
    dates_parser.add_argument("--dates-per-step", type=int, default=16, metavar="N")
    dates_parser.add_argument(
        "--max-dates", type=int, metavar="N", help="stop after so many dates"
    )

    add_store_command("migrate-checked", migrate_checked)
    add_store_command("migrate-registered", migrate_by_registry).add_argument(
        "--registry", required=True, metavar="PATH"
    )
    add_store_command("catch-up", catch_up).add_argument(
        "--until", type=int, metavar="MS", help="leave later writes"
    )
    add_store_command("take-over", take_over_archive).add_argument(
        "--report", required=True, metavar="PATH"
    )
    add_store_command("compact-store", compact)

    replay_parser = add_command(subparsers, "replay-rejects", replay_rejects)
    load_parser = add_command(subparsers, "load-access", load_access)
    for parser in (replay_parser, load_parser):
        parser.add_argument("--quarantine", required=True, metavar="PATH")
        parser.add_argument("archive")
    load_parser.add_argument("output")
    for name in ("first", "last"):
        load_parser.add_argument(
            name, type=datetime.date.fromisoformat, help=f"{name} date to load"
        )

    stream_parser = add_command(subparsers, "stream-cells", follow_cells)
    add_stream_arguments(
        stream_parser, ["archive", "error-rates", "visits", "failure-pairs"], "cells"
    )
