"""Argument helpers shared by the CLI subcommands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldscan.storage import exists
from foldscan.streaming.running import process_available, follow


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, using the docstring of ``handler`` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def require_new_paths(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast with ``ValueError`` if any of the output paths already exists."""
    for path in paths:
        if path and exists(spark, path):
            raise ValueError(f"{path} exists already")


def _parse_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def add_path_or_connector(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add arguments that require either a path via ``flag`` or a Spark connector with its options."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(flag, metavar="PATH", help=help_text)
    group.add_argument(
        "--connector",
        metavar="NAME",
        help=f"a Spark data source to use in place of {flag}",
    )
    parser.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the connector",
    )


def add_stream_arguments(
    parser: ArgumentParser, job_names: list[str], source_name: str
) -> None:
    """Add arguments for the streaming job name, input and output directories, batch size and trigger interval."""
    parser.add_argument("job", choices=job_names)
    parser.add_argument(
        "input", help=f"folder in which Parquet files of {source_name} arrive"
    )
    parser.add_argument(
        "output", help="folder for the job's table, its side outputs and its checkpoint"
    )
    parser.add_argument("--files-per-batch", type=int, default=1000, metavar="N")
    parser.add_argument(
        "--follow", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )


def run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    """Run a streaming query until all available data is processed, or indefinitely with ``--follow``."""
    checkpoint_path = f"{args.output}/checkpoint"
    if args.follow:
        follow(writer, checkpoint_path, args.follow).awaitTermination()
    else:
        process_available(writer, checkpoint_path)
