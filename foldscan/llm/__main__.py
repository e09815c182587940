"""Command-line interface for the text operators: ``python -m foldscan.llm NAME FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from foldscan.llm import queries
from foldscan.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on a directory of tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m foldscan.llm", description=main.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            query_parser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            query_parser.add_argument(
                "folder", help="folder with one <table>.parquet per table"
            )
            query_parser.add_argument("output", help="new folder for the result")
            query_parser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        build_session(f"foldscan {args.query.__name__}"), args.folder
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
