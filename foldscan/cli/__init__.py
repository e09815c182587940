"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Sequence

from foldscan.cli import log_commands, plan_commands, term_commands
from foldscan.logs.reconciliation import ReconciliationError
from foldscan.session import build_session

UNBALANCED = 1
BAD_INPUT = 2


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="foldscan", description="Term clustering and event-log migration on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (term_commands, log_commands, plan_commands):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(build_session(f"foldscan {args.command}"), args)
    except (ValueError, ReconciliationError) as error:
        print(f"foldscan {args.command}: {error}", file=sys.stderr)
        return UNBALANCED if isinstance(error, ReconciliationError) else BAD_INPUT
    return 0
