"""CLI subcommand that runs a predefined plan on a directory of tables."""

import textwrap
from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from foldscan.cli.arguments import add_command
from foldscan.plans.catalog import Plan, all_plans


def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report, model or job on a directory of tables."""
    result_df = all_plans()[args.name](spark, args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _format_plan_help(name: str, plan: Plan) -> str:
    return textwrap.fill(
        " ".join(plan.__doc__.split()),
        110,
        initial_indent=f"  {name:32}",
        subsequent_indent=" " * 34,
    )


def add_commands(subparsers) -> None:
    """Register the plan subcommand and its arguments."""
    plans = all_plans()
    parser = add_command(subparsers, "plan", run_plan)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "plans:\n" + "\n".join(
        _format_plan_help(name, plan) for name, plan in plans.items()
    )
    parser.add_argument("name", choices=list(plans), metavar="NAME")
    parser.add_argument("folder", help="folder with one <table>.parquet per table")
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="new folder for the whole result; else its top is shown",
    )
