"""CLI subcommands for term files and member edits."""

from argparse import Namespace

from pyspark.sql import SparkSession

from foldscan.cli.arguments import (
    add_command,
    add_path_or_connector,
    add_stream_arguments,
    require_new_paths,
    run_stream,
)
from foldscan.functions.text import fold, text_function, word_set_key
from foldscan.sources.files import read_file
from foldscan.sources.term_files import TermFiles, read_edits, stream_edits
from foldscan.streaming.edits import NewTerms, maintain_index, tag_additions
from foldscan.terms.clusters import search_documents
from foldscan.terms.criteria import build_index, document_id, send_documents
from foldscan.terms.edits import merge_term_files
from foldscan.terms.live_index import LiveIndex, update_index
from foldscan.terms.search_engine import repair_index

NORMALIZERS = {"fold": fold, "word-set": text_function(word_set_key)}


def criteria(spark: SparkSession, args: Namespace) -> None:
    """Cluster term files and publish one search document per spelling."""
    clustering_options = {
        "normalizer": NORMALIZERS[args.normalizer],
        "drop_empty": args.drop_empty,
    }
    if args.connector:
        documents_df = search_documents(
            TermFiles(spark, args.files).merged(), **clustering_options
        )
        send_documents(documents_df, args.connector, dict(args.option))
    else:
        build_index(
            spark,
            args.files,
            args.index,
            index_format=args.format,
            **clustering_options,
        )


def merge_edits(spark: SparkSession, args: Namespace) -> None:
    """Apply members' additions and removals to term files."""
    merge_term_files(
        TermFiles(spark, args.files),
        read_edits(spark, args.edits),
        args.output,
        args.quarantine,
    )


def upsert_index(spark: SparkSession, args: Namespace) -> None:
    """Apply member edits to a live index, bootstrapping it from the term files if it is new."""
    term_files = TermFiles(spark, args.files)
    edits_df = read_edits(spark, args.edits)
    require_new_paths(spark, args.changes, args.bulk)
    index = LiveIndex(spark, args.index, args.shards)
    if not index.is_loaded():
        index.load(term_files.merged())
    changes_df = update_index(index, term_files, edits_df, args.bulk)
    if args.changes:
        changes_df.select(document_id(), "*").write.json(args.changes)
    changes_df.groupBy("action").count().show()


def repair(spark: SparkSession, args: Namespace) -> None:
    """Write the deletes and inserts needed to sync a search index with the term files."""
    target_df = search_documents(TermFiles(spark, args.files).merged())
    require_new_paths(spark, args.output)
    report_df = repair_index(read_file(spark, args.export), target_df, args.output)
    report_df.selectExpr(
        "sum(n_found) AS found",
        "sum(n_deleted) AS deleted",
        "count_if(inserted) AS inserted",
    ).show()


def follow_edits(spark: SparkSession, args: Namespace) -> None:
    """Update the index, tagged additions or list of new terms from a stream of edits."""
    term_files = TermFiles(spark, args.files)
    edits_df = stream_edits(spark, args.input, args.files_per_batch)
    table_path = f"{args.output}/table"
    if args.job == "index":
        writer = maintain_index(
            edits_df,
            term_files.types,
            LiveIndex(spark, table_path, args.shards),
            f"{args.output}/bulk",
        )
    elif args.job == "tagged":
        writer = tag_additions(
            edits_df, term_files.merged(), term_files.types, table_path
        )
    else:
        writer = NewTerms(spark, table_path, shards=args.shards).maintain(
            edits_df, term_files.merged(), term_files.types
        )
    run_stream(writer, args)


def add_commands(subparsers) -> None:
    """Register the term subcommands and their arguments."""
    criteria_parser = add_command(subparsers, "criteria", criteria)
    add_path_or_connector(criteria_parser, "--index", "folder of the index table")
    criteria_parser.add_argument(
        "--format", choices=["parquet", "json", "orc", "avro"], default="parquet"
    )
    criteria_parser.add_argument(
        "--normalizer", choices=list(NORMALIZERS), default="fold"
    )
    criteria_parser.add_argument(
        "--drop-empty",
        action="store_true",
        help="leave out the terms whose key is empty",
    )

    merge_parser = add_command(subparsers, "merge-edits", merge_edits)
    for flag in ("--edits", "--output", "--quarantine"):
        merge_parser.add_argument(flag, required=True, metavar="PATH")

    upsert_parser = add_command(subparsers, "update-index", upsert_index)
    for flag in ("--edits", "--index"):
        upsert_parser.add_argument(flag, required=True, metavar="PATH")
    upsert_parser.add_argument(
        "--changes",
        metavar="PATH",
        help="new folder for the changed documents, as JSON",
    )
    upsert_parser.add_argument(
        "--bulk",
        metavar="PATH",
        help="new folder for them in a search engine's bulk format",
    )

    repair_parser = add_command(subparsers, "repair-index", repair)
    repair_parser.add_argument(
        "--export",
        required=True,
        metavar="PATH",
        help="the index's documents with their ids",
    )
    repair_parser.add_argument(
        "--output", required=True, metavar="PATH", help="new folder for the bulk files"
    )

    stream_parser = add_command(subparsers, "stream-edits", follow_edits)
    add_stream_arguments(stream_parser, ["index", "tagged", "new-terms"], "edits")

    for parser in (upsert_parser, stream_parser):
        parser.add_argument(
            "--shards", type=int, metavar="N", help="folders to spread a new table over"
        )
    for parser in (
        criteria_parser,
        merge_parser,
        upsert_parser,
        repair_parser,
        stream_parser,
    ):
        parser.add_argument(
            "files",
            nargs="+",
            metavar="FILE",
            help="a term file, named after the type of its terms",
        )
