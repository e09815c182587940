"""Readers for the term files (one per term type) and the feed of member edits to them."""

import os
import posixpath
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldscan.sources.files import (
    read_file,
    read_stream,
    require_columns,
    to_ddl_schema,
)

TERM_COLUMNS = {"id": "string", "term": "string"}
TERM_SCHEMA = to_ddl_schema(TERM_COLUMNS)
EDIT_COLUMNS = {
    "edit_id": "bigint",
    "edited_at": "timestamp_ntz",
    "term_type": "string",
    "id": "string",
    "term": "string",
    "op": "string",
}
EDIT_SCHEMA = to_ddl_schema(EDIT_COLUMNS)


def term_type(path: str) -> str:
    """Return a file's term type, which is its base name without the last extension.

    The ``type=<name>`` partition directories that this library writes are treated as term files of type ``<name>``.
    """
    name = posixpath.basename(path.rstrip("/"))
    if name.startswith("type="):
        return unquote(name.removeprefix("type="))
    return posixpath.splitext(name)[0]


class TermFiles:
    """Files of ``(id, term)`` rows, each labelled with a ``type`` column derived from the file name.

    The format (Avro, Parquet, ORC or JSON) is inferred from the extension. All files are validated up front:
    an empty list, a missing file or a file without string columns ``id`` and ``term`` raises ``ValueError``.
    For files known to be valid, pass ``check_fields=False`` to avoid opening each one to check its schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Iterable[str] | None,
        file_format: str | None = None,
        check_fields: bool = True,
    ):
        paths = [paths] if isinstance(paths, str) else list(paths or ())
        if not paths or not all(paths):
            raise ValueError(
                "give the path of at least one term file, and no empty paths"
            )
        self.spark = spark
        self._labelled = []
        for path in map(os.fspath, paths):
            df = read_file(
                spark, path, file_format, schema=None if check_fields else TERM_SCHEMA
            )
            label = term_type(path)
            self._labelled.append(
                (
                    label,
                    require_columns(df, TERM_COLUMNS, path).withColumn(
                        "type", lit(label)
                    ),
                )
            )

    @property
    def types(self) -> list[str]:
        """The distinct term types, in the order of the input paths."""
        return list(dict.fromkeys(label for label, _ in self._labelled))

    def in_order(self) -> list[DataFrame]:
        """Return one labelled DataFrame per path, in input order."""
        return [df for _, df in self._labelled]

    def by_type(self) -> dict[str, DataFrame]:
        """Return one labelled DataFrame per term type, unioning files of the same type."""
        return {
            type_name: reduce(
                DataFrame.unionByName,
                [df for label, df in self._labelled if label == type_name],
            )
            for type_name in self.types
        }

    def merged(self) -> DataFrame:
        """Union all files into one ``(id, term, type)`` DataFrame, keeping duplicates."""
        return reduce(DataFrame.unionByName, self.in_order())


def read_edits(spark: SparkSession, path: str) -> DataFrame:
    """Read the edit feed as a batch DataFrame. An edit may have been delivered more than once."""
    return require_columns(read_file(spark, path), EDIT_COLUMNS, path)


def stream_edits(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the edit feed as a streaming DataFrame."""
    return read_stream(spark, path, EDIT_SCHEMA, files_per_batch)
