"""Readers for the plans' input tables, and constants for the source site."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldscan.sources.event_store import CELL_SCHEMA, stream_cells
from foldscan.sources.files import read_file
from foldscan.sources.term_files import EDIT_SCHEMA, TermFiles, stream_edits

TERM_TYPES = ("skills", "locations", "companies")
SITE = "https://www.guild.example"


@dataclass(frozen=True)
class Tables:
    """Reader for a directory with one ``<name>.parquet`` file or subdirectory per table.

    The commonly used tables have explicit schemas, so loading them triggers no Spark job for schema inference.
    """

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table, inferring the schema from its files unless one is given."""
        return read_file(self.spark, self._path(name), schema=schema)

    def term_paths(self, *term_types: str) -> list[str]:
        """Return the file paths for the given term types (all types by default)."""
        return [self._path(name) for name in term_types or TERM_TYPES]

    def term_files(self) -> TermFiles:
        """Return all term files with field validation enabled."""
        return TermFiles(self.spark, self.term_paths())

    def terms(self, *term_types: str) -> DataFrame:
        """Read the rows for the given term types (all types by default), labelled by type."""
        return TermFiles(
            self.spark, self.term_paths(*term_types), check_fields=False
        ).merged()

    def edits(self) -> DataFrame:
        """Read members' term additions and removals, including duplicate deliveries."""
        return self.read("term_edits", EDIT_SCHEMA)

    def edit_stream(self) -> DataFrame:
        """Read the term edits as a streaming DataFrame."""
        return stream_edits(self.spark, self._path("term_edits"))

    def cells(self) -> DataFrame:
        """Read all stored versions of every cell."""
        return self.read("event_cells", CELL_SCHEMA)

    def cell_stream(self) -> DataFrame:
        """Read the cells as a streaming DataFrame."""
        return stream_cells(self.spark, self._path("event_cells"))
