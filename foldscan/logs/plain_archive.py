"""Text archives with folders named by bare values, such as ``/syslog/1/2026/2026-01-05``, as older tools keep them.

Nothing is known of such an archive but its folder names and lines, so it is compared with the store
line by line.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    substring_index,
    when,
)

from foldscan.logs.events import current_events
from foldscan.logs.formats import ARCHIVED_FORMATS, LogFormat
from foldscan.logs.text_archive import PARTITION_COLUMNS, to_archive_lines
from foldscan.sinks.folders import (
    partition_path,
    rebalance_for_write,
    retire_partitions,
    list_partitions,
)
from foldscan.sources.event_store import select_cell_columns
from foldscan.sources.files import empty_dataframe
from foldscan.storage import (
    ObservedMetrics,
    write_partitioned_scratch_table,
    exists,
    has_data_files,
    rename,
)


def build_archive_lines(
    cells: DataFrame, formats: Sequence[LogFormat] = ARCHIVED_FORMATS
) -> DataFrame:
    """Return the partition path (``folder``) and archive ``line`` for every event in the store."""
    lines = to_archive_lines(current_events(select_cell_columns(cells), formats))
    return lines.select(
        concat(lit("/"), partition_path(PARTITION_COLUMNS)).alias("folder"), "line"
    )


@dataclass(frozen=True)
class PlainArchive:
    """The archive at ``path``, scoped to ``formats``. Partitions of other formats are never touched."""

    spark: SparkSession
    path: str
    formats: Sequence[LogFormat] = ARCHIVED_FORMATS

    def read(self) -> DataFrame:
        """Read every ``line`` with its partition path (``folder``)."""
        roots = [f"{self.path}/{fmt.type}/{fmt.version}" for fmt in self.formats]
        if not (roots := [root for root in roots if has_data_files(self.spark, root)]):
            return empty_dataframe(self.spark, "folder string, line string")
        # This is evaluated per line, so extract the partition path first to keep the regex match cheap.
        folder = concat(
            lit("/"),
            substring_index(substring_index("_metadata.file_path", "/", -5), "/", 4),
        )
        is_date_partition = col("folder").rlike(r"\A/[^/]+/\d+/\d+/\d+-\d\d-\d\d\z")
        lines = self.spark.read.text(roots, lineSep="\n", recursiveFileLookup=True)
        return lines.select(folder.alias("folder"), col("value").alias("line")).filter(
            is_date_partition
        )

    def replace(
        self, lines: DataFrame, partitions_to_clear: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``lines`` and drop any others listed in ``partitions_to_clear``.

        Previous partition contents are retired rather than permanently deleted.
        """
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        rebalance_for_write(lines, ["folder"]).write.partitionBy("folder").text(staging)
        staged = {
            folder: source
            for (folder,), source in list_partitions(
                self.spark, staging, ["folder"]
            ).items()
        }
        retire_partitions(
            self.spark,
            self.path,
            [
                p
                for p in {*staged, *partitions_to_clear}
                if exists(self.spark, self.path + p)
            ],
        )
        for folder, source in staged.items():
            rename(self.spark, staging + source, self.path + folder)


def compare_lines(archive: PlainArchive, cells: DataFrame) -> DataFrame:
    """Count matching, missing (store only) and stale (archive only) occurrences of each line per partition."""
    n_expected = count_if("due")
    n_actual = count_if(~col("due"))
    expected = build_archive_lines(cells, archive.formats).withColumn("due", lit(True))
    grouped = expected.unionByName(
        archive.read().withColumn("due", lit(False))
    ).groupBy("folder", "line")
    n_same = least(n_expected, n_actual)
    return grouped.agg(
        n_same.alias("n_same"),
        (n_expected - n_same).alias("n_missing"),
        (n_actual - n_same).alias("n_stale"),
    )


def repair_archive(
    archive: PlainArchive, cells: DataFrame, report_path: str
) -> DataFrame:
    """Rewrite partitions that differ from the store. Return diff counts and final ``n_lines`` per partition.

    Missing and stale lines are first written to ``report_path``, which must not exist. Matching
    partitions are left untouched, and rerunning completes an interrupted repair.
    """
    is_mismatch = col("n_missing") + col("n_stale") > 0
    n_expected = col("n_same") + col("n_missing")
    comparison = compare_lines(archive, cells).withColumn("differs", is_mismatch)
    metrics = ObservedMetrics(
        comparison, differing=collect_set(when(col("differs"), col("folder")))
    )
    lines = write_partitioned_scratch_table(metrics.rows, "differs")
    lines.filter("differs").drop("n_same", "differs").write.json(report_path)

    if mismatched_partitions := metrics.totals()["differing"]:
        expected = lines.filter(
            col("folder").isin(mismatched_partitions) & (n_expected > 0)
        )
        copies = explode(sequence(lit(1), n_expected))
        archive.replace(
            expected.withColumn("copy", copies).select("folder", "line"),
            mismatched_partitions,
        )
    diff_counts = lines.groupBy("folder").agg(
        *[F.sum(name).alias(name) for name in ("n_same", "n_missing", "n_stale")]
    )
    repaired_counts = archive.read().groupBy("folder").agg(count("*").alias("n_lines"))
    return diff_counts.join(repaired_counts, "folder", "left").fillna(0)
