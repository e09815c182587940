"""Tests for job execution: predicate pushdown, shuffles, and storage of intermediate data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from foldscan import storage
from foldscan.logs.events import flatten
from foldscan.logs.field_profile import profile_fields
from foldscan.logs.formats import API_ACCESS
from foldscan.logs.store import compact_store
from foldscan.operators.groups import with_group_totals
from foldscan.plans import (
    migrations,
    migrations_sql,
    reports,
    stages,
    store,
    terms,
    terms_sql,
)
from foldscan.plans.tables import Tables
from foldscan.sinks.folders import overwrite_and_read, stage_with_partition_filter
from tests.support.comparison import assert_matches_sql
from tests.support.losses import simulate_executor_loss, losing_executor_state
from tests.support.samples import API, CELL_SCHEMA, make_cell, create_df, make_row_key


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan, with auto-broadcast off to mimic large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 100_000,
        }
    )

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


def test_key_range_family_and_qualifier_filters_are_pushed_down(
    spark, awkward_tables, plan_of
):
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema",
        plan_of(store.scan_events(spark, awkward_tables)),
    )[1]
    for comparison in ("GreaterThanOrEqual", "LessThan"):
        assert (
            len(set(re.findall(rf"{comparison}\(rowkey,([^)]*)", pushed_filters))) == 30
        )
    assert (
        "EqualTo(family,system)" in pushed_filters and "In(qualifier" in pushed_filters
    )


@pytest.mark.parametrize(
    "plan", [store.salt_balance, store.host_silence_gaps, store.scan_request_batch]
)
def test_row_key_reports_prune_payload_column(spark, awkward_tables, plan_of, plan):
    assert not re.search(
        r"payload|NestedLoop|Cartesian", plan_of(plan(spark, awkward_tables))
    )


def test_all_formats_migrate_in_one_scan_and_one_shuffle_without_python_udfs(
    spark, awkward_tables, plan_of
):
    plan = plan_of(stages.migration_all(spark, awkward_tables))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "Python" not in plan


def test_payloads_are_parsed_once_before_shuffle(spark, awkward_tables, plan_of):
    post_shuffle, _, pre_shuffle = plan_of(
        reports.visit_sessions(spark, awkward_tables)
    ).rpartition("Exchange")
    assert "payload" not in post_shuffle and "from_json" not in post_shuffle
    assert sum("from_json" in line for line in pre_shuffle.splitlines()) == 1


def test_clustering_avoids_python_udfs_and_window_functions(
    spark, awkward_tables, plan_of
):
    documents_df = stages.preferred_variants(spark, awkward_tables)
    documents_df.collect()
    plan = plan_of(documents_df)
    assert not re.search("Python|Window", plan)
    assert plan.count("FileScan") == 3


def test_group_totals_use_skew_join_for_hot_key(spark, plan_of, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, -1, id % 1000)")
    )
    joined_df = with_group_totals(skewed_df, ["key"], count("*").alias("size"))
    assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_partition_filter_prunes_to_staged_partitions(spark, tmp_path, plan_of):
    stored_df = overwrite_and_read(
        spark.range(4).withColumn("day", col("id") % 2), str(tmp_path), ["day"]
    )
    _, partition_filter = stage_with_partition_filter(
        spark.range(1).withColumn("day", lit(1)), ["day"]
    )
    assert re.search(
        r"PartitionFilters: \[.*day.* = 1", plan_of(stored_df.filter(partition_filter))
    )


def test_compacted_files_have_non_overlapping_key_ranges(
    spark, awkward_tables, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    compact_store(Tables(spark, awkward_tables).cells(), str(tmp_path))
    keys_per_file = sorted(
        pq.read_table(path)["rowkey"].to_pylist()
        for path in tmp_path.glob("family=system/part-*")
    )
    keys = sum(keys_per_file, [])
    assert len(keys_per_file) > 1 and keys == sorted(keys)


@pytest.mark.parametrize(
    "plan, statement",
    [
        (terms.fuzzy_term_clusters, terms_sql.TYPO_GROUPS),
        (migrations.migration_job, migrations_sql.SCANNED_LINES),
    ],
    ids=["iterative", "writing"],
)
def test_job_recovers_from_lost_shuffle_output_and_caches(
    spark, awkward_tables, plan, statement
):
    with losing_executor_state(spark, first_pause=0.4):
        result_df = plan(spark, awkward_tables)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, statement, awkward_tables)


def test_deeply_nested_payload_does_not_cause_stack_overflow(spark):
    cells_df = create_df(
        spark,
        [make_cell(make_row_key("a"), '{"cached":' * 990 + "1" + "}" * 990, API)],
        CELL_SCHEMA,
    )
    assert profile_fields(cells_df).count() == 990
    assert flatten(cells_df, API_ACCESS).first().cached is None


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    storage.checkpoint_rows(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        str(checkpoint_dir) in path
        for path in storage.write_scratch_table(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_tables_on_exit_and_keeps_result_for_outer_scope(spark):
    with storage.Scratch():
        with storage.Scratch() as inner_scope:
            intermediate_df = storage.write_scratch_table(spark.range(3))
            result_df = inner_scope.result(intermediate_df.filter("id > 0"))
        assert (
            not storage.exists(spark, intermediate_df.inputFiles()[0])
            and result_df.count() == 2
        )
    assert not storage.exists(spark, result_df.inputFiles()[0])


def test_scratch_splits_contain_each_row_once_and_use_partition_pruning(spark, plan_of):
    even_df, remaining_df = storage.split_to_scratch_tables(
        spark.range(5), expr("nullif(id, 4) % 2 = 0")
    )
    assert [sorted(df.collect()) for df in (even_df, remaining_df)] == [
        [(0,), (2,)],
        [(1,), (3,), (4,)],
    ]
    assert all(
        "PartitionFilters: []" not in plan_of(df) for df in (even_df, remaining_df)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
