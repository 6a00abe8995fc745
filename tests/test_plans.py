"""Tests for the physical plan properties that the library relies on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ledger_metrics import Settings, schemas, sql
from ledger_metrics.jobs import dump, reports
from ledger_metrics.operators import block_stats, blocks, heads, quality
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.plans.catalog import all_queries
from ledger_metrics.sources import files
from ledger_metrics.sources.tables import Tables
from tests.builders import block, block_time, make_df
from tests.compare import record_calls, session_conf, collect_sorted_values

QUERIES = all_queries()


@pytest.fixture(autouse=True)
def as_if_large(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture(scope="module")
def tables(spark, sample_data):
    return Tables(spark, str(sample_data / "sf0.001"))


def get_physical_plan(df: DataFrame, run: bool = False) -> str:
    if run:
        df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "block_deltas",
        "reorg_edges",
        "epoch_completions",
        "epoch_transition_log",
        "missing_height_ranges",
        "hourly_percentiles",
        "hourly_connected",
        "rolling_jitter",
        "offline_streaks",
        "implied_domain_time",
        "detect_offline",
        "domain_heights",
        "bundle_slot_reuse",
        "bundle_acceptance_by_operator",
    ],
)
def test_plan_uses_only_bucketed_windows_and_equi_joins(spark, tables, name):
    lines = get_physical_plan(QUERIES[name](spark, tables.folder)).splitlines()
    assert not re.search("Cartesian|Broadcast|Python", "\n".join(lines))
    for index, line in enumerate(lines):
        if re.search(r"- Window \[", line):
            assert (
                "_bucket" in line
            ), "a window must be cut by bucket, or else run along bucket summaries"
            partitioning = re.search(r"\], \[([^]]*)\], \[[^]]*\]$", line)
            if not partitioning or "_bucket" not in partitioning[1]:
                assert "Aggregate" in "".join(lines[index : index + 4])


def test_block_facts_prunes_event_payloads_and_pushes_down_filters(tables):
    filtered_df = blocks.filter_block_range(tables.consensus("raw_blocks"), 5, 9)
    plan = get_physical_plan(blocks.block_facts(filtered_df, Settings()))
    assert "events:array<struct<section:string,method:string>>" in plan
    assert (
        "EqualTo(chain,consensus), GreaterThanOrEqual(block_number,5), LessThanOrEqual(block_number,9)"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "reorg_edges",
        "epoch_completions",
        "hourly_percentiles",
        "detect_offline",
        "domain_heights",
    ],
)
def test_two_pass_operators_scan_table_once(spark, tables, name):
    assert (
        get_physical_plan(QUERIES[name](spark, tables.folder), run=True).count(
            "FileScan"
        )
        == 1
    )


def test_block_time_summary_prunes_partitions_and_columns(spark, store):
    store.write_block_times(make_df(spark, schemas.BLOCK_TIMES, [block_time(1)]))
    plan = get_physical_plan(
        block_stats.block_time_summary(store.read_block_times(), start=7)
    )
    assert re.search(r"PartitionFilters: \[\(coalesce\(chain#\d+, \) = consensus", plan)
    assert (
        "ReadSchema: struct<block_number:bigint,delta_since_parent_ms:bigint>" in plan
    )


def test_sql_function_pushes_down_range_filter(spark, tables):
    sql.register_summary_function(tables.consensus("stored_block_times"))
    assert "GreaterThanOrEqual(block_number,7)" in get_physical_plan(
        spark.sql("SELECT * FROM block_time_summary(7, NULL)")
    )


def test_sql_function_scans_once_per_call(spark, tables):
    assert (
        get_physical_plan(
            QUERIES["inspect_block_range"](spark, tables.folder), run=True
        ).count("FileScan")
        == 4
    )


def test_write_reports_reads_each_event_once(spark, tables, store):
    events_df = tables["stored_offline_events"]
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = events_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        events_df.schema,
    )
    reports.write_reports(instrumented_df, store, reports.FULL_ANALYSIS_REPORTS).count()
    assert rows_read.value == events_df.count()


def test_load_export_shuffles_only_duplicate_blocks(spark, tables, store, monkeypatch):
    plans = record_calls(
        monkeypatch, dump, "_add_blocks", lambda _, df, store: get_physical_plan(df)
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        dump.load_export(store, f"{tables.folder}/raw_blocks.parquet", "parquet")
    assert re.findall("hashpartitioning|LeftAnti|LeftSemi", plans[0]) == [
        "LeftAnti",
        "hashpartitioning",
        "LeftSemi",
    ]


def test_repair_sorts_only_heights_near_refetched_blocks(spark, monkeypatch):
    delta_inputs = record_calls(monkeypatch, quality, "block_deltas", lambda _, df: df)
    stored_df = make_df(
        spark,
        schemas.BLOCK_TIMES,
        [block_time(height) for height in range(100) if height != 50],
    )
    quality.repair_rows(
        stored_df,
        blocks.block_facts(make_df(spark, schemas.RAW_BLOCKS, [block(50)]), Settings()),
    )
    assert collect_sorted_values(delta_inputs[0], "block_number") == [49, 50]


@pytest.mark.parametrize(
    "name",
    ["confirmed_range", "flag_rate", "domain_skip_distribution", "spot_check_sample"],
)
def test_read_only_queries_do_not_require_work_folder(spark, tables, monkeypatch, name):
    monkeypatch.delattr(files, "work_folder")
    assert QUERIES[name](spark, tables.folder).count() > 0


def test_lookup_salts_null_keys_without_matching_them(spark):
    df = spark.range(3000).selectExpr("if(id = 0, 7, NULL) k", "id")
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(
            df,
            make_df(spark, "k int, v int", [(7, 1), (None, 2)]),
            ["k"],
            spread_nulls_by="id",
        )
        assert (
            max(
                collect_sorted_values(
                    joined_df.groupBy(spark_partition_id()).count(), "count"
                )
            )
            < 1500
        )
        assert collect_sorted_values(joined_df.dropna(subset="v"), "id") == [0]


def test_sparse_arrivals_are_preaggregated_before_per_chain_window(tables):
    sparse_df = tables["head_feed"].withColumn("arrival_id", col("arrival_id") * 2**24)
    windows = re.findall(
        r"- Window \[.*\], \[([^]]*)\], \[(\w+)[^]]*\]\n",
        get_physical_plan(heads.reorg_alerts(sparse_df)),
    )
    assert {
        order_col
        for partition_cols, order_col in windows
        if "_bucket" in partition_cols
    } == {"arrival_id", "_bucket2"}
    assert {
        order_col
        for partition_cols, order_col in windows
        if "_bucket" not in partition_cols
    } == {"_bucket1"}


def test_daily_sample_applies_group_limit_before_shuffle(spark, tables):
    assert re.search(
        r"WindowGroupLimit .*20, Partial",
        get_physical_plan(QUERIES["spot_check_sample"](spark, tables.folder)),
    )


def test_lookup_against_own_aggregate_uses_skew_join(spark):
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id div 20) k", "id v"
    )
    conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_conf(spark, conf):
        joined_df = lookup(df, df.groupBy("k").agg(F.sum("v").alias("total")), ["k"])
        assert "skew=true" in get_physical_plan(joined_df, run=True)
