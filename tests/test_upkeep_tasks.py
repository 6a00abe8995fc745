"""Maintenance must scale to a longer history by increasing task count rather than task size."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, input_file_name

from ledger_metrics import Settings, schemas, session
from ledger_metrics.jobs import maintenance, upkeep
from ledger_metrics.operators import blocks, quality
from tests.builders import block, block_time, make_df
from tests.compare import (
    record_calls,
    collect_rows,
    session_conf,
    collect_sorted_values,
)

CHAIN_LENGTH = 140_000


@pytest.fixture(autouse=True)
def too_few_partitions(spark):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


@pytest.fixture
def history(spark) -> DataFrame:
    """Return synthetic domain rows differing only in height and hash, repartitioned so grouping requires a shuffle."""
    template_df = make_df(
        spark, schemas.BLOCK_TIMES, [block_time(1, chain="domain")]
    ).drop("block_number", "hash")
    heights_df = spark.range(CHAIN_LENGTH).selectExpr(
        "id AS block_number", "md5(string(id)) AS hash"
    )
    return heights_df.crossJoin(broadcast(template_df)).repartition(2)


def count_rows_per_task(written_df: DataFrame) -> list[int]:
    return collect_sorted_values(
        written_df.select(input_file_name().alias("file")).groupBy("file").count(),
        "count",
    )


def test_large_compaction_is_distributed_across_tasks(history, store):
    rows_per_task = count_rows_per_task(maintenance.compact_block_times(history, store))
    assert sum(rows_per_task) == CHAIN_LENGTH
    assert max(rows_per_task) < CHAIN_LENGTH * 0.6


def test_large_link_reconciliation_is_distributed_across_tasks(spark, history, store):
    rows_per_task = count_rows_per_task(
        maintenance.reconcile_links(
            history, make_df(spark, schemas.LINK_UPDATES, []), store
        )
    )
    assert sum(rows_per_task) == CHAIN_LENGTH
    assert max(rows_per_task) < CHAIN_LENGTH * 0.6


def test_large_health_check_is_distributed_and_interrupted_run_restores_conf(
    spark, history, store, monkeypatch
):
    def raise_with_plan(health_df, *_):
        raise InterruptedError(
            health_df._jdf.queryExecution().executedPlan().toString()
        )

    store.write_block_times(history, skip_stored=False)
    record_calls(monkeypatch, quality, "health", raise_with_plan)
    conf_before = spark.conf.getAll
    with pytest.raises(InterruptedError) as exc_info:
        upkeep.maintain_block_times(
            make_df(spark, schemas.RAW_BLOCKS, []),
            make_df(spark, schemas.LINK_UPDATES, []),
            store,
        )

    assert set(
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", str(exc_info.value))
    ) == {"2"}
    assert spark.conf.getAll == conf_before


def test_shuffle_sizing_preserves_configured_partition_size_and_higher_count(spark):
    user_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    with session_conf(spark, user_conf), session.shuffles_sized_for(
        spark.range(CHAIN_LENGTH)
    ):
        assert {key: spark.conf.get(key) for key in user_conf} == user_conf


def test_repair_skips_refetched_blocks_already_stored(spark, monkeypatch):
    delta_inputs = record_calls(monkeypatch, quality, "block_deltas", lambda _, df: df)
    stored_df = make_df(
        spark,
        schemas.BLOCK_TIMES,
        [block_time(height) for height in range(100) if height not in (50, 51)],
    )
    refetched_df = blocks.block_facts(
        make_df(spark, schemas.RAW_BLOCKS, map(block, [*range(105), 51])), Settings()
    )
    inserted_df = quality.repair_rows(stored_df, refetched_df)

    assert sorted(collect_rows(inserted_df, "block_number", "parent_source")) == [
        (50, "stored"),
        (51, "raw"),
    ]
    assert collect_sorted_values(delta_inputs[0], "block_number") == [49, 50, 51]
