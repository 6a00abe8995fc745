"""Tests for key lookups, range filters and bucketed joins, none of which may shuffle the dataset."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from ledger_metrics import Store, schemas
from ledger_metrics.jobs import lookups, maintenance
from ledger_metrics.jobs.link_tables import (
    LINK_TABLES_FOLDER,
    _LayerManifest,
    link_tables,
    list_superseded_layers,
)
from ledger_metrics.operators import cross_chain, pruning, quality
from ledger_metrics.operators.pruning import RangeFilter, filter_by_keys
from ledger_metrics.sources.generations import Generations
from tests.builders import DAY_MS, T0, block_time, read_data_files, make_df, wall_clock
from tests.compare import (
    assert_same_rows,
    record_calls,
    collect_rows,
    session_conf,
    collect_sorted_values,
)
from tests.test_plans import get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def semi_joins(monkeypatch) -> list[tuple[str, int]]:
    """Record the plan and scanned row count of each DataFrame a lookup materializes. The last entry is the join."""
    return record_calls(
        monkeypatch,
        pruning,
        "materialize",
        lambda _, df, within: (get_physical_plan(df), count_scanned_rows(df)),
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by the query's first scan."""
    with session_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    return (
        replanned_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_small_export_is_checked_without_shuffling_dataset(spark, store, semi_joins):
    rows = [block_time(height, height // 10 * DAY_MS) for height in range(90)] + [
        block_time(1, chain="domain")
    ]
    rows += [block_time(31, 3 * DAY_MS, hash="rerun", ingestion_ts_ms=2)]
    store.write_block_times(
        make_df(spark, schemas.BLOCK_TIMES, rows), skip_stored=False
    )
    timestamp = wall_clock(T0 + 3 * DAY_MS)
    export_rows = [
        ("consensus", 30, " C30", timestamp),
        ("consensus", 31, "c31", timestamp),
        ("domain", 30, "d30", None),
    ]
    export_df = make_df(
        spark,
        schemas.EXPLORER_BLOCKS,
        [*export_rows, ("elsewhere", 1, "e1", timestamp)],
    )

    findings_df = lookups.check_export(export_df, store)
    assert collect_sorted_values(findings_df, "problem") == [
        "hash",
        "not_stored",
        "not_stored",
    ]
    assert_same_rows(
        collect_rows(findings_df),
        collect_rows(quality.compare_with_source(store.read_block_times(), export_df)),
    )
    plan, scanned = semi_joins[-1]
    assert "hashpartitioning" not in plan and scanned == 11


@pytest.mark.parametrize(("filter_bytes", "scanned"), [(0, 2000), (1 << 16, 100)])
def test_bloom_filters_skip_files_in_hash_lookup(
    spark, store, semi_joins, filter_bytes, scanned
):
    store = Store(
        spark,
        store.root,
        replace(store.settings, rows_per_file=100, bloom_filter_bytes=filter_bytes),
    )
    rows = [block_time(height, 0, hash=f"{height:04d}"[::-1]) for height in range(2000)]
    store.write_block_times(
        make_df(spark, schemas.BLOCK_TIMES, rows), skip_stored=False
    )
    matched_df = lookups.find_blocks(
        make_df(spark, "wanted string", [("4321",), ("4321",), ("5x",), (None,)]), store
    )
    assert collect_rows(matched_df, "chain", "block_number") == [("consensus", 1234)]
    assert semi_joins[-1][1] == scanned


@pytest.mark.parametrize(
    ("limit", "means"), [(10**6, "BroadcastHashJoin"), (0, "might_contain")]
)
def test_keys_are_broadcast_only_below_size_threshold(
    spark, tmp_path, monkeypatch, semi_joins, limit, means
):
    monkeypatch.setattr(pruning, "LISTED_BYTES", 0)
    monkeypatch.setattr(pruning, "BROADCAST_BYTES", limit)
    spark.range(10_000).write.parquet(str(tmp_path / "rows"))
    matched_df = filter_by_keys(
        spark.read.parquet(str(tmp_path / "rows")), spark.range(-50, 5000, 50)
    )
    assert collect_sorted_values(matched_df, "id") == list(range(0, 5000, 50))
    assert set(re.findall("BroadcastHashJoin|might_contain", semi_joins[-1][0])) == {
        means
    }


def test_range_filter_returns_exactly_the_requested_heights(spark):
    ranges = [("a", start, start + start % 3) for start in range(0, 20_000, 64)] + [
        ("b", 4096, 10**12)
    ]
    df = spark.range(20_000).selectExpr(
        "explode(array('a', 'b', 'c')) AS chain", "id AS block_number"
    )
    range_filter = RangeFilter(
        make_df(spark, "chain string, first_height long, last_height long", ranges)
    )
    for lookback in (0, 1):
        expected = [
            (chain, n)
            for chain, low, high in ranges
            for n in range(max(low - lookback, 0), min(high + 1, 20_000))
        ]
        assert (
            sorted(collect_rows(range_filter.apply(df, with_parents=bool(lookback))))
            == expected
        )


@pytest.fixture
def linked(spark, store):
    """Return a skewed store: a third of the consensus rows duplicate one block, and half the domain rows have no link."""
    store = Store(spark, f"{store.root} isn't plain", store.settings)
    consensus_rows = [
        block_time(height, delta=100 * height) for height in [*range(40), *[7] * 20]
    ]
    domain_rows = [
        block_time(
            n, chain="domain", consensus_block_hash=f"c{n + 6}" if n % 2 else None
        )
        for n in range(40)
    ]
    store.write_block_times(
        make_df(spark, schemas.BLOCK_TIMES, consensus_rows + domain_rows),
        skip_stored=False,
    )
    return store


def test_bucketed_link_join_avoids_shuffle_and_matches_unbucketed_join(spark, linked):
    tables = link_tables(linked, buckets=4)
    chain_dfs = list(map(linked.read_block_times, linked.settings.chains))
    for joined_df in (tables.connected(), tables.linked_hashes()):
        plan = get_physical_plan(joined_df, run=True)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert_same_rows(
        collect_rows(tables.linked_hashes()),
        collect_rows(cross_chain.linked_hashes(*chain_dfs)),
    )
    assert_same_rows(
        collect_rows(tables.hourly_connected()),
        collect_rows(cross_chain.hourly_connected(*chain_dfs)),
        ordered=True,
    )
    assert (
        tables.blocks.count(),
        tables.links.count(),
        len(tables.blocks.inputFiles()),
    ) == (40, 20, 4)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_link_tables_are_reused_until_dataset_or_links_change(spark, linked):
    link_tables(linked, buckets=2)
    files_before = read_data_files(Path(linked.root) / LINK_TABLES_FOLDER)
    assert (
        link_tables(Store(spark.newSession(), linked.root))
        .linked_hashes()
        .dropna()
        .count()
        == 17
    )
    assert read_data_files(Path(linked.root) / LINK_TABLES_FOLDER) == files_before

    updates_df = make_df(spark, schemas.LINK_UPDATES, [(1, 0, "c0", wall_clock(T0))])
    maintenance.reconcile_links(linked.read_block_times("domain"), updates_df, linked)
    assert link_tables(linked).linked_hashes().dropna().count() == 18
    linked.write_block_times(make_df(spark, schemas.BLOCK_TIMES, [block_time(41)]))
    assert link_tables(linked).linked_hashes().dropna().count() == 19


def assert_same_as_unbucketed(tables, store: Store) -> None:
    chain_dfs = list(map(store.read_block_times, store.settings.chains))
    assert_same_rows(
        collect_rows(tables.linked_hashes()),
        collect_rows(cross_chain.linked_hashes(*chain_dfs)),
    )
    assert_same_rows(
        collect_rows(tables.hourly_connected()),
        collect_rows(cross_chain.hourly_connected(*chain_dfs)),
        ordered=True,
    )


def test_new_rows_form_incremental_layer_that_joins_without_shuffle(
    spark, linked, monkeypatch
):
    """The new rows include re-ingested blocks on both chains, a link shared with an existing row, and cross-layer links."""
    link_tables(linked, buckets=2)
    links = {1: "c7", 40: "c7", 41: "c2", 42: "c41"}
    new_rows = [block_time(7, delta=700), block_time(41)]
    new_rows += [
        block_time(n, DAY_MS, chain="domain", consensus_block_hash=link)
        for n, link in links.items()
    ]
    linked.write_block_times(
        make_df(spark, schemas.BLOCK_TIMES, new_rows), skip_stored=False
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Generations, "publish", lambda *_: 1 / 0)
        link_tables(linked)

    tables = link_tables(linked)
    folder = linked.path(LINK_TABLES_FOLDER)
    assert collect_sorted_values(
        spark.read.parquet(f"{folder}/000000003/by_hash"), "block_number"
    ) == [7, 41]
    assert list_superseded_layers(linked) == [f"{folder}/000000002"]
    for joined_df in (tables.connected(), tables.linked_hashes()):
        plan = get_physical_plan(joined_df, run=True)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert_same_as_unbucketed(tables, linked)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert_same_as_unbucketed(link_tables(linked), linked)


def test_link_tables_are_rebuilt_after_compaction(linked):
    link_tables(linked, buckets=2)
    with linked.next_generation() as target:
        maintenance.compact_block_times(linked.read_block_times(), target)
    assert (
        collect_sorted_values(link_tables(linked, buckets=2).blocks, "copies")
        == [1] * 40
    )
    assert list_superseded_layers(linked) == [
        linked.path(f"{LINK_TABLES_FOLDER}/000000001")
    ]


def test_layer_count_and_read_amplification_stay_bounded_over_many_updates():
    manifest = _LayerManifest()
    source_files = set()
    file_reads = 0
    for update in map(str, range(1000)):
        source_files.add(update)
        retained = manifest.kept_under(source_files)
        manifest = _LayerManifest(
            {**retained.layers, update: sorted(source_files - retained.sources())}
        )
        file_reads += len(manifest.layers[update])
        assert manifest.sources() == source_files and len(manifest.layers) <= 7
    assert file_reads < 15 * len(source_files)
