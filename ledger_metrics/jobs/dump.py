"""Load block exports into a typed table and quarantine invalid lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, when

from ledger_metrics import schemas
from ledger_metrics.jobs.fetch import read_fetched_blocks
from ledger_metrics.operators.blocks import BLOCK_KEY
from ledger_metrics.operators.keyed import lookup
from ledger_metrics.session import run_concurrently, configured
from ledger_metrics.sources import dumps
from ledger_metrics.sources.files import materialize
from ledger_metrics.sources.store import Store

BLOCKS_TABLE = "raw_blocks"
QUARANTINE_TABLE = "quarantined_lines"


def read_loaded_blocks(store: Store) -> DataFrame:
    return store.table(BLOCKS_TABLE).read(schemas.RAW_BLOCKS)


def _exclude_loaded_blocks(blocks: DataFrame, store: Store) -> DataFrame:
    """Drop already loaded blocks. Only keys are compared, so full rows are shuffled only for a very large overlap."""
    if not store.table(BLOCKS_TABLE).exists():
        return blocks
    existing_keys = blocks.select(*BLOCK_KEY).intersect(
        read_loaded_blocks(store).select(*BLOCK_KEY)
    )
    return blocks.join(materialize(existing_keys), list(BLOCK_KEY), "left_anti")


def read_all_blocks(store: Store) -> DataFrame:
    """Return the store's loaded blocks, plus its fetched blocks for heights that were not loaded."""
    return read_loaded_blocks(store).unionByName(
        _exclude_loaded_blocks(read_fetched_blocks(store), store)
    )


def _add_blocks(blocks: DataFrame, store: Store) -> None:
    store.table(BLOCKS_TABLE).append(_exclude_loaded_blocks(blocks, store))


def _deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks. Only keys are compared, so unique rows are shuffled only if very many keys are duplicated."""
    duplicate_keys = materialize(
        blocks.groupBy(*BLOCK_KEY).count().filter("count > 1").drop("count")
    )
    unique_blocks, duplicates = (
        lookup(blocks, duplicate_keys, BLOCK_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_blocks.unionByName(duplicates.dropDuplicates(list(BLOCK_KEY)))


def _quarantine(rejected: DataFrame, store: Store) -> None:
    table = store.table(QUARANTINE_TABLE)
    join_keys = ["line_id", "line_text"]
    table.append(
        lookup(
            rejected,
            table.read(rejected.schema).select(join_keys),
            join_keys,
            "left_anti",
        )
    )


def load_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Append to the store's ``raw_blocks`` and ``quarantined_lines``, and return the outcome of each line.

    For each chain and height, the line with the lowest ``line_id`` is kept, unless that height was already
    loaded. Lines are parsed once, and a duplicate JSON key takes its last value. Duplicate blocks are detected
    from ids alone, so full rows are shuffled only if there are very many duplicates.
    """
    is_accepted = col("reason").isNull()
    rejected_text = when(~is_accepted, col("line_text")).alias("line_text")
    with configured(lines.sparkSession, dumps.ALLOW_DUPLICATE_KEYS, "true"):
        parsed = materialize(
            dumps.parse_lines(lines).select(
                "line_id", rejected_text, "reason", "block.*"
            )
        )

    first_lines = (
        parsed.filter(is_accepted)
        .groupBy(*BLOCK_KEY)
        .agg(F.min("line_id").alias("first_line"), count("*").alias("lines"))
    )
    duplicate_keys = materialize(first_lines.filter(col("lines") > 1).drop("lines"))
    is_duplicate = when(
        is_accepted, coalesce(col("line_id") > col("first_line"), lit(False))
    )
    outcomes = lookup(parsed, duplicate_keys, BLOCK_KEY).withColumn(
        "is_repeat", is_duplicate
    )

    deduplicated = outcomes.filter(~col("is_repeat")).select(schemas.RAW_BLOCKS.names)
    rejected = parsed.filter(~is_accepted).select("line_id", "line_text", "reason")
    run_concurrently(
        store.spark,
        [
            partial(_add_blocks, deduplicated, store),
            partial(_quarantine, rejected, store),
        ],
    )

    array_columns = {
        "extrinsic_count": "extrinsics",
        "event_count": "events",
        "log_count": "digest_logs",
    }
    array_sizes = (
        when(is_accepted, coalesce(array_size(column), lit(0))).cast("long").alias(name)
        for name, column in array_columns.items()
    )
    return outcomes.select(
        "line_id",
        is_accepted.alias("accepted"),
        *BLOCK_KEY,
        "hash",
        *array_sizes,
        "is_repeat",
    )


def load_export(store: Store, folder: str, file_format: str = "json") -> DataFrame:
    """Load a folder of ``json`` lines or ``parquet`` files, and return all blocks loaded so far."""
    if file_format == "json":
        load_lines(dumps.read_lines(store.spark, folder), store)
    else:
        _add_blocks(
            _deduplicate_blocks(
                dumps.read_raw_blocks(store.spark, folder, file_format)
            ),
            store,
        )
    return read_loaded_blocks(store)
