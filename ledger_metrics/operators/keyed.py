"""Per-key steps that stay balanced when one key holds a large part of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, max_by, when, xxhash64


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Keep the row with the greatest ``version`` of each key. Rows that tie on it must be equal.

    As an aggregate, this shrinks a pile of copies before the shuffle, and columns that the caller
    does not use are never read.
    """
    values = [
        max_by(name, version).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*values).select(rows.columns)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Add the other columns of ``table``, which has one row per key, to ``rows``.

    Adaptive execution broadcasts the table if it turns out small, and otherwise splits the hot keys of
    ``rows``. It can split only where both sides come straight from a shuffle, which is not so for an
    aggregate joined on its own grouping keys. Null-safe equality gives each side that shuffle.

    A table that is likely to be tiny is best materialized first. The planner then knows its size from
    the start, and ``rows`` are not shuffled while it is being found out.

    A null key matches a null key. With ``spread_nulls_by`` it matches nothing, and such rows are dealt out by
    that column instead of meeting in one task.
    """
    renamed = {key: f"_lookup_{key}" for key in keys}
    matches = [col(key).eqNullSafe(col(other)) for key, other in renamed.items()]
    if spread_nulls_by:
        lanes = (
            when(isnull(key), xxhash64(spread_nulls_by).bitwiseOR(2)).otherwise(0)
            for key in keys
        )
        matches += [
            lane == isnull(other).cast("long")
            for lane, other in zip(lanes, renamed.values())
        ]
    return rows.join(table.withColumnsRenamed(renamed), matches, how).drop(
        *renamed.values()
    )
