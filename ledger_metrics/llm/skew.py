"""Key salting for skewed data. Only hot keys are spread across multiple salt buckets (lanes)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledger_metrics.operators.keyed import lookup

ROWS_PER_LANE = 50_000

# Maximum number of hot keys to broadcast, most frequent first. Any other key has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000

# High-cardinality keys are counted in this many hash buckets. A bucket is hot above a multiple of the mean row count.
CELLS = 16_384
_HOT_CELL_FACTOR = 4


def _with_salt_counts(
    rows: DataFrame, weights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    hot_keys = (
        weights.filter(col("weight") > ROWS_PER_LANE)
        .orderBy(desc("weight"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = hot_keys.select(
        *keys, ceil(col("weight") / ROWS_PER_LANE).alias("_lanes")
    )
    return lookup(rows, broadcast(salt_counts), keys).fillna({"_lanes": 1})


def with_lanes(
    rows: DataFrame, weights: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Add a salt column, ``lane``, that splits each key's rows into bounded groups by the hash of ``salt_by``.

    ``weights`` has one row per key, with that key's row count in ``weight``.
    """
    salt = pmod(xxhash64(salt_by), col("_lanes"))
    return (
        _with_salt_counts(rows, weights, keys).withColumn("lane", salt).drop("_lanes")
    )


def replicate_for_salts(
    lookup_df: DataFrame, weights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per salt value (``lane``) that ``with_lanes`` can assign to its key."""
    all_salts = explode(sequence(lit(0).cast("long"), col("_lanes") - 1))
    return (
        _with_salt_counts(lookup_df, weights, keys)
        .withColumn("lane", all_salts)
        .drop("_lanes")
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Inner join with ``lookup_df``, salting hot keys. ``lookup_df`` also supplies the weights for ``with_lanes``.

    The join is null-safe. ``lookup_df`` is read more than once, so it should be materialized.
    """
    replicated_df = replicate_for_salts(lookup_df, lookup_df, keys).drop("weight")
    return lookup(
        with_lanes(rows, lookup_df, keys, salt_by),
        replicated_df,
        [*keys, "lane"],
        "inner",
    ).drop("lane")


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left join with ``lookup_df`` (one row per key), for cases where per-key counts would cost as much as the join.

    Rows are counted in ``CELLS`` hash buckets, and all keys in a hot bucket share its salt count. Lookup keys hash
    evenly, so replication adds at most about 25% to ``lookup_df``. ``rows`` is read twice and should be materialized.
    """
    bucket = pmod(xxhash64(key), lit(CELLS))
    bucket_ids, counts = (
        column.to_numpy() for column in rows.groupBy(bucket).count().toArrow().columns
    )
    weights = np.bincount(bucket_ids, counts, CELLS)
    salt_counts = (
        np.ceil(weights / max(ROWS_PER_LANE, _HOT_CELL_FACTOR * weights.mean()))
        .clip(min=1)
        .astype(int)
    )
    if salt_counts.max() == 1:
        return rows.join(lookup_df, key, "left")
    n_salts = from_json(lit(str(salt_counts.tolist())), "array<long>")[bucket]
    replicated_df = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    salted_df = rows.withColumn("_lane", pmod(xxhash64(salt_by), n_salts))
    return salted_df.join(replicated_df, [key, "_lane"], "left").drop("_lane")
