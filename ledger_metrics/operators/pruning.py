"""Selective key and range filters that avoid shuffling or fully scanning a large dataset."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
)

from ledger_metrics.session import configured
from ledger_metrics.sources.files import materialize

# Size limits for applying keys as a pushed-down IN list, a broadcast table and a Bloom filter, respectively.
LISTED_BYTES = 64 << 10
BROADCAST_BYTES = 64 << 20
FILTER_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 24
_RUNTIME_FILTER = "spark.sql.optimizer.runtime.bloomFilter."

# About 2^6 height ranges per chain are pushed down to the scan. The exact join uses pages of at least 2^12 heights.
_BUCKET_BITS = 6
_PAGE_BITS = 12


def _runtime_filter_conf(n_keys: int) -> dict[str, int]:
    """Return settings that inject a runtime Bloom filter before a join's shuffle, regardless of either side's size."""
    bits = min(10 * n_keys, 8 * FILTER_BYTES)
    sizes = {
        "expectedNumItems": n_keys,
        "maxNumItems": n_keys,
        "numBits": bits,
        "maxNumBits": bits,
    }
    return {
        **sizes,
        "creationSideThreshold": 2**62,
        "applicationSideScanSizeThreshold": 0,
    }


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, scratch: str | None = None
) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys`` and materialize the result to shared storage.

    The last key column must be the selective one. The strategy depends on the measured size of the keys. Small sets
    are pushed down as an IN list, so Parquet statistics and Bloom filters can skip row groups. Larger sets are
    broadcast. The largest use a size-capped runtime Bloom filter, so few non-matching rows are shuffled.
    """
    keys, filter_col = materialize(keys.dropna().distinct(), scratch), col(
        keys.columns[-1]
    )
    row_bytes = octet_length(concat_ws("", *keys.columns)) + _ROW_OVERHEAD_BYTES
    n_keys, size_bytes, min_key, max_key = keys.agg(
        count("*"), F.sum(row_bytes), F.min(filter_col), F.max(filter_col)
    ).first()
    if not n_keys:
        return rows.limit(0)
    if size_bytes <= LISTED_BYTES:
        rows = rows.filter(
            filter_col.isin(keys.select(filter_col).toArrow()[0].to_pylist())
        )

    # The planner pushes these bounds down to the scan, and only builds a runtime filter from a filtered join side.
    keys = keys.filter(filter_col.between(min_key, max_key))
    with ExitStack() as stack:
        if size_bytes <= BROADCAST_BYTES:
            keys = broadcast(keys)
        else:
            for name, value in _runtime_filter_conf(n_keys).items():
                stack.enter_context(
                    configured(rows.sparkSession, _RUNTIME_FILTER + name, str(value))
                )
        return materialize(
            rows.join(keys, keys.columns, "left_semi").select(rows.columns), scratch
        )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with OR as a balanced tree, keeping the expression shallow enough for the planner."""
    mid = len(conditions) // 2
    return (
        _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
        if mid
        else next(iter(conditions), lit(False))
    )


class RangeFilter:
    """Filters rows to any number of height ranges (``chain``, ``first_height``, ``last_height``)."""

    def __init__(self, ranges: DataFrame, scratch: str | None = None) -> None:
        span_bits = (
            ranges.agg(F.max("last_height") - F.min("first_height")).first()[0] or 0
        ).bit_length()
        buckets = ranges.groupBy(
            "chain", shiftright("first_height", max(span_bits - _BUCKET_BITS, 0))
        )
        self._stretches = buckets.agg(
            F.min("first_height"), F.max("last_height")
        ).collect()
        self._page_bits = max(_PAGE_BITS, span_bits // 2)
        page_bounds = (
            shiftright(bound, self._page_bits)
            for bound in (col("first_height") - 1, "last_height")
        )
        paged = ranges.withColumn(
            "_page", explode(sequence(*page_bounds))
        ).withColumnRenamed("chain", "_chain")
        self._pages = materialize(paged, scratch)

    def apply(self, rows: DataFrame, with_parents: bool = False) -> DataFrame:
        """Return the rows within the ranges. ``with_parents`` also keeps the height just below each range."""
        chain = col("chain")
        height = col("block_number")
        lookback = int(with_parents)
        scan_filters = [
            (chain == name) & height.between(low - lookback, high)
            for name, _, low, high in self._stretches
        ]
        on_page = (chain == col("_chain")) & (
            shiftright(height, self._page_bits) == col("_page")
        )
        in_range = height.between(col("first_height") - lookback, col("last_height"))
        return rows.filter(_balanced_or(scan_filters)).join(
            self._pages, on_page & in_range, "left_semi"
        )
