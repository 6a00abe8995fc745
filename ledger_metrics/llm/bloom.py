"""A size-bounded Bloom filter for pre-filtering rows before a shuffle join. It has no false negatives."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or

from ledger_metrics.llm.arrays import mix64

# Maximum number of 64-bit cells (64 MB). Beyond this capacity, extra keys only raise the false positive rate.
MAX_CELLS = 1 << 23


def _get_cells_and_masks(
    keys: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index and the mask of its three bits within that cell."""
    hashes = mix64(keys.view(np.uint64))
    bit1, bit2, bit3 = (
        np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
        for shift in (46, 52, 58)
    )
    return (hashes & np.uint64(n_cells - 1)).view(np.int64), bit1 | bit2 | bit3


@dataclass(frozen=True)
class BloomFilter:
    cells: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, bits_per_key: int = 16) -> BloomFilter:
        """Build a filter from a single column of non-null 64-bit integers.

        ``keys`` is scanned twice. 16 bits per key give a false positive rate of about 1%.
        """
        n_cells = min(1 << (bits_per_key * keys.count() // 64).bit_length(), MAX_CELLS)

        def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices, masks = _get_cells_and_masks(batch[0].to_numpy(), n_cells)
                yield pa.record_batch({"cell": indices, "bits": masks.view(np.int64)})

        cell_masks = (
            keys.mapInArrow(hash_keys, "cell long, bits long")
            .groupBy("cell")
            .agg(bit_or("bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.uint64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy().view(np.uint64)
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        indices, masks = _get_cells_and_masks(keys, len(self.cells))
        return self.cells[indices] & masks == masks

    def passes(self, key: Column | str) -> Column:
        """Apply ``may_hold`` to a non-null column.

        The UDF is marked nondeterministic so the optimizer does not move the filter after a semi-join.
        """

        @arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(keys.to_numpy()))

        return might_contain.asNondeterministic()(key)
