"""Product quantisation of embeddings: each subvector is encoded as the index of its nearest centroid.

Codebooks are trained with k-means on all rows using integer arithmetic, so results do not depend on partitioning.
Each iteration is a single pass that shuffles no vectors. It rewrites a table of per-subvector distance bounds (see
``adaptive_bounds``) in shared storage, and each task emits one fixed-size partial aggregate, which Spark sums.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    count,
    desc,
    floor,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from ledger_metrics.llm import adaptive_bounds
from ledger_metrics.llm.adaptive_bounds import DistanceBounds, squared_distances
from ledger_metrics.llm.arrays import get_byte_buffers, from_bytes, list_array
from ledger_metrics.llm.skew import salted_join
from ledger_metrics.settings import check_integer_at_least
from ledger_metrics.sources.files import IterationMaterializer, materialize

# Approximate size of the slices a task processes, measured as vector components times centroids.
_SLICE_CELLS = 1 << 22


@dataclass(frozen=True)
class Quantizer:
    """Product quantisation settings.

    Each component x becomes ``floor(scale * x)``. Vectors are split into ``parts`` subvectors, each with a
    codebook of ``entries`` centroids.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        check_integer_at_least(rounds=self.rounds)
        check_integer_at_least(
            1, parts=self.parts, entries=self.entries, scale=self.scale
        )
        if self.entries > 256:
            raise ValueError(
                f"an index is one byte, which is too little for {self.entries} entries"
            )


@dataclass(frozen=True)
class Compression:
    """Encoded vectors with their codebooks and training statistics.

    Attributes:
        codes: ``vec_id``, the passthrough columns, the ``code`` (one byte per subvector) and its squared ``error``.
        codebooks: Integer components indexed by subvector, centroid and dimension.
        rivals: Number of lower bounds tracked per subvector in each pass, excluding the outer bound.
        measured: Number of distances computed in each pass after pruning by the bounds.
    """

    codes: DataFrame
    codebooks: np.ndarray
    rivals: Sequence[int] = ()
    measured: Sequence[int] = ()

    def digest(self) -> str:
        """Return the SHA-256 of the codebook components, formatted as comma-separated decimal integers."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def decoded(self, code: Column | str = "code") -> Column:
        """Reconstruct the integer vector from a code."""
        codebooks = self.codebooks

        @arrow_udf("array<long>")
        def decode(codes: pa.Array) -> pa.Array:
            vectors = codebooks[
                np.arange(len(codebooks)),
                _unpack(codes, np.uint8, len(codebooks))[..., 0],
            ]
            return list_array(
                vectors.ravel(), np.arange(len(codes) + 1) * vectors[0].size
            )

        return decode(code)


def _pack(values: np.ndarray, dtype: type) -> pa.Array:
    return from_bytes(
        values.astype(dtype).ravel(),
        np.arange(len(values) + 1) * values[0].size,
        pa.binary(),
    )


def _unpack(packed: pa.Array, dtype: type, parts: int) -> np.ndarray:
    return get_byte_buffers(packed)[0].view(dtype).reshape(len(packed), parts, -1)


@dataclass(frozen=True)
class _AssignmentStep:
    """One k-means assignment pass over all subvectors. ``moved`` is the centroid drift since the last pass, if any."""

    codebooks: np.ndarray
    rivals: int
    moved: np.ndarray | None = None

    COLUMNS = "points binary, closest binary, limits binary, code binary, error long, tally array<long>"

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield rows with updated bounds. The task's last row also holds its partial aggregate in ``tally``."""
        parts, n_centroids, subvector_dim = self.codebooks.shape
        sums = np.zeros((parts, n_centroids, subvector_dim + 1), np.int64)
        search_counts = np.zeros(n_centroids + 1, np.int64)
        slice_size = max(1, _SLICE_CELLS // self.codebooks.size)
        pending_batch = None
        for rows in (
            batch[start : start + slice_size]
            for batch in batches
            for start in range(0, len(batch), slice_size)
        ):
            if pending_batch is not None:
                yield pending_batch.append_column(
                    "tally", pa.nulls(len(pending_batch), pa.list_(pa.int64()))
                )
            pending_batch = self._assign(rows, sums, search_counts)
        if pending_batch is not None:
            partial_aggregates = [None] * (len(pending_batch) - 1) + [
                np.concatenate([sums.ravel(), search_counts])
            ]
            yield pending_batch.append_column(
                "tally", pa.array(partial_aggregates, pa.list_(pa.int64()))
            )

    def _assign(
        self, rows: pa.RecordBatch, sums: np.ndarray, search_counts: np.ndarray
    ) -> pa.RecordBatch:
        parts = len(self.codebooks)
        if self.moved is None:
            points = rows["points"].flatten().to_numpy().reshape(len(rows), parts, -1)
            bounds = [
                DistanceBounds.unknown(len(rows), self.rivals) for _ in range(parts)
            ]
        else:
            points = _unpack(rows["points"], np.int32, parts)
            closest, limits = _unpack(rows["closest"], np.uint8, parts), _unpack(
                rows["limits"], np.int32, parts
            )
            bounds = [
                DistanceBounds(closest[:, i], limits[:, i]).loosened(
                    self.moved[i], self.rivals
                )
                for i in range(parts)
            ]
        for part, part_bounds in enumerate(bounds):
            search_counts += np.bincount(
                part_bounds.settle(points[:, part], self.codebooks[part]),
                minlength=len(search_counts),
            )

        closest = np.stack([part_bounds.closest for part_bounds in bounds], axis=1)
        assignments = np.arange(parts), closest[..., 0]
        np.add.at(
            sums,
            assignments,
            np.concatenate([points, np.ones((len(rows), parts, 1), np.int64)], axis=2),
        )
        return pa.record_batch(
            {
                "own": rows["own"],
                "points": _pack(points, np.int32),
                "closest": _pack(closest, np.uint8),
                "limits": _pack(
                    np.stack([part_bounds.limits for part_bounds in bounds], axis=1),
                    np.int32,
                ),
                "code": _pack(closest[..., 0], np.uint8),
                "error": squared_distances(points, self.codebooks[assignments]).sum(
                    axis=1
                ),
            }
        )

    def tallied(self, state: DataFrame) -> tuple[_AssignmentStep, int]:
        """Return the next step, with updated centroids, and the number of distances computed in this pass."""
        totals_df = (
            state.select(posexplode("tally").alias("cell", "value"))
            .groupBy("cell")
            .sum("value")
        )
        totals = totals_df.toArrow().sort_by("cell")[1].to_numpy()
        parts, n_centroids, subvector_dim = self.codebooks.shape
        sums = totals[: -n_centroids - 1].reshape(parts, n_centroids, subvector_dim + 1)
        search_counts = totals[-n_centroids - 1 :]
        counts = sums[..., -1:]
        centroids = np.where(
            counts > 0, sums[..., :-1] // np.maximum(counts, 1), self.codebooks
        )
        bound_count = adaptive_bounds.adapt_bound_count(search_counts, self.rivals)
        next_step = _AssignmentStep(
            centroids,
            bound_count,
            adaptive_bounds.compute_centroid_drifts(self.codebooks, centroids),
        )
        return next_step, int(search_counts @ np.arange(n_centroids + 1))


def _integer_vectors(valid_df: DataFrame, quantizer: Quantizer) -> DataFrame | None:
    """Convert vectors of the most common length to integer ``points``, or return None if the input is empty."""
    vector = col("vector")
    lengths_df = valid_df.groupBy(size(vector).alias("length")).agg(
        count("*").alias("rows"),
        F.max(greatest(array_max(vector), -array_min(vector))).alias("reach"),
    )
    most_common = lengths_df.orderBy(desc("rows"), desc("length")).first()
    if most_common is None:
        return None
    if (most_common.reach * quantizer.scale + 1) * math.sqrt(
        most_common.length
    ) > 2**30:
        raise ValueError(
            f"at a scale of {quantizer.scale}, a component of {most_common.reach} may overflow a 64-bit error"
        )
    scaled = transform(vector, lambda component: floor(component * quantizer.scale))
    padded = concat(
        scaled, array_repeat(lit(0).cast("long"), -most_common.length % quantizer.parts)
    )
    return valid_df.filter(size(vector) == most_common.length).select(
        "own", padded.alias("points")
    )


def compress_vectors(
    embeddings: DataFrame, quantizer: Quantizer = Quantizer(), carry: Sequence[str] = ()
) -> Compression:
    """Train codebooks on ``embedding`` and encode every row, passing through only ``vec_id`` and the ``carry`` columns.

    Codebooks are initialised from the rows with the lowest ids, and have fewer centroids if there are too few rows.
    Each iteration updates a centroid to the mean of its subvectors, rounded down; centroids of empty clusters are
    unchanged. Ties go to the lower index.

    Vectors are dropped if they are null or empty, contain a null or non-finite component, or differ from the most
    common length. Vectors are zero-padded to a multiple of ``quantizer.parts``. Duplicate rows all count, null ids
    sort last, and equal ids are ordered by vector. Other columns may have any name. Empty input produces no codes
    and no centroids. Raises ``ValueError`` if components are large enough that the error could overflow 64 bits.
    """
    vector = col("embedding").cast("array<double>")
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    is_finite = (array_max(vector) < math.inf) & (array_min(vector) > -math.inf)
    has_no_nulls = array_contains(vector, math.inf).isNotNull()
    passthrough = struct("vec_id", *carry).alias("own")
    valid_df = embeddings.filter(is_finite & has_no_nulls).select(
        passthrough, vector.alias("vector")
    )
    state = _integer_vectors(valid_df, quantizer)
    if state is None:
        empty_df = valid_df.limit(0).select(
            "own.*", lit(b"").alias("code"), lit(0).cast("long").alias("error")
        )
        return Compression(empty_df, np.zeros((quantizer.parts, 0, 0), np.int64))

    seeds = (
        state.orderBy(asc_nulls_last("own.vec_id"), "points")
        .select("points")
        .take(quantizer.entries)
    )
    codebooks = (
        np.array([seed.points for seed in seeds])
        .reshape(len(seeds), quantizer.parts, -1)
        .swapaxes(0, 1)
    )
    schema = StructType(
        [state.schema["own"], *StructType.fromDDL(_AssignmentStep.COLUMNS)]
    )

    next_step = _AssignmentStep(
        codebooks, adaptive_bounds.initial_bound_count(len(seeds))
    )
    bound_counts = []
    distance_counts = []
    with closing(IterationMaterializer()) as materializer:
        for _ in range(quantizer.rounds + 1):
            step = next_step
            state = materializer.hand_on(
                state.drop("code", "error", "tally").mapInArrow(step.run, schema)
            )
            next_step, distance_count = step.tallied(state)
            bound_counts.append(step.rivals)
            distance_counts.append(distance_count)
        return Compression(
            materialize(state.select("own.*", "code", "error")),
            step.codebooks,
            bound_counts,
            distance_counts,
        )


def with_group_errors(codes: DataFrame, group_col: str) -> DataFrame:
    """Add ``<group_col>_error``, the total error of each row's group. Null keys form a single group."""
    totals_df = codes.groupBy(group_col).agg(
        F.sum("error").alias(f"{group_col}_error"), count("*").alias("weight")
    )
    return salted_join(codes, materialize(totals_df), [group_col], "vec_id")
