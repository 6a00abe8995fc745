"""Test product quantization against brute-force k-means, and distance bounds against exact distances."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from ledger_metrics.llm import adaptive_bounds, queries, skew, vector_codes
from ledger_metrics.llm.adaptive_bounds import DistanceBounds
from ledger_metrics.llm.vector_codes import (
    Quantizer,
    compress_vectors,
    with_group_errors,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows, partitions=3):
    df = make_df(
        spark, "vec_id long, embedding array<double>, topic int", rows
    ).repartition(partitions)
    return with_conflicting_columns(df)


def brute_force_quantize(
    vectors: list[list[float]], quantizer: Quantizer = Quantizer()
):
    """Return a (code, error) pair for each vector, and the codebooks. Vectors must be ordered by ID."""
    points = np.array(
        [[math.floor(quantizer.scale * x) for x in vector] for vector in vectors]
    )
    points = np.pad(points, [(0, 0), (0, -points.shape[1] % quantizer.parts)]).reshape(
        len(points), quantizer.parts, -1
    )
    codebooks = points[: quantizer.entries].swapaxes(0, 1).copy()
    for iterations_left in range(quantizer.rounds, -1, -1):
        distances = ((points[:, :, None] - codebooks) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, centroid_id in np.ndindex(codebooks.shape[:2]):
            if iterations_left and len(
                members := points[codes[:, subspace] == centroid_id, subspace]
            ):
                codebooks[subspace, centroid_id] = members.sum(axis=0) // len(members)
    return (
        list(
            zip(map(bytes, codes.tolist()), distances.min(axis=2).sum(axis=1).tolist())
        ),
        codebooks,
    )


@pytest.mark.parametrize("reach", [2, 1000, 2**27])
@pytest.mark.parametrize("n_entries", [1, 2, 3, 16])
def test_bounds_stay_valid_and_select_first_nearest_centroid(reach, n_entries):
    rng = np.random.default_rng(reach)
    points = rng.integers(-reach, reach, (500, 3))
    centroids = rng.integers(-reach, reach, (n_entries, 3))
    n_bounds = adaptive_bounds.initial_bound_count(n_entries)
    bounds = DistanceBounds.unknown(len(points), n_bounds)
    for step in range(12):
        bounds.settle(points, centroids)
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        tracked_sq_distances = np.take_along_axis(sq_distances, bounds.closest, axis=1)
        assert (bounds.closest[:, 0] == sq_distances.argmin(axis=1)).all()
        assert (tracked_sq_distances[:, 0] <= bounds.limits[:, 0] ** 2).all()
        assert (tracked_sq_distances[:, 1:] >= bounds.limits[:, 1:-1] ** 2).all()
        np.put_along_axis(sq_distances, bounds.closest, 2**62, axis=1)
        assert (sq_distances >= bounds.limits[:, -1:] ** 2).all() and (
            np.diff(bounds.limits[:, 1:]) >= 0
        ).all()

        prev_centroids = centroids
        centroids = centroids + rng.integers(-1, 2, centroids.shape) * max(
            1, reach // 20
        )
        n_bounds -= n_bounds > 1 and step % 4 == 3
        bounds = bounds.loosened(
            adaptive_bounds.compute_centroid_drifts(prev_centroids, centroids), n_bounds
        )


@pytest.mark.parametrize("partitions", [1, 7])
def test_clustered_vector_codes_match_brute_force_with_fewer_distance_computations(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(vector_codes, "_SLICE_CELLS", 50_000)
    rng = np.random.default_rng(1)
    vectors = (
        np.tile(rng.normal(size=(16, 32)), (60, 1)) + rng.normal(0, 0.1, (960, 32))
    ).tolist()
    result = compress_vectors(embeddings(spark, enumerate(vectors), partitions))
    expected, codebooks = brute_force_quantize(vectors)

    assert sorted(collect_rows(result.codes)) == [
        (vec_id, *encoding) for vec_id, encoding in enumerate(expected)
    ]
    assert (result.codebooks == codebooks).all()
    assert result.measured[0] == 960 * 8 * 16 > 10 * sum(result.measured[1:])
    assert (result.rivals[0], result.rivals[-1]) == (4, 2)
    for vec_id, error, decoded in collect_rows(
        result.codes.select("vec_id", "error", result.decoded())
    ):
        assert error == sum(
            (math.floor(4096 * x) - y) ** 2 for x, y in zip(vectors[vec_id], decoded)
        )


def test_handles_edge_cases_and_drops_invalid_vectors(spark, monkeypatch):
    """Cover fewer rows than centroids, ties, duplicates, null IDs, and a dimension not divisible by `parts`."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 2)
    valid_rows = [(1, [0.5, -1e-9, 2.0], 7)] * 2 + [
        (2, [0.0] * 3, 7),
        (2, [1.0] * 3, None),
        (None, [-3.0, 0.0, 1.0], None),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        *([1.0, x, 1.0] for x in (math.nan, math.inf, -math.inf)),
    ]
    df = embeddings(spark, valid_rows + [(0, vector, 7) for vector in invalid_vectors])
    for quantizer in (
        Quantizer(parts=2, rounds=1),
        Quantizer(parts=2, entries=3, rounds=2),
    ):
        result = compress_vectors(df, quantizer, carry=["topic"])
        encodings, codebooks = brute_force_quantize(
            [vector for _, vector, _ in valid_rows], quantizer
        )
        group_errors = {
            7: sum(error for _, error in encodings[:3]),
            None: sum(error for _, error in encodings[3:]),
        }
        expected = [
            (vec_id, topic, *encoding, group_errors[topic])
            for (vec_id, _, topic), encoding in zip(valid_rows, encodings)
        ]
        assert_same_rows(
            collect_rows(with_group_errors(result.codes, "topic")), expected
        )
        assert result.codebooks.tolist() == codebooks.tolist()


def test_returns_no_codes_without_valid_vectors_and_raises_on_overflow(spark):
    for rows in ([], [(1, None, 1)]):
        result = compress_vectors(embeddings(spark, rows))
        assert (
            result.codes.columns == ["vec_id", "code", "error"]
            and collect_rows(result.codes) == []
        )
    with pytest.raises(ValueError, match="overflow"):
        compress_vectors(embeddings(spark, [(1, [-1e30] * 8, 1)]))


def test_embedding_codes(spark, sample_data):
    _, rows = run_sql(
        sample_data / "sf0.01",
        "SELECT vec_id, embedding, label FROM embeddings ORDER BY vec_id",
    )
    encodings, codebooks = brute_force_quantize([vector for _, vector, _ in rows])
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    group_errors = Counter()
    for (_, _, label), (_, error) in zip(rows, encodings):
        group_errors[label] += error
    expected = [
        (vec_id, code.hex(), error, group_errors[label], digest)
        for (vec_id, _, label), (code, error) in zip(rows, encodings)
    ]
    assert_same_rows(
        collect_rows(queries.embedding_codes(spark, sample_data / "sf0.01")), expected
    )
