"""Test distance estimates against their error bounds and vector search against brute-force k-NN."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scorebox.llm import queries
from scorebox.llm.bit_codes import DistanceEstimator, Quantizer
from scorebox.llm.vector_search import build_index, search
from tests.llm.corpora import with_conflicting_columns
from tests.support.tables import assert_same_rows, sorted_rows, read_table_rows


def vectors(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def generate_clustered_vectors(count: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(20, dimension))
    return rng.choice(centers, count) + 0.6 * rng.normal(size=(count, dimension))


def brute_force_knn(rows: list[tuple], step: int, k: int = 10) -> list[tuple]:
    nearest = []
    for query_id, query in sorted(row for row in rows if row[0] % step == 0):
        ranked = sorted(
            (math.dist(query, vector), key) for key, vector in rows if key != query_id
        )
        nearest += [
            (query_id, rank, key, score)
            for rank, (score, key) in enumerate(ranked[:k], 1)
        ]
    return nearest


def compute_recall(actual: list[tuple], exact: list[tuple]) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in exact}
    hits = [
        pytest.approx(score) == scores.get((query, key))
        for query, _, key, score in actual
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    return np.mean(hits)


def test_distance_estimates_are_unbiased_within_bounds_and_prune_most_candidates():
    points = generate_clustered_vectors(2050, 70)
    index_vectors = points[:2000]
    query_vectors = points[2000:]
    quantizer = Quantizer.fit(index_vectors[:500], cells=32, seed=1)
    codes = quantizer.encode(index_vectors)

    estimates, errors = DistanceEstimator(quantizer, codes).estimate(query_vectors)

    exact = ((query_vectors[:, None] - index_vectors) ** 2).sum(axis=2)
    z_scores = ((estimates - exact) / np.maximum(errors, 1e-6)).ravel()
    assert codes.bits.shape == (2000, 9)
    assert abs(z_scores.mean()) < 0.05 and np.mean(np.abs(z_scores) > 3) < 0.005
    assert np.mean(estimates - 3 * errors <= np.sort(exact)[:, [9]]) < 0.1


def test_recall_is_high_across_tiles_with_duplicate_vectors(cluster):
    points = generate_clustered_vectors(1500, 24)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    df = vectors(cluster, rows)
    index = build_index(df, sample_rows=300)

    result = search(index, df.filter("vec_id % 10 = 0"), lane_rows=40, shelf_rows=400)

    assert compute_recall(sorted_rows(result), brute_force_knn(rows, step=10)) > 0.99


def test_retains_neighbours_across_blocks_of_large_index_partition(spark):
    points = generate_clustered_vectors(7000, 16)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    df = vectors(spark, rows)

    result = search(build_index(df), df.filter("vec_id % 100 = 0"), lane_rows=4)

    assert compute_recall(sorted_rows(result), brute_force_knn(rows, step=100)) > 0.99


def test_deduplicates_results_by_id_keeping_nearest_vector(spark):
    df = vectors(
        spark, [(0, [1.0]), *((1, [2.0 + n]) for n in range(60)), (2, [100.0])]
    )

    result = search(build_index(df), df.filter("vec_id = 0"), neighbours=2)

    assert sorted_rows(result) == [(0, 1, 1, 1.0), (0, 2, 2, 99.0)]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = [(0, [1.0, 0.0]), (3, [0.0, 1.0]), (2, [0.0, -1.0]), (-4, [1.0, 0.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = vectors(
        spark, [*valid, *valid[:2], *enumerate(invalid, 10), (None, [1.0, 1.0])]
    )

    result = search(build_index(df), df)

    assert_same_rows(sorted_rows(result), brute_force_knn(valid, step=1))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_with_fewer_than_two_vectors(spark, rows):
    df = vectors(spark, rows)
    index = build_index(df)

    assert search(index, df).isEmpty()
    assert search(index, df.filter(lit(False))).isEmpty()


def test_recall_is_high_on_sample(spark, large_sample):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(large_sample, "embeddings")
    ]

    result = sorted_rows(queries.nearest_vectors(spark, large_sample))

    assert compute_recall(result, brute_force_knn(rows, step=100)) > 0.98
