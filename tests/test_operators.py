"""Test the general-purpose operators against brute-force reference implementations."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, levenshtein, lit

from scorebox.operators import sequences
from scorebox.operators.components import connected_components
from scorebox.operators.edits import find_pairs_within_one_edit
from scorebox.operators.fixed_point import BROADCAST_THRESHOLD_BYTES, solve_linear
from scorebox.operators.joins import skew_safe_join, filter_new_rows
from scorebox.operators.keys import assign_surrogate_keys
from scorebox.operators.neighbours import nearest_neighbours
from scorebox.operators.parallel import run_concurrently
from tests.support.tables import rows_of, sorted_rows


@pytest.fixture(scope="module")
def histories() -> dict:
    """Return ordered values per key. The hot key and the null key each span several slices."""
    rng = random.Random(1)
    lengths = {"hot": 150, None: 60, "a": 1, "b": 7, "z": 30}
    return {
        key: rng.choices([1, 1, 1, 2, -3], k=length) for key, length in lengths.items()
    }


@pytest.fixture(scope="module")
def history_rows(spark, histories):
    rows = [
        (key, pos, value)
        for key, seq in histories.items()
        for pos, value in enumerate(seq, 1)
    ]
    return spark.createDataFrame(rows, "key string, at long, value long")


def test_running_totals_carry_across_slices(histories, history_rows):
    amounts = {"total": col("value")}

    totals_df = sequences.with_running_totals(
        history_rows, ["key"], ["at"], amounts, slices=11
    )

    assert {
        (key, pos): total
        for key, pos, total in rows_of(totals_df, "key", "at", "total")
    } == {
        (key, pos): total
        for key, values in histories.items()
        for pos, total in enumerate(itertools.accumulate(values), 1)
    }
    assert (
        totals_df.filter("key = 'hot'")
        .select(sequences.SLICE_COLUMN)
        .distinct()
        .count()
        > 3
    )


def test_rolling_totals_span_block_boundaries(histories, history_rows):
    amounts = {"total": col("value")}

    totals_df = sequences.with_rolling_totals(
        history_rows, ["key"], "at", 5, amounts, block_rows=8
    )

    assert sorted(rows_of(totals_df, "key", "at", "total"), key=str) == sorted(
        (
            (key, pos, sum(values[max(0, pos - 5) : pos]))
            for key, values in histories.items()
            for pos in range(1, len(values) + 1)
        ),
        key=str,
    )


def test_consecutive_runs_span_slice_boundaries(histories, history_rows):
    expected = []
    for key, values in histories.items():
        end = 0
        for run_number, (value, run) in enumerate(itertools.groupby(values), 1):
            length = len(list(run))
            start, end = end + 1, end + length
            next_start = end + 1 if end < len(values) else None
            expected.append((key, run_number, value, length, start, end, next_start))

    runs_df = sequences.find_consecutive_runs(
        history_rows, ["key"], ["at"], "value", slices=60
    )

    assert sorted(rows_of(runs_df), key=str) == sorted(expected, key=str)


def test_surrogate_keys_are_unique_above_offset_and_independent_of_partitioning(spark):
    df = spark.range(50_000).select(col("id").cast("string").alias("name"))

    keys, repartitioned_keys = (
        dict(
            rows_of(
                assign_surrogate_keys(df.repartition(n), "key", "name", above=lit(99))
            )
        )
        for n in (1, 7)
    )

    assert keys == repartitioned_keys
    assert len(set(keys.values())) == 50_000
    assert min(keys.values()) > 99


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((499, leaf) for leaf in range(300, 499)),
        (500, 500),
    ]
    nodes_df = spark.range(503).toDF("node")

    result_df = connected_components(
        nodes_df, spark.createDataFrame(edges * 2, "a long, b long")
    )

    min_node_ids = [0] * 300 + [300] * 200 + [500, 501, 502]
    assert sorted_rows(result_df) == list(enumerate(min_node_ids))


def test_finds_all_pairs_within_one_edit(spark):
    texts = [
        "".join(letters)
        for n in range(4)
        for letters in itertools.product("aé𝔘", repeat=n)
    ]
    df = spark.createDataFrame(
        [
            (row_id % 2, row_id, text)
            for row_id, text in enumerate(texts * 3 + texts[1:])
        ],
        "team int, name int, text string",
    )
    pairs_df = (
        df.toDF("team", "name_a", "a")
        .join(df.toDF("team", "name_b", "b"), "team")
        .select("team", "name_a", "name_b", levenshtein("a", "b").alias("distance"))
    )

    result_df = find_pairs_within_one_edit(df, ["team"], "name", "text")

    assert sorted_rows(result_df) == sorted_rows(
        pairs_df.filter("name_a < name_b AND distance <= 1")
    )


@pytest.mark.parametrize(
    "scattered, huddled, identical", [(150, 60, 100), (3, 0, 0), (1, 0, 0)]
)
def test_nearest_neighbours_are_exact(spark, scattered, huddled, identical):
    rng = np.random.default_rng(1)
    points = [
        *rng.random((scattered, 3)).tolist(),
        *(0.5 + rng.normal(size=(huddled, 3)) * 1e-4).tolist(),
        *[[0.0, 1.0, 0.25]] * identical,
    ]
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)], ["n", *"xyz"]
    )

    actual = sorted_rows(nearest_neighbours(df, "n", list("xyz"), k=4))

    for point_id, point in enumerate(points):
        neighbours = [
            (other, dist)
            for source_id, _, other, dist in actual
            if source_id == point_id
        ]
        expected = sorted(math.dist(point, other) for other in points)[1:5]
        assert [dist for _, dist in neighbours] == pytest.approx(expected)
        assert [
            math.dist(point, points[other]) for other, _ in neighbours
        ] == pytest.approx(expected)
        assert len({other for other, _ in neighbours} - {point_id}) == len(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_THRESHOLD_BYTES])
def test_solves_linear_system_within_tolerance(spark, broadcast_bytes):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 30)) * (rng.random((30, 30)) < 0.2)
    matrix *= 0.9 / np.abs(matrix).sum(axis=1).max()
    constants = rng.normal(size=30)
    nodes_df = spark.createDataFrame(
        [(node, float(constant), 1.0, 10.0) for node, constant in enumerate(constants)],
        ["node", "constant", "weight", "sensitivity"],
    )
    edges_df = spark.createDataFrame(
        [
            (node, source, float(value))
            for (node, source), value in np.ndenumerate(matrix)
            if value
        ],
        ["node", "source", "coefficient"],
    )

    solution_df = solve_linear(
        nodes_df, edges_df, tolerance=1e-5, broadcast_bytes=broadcast_bytes
    )

    expected = np.linalg.solve(np.eye(30) - matrix, constants)
    values = [value for _, value in sorted_rows(solution_df, "node", "value")]
    assert values == pytest.approx(expected, abs=1e-5)


def test_broadcast_budget_is_shared_across_iterations(spark, broadcasts):
    size, budget = 10, 4_000
    nodes_df = spark.range(size).selectExpr(
        "id node", "1D constant", "1D weight", "10D sensitivity"
    )
    chain_df = spark.range(1, size).selectExpr(
        "id node", "id - 1 source", "0.9D coefficient"
    )

    solution_df = solve_linear(
        nodes_df, chain_df, tolerance=0.1, sweeps=1, broadcast_bytes=budget
    )

    expected = [10 * (1 - 0.9 ** (node + 1)) for node in range(size)]
    values = [value for _, value in sorted_rows(solution_df, "node", "value")]
    assert values == pytest.approx(expected, abs=0.1)
    # Each (node, value) row is estimated at 49 bytes.
    assert broadcasts.call_count == budget // (49 * size)


def test_null_safe_key_matching_is_opt_in(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "key string")
    summary_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, n int")

    assert sorted_rows(skew_safe_join(df, summary_df, "key")) == [("a", 1)]
    assert sorted_rows(skew_safe_join(df, summary_df, "key", nulls_match=True)) == [
        (None, 2),
        ("a", 1),
    ]
    assert sorted_rows(filter_new_rows(df, summary_df, ["key"])) == [
        (None,),
        ("b",),
        ("b",),
    ]


def test_concurrent_steps_finish_before_error_is_raised(spark):
    finished = []

    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )

    assert finished == [3]
