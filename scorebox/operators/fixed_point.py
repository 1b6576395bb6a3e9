"""Distributed fixed-point solver for `value = step(value)`, with one value per node.

Plain iteration converges slowly when a few nodes have far more edges than the rest. Each
iteration therefore starts from the combination of recent results that minimizes the residual
(Anderson acceleration; Walker and Ni, 2011). The mixing weights need only a few inner products.
"""

import contextlib
import itertools
import logging
from collections.abc import Callable, Generator, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from scorebox.operators.joins import skew_safe_join
from scorebox.sources.scratch import Workspace, materialize, temporarily_stored

log = logging.getLogger(__name__)

_HISTORY_SIZE = 6

# Reset the history when the residual norm exceeds the smallest so far by this factor.
_DIVERGENCE_FACTOR = 10.0

# Relative changes below this are rounding noise, whatever error they would imply.
_ROUNDING_TOLERANCE = 1e-12

# Maximum total size of the nodes and values broadcast during one solve, across all sweeps.
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
_ROW_BYTES = 48

# Repartitioning the edges for broadcast joins is not worth it for fewer passes than this.
_INITIAL_PASSES = 8

_TERMS_PER_TASK = 1_000_000


def solve_fixed_point(
    nodes: DataFrame, step: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Iterate until no node's `error` exceeds `tolerance` and return `nodes` with final values.

    `nodes` has an initial `value` and a positive `weight`, used in the residual inner products.
    `step` takes these rows and adds two columns, keeping all others: `next`, an improved value, and
    `error`, a bound on its distance from the solution. Plain iteration of `step` must converge.
    """
    if nodes.isEmpty():
        return nodes
    state, history_slots, checkpoints = nodes, [], []
    gram = np.empty((0, 0))
    min_residual_norm = np.inf
    with Workspace(nodes.sparkSession) as workspace:
        for iteration in itertools.count():
            history_slots = [*history_slots, iteration % _HISTORY_SIZE][-_HISTORY_SIZE:]
            updated, (error, *inner_products) = _checkpoint_iteration(
                workspace, step(state), history_slots
            )
            workspace.discard(*checkpoints)
            checkpoints = [updated]
            log.debug("Pass %d: error at most %s", iteration + 1, error)
            if error <= tolerance:
                solution = updated.withColumn("value", col("next")).select(
                    nodes.columns
                )
                return materialize(solution, "fixed-point")
            if not np.isfinite(error):
                raise ArithmeticError("The iteration diverges")

            residual_norm = np.sqrt(inner_products[-1])
            if residual_norm > _DIVERGENCE_FACTOR * min_residual_norm:
                history_slots, inner_products = history_slots[-1:], inner_products[-1:]
            min_residual_norm = min(min_residual_norm, residual_norm)
            gram = _extend_gram_matrix(gram, inner_products)
            slot_weights = zip(history_slots, _solve_mixing_weights(gram))
            mixed_value = sum(
                col(f"_result{slot}") * float(weight) for slot, weight in slot_weights
            )
            state = updated.withColumn("value", mixed_value).drop("next", "error")


def solve_linear(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float,
    sweeps: int = 4,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Solve `value = constant + sum(coefficient * value of source)` for every node.

    `edges` has one row per `node` and `source`, with a `coefficient`; iterating the equation must
    converge. `nodes` should be materialized, and has `node`, `constant`, `weight` and
    `sensitivity`: the overall error is bounded by the largest product of a node's last change and
    its sensitivity. Each pass applies the equation `sweeps` times.

    A broadcast collects its rows on the driver, so all sweeps together broadcast at most
    `broadcast_bytes` of values. The remaining sweeps shuffle the values to pre-partitioned edges.
    """
    num_nodes, key_bytes = nodes.selectExpr(
        "count(*)", "sum(octet_length(string(node)))"
    ).first()
    bytes_per_pass = sweeps * ((key_bytes or 0) + num_nodes * _ROW_BYTES)
    broadcast_passes = broadcast_bytes // max(bytes_per_pass, 1)
    if not num_nodes or broadcast_passes >= _INITIAL_PASSES:
        return _run_linear_solver(nodes, edges, tolerance, sweeps, broadcast_passes)

    # Replace node names with numeric IDs to reduce the shuffle size.
    with Workspace(nodes.sparkSession) as workspace:
        indexed_nodes = workspace.store(
            nodes.withColumns(
                {"_name": col("node"), "node": monotonically_increasing_id()}
            )
        )
        for endpoint in ("node", "source"):
            node_ids = (
                indexed_nodes.select("_name", "node")
                .toDF(endpoint, "_number")
                .hint("shuffle_hash")
            )
            edges = (
                skew_safe_join(edges, node_ids, endpoint)
                .drop(endpoint)
                .withColumnRenamed("_number", endpoint)
            )
        solution = _run_linear_solver(
            indexed_nodes, edges, tolerance, sweeps, broadcast_passes=0
        )
        return solution.withColumn("node", col("_name")).drop("_name")


def _run_linear_solver(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float,
    sweeps: int,
    broadcast_passes: int,
) -> DataFrame:
    """Run the `solve_linear` iteration, broadcasting values in the first `broadcast_passes` only."""
    # A self-loop on each node adds its constant and exposes its previous value.
    terms = edges.selectExpr(
        "node", "source", "coefficient", "0D AS constant", "false AS own"
    )
    self_loops = nodes.selectExpr("node", "node", "0D", "constant", "true")
    error = _change_above_rounding(expr("next - previous"), col("next")) * col(
        "sensitivity"
    )

    with (
        temporarily_stored(nodes.sparkSession, terms.union(self_loops)) as terms,
        contextlib.closing(
            _iter_sweep_functions(terms, broadcast_passes)
        ) as sweep_functions,
    ):

        def step(state: DataFrame) -> DataFrame:
            sweep = next(sweep_functions)
            values = state.selectExpr("node", "value AS next")
            for _ in range(sweeps):
                values = sweep(values.selectExpr("node AS source", "next AS value"))
            updated = values.hint("shuffle_hash").join(state, "node")
            return updated.withColumn("error", error).drop("previous")

        return solve_fixed_point(
            nodes.withColumn("value", col("constant")), step, tolerance
        )


def _iter_sweep_functions(
    terms: DataFrame, broadcast_passes: int
) -> Generator[Callable[[DataFrame], DataFrame]]:
    """Yield one function per pass that applies the materialized `terms` to the source values."""
    if broadcast_passes:
        with _cached(
            terms.repartition(terms.rdd.getNumPartitions() or 1, "node")
        ) as by_node:
            for _ in range(broadcast_passes):
                yield lambda values: _sum_terms_by_node(
                    by_node.join(broadcast(values), "source")
                )

    num_terms = terms.count()
    num_partitions = max(
        terms.sparkSession.sparkContext.defaultParallelism, num_terms // _TERMS_PER_TASK
    )
    # Salt the terms of each skewed source and replicate its value to every salt bucket. A bucket is
    # at most a quarter of a partition, so there are fewer than four such sources per partition.
    num_salts = ceil(count("*") / (num_terms // (4 * num_partitions) + 1)).alias(
        "lanes"
    )
    skewed = terms.groupBy("source").agg(num_salts).filter("lanes > 1")
    skewed_sources, max_salts = skewed.agg(
        collect_list("source"), F.max("lanes")
    ).first()
    num_salts = when(col("source").isin(skewed_sources), max_salts or 1).otherwise(1)
    join_keys = ["source", "lane"]
    salted = terms.withColumn("lane", pmod(F.hash("node"), num_salts)).repartition(
        num_partitions, *join_keys
    )
    with _cached(salted) as by_source:

        def sweep_with_shuffle(values: DataFrame) -> DataFrame:
            replicated = values.withColumn(
                "lane", explode(sequence(lit(0), num_salts - 1))
            )
            replicated = replicated.repartition(num_partitions, *join_keys).hint(
                "shuffle_hash"
            )
            return _sum_terms_by_node(by_source.join(replicated, join_keys))

        # Spark uses the partitioning of a cached DataFrame only once the cache is populated.
        by_source.count()
        yield from itertools.repeat(sweep_with_shuffle)


def _sum_terms_by_node(joined_terms: DataFrame) -> DataFrame:
    """Compute each node's `next` and `previous` value from terms joined to their source values."""
    return joined_terms.groupBy("node").agg(
        expr("sum(constant + coefficient * value) AS next"),
        expr("sum(value) FILTER (WHERE own) AS previous"),
    )


@contextlib.contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _change_above_rounding(change: Column, value: Column) -> Column:
    """Return the absolute `change` to `value` in excess of rounding noise."""
    noise = _ROUNDING_TOLERANCE * greatest(F.abs(value), lit(1.0))
    return greatest(F.abs(change) - noise, lit(0.0))


def _checkpoint_iteration(
    workspace: Workspace, updated: DataFrame, slots: list[int]
) -> tuple[DataFrame, list]:
    """Checkpoint an iteration, recording its result and residual in the last of `slots`.

    Also returns its maximum error and the inner product of its residual with that of each slot.
    """
    latest_slot = slots[-1]
    with_residual = updated.withColumns(
        {
            f"_result{latest_slot}": col("next"),
            f"_move{latest_slot}": expr("next - value"),
        }
    )
    inner_products = (
        f"sum(weight * _move{latest_slot} * _move{slot})" for slot in slots
    )
    return workspace.measure(with_residual, F.max("error"), *map(expr, inner_products))


def _extend_gram_matrix(gram: np.ndarray, inner_products: list[float]) -> np.ndarray:
    """Add the latest residual's `inner_products` to the Gram matrix, dropping evicted residuals."""
    num_retained = len(inner_products) - 1
    extended = np.empty((num_retained + 1, num_retained + 1))
    extended[:num_retained, :num_retained] = gram[
        len(gram) - num_retained :, len(gram) - num_retained :
    ]
    extended[num_retained, :] = extended[:, num_retained] = inner_products
    return extended


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimize the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram))
    cosines = gram / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
