"""Connected components of a graph stored in a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from scorebox.operators.joins import skew_safe_join
from scorebox.sources.scratch import Workspace, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` in `nodes` with its `component`, the smallest node reachable from it.

    `edges` has columns `a` and `b`, both of which must be in `nodes`. Each iteration contracts the
    graph by mapping every node to the minimum of its neighbourhood and merging nodes with the same
    target. The ordering alternates between node value, which collapses a star in one step, and a
    reseeded hash, which shrinks even a long chain by a steady fraction. The iteration count is
    therefore logarithmic in the graph size, with fewer edges each time. High-degree nodes are only
    aggregated or looked up, so their edges are never collected in a single task.
    """
    with Workspace(edges.sparkSession) as workspace:
        mappings = []
        edges = workspace.store(_normalize_edges(edges))
        while not edges.isEmpty():
            mappings.append(
                workspace.store(_compute_contraction_map(edges, turn=len(mappings)))
            )
            contracted = _relabel_nodes(
                _relabel_nodes(edges, mappings[-1], "a"), mappings[-1], "b"
            )
            edges = workspace.replace(edges, _normalize_edges(contracted))
        if not mappings:
            return nodes.withColumn("component", col("node"))

        # A node's root is its final target once its component is fully contracted.
        roots = mappings.pop()
        if mappings:
            for mapping in reversed(mappings):
                roots = _relabel_nodes(mapping, roots, "target")
            roots = workspace.store(roots)
        component_ids = roots.groupBy("target").agg(F.min("origin").alias("component"))
        labels = skew_safe_join(roots, component_ids, "target").select(
            "origin", "component"
        )
        labels = materialize(labels.withColumnRenamed("origin", "node"), "components")
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compute_contraction_map(edges: DataFrame, turn: int) -> DataFrame:
    """Map each `origin` to the `target` that sorts first among itself and its neighbours."""
    sort_keys = {
        endpoint: xxhash64(endpoint, lit(turn)) if turn % 2 else col(endpoint)
        for endpoint in ("a", "b")
    }
    min_endpoint = least(
        *(
            struct(sort_keys[endpoint].alias("order"), col(endpoint).alias("target"))
            for endpoint in sort_keys
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("origin"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("origin").agg(
        min_by("offer.target", "offer.order").alias("target")
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    lookup = mapping.select(col("origin").alias(column), col("target").alias("next"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("next", column)).drop("next")
