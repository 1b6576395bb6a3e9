"""Solver for sparse symmetric systems with one unknown per node, keeping all vectors in Spark.

Uses the Chronopoulos and Gear (1989) variant of conjugate gradients with a Jacobi (diagonal)
preconditioner. It needs only one set of inner products per iteration, so each is a single job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from scorebox.sources.scratch import Workspace


def conjugate_gradients(
    workspace: Workspace, nodes: DataFrame, edges: DataFrame, reduction: float
) -> DataFrame:
    """Solve `diagonal * x - sum(coefficient * x[source]) = target` and add `x` to `nodes`.

    `nodes` has `node`, `diagonal` and `target`; `edges` has `node`, `source` and `coefficient`,
    with at least one row per node. The matrix must be positive definite. Iteration stops once the
    residual has shrunk by the factor `reduction`. The result is stored in `workspace`.
    """
    residual = col("_residual")
    preconditioned = residual / col("diagonal")
    zeros = dict.fromkeys(["x", "_direction", "_image"], lit(0.0))
    state = nodes.withColumns(zeros | {"_residual": col("target")})
    checkpoints = []
    initial_norm_sq = prev_norm_sq = alpha = None
    while True:
        messages = edges.join(
            state.select("node", preconditioned).toDF("source", "_sent"), "source"
        )
        message_sums = messages.groupBy("node").agg(
            expr("sum(coefficient * _sent) AS _received")
        )
        matvec = residual - col("_received")
        state, (norm_sq, curvature) = workspace.measure(
            state.drop("_received").join(message_sums, "node"),
            F.sum(preconditioned * residual),
            F.sum(preconditioned * matvec),
        )
        workspace.discard(*checkpoints)
        checkpoints = [state]
        initial_norm_sq = initial_norm_sq or norm_sq
        if not norm_sq or norm_sq <= reduction**2 * initial_norm_sq:
            return state
        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        alpha = norm_sq / (curvature - (beta and beta * norm_sq / alpha))
        prev_norm_sq = norm_sq
        state = state.withColumns(
            {
                "_direction": preconditioned + beta * col("_direction"),
                "_image": matvec + beta * col("_image"),
            }
        ).withColumns(
            {
                "x": col("x") + alpha * col("_direction"),
                "_residual": residual - alpha * col("_image"),
            }
        )
