"""Minimum covariance determinant (MCD) estimates for many groups at once, in SQL alone.

The concentration step is that of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999): refit to the points nearest to the last fit, which lowers
the determinant. Here one step is one pass that sums moments per thin shell of distance, so no
group is ever sorted or gathered, however large. Matrices are flat arrays, row by row.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    log2,
    min_by,
    percentile_approx,
    posexplode,
    struct,
)

from scorebox.operators.joins import skew_safe_join
from scorebox.sources.scratch import Workspace, materialize

_SHELLS_PER_DOUBLING = 6
# A fit has settled once a step lowers the logarithm of its determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.01
# A fit takes under a kilobyte for up to ten dimensions.
_MAX_BROADCAST_FITS = 10_000
_IQR_OF_NORMAL = 1.349


def fit_mcd(
    points: DataFrame, floors: Sequence[float], support: float, min_points: int
) -> DataFrame:
    """Per `scope` of `points` (`scope`, `x`) with `min_points`: its `center` and `precision`.

    The fit is that of the share `support` of the points whose covariance has the least determinant,
    searched from the mean and from the medians. `floors`, one per dimension, are deviations whose
    squares are added to the variances: a statistic that is 0 for most points would otherwise make
    the covariance singular and any other value infinitely far.
    """
    with Workspace(points.sparkSession) as work:
        starts = _compute_initial_fits(points, floors, min_points)
        fits, (moving,) = work.measure(starts.hint("rebalance"), count_if("moving"))
        while moving:
            stepped = _run_concentration_step(
                points,
                _broadcast_if_small(fits.filter("moving"), moving),
                floors,
                support,
            )
            stepped, earlier = stepped.unionByName(fits.filter("NOT moving")), fits
            fits, (moving,) = work.measure(
                stepped.hint("rebalance"), count_if("moving")
            )
            work.discard(earlier)
        best = min_by(struct("center", "precision"), struct("log_det", "start"))
        chosen = fits.groupBy("scope").agg(best.alias("fit")).select("scope", "fit.*")
        return materialize(chosen, "mcd-fits")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of `x` by the `center` and `precision` in its row."""
    offset = [f"(x[{i}] - center[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {offset[i]} * {offset[j]}"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The squared distance that normally distributed points stay within at this `probability`."""
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


def _compute_initial_fits(
    points: DataFrame, floors: Sequence[float], min_points: int
) -> DataFrame:
    """Two first fits per scope: mean and covariance, and medians and interquartile ranges."""
    dimensions = range(len(floors))
    quartiles = (
        percentile_approx(col("x")[i], [0.25, 0.5, 0.75], 200) for i in dimensions
    )
    totals = points.groupBy("scope").agg(
        *_moment_aggregates(len(floors)), array(*quartiles).alias("q")
    )
    diagonal = (
        f"pow((q[{i}][2] - q[{i}][0]) / {_IQR_OF_NORMAL}, 2)" if i == j else "0d"
        for i in dimensions
        for j in dimensions
    )
    robust = expr(
        f"struct(transform(q, q -> q[1]) center, array({', '.join(diagonal)}) scatter)"
    )
    both = posexplode(array(_mean_and_scatter(len(floors), 1.0), robust)).alias(
        "start", "fit"
    )
    starts = totals.filter(col("n") >= min_points).select("scope", both)
    unrated = {"log_det": lit(math.inf), "moving": lit(True)}
    return _invert_covariance(starts, floors).withColumns(unrated)


def _run_concentration_step(
    points: DataFrame, fits: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Refit to the nearest `support` of the points. The shell on the border counts in part."""
    dimensions = len(floors)
    fit = ["scope", "start", "before"]
    shell = F.floor(
        _SHELLS_PER_DOUBLING * log2(squared_mahalanobis_distance(dimensions) + 0.01)
    )
    shells = (
        skew_safe_join(points, fits.withColumnRenamed("log_det", "before"), "scope")
        .groupBy(*fit, shell.alias("shell"))
        .agg(*_moment_aggregates(dimensions))
    )
    whole = Window.partitionBy("scope", "start")
    nearer = F.sum("n").over(whole.orderBy("shell")) - col("n")
    share = least((support * F.sum("n").over(whole) - nearer) / col("n"), lit(1.0))
    moments = [name for name in shells.columns if name not in (*fit, "shell")]
    inner = shells.withColumn("share", share).filter(col("share") > 0).groupBy(*fit)
    totals = inner.agg(*(expr(f"sum(share * {name}) AS {name}") for name in moments))
    # The inner part of a normal distribution has less variance than the whole, by this factor.
    consistency = support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    refitted = totals.select(
        *fit, _mean_and_scatter(dimensions, consistency).alias("fit")
    )
    moving = col("log_det") < col("before") - _CONVERGENCE_TOLERANCE
    return (
        _invert_covariance(refitted, floors).withColumn("moving", moving).drop("before")
    )


def _moment_aggregates(dimensions: int) -> list[Column]:
    sums = [f"sum(x[{i}]) AS sum_{i}" for i in range(dimensions)]
    products = [
        f"sum(x[{i}] * x[{j}]) AS sum_{i}_{j}"
        for i, j in _upper_triangle_indices(dimensions)
    ]
    return [expr(moment) for moment in ("count(*) AS n", *sums, *products)]


def _mean_and_scatter(dimensions: int, factor: float) -> Column:
    means = (f"sum_{i} / n" for i in range(dimensions))
    cells = (
        f"{factor}d * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"
        for i, j in itertools.product(range(dimensions), repeat=2)
    )
    return expr(
        f"struct(array({', '.join(means)}) center, array({', '.join(cells)}) scatter)"
    )


def _invert_covariance(rows: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Turn `fit` into `center`, `precision` and `log_det` by sweeping each pivot in turn."""
    size = len(floors)
    ridge = ", ".join(f"{floor**2}d" for floor in floors)
    row = f"int(at DIV {size})"
    column = f"at % {size}"
    pivot = f"m.cells[k * {size + 1}]"
    swept = expr(f"""aggregate(
            sequence(0, {size - 1}),
            struct(
                transform(
                    fit.scatter, (v, at) -> v + if({row} = {column}, array({ridge})[{column}], 0)
                ) AS cells,
                0d AS log_det
            ),
            (m, k) -> struct(
                transform(m.cells, (v, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / v
                    WHEN {row} = k OR {column} = k THEN v / {pivot}
                    ELSE v - m.cells[{row} * {size} + k] * m.cells[k * {size} + {column}] / {pivot}
                END) AS cells,
                m.log_det + ln({pivot}) AS log_det
            ),
            m -> array(struct(transform(m.cells, v -> -v) AS precision, m.log_det AS log_det))
        )""")
    return rows.select("*", "fit.center", inline(swept)).drop("fit")


def _broadcast_if_small(fits: DataFrame, count: int) -> DataFrame:
    return broadcast(fits) if count <= _MAX_BROADCAST_FITS else fits


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(dimensions), 2))


def _chi_square_cdf(value: float, degrees: int) -> float:
    """The distribution function, by the power series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    terms = (
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(60 + 2 * math.ceil(half))
    )
    return math.fsum(terms)
