"""Exact k-nearest-neighbour search for low-dimensional points in the unit cube.

Each point is first compared with adjacent points on a Z-order curve, which gives a radius
guaranteed to contain its neighbours. The search then covers only the grid cells within that
radius, using a cell size close to the radius. Dense regions get finer grids, so the work per
point does not grow with the number of points.
"""

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    transform,
)

from scorebox.operators.joins import skew_safe_join
from scorebox.operators.parallel import ensure_parallelism
from scorebox.operators.ranking import top_n_per_group
from scorebox.sources.scratch import materialize

# Use several shifted curves so that no discontinuity separates nearby points on all of them.
_CURVE_SHIFTS = (0.0, 0.2763, 0.5528, 0.8291)

# Grid level n has cells of side 2 ** -n.
_FINEST_LEVEL = 50

# Margin for rounding error in the distances.
_RADIUS_SAFETY_FACTOR = 1 + 1e-9


def nearest_neighbours(
    points: DataFrame, id_col: str, coord_cols: Sequence[str], k: int
) -> DataFrame:
    """Find each point's `k` nearest neighbours by Euclidean distance over `coord_cols`.

    `id_col` identifies a point. Returns `id_col`, `neighbour_no` (from 1), `neighbour` and
    `distance`. Points with identical coordinates share a single search.
    """
    points = materialize(
        points.select(id_col, array(*coord_cols).alias("spot")), "points"
    )
    # Only the first k + 1 points at the same coordinates can be among any point's k nearest.
    candidates = materialize(
        top_n_per_group(points, ["spot"], [id_col], k + 1, "place").drop("place"),
        "candidates",
    )
    search_radii = materialize(
        _compute_search_radii(candidates, len(coord_cols), k), "search-radii"
    )

    grid_index = _assign_grid_cells(
        candidates.toDF("neighbour", "other"), search_radii, len(coord_cols)
    )
    # Force a sort-merge join: both sides are far larger than Spark's broadcast size estimates.
    pairs = (
        _explode_search_cells(ensure_parallelism(search_radii), len(coord_cols))
        .join(
            grid_index.hint("merge"),
            ["level", *(f"cell{axis}" for axis in range(len(coord_cols)))],
        )
        .withColumn(
            "distance", _euclidean_distance(col("spot"), col("other"), len(coord_cols))
        )
        .filter(col("distance") <= col("radius"))
        .select("spot", "neighbour", "distance")
    )
    nearest = top_n_per_group(
        pairs, ["spot"], ["distance", "neighbour"], k + 1, "place"
    )
    neighbours = skew_safe_join(points, nearest, "spot").filter(
        col(id_col) != col("neighbour")
    )
    return top_n_per_group(neighbours, [id_col], ["place"], k, "neighbour_no").select(
        id_col, "neighbour_no", "neighbour", "distance"
    )


def _compute_search_radii(candidates: DataFrame, dimensions: int, k: int) -> DataFrame:
    """For each `spot`, compute a `radius` containing at least k + 1 candidates and its grid `level`."""
    z_ordered = (
        candidates.select("spot", explode(lit(list(_CURVE_SHIFTS))).alias("shift"))
        .withColumn("position", _z_order_value(dimensions))
        .repartitionByRange("shift", "position", "spot")
        .withColumn("stretch", spark_partition_id())
    )
    curve_window = Window.partitionBy("stretch", "shift").orderBy("position", "spot")
    nearby = collect_list("spot").over(curve_window.rowsBetween(-2 * k, 2 * k))
    distances = transform(
        "nearby", lambda other: _euclidean_distance(col("spot"), other, dimensions)
    )
    cube_diagonal = lit(dimensions**0.5)
    radius = (
        coalesce(F.min(get(sort_array(distances), k)), cube_diagonal)
        * _RADIUS_SAFETY_FACTOR
    )
    # The logarithm of a zero radius is null, which `least` ignores.
    level = least(floor(-log2("radius")), lit(_FINEST_LEVEL))
    return (
        materialize(z_ordered, "curves")
        .withColumn("nearby", nearby)
        .groupBy("spot")
        .agg(radius.alias("radius"))
        .withColumn("level", level)
    )


def _z_order_value(dimensions: int) -> Column:
    """Compute the Z-order value of `spot` offset by `shift`, by interleaving its coordinate bits."""
    bits_per_axis = 62 // dimensions
    terms = (
        f"shiftleft(bigint((spot[{axis}] + shift) * {2 ** (bits_per_axis - 1)}) >> {bit} & 1,"
        f" {bit * dimensions + axis})"
        for axis in range(dimensions)
        for bit in range(bits_per_axis)
    )
    return expr(" | ".join(terms))


def _explode_search_cells(search_radii: DataFrame, dimensions: int) -> DataFrame:
    """Explode each query point into one row per grid cell within its search radius."""
    cell_size, radius = col("side"), col("radius")
    cells = search_radii.withColumns({"side": F.pow(0.5, "level"), "gap": lit(0.0)})
    for axis in range(dimensions):
        coord = col("spot")[axis]
        cell = col(f"cell{axis}")
        cell_range = sequence(
            floor((coord - radius) / cell_size), floor((coord + radius) / cell_size)
        )
        axis_distance = greatest(
            cell * cell_size - coord, coord - (cell + 1) * cell_size, lit(0.0)
        )
        cells = (
            cells.withColumn(f"cell{axis}", explode(cell_range))
            .withColumn("gap", col("gap") + axis_distance * axis_distance)
            .filter(col("gap") <= radius * radius)
        )
    return cells


def _assign_grid_cells(
    candidates: DataFrame, search_radii: DataFrame, dimensions: int
) -> DataFrame:
    """Assign each candidate to its cell at every grid level in use (at most about fifty)."""
    levels = search_radii.agg(collect_set("level")).first()[0]
    with_levels = candidates.withColumn(
        "level", explode(lit(levels).cast("array<long>"))
    )
    cell_size = F.pow(0.5, "level")
    return with_levels.withColumns(
        {
            f"cell{axis}": floor(col("other")[axis] / cell_size)
            for axis in range(dimensions)
        }
    )


def _euclidean_distance(left: Column, right: Column, dimensions: int) -> Column:
    deltas = [left[axis] - right[axis] for axis in range(dimensions)]
    return sqrt(_sum(delta * delta for delta in deltas))


def _sum(terms: Iterable[Column]) -> Column:
    return functools.reduce(operator.add, terms)
