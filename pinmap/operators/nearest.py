"""Exact nearest-neighbour searches: k nearest points to a centre and nearest polygon to a point."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    sqrt,
    when,
)

from pinmap.functions import geometry
from pinmap.functions.grid import (
    cell_index,
    merged_bounds,
    squared_distances_to_box,
    with_point_bounds,
)
from pinmap.functions.parsing import is_finite
from pinmap.operators.edges import explode_edge_cells, layer_edges
from pinmap.operators.joins import lookup_join
from pinmap.operators.ranking import top_k
from pinmap.sources.scratch import materialize, materialize_with_stats

CELL_COLUMNS = ["cell_x", "cell_y"]
TILE_COLUMNS = ["tile_x", "tile_y"]
# Leaf cells are 1/4096 degree wide, four levels of 32x32 subdivision below a quadrant.
LEAVES_PER_DEGREE = 4096
STEP_BITS = 5
QUADRANT_BITS = 20
TILES_PER_REACH = 16


def nearest_points(
    centres: DataFrame, points: DataFrame, centre_key: str, point_key: str, k: int
) -> DataFrame:
    """Return the `k` nearest points to each centre, with `distance` and `distance_rank`.

    Both inputs need `x` and `y`. There is no distance limit. Ties are broken by the smallest
    `point_key`, and duplicate points count once.

    The search descends a grid pyramid of non-empty cells. At each level, the nearest cells that
    together contain `k` points give an upper bound on the distance, and cells beyond it are
    pruned. Only points in the remaining leaf cells are compared with a centre.
    """
    index_limit = 2**QUADRANT_BITS
    leaf_exprs = [
        f"greatest(least(floor({axis} * {LEAVES_PER_DEGREE}), {index_limit - 1}), {-index_limit}) AS cell_{axis}"
        for axis in "xy"
    ]
    points = points.filter(is_finite("x", "y")).selectExpr(
        point_key, "x", "y", *leaf_exprs
    )
    leaves = materialize(
        with_point_bounds(points).groupBy(CELL_COLUMNS).agg(*merged_bounds())
    )

    quadrants = "stack(4, -1L, -1L, -1L, 0L, 0L, -1L, 0L, 0L) AS (cell_x, cell_y)"
    frontier = centres.selectExpr(
        centre_key, "x AS centre_x", "y AS centre_y", quadrants
    )
    for shift in reversed(range(0, QUADRANT_BITS, STEP_BITS)):
        children = lookup_join(_pyramid_level(leaves, shift), frontier, CELL_COLUMNS)
        frontier = _candidate_cells(children, centre_key, k)

    candidate_leaves = materialize_with_stats(frontier)
    candidate_points = lookup_join(
        points, candidate_leaves, CELL_COLUMNS, "semi"
    ).distinct()
    top_per_location = top_k(candidate_points, ["x", "y"], [point_key], k, "place")
    distance = "sqrt((x - centre_x) * (x - centre_x) + (y - centre_y) * (y - centre_y))"
    candidate_pairs = lookup_join(
        top_per_location, candidate_leaves, CELL_COLUMNS
    ).selectExpr(centre_key, point_key, f"{distance} AS distance")
    return top_k(
        candidate_pairs, [centre_key], ["distance", point_key], k, "distance_rank"
    )


def nearest_boundary(
    points: DataFrame,
    polygons: DataFrame,
    key: str,
    radius: float,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Add the `key` and `distance` of the nearest polygon boundary, or nulls beyond `radius`.

    Polygons within `tolerance` of the minimum distance tie, and the smallest key is chosen. Each
    distinct point is evaluated once, against only the candidate edges for its tile.
    """
    tile_exprs = {
        f"tile_{axis}": cell_index(axis, radius / TILES_PER_REACH) for axis in "xy"
    }
    locations = (
        points.filter(is_finite("x", "y"))
        .select("x", "y")
        .distinct()
        .withColumns(tile_exprs)
    )
    candidates = _candidate_edges(
        locations.select(TILE_COLUMNS).distinct(), polygons, key, radius
    )
    polygon_distance = col("own_distance")
    min_distance = col("distance")
    nearest = (
        lookup_join(locations, candidates, TILE_COLUMNS)
        .groupBy("x", "y", key)
        .agg(
            F.min(expr(geometry.distance_to_edge("edge", "x", "y"))).alias(
                "own_distance"
            )
        )
        .withColumn(
            "distance", F.min(polygon_distance).over(Window.partitionBy("x", "y"))
        )
        .filter(
            (min_distance <= radius) & (polygon_distance <= min_distance + tolerance)
        )
        .groupBy("x", "y")
        .agg(F.min(key).alias(key), F.min(min_distance).alias("distance"))
    )
    return lookup_join(points, nearest, ["x", "y"], "left")


def _pyramid_level(leaves: DataFrame, shift: int) -> DataFrame:
    """Return the non-empty cells `2 ** shift` leaves wide, with their parent in `CELL_COLUMNS`."""
    child_exprs = (
        shiftright(f"cell_{axis}", shift).alias(f"child_{axis}") for axis in "xy"
    )
    parent_exprs = {
        f"cell_{axis}": shiftright(f"child_{axis}", STEP_BITS) for axis in "xy"
    }
    cells = leaves.groupBy(*child_exprs).agg(
        *merged_bounds(), count("*").alias("leaves")
    )
    return cells.withColumns(parent_exprs)


def _candidate_cells(children: DataFrame, centre_key: str, k: int) -> DataFrame:
    """For each centre, keep the child cells that may contain one of its `k` nearest points."""
    min_dist_sq, max_dist_sq = map(
        expr, squared_distances_to_box("centre_x", "centre_y")
    )
    centre_window = Window.partitionBy(centre_key)
    upper_bound = when(col("passed") >= k, col("farthest"))
    return (
        children.withColumns(
            {"nearest": sqrt(min_dist_sq), "farthest": sqrt(max_dist_sq)}
        )
        .withColumn("passed", F.sum("leaves").over(centre_window.orderBy("farthest")))
        .withColumn("bound", F.min(upper_bound).over(centre_window))
        .filter("bound IS NULL OR nearest <= bound")
        .selectExpr(
            centre_key, "centre_x", "centre_y", "child_x AS cell_x", "child_y AS cell_y"
        )
    )


def _candidate_edges(
    tiles: DataFrame, polygons: DataFrame, key: str, radius: float
) -> DataFrame:
    """For each tile, find the nearby edges that could be nearest to one of its points.

    Keeps edges whose distance to the tile centre is within about a tile diagonal of the minimum.
    """
    tile_size = radius / TILES_PER_REACH
    edges = explode_edge_cells(
        layer_edges(polygons, key).withColumn("side", lit(radius))
    )
    edges = materialize_with_stats(edges.drop("side"))
    distance = geometry.distance_to_edge(
        "edge", *(f"(({axis} + 0.5D) * {tile_size}D)" for axis in TILE_COLUMNS)
    )

    def join_nearby_edges(df: DataFrame) -> DataFrame:
        for tile_col, cell_col in zip(TILE_COLUMNS, CELL_COLUMNS):
            parent_cell = cell_index(tile_col, TILES_PER_REACH)
            df = df.withColumn(
                cell_col, explode(sequence(parent_cell - 1, parent_cell + 1))
            )
        return lookup_join(df, edges, CELL_COLUMNS).withColumn("gap", expr(distance))

    min_distances = (
        join_nearby_edges(tiles).groupBy(TILE_COLUMNS).agg(F.min("gap").alias("least"))
    )
    return (
        join_nearby_edges(min_distances)
        .filter(f"gap <= least + {1.5 * tile_size}D")
        .select(*TILE_COLUMNS, key, "edge")
    )
