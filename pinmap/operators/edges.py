"""Polygon edge extraction and edge intersection detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pinmap.functions import geometry
from pinmap.functions.nested_grids import grid_level
from pinmap.operators.joins import spread
from pinmap.sources.scratch import materialize

SMALL_POLYGON_VERTICES = 16
MIN_CELL_SIZE = 2.0**-16


def polygon_level(rings: str = "rings") -> str:
    """Return SQL for the grid level that splits a polygon into about one cell per vertex.

    The level is derived from the perimeter, which bounds both the area and the edge lengths, so
    long, thin and scattered polygons get no more cells than compact ones.
    """
    cells_per_axis = f"greatest(sqrt({geometry.vertex_count(rings)}) - 1.5, 0.5)"
    cell_size = f"{geometry.perimeter(rings)} / 4 / {cells_per_axis}"
    first_vertex = f"get(flatten({rings}), 0)"
    return grid_level(cell_size, f"{first_vertex}.x", f"{first_vertex}.y")


def explode_edges(polygons: DataFrame) -> DataFrame:
    """Explode each polygon's `rings` into one row per `edge`."""
    passthrough_cols = [name for name in polygons.columns if name != "rings"]
    return (
        polygons.selectExpr(*passthrough_cols, "explode(rings) AS ring")
        .selectExpr(
            *passthrough_cols, f"explode({geometry.ring_vertex_pairs('ring')}) AS step"
        )
        .selectExpr(*passthrough_cols, f"{geometry.edge('step.a', 'step.b')} AS edge")
    )


def layer_edges(polygons: DataFrame, key: str) -> DataFrame:
    """Return `key` and `edge` rows for all polygons that have geometry."""
    return explode_edges(
        spread(polygons.select(key, "rings"), key).filter(geometry.has_geometry())
    )


def explode_edge_cells(edges: DataFrame) -> DataFrame:
    """Replicate each edge to every cell of width `side` that its bounding box touches."""

    def explode_axis(low: str, high: str) -> str:
        return f"explode(sequence(floor({low} / side), floor({high} / side)))"

    df = edges.selectExpr("*", f"{explode_axis('edge.y1', 'edge.y2')} AS cell_y")
    return df.selectExpr(
        "*", f"{explode_axis(geometry.west('edge'), geometry.east('edge'))} AS cell_x"
    )


def find_self_intersections(polygons: DataFrame, key: str) -> DataFrame:
    """Return `key` and `crossing_y` for every point where two edges of one polygon cross.

    Polygons with few vertices are checked within their row and shuffled only if they
    self-intersect. For the rest, only edges in the same cell of the polygon's grid are compared.
    """
    all_edges = f"flatten(transform(rings, r -> {geometry.ring_edges('r')}))"
    has_crossing = (
        f"exists(edges, a -> exists(edges, b -> {geometry.edges_cross('a', 'b')}))"
    )
    candidates = polygons.select(key, "rings").filter(
        f"""{geometry.has_geometry()} AND (
            {geometry.vertex_count()} > {SMALL_POLYGON_VERTICES}
            OR exists(array({all_edges}), edges -> {has_crossing}))"""
    )
    with_cell_size = spread(candidates, key).selectExpr(
        "*", f"power(4, {polygon_level()}) AS side"
    )
    return find_edge_intersections(explode_edges(materialize(with_cell_size)), key)


def find_edge_intersections(edges: DataFrame, key: str) -> DataFrame:
    """Return `key` and `crossing_y` of edge crossings per key, using `side` as its cell size."""
    return (
        _candidate_edge_pairs(edges, [key])
        .filter(f"edge < other_edge AND {geometry.edges_cross('edge', 'other_edge')}")
        .selectExpr(
            key, "side", f"{geometry.crossing_y('edge', 'other_edge')} AS crossing_y"
        )
    )


def find_touching_polygons(polygons: DataFrame, key: str) -> DataFrame:
    """Return `key` and `neighbour` for polygons whose boundaries share a point, in both orders."""
    edges = layer_edges(polygons, key)
    edges = edges.withColumn("side", lit(rms_edge_length(edges)))
    other_key = f"other_{key}"
    return (
        _candidate_edge_pairs(edges, [])
        .filter(f"{key} < {other_key} AND {geometry.edges_touch('edge', 'other_edge')}")
        .select(key, other_key)
        .distinct()
        .selectExpr(
            f"stack(2, {key}, {other_key}, {other_key}, {key}) AS ({key}, neighbour)"
        )
    )


def rms_edge_length(edges: DataFrame) -> float:
    """Return the root mean square edge length. At this cell size, edges average a few cells."""
    rms_length = expr(
        "sqrt(avg(power(edge.x2 - edge.x1, 2) + power(edge.y2 - edge.y1, 2)))"
    )
    return max(edges.agg(rms_length).first()[0] or 0.0, MIN_CELL_SIZE)


def _candidate_edge_pairs(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Self-join edges on `keys` and grid cell, prefixing right-side columns with `other_`.

    Two edges may share several cells; to avoid duplicates, only the southwesternmost one is used.
    """
    cells = explode_edge_cells(edges)
    join_keys = [*keys, "cell_x", "cell_y"]
    right = cells.withColumnsRenamed(
        {c: f"other_{c}" for c in cells.columns if c not in join_keys}
    )
    west = f"greatest({geometry.west('edge')}, {geometry.west('other_edge')})"
    south = "greatest(edge.y1, other_edge.y1)"
    is_first_shared_cell = (
        f"cell_x = floor({west} / side) AND cell_y = floor({south} / side)"
    )
    return cells.join(right.hint("merge"), join_keys).filter(is_first_shared_cell)
