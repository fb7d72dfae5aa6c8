"""Polygon intersection areas using trapezoidal decomposition.

Each polygon is split into horizontal slabs at every vertex and self-intersection. Within a slab,
edges keep their west-to-east order, so a window function can pair them into trapezoids under the
even-odd rule, regardless of ring order, orientation or self-intersections.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from pinmap.functions import geometry
from pinmap.operators.edges import find_edge_intersections, layer_edges, rms_edge_length
from pinmap.operators.joins import lookup_join, spread
from pinmap.sources.scratch import materialize

STRIPS_PER_COLUMN = 8
SLAB_BOUNDS = ("bottom", "top")


def split_edges_into_slabs(edges: DataFrame, key: str) -> DataFrame:
    """Split each key's edges into slabs from `bottom` to `top`, with `middle_x` at mid-height.

    The work is partitioned into strips of height `side`, a power of two, so that no task needs a
    whole polygon. Horizontal edges span no slab.
    """
    strips = "explode(sequence(floor(edge.y1 / side), floor(edge.y2 / side))) AS strip"
    low = "greatest(edge.y1, strip * side)"
    high = "least(edge.y2, (strip + 1) * side)"
    segments = edges.selectExpr("*", strips).selectExpr(
        "*", f"{low} AS low", f"{high} AS high"
    )
    segments = spread(segments, key, "strip")
    breakpoints = segments.selectExpr(
        key, "strip", "explode(array(low, high)) AS bottom"
    ).union(
        find_edge_intersections(edges, key).selectExpr(
            key, "floor(crossing_y / side)", "crossing_y"
        )
    )
    top = f"lead(bottom) OVER (PARTITION BY {key}, strip ORDER BY bottom) AS top"
    slabs = spread(breakpoints, key, "strip").distinct().selectExpr("*", top)
    middle_x = geometry.edge_x_at_y("edge", "(bottom + top) / 2")
    return (
        segments.join(slabs.hint("merge"), [key, "strip"])
        .filter("low <= bottom AND top <= high")
        .selectExpr(*edges.columns, "strip", "bottom", "top", f"{middle_x} AS middle_x")
    )


def intersection_areas(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return both keys, `shared_area` and total `left_area` for each overlapping polygon pair."""
    left_edges = layer_edges(left, left_key)
    right_edges = layer_edges(right, right_key)
    rms_length = rms_edge_length(
        left_edges.select("edge").union(right_edges.select("edge"))
    )
    strip_height = 2.0 ** math.floor(math.log2(rms_length))
    left_trapezoids = materialize(_trapezoids(left_edges, left_key, strip_height))
    right_trapezoids = _explode_grid_columns(
        _trapezoids(right_edges, right_key, strip_height), strip_height
    )
    join_keys = ["strip", "column"]
    right_trapezoids = right_trapezoids.withColumnsRenamed(
        {c: f"other_{c}" for c in right_trapezoids.columns if c not in join_keys}
    )

    # The overlap of two intervals is half the difference between the summed distances of opposite
    # endpoints (east to west) and of matching endpoints (east to east, west to west).
    opposite_gaps = _mean_gap("east", "other_west"), _mean_gap("other_east", "west")
    matching_gaps = _mean_gap("east", "other_east"), _mean_gap("west", "other_west")
    overlap = f"({' + '.join(opposite_gaps)} - {' - '.join(matching_gaps)}) / 2 * (top - bottom)"
    shared_areas = (
        spread(_explode_grid_columns(left_trapezoids, strip_height), *join_keys)
        .join(spread(right_trapezoids, *join_keys).hint("merge"), join_keys)
        .filter("bottom < other_top AND other_bottom < top")
        .filter("x_min < other_x_max AND other_x_min < x_max")
        .filter(
            f"column = floor(greatest(x_min, other_x_min) / {STRIPS_PER_COLUMN * strip_height}D)"
        )
        .withColumn("bottom", greatest("bottom", "other_bottom"))
        .withColumn("top", least("top", "other_top"))
        .groupBy(left_key, col(f"other_{right_key}").alias(right_key))
        .agg(expr(f"sum({overlap}) AS shared_area"))
        .filter("shared_area > 0")
    )
    left_area = expr(f"sum({_mean_gap('west', 'east')} * (top - bottom)) AS left_area")
    return lookup_join(
        shared_areas, left_trapezoids.groupBy(left_key).agg(left_area), [left_key]
    )


def _trapezoids(edges: DataFrame, key: str, strip_height: float) -> DataFrame:
    window = f"OVER (PARTITION BY {key}, strip, bottom ORDER BY middle_x)"
    return (
        split_edges_into_slabs(edges.withColumn("side", lit(strip_height)), key)
        .selectExpr(
            "*", f"lead(edge) {window} AS east", f"row_number() {window} AS place"
        )
        .filter("place % 2 = 1")
        .selectExpr(key, "strip", "bottom", "top", "edge AS west", "east")
    )


def _explode_grid_columns(trapezoids: DataFrame, strip_height: float) -> DataFrame:
    width = f"{STRIPS_PER_COLUMN * strip_height}D"
    return trapezoids.selectExpr(
        "*",
        f"least({', '.join(geometry.edge_x_at_y('west', y) for y in SLAB_BOUNDS)}) AS x_min",
        f"greatest({', '.join(geometry.edge_x_at_y('east', y) for y in SLAB_BOUNDS)}) AS x_max",
    ).selectExpr(
        "*", f"explode(sequence(floor(x_min / {width}), floor(x_max / {width}))) column"
    )


def _mean_gap(edge_a: str, edge_b: str) -> str:
    """Return SQL for the mean horizontal distance between two possibly crossing edges in a slab."""
    bottom_dx, top_dx = (
        f"({geometry.edge_x_at_y(edge_a, y)} - {geometry.edge_x_at_y(edge_b, y)})"
        for y in SLAB_BOUNDS
    )
    crossing_term = f"try_divide({bottom_dx} * {bottom_dx} + {top_dx} * {top_dx}, abs({bottom_dx} - {top_dx}))"
    return f"(IF({bottom_dx} * {top_dx} < 0, {crossing_term}, abs({bottom_dx} + {top_dx})) / 2)"
