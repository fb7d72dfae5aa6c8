"""Reconstruct polygon rings from the west and east boundary segments computed per tile.

Running sums along each line both derive the horizontal edges that connect these segments and
cancel the boundaries shared by adjacent tiles. Only the final edges of a polygon are aggregated
and ordered into rings.
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lead

from pinmap.functions.geometry import RINGS_TYPE, point
from pinmap.operators.sweep import SNAP_TOLERANCE

RINGS = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))


def trace_rings(sides_df: DataFrame, key: str) -> DataFrame:
    """Return `key` and the closed, correctly oriented `rings` of each polygon with nonzero area."""
    endpoints = point("x_low", "low"), point("x_high", "high")
    segments_df = sides_df.selectExpr(
        key,
        *_orient_endpoints(*endpoints, "direction"),
        "xxhash64(x1, y1, x2, y2) AS line",
    )
    boundary_df = segments_df.filter("a.x != b.x").union(
        _net_axis_aligned_segments(segments_df, key)
    )

    def assemble_batch(polygons: pa.Array) -> pa.Array:
        return pa.array(
            [_assemble_rings(segments.as_py()) or None for segments in polygons], RINGS
        )

    grouped_df = boundary_df.groupBy(key).agg(
        expr("sort_array(array_agg(struct(a, b, line))) steps")
    )
    return grouped_df.select(
        key, arrow_udf(assemble_batch, RINGS_TYPE)("steps").alias("rings")
    )


def _orient_endpoints(start: str, end: str, sign: str) -> tuple[str, str]:
    return (
        f"IF({sign} > 0, {start}, {end}) AS a",
        f"IF({sign} > 0, {end}, {start}) AS b",
    )


def _net_axis_aligned_segments(segments_df: DataFrame, key: str) -> DataFrame:
    """Return the net directed boundary segments along each vertical and horizontal line."""
    deltas_df = segments_df.selectExpr(
        key,
        """stack(4, false, a.y, a, -1, false, b.y, b, 1,
            true, a.x, a, int(a.x = b.x), true, b.x, b, -int(a.x = b.x)
        ) AS (upright, offset, corner, change)""",
    )
    vertices_df = deltas_df.groupBy(key, "upright", "offset", "corner").agg(
        F.sum("change").alias("net")
    )
    line_window = Window.partitionBy(key, "upright", "offset").orderBy("corner")
    flows_df = vertices_df.filter("net != 0").withColumns(
        {
            "flow": F.sum("net").over(line_window),
            "following": lead("corner").over(line_window),
        }
    )
    line_expr = (
        "explode(array_repeat(xxhash64(upright, offset), int(abs(flow)))) AS line"
    )
    return flows_df.selectExpr(
        key, *_orient_endpoints("corner", "following", "flow"), line_expr
    )


def _assemble_rings(segments: list[dict]) -> list[list[tuple[float, float]]]:
    """Traverse the segments and emit a ring per cycle, keeping only corners and junctions."""
    adjacency, rings = defaultdict(list), []
    for seg in segments:
        adjacency[tuple(seg["a"].values())].append(
            (tuple(seg["b"].values()), seg["line"])
        )
    junctions = {
        vertex for vertex, out_edges in adjacency.items() if len(out_edges) > 1
    }
    for vertex in list(adjacency):
        path = {}
        while adjacency[vertex]:
            path[vertex] = adjacency[vertex].pop()
            vertex, cycle = path[vertex][0], []
            while vertex in path:
                start, (end, line) = path.popitem()
                cycle += [(start, line)] * (math.dist(start, end) > SNAP_TOLERANCE)
            pairs = zip(cycle, cycle[1:] + cycle[:1])
            corners = [
                v for (v, line), (_, prev) in pairs if line != prev or v in junctions
            ]
            if len(corners) >= 3:
                rings.append([corners[0], *reversed(corners)])
    return rings
