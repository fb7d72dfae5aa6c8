"""Polygon overlap resolution using a tiled plane sweep.

Tiles are cells of nested grids, subdivided wherever vertices are dense. Each tile is swept once,
regardless of how many polygons overlap it. Heavily overlapping polygons that finer tiles cannot
separate are first swept in salted partitions, each of which emits only its visible boundaries.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    xxhash64,
)

from pinmap.functions import geometry
from pinmap.functions.grid import BOX_COLUMNS, BoundingBox
from pinmap.functions.nested_grids import COARSEST_LEVEL, grid_level
from pinmap.operators.edges import explode_edges, polygon_level
from pinmap.operators.joins import lookup_join
from pinmap.operators.sweep import (
    SEGMENT_DTYPE,
    SEGMENT_FIELDS,
    compute_owner_boundaries,
)
from pinmap.operators.tiles import map_groups
from pinmap.operators.tracing import trace_rings
from pinmap.sources.scratch import Measured, materialize, materialize_with_stats

TILE_COLUMNS = ["level", "tile_x", "tile_y"]
TILE_VERTICES = 512
TILE_POLYGONS = 1024
MERGE_FAN_IN = 8
# The coarsest tiles are this many levels above the largest polygon, so that few are nearly empty.
LEVELS_ABOVE = 3


def dissolve(polygons: DataFrame, key: str, by: str) -> DataFrame:
    """Return the `rings` of the polygon union for each `by` group, omitting zero-area groups."""
    return trace_rings(
        resolve_overlaps(polygons, key, [by]).filter("direction != 0"), by
    )


def resolve_overlaps(
    polygons: DataFrame, key: str, dissolve_by: Sequence[str] = ()
) -> DataFrame:
    """Return the boundary segments (see `sweep`) of the area assigned to each polygon.

    A polygon that lost any area also gets a marker row with a `direction` of 0. Overlaps are
    assigned to the polygon with the smallest bounding box by longest side, then the smallest key.
    With `dissolve_by`, polygons are compared only within their group and their areas are unioned.
    """
    bounds = dict(zip(BOX_COLUMNS, map(expr, geometry.bounds())))
    valid_polygons = polygons.select(*dissolve_by, key, "rings").filter(
        geometry.has_geometry()
    )
    with_bounds = valid_polygons.withColumns(bounds).filter("x_min IS NOT NULL")
    with_bounds = with_bounds.selectExpr(
        "*", "greatest(x_max - x_min, y_max - y_min) AS size"
    )
    with_bounds = materialize_with_stats(
        with_bounds, top=expr(f"max({grid_level('size', 'x_min', 'y_min')})")
    )
    tile_keys = [*dissolve_by, *TILE_COLUMNS]
    tiled = _explode_tiles(with_bounds, key, dissolve_by)
    depth = ceil(log(float(MERGE_FAN_IN), count("*") / TILE_POLYGONS)).alias("depth")
    hot_tiles = materialize_with_stats(
        tiled.groupBy(tile_keys).agg(depth).filter("depth > 0"), deepest=F.max("depth")
    )

    geometries = with_bounds.reshaped(with_bounds.frame.select(key, "size", "rings"))
    tiled = lookup_join(
        lookup_join(tiled, hot_tiles, tile_keys, "left"), geometries, [key]
    )
    placeholders = (f"0D AS {name}" for name in ("x_low", "x_high"))
    segments = (
        explode_edges(tiled.fillna(0, ["depth"]))
        .filter(
            "edge.y2 > tile_y * power(4, level) AND edge.y1 < (tile_y + 1) * power(4, level)"
        )
        .selectExpr(
            "*",
            "edge.*",
            "edge.y1 AS low",
            "edge.y2 AS high",
            *placeholders,
            "1D AS direction",
        )
        .drop("edge")
    )

    def sweep_tiles(df: DataFrame, num_salts: int) -> DataFrame:
        def sweep_group(table: pa.Table) -> pa.Table:
            return _sweep_tile(table.drop_columns("part"), key, bool(dissolve_by))

        salted = df.withColumn("part", pmod(xxhash64(key), lit(num_salts)))
        return materialize(
            map_groups(
                salted, [*tile_keys, "part"], sweep_group, df.schema.toNullable()
            )
        )

    for depth in range(hot_tiles.statistics["deepest"] or 0, 0, -1):
        is_hot = col("depth") >= depth
        segments = sweep_tiles(segments.filter(is_hot), MERGE_FAN_IN**depth).union(
            segments.filter(~is_hot)
        )
    return sweep_tiles(segments, 1)


def _explode_tiles(
    polygons: Measured, key: str, group_cols: Sequence[str]
) -> DataFrame:
    """Pair each polygon's key with every tile that its bounding box touches."""
    top = min((polygons.statistics["top"] or 0) + LEVELS_ABOVE, COARSEST_LEVEL)
    dense_tiles = _find_dense_tiles(polygons.frame, group_cols, top)

    def get_tile_range(axis: str) -> list[str]:
        return [f"floor({axis}_{bound} / power(4, level))" for bound in ("min", "max")]

    tiled = polygons.frame.select(
        *group_cols, key, *BOX_COLUMNS, lit(top).alias("level")
    )
    for axis in "xy":
        first, last = get_tile_range(axis)
        tiled = tiled.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS tile_{axis}"
        )
    for _ in dense_tiles.statistics["levels"]:
        tiled = lookup_join(tiled, dense_tiles, [*group_cols, *TILE_COLUMNS], "left")
        tiled = tiled.withColumn("level", expr("nvl2(vertices, level - 1, level)"))
        for axis in "xy":
            (first, last), tile_col = get_tile_range(axis), f"tile_{axis}"
            children = f"sequence(greatest({first}, 4 * {tile_col}), least({last}, 4 * {tile_col} + 3))"
            refined = expr(f"nvl2(vertices, {children}, array({tile_col}))")
            tiled = tiled.withColumn(tile_col, explode(refined))
        tiled = materialize(tiled.drop("vertices"))
    return tiled.drop(*BOX_COLUMNS)


def _find_dense_tiles(
    polygons: DataFrame, group_cols: Sequence[str], top: int
) -> Measured:
    """Find tiles to subdivide. A vertex counts only at levels coarser than its polygon's grid."""
    vertices = polygons.selectExpr("*", f"explode(array({polygon_level()} + 1)) AS own")
    vertices = vertices.filter(f"own <= {top}").selectExpr(
        *group_cols, "own", "inline(flatten(rings))"
    )
    cell_exprs = (expr(f"floor({axis} / power(4, own)) AS {axis}") for axis in "xy")
    tile_exprs = (
        expr(f"shiftright({a}, least(2 * (level - own), 63)) AS tile_{a}") for a in "xy"
    )
    tiles = (
        vertices.groupBy(*group_cols, "own", *cell_exprs)
        .count()
        .selectExpr("*", f"explode(sequence(own, {top})) AS level")
        .groupBy(*group_cols, "level", *tile_exprs)
        .agg(F.sum("count").alias("vertices"))
    )
    return materialize_with_stats(
        tiles.filter(col("vertices") > TILE_VERTICES), levels=collect_set("level")
    )


def _sweep_tile(table: pa.Table, key: str, should_dissolve: bool) -> pa.Table:
    level, tile_x, tile_y = (table[name][0].as_py() for name in TILE_COLUMNS)
    bounds = BoundingBox(
        *(4.0**level * idx for idx in (tile_x, tile_y, tile_x + 1, tile_y + 1))
    )
    table = table.sort_by([("size", "ascending"), (key, "ascending")])
    segments = np.empty(table.num_rows, SEGMENT_DTYPE)
    segments["owner"] = pc.dictionary_encode(table[key].combine_chunks()).indices
    for name in SEGMENT_FIELDS:
        segments[name] = table[name]
    is_boundary = segments["direction"] != 0
    boundaries, clipped_owners = compute_owner_boundaries(
        segments[is_boundary], bounds, should_dissolve
    )
    clipped_owners.update(segments["owner"][~is_boundary].tolist())
    result = np.concatenate([boundaries, np.zeros(len(clipped_owners), SEGMENT_DTYPE)])
    result["owner"][len(boundaries) :] = sorted(clipped_owners)
    row_idx = segments["owner"].searchsorted(result["owner"])
    owners = table.drop_columns(list(SEGMENT_FIELDS)).take(row_idx)
    fields = (np.ascontiguousarray(result[name]) for name in SEGMENT_FIELDS)
    return pa.table([*owners.columns, *fields], [*owners.column_names, *SEGMENT_FIELDS])
