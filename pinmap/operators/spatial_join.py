"""Point-in-polygon join, implemented as an equi-join on grid cells.

Polygons are tessellated once (see `tessellate_polygons`), and the result's size sets the strategy:

- A small layer is broadcast. The points are not shuffled and never leave the JVM.
- A larger layer is pruned to the regions containing points, which often makes it broadcastable.
- A layer that is still too large is joined to the distinct points in a salted shuffle. The results
  are then joined back to the input rows, which are read twice and shuffled at most once.

Each point has one cell per grid level and each polygon uses one level, so a pair matches at most
once. Duplicate input points are preserved and no deduplication is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_agg, collect_set, expr, struct, when

from pinmap.functions import geometry
from pinmap.functions.columns import quoted
from pinmap.functions.nested_grids import cell_key, point_key, point_keys
from pinmap.functions.parsing import is_finite
from pinmap.operators.joins import fits_broadcast, lookup_join
from pinmap.operators.polygon_cells import tessellate_polygons
from pinmap.sources.scratch import Measured, materialize, materialize_with_stats

POINT_COLUMNS = ["_x", "_y"]
# Regions are at least 1/64 degree wide, which keeps their count low for any number of points.
REGION_LEVEL = -3


class ZoneGrid:
    """A grid index over a polygon layer, reusable across batch and streaming joins.

    `attributes` are the columns of `polygons` to add to each matching point.
    """

    def __init__(self, polygons: DataFrame, attributes: Sequence[str]):
        self._attributes = list(attributes)
        region_level = f"greatest(level, {REGION_LEVEL})"
        region_coords = (
            f"shiftright(cell_{axis}, int(2 * ({region_level} - level)))"
            for axis in "xy"
        )
        cells = tessellate_polygons(polygons, attributes).selectExpr(
            "level AS _level",
            f"{cell_key(region_level, *region_coords)} AS _region",
            f"{cell_key('level', 'cell_x', 'cell_y')} AS _cell",
            "struct(zone, power(4, level) AS side, near, inside, crossings, edges) AS _part",
        )
        self._cells = _measure_cells(cells)

    def join(self, points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Return one row per point and covering polygon, including points on the boundary."""
        existing_cols = {name.lower() for name in points.columns}
        if conflicts := [
            name for name in self._attributes if name.lower() in existing_cols
        ]:
            raise ValueError(f"the points already have the columns {conflicts}")
        valid_points = _with_point(points, x, y).filter(is_finite(*POINT_COLUMNS))
        cells, point_counts = self._cells_near(valid_points)
        if point_counts is None:
            return _join_covering_polygons(valid_points, cells).drop(*POINT_COLUMNS)
        matches = _join_covering_polygons(point_counts.drop("count"), cells)
        return lookup_join(
            valid_points, matches, POINT_COLUMNS, key_counts=point_counts
        ).drop(*POINT_COLUMNS)

    def tag(
        self, points: DataFrame, output_col: str, x: str = "x", y: str = "y"
    ) -> DataFrame:
        """Return each input row once, with a possibly empty array of its covering polygons.

        Intended for layers that partition the map. Use `join` for heavily overlapping polygons.
        """
        df = _with_point(points, x, y)
        cells, point_counts = self._cells_near(df)
        if point_counts is None:
            tagged = _with_zones(df, cells)
        else:
            zones = array_agg(struct(*map(quoted, self._attributes))).alias("_zones")
            valid_points = point_counts.filter(is_finite(*POINT_COLUMNS)).drop("count")
            matches = (
                _join_covering_polygons(valid_points, cells)
                .groupBy(POINT_COLUMNS)
                .agg(zones)
            )
            tagged = lookup_join(
                df, matches, POINT_COLUMNS, "left", key_counts=point_counts
            )
        # The generator stops downstream expressions from re-evaluating the point-in-polygon test.
        tags = f"explode(array(coalesce(_zones, array()))) AS {quoted(output_col)}"
        return tagged.selectExpr(*map(quoted, points.columns), tags)

    def _cells_near(self, df: DataFrame) -> tuple[Measured, DataFrame | None]:
        """Return the cells needed for `df` and, if too large to broadcast, a `count` per point."""
        if fits_broadcast(self._cells) or df.isStreaming:
            return self._cells, None
        point_counts = materialize(df.groupBy(POINT_COLUMNS).count())
        levels = sorted(
            {max(level, REGION_LEVEL) for level in _grid_levels(self._cells)}
        )
        valid_points = point_counts.filter(is_finite(*POINT_COLUMNS))
        regions = valid_points.selectExpr(
            f"{point_keys(levels, *POINT_COLUMNS)} AS _region"
        ).distinct()
        cells = _measure_cells(
            lookup_join(self._cells.frame, regions, ["_region"], "semi")
        )
        return cells, None if fits_broadcast(cells) else point_counts


def spatial_join(
    points: DataFrame,
    polygons: DataFrame,
    attributes: Sequence[str],
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Join each point to the `attributes` of its covering polygons, dropping unmatched points."""
    return ZoneGrid(polygons, attributes).join(points, x, y)


def _with_point(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.selectExpr("*", f"{quoted(x)} AS _x", f"{quoted(y)} AS _y")


def _join_covering_polygons(points: DataFrame, cells: Measured) -> DataFrame:
    """Join each point to the attributes of every polygon that covers it."""
    columns = [quoted(name) for name in points.columns]
    subcell_mask = _subcell_mask("_part.side")
    probes = points.selectExpr(
        "*", f"{point_keys(_grid_levels(cells), *POINT_COLUMNS)} AS _cell"
    )
    candidates = (
        lookup_join(probes, cells, ["_cell"])
        .filter(f"((_part.near | _part.inside) & {subcell_mask}) != 0")
        .selectExpr(
            *columns, "_part.zone AS _zone", f"{_covers(subcell_mask)} AS _covered"
        )
    )
    # A filter would push the interpreted ray test down into the join and disable its
    # codegen. A generator drops the same rows without being pushed down.
    return candidates.selectExpr(*columns, "inline(IF(_covered, array(_zone), NULL))")


def _with_zones(df: DataFrame, cells: Measured) -> DataFrame:
    """Add `_zones` using one lookup per grid level, to avoid exploding and regrouping rows."""
    parts_by_cell = cells.reshaped(
        cells.frame.groupBy("_cell").agg(array_agg("_part").alias("_all"))
    )
    zone_exprs = []
    for index, level in enumerate(_grid_levels(cells)):
        parts_col = f"_parts_{index}"
        mask_col = f"_square_{index}"
        join_key = when(
            is_finite(*POINT_COLUMNS), expr(point_key(level, *POINT_COLUMNS))
        )
        df = lookup_join(
            df.withColumn("_cell", join_key), parts_by_cell, ["_cell"], "left"
        ).selectExpr(
            "* EXCEPT (_all)",
            f"_all AS {parts_col}",
            f"{_subcell_mask(f'power(4, {level})')} AS {mask_col}",
        )
        zone_exprs.append(
            f"nvl2({parts_col}, filter({parts_col}, _part -> {_covers(mask_col)}).zone, array())"
        )
    return df.selectExpr("*", f"concat({', '.join(zone_exprs)}) AS _zones")


def _subcell_mask(cell_size: str) -> str:
    """Return SQL for the bitmask of the subcell containing the point."""
    column, row = (f"(floor({axis} / {cell_size} * 8) & 7)" for axis in POINT_COLUMNS)
    return f"shiftleft(1L, int(8 * {row} + {column}))"


def _covers(subcell_mask: str) -> str:
    crossings = (
        f"_part.crossings + {geometry.ray_crossings('_part.edges', *POINT_COLUMNS)}"
    )
    ray_test = f"coalesce(({crossings}) % 2 = 1, true)"
    return f"IF((_part.near & {subcell_mask}) != 0, {ray_test}, (_part.inside & {subcell_mask}) != 0)"


def _measure_cells(cells: DataFrame) -> Measured:
    return materialize_with_stats(cells, levels=collect_set("_level"))


def _grid_levels(cells: Measured) -> list[int]:
    return sorted(cells.statistics["levels"]) or [0]
