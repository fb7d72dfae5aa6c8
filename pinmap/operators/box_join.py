"""Spatial joins with bounding boxes of any size, implemented as equi-joins on nested grids.

Each box is indexed by the few cells it overlaps at the grid level matching its size, so the cost
per box is about the same whether it covers a single point or the whole globe.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from pinmap.functions.grid import BOX_COLUMNS
from pinmap.functions.nested_grids import cell_key, grid_level, point_keys
from pinmap.functions.parsing import is_finite
from pinmap.operators.joins import lookup_join
from pinmap.sources.scratch import materialize_with_stats

LONGER_SIDE = "greatest(x_max - x_min, y_max - y_min)"


def points_in_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point (`x`, `y`) to every box (`BOX_COLUMNS`) containing it, bounds inclusive.

    `points` may be a stream. Boxes with reversed, null or non-finite bounds match no points.
    """
    cells = _explode_box_cells(_with_level(boxes, f"{LONGER_SIDE} / 3"))
    cells = materialize_with_stats(cells, levels=collect_set("_level"))
    join_keys = point_keys(cells.statistics["levels"] or [0], "x", "y")
    probes = points.filter(is_finite("x", "y")).selectExpr("*", f"{join_keys} AS _cell")
    is_inside = "x BETWEEN x_min AND x_max AND y BETWEEN y_min AND y_max"
    return (
        lookup_join(probes, cells, ["_cell"]).filter(is_inside).drop("_cell", "_level")
    )


def _with_level(boxes: DataFrame, cell_size: str) -> DataFrame:
    level = grid_level(cell_size, "greatest(-x_min, x_max)", "greatest(-y_min, y_max)")
    valid_boxes = boxes.filter(is_finite(*BOX_COLUMNS)).filter(
        "x_min <= x_max AND y_min <= y_max"
    )
    return valid_boxes.selectExpr("*", f"{level} AS _level")


def _cell_index(coordinate: str) -> str:
    return f"floor({coordinate} / power(4, _level))"


def _explode_box_cells(boxes: DataFrame) -> DataFrame:
    for axis in "xy":
        cell_indices = (
            f"sequence({_cell_index(f'{axis}_min')}, {_cell_index(f'{axis}_max')})"
        )
        boxes = boxes.selectExpr("*", f"explode({cell_indices}) AS _{axis}")
    return boxes.selectExpr(
        "* EXCEPT (_x, _y)", f"{cell_key('_level', '_x', '_y')} AS _cell"
    )
