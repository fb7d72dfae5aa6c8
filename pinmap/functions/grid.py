"""Square grids, bounding boxes and planar distances. Coordinates are in degrees."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence

from pinmap.functions.columns import ColumnOrName, column

BOX_COLUMNS = ("x_min", "y_min", "x_max", "y_max")


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box with inclusive bounds. Reversed bounds match nothing."""

    x_min: float
    y_min: float
    x_max: float
    y_max: float

    def holds(self, x: ColumnOrName = "x", y: ColumnOrName = "y") -> Column:
        return column(x).between(self.x_min, self.x_max) & column(y).between(
            self.y_min, self.y_max
        )


WORLD_BOUNDS = BoundingBox(-180.0, -90.0, 180.0, 90.0)


def cell_index(coordinate: ColumnOrName, cell_size: float | Column) -> Column:
    """Return the index of the cell containing a coordinate. A cell's lower bound is inclusive."""
    return floor(column(coordinate) / cell_size)


def cell_columns(cell_size: float) -> list[Column]:
    """Return `cell_x` and `cell_y` for the point in columns `x` and `y`."""
    if not cell_size > 0:
        raise ValueError(f"a cell's side must be positive, got {cell_size!r}")
    return [
        cell_index("x", cell_size).alias("cell_x"),
        cell_index("y", cell_size).alias("cell_y"),
    ]


def explode_offsets(max_offset: int) -> Column:
    """Generate one row per integer from `-max_offset` to `max_offset`, inclusive."""
    return explode(sequence(lit(-max_offset), lit(max_offset)))


def with_point_bounds(points: DataFrame) -> DataFrame:
    """Add `BOX_COLUMNS` for the zero-area bounding box of each row's point."""
    return points.withColumns(
        {name: col(axis) for name, axis in zip(BOX_COLUMNS, "xyxy")}
    )


def merged_bounds() -> list[Column]:
    """Return aggregate expressions for the envelope of the boxes in `BOX_COLUMNS`."""
    return [expr(f"{name[-3:]}({name}) AS {name}") for name in BOX_COLUMNS]


def squared_distances_to_box(x: str, y: str) -> tuple[str, str]:
    """Return SQL for the min and max squared distance from a point to the box in `BOX_COLUMNS`."""
    min_deltas = (
        f"greatest(x_min - {x}, {x} - x_max, 0)",
        f"greatest(y_min - {y}, {y} - y_max, 0)",
    )
    max_deltas = (
        f"greatest({x} - x_min, x_max - {x})",
        f"greatest({y} - y_min, y_max - {y})",
    )
    nearest, farthest = (
        f"({dx} * {dx} + {dy} * {dy})" for dx, dy in (min_deltas, max_deltas)
    )
    return nearest, farthest
