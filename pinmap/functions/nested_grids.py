"""Spark SQL expressions for a hierarchical grid with one 64-bit key per cell.

Level `n` has a cell size of `4 ** n`. Dividing by these sizes is exact, and shapes of very
different sizes still map to only a few levels. A key packs the level and both cell indices into
a single long, which lets Spark use its fastest hash table for joins.
"""

from collections.abc import Iterable

FINEST_LEVEL = -8
COARSEST_LEVEL = 511
AXIS_BITS = 27
LAST_CELL = 2 ** (AXIS_BITS - 1) - 1


def grid_level(cell_size: str, x: str, y: str) -> str:
    """Return the level closest to `cell_size` among those whose key range covers the point."""
    min_size = f"greatest(abs({x}), abs({y})) * 4 / {LAST_CELL}"
    target_size = f"greatest({cell_size}, {min_size}, power(4, {FINEST_LEVEL}))"
    return f"int(least(rint(log(4, {target_size})), {COARSEST_LEVEL}))"


def cell_key(level: str | int, cell_x: str, cell_y: str) -> str:
    """Pack a level and two cell indices into a single 64-bit key."""
    high_bits = f"shiftleft(bigint({level}), {AXIS_BITS}) + {cell_x}"
    return f"(shiftleft({high_bits}, {AXIS_BITS}) + {cell_y})"


def point_key(level: int, x: str, y: str) -> str:
    """Return a point's cell key, clamping out-of-range points to border cells no shape uses."""
    cell_x, cell_y = (
        f"greatest(least(floor({coordinate} * power(4, {-level})), {LAST_CELL}), {-LAST_CELL})"
        for coordinate in (x, y)
    )
    return cell_key(level, cell_x, cell_y)


def point_keys(levels: Iterable[int], x: str, y: str) -> str:
    """Explode a point into one row per level, each with the point's cell key at that level."""
    return f"explode(array({', '.join(point_key(level, x, y) for level in levels)}))"
