"""Tessellate polygons into grid cells that each support a local point-in-polygon test.

A polygon covers a point if a ray cast east from it crosses an odd number of edges. Each cell
stores the few `edges` near it and the parity of all edges further east (`crossings`), so the cost
of the test is independent of the polygon's vertex count. Edges are never clipped, so the result
is identical to testing against the whole polygon.

Most points need no ray casting. Each cell is divided into 8 by 8 subcells, and two 64-bit masks
record which subcells are `near` an edge and which of the others are `inside` the polygon.

Polygons are tessellated in batches within their input partitions, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from pinmap.functions import geometry
from pinmap.functions.columns import quoted
from pinmap.functions.nested_grids import COARSEST_LEVEL, FINEST_LEVEL, LAST_CELL

EDGE_COORDINATES = ("x1", "y1", "x2", "y2")
EDGE_TYPE = StructType([StructField(name, DoubleType()) for name in EDGE_COORDINATES])
CELL_INTEGER_FIELDS = ("level", "cell_x", "cell_y", "near", "inside", "crossings")
# Limits memory use per task, regardless of Spark's batch size.
VERTICES_AT_ONCE = 200_000

# Bit 8 * row + column represents one subcell. Entry n masks the first n rows or columns.
ROW_PREFIX_MASKS = np.array([2 ** (8 * rows) - 1 for rows in range(8)] + [-1])
COLUMN_PREFIX_MASKS = np.array(
    [(2**columns - 1) * 0x0101010101010101 for columns in range(8)] + [-1]
)
FULL_CELL_MASK = -1


class _BoundaryCells(NamedTuple):
    """Cells that intersect an edge's bounding box, sorted by polygon, row, then east to west.

    `rising` masks the subcell rows whose top is crossed by an odd number of the cell's edges,
    counting each edge only in its westernmost cell. `shadow` masks the subcells west of those edges.
    """

    polygon: np.ndarray
    cell_x: np.ndarray
    cell_y: np.ndarray
    near: np.ndarray
    rising: np.ndarray
    shadow: np.ndarray
    edges: pa.ListArray


def tessellate_polygons(polygons: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per polygon and candidate cell, with `attributes` in a `zone` struct.

    Each polygon is tessellated at the nested grid `level` that suits its size.
    """
    zone = struct(*map(quoted, attributes)).alias("zone")
    geometries = polygons.filter(geometry.has_geometry()).select(zone, "rings")
    integer_fields = (StructField(name, LongType()) for name in CELL_INTEGER_FIELDS)
    edges_field = StructField("edges", ArrayType(EDGE_TYPE))
    schema = StructType(
        [geometries.schema["zone"], *integer_fields, edges_field]
    ).toNullable()
    return geometries.mapInArrow(_tessellate_batches, schema)


def _tessellate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rings = batch["rings"]
        vertex_counts = np.bincount(
            _parent_indices(rings)[_parent_indices(rings.flatten())]
        )
        chunk_ids = np.cumsum(vertex_counts) // VERTICES_AT_ONCE
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(vertex_counts)]):
            if vertex_counts[start:end].any():
                yield _cut(batch[start:end])


def _cut(polygons: pa.RecordBatch) -> pa.RecordBatch:
    polygon_ids, edges = _extract_edges(polygons["rings"])
    levels = _choose_grid_levels(polygon_ids, edges)
    boundary = _find_boundary_cells(polygon_ids, edges, 4.0 ** levels[polygon_ids])

    # A closed ring crosses any y an even number of times, so parity resets to zero after each row.
    parity = np.bitwise_xor.accumulate(boundary.rising)
    east_parity = parity ^ boundary.rising
    # A mask's sign bit gives the parity of its top row. When that parity is odd,
    # all cells up to the next boundary cell are fully inside the polygon.
    gaps = boundary.cell_x - np.roll(boundary.cell_x, -1)
    cell_idx, west_offset = _repeat_indices(np.where(parity < 0, gaps, 1))
    is_interior = west_offset > 0
    polygon_idx = boundary.polygon[cell_idx]
    return pa.record_batch(
        {
            "zone": polygons["zone"].take(polygon_idx),
            "level": levels[polygon_idx],
            "cell_x": boundary.cell_x[cell_idx] - west_offset,
            "cell_y": boundary.cell_y[cell_idx],
            "near": np.where(is_interior, 0, boundary.near[cell_idx]),
            "inside": np.where(
                is_interior, FULL_CELL_MASK, (east_parity ^ boundary.shadow)[cell_idx]
            ),
            "crossings": (east_parity[cell_idx] < 0).astype(np.int64),
            "edges": boundary.edges.take(pa.array(cell_idx, mask=is_interior)),
        }
    )


def _extract_edges(polygons: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's polygon index and a 4-row `EDGE_COORDINATES` array, lower endpoint first."""
    rings = polygons.flatten()
    ring_idx = _parent_indices(rings)
    vertices = rings.flatten()
    starts = np.array([vertices.field(axis).to_numpy() for axis in "xy"], np.float64)
    is_first = np.diff(ring_idx, prepend=-1) != 0
    ends = np.roll(starts, -1, axis=1)
    ends[:, np.roll(is_first, -1)] = starts[:, is_first]
    is_descending = (ends[1] < starts[1]) | (
        (ends[1] == starts[1]) & (ends[0] < starts[0])
    )
    edges = np.where(
        is_descending, np.vstack([ends, starts]), np.vstack([starts, ends])
    )
    # Always keep a ring's first edge, since a single-point ring still covers that point.
    keep_mask = is_first | (starts != ends).any(axis=0)
    return _parent_indices(polygons)[ring_idx[keep_mask]], edges[:, keep_mask]


def _choose_grid_levels(polygon_ids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Choose the grid level at which each polygon has roughly as many cells as edges.

    Cell size is derived from the perimeter, which bounds both area and edge length, so long,
    thin or scattered polygons produce no more cells than compact ones.
    """
    x1, y1, x2, y2 = edges / 4
    width = np.bincount(polygon_ids, np.hypot(x2 - x1, y2 - y1))
    cell_sizes = width / np.maximum(np.sqrt(np.bincount(polygon_ids)) - 1.5, 0.5)
    np.maximum.at(cell_sizes, polygon_ids, np.abs(edges).max(axis=0) / LAST_CELL * 4)
    cell_sizes = cell_sizes.clip(4.0**FINEST_LEVEL, 4.0**COARSEST_LEVEL)
    return np.rint(np.log2(cell_sizes) / 2).astype(np.int64)


def _find_boundary_cells(
    polygon_ids: np.ndarray, edges: np.ndarray, cell_sizes: np.ndarray
) -> _BoundaryCells:
    subcells = np.floor(edges / cell_sizes * 8).astype(np.int64)
    west, east = np.sort(subcells[::2], axis=0)
    south, north = subcells[1::2]
    num_columns = east // 8 - west // 8 + 1
    edge_idx, cell_offset = _repeat_indices(num_columns * (north // 8 - south // 8 + 1))
    cell_x = west[edge_idx] // 8 + cell_offset % num_columns[edge_idx]
    cell_y = south[edge_idx] // 8 + cell_offset // num_columns[edge_idx]

    order = np.lexsort((-cell_x, cell_y, polygon_ids[edge_idx]))
    edge_idx, cell_x, cell_y = edge_idx[order], cell_x[order], cell_y[order]
    keys = np.array([polygon_ids[edge_idx], cell_x, cell_y])
    starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))

    def mask_rows_below(subcell: np.ndarray) -> np.ndarray:
        return ROW_PREFIX_MASKS[(subcell[edge_idx] - 8 * cell_y).clip(0, 8)]

    def mask_columns_before(subcell: np.ndarray) -> np.ndarray:
        return COLUMN_PREFIX_MASKS[(subcell[edge_idx] - 8 * cell_x).clip(0, 8)]

    south_mask = mask_rows_below(south)
    west_mask = mask_columns_before(west)
    near = (south_mask ^ mask_rows_below(north + 1)) & (
        west_mask ^ mask_columns_before(east + 1)
    )
    rising = np.where(
        west[edge_idx] // 8 == cell_x, south_mask ^ mask_rows_below(north), 0
    )
    return _BoundaryCells(
        *keys[:, starts],
        near=np.bitwise_or.reduceat(near, starts),
        rising=np.bitwise_xor.reduceat(rising, starts),
        shadow=np.bitwise_xor.reduceat(rising & west_mask, starts),
        edges=_with_virtual_edges(
            edges[:, edge_idx], cell_x, cell_y, cell_sizes[edge_idx], starts
        ),
    )


def _with_virtual_edges(
    edges: np.ndarray,
    cell_x: np.ndarray,
    cell_y: np.ndarray,
    cell_sizes: np.ndarray,
    starts: np.ndarray,
) -> pa.ListArray:
    """Return each cell's edges plus virtual edges that represent the rest of the boundary.

    East of a cell, the boundary consists of chains that end above the cell's row, below it, or at
    the far endpoint of one of the cell's own edges. A chain's crossing parity depends only on its
    endpoints. Endpoints above the row affect every ray and are accumulated in `rising`. An endpoint
    within the row affects only the rays below it, like a vertical edge extending down from it.
    """
    candidates = [edges]
    keep_masks = [np.ones(len(cell_sizes), bool)]
    for x, y in (edges[:2], edges[2:]):
        candidates.append(np.array([x, cell_y * cell_sizes, x, y]))
        keep_masks.append(
            (np.floor(y / cell_sizes) == cell_y) & (np.floor(x / cell_sizes) > cell_x)
        )
    selected_edges = np.stack(candidates, axis=2)[:, np.stack(keep_masks, axis=1)]
    offsets = np.cumsum(np.add.reduceat(np.sum(keep_masks, axis=0), starts))
    values = pa.StructArray.from_arrays(list(selected_edges), EDGE_COORDINATES)
    return pa.ListArray.from_arrays(np.insert(offsets, 0, 0), values)


def _repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, and the 0-based offset of each repeat."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return pc.list_parent_indices(lists).to_numpy()
