"""Assign each part of a tile to its owning polygon with a vectorised sweep over horizontal slabs.

The tile is split at every vertex and edge intersection. Within a slab, edges keep their west-to-east
order, each polygon covers intervals by the even-odd rule, and each interval is assigned to the
lowest owner ID that covers it. Only edges where the owner changes are kept. The output represents
each owner's area in the same way as the input, so results of several sweeps can be swept again.
"""

import numpy as np

from pinmap.functions.grid import BoundingBox

# Computed vertices closer than this many degrees (about a micrometre) are snapped together.
SNAP_TOLERANCE = 1e-11
SWEPT_AT_ONCE = 512
ARRAY_LENGTH = 1 << 18
NO_OWNER = np.iinfo(np.int64).max

# A segment is the part of an edge from y = `low` to `high`. In the output it runs from `x_low` to
# `x_high`, and its `direction` is 1 if the owner is to its east and -1 otherwise.
SEGMENT_FIELDS = ("x1", "y1", "x2", "y2", "low", "high", "x_low", "x_high", "direction")
SEGMENT_DTYPE = np.dtype(
    [("owner", np.int64), *((name, np.float64) for name in SEGMENT_FIELDS)]
)


def compute_owner_boundaries(
    segments: np.ndarray, tile: BoundingBox, dissolve: bool
) -> tuple[np.ndarray, set[int]]:
    """Return each owner's west and east boundaries in the tile, and the owners that lost area.

    With `dissolve`, all covered area goes to the lowest owner ID. Large inputs are first halved by
    owner and swept recursively, which drops hidden edges before their intersections are computed.
    """
    owners = np.unique(segments["owner"])
    trimmed_owners = set()
    if len(segments) > SWEPT_AT_ONCE and len(owners) > 1:
        in_first_half = segments["owner"] < owners[len(owners) // 2]
        halves, trimmed = zip(
            *(
                compute_owner_boundaries(segments[h], tile, dissolve)
                for h in (in_first_half, ~in_first_half)
            )
        )
        segments, trimmed_owners = np.concatenate(halves), trimmed_owners.union(
            *trimmed
        )
    non_horizontal = segments[segments["y1"] < segments["y2"]]
    tile_edges = _tile_boundary_segments(tile)
    event_ys = _event_heights(segments, non_horizontal, tile)
    completed = []
    active = non_horizontal[:0]
    band_size = ARRAY_LENGTH // (len(non_horizontal) + 1) + 1
    for band in (
        event_ys[start : start + band_size + 1]
        for start in range(0, len(event_ys) - 1, band_size)
    ):
        boundaries, trimmed = _sweep(non_horizontal, tile_edges, band, dissolve)
        boundaries = _merge_bands(active, boundaries, band[0])
        completed.append(boundaries[boundaries["high"] < band[-1]])
        active = boundaries[boundaries["high"] == band[-1]]
        trimmed_owners.update(trimmed.tolist())
    return np.concatenate([*completed, active]), trimmed_owners


def _merge_bands(below: np.ndarray, above: np.ndarray, boundary_y: float) -> np.ndarray:
    """Combine two bands, merging an owner's collinear segments where they connect one-to-one."""

    def find_unshared(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, indices, counts = np.unique(
            endpoints, return_index=True, return_counts=True
        )
        return distinct[counts == 1], indices[counts == 1]

    starting_idx = np.flatnonzero(above["low"] == boundary_y)
    ends, lower_idx = find_unshared(below["owner"] + 1j * below["x_high"])
    starts, upper_idx = find_unshared(
        above["owner"][starting_idx] + 1j * above["x_low"][starting_idx]
    )
    _, end_matches, start_matches = np.intersect1d(
        ends, starts, assume_unique=True, return_indices=True
    )
    lower_idx = lower_idx[end_matches]
    upper_idx = starting_idx[upper_idx[start_matches]]
    line_fields = [*SEGMENT_FIELDS[:4], "direction"]
    is_same_line = below[line_fields][lower_idx] == above[line_fields][upper_idx]
    for name in ("low", "x_low"):
        above[name][upper_idx[is_same_line]] = below[name][lower_idx[is_same_line]]
    return np.concatenate([np.delete(below, lower_idx[is_same_line]), above])


def _tile_boundary_segments(tile: BoundingBox) -> np.ndarray:
    xs = (tile.x_min, tile.x_max)
    low = tile.y_min
    high = tile.y_max
    return np.array(
        [(0, x, low, x, high, low, high, x, x, 0) for x in xs], SEGMENT_DTYPE
    )


def _x_at(
    segments: np.ndarray, y: np.ndarray, indices: np.ndarray | slice = slice(None)
) -> np.ndarray:
    x1, y1, x2, y2 = (segments[name][indices] for name in SEGMENT_FIELDS[:4])
    return x1 + (x2 - x1) * ((y - y1) / (y2 - y1))


def _event_heights(
    segments: np.ndarray, non_horizontal: np.ndarray, tile: BoundingBox
) -> np.ndarray:
    """Return the y values in the tile where an edge ends or crosses another edge or a tile edge."""
    horizontal = segments[segments["y1"] == segments["y2"]]
    horizontal = horizontal[
        (horizontal["x1"] <= tile.x_max) & (horizontal["x2"] >= tile.x_min)
    ]
    non_horizontal = np.concatenate([non_horizontal, _tile_boundary_segments(tile)])
    low, high = endpoint_ys = np.stack([non_horizontal["low"], non_horizontal["high"]])
    xs = _x_at(non_horizontal, endpoint_ys)
    west = np.maximum(xs.min(axis=0), tile.x_min)
    east = np.minimum(xs.max(axis=0), tile.x_max)
    crossings = []
    for chunk in np.array_split(
        np.arange(len(non_horizontal)), len(non_horizontal) ** 2 // ARRAY_LENGTH + 1
    ):
        row = chunk[:, None]
        overlaps = (
            (west[row] <= east)
            & (west <= east[row])
            & (low[row] <= low)
            & (low < high[row])
        )
        i, j = np.nonzero(overlaps)
        y_overlap = np.stack([low[j], np.minimum(high[chunk[i]], high[j])])
        dx_low, dx_high = _x_at(non_horizontal, y_overlap, chunk[i]) - _x_at(
            non_horizontal, y_overlap, j
        )
        intersects = (dx_low * dx_high < 0) & (
            np.abs(dx_low - dx_high) > SNAP_TOLERANCE
        )
        bottom, top = y_overlap[:, intersects]
        crossings.append(
            bottom
            + (top - bottom) * dx_low[intersects] / (dx_low - dx_high)[intersects]
        )
    in_tile_ys = endpoint_ys[
        (xs >= tile.x_min - SNAP_TOLERANCE) & (xs <= tile.x_max + SNAP_TOLERANCE)
    ]
    event_ys = np.concatenate(
        [[tile.y_min, tile.y_max], horizontal["low"], in_tile_ys, *crossings]
    )
    return _snap_values(event_ys.clip(tile.y_min, tile.y_max))[0]


def _snap_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Snap near-equal values to the first one listed; return the sorted values and inverse indices."""
    distinct, first_idx, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    is_group_start = np.diff(distinct, prepend=-np.inf) > SNAP_TOLERANCE
    return (
        values[np.minimum.reduceat(first_idx, np.flatnonzero(is_group_start))],
        np.cumsum(is_group_start)[inverse] - 1,
    )


def _sweep(
    segments: np.ndarray, tile_edges: np.ndarray, event_ys: np.ndarray, dissolve: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries in the slabs between `event_ys`, and the owners that lose area there."""
    midpoints, (west, east) = (event_ys[:-1] + event_ys[1:]) / 2, tile_edges["x1"]
    spans_slab = (segments["low"] <= midpoints[:, None]) & (
        midpoints[:, None] < segments["high"]
    )
    slab_idx, segment_idx = np.nonzero(spans_slab)
    x = _x_at(segments, midpoints[slab_idx], segment_idx).clip(west, east)
    order = np.lexsort((x, slab_idx))
    x, segment_idx = x[order], segment_idx[order]
    owner = segments["owner"][segment_idx]
    starts, stops = np.argsort(owner, kind="stable").reshape(-1, 2).T
    assigned_owner = _min_over_covering_ranges(starts, stops, owner[starts], len(x))

    # Coincident edges form a single boundary, represented by the last of them.
    is_boundary = (np.diff(x, append=np.inf) > SNAP_TOLERANCE / 4) | (
        np.diff(slab_idx, append=-1) != 0
    )
    boundary_idx = np.cumsum(is_boundary) - is_boundary
    assigned_owner = assigned_owner[is_boundary]
    covered_counts = np.bincount(
        owner[starts], boundary_idx[stops] - boundary_idx[starts]
    )
    trimmed_owners = np.flatnonzero(
        covered_counts
        > np.bincount(
            assigned_owner[assigned_owner != NO_OWNER], minlength=len(covered_counts)
        )
    )
    if dissolve:
        assigned_owner[assigned_owner != NO_OWNER] = segments["owner"].min(
            initial=NO_OWNER
        )
    (
        segment_idx[x <= west + SNAP_TOLERANCE / 4],
        segment_idx[x >= east - SNAP_TOLERANCE / 4],
    ) = (len(segments), len(segments) + 1)
    boundaries = np.stack(
        [
            segment_idx[is_boundary],
            slab_idx[is_boundary],
            np.roll(assigned_owner, 1),
            assigned_owner,
        ]
    )
    return (
        _merge_boundary_segments(
            np.concatenate([segments, tile_edges]),
            event_ys,
            boundaries[:, boundaries[2] != assigned_owner],
        ),
        trimmed_owners,
    )


def _min_over_covering_ranges(
    starts: np.ndarray, stops: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum value over the ranges covering each of `size` positions.

    Each range is split into two overlapping power-of-two ranges, which are then repeatedly halved.
    """
    min_values = np.full(size, NO_OWNER)
    powers = np.log2(stops - starts).astype(int)
    for power in range(powers.max(initial=0), -1, -1):
        at_level, length = powers == power, 1 << power
        min_values[length:] = np.minimum(min_values[length:], min_values[:-length])
        np.minimum.at(min_values, starts[at_level], values[at_level])
        np.minimum.at(min_values, stops[at_level] - length, values[at_level])
    return min_values


def _merge_boundary_segments(
    segments: np.ndarray, event_ys: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Merge `boundaries` (segment, slab, west owner, east owner) across slabs, for both owners."""
    segment_idx, slab_idx, tile_xs = *boundaries[:2], segments["x1"][-2:]
    endpoint_xs = _x_at(
        segments, event_ys[np.stack([slab_idx, slab_idx + 1])], segment_idx
    ).clip(*tile_xs)
    xs, x_idx = _snap_values(
        np.concatenate([tile_xs, segments["x1"], segments["x2"], endpoint_xs.ravel()])
    )
    # Rounding must not change the west-to-east order of boundaries within a slab.
    positions = x_idx[len(x_idx) - endpoint_xs.size :].reshape(2, -1) + slab_idx * len(
        xs
    )
    positions = np.maximum.accumulate(positions, axis=1)
    touches = (np.diff(positions, prepend=-1) == 0) | (
        np.diff(positions, append=-1) == 0
    )
    order = np.argsort(segment_idx, kind="stable")
    boundaries, touches, x_idx = (
        array[:, order] for array in (boundaries, touches, positions % len(xs))
    )
    is_continuation = (np.diff(boundaries, prepend=-2) == [[0], [1], [0], [0]]).all(
        axis=0
    )
    is_continuation &= (
        (x_idx[0] == np.roll(x_idx[1], 1)) & ~touches[0] & ~np.roll(touches[1], 1)
    )
    is_first = ~is_continuation
    is_last = ~np.roll(is_continuation, -1)
    merged = segments[boundaries[0, is_first]]
    merged["low"], merged["high"] = (
        event_ys[boundaries[1, is_first]],
        event_ys[boundaries[1, is_last] + 1],
    )
    merged["x_low"], merged["x_high"] = xs[x_idx[0, is_first]], xs[x_idx[1, is_last]]
    half_edges = np.tile(merged, 2)
    half_edges["owner"], half_edges["direction"] = boundaries[
        2:, is_first
    ].ravel(), np.repeat([-1, 1], len(merged))
    return half_edges[half_edges["owner"] != NO_OWNER]
