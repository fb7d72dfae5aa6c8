"""Spatiotemporal range counts that avoid materializing every probe-event pair.

Space and time are partitioned into cells, and each probe is replicated to the few cells that its
radius and time window overlap. In sparse cells, probes are joined directly to events. A cell is
dense if it averages more than `crowded_limit` events per window. In dense cells, events are
aggregated by point and second and split into tiles of bounded size. All probes in a tile traverse
a k-d tree as a batch, and each produces at most one row per tile.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, floor, isnull, sequence

from pinmap.operators.joins import lookup_join
from pinmap.operators.proximity import (
    crowded_limit,
    with_grid_cell,
    explode_probe_cells,
)
from pinmap.operators.tiles import map_tiles
from pinmap.sources.scratch import materialize, materialize_with_stats

CELL_RADII = 8
# A probe is shuffled once per time bucket (slot) it overlaps, so each bucket spans many windows.
SLOT_WINDOWS = 8
TILE_ROWS = 1 << 16
LEAF_EVENTS = 64
RESULT_COLUMNS = ("matches", "last_second", "last_id")


def count_events_within(
    probes: DataFrame,
    events: DataFrame,
    radius: float,
    span: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count events within `radius` of each probe in the `span` seconds starting at its `since`.

    Both inputs must have finite `x` and `y` and are joined on `keys`; `events` also needs
    `second` and `event_id`. Results are partial aggregates: a probe gets one row per disjoint
    group of matching events, with the count (`matches`), the latest timestamp (`last_second`)
    and the smallest event ID at that timestamp (`last_id`).
    """
    cell_keys = [*keys, "slot", "_cell_x", "_cell_y"]
    cell_size = CELL_RADII * radius
    bucket_seconds = SLOT_WINDOWS * span
    dense_threshold = SLOT_WINDOWS * crowded_limit(events)
    probe_cells = explode_probe_cells(
        probes.withColumn("slot", _explode_time_buckets(span, bucket_seconds)),
        radius,
        cell_size,
    )
    event_cells = with_grid_cell(
        events.selectExpr("*", f"floor(second / {bucket_seconds}) AS slot"), cell_size
    )
    result_exprs = "1L AS matches", "second AS last_second", "event_id AS last_id"
    event_cells = event_cells.selectExpr(
        *cell_keys, "x AS event_x", "y AS event_y", *result_exprs
    )
    event_cells = materialize_with_stats(
        event_cells, unnamed=count_if(isnull("last_id"))
    )
    cell_counts = event_cells.frame.groupBy(cell_keys).count()
    dense_cells = materialize_with_stats(
        cell_counts.filter(col("count") > dense_threshold).drop("count")
    )

    sparse_events = lookup_join(event_cells.frame, dense_cells, cell_keys, "anti")
    if event_cells.statistics["unnamed"]:
        # An event with a null ID takes the ID of another event at the same point and second.
        sparse_events = _aggregate_by_point_and_second(sparse_events, cell_keys)
    distance_sq = "(x - event_x) * (x - event_x) + (y - event_y) * (y - event_y)"
    sparse_matches = (
        lookup_join(
            lookup_join(probe_cells, dense_cells, cell_keys, "anti"),
            event_cells.reshaped(sparse_events),
            cell_keys,
        )
        .filter(
            f"last_second - since BETWEEN 0 AND {span - 1} AND {distance_sq} <= {radius * radius}D"
        )
        .select(*probes.columns, *RESULT_COLUMNS)
    )
    if not dense_cells.rows:
        return sparse_matches
    probe_cols = probes.columns

    def count_matches(tile_probes: pa.Table, tile_events: pa.Table) -> pa.Table:
        tile_events = tile_events.sort_by(
            [("last_second", "ascending"), ("last_id", "descending")]
        )
        matches, last_idx = _count_in_tile(tile_probes, tile_events, radius, span)
        has_match = matches > 0
        event_fields = tile_events.select(RESULT_COLUMNS[1:])
        columns = tile_probes.select(probe_cols).filter(has_match).columns
        return pa.table(
            [*columns, matches[has_match], *event_fields.take(last_idx[has_match])],
            [*probe_cols, *RESULT_COLUMNS],
        )

    dense_probes, dense_events = (
        lookup_join(df, dense_cells, cell_keys, "semi")
        for df in (probe_cells, event_cells.frame)
    )
    # Tile count is quadratic in a cell's row count, so dense cells use single-window buckets.
    dense_probes = (
        dense_probes.withColumnRenamed("slot", "_long_slot")
        .withColumn("slot", _explode_time_buckets(span, span))
        .filter(f"floor(slot / {SLOT_WINDOWS}) = _long_slot")
        .drop("_long_slot")
    )
    dense_events = dense_events.withColumn("slot", floor(col("last_second") / span))
    combined = dense_probes.selectExpr("*", "true AS is_left").unionByName(
        _aggregate_by_point_and_second(dense_events, cell_keys).selectExpr(
            "*", "false AS is_left"
        ),
        allowMissingColumns=True,
    )
    combined = materialize(
        combined.selectExpr("*", "xxhash64(*) AS draw", f"1 / {TILE_ROWS} AS share")
    )
    return sparse_matches.union(
        map_tiles(
            combined,
            cell_keys,
            "draw",
            count_matches,
            sparse_matches.schema.toNullable(),
        )
    )


def _explode_time_buckets(span: int, length: int) -> Column:
    """Generate one row per time bucket of `length` seconds that a probe's window overlaps."""
    first, last = (floor((col("since") + offset) / length) for offset in (0, span - 1))
    return explode(sequence(first, last))


def _aggregate_by_point_and_second(events: DataFrame, cell: list[str]) -> DataFrame:
    """Aggregate events at the same point and second into a count and their smallest ID."""
    return events.groupBy(*cell, "event_x", "event_y", "last_second").agg(
        count("*").alias("matches"), F.min("last_id").alias("last_id")
    )


def _count_in_tile(
    probes: pa.Table, events: pa.Table, radius: float, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's match count and last match index. `events` must be sorted by time."""
    probe_xy = np.stack([probes[axis].to_numpy() for axis in "xy"])
    event_xy = np.stack([events[f"event_{axis}"].to_numpy() for axis in "xy"])
    since = probes["since"].to_numpy()
    weights = events["matches"].to_numpy()
    windows = events["last_second"].to_numpy().searchsorted([since, since + span])
    matches = np.zeros(len(probes), np.int64)
    last_idx = np.full(len(probes), -1)
    stack = [(np.flatnonzero(windows[0] < windows[1]), np.arange(len(events)))]
    while stack:
        probe_idx, event_idx = stack.pop()
        node_probes = probe_xy.take(probe_idx, axis=1)
        node_events = event_xy.take(event_idx, axis=1)
        offset_from_min = node_probes - node_events.min(axis=1, keepdims=True)
        offset_to_max = node_events.max(axis=1, keepdims=True) - node_probes
        intersects_box = _is_within(
            np.minimum(np.minimum(offset_from_min, offset_to_max), 0), radius
        )
        covers_box = _is_within(np.maximum(offset_from_min, offset_to_max), radius)

        covering_idx, probe_idx = (
            probe_idx[covers_box],
            probe_idx[intersects_box & ~covers_box],
        )
        start, stop = event_idx.searchsorted(windows[:, covering_idx])
        prefix_sums = np.concatenate([[0], np.cumsum(weights[event_idx])])
        matches[covering_idx] += prefix_sums[stop] - prefix_sums[start]
        last_idx[covering_idx] = np.maximum(
            last_idx[covering_idx], np.where(start < stop, event_idx[stop - 1], -1)
        )
        if (
            len(probe_idx)
            and len(event_idx) * min(len(probe_idx), LEAF_EVENTS) > LEAF_EVENTS**2
        ):
            order = np.argsort(node_events[np.ptp(node_events, axis=1).argmax()])
            stack += [
                (probe_idx, np.sort(half))
                for half in np.array_split(event_idx[order], 2)
            ]
        elif len(probe_idx):
            leaf_idx, (start, stop) = event_idx[:, None], windows[:, probe_idx]
            offsets = (
                node_events[:, :, None] - probe_xy.take(probe_idx, axis=1)[:, None]
            )
            is_match = (
                _is_within(offsets, radius) & (start <= leaf_idx) & (leaf_idx < stop)
            )
            matches[probe_idx] += np.einsum("e,ep->p", weights[event_idx], is_match)
            last_idx[probe_idx] = np.maximum(
                last_idx[probe_idx], (is_match * (leaf_idx + 1)).max(axis=0) - 1
            )
    return matches, last_idx


def _is_within(offsets: np.ndarray, radius: float) -> np.ndarray:
    return offsets[0] * offsets[0] + offsets[1] * offsets[1] <= radius * radius
