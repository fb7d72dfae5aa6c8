"""Simplify polygon rings with the Douglas-Peucker algorithm (1973)."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, pandas_udf

from pinmap.functions import geometry
from pinmap.operators.joins import spread


def simplified_vertices(polygons: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Return `key`, 1-based `ring_no` and `vertex_no`, `x` and `y` for each retained vertex.

    Each ring retains its endpoints and at least four vertices. Every dropped vertex is within
    `tolerance` of the segment that replaces it.
    """

    @pandas_udf("array<boolean>")
    def compute_keep_mask(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series(
            [_douglas_peucker_mask(x + 1j * y, tolerance) for x, y in zip(xs, ys)],
            dtype=object,
        )

    return (
        spread(polygons.select(key, "rings"), key)
        .where(geometry.has_geometry())
        .selectExpr(key, "posexplode(rings) AS (ring_index, ring)")
        .withColumn("keep", compute_keep_mask("ring.x", "ring.y"))
        .selectExpr(
            key, "ring_index", "posexplode(arrays_zip(ring, keep)) AS (index, vertex)"
        )
        .where("vertex.keep")
        .selectExpr(
            key, "ring_index + 1 AS ring_no", "index + 1 AS vertex_no", "vertex.ring.*"
        )
    )


def simplify_rings(rings_col: str, tolerance: float) -> Column:
    """Simplify a column of non-null polygons, keeping one row per polygon."""

    def simplify_batch(polygons: pa.Array) -> pa.Array:
        rings = polygons.flatten()
        vertices = rings.flatten()
        ring_offsets = rings.offsets.to_numpy()
        x, y = (axis.to_numpy() for axis in vertices.flatten())
        ring_coords = np.split(x + 1j * y, ring_offsets - ring_offsets[0])
        keep_mask = np.concatenate(
            [_douglas_peucker_mask(ring, tolerance) for ring in ring_coords]
        )
        new_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[
            ring_offsets - ring_offsets[0]
        ]
        simplified = pa.ListArray.from_arrays(new_offsets, vertices.filter(keep_mask))
        polygon_offsets = polygons.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            polygon_offsets - polygon_offsets[0], simplified
        )

    return arrow_udf(simplify_batch, geometry.RINGS_TYPE)(rings_col)


def _douglas_peucker_mask(ring: np.ndarray, tolerance: float) -> np.ndarray:
    """Return a mask of the vertices (complex numbers) to keep. Each pass splits all segments at once."""
    if len(ring) <= geometry.RING_MIN_VERTICES:
        return np.ones(len(ring), bool)
    keep_mask = np.zeros(len(ring), bool)
    keep_mask[[0, -1]] = True
    while True:
        anchors = np.flatnonzero(keep_mask)
        segment_idx = np.cumsum(keep_mask) - 1
        start = ring[anchors[segment_idx]]
        chord = ring[np.append(anchors[1:], -1)[segment_idx]] - start
        offset = ring - start
        projection = (offset * chord.conj()).real / np.maximum(
            np.abs(chord) ** 2, np.finfo(float).tiny
        )
        distance = np.where(
            keep_mask, -1.0, np.abs(offset - chord * projection.clip(0, 1))
        )
        is_farthest = distance == np.maximum.reduceat(distance, anchors)[segment_idx]
        needs_vertices = len(anchors) < geometry.RING_MIN_VERTICES
        split_idx = np.flatnonzero(
            is_farthest & ~keep_mask & ((distance >= tolerance) | needs_vertices)
        )
        if not len(split_idx):
            return keep_mask
        keep_mask[
            split_idx[np.unique(segment_idx[split_idx], return_index=True)[1]]
        ] = True
