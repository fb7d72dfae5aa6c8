"""Convex hulls of grouped points. Each task emits only the vertices of its partial hulls."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pinmap.functions.geometry import RINGS_TYPE


def convex_hulls(points: DataFrame, key: str) -> DataFrame:
    """Return `key` and `rings`, with each group's convex hull as one closed, clockwise ring.

    `x` and `y` must be finite. For collinear points, the ring runs from one endpoint to the
    other and back. For a single point, the ring contains only that point.
    """

    def compute_partial_hulls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hull_batches = []
        for batch in batches:
            table, upper, lower = _hull_chains(
                pa.Table.from_batches([*hull_batches, batch])
            )
            hull_batches = table.take(np.union1d(upper, lower)).to_batches()
        yield from hull_batches

    def build_ring(group: pa.Table) -> pa.Table:
        table, upper, lower = _hull_chains(group)
        ring = (
            table.select(["x", "y"])
            .take(np.concatenate([upper, lower[-2::-1]]))
            .to_pylist()
        )
        return pa.table({key: table[key][:1], "rings": [[ring]]})

    deduped = points.select(key, "x", "y").distinct()
    schema = f"{key} {deduped.schema[key].dataType.simpleString()}, rings {RINGS_TYPE}"
    return (
        deduped.mapInArrow(compute_partial_hulls, deduped.schema)
        .groupBy(key)
        .applyInArrow(build_ring, schema)
    )


def _hull_chains(points: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sort distinct (key, x, y) rows and return them with each key's upper and lower hull indices.

    A point that makes no convex turn between its two neighbours is not a hull vertex. Each
    iteration drops all such points across all keys.
    """
    points = points.sort_by([(name, "ascending") for name in points.column_names])
    keys = pc.dictionary_encode(points[0].combine_chunks(), "encode").indices.to_numpy()
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()

    def build_chain(sign: int) -> np.ndarray:
        hull_idx = np.arange(len(x))
        while True:
            a = hull_idx[:-2]
            b = hull_idx[1:-1]
            c = hull_idx[2:]
            cross_product = (x[c] - x[a]) * (y[b] - y[a]) - (y[c] - y[a]) * (
                x[b] - x[a]
            )
            non_convex = np.flatnonzero(
                (sign * cross_product <= 0) & (keys[a] == keys[c])
            )
            if not len(non_convex):
                return hull_idx
            hull_idx = np.delete(hull_idx, non_convex + 1)

    return points, build_chain(1), build_chain(-1)
