"""Near-duplicate vector detection using an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean distance threshold `radius`. Each
vector is assigned to its home cell, the Voronoi cell of its nearest pivot. For x in cell p and y in
cell q, the triangle inequality gives

    (d(x, q) - d(x, p)) + (d(y, p) - d(y, q)) <= 2 d(x, y),

so at least one vector of a linked pair has a gap of at most `radius`, and only that vector needs to
be replicated to the other's cell. In Euclidean space the bound still holds with each gap scaled by
(d(x, q) + d(x, p)) / d(p, q), which makes it twice the distance to the cell boundary. Cells are
then joined independently, with large cells split into tiles.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    exists,
    explode,
    expr,
    forall,
    greatest,
    lit,
    size,
    when,
)

from pinmap.llm.batches import struct_array
from pinmap.llm.forests import merge_roots
from pinmap.operators.components import with_component
from pinmap.operators.joins import lookup_join
from pinmap.operators.ranking import hash_sample
from pinmap.operators.tiles import map_tiles
from pinmap.sources.scratch import (
    Measured,
    compact_partitions,
    materialize,
    materialize_with_stats,
)

VECTORS_PER_CELL = 4096
MIN_PIVOTS, MAX_PIVOTS = 8, 2048
CANDIDATES_PER_PIVOT = 4
BLOCK_COMPONENTS = 1 << 23
MATRIX_ENTRIES = 1 << 20
ROUNDING_MARGIN = 1e-6
MIN_PIVOT_DISTANCE = 1e-3


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    vectors_per_cell: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (minimum reachable id) and `kept` for each row.

    Two `embedding`s are linked if their double-precision cosine similarity is at least
    `min_cosine`. Vectors that are null, empty or zero, or contain a null or non-finite element, are
    never linked, nor are vectors of different dimensions. A row with a null id is kept with no
    links and a null component. Duplicate rows count as one vector, but each gets an output row.
    Empty input returns no rows, and other columns are ignored. `vectors_per_cell` only affects
    performance.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vec_id = col("vec_id").cast("long")
    embedding = col("embedding")
    is_valid = vec_id.isNotNull() & _is_finite_nonzero(embedding)
    cleaned_df = vectors.select(
        vec_id.alias("vec_id"), when(is_valid, embedding).alias("vector")
    )
    by_vector = cleaned_df.filter("vector IS NOT NULL").groupBy("vector")
    distinct_vectors = by_vector.agg(
        F.min("vec_id").alias("node"), count_distinct("vec_id").alias("copies")
    )
    distinct_vectors = materialize_with_stats(compact_partitions(distinct_vectors))
    pivots = _select_pivots(distinct_vectors, vectors_per_cell)
    assigned_df = materialize(
        _with_cells(distinct_vectors.frame, pivots, sqrt(2 - 2 * min_cosine))
    )
    links_df = materialize(
        compact_partitions(_join_cells(assigned_df, min_cosine, 2 * vectors_per_cell))
    )

    link_counts_df = links_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    components_df = with_component(
        link_counts_df, "node", links_df.select("node", "root")
    )
    # Only exact duplicates need to look up their node by vector, so the rest are not reshuffled.
    joined_df = lookup_join(
        cleaned_df, distinct_vectors.frame.filter("copies > 1"), ["vector"], "left"
    )
    node = when(col("vector").isNotNull(), coalesce("node", "vec_id"))
    members_df = joined_df.select("vec_id", "copies", node.alias("node"))
    component = coalesce("component", "node", "vec_id")
    return lookup_join(members_df, components_df, ["node"], "left").select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(partners, 0)").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return is_finite & exists(vector, lambda x: x != 0)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow when squaring extreme values."""
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _normalize_rows(
        np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _select_pivots(
    distinct_vectors: Measured, vectors_per_cell: int
) -> dict[int, np.ndarray]:
    """Select well-separated pivots from a bounded sample, keyed by vector dimension."""
    num_pivots = min(
        max(ceil(distinct_vectors.rows / vectors_per_cell), MIN_PIVOTS), MAX_PIVOTS
    )
    sample_df = hash_sample(
        distinct_vectors.frame,
        "node",
        distinct_vectors.rows,
        num_pivots * CANDIDATES_PER_PIVOT,
    )
    vectors_by_dim = defaultdict(list)
    for vector in sample_df.select("vector").toArrow()["vector"].to_numpy():
        vectors_by_dim[len(vector)].append(vector)
    return {
        dim: _sample_farthest_points(_normalize_rows(np.stack(v)), num_pivots)
        for dim, v in vectors_by_dim.items()
    }


def _sample_farthest_points(points: np.ndarray, max_points: int) -> np.ndarray:
    selected = []
    min_distances = np.full(len(points), np.inf)
    while len(selected) < max_points and min_distances.max() > MIN_PIVOT_DISTANCE:
        selected.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, _pairwise_distances(points, selected[-1])
        )
    return np.stack(selected)


def _cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> Iterator[tuple[int, list]]:
    """Yield each point's home cell and the other cells it must be replicated to."""
    pivot_distances = np.maximum(
        _pairwise_distances(pivots, pivots), MIN_PIVOT_DISTANCE
    )
    for chunk in np.array_split(
        points, ceil(len(points) * len(pivots) / MATRIX_ENTRIES)
    ):
        distances = _pairwise_distances(chunk, pivots)
        home_cells = distances.argmin(axis=1)
        min_distances = distances.min(axis=1, keepdims=True)
        gaps = distances - min_distances
        scale = (distances + min_distances) / pivot_distances[home_cells]
        replica_mask = gaps * scale <= radius + ROUNDING_MARGIN
        replica_mask[np.arange(len(chunk)), home_cells] = False
        yield from zip(home_cells.tolist(), map(np.flatnonzero, replica_mask))


def _with_cells(
    df: DataFrame, pivots: dict[int, np.ndarray], radius: float
) -> DataFrame:
    """Add each vector's home cell (`home`) and replica cells (`visits`).

    Vectors whose dimension is too rare to have pivots share a single cell.
    """
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots)

    def assign_cells(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        home_cells = np.zeros(len(vectors), np.int32)
        replica_cells = [[]] * len(vectors)
        for dim in broadcast_pivots.value.keys() & set(dims.tolist()):
            rows = np.flatnonzero(dims == dim)
            cells = _cells(
                _to_unit_matrix(vectors.take(rows)), broadcast_pivots.value[dim], radius
            )
            for row, (home_cell, replicas) in zip(rows, cells):
                home_cells[row], replica_cells[row] = home_cell, replicas.astype(
                    np.int32
                )
        return struct_array(
            home=home_cells, visits=pa.array(replica_cells, pa.list_(pa.int32()))
        )

    cells = arrow_udf(assign_cells, "struct<home:int,visits:array<int>>")("vector")
    return df.withColumn("cells", cells).select(*df.columns, "cells.*")


def _join_cells(
    assigned_df: DataFrame, min_cosine: float, vectors_per_block: int
) -> DataFrame:
    """Return the link count and component `root` of each linked `node`, per tile."""

    def join_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        nodes, copies = (
            np.concatenate([left_block[name], right_block[name]])
            for name in ("node", "copies")
        )
        left, right = np.split(np.arange(len(nodes)), [len(left_block)])
        left_vectors = _to_unit_matrix(left_block["vector"])
        right_vectors = _to_unit_matrix(right_block["vector"])
        cell = left_block["cell"][0].as_py()
        home_cells = right_block["home"].to_numpy()
        lower_cell_mask = _build_lower_cell_mask(left_block["visits"], cell)
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        chunk_size = max(1, MATRIX_ENTRIES // len(left))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(right), chunk_size)
        ):
            is_similar = left_vectors @ right_vectors[chunk].T >= min_cosine
            rows = left[is_similar.any(axis=1)]
            columns = right[chunk]
            dedup_mask = np.where(
                home_cells[chunk] == cell,
                nodes[rows, None] < nodes[columns],
                ~lower_cell_mask[rows][:, np.minimum(home_cells[chunk], cell)],
            )
            adjacency = is_similar[rows] & dedup_mask
            link_counts[rows] += adjacency @ copies[columns]
            link_counts[columns] += copies[rows] @ adjacency
            roots = merge_roots(roots, adjacency, rows, columns)
        result = pa.table(
            {"node": nodes, "partners": link_counts, "root": nodes[roots]}
        )
        return result.filter(link_counts > 0)

    block_fraction = greatest(
        size("vector") / BLOCK_COMPONENTS, lit(1 / vectors_per_block)
    )
    assigned_df = assigned_df.withColumns(
        {"length": size("vector"), "share": block_fraction}
    )
    left_df = assigned_df.withColumns({"cell": col("home"), "is_left": lit(True)})
    right_df = assigned_df.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    right_df = right_df.drop("visits").withColumn("is_left", lit(False))
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    schema = "node long, partners long, root long"
    return map_tiles(combined_df, ["length", "cell"], "node", join_tile, schema)


def _build_lower_cell_mask(replica_cells: pa.ChunkedArray, cell: int) -> np.ndarray:
    """Return a mask where `[r, c]` is true if row `r` is replicated to cell `c` and `c < cell`.

    The last column is always false. Two vectors replicated to each other's cells are compared
    twice, so the pair is counted only in the lower-numbered cell.
    """
    rows = np.asarray(pc.list_parent_indices(replica_cells))
    cells = np.asarray(pc.list_flatten(replica_cells))
    mask = np.zeros((len(replica_cells), cell + 1), bool)
    mask[rows[cells < cell], cells[cells < cell]] = True
    return mask
