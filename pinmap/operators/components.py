"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from pinmap.operators.joins import salted_join
from pinmap.sources.scratch import (
    compact_partitions,
    materialize,
    materialize_with_stats,
)

CHUNK_LINKS = 1_000_000


def connected_components(links: DataFrame, chunk_links: int = CHUNK_LINKS) -> DataFrame:
    """Label each `node` with its `component`, the smallest node ID reachable from it.

    `links` is an edge list with two integer columns. Nodes with only self-loops are omitted.

    Each iteration range-partitions the links by node and merges them within each task, in chunks
    sized by `chunk_links`. When tasks assign a node different roots, those roots become the links
    of the next iteration. Long chains shrink geometrically, and the links of a high-degree node
    are split across tasks like any others. The final iteration runs once the links fit in one
    chunk. There is one label per linked node, so labels use shuffle joins and are never broadcast.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_local_roots, _chunks(batches, chunk_links))

    valid_links = (
        links.toDF("a", "b").selectExpr("bigint(a)", "bigint(b)").filter("a != b")
    )
    pending = materialize_with_stats(compact_partitions(valid_links))
    label_history = []
    while pending.rows > chunk_links:
        symmetric_links = pending.frame.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        partitioned = symmetric_links.repartitionByRange("a", "b").sortWithinPartitions(
            "a", "b"
        )
        roots = materialize(
            partitioned.mapInArrow(merge_partition, "node long, root long")
        )
        min_roots = materialize(
            roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        conflicts = salted_join(roots, min_roots, ["node"]).filter("root != component")
        pending = materialize_with_stats(
            conflicts.selectExpr("root AS a", "component AS b").distinct()
        )
        label_history.append(min_roots)

    labels = pending.frame.coalesce(1).mapInArrow(
        merge_partition, "node long, component long"
    )
    for prior_labels in reversed(label_history):
        merged = salted_join(
            prior_labels, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = merged.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def with_component(df: DataFrame, node_col: str, links: DataFrame) -> DataFrame:
    """Add the `component` of each row's node; an isolated node is its own component."""
    labels = materialize(
        connected_components(links).withColumnRenamed("node", node_col)
    )
    labelled = salted_join(df, labels, [node_col], "left")
    return labelled.withColumn("component", coalesce("component", node_col))


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            buffer.append(
                np.stack([col.to_numpy() for col in batch.slice(start, size).columns])
            )
            buffered_rows += buffer[-1].shape[1]
            if buffered_rows >= size:
                yield np.concatenate(buffer, axis=1)
                buffer, buffered_rows = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _local_roots(links: np.ndarray) -> pa.RecordBatch:
    """Map each node to its smallest connected node, using union-find with path compression."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
