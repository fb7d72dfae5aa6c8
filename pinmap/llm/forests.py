"""Reduce an adjacency matrix to a spanning forest to avoid emitting all pairs of dense clusters."""

import numpy as np


def merge_roots(
    roots: np.ndarray, adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, given existing `roots` and new edges.

    `adjacency[i, j]` connects nodes `left[i]` and `right[j]`. Each iteration merges along one
    cross-component edge per node until none remain, so the edge list is never materialized.
    """
    roots = roots.copy()
    while (cross_edges := adjacency & (roots[left, None] != roots[right])).any():
        row_mask = cross_edges.any(axis=1)
        col_mask = cross_edges.any(axis=0)
        left_roots = roots[
            np.concatenate([left[row_mask], left[cross_edges.argmax(axis=0)[col_mask]]])
        ]
        right_roots = roots[
            np.concatenate(
                [right[cross_edges.argmax(axis=1)[row_mask]], right[col_mask]]
            )
        ]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
