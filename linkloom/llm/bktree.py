"""An array-backed Burkhard-Keller tree (BK-tree) over 64-bit fingerprints, traversed breadth-first.

Node 0 is the root. Every other node has an incoming edge with id ``parent * FAN_OUT + distance``, so the
children of a node are keyed by their Hamming distance to it.
"""

import numpy as np

FAN_OUT = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)


def build_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Return each node's incoming edge id (-1 for the root), as if the fingerprints were inserted in order."""
    edges = np.full(len(fingerprints), -1, np.int32)
    pending = np.arange(1, len(fingerprints))
    parents = np.zeros_like(pending)
    while len(pending):
        candidate_edges = parents * FAN_OUT + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        unique_edges, first_indices, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_indices]] = unique_edges
        parents = pending[first_indices][inverse]
        still_pending = parents != pending
        pending = pending[still_pending]
        parents = parents[still_pending]
    return edges


def search_tree(
    fingerprints: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and node indices of all pairs within Hamming distance ``radius``.

    By the triangle inequality, a query at distance d from a node can only match in the subtrees keyed
    d - radius to d + radius.
    """
    children = np.zeros(len(edges) * FAN_OUT, np.int32)
    children[edges[1:]] = np.arange(1, len(edges))
    children = np.pad(children.reshape(-1, FAN_OUT), ((0, 0), (radius, radius)))
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    active_queries = np.arange(len(queries))
    nodes = np.zeros(len(queries), np.int32)
    matches = [np.empty((2, 0), np.int64)]
    while len(active_queries):
        distances = hamming_distance(queries[active_queries], fingerprints[nodes])
        is_match = distances <= radius
        matches.append(np.stack([active_queries[is_match], nodes[is_match]]))
        candidate_children = child_windows[nodes, distances].ravel()
        child_indices = np.flatnonzero(candidate_children)
        active_queries = active_queries[child_indices // (2 * radius + 1)]
        nodes = candidate_children[child_indices]
    matched_queries, matched_nodes = np.concatenate(matches, axis=1)
    return matched_queries, matched_nodes
