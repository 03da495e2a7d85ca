"""Partition unit vectors into cells with spherical k-means (Dhillon and Modha, 2001).

A single set of centroids can't scale with the data, since every task holds it in memory and compares every vector
with every centroid. Beyond ``branching`` cells, an additional level is therefore fitted to the residuals of the
previous levels, and a cell is identified by one centroid per level.

A dense cluster of near-duplicates produces many almost identical centroids. These are merged into one cell that
later levels do not subdivide, since any boundary would separate matching vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BRANCHING_FACTOR = 1024
_ITERATIONS = 8
_SCORES_PER_BATCH = 1 << 22
# Probe margin across a cell boundary, in drifts. Both vectors of a pair probe, so separating them takes twice this.
_MARGIN_DRIFTS = 2
_DRIFT_DIRECTIONS = 1024
# Upper bound on the float32 rounding error in a score or residual norm.
_ROUNDING_TOLERANCE = 1e-5


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length without overflow or underflow. Zero vectors are unchanged."""
    max_abs = np.abs(vectors).max(axis=-1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=-1, keepdims=True), 1)


@dataclass(frozen=True)
class CellIndex:
    """Multi-level k-means index that maps unit vectors to cells.

    ``levels`` holds one centroid matrix per level, and ``leaders`` maps each centroid to the one it is merged into.
    A level's drift is the typical change in a vector's centroid scores relative to each other, per unit of distance
    that the vector moves along a direction in which the data varies.
    """

    levels: np.ndarray
    leaders: np.ndarray
    drifts: np.ndarray

    def nearest(
        self, vectors: np.ndarray, probes: int | None, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's sorted cell ids as one flat array, and the number of cells per vector.

        A vector is assigned to its own cell and to those likely to hold a neighbour at distance ``reach``: all
        centroid combinations with a small cumulative gap to the best scores. Only vectors near a boundary are
        replicated, and the full Cartesian product of the levels is avoided. If set, ``probes`` caps the number
        of centroids probed per level.
        """
        n_vectors = len(vectors)
        initial_state = (
            vectors.astype(np.float32),
            np.arange(n_vectors),
            np.zeros(n_vectors, np.int64),
            np.zeros(n_vectors),
        )
        assignments = [
            assignment
            for batch in self._pieces(n_vectors)
            for assignment in self._descend(
                0, *(values[batch] for values in initial_state), probes, reach
            )
        ]
        row_indices, cells = map(np.concatenate, zip(*assignments))
        return cells[np.lexsort((cells, row_indices))], np.bincount(
            row_indices, minlength=n_vectors
        )

    def _descend(
        self,
        level: int,
        residuals: np.ndarray,
        row_indices: np.ndarray,
        cells: np.ndarray,
        path_gaps: np.ndarray,
        probes: int | None,
        reach: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Extend the id prefixes in ``cells`` by one digit per level, yielding row indices and final cell ids."""
        centroids = self.levels[level]
        leader_ids, scores = _merged_scores(
            residuals, centroids, self.leaders[level], reach
        )
        total_gaps = (
            path_gaps[:, None]
            + (scores.max(axis=1, keepdims=True) - scores) / self.drifts[level]
        )
        if probes and probes < len(leader_ids):
            np.put_along_axis(
                total_gaps,
                np.argpartition(scores, -probes, axis=1)[:, :-probes],
                np.inf,
                axis=1,
            )
        candidates = np.argwhere(total_gaps <= _MARGIN_DRIFTS * reach)
        for batch in self._pieces(len(candidates)):
            paths, choices = candidates[batch].T
            child_rows = row_indices[paths]
            child_cells = cells[paths] * (len(centroids) + 1) + leader_ids[choices] + 1
            if level + 1 == len(self.levels):
                yield child_rows, child_cells
                continue
            # A residual with a norm below `reach` is near almost every boundary of the next level, so its vector stays
            # in the undivided cell. Its neighbours' residual norms are at most 2 * reach, so they are assigned there too.
            next_residuals = _project_out(
                residuals[paths], centroids[leader_ids[choices]]
            )
            norms = np.linalg.norm(next_residuals, axis=1)
            emit_mask, descend_mask = (
                norms <= 2 * (reach + _ROUNDING_TOLERANCE),
                norms > reach + _ROUNDING_TOLERANCE,
            )
            yield child_rows[emit_mask], child_cells[emit_mask]
            next_state = (
                next_residuals,
                child_rows,
                child_cells,
                total_gaps[paths, choices],
            )
            yield from self._descend(
                level + 1,
                *(values[descend_mask] for values in next_state),
                probes,
                reach
            )

    def _pieces(self, count: int) -> Iterator[slice]:
        batch_size = max(
            1, _SCORES_PER_BATCH // max(self.levels.shape[1:]) // len(self.levels)
        )
        return (
            slice(start, start + batch_size) for start in range(0, count, batch_size)
        )


def fit_cell_index(
    sample: np.ndarray,
    wanted: float,
    probes: int,
    branching: int = BRANCHING_FACTOR,
    reach: float = 0,
) -> CellIndex:
    """Fit an index on unit vectors so each cell holds about 1/``wanted`` of them, given ``probes`` probes per level.

    Centroids within distance ``reach`` of an earlier leader centroid are merged into that leader's cell.
    """
    if branching <= probes:
        raise ValueError("there must be more centroids in a level than probes")
    depth = max(1, math.ceil(math.log(max(wanted, 1), branching / probes)))
    n_centroids = min(
        math.ceil(probes * wanted ** (1 / depth)) if wanted > 1 else 1, len(sample)
    )
    rng, residuals, levels, leaders = (
        np.random.default_rng(0),
        sample.astype(np.float32),
        [],
        [],
    )
    for _ in range(depth):
        centroids = residuals[rng.choice(len(residuals), n_centroids, replace=False)]
        for _ in range(_ITERATIONS):
            assignments = _nearest_centroids(residuals, centroids)
            sums = np.stack(
                [
                    np.bincount(assignments, column, n_centroids)
                    for column in residuals.T
                ],
                axis=1,
            )
            centroids = np.where(
                sums.any(axis=1, keepdims=True), l2_normalize(sums), centroids
            ).astype(np.float32)
        levels.append(centroids)
        leaders.append(_assign_leaders(centroids, reach))
        residuals = l2_normalize(
            _project_out(
                residuals,
                centroids[leaders[-1][_nearest_centroids(residuals, centroids)]],
            )
        )
    directions = l2_normalize(np.subtract(*rng.choice(sample, (2, _DRIFT_DIRECTIONS))))
    # Count merged centroids once. Their scores are highly correlated and would skew the margin for all other vectors.
    variances = [
        (directions @ level_centroids[np.unique(leader_ids)].T).var(axis=1).mean()
        for level_centroids, leader_ids in zip(levels, leaders)
    ]
    return CellIndex(
        np.stack(levels),
        np.stack(leaders),
        np.maximum(np.sqrt(variances), _ROUNDING_TOLERANCE),
    )


def _assign_leaders(centroids: np.ndarray, reach: float) -> np.ndarray:
    """Map each centroid to the first leader within distance ``reach``.

    Merging is not transitive, as that would collapse low-dimensional data into a single cell.
    """
    adjacency = centroids @ centroids.T >= _distance_to_cosine(reach)
    leaders = np.full(len(centroids), -1)
    for i, is_neighbour in enumerate(adjacency):
        if leaders[i] < 0:
            leaders[is_neighbour & (leaders < 0)] = leaders[i] = i
    return leaders


def _merged_scores(
    vectors: np.ndarray, centroids: np.ndarray, leaders: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct leaders and each vector's best score among each leader's centroids.

    Scores are capped so that all centroids within distance ``reach`` of the vector tie.
    """
    order = np.argsort(leaders)
    leader_ids, starts = np.unique(leaders[order], return_index=True)
    scores = vectors @ centroids[order].T
    if len(leader_ids) < len(centroids):
        scores = np.maximum.reduceat(scores, starts, axis=1)
    return leader_ids, np.minimum(scores, np.float32(_distance_to_cosine(reach)))


def _distance_to_cosine(distance: float) -> float:
    return 1 - distance**2 / 2


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // _SCORES_PER_BATCH
    )
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _project_out(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return vectors - (vectors * directions).sum(axis=-1, keepdims=True) * directions
