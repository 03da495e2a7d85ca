"""Near-duplicate detection for embeddings, using exact cosine similarity within k-means cells (Abbas et al., 2023).

Identical vectors are deduplicated first. Each distinct vector is assigned to its nearest cell and, if it is near a
boundary, to the neighbouring cells, so few pairs are missed. A pair is counted only in its lowest-numbered shared
cell. Oversized cells are split into blocks that are compared pairwise across many tasks. Each comparison emits link
counts and a spanning forest, never the pairs themselves.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    expr,
    first,
    lit,
    pmod,
    size,
    xxhash64,
)

from linkloom.llm.arrays import lengths_to_offsets, run_indices, positions_in_runs
from linkloom.llm.groups import assign_component_ids, spanning_edges, salt_buckets
from linkloom.llm.kmeans import (
    BRANCHING_FACTOR,
    CellIndex,
    fit_cell_index,
    l2_normalize,
)
from linkloom.operators.joins import skew_aware_join
from linkloom.scratch import materialize, materialize_with_metric

MIN_COSINE = 0.95
# Expected probes per vector and level. Used only to size the cells; it does not cap the actual number of probes.
PROBES = 4
BLOCK_VECTORS = 2048
MAX_TRAINING_VALUES = 1 << 22

# Maximum dimensions for cell assignment. Longer vectors are reduced for assignment, but compared in full.
_CELL_DIMENSIONS = 256
_ROWS_PER_BATCH = 256
_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND NOT exists(embedding, value -> value IS NULL)
    AND array_min(embedding) > double('-inf') AND array_max(embedding) < double('inf')
    AND (array_min(embedding) < 0 OR array_max(embedding) > 0)"""


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    probes: int | None = None,
    block_vectors: int = BLOCK_VECTORS,
    max_training_values: int = MAX_TRAINING_VALUES,
    branching: int = BRANCHING_FACTOR,
) -> DataFrame:
    """Group near-duplicate ``embedding`` values, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they share a cell and their double-precision cosine similarity is at least ``min_cosine``.
    A vector is assigned to every nearby cell. Setting ``probes`` limits the number of cells, at the cost of recall.
    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.
    The cell index is fitted on a sample of at most ``max_training_values`` scalars, then applied to every vector.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Vectors of
    different dimensions are not linked to each other, while duplicate rows are. A row with a null id is excluded
    from matching and kept with a null ``component_id``. Other columns are ignored.
    """
    # Use a 128-bit hash of the vector as the join key.
    keyed = vectors.select("vec_id", "embedding").withColumn(
        "key",
        expr(
            f"if({_VALID_VECTOR_FILTER}, struct(xxhash64(embedding), xxhash64(size(embedding), embedding)), NULL)"
        ),
    )
    deduplicated = (
        keyed.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min("vec_id").cast("long").alias("id"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    distinct_df, (count, max_dimensions) = materialize_with_metric(
        deduplicated, array(F.count("*"), F.max(size("embedding")))
    )
    dimensions = min(max_dimensions or 1, _CELL_DIMENSIONS)
    sample = _sample_vectors(
        distinct_df,
        count,
        dimensions,
        max(1, max_training_values // (max_dimensions or 1)),
    )
    # Target half a block per cell on average, so that few cells need more than one block.
    cell_index = fit_cell_index(
        sample,
        2 * count / block_vectors,
        probes or PROBES,
        branching,
        _cosine_to_distance(min_cosine),
    )

    matches = materialize(
        _compare_within_cells(
            distinct_df, cell_index, probes, block_vectors, min_cosine
        )
    )
    degrees = matches.groupBy("id").agg(F.sum("links").alias("links"))
    components = assign_component_ids(
        matches.filter("id != root").selectExpr("id AS source", "root AS target")
    )
    results_by_key = (
        distinct_df.select("key", "id", "copies")
        .join(degrees, "id", "left")
        .join(components, "id", "left")
    )
    return skew_aware_join(
        keyed.drop("embedding"), materialize(results_by_key), "key", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, id, vec_id) AS kept",
    )


def _cosine_to_distance(min_cosine: float) -> float:
    """Convert a minimum cosine similarity to the maximum Euclidean distance between unit vectors."""
    return math.sqrt(2 * max(0, 1 - min_cosine))


def _resize_and_normalize(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Resize and L2-normalize vectors. Shorter ones are zero-padded; longer ones are wrapped around and summed."""
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy().astype(np.float64) / np.repeat(
        np.ceil(lengths / dimensions), lengths
    )
    flat_indices = (
        run_indices(lengths) * dimensions + positions_in_runs(lengths) % dimensions
    )
    return l2_normalize(
        np.bincount(flat_indices, values, len(lengths) * dimensions).reshape(
            -1, dimensions
        )
    )


def _sample_vectors(
    distinct_df: DataFrame, count: int, dimensions: int, max_rows: int
) -> np.ndarray:
    """Sample the vectors with the lowest id hashes, prefiltering to keep most other rows out of the sort."""
    if not count:
        return np.ones((1, dimensions))
    rank = pmod(xxhash64("id"), lit(count))
    sample = (
        distinct_df.filter(rank < 2 * max_rows + 100)
        .orderBy(rank, "id")
        .limit(max_rows)
    )
    return _resize_and_normalize(
        sample.select("embedding").toArrow()["embedding"].combine_chunks(), dimensions
    )


def _compare_within_cells(
    distinct_df: DataFrame,
    cell_index: CellIndex,
    probes: int | None,
    block_vectors: int,
    min_cosine: float,
) -> DataFrame:
    """Return one row per block pair and linked vector: its ``id``, link count (``links``) and local ``root``."""
    reach = _cosine_to_distance(min_cosine)

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            cell_ids, counts = cell_index.nearest(
                _resize_and_normalize(embeddings, cell_index.levels.shape[2]),
                probes,
                reach,
            )
            yield pa.ListArray.from_arrays(lengths_to_offsets(counts), cell_ids)

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again in a filter.
    assign_cells_udf = arrow_udf(assign_cells, "array<long>").asNondeterministic()
    assigned = materialize(
        distinct_df.select(
            "id", "copies", "embedding", assign_cells_udf("embedding").alias("cells")
        )
    )
    members = salt_buckets(
        assigned.withColumn("cell", explode("cells")), "cell", block_vectors
    )
    block_pairs = members.withColumn(
        "other", expr("explode(sequence(0, parts - 1))")
    ).selectExpr(
        "* EXCEPT (parts, other)",
        "least(part, other) AS left_part",
        "greatest(part, other) AS right_part",
        "size(embedding) AS dimensions",
    )
    compare = partial(_compare_blocks, min_cosine=min_cosine)
    tiles = block_pairs.groupBy("cell", "left_part", "right_part", "dimensions")
    return tiles.applyInArrow(
        lambda tile: compare(tile), "id long, links long, root long"
    )


def _compare_blocks(tile: pa.Table, min_cosine: float) -> pa.Table:
    cell, left_part, right_part = (
        tile[name][0].as_py() for name in ("cell", "left_part", "right_part")
    )
    ids, copies, parts = (tile[name].to_numpy() for name in ("id", "copies", "part"))
    vectors = l2_normalize(
        tile["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)
        .astype(np.float64)
    )
    earlier_cells = _EarlierCells(tile["cells"].combine_chunks(), cell)
    left_rows = np.flatnonzero(parts == left_part)
    right_rows = np.flatnonzero(parts == right_part)
    right_block = vectors[right_rows].T
    link_counts = np.zeros(len(tile), np.int64)
    forest = np.empty((2, 0), np.int64)
    for start in range(0, len(left_rows), _ROWS_PER_BATCH):
        batch_rows = left_rows[start : start + _ROWS_PER_BATCH]
        is_similar = vectors[batch_rows] @ right_block >= min_cosine
        if left_part == right_part:
            is_similar &= ids[batch_rows, None] < ids[right_rows]
        left, right = np.nonzero(is_similar)
        left, right = earlier_cells.first_meetings(batch_rows[left], right_rows[right])
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        forest = np.stack(
            spanning_edges(len(tile), *np.concatenate([forest, [left, right]], axis=1))
        )
    roots = ids.copy()
    roots[forest[0]] = ids[forest[1]]
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


class _EarlierCells:
    """Index of each vector's cell ids below ``cell``, used to deduplicate pairs across cells.

    Storage is sparse, so a vector assigned to many cells adds no overhead for the others.
    """

    def __init__(self, sorted_cell_lists: pa.Array, cell: int):
        cells = sorted_cell_lists.flatten().to_numpy()
        row_indices = run_indices(sorted_cell_lists.value_lengths().to_numpy())[
            cells < cell
        ]
        self._ranks = np.unique(cells[cells < cell], return_inverse=True)[1]
        self._counts = np.bincount(row_indices, minlength=len(sorted_cell_lists))
        self._offsets = lengths_to_offsets(self._counts)
        self._memberships = row_indices * len(self._ranks) + self._ranks

    def first_meetings(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that do not share an earlier cell."""
        is_new = np.ones(len(left), bool)
        pending = np.arange(len(left))
        position = 0
        while len(pending := pending[self._counts[left[pending]] > position]):
            lookup_keys = (
                right[pending] * len(self._ranks)
                + self._ranks[self._offsets[left[pending]] + position]
            )
            is_duplicate = (
                self._memberships.take(
                    np.searchsorted(self._memberships, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            is_new[pending[is_duplicate]] = False
            pending = pending[~is_duplicate]
            position = position + 1
        return left[is_new], right[is_new]
