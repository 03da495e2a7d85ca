"""Tests for embedding deduplication against a brute-force cosine similarity matrix of synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import queries
from linkloom.llm.embeddings import group_similar_embeddings
from linkloom.llm.kmeans import fit_cell_index, l2_normalize
from tests.llm.corpus import reference_component_ids, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Rotate each unit vector in a random direction to exactly the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


def reference_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_chains_duplicates_and_dense_cluster_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(300, 32)))
    neighbours = rotate_vectors(base[:100], 0.97, rng)
    cluster = rotate_vectors(np.repeat(base[-1:], 300, axis=0), 0.975, rng)
    below_threshold = rotate_vectors(base[100:200], 0.9499, rng)
    parts = [
        base,
        neighbours,
        rotate_vectors(neighbours, 0.97, rng),
        below_threshold,
        cluster,
        cluster[:50],
        3 * neighbours[:20],
    ]
    vectors = rng.permutation(np.concatenate(parts))
    adjacency = reference_adjacency(vectors)
    component_ids = reference_component_ids(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    actual = sorted(
        group_similar_embeddings(
            make_embeddings_df(spark, vectors), probes=12, block_vectors=200
        ).collect()
    )
    assert actual == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


@pytest.mark.parametrize("branching", [1024, 48], ids=["one level", "two levels"])
def test_pair_recall_at_similarity_threshold(spark, branching):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.concatenate([base, rotate_vectors(base, 0.9501, rng)])
    groups_df = group_similar_embeddings(
        make_embeddings_df(spark, vectors), block_vectors=128, branching=branching
    )
    actual = np.array([row.n_links for row in sorted(groups_df.collect())])
    expected = reference_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() > 0.95


@pytest.mark.parametrize(
    ("size", "options"),
    [(10_000, {}), (1500, {"block_vectors": 256, "branching": 48})],
    ids=["default settings", "two levels"],
)
def test_finds_all_links_when_a_third_of_rows_are_near_duplicates(spark, size, options):
    rng = np.random.default_rng(4)
    background = l2_normalize(rng.normal(size=(2 * size, 64)))
    vectors = np.concatenate(
        [rotate_vectors(np.repeat(background[:1], size, axis=0), 0.99, rng), background]
    )
    link_counts = np.concatenate(
        [
            (batch @ vectors.T >= 0.95).sum(axis=1) - 1
            for batch in np.array_split(vectors, 60)
        ]
    )
    assert (link_counts[: size + 1] == size).all() and not link_counts[size + 1 :].any()
    actual = np.array(
        sorted(
            group_similar_embeddings(
                make_embeddings_df(spark, vectors), **options
            ).collect()
        )
    )
    np.testing.assert_array_equal(actual[:, 1], link_counts)
    np.testing.assert_array_equal(
        actual[:, 2], np.where(link_counts > 0, 0, np.arange(len(vectors)))
    )


def test_boundary_vector_is_assigned_to_all_adjacent_cells():
    cell_index = fit_cell_index(np.eye(16), wanted=4, probes=4)
    assert cell_index.nearest(l2_normalize(np.ones((1, 16))), probes=None, reach=0.3)[
        1
    ].tolist() == [16]


@pytest.mark.parametrize(
    "wanted", [50, 4000, 1e6], ids=["one level", "two levels", "three levels"]
)
def test_dense_cluster_maps_to_one_cell_shared_with_its_neighbours(wanted):
    rng = np.random.default_rng(5)
    radius = np.sqrt(2 * (1 - 0.95))
    background = l2_normalize(rng.normal(size=(4000, 64)))
    cluster = rotate_vectors(np.repeat(background[:1], 2000, axis=0), 0.99, rng)
    cell_index = fit_cell_index(
        np.concatenate([cluster, background]), wanted, probes=4, reach=radius
    )
    (cell_id,) = set(cell_index.nearest(cluster, None, radius)[0])
    assert (
        cell_index.nearest(rotate_vectors(cluster, 0.9501, rng), None, radius)[0]
        == cell_id
    ).sum() == len(cluster)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [-float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (30, [1.0, -1.0]),
        (30, [1.0, -1.0]),
        (40, [1.0] * 999),
        (41, [2.0] * 999),
    ]
    actual = (
        group_similar_embeddings(
            with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
        )
        .orderBy("vec_id")
        .collect()
    )
    assert actual == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(14)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(30, 1, 30, True)] * 2,
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]


def test_query_keeps_all_rows_when_sample_has_no_near_duplicates(spark, sample_dir):
    rows = sorted(queries.embedding_dedup(spark, sample_dir).collect())
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                queries.read_table(spark, sample_dir, "embeddings").collect()
            )
        ]
    )
    assert [row.n_links for row in rows] == reference_adjacency(vectors).sum(
        axis=1
    ).tolist()


def test_empty_table(spark):
    assert group_similar_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_centroid_count_is_bounded_for_large_target_cell_count():
    sample = l2_normalize(np.random.default_rng(2).normal(size=(2000, 8)))
    assert fit_cell_index(sample, wanted=1e7, probes=4).levels.shape == (3, 862, 8)


@pytest.mark.parametrize(("wanted", "most_copies"), [(50, 3.5), (4000, 10), (1e6, 25)])
def test_only_boundary_vectors_are_replicated_at_any_index_depth(wanted, most_copies):
    rng = np.random.default_rng(3)
    sample, base = (
        l2_normalize(rng.normal(size=(count, 64))) for count in (8000, 1000)
    )
    cell_index = fit_cell_index(sample, wanted, probes=4)

    def assign_cells(vectors: np.ndarray) -> list[set]:
        cell_ids, counts = cell_index.nearest(
            vectors, probes=4, reach=np.sqrt(2 * (1 - 0.95))
        )
        assert counts.min() >= 1 and counts.mean() < most_copies
        return list(map(set, np.split(cell_ids, np.cumsum(counts)[:-1])))

    shares_cell = [
        bool(left & right)
        for left, right in zip(
            assign_cells(base), assign_cells(rotate_vectors(base, 0.9501, rng))
        )
    ]
    assert np.mean(shares_cell) > 0.95
