"""Tests for SimHash grouping against bitwise reference fingerprints and brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from linkloom.llm import queries
from linkloom.llm.bktree import build_tree, hamming_distance, search_tree
from linkloom.llm.simhash import drop_near_duplicates, group_by_simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_documents_df,
    reference_component_ids,
    generate_prose,
    with_conflicting_columns,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(
    texts: dict[int, str], max_distance: int = 2
) -> list[tuple[int, int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = reference_component_ids(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return sorted(
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    )


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(sample_texts)
    ]
    assert (
        sorted(map(tuple, queries.simhash_dedup(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("distance, broadcast_bytes", [(2, 0), (3, 1 << 20)])
def test_groups_near_duplicates_across_multiple_bk_trees(
    spark, distance, broadcast_bytes
):
    texts = [
        f"{generate_prose(0, 400)} {generate_prose(seed, seed % 9)}"
        for seed in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_prose(1, 200_000), "TWO words"]
    groups_df = group_by_simhash(
        make_documents_df(spark, texts),
        3,
        distance,
        tree_nodes=16,
        broadcast_bytes=broadcast_bytes,
    )
    actual = sorted(
        (doc_id, fingerprint % (1 << 64), component_id)
        for doc_id, fingerprint, component_id in groups_df.collect()
    )
    assert actual == reference_groups(dict(enumerate(texts)), distance)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    nodes = rng.permutation(np.unique(rng.integers(-(1 << 11), 1 << 11, 500)))
    probes = rng.integers(-(1 << 11), 1 << 11, 200)
    actual = sorted(zip(*search_tree(nodes, build_tree(nodes), probes, radius)))
    assert actual == sorted(
        zip(*np.nonzero(hamming_distance(probes[:, None], nodes[None, :]) <= radius))
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_prose(1, 90)
    text_b = generate_prose(2, 90)
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (4, text_b),
        (4, text_b),
        (None, text_a),
        (8, None),
        (9, " "),
    ]
    documents_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row[:3] for row in deduplicated_df.orderBy("doc_id").collect()] == [
        (None, text_a, "extra"),
        (3, text_a.upper(), "extra"),
        (4, text_b, "extra"),
        (8, None, "extra"),
    ]


def test_empty_table(spark):
    assert group_by_simhash(make_documents_df(spark, [])).collect() == []
