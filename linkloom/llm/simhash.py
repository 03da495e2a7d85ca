"""Detect near-duplicate documents with SimHash (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated first, so identical copies become a single node. Nodes are assigned to shards
so that any two within the maximum Hamming distance share a shard (Manku, Jain and Das Sarma, 2007).
Each shard is indexed as a tree that only its own nodes need to probe. No matches are missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from linkloom.llm.arrays import run_indices, positions_in_runs
from linkloom.llm.bktree import build_tree, search_tree
from linkloom.llm.frames import map_texts
from linkloom.llm.groups import assign_component_ids, spanning_edges, salt_buckets
from linkloom.llm.words import TokenizedBatch
from linkloom.operators.joins import skew_aware_join
from linkloom.operators.ranking import top_n_per_key
from linkloom.scratch import materialize, materialize_with_metric

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
TREE_NODES = 1024
BROADCAST_BYTES = 8 << 20
# Size of one tree node: id + fingerprint + edge.
_NODE_BYTES = 8 + 8 + 4


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    is a single shingle. Returns 0 for a null text or one without words.
    """
    return map_texts(
        text, "bigint", partial(_compute_fingerprints, shingle_words=shingle_words)
    )


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's smallest doc_id).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Texts without words are matched
    like any other. Duplicate rows get the same result. Rows with a null id are excluded from matching and get a
    null component; rows that share an id may merge their components. Other columns are ignored.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("bigint").alias("id"))
    )
    nodes, n_nodes = materialize_with_metric(distinct, count("*"))
    edges = _find_near_duplicate_edges(
        nodes, n_nodes, max_distance, tree_nodes, broadcast_bytes
    )
    components = skew_aware_join(
        nodes, assign_component_ids(materialize(edges)), "id", "left"
    )
    return skew_aware_join(fingerprints, components, "fingerprint", "left").selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, coalesce(component_id, id)) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per SimHash group, the one with the smallest id. Rows with a null id are always kept."""
    groups = group_by_simhash(documents, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    canonical_rows = documents.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    # A canonical id may appear in several rows. The join has already co-located them.
    deduplicated = top_n_per_key(canonical_rows, ["doc_id"], ["row.text"], 1)
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedBatch(pc.ascii_lower(texts))
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    text_indices = run_indices(shingle_counts)
    shingles = words.phrases(
        words.offsets[text_indices] + positions_in_runs(shingle_counts),
        shingle_sizes[text_indices],
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(text_indices),
    )

    # Building a 256-bin histogram per byte and deriving the bit counts from it takes 8 passes instead of 64.
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")
    )


def _shard_masks(max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    Of ``max_distance + 2`` blocks of bits, at least two must be identical; each mask selects one pair of blocks.
    """
    n_blocks = max_distance + 2
    masks = (
        sum(1 << bit for bit in range(64) if bit % n_blocks in pair)
        for pair in combinations(range(n_blocks), 2)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _find_near_duplicate_edges(
    nodes: DataFrame,
    n_nodes: int,
    max_distance: int,
    tree_nodes: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return enough edges between the ids of distinct fingerprints to connect all near-duplicates."""
    masks = _shard_masks(max_distance)
    n_entries = n_nodes * len(masks)
    # Shards are half full on average, so only a large cluster of near-duplicates needs multiple trees.
    n_shards = max(1, math.ceil(2 * n_entries / tree_nodes))
    shard_ids = [
        pmod(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)), lit(n_shards))
        for mask in masks
    ]
    members = nodes.withColumn("shard", explode(array_distinct(array(*shard_ids))))
    trees = materialize(
        salt_buckets(members, "shard", tree_nodes)
        .groupBy("shard", "part")
        .applyInArrow(
            _build_tree_row,
            "shard long, part int, ids array<long>, nodes array<long>, edges array<int>",
        )
    )
    # Each tree's nodes probe that tree and all earlier trees in the shard, each in a separate task.
    probes = trees.selectExpr(
        "shard",
        "explode(sequence(0, part)) AS part",
        "ids AS probe_ids",
        "nodes AS probes",
    )
    if n_entries * _NODE_BYTES <= broadcast_bytes:
        trees = broadcast(trees)
    else:
        trees = trees.hint("merge")
    searches = probes.join(trees, ["shard", "part"]).select(
        "ids", "nodes", "edges", "probe_ids", "probes"
    )
    return searches.mapInArrow(
        partial(_search_trees, radius=max_distance), "source long, target long"
    )


def _build_tree_row(members: pa.Table) -> pa.Table:
    sorted_members = members.sort_by("id")
    ids = sorted_members["id"].to_numpy()
    nodes = sorted_members["fingerprint"].to_numpy()
    group_key = {name: sorted_members[name][:1] for name in ("shard", "part")}
    return pa.table(
        {**group_key, "ids": [ids], "nodes": [nodes], "edges": [build_tree(nodes)]}
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            ids, nodes, edges, probe_ids, probes = (
                values.values.to_numpy() for values in row
            )
            matched_probes, matched_nodes = search_tree(nodes, edges, probes, radius)
            unique_ids, inverse = np.unique(
                np.concatenate([ids, probe_ids]), return_inverse=True
            )
            source, target = spanning_edges(
                len(unique_ids),
                inverse[matched_nodes],
                inverse[len(ids) + matched_probes],
            )
            if len(source):
                yield pa.record_batch(
                    {"source": unique_ids[source], "target": unique_ids[target]}
                )
