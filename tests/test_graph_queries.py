"""Tests that compare connected components and PageRank with brute-force reference implementations."""

import random
from collections import Counter, defaultdict

from linkloom.queries.analysis import collaboration_components, resource_rank
from tests.support import models
from tests.support.catalogues import write_catalogue
from tests.support.compare import assert_same_rows, run_reference_query, run_sql


def reference_communities(data_dir):
    links = run_reference_query(data_dir, "keyed_contributions")
    edges = [
        (("person", link["uuid_individual"]), ("resource", link["uuid_resource"]))
        for link in links
    ]
    for nodes in models.connected_components(edges):
        person_ids = [key for node_type, key in nodes if node_type == "person"]
        node_counts = {
            "people": len(person_ids),
            "resources": len(nodes) - len(person_ids),
        }
        yield from (
            {"uuid_individual": key, "component": min(person_ids), **node_counts}
            for key in person_ids
        )


def reference_ranks(data_dir):
    resources_by_pid = defaultdict(set)
    for row in run_sql(data_dir, "FROM resources WHERE uuid_rda <> ''"):
        resources_by_pid[row["pid"]].add(row["uuid_rda"])
    nodes = set().union(*resources_by_pid.values())
    links = run_sql(
        data_dir,
        "FROM resource_links WHERE source_table = 'resource_relation' AND lod_pid <> ''",
    )
    candidate_edges = {
        (link["uuid_resource"], target)
        for link in links
        for target in resources_by_pid[link["lod_pid"]]
    }
    edges = {
        (source, target)
        for source, target in candidate_edges
        if source in nodes and source != target
    }
    in_degrees = Counter(target for _, target in edges)
    scores = models.page_rank(nodes, edges)
    return [
        {"uuid_rda": node, "in_links": in_degrees[node], "score": scores[node]}
        for node in nodes
    ]


def test_collaboration_components_match_reference(spark, data_dir):
    assert_same_rows(
        collaboration_components(spark, data_dir), reference_communities(data_dir)
    )


def test_person_and_resource_with_same_key_are_distinct_nodes(spark, tmp_path):
    links = [
        ("a", "b"),
        ("b", "c"),
        ("b", "d"),
        ("x", "d"),
        ("x", "d"),
        ("", "b"),
        ("", "c"),
        ("y", None),
    ]
    data_dir = write_catalogue(tmp_path, individual_resource=links)
    assert len({row["component"] for row in reference_communities(data_dir)}) == 2
    assert_same_rows(
        collaboration_components(spark, data_dir), reference_communities(data_dir)
    )


def test_resource_rank_matches_reference(spark, data_dir):
    assert_same_rows(resource_rank(spark, data_dir), reference_ranks(data_dir))


def test_resource_rank_handles_shared_pids(spark, tmp_path):
    rng = random.Random(6)

    def generate_pid():
        return rng.choice(
            [
                "unknown",
                "unknown",
                "none",
                "",
                *(f"p{rng.randrange(30)}" for _ in range(3)),
            ]
        )

    resources = [
        (f"r{rng.randrange(120)}", *[""] * 5, generate_pid()) for _ in range(200)
    ]
    links = [(f"r{rng.randrange(130)}", "type", generate_pid()) for _ in range(200)]
    data_dir = write_catalogue(tmp_path, resource=resources, resource_relation=links)
    assert_same_rows(resource_rank(spark, data_dir), reference_ranks(data_dir))
