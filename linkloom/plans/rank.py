"""Rank resources by the relations between them. A relation references its target by public identifier (PID)."""

from pyspark.sql import DataFrame

from linkloom.model import DOCUMENT_ID, ROOT_TABLE, Tables
from linkloom.operators.joins import skew_aware_join, union_by_name
from linkloom.operators.pagerank import page_rank
from linkloom.operators.ranking import max_row_per_key, with_surrogate_keys
from linkloom.plans.links import select_resource_links, get_resource_ids
from linkloom.scratch import materialize

# Links to a PID shared by more resources than this go through a relay node instead of fanning out directly.
MAX_DIRECT_FANOUT = 16


def compute_resource_rank(
    tables: Tables, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the in-degree (excluding self-loops) and PageRank score for each non-empty resource id."""
    nodes = with_surrogate_keys(
        get_resource_ids(tables).filter(f"{DOCUMENT_ID} != ''"), "node"
    )

    def map_to_node_ids(df: DataFrame, node_column: str) -> DataFrame:
        return (
            skew_aware_join(df.filter("pid != ''"), nodes, DOCUMENT_ID)
            .selectExpr(f"node AS {node_column}", "pid")
            .distinct()
        )

    targets = materialize(
        map_to_node_ids(tables[ROOT_TABLE].select(DOCUMENT_ID, "pid"), "target")
    )
    links = map_to_node_ids(
        select_resource_links(tables, "resource_relation", "lod_pid AS pid"), "source"
    )
    hot_pids = targets.groupBy("pid").count().filter(f"count > {MAX_DIRECT_FANOUT}")
    if hot_pids.isEmpty():
        edges = _build_direct_edges(skew_aware_join(links, targets, "pid"))
        relays = None
    else:
        edges, relays = _build_relay_edges(materialize(links), targets, hot_pids)
    return page_rank(nodes, materialize(edges), relays, iterations, damping).drop(
        "node"
    )


def _build_direct_edges(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("source != target")
        .selectExpr("source", "target", "1L AS links")
        .distinct()
    )


def _build_relay_edges(
    links: DataFrame, targets: DataFrame, hot_pids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build edges and relay nodes for a graph in which many resources share a PID, such as a placeholder.

    Each target with a PID in ``hot_pids`` is assigned to one relay, that of its most widely shared PID. Links to
    its other PIDs stay direct, unless their source already reaches it through that relay.
    """
    # Relays use negative ids to avoid colliding with node ids.
    relay_ids = with_surrogate_keys(hot_pids, "code").selectExpr(
        "pid", "count", "~code AS relay"
    )
    relay_assignments = materialize(
        max_row_per_key(
            skew_aware_join(targets, relay_ids, "pid"), ["target"], "count", "pid"
        )
    )
    relays = relay_assignments.selectExpr("relay AS target", "target AS node")
    relayed_links = skew_aware_join(
        links, relay_assignments.select("pid", "relay").distinct(), "pid"
    ).drop("pid")

    targets_with_relay = skew_aware_join(
        targets,
        relay_assignments.selectExpr("target", "pid AS heard", "relay"),
        "target",
        "left",
    )
    direct_pairs = skew_aware_join(
        links, targets_with_relay.filter("NOT pid <=> heard"), "pid"
    )
    self_loops = skew_aware_join(
        relayed_links, relays.toDF("relay", "source"), ["source", "relay"], "left_semi"
    )
    edges = [
        _build_direct_edges(
            skew_aware_join(
                direct_pairs, relayed_links, ["source", "relay"], "left_anti"
            )
        ),
        relayed_links.selectExpr("source", "relay AS target", "1L AS links"),
        self_loops.selectExpr("source", "source AS target", "-1L AS links"),
    ]
    return union_by_name(edges), relays
