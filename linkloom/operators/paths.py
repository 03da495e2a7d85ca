"""Transitive closure of a directed graph, given as edges with the columns ``source`` and ``target``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.operators.joins import skew_aware_join
from linkloom.scratch import materialize_with_metric

# A join with up to this many output rows is cheaper than the extra iterations needed to avoid it.
CHEAP_JOIN_ROWS = 10_000_000


def compute_transitive_closure(
    edges: DataFrame, cheap_join_rows: int = CHEAP_JOIN_ROWS
) -> DataFrame:
    """Return every reachable (source, target) pair with its minimum ``hops``. A node on a cycle reaches itself.

    Uses path doubling: the longest known paths are extended by all known paths, so a chain of length n
    takes log2(n) iterations. With high fan-out, doubling would produce many duplicate pairs, so paths
    are extended by a single edge instead.
    """
    path_stats = expr("struct(max(hops), count(*))")
    distinct_edges = edges.selectExpr("source", "target", "1 AS hops").distinct()
    one_hop_paths, (max_hops, path_count) = materialize_with_metric(
        distinct_edges, path_stats
    )
    paths = new_paths = one_hop_paths
    depth = 1
    while max_hops == depth:
        frontier = new_paths.filter(f"hops = {depth}").selectExpr(
            "source", "target AS via"
        )
        use_doubling = (
            depth == 1
            or path_count**2 <= cheap_join_rows
            or not _has_high_fanout(frontier, paths, depth, cheap_join_rows)
        )
        extended_paths = skew_aware_join(
            frontier,
            (paths if use_doubling else one_hop_paths).withColumnRenamed(
                "source", "via"
            ),
            "via",
        )
        shortest_paths = extended_paths.groupBy("source", "target").agg(
            expr(f"min(hops) + {depth} AS hops")
        )
        unseen_paths = shortest_paths.join(paths, ["source", "target"], "left_anti")
        new_paths, (max_hops, new_path_count) = materialize_with_metric(
            unseen_paths, path_stats
        )
        paths = paths.union(new_paths)
        path_count += new_path_count
        depth += depth if use_doubling else 1
    return paths


def _has_high_fanout(
    frontier: DataFrame, paths: DataFrame, depth: int, cheap_join_rows: int
) -> bool:
    """Check whether joining ``frontier`` to ``paths`` would produce too many rows.

    A chain yields ``depth`` rows per frontier row. The threshold is twice that, and at least ``cheap_join_rows``.
    """
    outgoing_counts = paths.groupBy(expr("source AS via")).count()
    threshold_expr = f"greatest(2 * {depth} * count(*), {cheap_join_rows})"
    return bool(
        skew_aware_join(frontier, outgoing_counts, "via", "left")
        .selectExpr(f"sum(count) > {threshold_expr}")
        .first()[0]
    )
