"""PageRank over edges with the columns ``source`` and ``target``."""

import math
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from linkloom.operators.joins import skew_aware_join, union_by_name
from linkloom.scratch import materialize, materialize_with_metric

# Checkpoint after this many steps to keep query plans short and limit recomputation after executor loss.
CHECKPOINT_INTERVAL = 4


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    relays: DataFrame | None = None,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Add ``in_links`` and a PageRank ``score`` to ``nodes``. Dangling nodes contribute to all nodes.

    ``nodes`` is keyed by ``node``. ``edges`` has a weight column ``links``: the number of links an edge
    represents, normally 1. An edge may target a relay (a virtual node). It then represents a link to
    each node listed for that relay in ``relays`` (target, node), which allows many-to-many links
    without an edge per pair. An edge with ``links`` -1 cancels one of those links.

    Each iteration propagates scores along the edges and then adds a uniform base score to every node.
    A score is therefore a sum over walks of each length k, weighted by the base score from k iterations
    earlier. Walks are independent of the base scores, so they need no global aggregation between steps,
    and their number shrinks as they reach dangling nodes.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    node_count = max(nodes.count(), 1)

    def sum_contributions(contributions: DataFrame) -> DataFrame:
        target_totals = contributions.groupBy("target").agg(
            F.sum("amount").alias("amount")
        )
        if relays is None:
            return target_totals.toDF("node", "amount")
        expanded = skew_aware_join(target_totals, relays, "target", "left")
        return expanded.groupBy(expr("coalesce(node, target) AS node")).agg(
            F.sum("amount").alias("amount")
        )

    transition_weights = materialize(
        _compute_transition_weights(edges, relays, damping)
    )

    def propagate_step(amounts: DataFrame) -> DataFrame:
        contributions = skew_aware_join(transition_weights, amounts, "node").selectExpr(
            "target", "share * amount AS amount"
        )
        # The next step's join implies this filter. Applying it here lets the checkpoint and that step share a shuffle.
        return sum_contributions(contributions).filter("node IS NOT NULL")

    walks, step_totals = _propagate_scores(
        nodes.selectExpr("node", "1D AS amount"), propagate_step, iterations
    )
    # base_scores[k] is the score added to every node k iterations ago so that all scores sum to 1.
    base_scores = [1 / node_count]
    for _ in range(iterations):
        base_scores.insert(
            0,
            (1 - math.sumprod(base_scores, step_totals[: len(base_scores)]))
            / node_count,
        )
    metric_dfs = [
        walks.select(
            "node",
            (get(lit(base_scores), col("length")) * col("amount")).alias("score"),
        ),
        sum_contributions(edges.selectExpr("target", "links AS amount")).toDF(
            "node", "in_links"
        ),
    ]
    node_metrics = (
        union_by_name(metric_dfs)
        .groupBy("node")
        .agg(F.sum("in_links").alias("in_links"), F.sum("score").alias("score"))
    )
    return (
        nodes.join(node_metrics, "node", "left")
        .fillna(0)
        .withColumn("score", col("score") + base_scores[0])
    )


def _propagate_scores(
    initial_amounts: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    num_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Return the (node, amount) rows and total amount for each walk ``length`` from 1 to ``num_steps``."""
    checkpoints = []
    step_totals = []
    amounts = initial_amounts
    for lengths in batched(range(1, num_steps + 1), CHECKPOINT_INTERVAL):
        batch = []
        for length in lengths:
            amounts = step_fn(amounts)
            batch.append(amounts.selectExpr("*", f"{length} AS length"))
        sum_exprs = (
            f"coalesce(sum(if(length = {length}, amount, 0)), 0)" for length in lengths
        )
        checkpoint, batch_totals = materialize_with_metric(
            union_by_name(batch), expr(f"array({', '.join(sum_exprs)})")
        )
        checkpoints.append(checkpoint)
        step_totals += batch_totals
        amounts = checkpoint.filter(f"length = {lengths[-1]}").drop("length")
    return union_by_name(checkpoints), step_totals


def _compute_transition_weights(
    edges: DataFrame, relays: DataFrame | None, damping: float
) -> DataFrame:
    """Compute the damped fraction of its score that each ``node`` contributes to each ``target``."""
    if relays is None:
        edges_with_fanout = edges.withColumn("reach", lit(1))
    else:
        edges_with_fanout = skew_aware_join(
            edges,
            relays.groupBy("target").agg(count("*").alias("reach")),
            "target",
            "left",
        )
    out_degrees = edges_with_fanout.groupBy("source").agg(
        expr("sum(links * coalesce(reach, 1)) AS degree")
    )
    return skew_aware_join(
        edges, out_degrees.filter("degree > 0"), "source"
    ).selectExpr("source AS node", "target", f"{damping!r}D * links / degree AS share")
