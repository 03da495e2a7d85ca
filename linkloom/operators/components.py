"""Connected components of a graph, given as edges with the columns ``source`` and ``target``."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from linkloom.operators.joins import skew_aware_join
from linkloom.scratch import materialize, materialize_with_metric

MAX_LOCAL_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Assign a ``component`` id to each ``node`` of an undirected graph with bigint node ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
    neighbour with the smallest hash. This takes a logarithmic number of iterations even on chains, and
    the graph never grows. ``xxhash64`` is injective on a single bigint, so the hash can serve as the
    merged node's id. Once at most ``max_local_edges`` edges remain, a single task finishes the
    computation, because further distributed iterations would be dominated by overhead.
    """
    mappings = []
    while True:
        endpoints = edges.selectExpr(
            "explode(array(source, target)) AS node",
            "least(xxhash64(source), xxhash64(target)) AS hashed",
        )
        mappings.append(
            materialize(endpoints.groupBy("node").agg(F.min("hashed").alias("via")))
        )
        for endpoint in ("source", "target"):
            edges = skew_aware_join(
                edges, mappings[-1].toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        contracted = edges.filter("new_source != new_target").selectExpr(
            "least(new_source, new_target) AS source",
            "greatest(new_source, new_target) AS target",
        )
        edges, edge_count = materialize_with_metric(contracted.distinct(), count("*"))
        if edge_count <= max_local_edges:
            break

    # Components that converged early are rehashed once per remaining iteration to avoid id collisions.
    components = edges.coalesce(1).mapInArrow(
        _make_local_components_task(), "via bigint, component bigint"
    )
    converged_id_expr = "via"
    for mapping in reversed(mappings):
        joined = skew_aware_join(
            mapping, components.toDF("via", "component"), "via", "left"
        )
        components = joined.selectExpr(
            "node", f"coalesce(component, {converged_id_expr}) AS component"
        )
        converged_id_expr = f"xxhash64({converged_id_expr})"
    return components


def _make_local_components_task() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a union-find task that labels each component with its root node.

    The task is a nested function so that it is pickled by value when sent to executors.
    """

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for batch in batches:
            for source, target in zip(*batch.to_pydict().values()):
                parents[find_root(source)] = find_root(target)
        if parents:
            yield pa.record_batch(
                [list(parents), list(map(find_root, parents))], ["via", "component"]
            )

    return union_find
