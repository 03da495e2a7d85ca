"""Helpers shared by the near-duplicate operators: salting skewed buckets and finding connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from linkloom.operators.components import connected_components
from linkloom.operators.joins import skew_aware_join
from linkloom.scratch import materialize


def salt_buckets(members: DataFrame, bucket_col: str, target_size: int) -> DataFrame:
    """Split each bucket into ``parts`` of about ``target_size`` rows, adding a ``part`` salt hashed from ``id``."""
    part_counts = members.groupBy(bucket_col).agg(
        ceil(count("*") / target_size).cast("int").alias("parts")
    )
    skewed_buckets = materialize(part_counts.filter("parts > 1"))
    joined = skew_aware_join(members, skewed_buckets, bucket_col, "left").fillna(
        {"parts": 1}
    )
    return joined.withColumn("part", pmod(xxhash64("id"), "parts").cast("int"))


def spanning_edges(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges over ``range(n_nodes)`` to fewer than ``n_nodes`` node-to-root edges with the same components."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    non_roots = np.flatnonzero(roots != np.arange(n_nodes))
    return non_roots, roots[non_roots]


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Return each ``source`` or ``target`` node as ``id``, with its component's minimum id as ``component_id``."""
    members = materialize(connected_components(edges))
    min_ids = members.groupBy("component").agg(F.min("node").alias("component_id"))
    return skew_aware_join(members, min_ids, "component").select(
        col("node").alias("id"), "component_id"
    )
