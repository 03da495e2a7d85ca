"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
)

ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 100

# Maps each key type to a cheap injective expression that the optimizer won't remove, and its inverse.
_REVERSIBLE_CASTS = {
    "string": ("CAST({} AS BINARY)", "CAST({} AS STRING)"),
    "date": ("unix_date({})", "date_from_unix_date({})"),
    "long": ("~{}", "~{}"),
    "integer": ("~{}", "~{}"),
}


def skew_aware_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared columns so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next operator
    doesn't rely on the join's partitioning. An adjacent aggregation or join on the same key therefore
    forces a hot key into a single task. Joining on an encoded key and decoding it afterwards hides both
    the input and output partitioning from the planner. This adds no cost when one side is broadcast.

    ``how`` is inner, left, left_semi or left_anti. The column order of ``rows`` is preserved.
    """
    keys = [on] if isinstance(on, str) else on
    select_exprs = {
        name: f"`{name}`"
        for name in rows.columns + (other.columns if how in ("inner", "left") else [])
    }
    conditions = []
    for key in keys:
        encode_sql, decode_sql = _REVERSIBLE_CASTS.get(
            rows.schema[key].dataType.typeName(), ("{}", "{}")
        )
        left_key = encode_sql.format(f"`{key}`")
        right_key = encode_sql.format(f"`_other_{key}`")
        conditions.append(f"{left_key} = {right_key}")
        select_exprs[key] = f"{decode_sql.format(left_key)} AS `{key}`"
    renamed = other.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    return rows.join(renamed, expr(" AND ".join(conditions)), how).selectExpr(
        *select_exprs.values()
    )


def left_join_chain(
    base_df: DataFrame, joins: Iterable[tuple[DataFrame, str]]
) -> DataFrame:
    """Left-join each (table, key) in order. Unmatched rows are kept once, padded with nulls.

    Unmatched rows all share the null key, so it is often the most skewed key in the next join.
    """
    return reduce(
        lambda acc, join_spec: skew_aware_join(acc, *join_spec, how="left"),
        joins,
        base_df,
    )


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(frames)
    if len(dfs) < 2:
        return dfs[0]
    # Build a balanced tree, because Spark re-analyses the whole subplan below each union.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def hot_keys(
    rows: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> dict[str, int]:
    """Map each key with more than ``rows_per_salt`` rows to the number of salt buckets it needs.

    Only the key column is read. The result is limited to the ``MAX_SALTED_KEYS`` most frequent keys,
    as no other key can hold more than 1% of the rows.
    """
    counts = rows.groupBy(key).count().filter(f"count > {rows_per_salt}")
    top_keys = counts.orderBy(desc("count"), key).limit(MAX_SALTED_KEYS).collect()
    return {
        value: math.ceil(count / rows_per_salt)
        for value, count in top_keys
        if value is not None
    }


def attach(
    base_df: DataFrame,
    aggregates: Iterable[DataFrame],
    key: str,
    salts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Left-join DataFrames that were just grouped by ``key``, without shuffling them again.

    Prefer this to ``skew_aware_join`` when ``aggregates`` are the larger side. ``salts`` maps keys to
    salt bucket counts (see ``hot_keys``). The ``base_df`` rows of each such key are spread across its
    buckets, and its aggregates are replicated to every bucket.
    """
    if not salts:
        return reduce(
            lambda acc, aggregate: acc.join(aggregate, key, "left"), aggregates, base_df
        )
    salt_counts = create_map(*(lit(value) for pair in salts.items() for value in pair))
    salt_count = coalesce(try_element_at(salt_counts, col(key)), lit(1))
    # Hash in the partition id to spread duplicate rows. Unlike a random salt, it is stable across task retries.
    salted = base_df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *base_df.columns), salt_count)
    )
    for aggregate in aggregates:
        replicated = aggregate.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        salted = salted.join(replicated, [key, "_salt"], "left")
    return salted.drop("_salt")
