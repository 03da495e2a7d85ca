"""Top-N rows per key and global row numbering, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from linkloom.scratch import materialize


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based ``_rank`` column.

    Spark also applies the limit on the map side, so few rows are shuffled even for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {n}")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return one full row per key, choosing the greatest by the ``order_by`` columns."""
    return top_n_per_key(df, keys, [desc(column) for column in order_by], 1).drop(
        "_rank"
    )


def with_surrogate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Add a unique integer key, which is cheaper than a string key, and materialize to keep it stable."""
    return materialize(df.withColumn(key_col, monotonically_increasing_id()))


def with_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a ``position`` column with the 1-based global row number, ascending by ``order_by``.

    Range partitions are sorted and numbered in parallel, then offset by the row count of the preceding
    partitions. Ties are split by input partition id, so duplicate rows don't skew a single range.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    # Materialize, because the range bounds are sampled and could change if the plan is re-evaluated.
    numbered = materialize(
        partitioned.sortWithinPartitions(*order_by).selectExpr(
            "* EXCEPT (_origin)",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_sizes = numbered.groupBy("_range").agg(
        count("*").alias("size"), F.min("_row").alias("first_row")
    )
    # One row per shuffle partition regardless of data volume, so a global window and a broadcast are safe.
    offsets = partition_sizes.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - size - first_row + 1 AS _shift"
    )
    positioned = numbered.join(broadcast(offsets), "_range")
    return positioned.selectExpr(
        "_row + _shift AS position", "* EXCEPT (_range, _row, _shift)"
    )
