"""Partition sizing for rows that fan out after a shuffle."""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_for_fanout(
    df: DataFrame, key: str, expected_output_rows: int
) -> DataFrame:
    """Repartition ``df`` by ``key`` into enough partitions for ``expected_output_rows`` after fan-out.

    By default, Spark sizes tasks by their compressed input bytes, regardless of how much output they produce.
    """
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(default_parallelism, math.ceil(expected_output_rows / ROWS_PER_TASK)), key
    )
