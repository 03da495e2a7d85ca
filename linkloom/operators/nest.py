"""Aggregation of related rows into sorted lists.

Each list is a single value, so it must fit in one row. No other state is held per key. For keys that
may exceed that limit, ``collect_list_chunks`` returns the same list in chunks of bounded size.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkloom.functions.objects import collect_sorted
from linkloom.operators.joins import skew_aware_join, union_by_name
from linkloom.operators.ranking import with_positions


def collect_sorted_lists(
    frames: Iterable[DataFrame], key: str, distinct: Collection[str] = ()
) -> DataFrame:
    """Group ``frames`` by ``key`` and collect every other column into a sorted list.

    The DataFrames are unioned and aggregated together, so any number of lists costs a single shuffle
    and no join. Lists named in ``distinct`` are deduplicated; the others keep duplicates. A list
    without elements is null, never empty.
    """
    combined = union_by_name(frames)
    agg_exprs = (
        collect_sorted(name, name in distinct).alias(name)
        for name in combined.columns
        if name != key
    )
    return combined.groupBy(key).agg(*agg_exprs)


def collect_distinct_lists(frames: Iterable[DataFrame], key: str) -> DataFrame:
    """Apply ``collect_sorted_lists`` with every list deduplicated."""
    combined = union_by_name(frames)
    return collect_sorted_lists([combined], key, distinct=combined.columns)


def collect_list_chunks(df: DataFrame, part_size: int) -> DataFrame:
    """Collect (key, element) rows into sorted chunks of up to ``part_size``, numbered from 1 per key.

    The sort uses range partitioning, so even a heavily skewed key is spread across many tasks.
    """
    if part_size < 1:
        raise ValueError(f"part_size must be at least 1, not {part_size}")
    key, value_col = df.columns
    positioned = with_positions(df, [key, value_col])
    start_positions = positioned.groupBy(key).agg(F.min("position").alias("start"))
    part_number = expr(f"(position - start) DIV {part_size} + 1 AS part")
    return (
        skew_aware_join(positioned, start_positions, key)
        .groupBy(key, part_number)
        .agg(collect_sorted(value_col).alias(value_col))
    )
