"""Exact distinct counts across a many-to-many relationship."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.operators.joins import skew_aware_join
from linkloom.operators.ranking import with_surrogate_keys


def count_reachable_items(owners: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct reachable items per owner, given (owner, via) and (via, item) rows.

    A direct join would pair every owner of a ``via`` key with each of its items, which is too expensive
    for hot keys. Instead, each owner is assigned a bit, and a bitmap of owners is aggregated per item,
    with one 64-bit word per row.
    """
    owner_col, join_key = owners.columns
    _, item_col = items.columns
    owner_bits = with_surrogate_keys(
        owners.select(owner_col).distinct(), "code"
    ).selectExpr(owner_col, "code DIV 64 AS word", "int(code % 64) AS bit")
    key_masks = (
        skew_aware_join(owners, owner_bits, owner_col)
        .groupBy(join_key, "word")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    item_masks = (
        skew_aware_join(items, key_masks, join_key)
        .groupBy(item_col, "word")
        .agg(expr("bit_or(mask) AS mask"))
    )
    bit_counts = (
        item_masks.selectExpr("word", "mask", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(mask, bit) = 1")
        .groupBy("word", "bit")
        .count()
    )
    return owner_bits.join(bit_counts, ["word", "bit"]).select(owner_col, "count")
