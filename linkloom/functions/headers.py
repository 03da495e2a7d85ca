"""Mapping of header fields to columns, including resolution of duplicate names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sort_array, struct, transform

from linkloom.functions.names import clean_name


def rank_header_fields(raw_names: Column | str) -> Column:
    """Return header fields as (name, renamed, position, raw_name) structs, sorted by cleaned name, then precedence.

    Among fields with the same cleaned name, the last renamed field takes precedence, or the last field
    if none was renamed. Positions are 1-based.
    """

    def build_field(raw_name: Column, index: Column) -> Column:
        name = clean_name(raw_name)
        return struct(
            name.alias("name"),
            (name != raw_name).alias("renamed"),
            (index + 1).alias("position"),
            raw_name.alias("raw_name"),
        )

    return sort_array(transform(raw_names, build_field))


def deduplicate_header_fields(ranked_col: str) -> Column:
    """Keep the highest-precedence field for each name in a column produced by ``rank_header_fields``."""
    return expr(
        f"filter({ranked_col}, (cell, at) -> cell.name IS DISTINCT FROM get({ranked_col}, at + 1).name)"
    )
