"""Column expressions for structs and arrays."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, concat, expr, when


def struct_of(**fields: str) -> Column:
    """Build a struct from ``field=column_name`` pairs, in the order given."""
    return expr(struct_sql(fields))


def struct_sql(fields: Mapping[str, str]) -> str:
    pairs = ", ".join(f"'{field}', {column}" for field, column in fields.items())
    return f"named_struct({pairs})"


def collect_sorted(element: str, distinct: bool = False) -> Column:
    """Aggregate a group's elements into an array in ascending order, or null if there are none.

    Null elements are skipped. Structs with all-null fields are kept, and null fields sort first.
    """
    return expr(collect_sorted_sql(element, distinct))


def collect_sorted_sql(element: str, distinct: bool = False) -> str:
    collect_sql = f"{'collect_set' if distinct else 'collect_list'}({element})"
    return f"if(size({collect_sql}) > 0, sort_array({collect_sql}), NULL)"


def collect_ordered_by(element: str, sort_key: str) -> Column:
    """Aggregate a group's elements into an array, in ascending order of ``sort_key``."""
    return expr(
        f"sort_array(collect_list(struct({sort_key} AS place, {element} AS element))).element"
    )


def concat_lists(first: Column | str, second: Column | str) -> Column:
    """Concatenate two arrays. Unlike with ``concat``, the result is null only if both are null."""
    return coalesce(concat(first, second), first, second)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
