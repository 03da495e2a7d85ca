"""JSON serialization and parsing of document bodies."""

import json
import json.scanner
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from linkloom.functions.objects import names_where


def to_json_with_nulls(value: Column | str) -> Column:
    """Serialize ``value`` to compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def columns_to_json(columns: Iterable[str]) -> Column:
    """Serialize the named columns with ``to_json_with_nulls``, keeping the keys in the order given."""
    return to_json_with_nulls(
        expr(f"struct({', '.join(f'`{name}`' for name in columns)})")
    )


def variant_string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def string_or_none(value: Any) -> str | None:
    """Python equivalent of ``variant_string_or_null`` for values from ``parse_json_object``.

    Unpaired surrogates are replaced with '?', as in Spark.
    """
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def parse_json_bodies(df: DataFrame, body_expr: str = "body") -> DataFrame:
    """Parse each body that is exactly one JSON object into ``members``, a map of variants.

    Spark's parser also rejects duplicate keys, deep nesting, and very long documents or strings. A rejected body
    that starts like an object is therefore returned in ``undecided``, so callers can fall back to
    ``parse_json_object``.
    """
    # The parser ignores anything after the first value, so wrap the body in an array with a sentinel.
    # The sentinel is the second element only if the body is a single value.
    sentinel = uuid.uuid4().hex
    pair_sql = f"""try_cast(try_parse_json('[' || {body_expr} || ',"{sentinel}"]') AS array<variant>)"""
    is_single_value = (
        f"size(_pair) = 2 AND try_cast(get(_pair, 1) AS string) = '{sentinel}'"
    )
    # Using a generator (explode) ensures the pair is parsed only once, however often it is referenced.
    return df.selectExpr("*", f"explode(array({pair_sql})) AS _pair").selectExpr(
        "* EXCEPT (_pair)",
        f"if({is_single_value}, try_cast(get(_pair, 0) AS map<string, variant>), NULL) AS members",
        rf"if(_pair IS NULL AND {body_expr} RLIKE r'\A\s*\{{', {body_expr}, NULL) AS undecided",
    )


def parse_json_object(text: str) -> dict | None:
    """The one JSON object that ``text`` is, of any size and depth, or None. Of repeated keys, the last counts."""
    # int rejects NaN and Infinity, which are not valid JSON, and float accepts any number of digits.
    decoder = json.JSONDecoder(parse_int=float, parse_constant=int)
    original_limit = sys.getrecursionlimit()
    try:
        try:
            value = decoder.decode(text)
        except RecursionError:
            # The pure-Python scanner keeps its frames on the heap, so only the recursion limit bounds its depth.
            decoder.scan_once = json.scanner.py_make_scanner(decoder)
            sys.setrecursionlimit(1 << 30)
            value = decoder.decode(text)
    except ValueError:
        return None
    finally:
        sys.setrecursionlimit(original_limit)
    return value if isinstance(value, dict) else None


def extract_json_values(
    df: DataFrame,
    keep_cols: Iterable[str],
    value_expr: Column,
    fallback_fn: Callable[[dict], Any],
) -> DataFrame:
    """Return ``keep_cols`` and a ``value`` extracted from each ``body``, null if the body is not a JSON object.

    ``value_expr`` computes the value from the ``members`` column. ``fallback_fn`` does the same in Python for the
    rare bodies that Spark can't parse; all other bodies stay in the JVM.
    """
    result_struct = struct(
        when(isnotnull("members"), value_expr).alias("value"), "undecided"
    )
    parsed_df = parse_json_bodies(df).select(*keep_cols, inline(array(result_struct)))
    value_type = parsed_df.schema.toNullable()["value"].dataType
    arrow_type = to_arrow_type(value_type)

    def extract_in_python(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            objects = (text and parse_json_object(text) for text in batch.to_pylist())
            yield pa.array(
                [None if obj is None else fallback_fn(obj) for obj in objects],
                arrow_type,
            )

    # Mark the UDF as nondeterministic so that the optimizer doesn't evaluate it again for a filter.
    fallback_value = arrow_udf(extract_in_python, value_type).asNondeterministic()(
        "undecided"
    )
    return parsed_df.withColumn("value", coalesce("value", fallback_value)).drop(
        "undecided"
    )


def with_changed_fields(
    df: DataFrame, old_col: str, new_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``changed``: the ``keys`` whose values differ between two JSON bodies, or null if ``old_col`` is null.

    Missing fields are treated as null, and a body that is not a JSON object is treated as empty.
    """

    def find_changed_keys(old_text: str, new_text: str) -> list[str]:
        before = parse_json_object(old_text) or {}
        after = parse_json_object(new_text) or {}
        return [key for key in keys if before.get(key) != after.get(key)]

    def diff_in_python(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        pairs = zip(old_texts.to_pylist(), new_texts.to_pylist())
        return pa.array(
            [None if pair[0] is None else find_changed_keys(*pair) for pair in pairs],
            pa.list_(pa.string()),
        )

    def field_to_json(members_col: str, key: str) -> Column:
        return coalesce(to_json(col(members_col)[key]), lit("null"))

    old_parsed_df = parse_json_bodies(df, old_col).withColumnsRenamed(
        {"members": "_old_members", "undecided": "_old_undecided"}
    )
    parsed_df = parse_json_bodies(
        old_parsed_df, f"if({old_col} IS NULL, NULL, {new_col})"
    )
    needs_fallback = isnotnull(coalesce("_old_undecided", "undecided"))
    fallback_diff = arrow_udf(diff_in_python, "array<string>")(
        *(when(needs_fallback, col(body_col)) for body_col in (old_col, new_col))
    )
    native_diff = names_where(
        {
            key: field_to_json("_old_members", key) != field_to_json("members", key)
            for key in keys
        }
    )
    return parsed_df.select(
        *df.columns,
        when(isnotnull(old_col), coalesce(fallback_diff, native_diff)).alias("changed"),
    )
