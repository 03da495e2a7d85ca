"""Reports on a document index (uuid_rda, body). Stored bodies may be stale or may not be valid JSON objects."""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)

from linkloom.functions.bodies import (
    variant_string_or_null,
    parse_json_bodies,
    parse_json_object,
    extract_json_values,
    string_or_none,
)
from linkloom.functions.dates import ISO_DATE_PATTERN, matches_date_format
from linkloom.functions.objects import names_where
from linkloom.model import DOCUMENT_ID, ROOT_COLUMNS, ROOT_FIELDS
from linkloom.operators.ranking import max_row_per_key
from linkloom.scratch import materialize_with_metric

# Maps each list that stores its target's key to the field holding that key. A keyword is its own key.
_LINK_TARGETS = {
    "workflows": "uuid_workflow",
    "rights": "lod_pid",
    "relations": "uuid_relation",
    "keywords": None,
    "iscontributor": "uuid_individual",
    "institutions": "uuid_institution",
    "pathways": "uuid_pathway",
}

# Maximum nesting depth flattened in Spark. Documents built by this library have four levels.
_MAX_DEPTH = 5
_AS_OBJECT = "try_cast(value AS map<string, variant>)"
_AS_LIST = "try_cast(value AS array<variant>)"
_EXPLODE_CHILDREN_SQL = f"""inline(coalesce(
    transform(map_entries({_AS_OBJECT}), pair -> (field_path || '.' || pair.key AS field_path, pair.value AS value)),
    transform({_AS_LIST}, element -> struct(field_path, element AS value)),
    array(struct(field_path, value))
))"""
_KINDS_SCHEMA = f"{DOCUMENT_ID} string, field_path string, kind string, count bigint"


def detect_index_drift(resources: DataFrame, index: DataFrame) -> DataFrame:
    """Classify each id as missing, leftover, outdated or current, listing changed root fields for outdated ids."""
    deduplicated = max_row_per_key(
        resources.select(*ROOT_COLUMNS), [DOCUMENT_ID], *ROOT_FIELDS
    )
    source_rows = deduplicated.select(DOCUMENT_ID, struct(*ROOT_FIELDS).alias("live"))
    indexed_rows = extract_json_values(
        index,
        [DOCUMENT_ID],
        struct(
            *(
                variant_string_or_null(col("members")[name]).alias(name)
                for name in ROOT_FIELDS
            )
        ),
        lambda members: {
            name: string_or_none(members.get(name)) for name in ROOT_FIELDS
        },
    ).withColumn("indexed", lit(True))
    changed_fields = names_where(
        {name: expr(f"NOT live.{name} <=> value.{name}") for name in ROOT_FIELDS}
    )
    compared = source_rows.join(indexed_rows, DOCUMENT_ID, "full").withColumn(
        "differing", changed_fields
    )
    return compared.selectExpr(
        DOCUMENT_ID,
        """CASE
            WHEN indexed IS NULL THEN 'missing'
            WHEN live IS NULL THEN 'leftover'
            WHEN size(differing) > 0 THEN 'outdated'
            ELSE 'current'
        END AS state""",
        "if(state = 'outdated', differing, NULL) AS changed_fields",
    )


def extract_index_edges(index: DataFrame) -> DataFrame:
    """Explode the stored lists into one row per element, with its list name, 1-based position and target key."""

    def build_targets_struct(list_name: str, key_field: str | None) -> Column:
        path = f"$.{key_field}" if key_field else "$"
        elements = col("members")[list_name].try_cast("array<variant>")
        keys = transform(
            elements,
            lambda element: variant_string_or_null(
                try_variant_get(element, path, "variant")
            ),
        )
        return struct(lit(list_name).alias("relation"), keys.alias("targets"))

    target_lists = array(
        *(build_targets_struct(*target) for target in _LINK_TARGETS.items())
    )
    return (
        extract_json_values(index, [DOCUMENT_ID], target_lists, _extract_link_targets)
        .selectExpr(DOCUMENT_ID, "inline(value)")
        .selectExpr(DOCUMENT_ID, "relation", "posexplode(targets) AS (at, target)")
        .selectExpr(DOCUMENT_ID, "relation", "at + 1 AS position", "target")
    )


def profile_field_kinds(index: DataFrame) -> DataFrame:
    """Count the value types found at each field path and flag type conflicts."""
    values = parse_json_bodies(index).selectExpr(
        DOCUMENT_ID, "undecided", "explode_outer(members) AS (field_path, value)"
    )
    for _ in range(_MAX_DEPTH - 1):
        values = values.selectExpr(DOCUMENT_ID, "undecided", _EXPLODE_CHILDREN_SQL)
    is_nested = expr(f"{_AS_OBJECT} IS NOT NULL OR {_AS_LIST} IS NOT NULL")
    # Wrap each value beyond the depth limit in a JSON object keyed by its path, for the Python fallback.
    fallback_json = coalesce(
        "undecided", when(is_nested, expr("to_json(map(field_path, value))"))
    )
    kinds = values.select(
        DOCUMENT_ID,
        "field_path",
        when(~is_nested, _infer_kind()).alias("kind"),
        fallback_json.alias("rest"),
    )
    kind_counts, needs_fallback = materialize_with_metric(
        kinds.groupBy(*kinds.columns).count(), F.count("rest")
    )

    leaf_counts = kind_counts.filter("field_path IS NOT NULL AND rest IS NULL").drop(
        "rest"
    )
    if needs_fallback:
        leaf_counts = leaf_counts.union(
            kind_counts.filter("rest IS NOT NULL").mapInArrow(
                _count_kinds, _KINDS_SCHEMA
            )
        )
    totals = leaf_counts.groupBy("field_path", "kind").agg(
        F.sum("count").alias("occurrences"),
        count_distinct(DOCUMENT_ID).alias("documents"),
    )
    type_count = count_if(~col("kind").isin("null", "empty")).over(
        Window.partitionBy("field_path")
    )
    return totals.withColumn("conflict", type_count > 1)


def _infer_kind() -> Column:
    value_type = schema_of_variant("value")
    text = col("value").cast("string")
    return (
        when(
            value_type == "STRING",
            when(text == "", "empty")
            .when(matches_date_format(text), "date")
            .otherwise("text"),
        )
        .when(value_type == "BOOLEAN", "boolean")
        .when(value_type != "VOID", "number")
        .otherwise("null")
    )


# Python fallbacks for the rare bodies that Spark can't parse.


def _extract_link_targets(members: dict) -> list[tuple[str, list[str | None]]]:
    def get_target_key(element, key_field: str | None) -> str | None:
        return string_or_none(
            element
            if key_field is None
            else isinstance(element, dict) and element.get(key_field)
        )

    return [
        (
            list_name,
            [get_target_key(element, key_field) for element in members[list_name]],
        )
        for list_name, key_field in _LINK_TARGETS.items()
        if isinstance(members.get(list_name), list)
    ]


def _iter_leaf_kinds(members: dict) -> Iterator[tuple[str, str]]:
    stack = list(members.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(path, child) for child in value]
        elif isinstance(value, str):
            yield path, (
                "empty"
                if not value
                else "date" if re.fullmatch(ISO_DATE_PATTERN, value) else "text"
            )
        else:
            yield path, {type(None): "null", bool: "boolean", float: "number"}[
                type(value)
            ]


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (row[DOCUMENT_ID], string_or_none(path), kind, count * row["count"])
            for row in batch.to_pylist()
            for (path, kind), count in Counter(
                _iter_leaf_kinds(parse_json_object(row["rest"]) or {})
            ).items()
        ]
        if rows:
            yield pa.record_batch(
                list(zip(*rows)), [DOCUMENT_ID, "field_path", "kind", "count"]
            )
