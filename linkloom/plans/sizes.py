"""Document size reports.

Sizes are aggregated from the element rows without building any lists, so these reports also work for
documents that would be too large to materialize.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    octet_length,
    percentile_approx,
    row_number,
    when,
)

from linkloom.functions.bodies import columns_to_json, to_json_with_nulls
from linkloom.model import (
    DOCUMENT_ID,
    RESOURCE_LINK_TABLES,
    ROOT_TABLE,
    ROOT_COLUMNS,
    Tables,
)
from linkloom.operators.joins import union_by_name
from linkloom.plans.relations import DISTINCT_LISTS, LISTS, build_element_rows
from linkloom.sources.catalogue import gather

PERMILLES = (500, 900, 990, 999)
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def compute_relation_coverage(tables: Tables) -> DataFrame:
    """For each list, report total documents, documents where it is non-empty, total elements and max length."""
    root_counts = (
        tables[ROOT_TABLE].groupBy(DOCUMENT_ID).agg(count("*").alias("copies"))
    )
    coverage_exprs = (f"""struct(
            '{name}' AS relation,
            coalesce(sum(copies), 0) AS documents,
            coalesce(sum(copies) FILTER (WHERE {name} > 0), 0) AS filled,
            coalesce(sum(copies * {name}), 0) AS elements,
            coalesce(max({name}), 0) AS longest
        )""" for name in LISTS)
    sizes = _with_list_sizes(root_counts, tables).filter("copies > 0")
    return sizes.selectExpr(f"array({', '.join(coverage_exprs)}) AS lists").selectExpr(
        "inline(lists)"
    )


def find_largest_documents(tables: Tables, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` document ids by JSON body size, with their element count and longest list."""
    root_json = columns_to_json(ROOT_COLUMNS)
    root_sizes = (
        tables[ROOT_TABLE]
        .groupBy(DOCUMENT_ID)
        .agg(octet_length(F.max(root_json)).alias("root_bytes"))
    )
    prefix_length_exprs = (
        f"""length(',"{name}":' || if({name} > 0, '[', 'null'))""" for name in LISTS
    )
    max_length_expr = f"greatest(1, {', '.join(LISTS)})"
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in LISTS)
    sizes = (
        _with_list_sizes(root_sizes, tables)
        .filter("root_bytes > 0")
        .selectExpr(
            DOCUMENT_ID,
            f"root_bytes + element_bytes + {' + '.join(prefix_length_exprs)} AS body_bytes",
            f"{' + '.join(LISTS)} AS elements",
            f"CASE {max_length_expr} {when_clauses} END AS longest_relation",
        )
    )
    sort_order = [desc("body_bytes"), DOCUMENT_ID]
    rank = row_number().over(Window.orderBy(*sort_order))
    return sizes.orderBy(*sort_order).limit(limit).select(rank.alias("size_rank"), "*")


def estimate_fanout_quantiles(tables: Tables) -> DataFrame:
    """Estimate quantiles of the number of links per resource for each link table."""
    links = gather(
        tables,
        {table: {DOCUMENT_ID: "uuid_resource"} for table in RESOURCE_LINK_TABLES},
    )
    fanouts = links.groupBy("source_table", DOCUMENT_ID).count()
    probabilities = [permille / 1000 for permille in PERMILLES]
    quantiles = fanouts.groupBy("source_table").agg(
        lit(list(PERMILLES)).alias("permille"),
        percentile_approx("count", probabilities, QUANTILE_ACCURACY).alias("fanout"),
        count("*").alias("resources"),
    )
    return quantiles.selectExpr(
        "source_table AS link_table",
        "inline(arrays_zip(permille, fanout))",
        "resources",
    )


def _with_list_sizes(root_metrics: DataFrame, tables: Tables) -> DataFrame:
    """Return ``root_metrics``, a length column named after each list and ``element_bytes`` per id, defaulting to 0.

    ``element_bytes`` sums each element's JSON size, including its trailing comma or closing bracket.
    """
    metric_dfs = [root_metrics]
    for elements in build_element_rows(tables, LISTS):
        list_names = elements.columns[1:]
        if set(list_names) <= set(DISTINCT_LISTS):
            elements = elements.distinct()
        json_sizes = (
            when(isnotnull(name), octet_length(to_json_with_nulls(array(name))))
            for name in list_names
        )
        element_bytes = F.sum(coalesce(*json_sizes) - len("[]") + len(",")).alias(
            "element_bytes"
        )
        metric_dfs.append(
            elements.groupBy(DOCUMENT_ID).agg(
                element_bytes, *(count(name).alias(name) for name in list_names)
            )
        )
    metrics = union_by_name(metric_dfs)
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics.columns[1:]
    )
    return metrics.groupBy(DOCUMENT_ID).agg(*sum_exprs)
