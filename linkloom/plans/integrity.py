"""Checks for graph integrity problems that the document view silently ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from linkloom.functions.objects import collect_sorted
from linkloom.functions.text import normalize_text
from linkloom.model import (
    DOCUMENT_ID,
    LINK_TABLES,
    NODE_TABLES,
    FOREIGN_KEYS,
    RESOURCE_LINK_TABLES,
    Tables,
)
from linkloom.operators.joins import skew_aware_join, union_by_name
from linkloom.plans.affiliations import INSTITUTION_KEY, PERSON_KEY, get_affiliations
from linkloom.plans.links import filter_known_resources
from linkloom.sources.catalogue import gather

# Maps each node table included in documents to the table that provides the last hop to it.
_LINK_TABLE_BY_NODE = {
    "individual": "individual_resource",
    "institutions": "individual_institution",
    "workflow": "resource_workflow",
    "rights": "resource_rights",
    "relation": "relation",
    "pathway": "resource_pathway",
    "workinggroup": "group_resource",
    "interestgroup": "group_resource",
}


def find_dangling_edges(tables: Tables) -> DataFrame:
    """Find foreign key values with no matching node, with the number of links that reference each."""
    return _find_unmatched_keys(tables).selectExpr(
        "link_table", "column_name", "key AS missing_key", "links"
    )


def find_repairable_edges(tables: Tables) -> DataFrame:
    """Return the ``find_dangling_edges`` results that match exactly one node key, ignoring case and whitespace."""
    grouped_keys = _get_node_keys(tables).groupBy(
        "target", normalize_text("key").alias("folded")
    )
    candidates = grouped_keys.agg(
        F.min("key").alias("node_key"), F.max("key").alias("other_key")
    )
    unambiguous_keys = candidates.filter("node_key = other_key AND folded != ''")
    matches = skew_aware_join(
        _find_unmatched_keys(tables).withColumn("folded", normalize_text("key")),
        unambiguous_keys,
        ["target", "folded"],
    )
    return matches.selectExpr(
        "link_table", "column_name", "key AS missing_key", "node_key", "links"
    )


def find_duplicate_node_keys(tables: Tables) -> DataFrame:
    """Find duplicate node keys, with the total and distinct row counts for each."""
    # Descriptions can be long, so compare rows by hash to avoid shuffling their contents.
    projections = {
        table: {
            "node_key": columns[0],
            "digest": f"sha2(to_json(array({', '.join(columns)})), 256)",
        }
        for table, columns in NODE_TABLES.items()
    }
    versions = (
        gather(tables, projections)
        .groupBy("source_table", "node_key", "digest")
        .count()
    )
    versions_by_key = versions.groupBy(expr("source_table AS node_table"), "node_key")
    return versions_by_key.agg(
        F.sum("count").alias("row_count"), count("*").alias("versions")
    ).filter("row_count > 1")


def count_duplicate_edges(tables: Tables) -> DataFrame:
    """Count rows, distinct links, duplicated links and the maximum occurrences of a link in each link table."""
    projections = {
        table: {f"cell_{i}": column for i, column in enumerate(columns)}
        for table, columns in LINK_TABLES.items()
    }
    rows = gather(tables, projections)
    link_counts = rows.groupBy(*rows.columns).count()
    return link_counts.groupBy(expr("source_table AS link_table")).agg(
        expr("sum(count) AS row_count"),
        expr("count(*) AS distinct_links"),
        expr("count_if(count > 1) AS repeated_links"),
        expr("max(count) AS most_copies"),
    )


def compute_node_change_impact(tables: Tables) -> DataFrame:
    """For each node that can appear in documents, count the document ids that link to it directly or indirectly."""
    first_hop_projections = {
        table: {DOCUMENT_ID: "uuid_resource", "node_key": LINK_TABLES[table][1]}
        for table in RESOURCE_LINK_TABLES
        if table != "subject_resource"
    }
    # Two link types have a second hop: person to institutions, and relation type to relations.
    second_hop_projections = {
        "individual_institution": {
            "via": "'individual_resource'",
            "node_key": "uuid_rda_member",
            "next": INSTITUTION_KEY,
        },
        "relation": {
            "via": "'resource_relation'",
            "node_key": "uuid_relationtype",
            "next": "uuid_relation",
        },
    }
    direct_links = filter_known_resources(
        gather(tables, first_hop_projections), tables
    ).withColumnRenamed("source_table", "via")
    indirect_links = skew_aware_join(
        direct_links,
        gather(tables, second_hop_projections).distinct(),
        ["via", "node_key"],
    )
    all_links = union_by_name(
        [
            direct_links,
            indirect_links.selectExpr(
                "source_table AS via", DOCUMENT_ID, "next AS node_key"
            ),
        ]
    )
    document_counts = all_links.groupBy("via", "node_key").agg(
        count_distinct(DOCUMENT_ID).alias("documents")
    )

    node_projections = {
        table: {"via": f"'{link_table}'", "node_key": NODE_TABLES[table][0]}
        for table, link_table in _LINK_TABLE_BY_NODE.items()
    }
    nodes_with_counts = (
        gather(tables, node_projections)
        .distinct()
        .join(document_counts, ["via", "node_key"], "left")
    )
    return nodes_with_counts.selectExpr(
        "source_table AS node_table", "node_key", "coalesce(documents, 0) AS documents"
    )


def resolve_member_institutions(tables: Tables) -> DataFrame:
    """Match free-text memberships to institutions by normalized name and flag whether the person is linked to a match."""
    names = tables["institutions"].select(
        INSTITUTION_KEY, normalize_text("english_name").alias("name")
    )
    names = names.filter("name != ''").distinct()
    candidates = names.groupBy("name").agg(
        collect_sorted(INSTITUTION_KEY).alias("candidates")
    )
    affiliations = skew_aware_join(
        get_affiliations(tables), names, INSTITUTION_KEY
    ).selectExpr(PERSON_KEY, "name", "true AS linked")
    memberships = (
        tables["individual_member"].select(PERSON_KEY, "institution").distinct()
    )
    resolved = skew_aware_join(
        memberships.withColumn("name", normalize_text("institution")),
        candidates,
        "name",
        "left",
    )
    return skew_aware_join(
        resolved, affiliations.distinct(), [PERSON_KEY, "name"], "left"
    ).selectExpr(
        PERSON_KEY,
        "institution",
        "coalesce(candidates, array()) AS candidates",
        "linked IS NOT NULL AS linked",
    )


def _find_unmatched_keys(tables: Tables) -> DataFrame:
    def endpoints_sql(foreign_keys: dict) -> str:
        structs = (
            f"struct('{column}' AS column_name, '{_format_target_name(targets)}' AS target, {column} AS key)"
            for column, targets in foreign_keys.items()
        )
        return f"array({', '.join(structs)})"

    rows = gather(
        tables,
        {
            table: {"ends": endpoints_sql(foreign_keys)}
            for table, foreign_keys in FOREIGN_KEYS.items()
        },
    )
    endpoints = rows.selectExpr("source_table AS link_table", "inline(ends)")
    reference_counts = endpoints.groupBy(*endpoints.columns).agg(
        count("*").alias("links")
    )
    return reference_counts.join(
        _get_node_keys(tables).distinct(), ["target", "key"], "left_anti"
    )


def _get_node_keys(tables: Tables) -> DataFrame:
    """Return the valid foreign key values (``key``) and the ``target`` each belongs to."""
    projections = {
        table: {"target": f"'{_format_target_name(targets)}'", "key": column}
        for foreign_keys in FOREIGN_KEYS.values()
        for targets in foreign_keys.values()
        for table, column in targets
    }
    return gather(tables, projections).drop("source_table")


def _format_target_name(targets: tuple[tuple[str, str], ...]) -> str:
    return " or ".join(table for table, _ in targets)
