"""Build the nine nested list columns of a document.

Each list is defined by its element rows: the document id plus one element, in a column named after the
list. The view aggregates these rows into arrays; reports count or filter them without building the arrays.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit, when

from linkloom.functions.objects import struct_of
from linkloom.model import DOCUMENT_ID, Tables
from linkloom.operators.joins import skew_aware_join, union_by_name
from linkloom.operators.nest import collect_sorted_lists, collect_list_chunks
from linkloom.plans.affiliations import (
    INSTITUTION_KEY,
    PERSON_KEY,
    get_affiliations,
    build_institution_profiles,
    build_person_profiles,
)
from linkloom.plans.links import get_contributions, select_resource_links
from linkloom.sources.catalogue import gather


class OneHopSpec(NamedTuple):
    """Spec for a list built by joining a link table to a node table, with one struct per joined row."""

    link_table: str
    link_key: str
    node_table: str
    node_key: str
    fields: dict[str, str]


# Struct field names in schema order, each mapped to its source link or node column.
_GROUP_FIELDS = {
    "title": "node_title",
    "description": "node_description",
    "domain": "node_domains",
    "url": "node_url",
}
ONE_HOP_SPECS = {
    "workflows": OneHopSpec(
        "resource_workflow",
        "uuid_adoptionstate",
        "workflow",
        "uuid_workflow",
        {
            "uuid_workflow": "node_uuid_workflow",
            "status": "node_workflowstate",
            "description": "node_description",
        },
    ),
    "rights": OneHopSpec(
        "resource_rights",
        "lod_pid",
        "rights",
        "lod_pid",
        {
            "lod_pid": "node_lod_pid",
            "name": "node_description",
            "idOfType": "node_type",
            "status": "link_status",
            "lasttouch": "link_lasttouch",
        },
    ),
    "relations": OneHopSpec(
        "resource_relation",
        "uuid_relationtype",
        "relation",
        "uuid_relationtype",
        {
            "uuid_relation": "node_uuid_relation",
            "uuid_relationtype": "node_uuid_relationtype",
            "relation": "node_relation",
            "lod_pid": "link_lod_pid",
            "relation_type": "node_relation_type",
            "shortdescription": "node_shortdescription",
            "description": "node_description",
        },
    ),
    "pathways": OneHopSpec(
        "resource_pathway",
        "uuid_pathway",
        "pathway",
        "uuid_pathway",
        {
            "uuid_pathway": "node_uuid_pathway",
            "pathway": "node_pathway",
            "description": "node_description",
            "source": "node_source",
        },
    ),
    "workinggroups": OneHopSpec(
        "group_resource",
        "uuid_group",
        "workinggroup",
        "uuid_workinggroup",
        _GROUP_FIELDS,
    ),
    "interestgroups": OneHopSpec(
        "group_resource",
        "uuid_group",
        "interestgroup",
        "uuid_interestgroup",
        _GROUP_FIELDS,
    ),
}
CONTRIBUTOR_FIELDS = {
    "uuid_individual": "uuid_individual",
    "fullname": "fullname",
    "country": "country",
    "isAssociatedWith": "is_associated_with",
    "isMemberOf": "is_member_of",
    "isCoChair": "is_co_chair",
}
INSTITUTION_FIELDS = {
    "isType": "organisationtype",
    "basedIn": "country",
    "provides": "institutionrole",
    "institution": "institution",
    "uuid_institution": "uuid_institution",
    "parent_institution": "parent_institution",
}

# List names in output column order.
LISTS = (
    "workflows",
    "rights",
    "relations",
    "keywords",
    "iscontributor",
    "institutions",
    "pathways",
    "workinggroups",
    "interestgroups",
)
# These lists are deduplicated. The others keep duplicates.
DISTINCT_LISTS = ("keywords", "institutions")
# These lists are joined through a resource's contributors and account for most of a document's size.
CONTRIBUTOR_LISTS = ("iscontributor", "institutions")

# Keys under which a job passes materialized structs in ``tables``. Source table names have no spaces, so can't collide.
CONTRIBUTOR_OBJECTS = "contributor objects"
INSTITUTION_OBJECTS = "institution objects"

_AFFILIATION_TABLES = ("individual_resource", "individual_institution", "institutions")
LIST_SOURCES = {
    **{
        name: (spec.link_table, spec.node_table) for name, spec in ONE_HOP_SPECS.items()
    },
    "keywords": ("subject_resource",),
    "iscontributor": (
        *_AFFILIATION_TABLES,
        "individual",
        "individual_member",
        "individual_groupall",
        "individual_group",
    ),
    "institutions": (
        *_AFFILIATION_TABLES,
        "institution_country",
        "institution_organisationtype",
        "orgtype",
        "institution_institutionrole",
        "institution_roles",
    ),
}


def build_nested_lists(tables: Tables, *list_names: str) -> DataFrame:
    """Build the named lists, sorted, for every id with an element, even ids missing from the resource table."""
    return collect_sorted_lists(
        build_element_rows(tables, list_names), DOCUMENT_ID, DISTINCT_LISTS
    )


def build_document_lists(tables: Tables, list_names: Collection[str]) -> DataFrame:
    """Build lists like ``build_nested_lists``, minimizing shuffled text. Ids without elements may get a row of nulls."""
    if set(list_names) == set(CONTRIBUTOR_LISTS):
        return build_contributor_lists(tables)
    one_hop_names = [name for name in list_names if name in ONE_HOP_SPECS]
    if not one_hop_names or set(list_names) - {*one_hop_names, "keywords"}:
        return build_nested_lists(tables, *list_names)
    links, nodes, element_columns = _prepare_one_hop_join(tables, one_hop_names)
    if "keywords" in list_names:
        links = union_by_name([links, *build_element_rows(tables, ["keywords"])])
        element_columns = [*element_columns, "keywords"]
    # Lookup tables are usually small enough to broadcast, so repartitioning first keeps their text out of the shuffle.
    joined = links.repartition(DOCUMENT_ID).join(nodes, ["via", "key"], "left")
    return collect_sorted_lists(
        [joined.select(DOCUMENT_ID, *element_columns)], DOCUMENT_ID, DISTINCT_LISTS
    )


def build_contributor_lists(tables: Tables) -> DataFrame:
    """Build both ``CONTRIBUTOR_LISTS`` like ``build_nested_lists``, but join the contributions only once.

    Institution rows are shuffled together with their person's row, whose text they largely duplicate.
    """
    affiliations = get_affiliations(tables).distinct()
    affiliated_people = (
        affiliations.select(PERSON_KEY).distinct().withColumn("_affiliated", lit(True))
    )
    people = skew_aware_join(
        build_contributor_objects(tables), affiliated_people, PERSON_KEY, "left"
    )
    institutions = skew_aware_join(
        affiliations, build_institution_objects(tables), INSTITUTION_KEY, "left"
    ).drop(INSTITUTION_KEY)
    joined = skew_aware_join(
        get_contributions(tables),
        union_by_name([people, institutions]),
        PERSON_KEY,
        "left",
    ).repartition(DOCUMENT_ID)
    # An affiliated person's institutions are in separate rows, so the person row needs no placeholder struct.
    institution = when(isnull("_affiliated"), _institution_or_null_struct()).alias(
        "institutions"
    )
    return collect_sorted_lists(
        [joined.select(DOCUMENT_ID, "iscontributor", institution)],
        DOCUMENT_ID,
        DISTINCT_LISTS,
    )


def build_list_chunks(tables: Tables, list_name: str, chunk_size: int) -> DataFrame:
    """Build one nested list in numbered chunks, for ids whose list is too long for a single document."""
    (elements,) = build_element_rows(tables, [list_name])
    return collect_list_chunks(
        elements.distinct() if list_name in DISTINCT_LISTS else elements, chunk_size
    )


def build_element_rows(tables: Tables, list_names: Collection[str]) -> list[DataFrame]:
    """Return DataFrames that together hold the named lists' elements. Each row has one non-null list column."""
    if unknown_names := [name for name in list_names if name not in LISTS]:
        raise ValueError(f"documents have no list named {', '.join(unknown_names)}")
    element_dfs = []
    if one_hop_names := [name for name in list_names if name in ONE_HOP_SPECS]:
        element_dfs.append(build_one_hop_elements(tables, one_hop_names))
    if "keywords" in list_names:
        element_dfs.append(
            select_resource_links(tables, "subject_resource", "keyword AS keywords")
        )
    if "iscontributor" in list_names:
        element_dfs.append(
            skew_aware_join(
                get_contributions(tables), build_contributor_objects(tables), PERSON_KEY
            ).drop(PERSON_KEY)
        )
    if "institutions" in list_names:
        element_dfs.append(_build_institution_elements(tables))
    return element_dfs


def build_one_hop_elements(tables: Tables, list_names: Collection[str]) -> DataFrame:
    """Build the element rows of all the named one-hop lists with a single scan and a single join."""
    links, nodes, element_columns = _prepare_one_hop_join(tables, list_names)
    return links.join(nodes, ["via", "key"]).select(DOCUMENT_ID, *element_columns)


def _prepare_one_hop_join(
    tables: Tables, list_names: Collection[str]
) -> tuple[DataFrame, DataFrame, list[Column]]:
    """Return the links and nodes to join on ``via`` and ``key``, plus the element expression for each list."""
    link_projections = {}
    node_projections = {}
    element_columns = []
    for name in list_names:
        spec = ONE_HOP_SPECS[name]
        via_literal = f"'{spec.link_table}'"
        link_projection = link_projections.setdefault(
            spec.link_table,
            {DOCUMENT_ID: "uuid_resource", "via": via_literal, "key": spec.link_key},
        )
        node_projection = node_projections.setdefault(
            spec.node_table,
            {"list": f"'{name}'", "via": via_literal, "key": spec.node_key},
        )
        for prefixed_column in spec.fields.values():
            side, _, column = prefixed_column.partition("_")
            (link_projection if side == "link" else node_projection)[
                prefixed_column
            ] = column
        element_columns.append(
            when(expr(f"list = '{name}'"), struct_of(**spec.fields)).alias(name)
        )
    return (
        gather(tables, link_projections),
        gather(tables, node_projections),
        element_columns,
    )


def build_contributor_objects(tables: Tables) -> DataFrame:
    """Return ``uuid_individual`` and the ``iscontributor`` struct for every row of the individual table."""
    if CONTRIBUTOR_OBJECTS in tables:
        return tables[CONTRIBUTOR_OBJECTS]
    return build_person_profiles(tables).select(
        PERSON_KEY, struct_of(**CONTRIBUTOR_FIELDS).alias("iscontributor")
    )


def build_institution_objects(tables: Tables) -> DataFrame:
    """Return every ``uuid_institution`` with its ``institutions`` structs, one row per struct."""
    if INSTITUTION_OBJECTS in tables:
        return tables[INSTITUTION_OBJECTS]
    return build_institution_profiles(tables).select(
        INSTITUTION_KEY, struct_of(**INSTITUTION_FIELDS).alias("institutions")
    )


def _build_institution_elements(tables: Tables) -> DataFrame:
    """Build the ``institutions`` element rows. A missing or unmatched affiliation yields a struct of nulls.

    Contributors often share institutions, so the keys are deduplicated before joining the text columns.
    """
    resource_institutions = (
        skew_aware_join(
            get_contributions(tables),
            get_affiliations(tables).distinct(),
            PERSON_KEY,
            "left",
        )
        .drop(PERSON_KEY)
        .distinct()
    )
    joined = skew_aware_join(
        resource_institutions,
        build_institution_objects(tables),
        INSTITUTION_KEY,
        "left",
    )
    return joined.select(
        DOCUMENT_ID, _institution_or_null_struct().alias("institutions")
    )


def _institution_or_null_struct() -> Column:
    return coalesce(
        "institutions", struct_of(**dict.fromkeys(INSTITUTION_FIELDS, "string(NULL)"))
    )
