"""Flatten the graph into tables for tools that can't read nested columns. Duplicates are preserved."""

from pyspark.sql import DataFrame

from linkloom.model import DOCUMENT_ID, ROOT_TABLE, Tables
from linkloom.operators.joins import skew_aware_join
from linkloom.plans.affiliations import (
    PERSON_KEY,
    join_institution_attributes,
    join_person_institutions,
)
from linkloom.plans.links import get_contributions
from linkloom.sources.catalogue import gather


def flatten_contributors(tables: Tables) -> DataFrame:
    """Inner join contributions to resource and individual rows, dropping links with an unmatched key."""
    contributions = skew_aware_join(
        get_contributions(tables),
        tables[ROOT_TABLE].select(DOCUMENT_ID, "title", "dc_date"),
        DOCUMENT_ID,
    )
    joined = skew_aware_join(
        contributions,
        tables["individual"].select(PERSON_KEY, "fullname", "country"),
        PERSON_KEY,
    )
    return joined.select(
        DOCUMENT_ID, "title", "dc_date", PERSON_KEY, "fullname", "country"
    )


def flatten_contributor_institutions(tables: Tables) -> DataFrame:
    """Left join each contribution to the contributor's institutions and their countries, types and roles.

    The institution side is joined first, so the contributions are joined only once.
    """
    person_institutions = join_person_institutions(
        tables, join_institution_attributes(tables)
    )
    return skew_aware_join(
        tables["individual_resource"].select("uuid_resource", PERSON_KEY),
        person_institutions,
        PERSON_KEY,
        "left",
    )


def union_group_tables(tables: Tables) -> DataFrame:
    """Union both group tables into columns kind ('working' or 'interest'), uuid_group and title."""
    projections = {
        "workinggroup": {
            "kind": "'working'",
            "uuid_group": "uuid_workinggroup",
            "title": "title",
        },
        "interestgroup": {
            "kind": "'interest'",
            "uuid_group": "uuid_interestgroup",
            "title": "title",
        },
    }
    return gather(tables, projections).drop("source_table")


def resolve_group_edges(tables: Tables) -> DataFrame:
    """Left join group links to all matching group rows. Unmatched links get the kind 'unknown'."""
    links = tables["group_resource"].select("uuid_resource", "uuid_group")
    resolved = skew_aware_join(links, union_group_tables(tables), "uuid_group", "left")
    return resolved.selectExpr(
        "uuid_resource", "uuid_group", "coalesce(kind, 'unknown') AS kind", "title"
    )
