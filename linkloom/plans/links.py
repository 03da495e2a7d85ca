"""Outgoing resource links, keyed by document id."""

from pyspark.sql import DataFrame

from linkloom.model import DOCUMENT_ID, ROOT_TABLE, Tables
from linkloom.operators.joins import skew_aware_join
from linkloom.plans.affiliations import INSTITUTION_KEY, PERSON_KEY, get_affiliations


def select_resource_links(tables: Tables, link_table: str, *columns: str) -> DataFrame:
    """Select ``columns`` from a resource link table, along with its resource key aliased as the document id."""
    return tables[link_table].selectExpr(f"uuid_resource AS {DOCUMENT_ID}", *columns)


def get_contributions(tables: Tables) -> DataFrame:
    """Return resource-contributor links as uuid_rda, uuid_individual."""
    return select_resource_links(tables, "individual_resource", PERSON_KEY)


def keyed_contributions(tables: Tables) -> DataFrame:
    """Return contributions whose resource and person keys are both non-empty."""
    return get_contributions(tables).filter(
        f"{DOCUMENT_ID} != '' AND {PERSON_KEY} != ''"
    )


def get_keyword_links(tables: Tables) -> DataFrame:
    return select_resource_links(tables, "subject_resource", "keyword")


def get_resource_ids(tables: Tables) -> DataFrame:
    return tables[ROOT_TABLE].select(DOCUMENT_ID).distinct()


def filter_known_resources(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep rows whose uuid_rda exists in the resource table."""
    return skew_aware_join(df, get_resource_ids(tables), DOCUMENT_ID, "left_semi")


def get_institution_resources(tables: Tables) -> DataFrame:
    """Pair institution keys with the known resources their affiliates contributed to. May contain duplicates."""
    contributions = filter_known_resources(get_contributions(tables), tables)
    return skew_aware_join(
        contributions, get_affiliations(tables).distinct(), PERSON_KEY
    ).select(INSTITUTION_KEY, DOCUMENT_ID)
