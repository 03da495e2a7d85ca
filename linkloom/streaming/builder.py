"""Build documents in micro-batches from static tables."""

from collections import ChainMap

from pyspark.sql import DataFrame

from linkloom.model import DOCUMENT_ID, LINK_TABLES, RESOURCE_LINK_TABLES, Tables
from linkloom.operators.joins import union_by_name
from linkloom.parallel import run_concurrently
from linkloom.plans.affiliations import INSTITUTION_KEY, PERSON_KEY, get_affiliations
from linkloom.plans.documents import NestedLists
from linkloom.plans.relations import (
    CONTRIBUTOR_OBJECTS,
    INSTITUTION_OBJECTS,
    build_contributor_objects,
    build_institution_objects,
)
from linkloom.scratch import materialize
from linkloom.sinks.keyed import create_keyed_copy
from linkloom.sources.catalogue import gather


class DocumentBuilder:
    """Builds documents from keyed tables of resource links and precomputed person and institution objects.

    Each table is written once, so a batch reads only the buckets it needs and recomputes nothing. Writing the links
    is deferred until the second batch, since a job that processes the available data and exits often has only one.
    """

    def __init__(self, tables: Tables):
        self._tables = tables
        links_df = gather(
            tables,
            {
                table: {name: name for name in LINK_TABLES[table]}
                for table in RESOURCE_LINK_TABLES
            },
        )
        self._links = create_keyed_copy(links_df, "uuid_resource", deferred=True)
        people_df = union_by_name(
            [build_contributor_objects(tables), get_affiliations(tables).distinct()]
        )
        dfs_by_key = {
            PERSON_KEY: people_df,
            INSTITUTION_KEY: build_institution_objects(tables),
        }
        keyed_tables = run_concurrently(
            links_df.sparkSession,
            lambda key: create_keyed_copy(dfs_by_key[key], key),
            dfs_by_key,
        )
        self._people, self._institutions = keyed_tables

    def documents(self, roots_df: DataFrame) -> DataFrame:
        """Attach the nine nested lists to materialized root rows with unique IDs, preserving all their columns."""
        fetched_df = self._links.fetch(
            roots_df.selectExpr(f"{DOCUMENT_ID} AS uuid_resource")
        )
        # Partition by source table so that each list reads only its own links.
        links_df = materialize(fetched_df, partition_by=["source_table"], compact=True)
        batch_tables = {
            name: links_df.filter(f"source_table = '{name}'").select(*LINK_TABLES[name])
            for name in RESOURCE_LINK_TABLES
        }
        people_df = materialize(
            self._people.fetch(batch_tables["individual_resource"]), compact=True
        )
        affiliations_df = people_df.filter(f"{INSTITUTION_KEY} IS NOT NULL").selectExpr(
            f"{PERSON_KEY} AS uuid_rda_member", INSTITUTION_KEY
        )
        batch_tables |= {
            "individual_institution": affiliations_df,
            CONTRIBUTOR_OBJECTS: people_df.filter(f"{INSTITUTION_KEY} IS NULL").drop(
                INSTITUTION_KEY
            ),
            INSTITUTION_OBJECTS: self._institutions.fetch(affiliations_df),
        }
        return NestedLists(ChainMap(batch_tables, self._tables), whole=True).attach(
            roots_df, distinct_ids=True
        )
