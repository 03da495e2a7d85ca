"""Person and institution attributes derived from the graph.

Attributes are computed once per node and then joined to the much larger set of contributions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.functions.objects import concat_lists
from linkloom.model import Tables
from linkloom.operators.joins import skew_aware_join, left_join_chain
from linkloom.operators.nest import collect_distinct_lists

PERSON_KEY = "uuid_individual"
INSTITUTION_KEY = "uuid_institution"


def get_affiliations(tables: Tables) -> DataFrame:
    """Return person-to-institution links as (uuid_individual, uuid_institution)."""
    return tables["individual_institution"].selectExpr(
        f"uuid_rda_member AS {PERSON_KEY}", INSTITUTION_KEY
    )


def build_person_profiles(tables: Tables) -> DataFrame:
    """Return every individual row with the lists is_associated_with, is_member_of and is_co_chair.

    is_member_of concatenates the free-text memberships and the group memberships, in that order,
    so a name present in both appears twice.
    """
    institution_names = (
        tables["institutions"]
        .selectExpr(INSTITUTION_KEY, "english_name AS is_associated_with")
        .distinct()
    )
    attribute_lists = collect_distinct_lists(
        [
            skew_aware_join(
                get_affiliations(tables), institution_names, INSTITUTION_KEY
            ).drop(INSTITUTION_KEY),
            tables["individual_member"].selectExpr(
                PERSON_KEY, "institution AS memberships"
            ),
            tables["individual_groupall"].selectExpr(PERSON_KEY, "`group` AS groups"),
            tables["individual_group"].selectExpr(
                PERSON_KEY, "group_title AS is_co_chair"
            ),
        ],
        PERSON_KEY,
    )
    people = tables["individual"].select(PERSON_KEY, "fullname", "country")
    return skew_aware_join(people, attribute_lists, PERSON_KEY, "left").select(
        *people.columns,
        "is_associated_with",
        concat_lists("memberships", "groups").alias("is_member_of"),
        "is_co_chair",
    )


def get_institution_attributes(tables: Tables) -> dict[str, DataFrame]:
    """Return a DataFrame per attribute, with one (uuid_institution, value) row per link.

    The value is null if the link references an unknown type or role.
    """
    org_types = tables["orgtype"].selectExpr(
        "organisationtypeid AS uuid_orgtype", "organisationtype"
    )
    roles = tables["institution_roles"].select("institutionroleid", "institutionrole")

    def resolve_links(link_table: str, lookup_df: DataFrame, key: str) -> DataFrame:
        return (
            tables[link_table]
            .select(INSTITUTION_KEY, key)
            .join(lookup_df, key, "left")
            .drop(key)
        )

    return {
        "country": tables["institution_country"].select(INSTITUTION_KEY, "country"),
        "organisationtype": resolve_links(
            "institution_organisationtype", org_types, "uuid_orgtype"
        ),
        "institutionrole": resolve_links(
            "institution_institutionrole", roles, "institutionroleid"
        ),
    }


def join_institution_attributes(tables: Tables) -> DataFrame:
    """Join each institution row to every combination of its country, type and role links, keeping duplicates."""
    joins = [
        (attribute_df, INSTITUTION_KEY)
        for attribute_df in get_institution_attributes(tables).values()
    ]
    return left_join_chain(_institutions(tables), joins)


def build_institution_profiles(tables: Tables) -> DataFrame:
    """Return the distinct rows of ``join_institution_attributes``.

    Links are deduplicated before the attributes are combined, so duplicates don't multiply the row count.
    """
    attributes = get_institution_attributes(tables)
    # Wrap values in a struct so that nulls from unresolved links aren't dropped when collected.
    wrapped = (
        df.selectExpr(INSTITUTION_KEY, f"struct({name}) AS {name}")
        for name, df in attributes.items()
    )
    attribute_lists = collect_distinct_lists(wrapped, INSTITUTION_KEY)
    profiles = (
        _institutions(tables).distinct().join(attribute_lists, INSTITUTION_KEY, "left")
    )
    for name in attributes:
        profiles = profiles.selectExpr(f"* EXCEPT ({name})", f"inline_outer({name})")
    return profiles


def _institutions(tables: Tables) -> DataFrame:
    return tables["institutions"].selectExpr(
        INSTITUTION_KEY, "english_name AS institution", "parent_institution"
    )


def join_person_institutions(tables: Tables, institutions: DataFrame) -> DataFrame:
    """Left-join affiliations to their ``institutions`` rows, with the person key as the first column.

    For a link to an unknown institution, all institution columns are null, including uuid_institution.
    """
    affiliations = get_affiliations(tables).withColumnRenamed(INSTITUTION_KEY, "linked")
    keyed_institutions = institutions.withColumn("linked", col(INSTITUTION_KEY))
    return skew_aware_join(affiliations, keyed_institutions, "linked", "left").drop(
        "linked"
    )


def get_person_countries(tables: Tables) -> DataFrame:
    """Return the distinct countries of each person's institutions, ignoring unknown institutions."""
    countries = (
        tables["institution_country"].select(INSTITUTION_KEY, "country").distinct()
    )
    matched_countries = skew_aware_join(
        countries,
        tables["institutions"].select(INSTITUTION_KEY).distinct(),
        INSTITUTION_KEY,
        "left_semi",
    )
    return (
        skew_aware_join(get_affiliations(tables), matched_countries, INSTITUTION_KEY)
        .select(PERSON_KEY, "country")
        .distinct()
    )
