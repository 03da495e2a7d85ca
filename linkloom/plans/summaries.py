"""Summary documents for the graph's non-resource nodes: people, institutions, groups and pathways."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    lpad,
    struct,
    when,
)

from linkloom.functions.dates import matches_date_format, is_year
from linkloom.functions.objects import collect_ordered_by
from linkloom.model import DOCUMENT_ID, ROOT_TABLE, Tables
from linkloom.operators.counting import count_reachable_items
from linkloom.operators.joins import attach, skew_aware_join, left_join_chain
from linkloom.operators.nest import collect_distinct_lists
from linkloom.operators.ranking import top_n_per_key
from linkloom.plans.affiliations import (
    INSTITUTION_KEY,
    PERSON_KEY,
    get_affiliations,
    get_institution_attributes,
)
from linkloom.plans.flat import union_group_tables
from linkloom.plans.links import (
    get_contributions,
    get_keyword_links,
    select_resource_links,
    filter_known_resources,
    get_institution_resources,
)
from linkloom.scratch import materialize


def get_latest_resources_per_person(tables: Tables, limit: int = 10) -> DataFrame:
    """Return each person's resource count and their latest ``limit`` resources that have a full date."""
    date_and_title = when(
        matches_date_format(col("dc_date")), struct("dc_date", "title")
    )
    resources = (
        tables[ROOT_TABLE]
        .groupBy(DOCUMENT_ID)
        .agg(F.max(date_and_title).alias("dated"))
    )
    person_resources = skew_aware_join(
        get_contributions(tables).distinct(), resources, DOCUMENT_ID
    )
    resource_counts = person_resources.groupBy(PERSON_KEY).agg(
        count("*").alias("works")
    )
    dated_resources = person_resources.filter("dated IS NOT NULL").select(
        PERSON_KEY, DOCUMENT_ID, "dated.*"
    )
    latest_resources = (
        top_n_per_key(
            dated_resources, [PERSON_KEY], [desc("dc_date"), DOCUMENT_ID], limit
        )
        .groupBy(PERSON_KEY)
        .agg(
            collect_ordered_by(f"struct({DOCUMENT_ID}, dc_date, title)", "_rank").alias(
                "newest"
            )
        )
    )
    return attach(
        tables["individual"].select(PERSON_KEY).distinct(),
        [resource_counts, latest_resources],
        PERSON_KEY,
    ).fillna(0)


def build_institution_documents(tables: Tables) -> DataFrame:
    """Enrich every institution row with its countries, types, roles, members and resource count."""
    people = (
        tables["individual"]
        .selectExpr(PERSON_KEY, f"struct({PERSON_KEY}, fullname) AS members")
        .distinct()
    )
    members = skew_aware_join(get_affiliations(tables), people, PERSON_KEY).drop(
        PERSON_KEY
    )
    nested_lists = collect_distinct_lists(
        [*get_institution_attributes(tables).values(), members], INSTITUTION_KEY
    ).withColumnsRenamed(
        {
            "country": "countries",
            "organisationtype": "organisation_types",
            "institutionrole": "institution_roles",
        }
    )
    resource_counts = _count_distinct_per_key(
        get_institution_resources(tables), INSTITUTION_KEY, DOCUMENT_ID, "resources"
    )
    institutions = tables["institutions"].select(
        INSTITUTION_KEY, "english_name", "parent_institution"
    )
    joined = left_join_chain(
        institutions,
        [(resource_counts, INSTITUTION_KEY), (nested_lists, INSTITUTION_KEY)],
    )
    return joined.selectExpr(
        "* EXCEPT (resources)", "coalesce(resources, 0) AS resources"
    )


def build_group_documents(tables: Tables, max_keywords: int = 5) -> DataFrame:
    """Return resource, contributor, member and chair counts and top keywords per working or interest group.

    Membership and chair records reference groups by title rather than by key.
    """
    group_key = "uuid_group"
    groups = (
        union_group_tables(tables)
        .groupBy("kind", group_key)
        .agg(F.min("title").alias("title"))
    )
    links = skew_aware_join(
        select_resource_links(tables, "group_resource", group_key),
        union_group_tables(tables),
        group_key,
        "left_semi",
    )
    group_resources = materialize(
        filter_known_resources(links, tables).select(group_key, DOCUMENT_ID).distinct()
    )
    keywords = skew_aware_join(
        get_keyword_links(tables).filter("keyword != ''").distinct(),
        group_resources,
        DOCUMENT_ID,
    )
    keyword_counts = keywords.groupBy(group_key, "keyword").count()
    top_keywords = top_n_per_key(
        keyword_counts, [group_key], [desc("count"), "keyword"], max_keywords
    )
    aggregates_by_key = [
        group_resources.groupBy(group_key).agg(count("*").alias("resources")),
        count_reachable_items(
            group_resources, get_contributions(tables)
        ).withColumnRenamed("count", "contributors"),
        top_keywords.groupBy(group_key).agg(
            collect_ordered_by("keyword", "_rank").alias("top_keywords")
        ),
    ]
    members = tables["individual_groupall"].selectExpr("group AS title", PERSON_KEY)
    chairs = tables["individual_group"].selectExpr("group_title AS title", PERSON_KEY)
    aggregates_by_title = [
        _count_distinct_per_key(members, "title", PERSON_KEY, "members"),
        _count_distinct_per_key(chairs, "title", PERSON_KEY, "chairs"),
    ]
    documents = attach(
        attach(groups, aggregates_by_key, group_key), aggregates_by_title, "title"
    ).fillna(0)
    return documents.select(
        "kind",
        group_key,
        "title",
        "resources",
        "contributors",
        "members",
        "chairs",
        "top_keywords",
    )


def count_resources_by_pathway_year(tables: Tables) -> DataFrame:
    """Count resources per pathway and year, with their share of all resources in that year.

    A resource with multiple rows uses its earliest year; one with no valid year is counted under 'unknown'.
    """
    date = col("dc_date")
    year = when(
        is_year(date) | matches_date_format(date), date.substr(1, 4).cast("int")
    )
    earliest_year = coalesce(lpad(F.min(year).cast("string"), 4, "0"), lit("unknown"))
    resource_years = (
        tables[ROOT_TABLE]
        .groupBy(DOCUMENT_ID)
        .agg(earliest_year.alias("publication_year"))
    )
    yearly_totals = resource_years.groupBy("publication_year").agg(
        count("*").alias("total")
    )
    pathways = (
        tables["pathway"].groupBy("uuid_pathway").agg(F.min("pathway").alias("pathway"))
    )
    links = skew_aware_join(
        select_resource_links(tables, "resource_pathway", "uuid_pathway").distinct(),
        resource_years,
        DOCUMENT_ID,
    )
    counts = links.groupBy("uuid_pathway", "publication_year").agg(
        count("*").alias("resources")
    )
    return skew_aware_join(
        skew_aware_join(counts, pathways, "uuid_pathway"),
        yearly_totals,
        "publication_year",
    ).selectExpr(
        "uuid_pathway",
        "publication_year",
        "pathway",
        "resources",
        "resources / total AS share",
    )


def _count_distinct_per_key(
    df: DataFrame, key: str, value_column: str, output_column: str
) -> DataFrame:
    return df.groupBy(key).agg(count_distinct(value_column).alias(output_column))
