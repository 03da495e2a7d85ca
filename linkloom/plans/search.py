"""Document filtering, pagination and facet counts, computed from the link tables without building every list."""

from collections import ChainMap
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, lit

from linkloom.functions.dates import matches_date_format
from linkloom.model import DOCUMENT_ID, ROOT_TABLE, ROOT_COLUMNS, Tables
from linkloom.operators.joins import skew_aware_join, union_by_name
from linkloom.operators.paging import PAGE_SIZE, read_page
from linkloom.plans.affiliations import (
    INSTITUTION_KEY,
    PERSON_KEY,
    get_affiliations,
    get_person_countries,
)
from linkloom.plans.documents import build_documents_for_roots
from linkloom.plans.links import (
    get_contributions,
    get_keyword_links,
    filter_known_resources,
)
from linkloom.plans.relations import build_one_hop_elements
from linkloom.sources.catalogue import rows_with

# Facets one hop away from a resource, each mapped to its (list name, struct field).
_LINKED_FACETS = {
    "status": ("workflows", "status"),
    "licence": ("rights", "name"),
    "pathway": ("pathways", "pathway"),
    "working_group": ("workinggroups", "title"),
    "interest_group": ("interestgroups", "title"),
}


@dataclass(frozen=True)
class DocumentFilter:
    """Search criteria, all of which must hold. Strings match exactly and the date range is inclusive."""

    keyword: str = "open data"
    rights_type: str = "open"
    rights_status: str = "confirmed"
    countries: tuple[str, ...] = ("DE", "GB", "NL", "US")
    first_date: str = "2014-01-01"
    last_date: str = "2023-12-31"


def filter_documents(tables: Tables, criteria: DocumentFilter) -> DataFrame:
    """Return the id, title and date of matching documents, with their full keywords and rights lists."""
    roots = find_matching_resources(tables, criteria).select(
        DOCUMENT_ID, "title", "dc_date"
    )
    return build_documents_for_roots(roots, tables, ("keywords", "rights"))


def find_matching_resources(tables: Tables, criteria: DocumentFilter) -> DataFrame:
    """Return the resource rows whose documents match ``criteria``."""
    date = col("dc_date")
    table_filters = {
        "subject_resource": {"keyword": [criteria.keyword]},
        "rights": {"type": [criteria.rights_type]},
        "resource_rights": {"status": [criteria.rights_status]},
        "institution_country": {"country": criteria.countries},
    }
    filtered_tables = ChainMap(
        {
            table: rows_with(tables, table, **filters)
            for table, filters in table_filters.items()
        },
        tables,
    )
    condition_matches = (
        get_keyword_links(filtered_tables),
        build_one_hop_elements(filtered_tables, ["rights"]),
        skew_aware_join(
            get_contributions(tables),
            get_person_countries(filtered_tables),
            PERSON_KEY,
            "left_semi",
        ),
    )
    match_bits = union_by_name(
        links.selectExpr(DOCUMENT_ID, f"{1 << i} AS bit")
        for i, links in enumerate(condition_matches)
    )
    match_counts = match_bits.groupBy(DOCUMENT_ID).agg(
        expr("bit_count(bit_or(bit)) AS met")
    )
    resources_in_range = tables[ROOT_TABLE].filter(
        matches_date_format(date)
        & date.between(criteria.first_date, criteria.last_date)
    )
    return skew_aware_join(
        resources_in_range,
        match_counts.filter(f"met = {len(condition_matches)}"),
        DOCUMENT_ID,
        "left_semi",
    )


def get_document_page(
    tables: Tables, page: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of documents ordered by the root columns, building lists for that page only."""
    return build_documents_for_roots(
        read_page(
            tables[ROOT_TABLE].select(*ROOT_COLUMNS), ROOT_COLUMNS, page, page_size
        ),
        tables,
    )


def facet_counts(tables: Tables) -> DataFrame:
    """Count distinct document ids for every non-empty value of the nine facets."""
    type_facets = tables[ROOT_TABLE].selectExpr(
        DOCUMENT_ID, "'type' AS facet", "dc_type AS facet_value"
    )
    # The join fans out to several rows per contribution, with few duplicates within a task. Repartition before
    # deduplicating so that the aggregation tasks are sized by the join's output rather than its input.
    institution_facets = _get_institution_facets(tables).repartition(
        DOCUMENT_ID, "facet_value"
    )
    return union_by_name(
        map(
            _count_documents_per_value,
            [
                union_by_name([type_facets, _get_linked_facets(tables)]),
                institution_facets,
            ],
        )
    )


def _count_documents_per_value(values: DataFrame) -> DataFrame:
    grouped = values.filter("facet_value != ''").groupBy("facet", "facet_value")
    return grouped.agg(count_distinct(DOCUMENT_ID).alias("documents"))


def _get_linked_facets(tables: Tables) -> DataFrame:
    elements = build_one_hop_elements(
        tables, [list_name for list_name, _ in _LINKED_FACETS.values()]
    )
    facet_exprs = (
        f"{list_name}.{field} AS {facet}"
        for facet, (list_name, field) in _LINKED_FACETS.items()
    )
    wide_facets = union_by_name(
        [elements.selectExpr(DOCUMENT_ID, *facet_exprs), get_keyword_links(tables)]
    )
    return filter_known_resources(wide_facets, tables).unpivot(
        DOCUMENT_ID, None, "facet", "facet_value"
    )


def _get_institution_facets(tables: Tables) -> DataFrame:
    institution_names = (
        tables["institutions"]
        .selectExpr(INSTITUTION_KEY, "english_name AS facet_value")
        .distinct()
    )
    person_institutions = (
        skew_aware_join(get_affiliations(tables), institution_names, INSTITUTION_KEY)
        .select(PERSON_KEY, "facet_value")
        .distinct()
    )
    person_facets = union_by_name(
        [
            person_institutions.withColumn("facet", lit("institution")),
            get_person_countries(tables).selectExpr(
                PERSON_KEY, "country AS facet_value", "'country' AS facet"
            ),
        ]
    )
    return skew_aware_join(
        filter_known_resources(get_contributions(tables), tables),
        person_facets,
        PERSON_KEY,
    ).drop(PERSON_KEY)
