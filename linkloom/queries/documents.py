"""Queries that build, flatten, paginate and search documents and their nested lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.functions.dates import is_serial_date, normalize_date
from linkloom.jobs.publish import publish_view
from linkloom.model import DOCUMENT_ID, ROOT_TABLE
from linkloom.operators.paging import PAGE_SIZE, assign_pages, count_pages
from linkloom.plans import flat, search
from linkloom.plans.affiliations import build_person_profiles
from linkloom.plans.relations import build_list_chunks, build_nested_lists
from linkloom.plans.search import DocumentFilter
from linkloom.sources.catalogue import Catalogue


def resource_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read ``view_resource``: every resource row with its nine nested lists."""
    return publish_view(Catalogue(spark, data_dir))


def nest_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's adoption states."""
    return build_nested_lists(Catalogue(spark, data_dir), "workflows")


def nest_rights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's licences, with the status and date of each link."""
    return build_nested_lists(Catalogue(spark, data_dir), "rights")


def nest_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's relations. Each link fans out to every relation of its type."""
    return build_nested_lists(Catalogue(spark, data_dir), "relations")


def nest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's distinct keywords."""
    return build_nested_lists(Catalogue(spark, data_dir), "keywords")


def nest_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's contributors, with their institutions, memberships and chaired groups."""
    return build_nested_lists(Catalogue(spark, data_dir), "iscontributor")


def contributor_list_parts(
    spark: SparkSession, data_dir: str, part_size: int = 100
) -> DataFrame:
    """Split each resource's contributor list into numbered chunks of at most ``part_size`` elements."""
    return build_list_chunks(Catalogue(spark, data_dir), "iscontributor", part_size)


def nest_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct institutions of each resource's contributors, with country, type and role."""
    return build_nested_lists(Catalogue(spark, data_dir), "institutions")


def nest_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's subject pathways."""
    return build_nested_lists(Catalogue(spark, data_dir), "pathways")


def nest_working_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's working groups."""
    return build_nested_lists(Catalogue(spark, data_dir), "workinggroups")


def nest_interest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's interest groups."""
    return build_nested_lists(Catalogue(spark, data_dir), "interestgroups")


def repair_serial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource row's date before and after converting spreadsheet serial dates."""
    date = col("dc_date")
    resources = Catalogue(spark, data_dir, repair_dates=False)[ROOT_TABLE]
    return resources.select(
        DOCUMENT_ID,
        date.alias("raw_date"),
        normalize_date(date).alias("dc_date"),
        is_serial_date(date).alias("repaired"),
    )


def contributor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all people, including non-contributors, with their institutions, memberships and chaired groups."""
    return build_person_profiles(Catalogue(spark, data_dir))


def contributor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat table with one row per resource and contributor."""
    return flat.flatten_contributors(Catalogue(spark, data_dir))


def contributor_institution_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat table of contributions with institution, country, type and role, null where unmatched."""
    return flat.flatten_contributor_institutions(Catalogue(spark, data_dir))


def split_group_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each group link to a working group, an interest group, both or neither."""
    return flat.resolve_group_edges(Catalogue(spark, data_dir))


def count_document_pages(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the document count and the page count for the given page size."""
    return count_pages(Catalogue(spark, data_dir)[ROOT_TABLE], size).withColumnRenamed(
        "row_count", "documents"
    )


def read_document_page(
    spark: SparkSession, data_dir: str, page: int = 3, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of full documents in a deterministic order."""
    return search.get_document_page(Catalogue(spark, data_dir), page, size)


def number_document_pages(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return each document's id, title, position and page number, for sending the view in fixed-size batches."""
    # Skip reading the remaining root columns: they would only break ties between rows with the same id and title.
    columns = (DOCUMENT_ID, "title")
    return assign_pages(
        Catalogue(spark, data_dir)[ROOT_TABLE].select(*columns), columns, size
    )


def filter_documents(
    spark: SparkSession, data_dir: str, wanted: DocumentFilter | None = None
) -> DataFrame:
    """Filter documents by keyword, licence, contributor country and date range."""
    return search.filter_documents(
        Catalogue(spark, data_dir), wanted or DocumentFilter()
    )


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per search facet value."""
    return search.facet_counts(Catalogue(spark, data_dir))
