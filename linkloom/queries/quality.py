"""Data quality checks on graph integrity and document sizes, to run before indexing."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.model import ROOT_TABLE
from linkloom.plans import integrity, sizes
from linkloom.sources.catalogue import DATA_SET_BY_TABLE, Catalogue


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link keys with no matching node, which are silently dropped from the documents."""
    return integrity.find_dangling_edges(Catalogue(spark, data_dir))


def repairable_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling keys that are upper-cased or padded variants of a node key, with the corrected key."""
    return integrity.find_repairable_edges(Catalogue(spark, data_dir))


def duplicate_node_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate node keys, which produce duplicate nested structs or make documents overwrite each other."""
    duplicates = integrity.find_duplicate_node_keys(
        Catalogue(spark, data_dir, repair_dates=False)
    )
    return duplicates.replace(ROOT_TABLE, DATA_SET_BY_TABLE[ROOT_TABLE], "node_table")


def repeated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each link table."""
    return integrity.count_duplicate_edges(Catalogue(spark, data_dir))


def node_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents affected by an update to each node. A count of 0 means the node is unused."""
    return integrity.compute_node_change_impact(Catalogue(spark, data_dir))


def resolve_member_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match free-text memberships to known institutions, and flag whether the link exists in the graph."""
    return integrity.resolve_member_institutions(Catalogue(spark, data_dir))


def relation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document coverage and maximum length for each nested list."""
    return sizes.compute_relation_coverage(Catalogue(spark, data_dir))


def largest_documents(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the largest documents by size in bytes, with the longest list in each."""
    return sizes.find_largest_documents(Catalogue(spark, data_dir), count)


def approx_fanout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles (p50 to p99.9) of the number of links per resource for each link table."""
    return sizes.estimate_fanout_quantiles(Catalogue(spark, data_dir))
