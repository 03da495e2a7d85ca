"""Analytical queries on the catalogue's people, institutions, groups and subjects."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.learning import pathways, people, topics
from linkloom.plans import collaboration, hierarchy, keywords, rank, summaries
from linkloom.sources.catalogue import Catalogue


def individual_newest_resources(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Build one document per person, with their resource count and latest resources."""
    return summaries.get_latest_resources_per_person(Catalogue(spark, data_dir), count)


def institution_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per institution row, with its countries, types, roles, members and resource count."""
    return summaries.build_institution_documents(Catalogue(spark, data_dir))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per group, with resource, contributor, member and chair counts and top keywords."""
    return summaries.build_group_documents(Catalogue(spark, data_dir))


def yearly_pathway_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resources per subject pathway and publication year."""
    return summaries.count_resources_by_pathway_year(Catalogue(spark, data_dir))


def clean_keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keyword spellings that normalize to the same label under the column name cleaning rules."""
    return keywords.summarize_keyword_labels(Catalogue(spark, data_dir))


def keyword_pairs(spark: SparkSession, data_dir: str, at_least: int = 3) -> DataFrame:
    """Find co-occurring keyword pairs for related-term suggestions."""
    return keywords.find_keyword_pairs(Catalogue(spark, data_dir), at_least)


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contributors per keyword."""
    return keywords.estimate_keyword_reach(Catalogue(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent keywords with approximate counts."""
    return keywords.estimate_frequent_keywords(Catalogue(spark, data_dir))


def contributor_pairs(
    spark: SparkSession, data_dir: str, at_least: int = 2
) -> DataFrame:
    """Find pairs of repeat collaborators, with each pair's collaboration strength."""
    return collaboration.contributor_pairs(Catalogue(spark, data_dir), at_least)


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of countries, count the resources their institutions collaborated on."""
    return collaboration.compute_country_collaboration(Catalogue(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of contributors linked by shared resources."""
    return collaboration.find_collaboration_components(Catalogue(spark, data_dir))


def institution_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every institution's ancestors at any depth. An institution in a cycle is its own ancestor."""
    return hierarchy.find_institution_ancestors(Catalogue(spark, data_dir))


def institution_family_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distinct counts of units, people and resources to each ancestor institution."""
    return hierarchy.roll_up_institution_output(Catalogue(spark, data_dir))


def resource_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the resource relation graph, for use as a search boost."""
    return rank.compute_resource_rank(Catalogue(spark, data_dir))


def suggest_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a subject pathway for every resource with a model trained on curated links, text and keywords."""
    return pathways.suggest_pathways(Catalogue(spark, data_dir))


def resource_topics(
    spark: SparkSession, data_dir: str, count: int = topics.TOPIC_COUNT
) -> DataFrame:
    """Return each resource's topic cluster and its top terms, as candidates for new pathways."""
    return topics.resource_topics(Catalogue(spark, data_dir), count)


def match_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people duplicated under multiple keys, and the canonical key to merge each into."""
    return people.match_individuals(Catalogue(spark, data_dir))
