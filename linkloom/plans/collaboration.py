"""Collaboration analysis: contributor pairs, connected components and country pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from linkloom.functions.objects import collect_sorted
from linkloom.model import DOCUMENT_ID, Tables
from linkloom.operators.components import connected_components
from linkloom.operators.joins import skew_aware_join
from linkloom.operators.pairs import find_frequent_pairs, generate_blocked_pairs
from linkloom.operators.ranking import with_surrogate_keys
from linkloom.plans.affiliations import PERSON_KEY, get_person_countries
from linkloom.plans.links import (
    get_contributions,
    keyed_contributions,
    filter_known_resources,
)
from linkloom.scratch import materialize


def contributor_pairs(tables: Tables, at_least: int = 2) -> DataFrame:
    """Find pairs of people who share ``at_least`` resources. ``overlap`` is their Jaccard similarity."""
    memberships = keyed_contributions(tables).toDF("group", "member").distinct()
    return find_frequent_pairs(memberships, at_least).selectExpr(
        "a AS individual_a",
        "b AS individual_b",
        "together",
        "together / (groups_a + groups_b - together) AS overlap",
    )


def compute_country_collaboration(tables: Tables) -> DataFrame:
    """Count shared resources per country pair. Each resource splits a ``weight`` of 1 evenly across its pairs."""
    contributions = filter_known_resources(get_contributions(tables), tables)
    contribution_countries = skew_aware_join(
        contributions, get_person_countries(tables).filter("country != ''"), PERSON_KEY
    )
    # Generate pairs once per distinct country set rather than once per resource.
    resource_countries = contribution_countries.groupBy(DOCUMENT_ID).agg(
        collect_sorted("country", distinct=True).alias("countries")
    )
    country_sets = with_surrogate_keys(
        resource_countries.groupBy("countries").count(), "group"
    )
    pairs = generate_blocked_pairs(
        country_sets.selectExpr("group", "explode(countries) AS member", "count")
    )
    return pairs.groupBy(expr("a AS country_a"), expr("b AS country_b")).agg(
        expr("sum(count) AS resources"),
        expr("sum(2 * count / (group_size * (group_size - 1))) AS weight"),
    )


def find_collaboration_components(tables: Tables) -> DataFrame:
    """Return each contributor's component, labelled by its smallest person key, with people and resource counts."""
    people = with_surrogate_keys(
        keyed_contributions(tables).select(PERSON_KEY).distinct(), "node"
    )
    contributions = materialize(
        skew_aware_join(keyed_contributions(tables), people, PERSON_KEY).drop(
            PERSON_KEY
        )
    )
    # Connect each resource's contributors in a star around one anchor, so each needs only one edge.
    anchors = contributions.groupBy(DOCUMENT_ID).agg(F.min("node").alias("anchor"))
    edges = skew_aware_join(contributions, anchors, DOCUMENT_ID).selectExpr(
        "anchor AS source", "node AS target"
    )
    members = people.join(connected_components(materialize(edges.distinct())), "node")
    resource_counts = anchors.groupBy(expr("anchor AS node")).agg(
        count("*").alias("anchored")
    )
    members = materialize(members.join(resource_counts, "node", "left"))
    component_stats = members.groupBy("component").agg(
        F.min(PERSON_KEY).alias("name"),
        count("*").alias("people"),
        F.sum("anchored").alias("resources"),
    )
    members_with_stats = skew_aware_join(members, component_stats, "component")
    return members_with_stats.selectExpr(
        PERSON_KEY, "name AS component", "people", "resources"
    )
