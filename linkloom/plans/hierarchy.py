"""Institution hierarchy queries. Parents are referenced by name, may have no row, and may form cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from linkloom.model import DOCUMENT_ID, Tables
from linkloom.operators.joins import attach, skew_aware_join
from linkloom.operators.paths import compute_transitive_closure
from linkloom.plans.affiliations import INSTITUTION_KEY, PERSON_KEY, get_affiliations
from linkloom.plans.links import get_institution_resources
from linkloom.scratch import materialize


def find_institution_ancestors(tables: Tables) -> DataFrame:
    """Return each institution-ancestor pair with its minimum hop count and whether the ancestor is a root."""
    parent_edges = _get_parent_edges(tables)
    nodes_with_parent = parent_edges.selectExpr(
        "source AS target", "true AS has_parent"
    ).distinct()
    return skew_aware_join(
        compute_transitive_closure(parent_edges), nodes_with_parent, "target", "left"
    ).selectExpr(
        "source AS institution",
        "target AS ancestor",
        "hops",
        "has_parent IS NULL AS is_top",
    )


def roll_up_institution_output(tables: Tables) -> DataFrame:
    """Count distinct units, people and resources per institution name, including all its descendants."""
    institutions = tables["institutions"]
    names = institutions.selectExpr(
        "explode(array(english_name, parent_institution)) AS institution"
    )
    names = names.filter("institution != ''").distinct()
    descendants = compute_transitive_closure(_get_parent_edges(tables)).selectExpr(
        "target AS institution", "source AS english_name"
    )
    descendants_and_self = descendants.filter("institution != english_name").union(
        names.selectExpr("*", "institution")
    )

    members = skew_aware_join(
        institutions.select("english_name", INSTITUTION_KEY),
        descendants_and_self,
        "english_name",
    )
    units = materialize(members.select("institution", INSTITUTION_KEY).distinct())
    counts = [
        units.groupBy("institution").agg(count("*").alias("units")),
        _count_distinct_per_ancestor(
            get_affiliations(tables), PERSON_KEY, units, "people"
        ),
        _count_distinct_per_ancestor(
            get_institution_resources(tables), DOCUMENT_ID, units, "resources"
        ),
    ]
    return attach(names, counts, "institution").fillna(0)


def _count_distinct_per_ancestor(
    links: DataFrame, value_column: str, units: DataFrame, output_column: str
) -> DataFrame:
    """Count distinct ``value_column`` values linked to each institution or any of its descendants.

    Values with the same set of institutions roll up to the same ancestors, so only one representative is joined
    to the hierarchy. Sets are identified by a 128-bit hash to avoid collecting the set of a high-degree node.
    """
    pairs = materialize(links.select(value_column, INSTITUTION_KEY).distinct())
    digest = expr(
        f"struct(bit_xor(xxhash64({INSTITUTION_KEY})), bit_xor(xxhash64(1, {INSTITUTION_KEY}))) AS digest"
    )
    representatives = (
        pairs.groupBy(value_column)
        .agg(digest)
        .groupBy("digest")
        .agg(F.min(value_column), count("*"))
        .drop("digest")
    )
    ancestor_links = skew_aware_join(
        skew_aware_join(
            pairs, representatives.toDF(value_column, "alike"), value_column
        ),
        units,
        INSTITUTION_KEY,
    )
    return (
        ancestor_links.drop(INSTITUTION_KEY)
        .distinct()
        .groupBy("institution")
        .agg(F.sum("alike").alias(output_column))
    )


def _get_parent_edges(tables: Tables) -> DataFrame:
    edges = tables["institutions"].selectExpr(
        "english_name AS source", "parent_institution AS target"
    )
    return edges.filter("source != '' AND target != ''")
