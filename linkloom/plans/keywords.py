"""Reports on keyword spelling variants, frequency and co-occurrence."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from linkloom.functions.names import clean_name
from linkloom.functions.objects import collect_sorted
from linkloom.model import DOCUMENT_ID, Tables
from linkloom.operators.joins import skew_aware_join
from linkloom.operators.pairs import find_frequent_pairs
from linkloom.plans.affiliations import PERSON_KEY
from linkloom.plans.links import keyed_contributions, get_keyword_links
from linkloom.scratch import materialize

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%, and less for small sets.
REACH_PRECISION = 14
# A frequent-items sketch that tracks n keywords has a count error below 4/n of its input rows.
_ERROR_FACTOR = 4
# Number of tasks that merge the per-partition sketches before the final single-task merge.
_MERGE_TASKS = 1024


def summarize_keyword_labels(tables: Tables) -> DataFrame:
    """Return the spelling variants, usage count and distinct resource count for each normalized keyword."""
    links_by_label = (
        get_keyword_links(tables)
        .withColumn("label", clean_name("keyword"))
        .groupBy("label")
    )
    # Aggregate separately: alongside a distinct count, Spark would keep a set of spellings per label and resource.
    spellings = links_by_label.agg(
        collect_sorted("keyword", distinct=True).alias("spellings"),
        expr("count(*) AS uses"),
    )
    return spellings.join(
        links_by_label.agg(count_distinct(DOCUMENT_ID).alias("resources")), "label"
    )


def find_keyword_pairs(tables: Tables, min_count: int = 3) -> DataFrame:
    """Find label pairs sharing at least ``min_count`` resources. ``lift`` is observed over expected co-occurrence."""
    resource_labels = get_keyword_links(tables).select(
        col(DOCUMENT_ID).alias("group"), clean_name("keyword").alias("member")
    )
    links = materialize(resource_labels.filter("group != ''").distinct()).filter(
        "member != ''"
    )
    resource_count = links.select(count_distinct("group")).scalar()
    lift = (
        expr("double(together)") * resource_count / expr("double(groups_a) * groups_b")
    )
    pairs = find_frequent_pairs(links, min_count).withColumn("lift", lift)
    return pairs.selectExpr("a AS label_a", "b AS label_b", "together", "lift")


def estimate_keyword_reach(tables: Tables) -> DataFrame:
    """Estimate the number of distinct contributors for each keyword.

    Contributors are aggregated into one sketch per resource to avoid fan-out when joining to keywords.
    """
    contributions_by_resource = keyed_contributions(tables).groupBy(DOCUMENT_ID)
    sketches = contributions_by_resource.agg(
        hll_sketch_agg(PERSON_KEY, REACH_PRECISION).alias("sketch")
    )
    links = get_keyword_links(tables).filter("keyword != ''").distinct()
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        skew_aware_join(links, sketches, DOCUMENT_ID)
        .groupBy("keyword")
        .agg(estimate.alias("people"))
    )


def estimate_frequent_keywords(
    tables: Tables, sure_share: float = 0.002, least_share: float = 0.001
) -> DataFrame:
    """Return frequent keywords with their estimated usage counts.

    Keywords with at least ``sure_share`` of all uses are always included; those below ``least_share`` never are.
    Only fixed-size sketches are shuffled, regardless of keyword cardinality.
    """
    if not 0 < least_share < sure_share:
        raise ValueError("least_share must lie between 0 and sure_share")
    error_margin = (sure_share - least_share) / 2
    max_items_tracked = math.ceil(_ERROR_FACTOR / error_margin)
    top_k = min(math.ceil(1 / least_share), max_items_tracked)
    keywords = get_keyword_links(tables).filter("keyword != ''")
    sketches = (
        keywords.selectExpr("keyword", f"spark_partition_id() % {_MERGE_TASKS} AS task")
        .groupBy("task")
        .agg(
            expr(f"approx_top_k_accumulate(keyword, {max_items_tracked}) AS sketch"),
            expr("count(*) AS total"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(total) AS total"),
    )
    top_keywords = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    frequent_keywords = top_keywords.filter(
        col("count") >= col("total") * (least_share + error_margin)
    )
    return frequent_keywords.selectExpr("item AS keyword", "count AS uses")
