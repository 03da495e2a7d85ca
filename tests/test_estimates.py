"""Tests that compare sketch-based estimates with exact counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from linkloom.model import RESOURCE_LINK_TABLES
from linkloom.queries.analysis import approx_frequent_keywords, approx_keyword_reach
from linkloom.queries.quality import approx_fanout_quantiles
from tests.support.catalogues import write_catalogue
from tests.support.compare import run_reference_query, run_sql


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    """Write a skewed catalogue whose cardinality exceeds the capacity of every sketch."""
    rng = random.Random(7)

    def generate_skewed_key(prefix):
        return f"{prefix}{int(1_000_000 ** rng.random())}"

    return write_catalogue(
        tmp_path_factory.mktemp("long_tail"),
        subject_resource=[
            (f"r{rng.randrange(80_000)}", generate_skewed_key("k"))
            for _ in range(150_000)
        ],
        individual_resource=[
            (generate_skewed_key("r"), f"i{rng.randrange(90_000)}")
            for _ in range(150_000)
        ],
    )


@pytest.fixture(params=["sample_dir", "messy_dir", "long_tail_dir"])
def data_dir(request, settings):
    # Use many partitions to exercise sketch merging.
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    return request.getfixturevalue(request.param)


def test_keyword_reach_is_within_five_percent(spark, data_dir):
    query = """
        SELECT keyword, count(DISTINCT uuid_individual) AS people
        FROM subject_resource JOIN individual_resource USING (uuid_resource)
        WHERE keyword <> '' AND uuid_resource <> '' AND uuid_individual <> ''
        GROUP BY keyword
    """
    exact_counts = {row["keyword"]: row["people"] for row in run_sql(data_dir, query)}
    estimates = approx_keyword_reach(spark, data_dir).collect()
    assert sorted(row.keyword for row in estimates) == sorted(exact_counts)
    assert all(
        abs(estimate - exact_counts[keyword]) <= max(2, 0.05 * exact_counts[keyword])
        for keyword, estimate in estimates
    )


def test_includes_frequent_keywords_and_excludes_rare_ones(spark, data_dir):
    exact_counts = Counter(
        row["keyword"]
        for row in run_sql(data_dir, "FROM subject_resource WHERE keyword <> ''")
    )
    error_bound = exact_counts.total() / 1000
    estimates = dict(approx_frequent_keywords(spark, data_dir).collect())
    assert {
        keyword for keyword, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimates)
    assert all(
        exact_counts[keyword] >= error_bound >= abs(estimate - exact_counts[keyword])
        for keyword, estimate in estimates.items()
    )


def test_fanout_quantiles_are_within_rank_error_bound(spark, data_dir):
    fanouts = defaultdict(Counter)
    for link in run_reference_query(data_dir, "link_rows"):
        if link["link_table"] in RESOURCE_LINK_TABLES:
            fanouts[link["link_table"]][link["cells"][0]] += 1
    estimates = approx_fanout_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (table, p) for table in sorted(fanouts) for p in (500, 900, 990, 999)
    ]
    for table, permille, fanout, count in estimates:
        sorted_fanouts = sorted(fanouts[table].values())
        min_rank = math.floor((permille - 0.5) * count / 1000)
        max_rank = math.ceil((permille + 0.5) * count / 1000)
        assert count == len(sorted_fanouts)
        assert fanout in sorted_fanouts[max(min_rank, 1) - 1 : max_rank]
