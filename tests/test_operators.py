"""Test the generic operators against brute-force implementations."""

import random

import pytest

from linkloom.operators import paging
from linkloom.operators.joins import attach, hot_keys, skew_aware_join
from tests.support.compare import collect_sorted_tuples

EDGE_SCHEMA = "source bigint, target bigint"


def test_salted_join_matches_unsalted_join(spark):
    base_df = spark.range(300, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS k", "id % 2 AS x"
    )
    count_dfs = [
        base_df.filter(f"x = {x}").groupBy("k").count().toDF("k", f"n{x}")
        for x in (0, 1)
    ]
    salts = hot_keys(base_df, "k", rows_per_salt=30)
    assert salts == {"hot": 4}
    assert collect_sorted_tuples(
        attach(base_df, count_dfs, "k", salts)
    ) == collect_sorted_tuples(attach(base_df, count_dfs, "k"))


@pytest.mark.parametrize(
    ("count", "wanted"),
    [(0, (0, 0, 0)), (1, (1, 1, 1)), (40, (40, 2, 20)), (41, (41, 3, 1))],
)
def test_count_pages(spark, count, wanted):
    assert collect_sorted_tuples(paging.count_pages(spark.range(count))) == [wanted]


def test_pages_cover_all_rows_in_order(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(1500, numPartitions=6).selectExpr(
        "if(id % 3 = 0, '5', string(id * 7 % 400)) AS k"
    )
    numbered_rows = list(enumerate(sorted(row.k for row in df.collect()), start=1))
    assert collect_sorted_tuples(paging.assign_pages(df, ["k"], 7)) == [
        (row_number, -(-row_number // 7), k) for row_number, k in numbered_rows
    ]
    for page in (1, 100, 200, 215, 216):
        assert (
            collect_sorted_tuples(paging.read_page(df, ["k"], page, 7))
            == numbered_rows[7 * (page - 1) : 7 * page]
        )
    with pytest.raises(ValueError, match="page"):
        paging.read_page(df, ["k"], 0)


@pytest.fixture(scope="module")
def links():
    rng = random.Random(3)
    group_sizes = [60, 45, 45, 30, *rng.choices(range(1, 9), k=200)]
    return {
        (f"g{group}", f"m{member}")
        for group, size in enumerate(group_sizes)
        for member in rng.sample(range(60), size)
    }
