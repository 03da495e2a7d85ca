"""Test physical plan properties that affect performance on a large cluster."""

import random
import re
from functools import partial

import pytest
from linkloom.operators.joins import hot_keys
from linkloom.plans.documents import get_documents_by_id
from linkloom.plans.relations import LISTS
from linkloom.plans.search import DocumentFilter, find_matching_resources
from linkloom.queries.analysis import contributor_pairs
from linkloom.queries.documents import nest_rights, resource_documents
from linkloom.sources.catalogue import Catalogue
from tests.support.catalogues import write_catalogue
from tests.support.compare import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_tuples,
)


@pytest.fixture
def plan_of(settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    return (
        lambda df: df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )


def get_scanned_data_sets(plan):
    return sorted(re.findall(r"FileScan parquet .*?/(\w+)\.parquet", plan))


def test_nest_rights_pushes_down_filter_and_prunes_columns(spark, messy_dir, plan_of):
    plan = plan_of(nest_rights(spark, messy_dir))
    assert "EqualTo(source_table,resource_rights)" in plan
    assert "uuid_pathway" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_view_scans_resource_links_once_and_prunes_unselected_lists(
    spark, messy_dir, plan_of
):
    documents_df = resource_documents(spark, messy_dir)
    assert get_scanned_data_sets(plan_of(documents_df)).count("resource_links") == 1
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition", plan_of(documents_df)
    )
    assert get_scanned_data_sets(plan_of(documents_df.drop(*LISTS))) == ["resources"]
    assert "individual_resource" not in get_scanned_data_sets(
        plan_of(documents_df.select("title", "keywords", "rights"))
    )


def test_id_filter_is_pushed_down_to_all_resource_link_tables(
    spark, messy_dir, plan_of
):
    plan = plan_of(
        resource_documents(spark, messy_dir).filter("pmod(xxhash64(uuid_rda), 8) = 0")
    )
    filtered_scans = "\n".join(re.findall(r"Filter .*xxhash64.*\n(.*FileScan.*)", plan))
    assert get_scanned_data_sets(filtered_scans) == [
        *["individual_resource"] * 2,
        "resource_links",
        "resources",
        "subject_resource",
    ]


def test_search_predicates_are_pushed_down_to_parquet(spark, messy_dir, plan_of):
    plan = plan_of(
        find_matching_resources(Catalogue(spark, messy_dir), DocumentFilter())
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", plan))
    for condition in (
        "EqualTo(keyword,open data)",
        "EqualTo(status,confirmed)",
        "In(country, ",
    ):
        assert condition in pushed_filters


def test_get_documents_by_id_matches_reference_view(spark, messy_dir):
    expected = [
        row
        for row in run_reference_query(messy_dir, "resource_documents")
        if row["uuid_rda"] in ("r1", "")
    ]
    assert_same_rows(
        get_documents_by_id(Catalogue(spark, messy_dir), ["r1", "", "absent"]), expected
    )


def test_aqe_splits_skewed_joins_on_individual_id(spark, settings, plan_of, tmp_path):
    rng = random.Random(9)
    individuals = [(f"i{i}", "name") for i in range(500)]
    links = [
        (f"r{rng.random()}", rng.choice(individuals)[0] if i % 3 else "i0")
        for i in range(30_000)
    ]
    data_dir = write_catalogue(
        tmp_path,
        resource=[links[0][:1]],
        individual=individuals,
        individual_institution=[(key, "n1") for key, _ in individuals],
        institutions=[("n1", "Uni A")],
        individual_resource=links,
    )
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    documents_df = resource_documents(spark, data_dir)
    documents_df.collect()
    assert (
        plan_of(documents_df).count("SortMergeJoin(skew=true) [cast(uuid_individual")
        == 2
    )


def test_salting_does_not_change_documents(spark, messy_dir, plan_of, monkeypatch):
    monkeypatch.setattr(
        "linkloom.plans.documents.hot_keys", partial(hot_keys, rows_per_salt=1)
    )
    documents_df = resource_documents(spark, messy_dir)
    assert "_salt" in plan_of(documents_df)
    assert_same_rows(documents_df, run_reference_query(messy_dir, "resource_documents"))


def test_oversized_resource_is_counted_without_enumerating_its_pairs(spark, tmp_path):
    # Enumerating this resource's 20 billion contributor pairs would take too long for a test.
    links = [("giant", f"i{i}") for i in range(200_000)]
    links += [("small", "i1"), ("small", "i2"), ("small", "outsider")]
    pairs_df = contributor_pairs(
        spark, write_catalogue(tmp_path, individual_resource=links)
    )
    assert collect_sorted_tuples(pairs_df) == [("i1", "i2", 2, 1.0)]


@pytest.mark.parametrize(
    ("at_least", "wanted"),
    [
        (1, [("i1", "i2", 2, 0.5), ("i1", "i3", 1, 0.25), ("i2", "i3", 1, 0.5)]),
        (2, [("i1", "i2", 2, 0.5)]),
        (3, []),
    ],
)
def test_pairs_ignore_empty_keys_and_duplicates_but_count_single_contributor_resources(
    spark, tmp_path, at_least, wanted
):
    links = [
        (resource, individual)
        for resource in ("r1", "r2", "", None)
        for individual in ("i1", "i2", "", None)
    ] * 2
    links += [
        ("r1", "i3"),
        ("alone", "i1"),
        ("with nobody", "i1"),
        ("with nobody", None),
    ]
    pairs_df = contributor_pairs(
        spark, write_catalogue(tmp_path, individual_resource=links), at_least
    )
    assert collect_sorted_tuples(pairs_df) == wanted
