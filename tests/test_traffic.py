"""Test that long strings and fanned-out rows are not shuffled. All test data is synthetic."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter
from linkloom.queries.analysis import (
    contributor_pairs,
    match_individuals,
    resource_topics,
    suggest_pathways,
)
from linkloom.queries.documents import facet_counts
from linkloom.sinks.keyed import KeyedTable
from tests.support.catalogues import write_catalogue
from tests.support.compare import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_tuples,
)
from tests.support.traffic import generate_incompressible_text, measure_shuffle_bytes

BODY_LENGTH = 5_000


@pytest.fixture
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def wordy_dir(tmp_path):
    """Write a catalogue of 60 resources, each with a long ID and the 40 words of one of 12 subjects."""
    resource_ids = [generate_incompressible_text(i, BODY_LENGTH) for i in range(60)]
    return write_catalogue(
        tmp_path / "wordy",
        resource=[
            (key, " ".join(f"s{i % 12}w{word}" for word in range(40)))
            for i, key in enumerate(resource_ids)
        ],
        pathway=[(f"p{subject}",) for subject in range(12)],
        resource_pathway=[(key, f"p{i % 12}") for i, key in enumerate(resource_ids)],
    )


def test_topics_do_not_shuffle_resource_id_per_token(spark, no_broadcasts, wordy_dir):
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: resource_topics(spark, wordy_dir).collect()
    )
    assert len({row.uuid_rda for row in rows if row.topic}) == 60
    assert shuffle_bytes < 6 * 60 * BODY_LENGTH


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def test_pathway_scoring_limits_rows_per_task(spark, monkeypatch, wordy_dir):
    monkeypatch.setattr("linkloom.operators.spreading.ROWS_PER_TASK", 20)
    suggestions_df = suggest_pathways(spark, wordy_dir).select(
        "uuid_rda", "suggested_pathway"
    )
    plan = get_final_plan(suggestions_df)
    num_partitions = max(60 * 12 // 20, spark.sparkContext.defaultParallelism)
    assert re.search(
        rf"Exchange hashpartitioning\(resource#\d+L, {num_partitions}\), REPARTITION_BY_NUM",
        plan,
    )
    assert not re.search(r"Exchange hashpartitioning\(resource#\d+L, code", plan)
    assert dict(suggestions_df.collect()) == {
        generate_incompressible_text(i, BODY_LENGTH): f"p{i % 12}" for i in range(60)
    }


def test_rewrite_replaces_matching_rows_across_file_splits(
    spark, settings, no_broadcasts, tmp_path
):
    settings({"parquet.block.size": 50_000, "spark.sql.files.maxPartitionBytes": "30k"})
    table = KeyedTable(spark, str(tmp_path / "a b%"), ["k"], buckets=1)
    table.replace(spark.range(80_000).selectExpr("id DIV 2 AS k", "0 AS v"))
    table.rewrite(spark.range(0, 40_000, 3).selectExpr("id AS k", "1 AS v"), [0])
    expected = [
        row
        for key in range(40_000)
        for row in ([(key, 0)] * 2 if key % 3 else [(key, 1)])
    ]
    assert collect_sorted_tuples(table.read()) == expected


def test_matching_same_name_individuals_limits_shuffle_size(
    spark, no_broadcasts, tmp_path
):
    individuals = [(f"i{i}", f"Ana Fam{i // 2}", f"C{i}") for i in range(4000)]
    links = [(f"r{key}", key) for key, *_ in individuals]
    links += [
        (f"large {duplicate_id}", key)
        for duplicate_id in "ab"
        for key in (duplicate_id, *(f"colleague {i}" for i in range(100)))
    ]
    individuals += [("a", "Ivo Brun"), ("b", "Brun, Ivo")]
    data_dir = write_catalogue(
        tmp_path, individual=individuals, individual_resource=links
    )
    matches, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_tuples(
            match_individuals(spark, data_dir).drop("fullname")
        ),
    )
    assert matches == [("a", "a", 2, 4.0), ("b", "a", 2, 4.0)]
    assert shuffle_bytes < 3000 * len(individuals)


def test_facets_are_repartitioned_between_individual_join_and_aggregation(
    spark, no_broadcasts, messy_dir
):
    counts_df = facet_counts(spark, messy_dir)
    plan_nodes = re.findall(
        r"HashAggregate|REPARTITION|SortMergeJoin \[cast\(uuid_individual",
        get_final_plan(counts_df),
    )
    assert [
        parent
        for parent, node in zip(plan_nodes, plan_nodes[1:])
        if node.startswith("SortMergeJoin")
    ] == ["REPARTITION"]
    assert_same_rows(counts_df, run_reference_query(messy_dir, "facet_counts"))


def test_pairs_compute_contributor_counts_per_resource_once(
    spark, monkeypatch, no_broadcasts, messy_dir
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_final_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    pairs_df = contributor_pairs(spark, messy_dir)
    combined_plans = "".join([*plans, get_final_plan(pairs_df)])
    assert (
        len(re.findall(r"keys=\[group#\w+\], functions=\[count", combined_plans)) <= 2
    ), "once by links, once by holders"
    assert combined_plans.count("FileScan") <= 9
    assert_same_rows(pairs_df, run_reference_query(messy_dir, "contributor_pairs"))
