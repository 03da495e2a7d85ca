"""Tests for the ML curation queries, using held-out labels and known-answer cases. All names are fictional."""

import random
import shutil
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkloom.queries.analysis import (
    match_individuals,
    resource_topics,
    suggest_pathways,
)
from tests.support.catalogues import write_catalogue
from tests.support.compare import run_sql, collect_sorted_tuples


def read_resource_ids(data_dir):
    return sorted(
        {
            row["uuid_rda"]
            for row in run_sql(data_dir, "FROM resources WHERE uuid_rda <> ''")
        }
    )


def read_curated_pathways(data_dir):
    query = """
        SELECT uuid_resource, uuid_pathway FROM resource_links
        WHERE source_table = 'resource_pathway'
            AND uuid_pathway IN (SELECT uuid_pathway FROM vocabularies WHERE source_table = 'pathway')
    """
    labels = defaultdict(set)
    for row in run_sql(data_dir, query):
        labels[row["uuid_resource"]].add(row["uuid_pathway"])
    return labels


@pytest.fixture(scope="module")
def suggestions(spark, sample_dir):
    return collect_sorted_tuples(suggest_pathways(spark, sample_dir))


def test_suggestions_beat_majority_class_baseline_on_held_out_resources(
    sample_dir, suggestions
):
    labels = read_curated_pathways(sample_dir)
    assert [row[0] for row in suggestions] == read_resource_ids(sample_dir)
    for key, split, _, confidence in suggestions:
        assert split == (
            "unlabelled"
            if not labels[key]
            else "test" if key[-1] in "0123" else "train"
        )
        assert 0 <= confidence <= 1
    train_label_counts = Counter(
        label
        for key, split, *_ in suggestions
        if split == "train"
        for label in labels[key]
    )
    held_out = [
        (labels[key], prediction)
        for key, split, prediction, _ in suggestions
        if split == "test"
    ]
    accuracy = sum(
        prediction in true_labels for true_labels, prediction in held_out
    ) / len(held_out)
    baseline_accuracy = sum(
        train_label_counts.most_common(1)[0][0] in true_labels
        for true_labels, _ in held_out
    ) / len(held_out)
    assert accuracy > baseline_accuracy + 0.5


def test_held_out_labels_do_not_leak_into_suggestions(
    spark, sample_dir, suggestions, tmp_path
):
    for name in ("resources", "subject_resource", "vocabularies"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)
    held_out_ids = {key for key, split, *_ in suggestions if split == "test"}
    links = pq.read_table(f"{sample_dir}/resource_links.parquet")
    relabelled_links = [
        (
            link | {"uuid_pathway": suggestions[0][2]}
            if link["uuid_resource"] in held_out_ids
            else link
        )
        for link in links.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled_links, links.schema),
        tmp_path / "resource_links.parquet",
    )
    assert collect_sorted_tuples(suggest_pathways(spark, str(tmp_path))) == suggestions


def test_suggestions_use_all_rows_and_do_not_truncate_long_text(spark, tmp_path):
    data_dir = write_catalogue(
        tmp_path,
        resource=[
            *[("a", "stars"), ("b", "soil"), ("c", "stars"), ("silent",), ("", "soil")],
            *[
                ("x0", None),
                ("x0", "", "", "", "", "! " * 50_000 + "SOIL"),
                ("tagged",),
            ],
        ],
        subject_resource=[("tagged", "Soil"), ("unknown", "stars"), ("a", None)],
        pathway=[("sky",), ("earth",), ("sea",)],
        resource_pathway=[
            ("a", "sky"),
            ("c", "sky"),
            ("b", "earth"),
            ("x0", "sea"),
            ("silent", "no"),
            ("z", "sea"),
        ],
    )
    assert [
        row[:3] for row in collect_sorted_tuples(suggest_pathways(spark, data_dir))[3:]
    ] == [
        ("silent", "unlabelled", "sky"),
        ("tagged", "unlabelled", "earth"),
        ("x0", "test", "earth"),
    ]


@pytest.mark.parametrize(
    ("key", "wanted"), [("r0", ("test", None, None)), ("r9", ("train", "p", 1.0))]
)
def test_suggestions_with_minimal_or_no_training_data(spark, tmp_path, key, wanted):
    data_dir = write_catalogue(
        tmp_path, resource=[(key,)], pathway=[("p",)], resource_pathway=[(key, "p")]
    )
    assert collect_sorted_tuples(suggest_pathways(spark, data_dir)) == [(key, *wanted)]


def test_models_use_rare_words_and_unsegmented_text_with_large_vocabulary_and_many_pathways(
    spark, tmp_path
):
    filler_text = " ".join(f"w{i}" for i in range(70_000))
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E50)))
    resources = [(f"{i}x", f"zz{i}") for i in range(1001)] + [
        (f"f{copy_id}x", filler_text) for copy_id in "abc"
    ]
    resources += [
        ("cx", cjk_text),
        ("asks in Chinese", cjk_text[5:] + "了"),
        ("asks rarely", "zz777"),
    ]
    links = [(key, f"path {key}") for key, _ in resources if key.endswith("x")]
    pathways = [link[1:] for link in links]
    data_dir = write_catalogue(
        tmp_path, resource=resources, pathway=pathways, resource_pathway=links
    )
    predictions = {
        row.uuid_rda: row.suggested_pathway
        for row in suggest_pathways(spark, data_dir).collect()
    }
    assert (predictions["asks in Chinese"], predictions["asks rarely"]) == (
        "path cx",
        "path 777x",
    )
    topics = {
        row.uuid_rda: row.topic for row in resource_topics(spark, data_dir).collect()
    }
    assert topics["0x"] is None and topics["cx"] is not None
    assert (
        topics["asks in Chinese"]
        == topics["cx"]
        != topics["777x"]
        == topics["asks rarely"]
        != topics["0x"]
    )


def test_topics_align_with_curated_pathways(spark, sample_dir):
    rows = resource_topics(spark, sample_dir).collect()
    labels = read_curated_pathways(sample_dir)
    assert sorted(row.uuid_rda for row in rows) == read_resource_ids(sample_dir)
    topic_sizes = Counter(row.topic for row in rows)
    label_counts_by_topic = defaultdict(Counter)
    for row in rows:
        assert row.topic is None or (
            row.topic_resources == topic_sizes[row.topic] and row.topic_words
        )
        label_counts_by_topic[row.topic].update(labels[row.uuid_rda])
    majority_label_count = sum(
        max(counts.values(), default=0) for counts in label_counts_by_topic.values()
    )
    assert majority_label_count / sum(bool(labels[row.uuid_rda]) for row in rows) > 0.7


def test_topics_handle_edge_case_resources(spark, tmp_path):
    resources = [
        ("a", "stars sky"),
        ("b", "Sky, stars!"),
        ("c", "soil"),
        ("c", "soil"),
        ("d",),
        ("e", "lone"),
        (None,),
    ]
    data_dir = write_catalogue(
        tmp_path,
        resource=resources,
        subject_resource=[("d", "soil"), ("unknown", "lone")],
    )
    topic_words = {
        row.uuid_rda: row.topic_words
        for row in resource_topics(spark, data_dir).collect()
    }
    assert topic_words == {
        "a": ["sky", "stars"],
        "b": ["sky", "stars"],
        "c": ["soil"],
        "d": ["soil"],
        "e": None,
    }


def test_matches_individuals_on_name_and_supporting_evidence(spark, tmp_path):
    people = [
        *[
            ("a1", "Søren Tévik", "NO"),
            ("a2", "TEVIK, SOREN", "no"),
            ("a3", "S. Tevik (rev.)", "NO"),
        ],
        *[
            ("a1", "Søren Tévik", "NO"),
            ("namesake", "Soren Tevik", "BR"),
            ("", "Soren Tevik", "NO"),
        ],
        *[
            ("b1", "Mira D'Olun", "DE"),
            ("b2", "Mira K. Dolun", None),
            ("nameless", None, "DE"),
        ],
        *[
            ("c1", "Ana Pell", "US"),
            ("c2", "Ada Pell", "US"),
            ("either", "A. Pell", "US"),
        ],
        *[
            ("d1", "Ivo Brun", "FR"),
            ("d2", "Ivo Brun", "FR"),
            ("no evidence", "Ivo Brun", ""),
        ],
    ]
    contributors_by_resource = {
        "r1": "b1 x y z",
        "r2": "b2 x y z",
        "r3": "d1 p q",
        "r4": "d2 u v",
    }
    links = [
        (resource_id, person_id)
        for resource_id, contributors in contributors_by_resource.items()
        for person_id in contributors.split()
    ]
    matches_df = match_individuals(
        spark, write_catalogue(tmp_path, individual=people, individual_resource=links)
    )
    assert collect_sorted_tuples(
        matches_df.select("uuid_individual", "merge_into", "key_count")
    ) == [
        *[("a1", "a1", 3), ("a2", "a1", 3), ("a3", "a1", 3)],
        *[("b1", "b1", 2), ("b2", "b1", 2)],
    ]


def test_detects_injected_duplicates_with_high_precision_and_recall(spark, tmp_path):
    rng = random.Random(8)
    countries = [f"C{i}" for i in range(12)]
    people, keys_by_person = [], defaultdict(list)
    for person_id in range(600):
        given_name = rng.choice("ABCD") + rng.choice("xy")
        family_name = f"Fam{rng.randrange(150)}"
        country = rng.choice(countries)
        records = [(f"{person_id}", f"{given_name} {family_name}", country)]
        if person_id % 6 == 0:
            name_variant = rng.choice(
                [
                    f"{family_name}, {given_name}",
                    f"{given_name[0]}. {family_name}",
                    f"{given_name} {family_name}".upper(),
                ]
            )
            records.append(
                (f"{person_id}x", name_variant, rng.choice([country, country, ""]))
            )
        people += records
        keys_by_person[person_id] = [record[0] for record in records]
    links = []
    for resource_id in range(2000):
        group_offset = rng.randrange(50) * 12
        contributors = [
            rng.choice(keys_by_person[group_offset + member])
            for member in rng.sample(range(12), 3)
        ]
        links += [
            (f"r{resource_id}", key)
            for key in [*contributors, *["office"] * (resource_id % 2)]
        ]
    links += [("report", key) for key, *_ in people[::2]]

    matches_df = match_individuals(
        spark, write_catalogue(tmp_path, individual=people, individual_resource=links)
    )
    predicted_pairs = set(
        collect_sorted_tuples(
            matches_df.filter("uuid_individual != merge_into").select(
                "merge_into", "uuid_individual"
            )
        )
    )
    true_pairs = {tuple(pair) for pair in keys_by_person.values() if len(pair) == 2}
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs)
