"""Tests for the quality rules and the weakly supervised classifier: exact counts and accuracy on held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.boosting import fit_boosted_trees
from linkloom.llm.quality_classifier import (
    classify_quality,
    filter_by_classifier,
    fit_quality_classifier,
)
from linkloom.llm.quality_rules import (
    apply_quality_rules,
    filter_by_rules,
    fit_quality_rules,
)
from linkloom.llm.weak_labels import BAD, GOOD, fit_label_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    words_of,
)

LABEL_SCHEMA = "doc_id long, quality int"
COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def fraction_matching(df, condition: str) -> float:
    return df.selectExpr(f"avg(int({condition}))").first()[0]


def test_rule_counts_match_brute_force(spark, sample_dir, sample_texts):
    rows = sorted(queries.quality_rules(spark, sample_dir).collect())
    assert [row[:7] for row in rows] == [
        (doc_id, *reference_counts(text))
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_rules_handle_edge_case_rows_and_missing_labels(spark):
    ngram = "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n \nx\n \n x\nx\r\n#<é>",
        "a " * 6,
        generate_prose(0, 200_000),
    ]
    texts += [
        f"{ngram} {generate_prose(1, 40)} {ngram}",
        f"{ngram} {generate_prose(1, 39)} {ngram}",
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (len(texts) - 1, texts[-1])]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(2)
    )
    rules = fit_quality_rules(
        documents_df, spark.createDataFrame([(None, 0), (3, None)], LABEL_SCHEMA)
    )
    actual = (
        apply_quality_rules(documents_df, rules)
        .select(*COUNTS, "kept", "fields")
        .collect()
    )
    assert actual == [
        (*(counts := reference_counts(text)), not counts[-1], "extra")
        for _, text in rows
    ]
    filtered_df = filter_by_rules(documents_df, rules)
    assert filtered_df.columns == documents_df.columns
    assert [row.kept for row in filtered_df.collect()] == ["extra"] * 3


def test_boosted_tree_accuracy_on_held_out_labels(spark, large_dir):
    documents_df, labels_df = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(
        documents_df, labels_df.filter("doc_id % 2 = 0"), max_rows=1000
    )
    held_out_df = apply_quality_rules(
        documents_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    assert fraction_matching(held_out_df, "(score >= 0.5) = (quality = 1)") > 0.98


def test_boosted_trees_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = np.sin(9 * features).sum(axis=1) + 3 * (features[:, 0] - features[:, 1])
    model = fit_boosted_trees(
        features, (signal > 0.5).astype(int), directions=[1, -1, 0]
    )
    for feature_index, expected_signs in enumerate([{1}, {-1}, {1, -1}]):
        sweep = np.repeat(features[:50], 200, axis=0)
        sweep[:, feature_index] = np.tile(np.linspace(-1, 2, 200), 50)
        deltas = np.diff(model.probability(sweep).reshape(50, 200))
        assert set(np.sign(deltas[np.abs(deltas) > 1e-12])) == expected_signs


def test_label_model_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(20_000) < 0.7, GOOD, BAD)
    accuracy = {
        GOOD: np.array([0.95, 0.9, 0.8, 0.6, 0.9]),
        BAD: np.array([0.9, 0.5, 0.8, 0.6, 0.7]),
    }
    is_correct = rng.random((len(true_labels), 5)) < np.array(
        [accuracy[label] for label in true_labels]
    )
    votes = np.where(is_correct, true_labels[:, None], -true_labels[:, None]) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for label in (GOOD, BAD):
        assert model.accuracy[label] == pytest.approx(accuracy[label], abs=0.03)


def test_classifier_accuracy_on_held_out_labels(spark, sample_dir):
    labelled_df = queries.quality_classifier(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert fraction_matching(labelled_df, "kept = (quality = 1)") > 0.97


def test_classifier_keeps_clean_documents_and_handles_edge_case_rows(spark):
    clean_texts = [generate_prose(seed, 15 + 5 * seed) for seed in range(100)] + [
        generate_prose(0, 200_000)
    ]
    rows = [
        *enumerate(clean_texts + EDGE_CASE_TEXTS),
        (None, clean_texts[0]),
        (1, clean_texts[1]),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(2)
    )
    classifier = fit_quality_classifier(documents_df, max_bytes=100_000)
    scored_rows = classify_quality(documents_df, classifier).collect()
    assert [(row.doc_id, row.text) for row in scored_rows] == rows
    assert all(row.kept for row in scored_rows if row.text in clean_texts)
    assert [(row.score, row.kept) for row in scored_rows if not words_of(row.text)] == [
        (0.0, False)
    ] * 3
    filtered_rows = filter_by_classifier(documents_df, classifier).collect()
    assert [(row.text, row.score) for row in filtered_rows] == [
        (row.text, "extra") for row in scored_rows if row.kept
    ]


def test_empty_tables(spark):
    documents_df = make_documents_df(spark, [], 1)
    rules = fit_quality_rules(documents_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert apply_quality_rules(documents_df, rules).collect() == []
    assert (
        classify_quality(documents_df, fit_quality_classifier(documents_df)).collect()
        == []
    )
