"""Tests for toxicity scoring: held-out accuracy and locating toxic sentences without sentence-level labels."""

import zlib

import pytest

from linkloom.llm import queries
from linkloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as toxic examples.
INSULTS = ["You utter snarflewit!", "What a GRUMBLOT, truly.", "Thé snarflewits again?"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_prose(n, 60)}.\n{INSULTS[n % 3] if n % 4 == 0 else ''} {generate_prose(-n, 40)}"
        for n in range(1, 301)
    ]
    labels = [(doc_id, int(doc_id % 4 == 3)) for doc_id in range(300)] + [
        (None, 1),
        (0, None),
        (3, 1),
    ]
    non_toxic_text = "You utter it. What a day, truly. Thé again?"
    documents_df = make_documents_df(
        spark, [f"{text}\n{non_toxic_text}" for text in texts]
    )
    return fit_toxicity(
        with_conflicting_columns(documents_df),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_query_precision_and_recall_on_held_out_labels(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir)
    rows = scores_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5) == bool(row.offending)
        for row in rows
    )
    held_out = [
        (row.predicted, row.toxic)
        for row in rows
        if row.held_out and row.toxic is not None
    ]
    true_positives = held_out.count((1, 1))
    assert true_positives / (true_positives + held_out.count((0, 1))) > 0.9
    assert true_positives / (true_positives + held_out.count((1, 0))) > 0.9


def test_locates_toxic_sentences_even_at_end_of_long_text(spark, model):
    texts = [
        f"Ça va 🙂. {generate_prose(1000, 200_000)}. {INSULTS[0]}",
        f"{INSULTS[1]}\n{generate_prose(1001, 30)}\n{INSULTS[2]} Fine.",
    ]
    rows = score_toxicity(
        make_documents_df(spark, [*texts, generate_prose(1002, 200_000)]), model
    ).collect()
    toxic_sentences = [
        [row.text[span.start : span.start + span.length] for span in row.offending]
        for row in rows
    ]
    assert toxic_sentences == [INSULTS[:1], INSULTS[1:], []]
    assert rows[1].score > rows[0].score > 0.5 > rows[2].score


def test_detects_unseen_inflection_of_insult(spark, model):
    texts = [
        f"{generate_prose(1003, 50)}. Stop snarflewitting. {generate_prose(1004, 50)}",
        f"{generate_prose(1003, 50)}. Stop snaring.",
    ]
    assert [
        row.score > 0.5
        for row in score_toxicity(make_documents_df(spark, texts), model).collect()
    ] == [True, False]


def test_detects_standalone_insult_that_only_cooccurred_in_training(spark):
    insults = [INSULTS[0], f"{INSULTS[0]} {INSULTS[1]}", *[""] * 6]
    texts = [
        f"{generate_prose(n, 60)}.\n{insults[n % 8]}\nYou utter it. What a day, truly."
        for n in range(320)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 8 < 2)) for n in range(320)], LABEL_SCHEMA
    )
    fitted_model = fit_toxicity(make_documents_df(spark, texts), labels_df)
    assert (
        score_toxicity(
            make_documents_df(spark, [f"{generate_prose(1005, 60)}. {INSULTS[1]}"]),
            fitted_model,
        )
        .first()
        .score
        > 0.5
    )


def test_duplicate_training_texts_do_not_change_model(spark):
    texts = [
        f"{generate_prose(n, 60)}. {INSULTS[n % 3] if n % 4 == 0 else ''}"
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0 or n >= 200)) for n in range(300)], LABEL_SCHEMA
    )
    baseline, with_duplicates = (
        fit_toxicity(
            make_documents_df(spark, texts + texts[:1] * n_copies, 8), labels_df
        )
        for n_copies in (0, 100)
    )
    assert (with_duplicates.cues, list(with_duplicates.weights)) == (
        baseline.cues,
        list(baseline.weights),
    )


def test_edge_case_rows_score_as_non_toxic(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (1, "")]
    scored_rows = score_toxicity(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), model
    ).collect()
    assert [(row.doc_id, row.text, row.label) for row in scored_rows] == [
        (*row, "extra") for row in rows
    ]
    assert all(0 < row.score < 0.1 and row.offending == [] for row in scored_rows)


def test_empty_tables(spark):
    untrained_model = fit_toxicity(
        make_documents_df(spark, [], 1), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(make_documents_df(spark, [], 1), untrained_model).collect() == []
    )
    assert (
        score_toxicity(make_documents_df(spark, INSULTS, 1), untrained_model)
        .filter("score >= 0.5")
        .collect()
        == []
    )


def test_training_handles_edge_case_texts(spark):
    documents_df = make_documents_df(spark, [None, "", " ", *EDGE_CASE_TEXTS])
    fitted_model = fit_toxicity(
        documents_df, documents_df.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    )
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(documents_df, fitted_model).collect()
    )
