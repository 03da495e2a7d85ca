"""Tests for substring deduplication against a brute-force reference that tracks all previously seen n-grams."""

import hashlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.arrays import lengths_to_offsets
from linkloom.llm.countmin import CountMinSketch
from linkloom.llm.postings import encode_postings, decode_postings
from linkloom.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    words_of,
)


def reference_deduplicated_words(texts, window_size=20) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    doc_ids = sorted(sample_texts)
    expected = []
    for doc_id, kept_words in zip(
        doc_ids, reference_deduplicated_words(map(sample_texts.get, doc_ids))
    ):
        n_words = len(words_of(sample_texts[doc_id]))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(kept_words),
                hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, queries.substring_dedup(spark, sample_dir).collect()))
        == expected
    )


def test_handles_edge_case_texts_and_frequent_passage_across_small_blocks(spark):
    passage = generate_prose(0, 55)
    texts = [
        f"{generate_prose(seed, seed % 30)} {passage}\n{generate_prose(-seed, seed % 7)}"
        for seed in range(1, 60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\t\n ".join(words_of(passage)),
        "echo " * 500,
        generate_prose(99, 19),
        generate_prose(99, 19),
        generate_prose(99, 21),
    ]
    texts += [generate_prose(seed, 80) for seed in range(100, 130)]
    rows = (
        remove_repeated_passages(make_documents_df(spark, texts), block_bytes=2000)
        .orderBy("doc_id")
        .collect()
    )
    assert [words_of(row.text) for row in rows] == reference_deduplicated_words(texts)
    for row, text in zip(rows, texts):
        removed_positions = {
            i
            for start, length in row.removed_spans
            for i in range(start, start + length)
        }
        assert [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ] == words_of(row.text)
        assert (row.n_words, row.n_removed) == (
            len(words_of(text)),
            len(removed_positions),
        )
        assert removed_positions or row.text == (text or "")


def test_detects_duplicate_of_passage_at_end_of_long_text(spark):
    suffix = generate_prose(1, 30)
    texts = [
        f"{generate_prose(2, 300_000)} {suffix}",
        f"Fresh start.\n{suffix}\nFresh end.",
    ]
    rows = (
        remove_repeated_passages(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [texts[0], "Fresh start.\nFresh end."]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_prose(3, 25)
    documents_df = with_conflicting_columns(
        spark.createDataFrame([(None, text), (7, text), (7, text)], SCHEMA)
    )
    result_df = remove_repeated_passages(documents_df)
    assert result_df.columns == [*documents_df.columns, "n_removed", "removed_spans"]
    rows = result_df.orderBy("doc_id", "n_removed").collect()
    assert [(row.doc_id, row.n_words, row.n_removed) for row in rows] == [
        (None, 25, 25),
        (7, 25, 0),
        (7, 25, 25),
    ]
    assert {(row.block, row.result, row["a.b"]) for row in rows} == {("extra",) * 3}


def test_skewed_ids_keep_one_copy_of_passage_regardless_of_partitioning(spark):
    passage = generate_prose(4, 55)
    rows = [
        (doc_id, f"{seed} {passage} end{seed}")
        for seed, doc_id in enumerate([7, None, 9] * 20)
    ]
    documents_df = spark.createDataFrame(rows, SCHEMA)
    unchanged_rows = []
    for block_bytes in (1500, 1 << 20):
        deduplicated_rows = remove_repeated_passages(
            documents_df, block_bytes=block_bytes
        ).collect()
        assert sorted(row.n_removed for row in deduplicated_rows) == [0] + [55] * 59
        unchanged_rows += [row for row in deduplicated_rows if not row.n_removed]
    assert unchanged_rows[0] == unchanged_rows[1] and unchanged_rows[0].doc_id == 7


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_text_is_shuffled_once(spark, sample_dir):
    result_df = remove_repeated_passages(
        queries.read_table(spark, sample_dir, "documents")
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 1 << 63, 5000).astype(np.uint64) for _ in range(4)]
    blocks[3][:100] = blocks[0][:100]
    blocks[3][100:200] = blocks[3][200:300]
    count_min = CountMinSketch(depth=2, row_shards=3, shard_width=40_000)
    sketches = pa.concat_tables(
        count_min.sketch(block_id, hashes) for block_id, hashes in enumerate(blocks)
    )
    merged = pa.concat_tables(
        count_min.merge(sketches.filter(sketches["shard"].to_numpy() == shard))
        for shard in range(6)
    )
    maybe_repeated = count_min.maybe_repeated(
        blocks[3], merged.filter(merged["block"].to_numpy() == 3)
    )
    assert maybe_repeated[:300].all()
    assert maybe_repeated[300:].mean() < 0.04


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 1 << 50), min_size=1).map(sorted)))
def test_posting_lists_round_trip(posting_lists):
    values = np.array(
        [value for postings in posting_lists for value in postings], np.int64
    )
    encoded = encode_postings(values, lengths_to_offsets(list(map(len, posting_lists))))
    decoded, lengths = decode_postings(pa.chunked_array([encoded]))
    assert (decoded.tolist(), lengths.tolist()) == (
        values.tolist(),
        list(map(len, posting_lists)),
    )
