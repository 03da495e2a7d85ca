"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException

from linkloom.llm import bpe, queries
from linkloom.llm.segments import SegmentCache, unpack_token_ids, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rank_file():
    return vocabulary_path(queries.RANK_FILE)


def make_tiktoken_encoder(rank_file):
    ranks = bpe.read_ranks(rank_file)
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_query_matches_tiktoken(spark, sample_dir, sample_texts, rank_file):
    encoder = make_tiktoken_encoder(rank_file)
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(encoder.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, queries.bpe_round_trip(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    rank_file = vocabulary_path(name)
    alphabet = [*"   \n\t\r\x1c\x85\xa0\u2003'sdtaeé日1٣.!🙂", "'ll", "aa"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 255,
        "a" * 100_001,
        " " * 999,
        "".join(rng.choices("abcdefghij", k=5000)),
    ]
    texts.append(generate_prose(0, 150_000))
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, texts), rank_file), rank_file
    )
    rows = sorted(
        decoded_df.select(
            "doc_id", unpack_token_ids("ids").alias("ids"), "decoded"
        ).collect()
    )
    assert [row.ids for row in rows] == make_tiktoken_encoder(
        rank_file
    ).encode_ordinary_batch([t or "" for t in texts])
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, rank_file):
    documents_df = with_conflicting_columns(
        spark.createDataFrame([(None, None), (1, "hi"), (1, "hi")], SCHEMA).coalesce(1)
    )
    rows = bpe.round_trip(documents_df, rank_file).collect()
    assert [(row.doc_id, len(row.ids), row.decoded, row.fields) for row in rows] == [
        (None, 0, b"", "extra"),
        *[(1, 4, b"hi", "extra")] * 2,
    ]
    assert (
        bpe.round_trip(documents_df.filter("text IS NULL"), rank_file).first().ids
        == b""
    )
    assert bpe.round_trip(make_documents_df(spark, [], 1), rank_file).collect() == []


def test_decode_raises_on_unknown_token_id(spark, rank_file):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(spark.sql("SELECT X'FFFFFF00' AS ids"), rank_file).collect()


def test_segment_cache_resets_when_full():
    cache = SegmentCache(
        lambda segments: pa.array([segment.upper().encode() for segment in segments]),
        limit=1,
    )
    for text in ("a b a", "b c"):
        assert cache.encode(pa.array([text, ""])).to_pylist() == [
            text.upper().encode(),
            b"",
        ]
