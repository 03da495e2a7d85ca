"""Tests that sequence packing places every token exactly once in a near-minimal number of sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkloom.llm import queries
from linkloom.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from linkloom.llm.segments import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_path(queries.TOKENIZER_FILE)


def reference_chunks(tokenizer_file, texts: dict, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    chunks = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def sequence_lengths(rows) -> list[int]:
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_query_packs_all_chunks_near_optimally(
    spark, sample_dir, sample_texts, tokenizer_file
):
    rows = queries.sequence_packing(spark, sample_dir).collect()
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in reference_chunks(tokenizer_file, sample_texts, 1024)
    ]
    assert sorted(row[:5] for row in rows) == expected
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 1024
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 1024)


def test_sequences_preserve_token_ids_of_edge_case_texts(spark, tokenizer_file):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_prose(0, 50_000),
        *(generate_prose(n, n) for n in range(1, 60)),
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(make_documents_df(spark, texts), tokenizer_file, 64),
        pools=3,
        capacity=64,
    )
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == reference_chunks(
        tokenizer_file, dict(enumerate(texts)), 64
    )
    assert max(sequence_lengths(rows)) == 64
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )
        assert row.offset in sequences[row.sequence_id].offsets


def test_tokenization_matches_reference_for_all_unicode_letters_and_mixed_texts(
    spark, tokenizer_file
):
    rng = random.Random(0)
    alphabet = [*"   \n\t\r\x1c\x85\xa0\u2003'sdtaZé日1٣.![`@{🙂", "'ll", "aa"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(2000)]
    texts.append(
        "".join(
            f" a{letter}a" for letter in map(chr, range(0x110000)) if letter.isalpha()
        )
    )
    chunks_df = tokenize_and_chunk(make_documents_df(spark, texts, 1), tokenizer_file)
    assert sorted(chunks_df.collect()) == reference_chunks(
        tokenizer_file, dict(enumerate(texts)), 1024
    )


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_table(spark):
    documents_df = with_conflicting_columns(
        spark.createDataFrame([(None, None), (1, "hi"), (1, "hi")], SCHEMA).coalesce(1)
    )
    rows = queries.packing_layout(documents_df).collect()
    assert [(row.doc_id, row.length, row.offset) for row in rows] == [
        (1, 2, 0),
        (1, 2, 2),
        (None, 1, 4),
    ]
    assert queries.packing_layout(make_documents_df(spark, [], 1)).collect() == []


def test_null_id_chunks_spread_across_pools_with_order_independent_layout(spark):
    chunks = [
        (None, 0, 1, token_id.to_bytes(4, "little"), {"a": "b"})
        for token_id in range(128, 328)
    ]
    schema = (
        "doc_id long, piece int, length long, ids binary, extra map<string, string>"
    )
    layouts = [
        {
            bytes(row.ids): row[-2:]
            for row in pack_chunks(spark.createDataFrame(rows, schema), 4, 8).collect()
        }
        for rows in (chunks, chunks[::-1])
    ]
    assert layouts[0] == layouts[1]
    assert {sequence_id % 4 for sequence_id, _ in layouts[0].values()} == {0, 1, 2, 3}


def test_packer_selects_bin_that_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)
    gaps = []
    for length in sorted((rng.randint(1, 20) for _ in range(300)), reverse=True):
        costs = [
            sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]])
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        bin_index, offset = packer.place(length)
        if not costs:
            gaps.append(20)
        assert offset == 20 - gaps[bin_index]
        gaps[bin_index] -= length
        assert sum_of_squares(gaps) == min(costs, default=sum_of_squares(gaps))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_chunk(
            make_documents_df(spark, []), vocabulary_path("word_bpe_49k.json")
        )
