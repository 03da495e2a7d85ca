"""Byte-level BPE encoding and decoding, using DuckDB queries inside each Spark partition.

A rank file lists base64-encoded tokens with their ranks, which are also their ids. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from linkloom.llm.arrays import (
    runs_to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    run_indices,
    positions_in_runs,
)
from linkloom.llm.frames import (
    map_batches,
    split_batches_by_size,
    struct_array,
    sanitize_text,
    with_fields,
)
from linkloom.llm.segments import TOKEN_ID, SegmentCache

# Pre-tokenization pattern that splits text into words for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each query iteration is linear in word length, so longer words use a heap to apply the same merge rule.
LONG_WORD_BYTES = 256
_ROWS_PER_QUERY = 1 << 18

# Each row holds one token of a word and the next token's id. Each iteration finds every word's leftmost
# lowest-rank pair, drops the pair's left row and assigns the merged id to its right row. A word with no
# mergeable pair is final.
CONTRACT_SQL = """
WITH RECURSIVE tokens(word, position, id, next_id, final) AS (
    SELECT word, position, id, next_id, false FROM single_bytes
    UNION ALL
    SELECT
        tokens.word,
        CASE WHEN tokens.position > best.position THEN tokens.position - 1 ELSE tokens.position END,
        CASE WHEN tokens.position = best.position + 1 THEN best.rank ELSE tokens.id END,
        CASE WHEN tokens.position = best.position - 1 THEN best.rank ELSE tokens.next_id END,
        best.word IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, (choice >> 32)::INTEGER AS rank, (choice & 4294967295)::INTEGER AS position
        FROM (
            SELECT word, min((rank::BIGINT << 32) | position) AS choice
            FROM tokens JOIN merges ON id = left_id AND next_id = right_id
            GROUP BY word
        )
    ) AS best ON tokens.word = best.word
    WHERE NOT tokens.final AND tokens.position IS DISTINCT FROM best.position
)
SELECT word, id FROM tokens WHERE final ORDER BY word, position
"""

DECODE_SQL = """
SELECT document, unhex(string_agg(digits, '' ORDER BY position)) AS bytes, count(*) AS n_known
FROM encoded JOIN vocabulary USING (id)
GROUP BY document
"""


def encode(documents: DataFrame, rank_file: str | Path) -> DataFrame:
    """Add ``ids``, the packed token ids of ``text``. There are no special tokens; null or empty text yields no ids."""
    ids = _with_codec(
        documents, rank_file, sanitize_text("text"), "binary", _Codec.encode
    )
    return documents.withColumn("ids", ids)


def decode(encoded: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` column. Null yields empty bytes; an unknown id raises an error.

    The output is binary because a sliced token sequence may end in the middle of a character.
    """
    decoded = _with_codec(
        encoded, rank_file, coalesce("ids", lit(b"")), "binary", _Codec.decode
    )
    return encoded.withColumn("decoded", decoded)


def round_trip(documents: DataFrame, rank_file: str | Path) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def encode_and_decode(codec: _Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return struct_array(ids=ids, decoded=codec.decode(ids))

    fields = _with_codec(
        documents,
        rank_file,
        sanitize_text("text"),
        "ids binary, decoded binary",
        encode_and_decode,
    )
    return with_fields(documents, fields)


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    lines = (
        line.split()
        for line in Path(rank_file).read_bytes().splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{rank_file} is not byte-level: some single bytes have no rank"
        )
    return ranks


def _with_codec(
    df: DataFrame,
    rank_file: str | Path,
    input_col: Column,
    return_type: str,
    func: Callable[..., pa.Array],
) -> Column:
    """Apply ``func`` to the partition's codec and each batch of ``input_col``. Only vocabulary tables are broadcast."""
    ranks = read_ranks(rank_file)
    vocabulary = pa.table(
        {"token": list(ranks), "id": pa.array(ranks.values(), pa.int32())}
    )
    merge_rules = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    merges = pa.table(
        list(np.array(merge_rules, np.int32).reshape(-1, 3).T),
        ["left_id", "right_id", "rank"],
    )
    broadcast_tables = df.sparkSession.sparkContext.broadcast((vocabulary, merges))

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as connection:
            codec = _Codec(connection, *broadcast_tables.value)
            for batch in batches:
                yield func(codec, batch)

    return map_batches(input_col, return_type, process_partition)


class _Codec:
    """A per-partition BPE codec, backed by an in-memory database with ``merges`` and ``vocabulary`` tables."""

    def __init__(self, connection, vocabulary: pa.Table, merges: pa.Table):
        self._connection = connection
        self._merges = merges
        self._ranks = dict(
            zip(*(column.to_numpy().tolist() for column in vocabulary.columns))
        )
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._cache = SegmentCache(self._encode_segments)
        connection.from_arrow(merges).create("merges")
        connection.from_arrow(vocabulary).project(
            "id::UINTEGER AS id, hex(token) AS digits"
        ).create("vocabulary")

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(packed_ids)
        if (offsets % TOKEN_ID.itemsize).any():
            raise ValueError("packed ids must have four bytes each")
        ids = data.view(TOKEN_ID)
        doc_indices = run_indices(np.diff(offsets) // TOKEN_ID.itemsize).astype(
            np.int32
        )
        tokens = pa.table(
            {
                "document": doc_indices,
                "position": np.arange(len(ids), dtype=np.int32),
                "id": ids,
            }
        )
        parts: list[list[bytes]] = [[] for _ in range(len(packed_ids))]
        for batch in tokens.to_batches(_ROWS_PER_QUERY):
            decoded = (
                self._connection.register("encoded", pa.table(batch))
                .execute(DECODE_SQL)
                .fetchall()
            )
            if sum(n_known for _, _, n_known in decoded) < len(batch):
                raise ValueError("some ids are not in the vocabulary")
            for doc_index, part, _ in decoded:
                parts[doc_index].append(part)
        return pa.array(map(b"".join, parts), pa.binary())

    def _encode_segments(self, segments: list[str]) -> pa.Array:
        matches = list(map(regex.compile(SPLIT_PATTERN).findall, segments))
        words = pa.array(
            [word for segment_words in matches for word in segment_words], pa.binary()
        ).dictionary_encode()
        ids, word_offsets = flat_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return runs_to_binary_array(
            ids, word_offsets[lengths_to_offsets(list(map(len, matches)))]
        )

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded, short_words = {}, []
        for word in words:
            if word in self._ranks:
                encoded[word] = self._ranks[word].to_bytes(TOKEN_ID.itemsize, "little")
            elif len(word) > LONG_WORD_BYTES:
                encoded[word] = self._contract_long(word)
            else:
                short_words.append(word)
        batches = map(
            self._contract,
            split_batches_by_size(pa.array(short_words, pa.binary()), _ROWS_PER_QUERY),
        )
        encoded.update(
            zip(
                short_words,
                (
                    ids
                    for batch in batches
                    for ids in batch.to_numpy(zero_copy_only=False)
                ),
            )
        )
        return pa.array([encoded[word] for word in words], pa.binary())

    def _contract(self, words: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(words)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        next_ids = np.roll(ids, -1)
        next_ids[offsets[1:] - 1] = -1
        columns = {
            "word": run_indices(lengths),
            "position": positions_in_runs(lengths),
            "id": ids,
            "next_id": next_ids,
        }
        single_bytes = pa.table(
            {name: values.astype(np.int32) for name, values in columns.items()}
        )
        tokens = (
            self._connection.register("single_bytes", single_bytes)
            .execute(CONTRACT_SQL)
            .fetchnumpy()
        )
        return runs_to_binary_array(
            tokens["id"].astype(TOKEN_ID),
            lengths_to_offsets(np.bincount(tokens["word"])),
        )

    @cached_property
    def _pair_ranks(self) -> dict[tuple[int, int], int]:
        left_ids, right_ids, ranks = (
            column.to_numpy().tolist() for column in self._merges.columns
        )
        return dict(zip(zip(left_ids, right_ids), ranks))

    def _contract_long(self, word: bytes) -> bytes:
        # Doubly linked list with a sentinel at each end. A token merged into its left neighbour becomes None.
        ids = [None, *self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(position: int) -> int | None:
            return self._pair_ranks.get((ids[position], ids[next_pos[position]]))

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = rank, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for affected_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(affected_pos)) is not None:
                    heapq.heappush(heap, (rank, affected_pos))
        return np.array(
            [token for token in ids if token is not None], TOKEN_ID
        ).tobytes()
