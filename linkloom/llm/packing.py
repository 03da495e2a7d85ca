"""Pack tokenised documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

import codecs
import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from linkloom.llm.arrays import (
    runs_to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    run_indices,
    positions_in_runs,
)
from linkloom.llm.frames import map_batches, struct_array, unpack_rows, sanitize_text
from linkloom.llm.segments import TOKEN_ID, SegmentCache

CAPACITY = 1024
EOS_TOKEN_ID = 2
DOCUMENTS_PER_POOL = 16_384

# Byte-level BPE maps each byte to its Latin-1 character, but non-printable ones to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id``, and split it into chunks only if it exceeds ``capacity``.

    Every chunk except a document's first is full. Each output row has ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset in the document), ``length`` and the binary-encoded ``ids``. A null or empty
    text yields only ``eos_token_id``, and special token strings are treated as plain text. Every input row
    produces its own chunks, even with a null or duplicate id. Other columns are ignored. The tokenizer must be
    plain byte-level BPE.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        _read_tokenizer(tokenizer_file)
    )

    def tokenize_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = SegmentCache(
            partial(_encode_segments, Tokenizer.from_str(tokenizer_json.value))
        )
        for texts in batches:
            yield _chunk_tokens(cache.encode(texts), capacity, eos_token_id)

    chunks = map_batches(
        sanitize_text("text"),
        "array<struct<piece: int, start: long, length: long, ids: binary>>",
        tokenize_partition,
    )
    return documents.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def pack_chunks(chunks: DataFrame, pools: int, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Chunks are hash-partitioned on all columns into ``pools`` that are packed in parallel (see
    ``estimate_pool_count``), so chunks with the same id or a null id are spread out too. Each pool is processed
    by descending ``length``, then by id, chunk index and row hash, so task retries are deterministic. All columns
    are shuffled: drop ``ids`` first if only the layout is needed.
    """
    # Cast to string because Spark can't hash map columns.
    row_hash = xxhash64(col("row").cast("string"))
    rows = chunks.select("length", struct("*").alias("row")).withColumn(
        "pool", pmod(row_hash, lit(pools))
    )
    ordered = rows.repartition(4 * pools, "pool").sortWithinPartitions(
        "pool", desc("length"), "row.doc_id", "row.piece", row_hash
    )
    schema = StructType([rows.schema["row"]]).add(
        "result", StructType.fromDDL("sequence_id long, offset long")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, packer = None, None
        for batch in batches:
            placements = []
            for pool, length in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool != current_pool:
                    current_pool = pool
                    packer = SumOfSquaresPacker(capacity)
                sequence, offset = packer.place(length)
                placements.append((sequence * pools + pool, offset))
            sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                [batch["row"], struct_array(sequence_id=sequence_ids, offset=offsets)],
                schema.names,
            )

    return unpack_rows(ordered.mapInArrow(pack_partition, schema))


def estimate_pool_count(documents: DataFrame) -> int:
    """Return a pool count that keeps tasks short, with pools large enough to amortise their last, underfilled sequences."""
    return max(1, math.ceil(documents.count() / DOCUMENTS_PER_POOL))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and the start ``offsets`` of its documents."""
    parts = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return parts.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


class SumOfSquaresPacker:
    """Bin packer that groups open bins by gap (remaining capacity) and minimises the sum of squared group sizes.

    This keeps gaps of all sizes available, so later items can find an exact fit. Full bins are excluded, and
    ties go to the smaller gap. A new bin is opened only if no open bin has room; otherwise the heuristic would
    open bins just to balance gap sizes that no item will ever fill.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a sequence of {self._capacity}"
            )
        gaps = self._counts[length:].nonzero()[0] + length
        if len(gaps):
            new_gaps = gaps - length
            cost_deltas = (1 - 2 * self._counts[gaps]) + (new_gaps > 0) * (
                1 + 2 * self._counts[new_gaps]
            )
            gap = int(gaps[cost_deltas.argmin()])
            bin_id = self._bins[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, bin_id = self._capacity, self.opened
            self.opened += 1
        if gap > length:
            self._bins[gap - length].append(bin_id)
            self._counts[gap - length] += 1
        return bin_id, self._capacity - gap


def _read_tokenizer(path: str | Path) -> str:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_at_spaces = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if not splits_at_spaces or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    if tokenizer.truncation or tokenizer.padding:
        raise ValueError(f"{path} truncates or pads")
    return tokenizer_json


def _encode_segments(tokenizer: Tokenizer, segments: list[str]) -> pa.Array:
    """Encode segments with only the pre-tokenizer and model. The offsets and masks of ``encode`` would double the cost."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    ids, offsets = [], [0]
    for segment in segments:
        # An alphabetic segment with an optional leading space is a single word, so skip pre-tokenisation.
        if segment.removeprefix(" ").isalpha():
            ids += [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(segment.encode(), "strict", _BYTE_TO_UNICODE)[
                        0
                    ]
                )
            ]
        else:
            ids += [
                token.id
                for word, _ in pre_tokenize(segment)
                for token in tokenize(word)
            ]
        offsets.append(len(ids))
    return runs_to_binary_array(np.array(ids, TOKEN_ID), np.array(offsets))


def _chunk_tokens(encoded: pa.Array, capacity: int, eos_token_id: int) -> pa.Array:
    data, offsets = flat_bytes(encoded)
    offsets //= TOKEN_ID.itemsize
    ids = np.insert(data.view(TOKEN_ID), offsets[1:], eos_token_id)
    n_full_chunks, remainders = np.divmod(np.diff(offsets), capacity)
    chunk_counts = n_full_chunks + 1
    chunk_indices = positions_in_runs(chunk_counts)
    first_lengths = (remainders + 1)[run_indices(chunk_counts)]
    lengths = np.where(chunk_indices == 0, first_lengths, capacity)
    chunks = struct_array(
        piece=chunk_indices.astype(np.int32),
        start=first_lengths + chunk_indices * capacity - lengths,
        length=lengths,
        ids=runs_to_binary_array(ids, lengths_to_offsets(lengths)),
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(chunk_counts), chunks)
