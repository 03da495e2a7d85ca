"""Remove passages that already occurred earlier in the corpus, using a count-min sketch as a prefilter.

The documents are shuffled once into blocks of bounded size, and three passes reuse the shuffle output:

1. Each block builds a sketch of its windows, and the sketches are merged.
2. Only windows that the sketch estimates as repeated are grouped, by a 128-bit digest of their words. A block
   emits only its first occurrence of a window, so a passage on a third of all pages costs one entry per block.
3. Each block removes the words covered by windows confirmed as duplicates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from linkloom.llm.arrays import (
    runs_to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    run_indices,
    sum_runs,
)
from linkloom.llm.countmin import LOOKUP_RESULT_SCHEMA, SKETCH_SCHEMA, CountMinSketch
from linkloom.llm.frames import struct_array, unpack_rows, sanitize_text
from linkloom.llm.postings import find_key_runs, encode_postings, decode_postings
from linkloom.llm.words import TokenizedBatch, find_word_boundaries

WINDOW_WORDS = 20
BLOCK_BYTES = 3 << 20
SKETCH_DEPTH = 2

_MAX_ID = (1 << 63) - 1
_TIEBREAK_BITS = 32
_DIGEST_DTYPE = np.dtype("V16")
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_CANDIDATE_SCHEMA = (
    "bucket long, block long, starts binary, digests binary, ids array<long>"
)
_RESULT_TYPE = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    depth: int = SKETCH_DEPTH,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also starts earlier in the input.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. Ties on id are broken by a
    hash of the text, so one of a set of duplicate rows keeps its words. Whitespace between words is ignored when
    matching and preserved around the remaining words. A null text becomes ''.

    Returns every row, with the original word count ``n_words``, ``n_removed``, and ``removed_spans``: the
    zero-based ``start`` and the ``length`` of each removed span, in words.
    """
    return unpack_rows(_deduplicate_passages(documents, window, block_bytes, depth))


def drop_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate passages like ``remove_repeated_passages``, but return only the input columns."""
    deduplicated = _deduplicate_passages(documents, window, BLOCK_BYTES, SKETCH_DEPTH)
    return unpack_rows(deduplicated.withColumn("result", struct("result.text")))


def _deduplicate_passages(
    documents: DataFrame, window: int, block_bytes: int, depth: int
) -> DataFrame:
    """Return each input ``row`` with its text cleared, along with its deduplication ``result``."""
    spark = documents.sparkSession
    # Add a fixed per-row overhead so that empty texts are also spread across blocks.
    total_bytes = (
        documents.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0]
        or 1
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    # Each sketch row has one counter per byte of text, or about six per window.
    processor = _BlockProcessor(
        window,
        CountMinSketch(depth, n_blocks, math.ceil(total_bytes / n_blocks)),
        n_blocks,
    )

    rows = documents.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        sanitize_text("text").alias("text"),
        struct("*").withField("text", lit("")).alias("row"),
        shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _TIEBREAK_BITS).alias(
            "tie"
        ),
    )
    # Blocks are ranges of the tiebreak hash, so rows with the same id (or a null id) are spread across all
    # blocks and can be ordered by block id.
    rows = rows.withColumn("block", shiftright(col("tie") * n_blocks, _TIEBREAK_BITS))
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_blocks // 32
    )

    def group_evenly(df: DataFrame, key: str) -> GroupedData:
        # The groups are few and equally sized, so assign them round-robin: hash partitioning would cause skew.
        return (
            df.withColumn("group", col(key).cast("int"))
            .repartitionById(n_partitions, "group")
            .groupBy("group")
        )

    sketches = group_evenly(rows, "block").applyInArrow(
        lambda block: processor.sketch(block), SKETCH_SCHEMA
    )
    lookup_results = group_evenly(sketches, "shard").applyInArrow(
        lambda shard: processor.counts.merge(shard), LOOKUP_RESULT_SCHEMA
    )
    with_lookups = group_evenly(rows, "block").cogroup(
        group_evenly(lookup_results, "block")
    )
    candidates = with_lookups.applyInArrow(
        lambda block, lookups: processor.candidates(block, lookups), _CANDIDATE_SCHEMA
    )
    duplicate_windows = group_evenly(candidates, "bucket").applyInArrow(
        _find_duplicate_windows, "block long, starts binary"
    )
    with_duplicates = group_evenly(rows, "block").cogroup(
        group_evenly(duplicate_windows, "block")
    )
    schema = StructType([rows.schema["row"]]).add(
        "result", StructType.fromDDL(_RESULT_TYPE)
    )
    return with_duplicates.applyInArrow(
        lambda block, duplicates: processor.cut(block, duplicates), schema
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """Runs each pass on a single block. A window is identified by the index of its first word within the block."""

    window: int
    counts: CountMinSketch
    n_buckets: int

    def sketch(self, block: pa.Table) -> pa.Table:
        _, _, hashes = self._windows(block)
        return self.counts.sketch(block["block"][0].as_py(), hashes)

    def candidates(self, block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        """Return the block's first occurrence of each possibly repeated window, bucketed by digest.

        Later occurrences in the block are confirmed duplicates. They are emitted in a separate row with null digests.
        """
        block_id = block["block"][0].as_py()
        words, starts, hashes = self._windows(block)
        starts = starts[self.counts.maybe_repeated(hashes, lookup_results)]
        digests = np.fromiter(
            map(xxhash.xxh3_128_digest, words.phrases(starts, self.window)),
            _DIGEST_DTYPE,
            len(starts),
        )
        is_first = _is_first_occurrence(digests, starts)
        duplicate_starts = starts[~is_first]
        starts = starts[is_first]
        digests = digests[is_first]

        buckets = digests.view(np.int64)[::2] % self.n_buckets
        order = np.argsort(buckets, kind="stable")
        starts, (buckets, offsets) = starts[order], find_key_runs(buckets[order])
        ids = np.sort(block["id"].to_numpy())[words.owners[starts]]
        candidate_rows = pa.table(
            {
                "bucket": buckets,
                "block": np.full(len(buckets), block_id),
                "starts": encode_postings(starts, offsets),
                "digests": runs_to_binary_array(digests[order], offsets),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
        )
        if len(duplicate_starts):
            postings = encode_postings(
                duplicate_starts, np.array([0, len(duplicate_starts)])
            )
            local_duplicates = pa.table(
                {
                    "bucket": [block_id % self.n_buckets],
                    "block": [block_id],
                    "starts": postings,
                }
            )
            return pa.concat_tables(
                [candidate_rows, local_duplicates], promote_options="default"
            )
        return candidate_rows

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove duplicate windows from the block's texts and return each row with its result."""
        block = _sort_block(block)
        data, text_offsets = flat_bytes(block["text"].combine_chunks())
        word_starts, word_ends = find_word_boundaries(data, text_offsets)
        word_offsets = np.searchsorted(word_starts, text_offsets)

        starts = np.sort(decode_postings(duplicates["starts"])[0])
        text_indices = np.searchsorted(word_offsets, starts, side="right") - 1
        opens_span = (np.diff(starts, prepend=0) > self.window) | (
            np.diff(text_indices, prepend=-1) > 0
        )
        span_starts = starts[opens_span]
        span_ends = starts[np.roll(opens_span, -1)] + self.window
        text_indices = text_indices[opens_span]
        span_offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(block))
        )

        # Also remove the whitespace after a span, unless the span ends the text.
        next_word_starts = word_starts[np.minimum(span_ends, len(word_starts) - 1)]
        byte_starts = word_starts[span_starts]
        byte_ends = np.where(
            span_ends < word_offsets[text_indices + 1],
            next_word_starts,
            word_ends[span_ends - 1],
        )
        run_lengths = np.diff(
            np.concatenate(
                [[0], np.stack([byte_starts, byte_ends], axis=1).ravel(), [len(data)]]
            )
        )
        output_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        output_offsets = (
            text_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )

        spans = struct_array(
            start=span_starts - word_offsets[text_indices],
            length=span_ends - span_starts,
        )
        result = struct_array(
            text=runs_to_binary_array(output_bytes, output_offsets).cast(pa.string()),
            n_words=np.diff(word_offsets),
            n_removed=sum_runs(span_ends - span_starts, span_offsets),
            removed_spans=pa.ListArray.from_arrays(span_offsets, spans),
        )
        return pa.table({"row": block["row"], "result": result})

    def _windows(
        self, block: pa.Table
    ) -> tuple[TokenizedBatch, np.ndarray, np.ndarray]:
        """Return the block's words, the window start positions, and a polynomial rolling hash of each window."""
        words = TokenizedBatch(
            _sort_block(block.select(["id", "tie", "text"]))["text"].combine_chunks()
        )
        starts = words.window_starts(self.window)
        powers = np.cumprod(np.full(len(words.codes), _ROLLING_HASH_BASE, np.uint64))
        prefix_sums = np.cumulative_sum(
            words.hashes()[words.codes] * powers, include_initial=True
        )
        inverse_powers = np.cumprod(
            np.full(len(words.codes), pow(_ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        return (
            words,
            starts,
            (prefix_sums[starts + self.window] - prefix_sums[starts])
            * inverse_powers[starts],
        )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort rows from earliest to latest, so the order is deterministic across shuffles and task retries."""
    return block.sort_by(
        [("id", "ascending"), ("tie", "ascending"), ("text", "ascending")]
    )


def _is_first_occurrence(digests: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Flag the first entry for each digest. Each sort key breaks ties in the previous one."""
    group_ids = (
        runs_to_binary_array(digests, np.arange(len(digests) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_first = np.ones(len(digests), bool)
    for sort_key in sort_keys:
        group_min = np.full(len(digests), _MAX_ID)
        np.minimum.at(group_min, group_ids[is_first], sort_key[is_first])
        is_first &= sort_key == group_min[group_ids]
    return is_first


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Return, per block, the windows in ``bucket`` that duplicate an earlier occurrence."""
    local_duplicates = bucket.filter(bucket["digests"].is_null())
    candidates = bucket.filter(bucket["digests"].is_valid())
    starts, lengths = decode_postings(candidates["starts"])
    digests = flat_bytes(candidates["digests"].combine_chunks())[0].view(_DIGEST_DTYPE)
    ids = candidates["ids"].combine_chunks().flatten().to_numpy()
    is_duplicate = ~_is_first_occurrence(
        digests, ids, np.repeat(candidates["block"].to_numpy(), lengths)
    )
    row_indices, offsets = find_key_runs(run_indices(lengths)[is_duplicate])
    cross_block_duplicates = pa.table(
        {
            "block": candidates["block"].take(row_indices),
            "starts": encode_postings(starts[is_duplicate], offsets),
        }
    )
    return pa.concat_tables(
        [local_duplicates.select(["block", "starts"]), cross_block_duplicates]
    )
