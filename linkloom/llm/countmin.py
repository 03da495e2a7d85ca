"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005).

A fixed-size sketch saturates and then reports every item as repeated, so this sketch's width scales with the
corpus and no single machine holds all of it. Each corpus block sends its non-zero counters to the tasks that
own the corresponding shards. Those tasks sum the counters and report to each block which of them reached 2.
Counters are capped at 2, since the sketch only needs to detect whether an item occurs more than once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linkloom.llm.arrays import (
    runs_to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    positions_in_runs,
    mix64,
)
from linkloom.llm.postings import find_key_runs, encode_postings, decode_postings

SKETCH_SCHEMA = "shard long, block long, counters binary"
LOOKUP_RESULT_SCHEMA = "shard long, block long, repeated binary"


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with ``depth`` rows, each split into ``row_shards`` shards of ``shard_width`` counters."""

    depth: int
    row_shards: int
    shard_width: int

    def sketch(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build one block's sparse sketch. An entry is twice the counter's index in its shard, plus 1 for a count of 2."""
        row_tables = []
        for row in range(self.depth):
            counters, offsets = find_key_runs(np.sort(self._counters(hashes, row)))
            entries = counters % self.shard_width * 2 + (np.diff(offsets) > 1)
            shards, offsets = find_key_runs(counters // self.shard_width)
            block_ids = np.full(len(shards), block_id)
            row_tables.append(
                pa.table(
                    {
                        "shard": shards,
                        "block": block_ids,
                        "counters": encode_postings(entries, offsets),
                    }
                )
            )
        return pa.concat_tables(row_tables)

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Sum one shard across all blocks and return, per block, a bitmap of its counters whose total exceeds 1."""
        entries, lengths = decode_postings(sketches["counters"])
        counter_indices = entries >> 1
        totals = np.zeros(self.shard_width, np.int32)
        np.add.at(totals, counter_indices, (entries & 1).astype(np.int32) + 1)
        bit_positions, byte_offsets = _bit_layout(lengths)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[bit_positions] = totals[counter_indices] > 1
        bitmaps = runs_to_binary_array(np.packbits(bits), byte_offsets)
        return sketches.select(["shard", "block"]).append_column("repeated", bitmaps)

    def maybe_repeated(
        self, hashes: np.ndarray, lookup_results: pa.Table
    ) -> np.ndarray:
        """Return a mask of the items in a sketched block whose minimum merged counter exceeds 1.

        Counters can only overestimate, so false positives are possible but false negatives are not.
        """
        repeated = np.ones(len(hashes), bool)
        bits = np.unpackbits(
            flat_bytes(lookup_results.sort_by("shard")["repeated"].combine_chunks())[0]
        ).view(bool)
        for row in range(self.depth):
            counters, inverse = np.unique(
                self._counters(hashes, row), return_inverse=True
            )
            bit_positions, byte_offsets = _bit_layout(
                np.diff(find_key_runs(counters // self.shard_width)[1])
            )
            repeated &= bits[bit_positions][inverse]
            bits = bits[8 * byte_offsets[-1] :]
        return repeated

    def _counters(self, hashes: np.ndarray, row: int) -> np.ndarray:
        width = self.row_shards * self.shard_width
        return (mix64(hashes + np.uint64(row)) % width).view(np.int64) + row * width


def _bit_layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions and byte offsets of concatenated bitmaps, each padded to a byte boundary."""
    byte_offsets = lengths_to_offsets((lengths + 7) // 8)
    return (
        np.repeat(8 * byte_offsets[:-1], lengths) + positions_in_runs(lengths),
        byte_offsets,
    )
