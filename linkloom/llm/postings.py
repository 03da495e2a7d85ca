"""Delta and varint encoding for sorted posting lists, which takes about two bytes per value in a shuffle."""

import numpy as np
import pyarrow as pa

from linkloom.llm.arrays import runs_to_binary_array, flat_bytes, lengths_to_offsets


def find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the offsets of their runs. Keys must be sorted and non-negative."""
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[run_starts], np.append(run_starts, len(keys))


def encode_postings(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run of ``values`` as one binary value. Runs must be non-empty, non-negative and ascending."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    sizes = np.ones(len(deltas), np.uint8)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        sizes += deltas >= 1 << bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(deltas):
        data[positions] = deltas.astype(np.uint8) | 0x80
        pending = np.flatnonzero(deltas >= 0x80)
        deltas = deltas[pending] >> 7
        positions = positions[pending] + 1
    data[starts[1:] - 1] &= 0x7F
    return runs_to_binary_array(data, starts[offsets])


def decode_postings(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode posting lists into a flat array of values and the length of each list."""
    data, byte_offsets = flat_bytes(encoded.combine_chunks())
    starts = np.concatenate([[0], np.flatnonzero(data < 0x80) + 1])
    sizes = np.diff(starts)
    deltas = (data[starts[:-1]] & 0x7F).astype(np.int64)
    for byte_index in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > byte_index)
        deltas[pending] |= (data[starts[pending] + byte_index] & 0x7F).astype(
            np.int64
        ) << 7 * byte_index
    offsets = np.searchsorted(starts, byte_offsets)
    prefix_sums = lengths_to_offsets(deltas)
    lengths = np.diff(offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], lengths), lengths
