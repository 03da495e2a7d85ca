"""Tokenize each distinct text segment once per partition.

The byte-level BPE split pattern always starts a new match at a space adjacent to a visible character, and at a
non-letter that follows a letter. A text can therefore be split at these boundaries and the token ids of its segments
concatenated. Segments are mostly single words, so their cardinality within a partition is low.

Token ids are stored in the format training loaders read: one binary value of little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from linkloom.llm.arrays import runs_to_binary_array, flat_bytes
from linkloom.llm.frames import map_batches

TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 64 << 20
# Memory overhead of a Python dictionary entry, excluding its content.
_ENTRY_BYTES = 130


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert packed token ids to an integer array. Null becomes an empty array."""

    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for data, offsets in map(flat_bytes, batches):
            yield pa.ListArray.from_arrays(
                offsets // TOKEN_ID.itemsize, data.view(TOKEN_ID).astype(np.int64)
            )

    return map_batches(coalesce(ids, lit(b"")), "array<long>", unpack)


class SegmentCache:
    """Encodes texts with a per-segment cache. ``encode`` maps a list of segments to the packed token ids of each."""

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], limit: int = CACHE_BYTES
    ):
        self._encode = encode
        self._limit = limit
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flat_bytes(texts)
        boundaries = _cuts(data, text_offsets)
        segments = runs_to_binary_array(data, boundaries).dictionary_encode()
        distinct = segments.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        if self._size > self._limit:
            self._known, self._size = {}, 0
        cached_ids = pa.array(list(map(self._known.get, distinct)), pa.large_binary())
        if cache_misses := distinct[np.asarray(cached_ids.is_null())].tolist():
            encoded = self._encode(cache_misses)
            self._known.update(
                zip(cache_misses, encoded.to_numpy(zero_copy_only=False))
            )
            self._size += (
                sum(map(len, cache_misses))
                + encoded.nbytes
                + _ENTRY_BYTES * len(cache_misses)
            )
            cached_ids = pc.replace_with_mask(
                cached_ids, cached_ids.is_null(), encoded.cast(cached_ids.type)
            )
        ids, segment_offsets = flat_bytes(cached_ids.take(segments.indices))
        return runs_to_binary_array(
            ids, segment_offsets[np.searchsorted(boundaries, text_offsets)]
        )


def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of split-pattern matches detectable from ASCII characters alone."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
