"""Vectorized tokenization of text batches. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkloom.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    run_indices,
    positions_in_runs,
    sum_runs,
)


class TokenizedBatch:
    """A batch of dictionary-encoded words, so word properties are computed once per ``vocabulary`` entry."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().cast(pa.string()).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.counts = (
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        self.offsets = lengths_to_offsets(self.counts)
        self.owners = run_indices(self.counts)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the words of each text."""
        return sum_runs(np.asarray(vocab_values)[self.codes], self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words that fits within one text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(self.offsets[:-1], window_counts) + positions_in_runs(
            window_counts
        )

    def phrases(self, starts: np.ndarray, sizes: np.ndarray | int) -> Iterator[bytes]:
        """Return the n-grams with the given starts and sizes, with words joined by single spaces."""
        data, offsets = flat_bytes(
            pc.binary_join_element_wise(self.vocabulary, "", " ").take(self.codes)
        )
        joined = data.tobytes()
        return (
            joined[start:end]
            for start, end in zip(
                offsets[starts].data, (offsets[starts + sizes] - 1).data
            )
        )


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and exclusive end byte offsets, given the output of ``flat_bytes``."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )
