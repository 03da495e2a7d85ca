"""Weakly supervised quality classifier: logistic regression on hashed features, trained on a label model's output."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from linkloom.llm.arrays import (
    runs_to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    mix64,
    sum_runs,
)
from linkloom.llm.fitting import minimize_adam, sigmoid
from linkloom.llm.frames import map_texts, split_batches_by_size, sanitize_text
from linkloom.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    apply_labelling_functions,
    fit_label_model,
)
from linkloom.llm.words import TokenizedBatch
from linkloom.scratch import materialize

HASH_BITS = 16
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 16 << 20

_NUM_BUCKETS = 1 << HASH_BITS
_WEIGHT_DECAY = 0.01
# Character class per byte: digits map to "0", uppercase letters to "A", and lowercase or non-ASCII bytes to "a".
_BYTE_CLASSES = np.frombuffer(
    re.sub(
        rb"[0-9]",
        b"0",
        re.sub(rb"[A-Z]", b"A", re.sub(rb"[a-z\x80-\xff]", b"a", bytes(range(256)))),
    ),
    np.uint8,
).astype(np.int64)


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted classifier. ``label_model`` records each labelling function's reliability and is not used for scoring."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        words = TokenizedBatch(texts)
        totals = sum_runs(
            sum(self.weights[buckets] for buckets in _hash_features(words)),
            words.offsets,
        )
        return pa.array(
            sigmoid(self.bias + totals / np.maximum(words.counts, 1))
            * (words.counts > 0)
        )


def fit_quality_classifier(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityClassifier:
    """Estimate labelling function accuracies over all documents, then fit the classifier to the posterior labels.

    Training uses a hash-based sample of distinct, untruncated texts, limited to ``max_rows`` and ``max_bytes``.
    If the sample is empty, the classifier rejects only texts without words.
    """
    texts = documents.select(
        xxhash64("text").alias("key"), octet_length("text").alias("size"), "text"
    )
    # Materialize without the text column, so one scan of the texts covers both vote counting and sample selection.
    votes_df = materialize(
        texts.select("key", "size", _packed_votes(labelling_functions).alias("votes"))
    )
    label_model = fit_label_model(*_count_votes(votes_df, len(labelling_functions)))
    batches = list(
        split_batches_by_size(_sample_texts(texts, votes_df, max_rows, max_bytes))
    )
    if not batches:
        return QualityClassifier(label_model, np.zeros(_NUM_BUCKETS), 0.0)
    targets = np.concatenate(
        [
            label_model.posterior(apply_labelling_functions(texts, labelling_functions))
            for texts in batches
        ]
    )
    row_lengths, buckets, frequencies = map(
        np.concatenate, zip(*map(_build_sparse_features, batches))
    )
    offsets = lengths_to_offsets(row_lengths)
    bias = np.log(label_model.good_share / (1 - label_model.good_share))

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(bias + sum_runs(weights[buckets] * frequencies, offsets)) - targets
        )
        return (
            np.bincount(
                buckets, np.repeat(errors, row_lengths) * frequencies, _NUM_BUCKETS
            )
            + _WEIGHT_DECAY * weights
        )

    return QualityClassifier(
        label_model,
        minimize_adam(compute_gradient, np.zeros(_NUM_BUCKETS), steps=60, rate=0.5),
        bias,
    )


def classify_quality(documents: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and ``kept``, true if the score is at least 0.5.

    Null texts and texts without words score 0. No shuffle is required.
    """
    return documents.withColumn("score", _score_column(classifier)).withColumn(
        "kept", col("score") >= 0.5
    )


def filter_by_classifier(
    documents: DataFrame, classifier: QualityClassifier
) -> DataFrame:
    """Return the rows that ``classify_quality`` marks as kept, without adding columns."""
    return documents.filter(_score_column(classifier) >= 0.5)


def _score_column(classifier: QualityClassifier) -> Column:
    return map_texts("text", "double", classifier.score)


def _packed_votes(labelling_functions: Sequence[LabellingFunction]) -> Column:
    def pack_votes(texts: pa.Array) -> pa.Array:
        return runs_to_binary_array(
            apply_labelling_functions(texts, labelling_functions).ravel(),
            np.arange(len(texts) + 1) * len(labelling_functions),
        )

    return map_texts("text", "binary", pack_votes)


def _count_votes(
    votes_df: DataFrame, n_functions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the distinct vote patterns and their counts: at most 3^n for n functions, regardless of corpus size."""
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.frombuffer(b"".join(votes for votes, _ in patterns), np.int8).reshape(
        -1, n_functions
    )
    return votes, np.array([count for _, count in patterns])


def _sample_texts(
    texts: DataFrame, votes_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Array:
    candidates = (
        votes_df.filter("size > 0")
        .select("key", "size")
        .distinct()
        .orderBy("key", "size")
        .limit(max_rows)
    )
    selected, remaining_bytes = [], max_bytes
    for key, size in candidates.collect():
        if size <= remaining_bytes:
            selected.append({"key": key, "size": size})
            remaining_bytes -= size
    keys = pa.Table.from_pylist(
        selected, pa.schema({"key": pa.int64(), "size": pa.int32()})
    )
    sample = texts.join(
        broadcast(texts.sparkSession.createDataFrame(keys)), ["key", "size"]
    )
    return (
        sample.select(sanitize_text("text").alias("text"))
        .distinct()
        .toArrow()["text"]
        .combine_chunks()
        .sort()
    )


def _hash_features(words: TokenizedBatch) -> list[np.ndarray]:
    """Return three hashed features per word: the word, its shape, and the lag (up to 3) to its previous occurrence.

    The shape combines the classes of the first and last bytes with a binned length, so it generalises to unseen words.
    """
    data, offsets = flat_bytes(words.vocabulary)
    length_bins = np.searchsorted([1, 3, 6, 12, 24], np.diff(offsets))
    shapes = (
        (length_bins + 1) << 16
        | _BYTE_CLASSES[data[offsets[:-1]]] << 8
        | _BYTE_CLASSES[data[offsets[1:] - 1]]
    )
    keys = words.owners * len(words.vocabulary) + words.codes
    lags = np.zeros(len(keys), np.uint8)
    for lag in (3, 2, 1):
        lags[lag:][keys[lag:] == keys[:-lag]] = lag

    def hash_to_bucket(values: np.ndarray) -> np.ndarray:
        return (mix64(values) >> 64 - HASH_BITS).astype(np.int32)

    return [
        hash_to_bucket(words.hashes())[words.codes],
        hash_to_bucket(shapes)[words.codes],
        hash_to_bucket(np.arange(4))[lags],
    ]


def _build_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of non-zero buckets per text, the bucket indices, and their counts divided by word count."""
    words = TokenizedBatch(texts)
    flat_indices = np.concatenate(
        [words.owners * _NUM_BUCKETS + buckets for buckets in _hash_features(words)]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_indices, buckets = np.divmod(flat_indices, _NUM_BUCKETS)
    return (
        np.bincount(row_indices, minlength=len(texts)),
        buckets,
        counts / words.counts[row_indices],
    )
