"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's score is sigmoid(bias + sum of feature weights), and a document's score is the noisy-OR of its sentences
(Viola, Platt and Zhang, 2005). Training uses only document labels and must attribute each toxic document to a
sentence, so the model can identify the offending ones. A feature (``cue``) is a lowercased word or a stem: a word
with its last few letters removed, which generalises to other word forms. There is no built-in word list.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, greatest, lit, log, xxhash64

from linkloom.llm.arrays import flat_bytes, lengths_to_offsets, run_indices, sum_runs
from linkloom.llm.fitting import minimize_adam, sigmoid
from linkloom.llm.frames import (
    sample_labelled_documents,
    map_texts,
    split_batches_by_size,
    struct_array,
    with_fields,
)
from linkloom.llm.postings import find_key_runs
from linkloom.llm.statistics import PUNCTUATION, SYMBOLS
from linkloom.llm.words import TokenizedBatch, find_word_boundaries
from linkloom.scratch import materialize, materialize_with_metric

MAX_TRAINING_ROWS = 40_000
MAX_FEATURES = 20_000
MIN_STEM_LENGTH = 3
MAX_SUFFIX_LENGTH = 5

# A feature must appear in at least this many toxic documents, with at least this lift over non-toxic ones.
_MIN_DOCUMENTS = 2
_MIN_LIFT = 3.0
# Each weight is regularised towards its feature's log lift, scaled down because each word has several features.
_PRIOR_STRENGTH = 0.3
_PRIOR_LIFT_SCALE = 0.3
_BAG_TYPE = "n_words long, sentences array<array<int>>"
_RESULT_TYPE = (
    "score double, offending array<struct<start: long, length: long, score: double>>"
)


class Sentences:
    """The sentences in a batch that contain any of the given features. Sentences end at . ! ? or a newline."""

    def __init__(self, texts: pa.Array, features: pa.Array):
        words = TokenizedBatch(texts)
        self._data, self._text_offsets = flat_bytes(texts)
        starts, ends = find_word_boundaries(self._data, self._text_offsets)
        is_sentence_start = np.zeros(len(starts) + 1, bool)
        is_sentence_start[1:] = np.isin(self._data[ends - 1], list(b".!?"))
        is_sentence_start[
            np.searchsorted(starts, np.flatnonzero(self._data == ord("\n")))
        ] = True
        is_sentence_start[words.offsets] = True
        first_words = np.flatnonzero(is_sentence_start)

        form_ids, feature_names = _extract_forms_and_features(words)
        ids_by_form = _reshape_by_form(pc.index_in(feature_names, features))
        matched_words = np.flatnonzero((ids_by_form >= 0).any(axis=0)[form_ids])
        feature_ids = ids_by_form[:, form_ids[matched_words]]
        hits = np.unique(
            (
                (np.searchsorted(first_words, matched_words, side="right") - 1) << 32
                | feature_ids
            )[feature_ids >= 0]
        )
        sentence_ids, self.cue_offsets = find_key_runs(hits >> 32)
        self.cues = hits.astype(np.int32)
        self.n_words = words.counts
        self.owners = words.owners[first_words[sentence_ids]]
        self.offsets = lengths_to_offsets(
            np.bincount(self.owners, minlength=len(texts))
        )
        self._starts = starts[first_words[sentence_ids]]
        self._ends = ends[first_words[sentence_ids + 1] - 1]

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's start offset within its text and its length, in code points."""
        continuation_bytes = np.flatnonzero(self._data >> 6 == 0b10)
        byte_offsets = (self._text_offsets[self.owners], self._starts, self._ends)
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in byte_offsets
        )
        return starts - text_starts, ends - starts


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity model. ``leak`` is the logit of a document being toxic for a reason no feature captures.

    Longer texts have more false-positive feature matches, so each sentence's logit is reduced by ``dilution`` times
    the log of the text length. The length is clipped to ``word_range``: the training set's min, median and max word count.
    """

    cues: pa.Array
    weights: np.ndarray
    dilution: float
    bias: float
    leak: float
    word_range: tuple[int, int, int]

    def judge(self, texts: pa.Array) -> pa.StructArray:
        sentences = Sentences(texts, self.cues)
        biases = self.bias - self.dilution * _log_lengths(
            sentences.n_words, self.word_range
        )
        logits = biases[sentences.owners] + sum_runs(
            self.weights[sentences.cues], sentences.cue_offsets
        )
        scores = -np.expm1(-_hazards(logits, sentences.offsets, self.leak))
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, sentences.owners, logits)
        is_offending = (scores >= 0.5)[sentences.owners] & (
            logits >= np.minimum(max_logits, 0)[sentences.owners]
        )
        starts, lengths = sentences.spans()
        spans = struct_array(
            start=starts, length=lengths, score=sigmoid(logits)
        ).filter(is_offending)
        offending = pa.ListArray.from_arrays(
            lengths_to_offsets(is_offending)[sentences.offsets], spans
        )
        return struct_array(score=scores, offending=offending)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from the full text of at most ``max_rows`` labelled documents.

    Spark counts all features and selects the ``max_features`` most associated with toxic documents. Only sentences
    containing a selected feature are collected, as feature ids, to fit the weights. Null labels are ignored. If
    there are no toxic labels, the model classifies nothing as toxic.
    """
    # Deduplicate, or every word of a heavily duplicated toxic text becomes a feature. Materialize to scan the corpus once.
    sample = materialize(
        sample_labelled_documents(documents, labels, "toxic", max_rows).distinct()
    )
    features, lifts = _select_top_features(sample, max_features)

    def encode_bags(texts: pa.Array) -> pa.Array:
        matched = Sentences(texts, features)
        sentences = pa.ListArray.from_arrays(
            matched.offsets, pa.ListArray.from_arrays(matched.cue_offsets, matched.cues)
        )
        return struct_array(n_words=matched.n_words, sentences=sentences)

    bags = sample.select(
        xxhash64("text").alias("key"),
        "label",
        map_texts("text", _BAG_TYPE, encode_bags),
    )
    # Sort so that training is deterministic.
    rows = (
        bags.toDF("key", "label", "bag")
        .orderBy("key", "label")
        .limit(max_rows)
        .toArrow()
    )
    return _fit_weights(
        features, lifts, rows["bag"].combine_chunks(), rows["label"].to_numpy()
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its ``offending`` sentences.

    For documents scoring at least 0.5, ``offending`` lists every sentence scoring at least 0.5, falling back to the
    top-scoring one (including ties). Each has a zero-based ``start`` and a ``length`` in code points, and a ``score``.
    Null or empty texts score the same as texts with no features. Reads only the text and requires no shuffle.
    """
    return with_fields(documents, map_texts("text", _RESULT_TYPE, model.judge))


def _extract_forms_and_features(words: TokenizedBatch) -> tuple[np.ndarray, pa.Array]:
    """Return the id of each word's normalised form (lowercased, punctuation trimmed) and the features of all forms.

    The features start with the full forms, marked by a trailing space, followed by their stems for each suffix
    length. Stems that would be too short are null.
    """
    encoded = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, PUNCTUATION + SYMBOLS)
    ).dictionary_encode()
    forms = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    stems = (
        pc.if_else(
            pa.array(lengths - suffix_len >= MIN_STEM_LENGTH),
            pc.utf8_slice_codeunits(forms, 0, -suffix_len),
            None,
        )
        for suffix_len in range(1, MAX_SUFFIX_LENGTH + 1)
    )
    feature_names = pa.concat_arrays(
        [pc.binary_join_element_wise(forms, "", " "), *stems]
    )
    return encoded.indices.to_numpy().astype(np.int64)[words.codes], feature_names


def _reshape_by_form(feature_ids: pa.Array) -> np.ndarray:
    """Reshape ids for the features from ``_extract_forms_and_features`` to one column per form, with -1 for null."""
    return (
        feature_ids.fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        .reshape(1 + MAX_SUFFIX_LENGTH, -1)
    )


def _aggregate_feature_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the ``_count_features`` results by feature and label within each batch."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            if len(texts):
                grouped = pa.concat_tables(
                    map(_count_features, split_batches_by_size(texts))
                ).group_by("cue", use_threads=False)
                sums = grouped.aggregate([("texts", "sum"), ("uses", "sum")])
                columns = {
                    "cue": sums["cue"],
                    "texts": sums["texts_sum"],
                    "uses": sums["uses_sum"],
                }
                yield from pa.table(
                    {**columns, "label": np.full(len(sums), label)}
                ).to_batches()


def _count_features(texts: pa.Array) -> pa.Table:
    """Count each feature's document frequency (``texts``) and ``uses``. The feature '' holds the totals.

    ``uses`` counts distinct (form, text) pairs, so different forms of a stem add evidence but repeated words do not.
    """
    words, n_texts = TokenizedBatch(texts), len(texts)
    form_ids, feature_names = _extract_forms_and_features(words)
    encoded = feature_names.dictionary_encode()
    used_form_ids, text_ids = np.divmod(
        find_key_runs(np.sort(form_ids * n_texts + words.owners))[0], n_texts
    )
    feature_ids = _reshape_by_form(encoded.indices)[:, used_form_ids]
    distinct_ids_per_text = (
        find_key_runs(np.sort((feature_ids * n_texts + text_ids)[feature_ids >= 0]))[0]
        // n_texts
    )
    return pa.table(
        {
            "cue": pa.concat_arrays([encoded.dictionary, pa.array([""])]),
            "texts": np.append(np.bincount(distinct_ids_per_text), n_texts),
            "uses": np.append(
                np.bincount(feature_ids[feature_ids >= 0]), len(used_form_ids)
            ),
        }
    )


def _select_top_features(
    sample: DataFrame, max_features: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the features most associated with toxic documents and their lifts (toxic to non-toxic frequency ratios)."""
    counts = sample.mapInArrow(
        _aggregate_feature_counts, "cue string, texts long, uses long, label long"
    ).groupBy("cue")
    counts = counts.agg(
        expr("sum(texts * label) AS toxic_texts"),
        expr("sum(uses * label) AS toxic"),
        expr("sum(uses * (1 - label)) AS harmless"),
    )
    # Materialize because the totals are needed before the features can be ranked.
    counts, totals = materialize_with_metric(
        counts.filter(f"toxic_texts >= {_MIN_DOCUMENTS}"),
        expr("array(max(toxic_texts), max(toxic), max(harmless))"),
    )
    n_toxic_texts, n_toxic, n_harmless = ((total or 0) + 1 for total in totals)

    def g_test_term(column: str, total: int) -> Column:
        expected = (col("toxic") + col("harmless")) * (total / (n_toxic + n_harmless))
        return 2 * col(column) * log(greatest(column, lit(1)) / expected)

    candidates = counts.filter(
        col("toxic") / n_toxic >= _MIN_LIFT * col("harmless") / n_harmless
    )
    scored = candidates.select(
        "cue",
        (col("toxic") / (col("harmless") + 1) * (n_harmless / n_toxic)).alias("lift"),
        (g_test_term("toxic", n_toxic) + g_test_term("harmless", n_harmless)).alias(
            "g"
        ),
    )
    # More toxic documents produce more spurious associations, so the G-test threshold grows with their count.
    significant = scored.filter(f"g >= 4 * ln({n_toxic_texts}) AND trim(cue) != ''")
    top_features = significant.orderBy(desc("g"), "cue").limit(max_features).toArrow()
    return top_features["cue"].combine_chunks(), top_features["lift"].to_numpy()


def _log_lengths(n_words: np.ndarray, word_range: tuple[int, int, int]) -> np.ndarray:
    min_words, median_words, max_words = word_range
    return np.log1p(np.clip(n_words, min_words, max_words)) - np.log1p(median_words)


def _hazards(logits: np.ndarray, offsets: np.ndarray, leak: float) -> np.ndarray:
    """Return each document's negative log probability of being non-toxic, including the leak term."""
    return sum_runs(np.logaddexp(0, logits), offsets) + np.logaddexp(0, leak)


def _fit_weights(
    features: pa.Array, lifts: np.ndarray, bags: pa.StructArray, labels: np.ndarray
) -> ToxicityModel:
    """Maximise the likelihood of the labels, regularising each weight towards a prior based on its feature's lift.

    Toxic words co-occur, so a few could explain all labels. The prior preserves the other weights for texts that
    contain only those features. The weights and the dilution are constrained to be non-negative.
    """
    n_words = bags.field("n_words").to_numpy()
    sentence_lists = bags.field("sentences")
    offsets = lengths_to_offsets(sentence_lists.value_lengths().to_numpy())
    sentences = sentence_lists.flatten()
    feature_offsets = lengths_to_offsets(sentences.value_lengths().to_numpy())
    feature_ids = sentences.flatten().to_numpy()
    document_ids = run_indices(np.diff(offsets))
    sentence_ids = run_indices(np.diff(feature_offsets))
    word_range = (
        tuple(map(int, np.quantile(n_words, [0, 0.5, 1])))
        if len(n_words)
        else (0, 0, 0)
    )
    log_lengths = _log_lengths(n_words, word_range)[document_ids]
    prior = np.concatenate(
        [_PRIOR_LIFT_SCALE * np.log(np.maximum(lifts, 1)), [0.5, -4.0, -4.0]]
    )
    # A weaker prior determines the dilution, bias and leak when the labels do not constrain them.
    prior_strength = np.concatenate(
        [np.full(len(features), _PRIOR_STRENGTH), np.full(3, 0.1)]
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, dilution, bias, leak = params[:-3], *params[-3:]
        logits = (
            bias
            - dilution * log_lengths
            + sum_runs(weights[feature_ids], feature_offsets)
        )
        grad_hazards = 1 + labels / np.expm1(-_hazards(logits, offsets, leak))
        grad_logits = grad_hazards[document_ids] * sigmoid(logits)
        grad_weights = np.bincount(
            feature_ids, grad_logits[sentence_ids], len(features)
        )
        grad_scalars = [
            -(grad_logits * log_lengths).sum(),
            grad_logits.sum(),
            grad_hazards.sum() * sigmoid(leak),
        ]
        return np.concatenate([grad_weights, grad_scalars]) + prior_strength * (
            params - prior
        )

    params = minimize_adam(
        gradient, prior, steps=300, rate=0.2, floor=np.where(prior >= 0, 0, -np.inf)
    )
    is_active = params[:-3] > 0
    return ToxicityModel(
        features.filter(is_active), params[:-3][is_active], *params[-3:], word_range
    )
