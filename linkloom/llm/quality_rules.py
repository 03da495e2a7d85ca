"""Quality filtering with two fixed rules and gradient-boosted trees trained on statistics of labelled documents."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from linkloom.llm.frames import (
    sample_labelled_documents,
    map_texts,
    struct_array,
    with_fields,
)
from linkloom.llm.statistics import compute_text_counts, compute_text_metrics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_TRAINING_ROWS = 50_000

# Model features and their constraints on the score: -1 is non-increasing, 1 is non-decreasing, 0 is unconstrained.
# The constraints keep predictions sensible on out-of-distribution texts.
MONOTONE_CONSTRAINTS = {
    "n_words": 1,
    "word_length": 0,
    "symbols": -1,
    "dup_lines": -1,
    "repeat_words": -1,
    "variety": 1,
    "top_word": -1,
    "echo_words": -1,
    "upper_words": -1,
    "plain_words": 1,
    "short_words": 0,
    "exclamations": -1,
}

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_TYPE = (
    "".join(f"{name} long, " for name in _REPORTED_COUNTS)
    + "base_failed boolean, kept boolean, score double"
)


@dataclass(frozen=True)
class QualityRules:
    features: tuple[str, ...]
    forest: GradientBoostedTrees

    def judge(self, texts: pa.Array) -> pa.StructArray:
        counts = compute_text_counts(texts)
        metrics = compute_text_metrics(counts)
        score = self.forest.probability(
            np.column_stack([metrics[name] for name in self.features])
        )
        n_words = counts["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        reported_counts = {name: counts[name] for name in _REPORTED_COUNTS}
        return struct_array(
            **reported_counts,
            base_failed=base_failed,
            kept=~base_failed & (score >= 0.5),
            score=score,
        )


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
) -> QualityRules:
    """Fit trees that predict ``labels.quality`` from the statistics of at most ``max_rows`` labelled documents.

    Null labels are ignored. If there are no labels, the trees reject nothing.
    """
    features = tuple(constraints)

    def extract_features(texts: pa.Array) -> pa.Array:
        metrics = compute_text_metrics(compute_text_counts(texts))
        return struct_array(**{name: metrics[name] for name in features})

    sample = sample_labelled_documents(documents, labels, "quality", max_rows)
    features_df = with_fields(
        sample,
        map_texts(
            "text", ", ".join(f"{name} double" for name in features), extract_features
        ),
    )
    # Deduplicate and sort so that the same input always produces the same trees.
    rows = (
        features_df.select(*features, "label")
        .distinct()
        .orderBy(*features, "label")
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = np.column_stack([rows[name].to_numpy() for name in features])
    return QualityRules(
        features,
        fit_boosted_trees(
            feature_matrix, rows["label"].to_numpy(), list(constraints.values())
        ),
    )


def apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Add each text's counts (see ``compute_text_counts``), ``base_failed``, ``kept`` and the model's ``score``.

    A text fails the base rules if it has fewer than 10 words (including null and empty texts) or over 20% of its
    words are in repeated n-grams. Any other text is kept if its score is at least 0.5. No shuffle is required.
    """
    return with_fields(documents, map_texts("text", _RESULT_TYPE, rules.judge))


def filter_by_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as kept, without adding columns."""
    return documents.filter(
        map_texts("text", "boolean", lambda texts: rules.judge(texts).field("kept"))
    )
