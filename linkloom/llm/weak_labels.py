"""Weak supervision with heuristic labelling functions, weighted by estimated accuracy (Dawid and Skene, 1979).

No ground truth is needed: accuracies are estimated from the agreement between overlapping labelling functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linkloom.llm.fitting import sigmoid
from linkloom.llm.statistics import compute_text_counts, compute_text_metrics

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior accuracy per class and its weight as a document pseudo-count. A heuristic rarely
# rejects good text, but detects only some kinds of low-quality text.
_EXPECTED_ACCURACY = {GOOD: 0.99, BAD: 0.5}
_PRIOR_DOCUMENTS = 10
# Assume every labelling function is imperfect but detects some low-quality text. Without these bounds, on an
# already clean corpus, a single function's false positives would be learned as the bad class.
_ACCURACY_RANGE = {GOOD: (0.5, 0.99), BAD: (0.25, 0.99)}


@dataclass(frozen=True)
class LabellingFunction:
    """Votes GOOD at or beyond the ``good`` threshold, BAD at or beyond ``bad``, and abstains in between."""

    measure: str
    good: float
    bad: float

    def vote(self, values: np.ndarray) -> np.ndarray:
        scaled = (values - self.good) / (self.bad - self.good)
        return np.select([scaled <= 0, scaled >= 1], [GOOD, BAD], ABSTAIN).astype(
            np.int8
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("n_words", good=30, bad=9),
    LabellingFunction("symbols", good=0.02, bad=0.08),
    LabellingFunction("plain_words", good=0.8, bad=0.6),
    LabellingFunction("short_words", good=0.12, bad=0.04),
    LabellingFunction("upper_words", good=0.15, bad=0.5),
    LabellingFunction("exclamations", good=0.05, bad=0.25),
    LabellingFunction("dup_lines", good=0.3, bad=0.6),
    LabellingFunction("repeat_words", good=0.2, bad=0.6),
    LabellingFunction("echo_words", good=0.05, bad=0.25),
    LabellingFunction("top_word", good=0.15, bad=0.3),
    LabellingFunction("variety", good=0.8, bad=0.65),
)


def apply_labelling_functions(
    texts: pa.Array, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labelling function."""
    metrics = compute_text_metrics(compute_text_counts(texts))
    return np.column_stack([lf.vote(metrics[lf.measure]) for lf in labelling_functions])


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labelling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy: dict[int, np.ndarray]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        log_likelihood = {
            label: (votes == label) @ np.log(accuracy)
            + (votes == -label) @ np.log1p(-accuracy)
            for label, accuracy in self.accuracy.items()
        }
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + log_likelihood[GOOD]
            - log_likelihood[BAD]
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 100
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote rows, weighted by their corpus ``counts``."""
    model = LabelModel(
        0.5,
        {
            label: np.full(votes.shape[1], prior)
            for label, prior in _EXPECTED_ACCURACY.items()
        },
    )
    for _ in range(iterations):
        good_counts = model.posterior(votes) * counts
        accuracy = {}
        for label, class_counts in ((GOOD, good_counts), (BAD, counts - good_counts)):
            n_correct = (
                class_counts @ (votes == label)
                + _PRIOR_DOCUMENTS * _EXPECTED_ACCURACY[label]
            )
            n_votes = class_counts @ (votes != ABSTAIN) + _PRIOR_DOCUMENTS
            accuracy[label] = np.clip(n_correct / n_votes, *_ACCURACY_RANGE[label])
        model = LabelModel((good_counts.sum() + 1) / (counts.sum() + 2), accuracy)
    return model
