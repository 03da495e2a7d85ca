"""Text quality statistics, computed over batches of whole texts. No language-specific word lists are required."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import flat_bytes, sum_runs
from linkloom.llm.words import TokenizedBatch

SYMBOLS = "#*$%&|<>"
# Punctuation that can precede or follow a word in prose.
PUNCTUATION = ".,;:!?()\"'«»“”„‘’¿¡"
REPEAT_WINDOW = 5


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact counts per text. All counts are 0 for a text without words.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words in a
    5-gram that occurs more than once in the text. ``n_plain_words`` counts words that are alphabetic after
    trimming punctuation, and ``n_echo_words`` counts words equal to the previous word.
    """
    words = TokenizedBatch(texts)
    vocabulary = words.vocabulary
    data, offsets = flat_bytes(vocabulary)
    trimmed_words = pc.utf8_trim(vocabulary, PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(trimmed_words)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    term_codes, term_counts = _factorize(words.owners * len(vocabulary) + words.codes)
    term_text_indices = np.empty(len(term_counts), np.int64)
    term_text_indices[term_codes] = words.owners
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_text_indices, term_counts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(
            sum_runs(np.isin(data, list(SYMBOLS.encode()), kind="table"), offsets)
        ),
        **_count_lines(texts),
        "n_repeat_words": sum_runs(
            _in_repeated_window(words, term_codes, term_counts), words.offsets
        ),
        "n_distinct_words": np.bincount(term_text_indices, minlength=len(texts)),
        "n_top_word": max_term_counts,
        "n_echo_words": sum_runs(repeats_previous, words.offsets),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_lower_words": words.total(pc.utf8_is_lower(vocabulary)),
        "n_plain_words": words.total(is_alpha),
        "n_short_words": words.total(
            pc.and_(is_alpha, pc.less_equal(pc.utf8_length(trimmed_words), 3))
        ),
        "n_exclamations": words.total(pc.ends_with(vocabulary, "!")),
    }


def compute_text_metrics(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Normalize the counts by text length."""

    def ratio(numerator: str, denominator: str = "n_words") -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    return {
        "n_words": counts["n_words"].astype(np.float64),
        "word_length": ratio("word_chars"),
        "symbols": ratio("n_symbols", "word_chars"),
        "dup_lines": ratio("n_dup_lines", "n_lines"),
        "repeat_words": ratio("n_repeat_words"),
        # Unlike the raw type-token ratio, the log ratio barely decreases as prose gets longer.
        "variety": np.log1p(counts["n_distinct_words"])
        / np.log1p(np.maximum(counts["n_words"], 1)),
        "top_word": ratio("n_top_word"),
        "echo_words": ratio("n_echo_words"),
        "upper_words": counts["n_upper_words"]
        / np.maximum(counts["n_upper_words"] + counts["n_lower_words"], 1),
        "plain_words": ratio("n_plain_words"),
        "short_words": ratio("n_short_words"),
        "exclamations": ratio("n_exclamations"),
    }


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys`` and return each key's code and the frequency of each code."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.bincount(codes)


def _in_repeated_window(
    words: TokenizedBatch, codes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Flag words in repeated n-grams. N-grams are extended one word at a time and pruned once unique in their text."""
    starts = words.window_starts(REPEAT_WINDOW)
    codes = codes[starts]
    for step in range(1, REPEAT_WINDOW):
        is_repeated = counts[codes] > 1
        starts = starts[is_repeated]
        codes, counts = _factorize(
            codes[is_repeated] * len(words.vocabulary) + words.codes[starts + step]
        )
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[counts[codes] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"owner": pc.list_parent_indices(line_lists), "line": line_lists.flatten()}
    )
    non_blank = lines.filter(pc.not_equal(pc.ascii_trim_whitespace(lines["line"]), ""))
    distinct = non_blank.group_by(["owner", "line"], use_threads=False).aggregate([])
    n_lines, n_distinct = (
        np.bincount(rows["owner"].to_numpy(), minlength=len(texts))
        for rows in (non_blank, distinct)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
