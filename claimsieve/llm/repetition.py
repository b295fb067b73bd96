"""Quality filters based on repetition within a document.

Rolling hashes of word n-grams are extended one word at a time. An n-gram can only repeat if its
prefix does, so each width sorts only the n-grams that repeated at the previous width. Everything
runs in a single pass over the documents, with no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, size, when

from claimsieve.llm.text_arrays import (
    ROLLING_HASH_MULTIPLIER,
    Spans,
    sizes_to_bounds,
    flatten_texts,
    find_marked_runs,
    mix64,
    group_indices,
    run_bounds,
    span_hashes,
    split_words,
    text_slices,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 8
# Short n-grams repeat in normal prose, so only the most frequent one is counted. For longer ones, all repeats count.
TOP_WIDTHS = (2, 3, 4)
DUPLICATE_WIDTHS = (5, 6, 7, 8, 9, 10)

# Maximum character fractions from Rae et al. (2021), "Scaling Language Models".
COVERAGE_LIMITS = {
    "dup_line_chars": 0.20,
    "top_2gram_chars": 0.20,
    "top_3gram_chars": 0.18,
    "top_4gram_chars": 0.16,
    "dup_5gram_chars": 0.15,
    "dup_6gram_chars": 0.14,
    "dup_7gram_chars": 0.13,
    "dup_8gram_chars": 0.12,
    "dup_9gram_chars": 0.11,
    "dup_10gram_chars": 0.10,
}
REPETITION_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    *COVERAGE_LIMITS,
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting short or repetitive texts. Methods take a ``measure_repetition`` column."""

    min_words: int = 20
    max_repeat_percent: int = 30
    coverage_limits: Mapping[str, float] = field(default_factory=COVERAGE_LIMITS.copy)

    def base_failed(self, metrics: Column) -> Column:
        word_count = metrics["n_words"]
        return (word_count < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * word_count
        )

    def exceeded(self, metrics: Column) -> Column:
        """Return the names of the metrics whose fraction of word characters exceeds their limit."""
        limits = self.coverage_limits.items()
        names = [
            when(metrics[name] > limit * metrics["word_chars"], name)
            for name, limit in limits
        ]
        return array_compact(array(*names))

    def kept(self, metrics: Column) -> Column:
        return ~self.base_failed(metrics) & (size(self.exceeded(metrics)) == 0)


def measure_repetition(text: Column | str) -> Column:
    """Return a struct of ``REPETITION_METRICS`` for the full text; all are 0 if it is null, empty or blank.

    Words are split on ASCII whitespace, and characters are counted as code points within words. A line
    is a duplicate if it contains a word and equals an earlier line. ``n_repeat_words`` counts the words
    in repeated 8-grams, including first occurrences. The ``*_chars`` coverage metrics exclude first
    occurrences and count characters in duplicate lines, in repeats of any n-gram (``dup``), or in
    repeats of the most frequent n-gram (``top``; ties go to the earliest). A character covered by
    overlapping n-grams is counted once.
    """

    @arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in REPETITION_METRICS)}>")
    def repetition(texts: pa.Array) -> pa.Array:
        slice_metrics = [
            _compute_metrics(*flatten_texts(texts[row_slice]))
            for row_slice in text_slices(texts)
        ]
        columns = [
            np.concatenate([metrics[name] for metrics in slice_metrics])
            for name in REPETITION_METRICS
        ]
        return pa.StructArray.from_arrays(columns, REPETITION_METRICS)

    return repetition(text)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows whose ``text`` passes the rules, unchanged. Each row is evaluated independently."""
    return docs.filter(rules.kept(measure_repetition("text")))


def _compute_metrics(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    words = split_words(data, bounds)
    text_ids = group_indices(words.bounds)
    continuation_word_ids = np.searchsorted(
        words.ends, np.flatnonzero(data >> 6 == 0b10), "right"
    )
    char_counts = (
        words.ends
        - words.starts
        - np.bincount(continuation_word_ids, minlength=len(text_ids))
    )
    char_offsets = sizes_to_bounds(char_counts)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )

    def sum_per_text(word_ids: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_ids[word_ids], weights, len(bounds) - 1).astype(
            np.int64
        )

    def count_chars(word_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        return sum_per_text(
            word_starts, char_offsets[word_ends] - char_offsets[word_starts]
        )

    line_starts, line_ends = _find_duplicate_lines(data, bounds, words)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, bounds)),
        "n_dup_lines": sum_per_text(line_starts, None),
        "dup_line_chars": count_chars(line_starts, line_ends),
    }
    for width, starts, first_starts, counts in _find_repeated_ngrams(
        span_hashes(data, words), words.bounds
    ):
        is_repeat = starts != first_starts
        if width == REPEAT_WIDTH:
            metrics["n_repeat_words"] = sum_per_text(
                starts, _disjoint_ends(starts, width) - starts
            )
        if width in TOP_WIDTHS:
            scores = counts * len(text_ids) - first_starts
            max_scores = np.zeros(len(bounds) - 1, np.int64)
            np.maximum.at(max_scores, text_ids[starts], scores)
            is_repeat &= scores == max_scores[text_ids[starts]]
        name = f"{'top' if width in TOP_WIDTHS else 'dup'}_{width}gram_chars"
        metrics[name] = count_chars(
            starts[is_repeat], _disjoint_ends(starts[is_repeat], width)
        )
    return metrics


def _disjoint_ends(starts: np.ndarray, width: int) -> np.ndarray:
    """Return the end of each sorted n-gram, clipped to the next start so that ranges do not overlap."""
    ends = starts + width
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _count_occurrences(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's first index and occurrence count within its text."""
    keys = hashes + mix64(text_ids.view(np.uint64))
    order = np.argsort(keys)
    group_bounds = run_bounds(keys[order])
    sizes = np.diff(group_bounds)
    first_indices = np.empty_like(order)
    counts = np.empty_like(order)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, group_bounds[:-1]), sizes
    )
    counts[order] = np.repeat(sizes, sizes)
    return first_indices, counts


def _find_repeated_ngrams(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
    """Yield each width from 2 with the starts, first occurrences and counts of its repeated n-grams."""
    starts = np.arange(len(hashes))
    text_ids = group_indices(bounds)
    rolling_hashes = hashes
    for width in range(2, max(DUPLICATE_WIDTHS) + 1):
        in_bounds = starts + width <= bounds[text_ids + 1]
        starts = starts[in_bounds]
        text_ids = text_ids[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * ROLLING_HASH_MULTIPLIER
            + hashes[starts + width - 1]
        )
        first_indices, counts = _count_occurrences(rolling_hashes, text_ids)
        is_repeated = counts > 1
        first_starts = starts[first_indices[is_repeated]]
        starts = starts[is_repeated]
        text_ids = text_ids[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield width, starts, first_starts, counts[is_repeated]


def _find_duplicate_lines(
    data: np.ndarray, bounds: np.ndarray, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    lines = find_marked_runs(data != ord("\n"), bounds)
    first_indices, _ = _count_occurrences(
        span_hashes(data, lines), group_indices(lines.bounds)
    )
    starts = np.searchsorted(words.starts, lines.starts)
    ends = np.searchsorted(words.starts, lines.ends)
    is_duplicate = (first_indices != np.arange(len(first_indices))) & (starts < ends)
    return starts[is_duplicate], ends[is_duplicate]
