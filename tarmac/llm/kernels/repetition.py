"""Measure how much of each text is covered by its own repeated n-grams and duplicate lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tarmac.llm.kernels.arrays import (
    get_binary_buffers,
    is_run_start,
    concat_ranges,
    chunk_slices,
    segment_sums,
)
from tarmac.llm.kernels.hashing import GOLDEN_GAMMA, LINE_FEED, Words, hash_spans, mix64

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, dup_line_chars long, "
    "covered_words array<long>, covered_chars array<long>, surplus_chars array<long>"
)

# Characters that are common in markup, menus and price lists but rare in prose.
SYMBOLS = b"#*$%&|<>"

# Sized so that the working arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 18


def compute_metrics(texts: pa.Array, max_ngram: int) -> pa.StructArray:
    """Compute a ``METRICS_SCHEMA`` struct per text. Arrays have one entry per n-gram length from 2 to ``max_ngram``."""
    return pa.concat_arrays(
        [
            _compute_slice_metrics(texts[rows], max_ngram)
            for rows in chunk_slices(get_binary_buffers(texts)[1], _SLICE_BYTES)
        ]
    )


def _compute_slice_metrics(texts: pa.Array, max_ngram: int) -> pa.StructArray:
    words = Words.of(texts)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    continuation_bytes = np.flatnonzero((words.data & 0xC0) == 0x80)
    char_counts = words.ends - words.starts
    char_counts -= np.bincount(
        np.searchsorted(words.ends, continuation_bytes, "right"),
        minlength=len(char_counts),
    )
    symbol_offsets = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[words.data])

    coverage = np.zeros((3, len(texts), max_ngram - 1), np.int64)
    for length, starts, is_first in _find_repeated_ngrams(words, text_idx, max_ngram):
        covered = _covered_word_indices(starts, length)
        surplus = _covered_word_indices(starts[~is_first], length)
        coverage[0, :, length - 2] = np.bincount(
            text_idx[covered], minlength=len(texts)
        )
        coverage[1, :, length - 2] = np.bincount(
            text_idx[covered], char_counts[covered], len(texts)
        )
        coverage[2, :, length - 2] = np.bincount(
            text_idx[surplus], char_counts[surplus], len(texts)
        )

    list_bounds = np.arange(len(texts) + 1, dtype=np.int32) * (max_ngram - 1)
    coverage_columns = [
        pa.ListArray.from_arrays(list_bounds, metric.ravel()) for metric in coverage
    ]
    columns = {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(char_counts, words.bounds),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        **_count_duplicate_lines(words, text_idx, char_counts),
        **dict(
            zip(["covered_words", "covered_chars", "surplus_chars"], coverage_columns)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_repeated_ngrams(
    words: Words, text_idx: np.ndarray, max_ngram: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram length, the start indices of n-grams repeated within a text, and a first-occurrence mask.

    The rolling hash is seeded with the text index and extended by one word per length. Unique n-grams are
    pruned at each length, since they cannot be the prefix of a longer repeated n-gram.
    """
    word_hashes = words.hashes()
    starts = np.arange(len(text_idx))
    hashes = mix64(word_hashes + text_idx.astype(np.uint64))
    for length in range(2, max_ngram + 1):
        in_bounds = starts + length <= words.bounds[text_idx[starts] + 1]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + length - 1]
        is_repeated, is_first = _flag_duplicates(hashes)
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield length, starts, is_first[is_repeated]


def _count_duplicate_lines(
    words: Words, text_idx: np.ndarray, char_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines, duplicates of earlier lines, and word characters in those duplicates."""
    line_bounds = np.concatenate([[0], np.flatnonzero(words.data == LINE_FEED) + 1])
    word_bounds = np.searchsorted(words.starts, line_bounds)
    lines = np.flatnonzero(np.diff(word_bounds))
    line_text_idx = text_idx[word_bounds[lines]]
    hashes = hash_spans(words.data, line_bounds[lines], line_bounds[lines + 1])
    is_duplicate = ~_flag_duplicates(hashes + line_text_idx.astype(np.uint64))[1]
    bounds = np.searchsorted(line_text_idx, np.arange(len(words.bounds)))
    return {
        "n_lines": np.diff(bounds),
        "n_dup_lines": segment_sums(is_duplicate, bounds),
        "dup_line_chars": segment_sums(
            is_duplicate * segment_sums(char_counts, word_bounds)[lines], bounds
        ),
    }


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes that occur more than once, and the first occurrence of each hash."""
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(is_run_start(hashes[order]))
    group_sizes = np.diff(group_starts, append=len(hashes))
    is_repeated = np.empty(len(hashes), bool)
    is_first = np.zeros(len(hashes), bool)
    is_repeated[order] = np.repeat(group_sizes > 1, group_sizes)
    is_first[np.minimum.reduceat(order, group_starts)] = True
    return is_repeated, is_first


def _covered_word_indices(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct word indices covered by the n-grams at ``starts``, which must be in ascending order."""
    clipped_lengths = np.minimum(np.diff(starts, append=np.iinfo(np.int64).max), length)
    return concat_ranges(starts, clipped_lengths)
