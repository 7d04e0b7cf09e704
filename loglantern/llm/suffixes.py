"""Array operations for a sparse suffix array: sampling suffixes and comparing them after sorting.

A *window* is a word sequence of the minimum passage length. Its *minimiser* is the position of the shorter n-gram
within it that has the lowest hash, and only suffixes that start at a minimiser are retained. Each window maps to
one such suffix, and identical windows select the same n-gram at the same offset, so no duplicate is missed.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loglantern.llm.arrays import (
    NO_WORD_ID,
    Words,
    lengths_to_segment_ids,
    ranges,
    find_run_offsets,
)

POSITION_MASK = np.uint64(2**32 - 1)


class Minimisers(NamedTuple):
    """Sampled suffixes, with start positions in ``places`` and leading n-gram hashes in ``leads``.

    A suffix's windows cover ``before`` words to the left of its position and ``after`` words starting at it.
    """

    texts: np.ndarray
    places: np.ndarray
    leads: np.ndarray
    before: np.ndarray
    after: np.ndarray


class Windows(NamedTuple):
    """Windows ordered by suffix, then left to right.

    Each starts ``reach`` words before its suffix. Identical windows share a group id in ``kinds``.
    """

    suffixes: np.ndarray
    reach: np.ndarray
    kinds: np.ndarray


def find_minimisers(words: Words, window_size: int, ngram_size: int) -> Minimisers:
    """Find the minimiser of every window in every text, taking the leftmost on ties. Positions index ``words.ids``."""
    padded = np.append(words.ids, np.full(ngram_size, NO_WORD_ID))
    ngram_hashes = words.hashes(sliding_window_view(padded, ngram_size))

    # Pack the position into the low bits of each hash so the sliding minimum also yields the argmin.
    minima = (ngram_hashes & ~POSITION_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step

    window_counts = np.maximum(words.lengths - window_size + 1, 0)
    starts = ranges(words.bounds[:-1], window_counts)
    window_minimisers = (minima[starts] & POSITION_MASK).astype(np.int64)
    run_offsets = find_run_offsets(window_minimisers)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    positions = window_minimisers[first]
    text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    after = starts[last] + window_size - positions
    return Minimisers(
        text_indices,
        positions,
        ngram_hashes[positions].view(np.int64),
        positions - starts[first],
        after,
    )


def compare_windows(
    run_ids: np.ndarray, left_context: Words, suffixes: Words, window_size: int
) -> Windows:
    """Group identical windows within each run of sorted suffixes using exact word comparison.

    Comparing adjacent suffixes extends matches to the right. Re-sorting by the reversed left context and comparing
    adjacent rows extends them to the left. Two windows are identical if both extensions cover them.
    """
    suffix_table = suffixes.table(suffixes.bounds[:-1], suffixes.lengths, window_size)
    right_labels = _label_matching_intervals(np.column_stack([run_ids, suffix_table]))

    context_table = left_context.table(
        left_context.bounds[1:] - 1,
        left_context.lengths,
        left_context.lengths.max(),
        step=-1,
    )
    context_table = np.ascontiguousarray(
        np.column_stack([run_ids, context_table]), np.int32
    )
    order = np.argsort(context_table.view(f"V{context_table[0].nbytes}").ravel())
    left_labels = _label_matching_intervals(context_table[order])[np.argsort(order)]

    window_counts = left_context.lengths + suffixes.lengths - window_size + 1
    suffix_ids = lengths_to_segment_ids(window_counts)
    left_lengths = -ranges(-left_context.lengths, window_counts)
    window_keys = (
        left_lengths * len(run_ids)
        + right_labels[suffix_ids, window_size - left_lengths]
    ) * len(run_ids) + left_labels[suffix_ids, left_lengths]
    return Windows(
        suffix_ids, left_lengths, np.unique(window_keys, return_inverse=True)[1]
    )


def _label_matching_intervals(table: np.ndarray) -> np.ndarray:
    """For each column, label the intervals of sorted rows that share a prefix up to and including that column."""
    prefix_differs = np.zeros(table.shape, bool)
    prefix_differs[1:] = np.logical_or.accumulate(table[1:] != table[:-1], axis=1)
    return np.cumsum(prefix_differs, axis=0, dtype=np.int32)
