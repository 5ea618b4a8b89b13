"""Find maximal repeats in a set of short strings using an enhanced suffix array.

The enhanced array holds the sorted suffixes, the longest common prefix (LCP) length of each suffix
and its predecessor, and the byte preceding each suffix. Suffixes with a common prefix form an LCP
interval. These intervals nest into a tree, which a single stack-based scan traverses bottom-up. An
interval's prefix is right-maximal. If the preceding bytes also differ (left-diverse), the prefix is
a maximal repeat and the interval lists all its occurrences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from walletscore.llm.arrays import (
    sliding_uint64,
    hash_ngrams,
    segment_ids,
    concat_ranges,
    runs,
)

# Start-of-string sentinel, treated as unequal to every byte and to itself.
_STRING_START = -1


class Repeats(NamedTuple):
    """The repeat id, length, string index and offset of each occurrence, grouped by repeat."""

    repeat: np.ndarray
    length: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def padded_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of bytes per span, zero-padded to ``width``."""
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    return rows


def left_diverse_intervals(
    lcp: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(prefix length, start, stop)`` for each LCP interval whose preceding bytes differ."""
    stack, last_change = [(0, 0)], 0
    for stop, next_lcp in enumerate([*lcp[1:], 0], 1):
        start = stop - 1
        while stack[-1][0] > next_lcp:
            length, start = stack.pop()
            if last_change > start:
                yield length, start, stop
        if stack[-1][0] < next_lcp:
            stack.append((next_lcp, start))
        if next_lcp and (
            left_bytes[stop] != left_bytes[stop - 1]
            or left_bytes[stop] == _STRING_START
        ):
            last_change = stop


def _candidate_suffixes(
    prefix_hashes: np.ndarray, left_bytes: np.ndarray
) -> np.ndarray:
    """Select suffixes with a repeated, left-diverse prefix hash. Only these can start a repeat."""
    order = np.argsort(prefix_hashes)
    run_starts, run_lengths = runs(prefix_hashes[order])
    min_left, max_left = (
        op.reduceat(left_bytes[order], run_starts) for op in (np.minimum, np.maximum)
    )
    is_left_diverse = (run_lengths > 1) & (
        (min_left < max_left) | (min_left == _STRING_START)
    )
    return np.sort(order[np.repeat(is_left_diverse, run_lengths)])


def find_maximal_repeats(
    strings: np.ndarray, lengths: np.ndarray, min_length: int
) -> Repeats:
    """Find all maximal repeats of at least ``min_length`` bytes in the rows of a byte matrix."""
    data, width = strings.ravel(), strings.shape[1]
    counts = np.maximum(lengths - min_length + 1, 0)
    starts = concat_ranges(np.arange(len(strings)) * width, counts)
    left_bytes = np.where(starts % width > 0, data[starts - 1], np.int16(_STRING_START))
    candidates = _candidate_suffixes(
        hash_ngrams(sliding_uint64(data), starts, min_length), left_bytes
    )
    string_idx, offset = np.divmod(starts[candidates], width)
    suffix_lengths = lengths[string_idx] - offset

    suffixes = padded_spans(data, starts[candidates], suffix_lengths, width + 1)
    order = np.lexsort((suffix_lengths, suffixes.view(f"S{width + 1}").ravel()))
    suffixes = suffixes[order]
    suffix_lengths = suffix_lengths[order]
    mismatches = suffixes != np.roll(suffixes, 1, axis=0)
    mismatches[
        np.arange(len(order)), np.minimum(suffix_lengths, np.roll(suffix_lengths, 1))
    ] = True
    lcp = mismatches.argmax(axis=1)
    lcp[lcp < min_length] = 0

    intervals = left_diverse_intervals(
        lcp.tolist(), left_bytes[candidates[order]].tolist()
    )
    length, start, stop = np.fromiter(intervals, np.dtype((np.int64, 3))).T
    repeat_ids = segment_ids(stop - start)
    suffix_idx = order[concat_ranges(start, stop - start)]
    return Repeats(
        repeat_ids, length[repeat_ids], string_idx[suffix_idx], offset[suffix_idx]
    )
