"""Content-defined chunking into overlapping tiles, so identical passages split alike at any offset.

A window is ``width`` consecutive bytes of a text. Its minimizer is the n-gram inside it with the
smallest hash, so identical windows have identical minimizers. A tile is a run of consecutive
windows that share a minimizer position.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from walletscore.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    hash_ngrams,
    concat_ranges,
    runs,
    mix64,
)
from walletscore.llm.suffix_array import padded_spans

# Process windows in chunks small enough to fit in the CPU cache.
_WINDOWS_PER_STEP = 2**15
_NO_WINDOW = 2**32 - 1


class Tiles(NamedTuple):
    """Start offset, window count and hash key of each tile. Identical windows share a key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, selector: np.ndarray) -> "Tiles":
        return Tiles(*(column[selector] for column in self))


def _max_windows_per_tile(width: int) -> int:
    return width // 2 + 1


def max_tile_bytes(width: int) -> int:
    """Return the maximum tile length in bytes for the given window width."""
    return width + _max_windows_per_tile(width) - 1


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def cut_tiles(data: np.ndarray, offsets: np.ndarray, width: int) -> Tiles:
    """Split concatenated texts into tiles. Each window of a text belongs to exactly one tile."""
    span = _max_windows_per_tile(width)
    uint64_view = sliding_uint64(data)
    ngram_size = width - span + 1
    num_windows = len(data) - width + 1
    minimizers = np.full(len(data), _NO_WINDOW, np.uint32)
    for start in range(0, num_windows, _WINDOWS_PER_STEP):
        stop = min(start + _WINDOWS_PER_STEP, num_windows)
        sort_keys = (
            hash_ngrams(uint64_view, slice(start, stop + span - 1), ngram_size)
            >> 32
            << 32
        )
        sort_keys |= np.arange(start, stop + span - 1, dtype=np.uint64)
        minimizers[start:stop] = _sliding_minimum(sort_keys, span)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    minimizers[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = _NO_WINDOW
    starts, run_lengths = runs(minimizers)
    is_valid = minimizers[starts] != _NO_WINDOW
    keys = mix64(hash_ngrams(uint64_view, minimizers[starts[is_valid]], ngram_size))
    return Tiles(starts[is_valid], run_lengths[is_valid], keys)


def split_tiles(data: np.ndarray, tiles: Tiles, mask: np.ndarray, width: int) -> Tiles:
    """Split the tiles selected by ``mask`` into single-window tiles keyed by their content hash."""
    part_counts = np.where(mask, tiles.windows, 1)
    starts = concat_ranges(tiles.starts, part_counts)
    is_split = np.repeat(mask, part_counts)
    keys = np.repeat(tiles.keys, part_counts)
    keys[is_split] = mix64(hash_ngrams(sliding_uint64(data), starts[is_split], width))
    return Tiles(
        starts, np.where(is_split, 1, np.repeat(tiles.windows, part_counts)), keys
    )


def distinct_rows(
    rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct padded byte string, and each row's group id."""
    buffers = [None, pa.py_buffer(rows.ravel())]
    strings = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
    codes = strings.dictionary_encode().indices.to_numpy().astype(np.int64)
    groups = (
        pa.array(codes * (rows.shape[1] + 1) + lengths)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.unique(groups, return_index=True)[1], groups


def distinct_tiles(
    data: np.ndarray, tiles: Tiles, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate tiles by content.

    Returns the first index of each distinct tile and, for every input window, the index of the
    matching window among the windows of the distinct tiles.
    """
    lengths = tiles.windows + width - 1
    texts = padded_spans(data, tiles.starts, lengths, max_tile_bytes(width))
    first_idx, groups = distinct_rows(texts, lengths)
    return first_idx, concat_ranges(
        lengths_to_offsets(tiles.windows[first_idx])[groups], tiles.windows
    )
