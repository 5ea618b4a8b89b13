"""Vectorised helpers for processing Arrow batches of text on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def matches(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner join two arrays on value and return the matching left and right indices."""
    order = np.argsort(right, kind="stable")
    starts, stops = (
        np.searchsorted(right[order], left, side) for side in ("left", "right")
    )
    return segment_ids(stops - starts), order[concat_ranges(starts, stops - starts)]


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets. Nulls are treated as empty."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of a column, plus one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        starts, _ = runs(lengths_to_offsets(lengths)[:-1] // max_bytes)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at every position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ngrams(
    windows: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Return a 64-bit hash of ``length`` bytes at each start, given ``sliding_uint64`` windows."""
    hashes = (windows[starts] & _LOW_BYTE_MASKS[min(length, 8)]) * GOLDEN_GAMMA
    for offset in range(8, length, 8):
        hashes ^= hashes >> 32
        hashes ^= windows[min(offset, length - 8) :][starts]
        hashes *= GOLDEN_GAMMA
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    chunk_counts = (lengths + 7) >> 3
    offsets = concat_ranges(0, chunk_counts) << 3
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + offsets]
    chunks &= _LOW_BYTE_MASKS[np.minimum(np.repeat(lengths, chunk_counts) - offsets, 8)]
    chunks += (offsets + 1).view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(
        mix64(chunks), lengths_to_offsets(chunk_counts)[:-1]
    ) + lengths.astype(np.uint64)


def split_on_separators(
    is_separator: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split texts on separator bytes; return token starts, lengths and counts per text."""
    is_boundary = np.zeros(len(is_separator) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[1:] |= is_separator
    is_boundary[:-1] |= is_separator
    starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
    last_indices = np.flatnonzero(is_boundary[1:] & ~is_separator)
    return starts, last_indices + 1 - starts, np.diff(np.searchsorted(starts, offsets))


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split texts on ASCII whitespace using ``split_on_separators``."""
    return split_on_separators((data == 32) | ((data >= 9) & (data <= 13)), offsets)


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Hash each shingle of ``width`` consecutive words; return the hashes and counts per text.

    A shorter or empty text produces a single zero-padded shingle.
    """
    padded_lengths = np.maximum(word_counts, width)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    hashes = np.ones(offsets[-1], np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + offsets[-1]]
    shingle_counts = padded_lengths - width + 1
    return mix64(hashes[concat_ranges(offsets[:-1], shingle_counts)]), shingle_counts


def distinct_per_text(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each text's sorted distinct hashes, their frequencies, and its distinct count."""
    offsets = lengths_to_offsets(counts)
    sorted_hashes = hashes.copy()
    for start, stop in pairwise(offsets.tolist()):
        sorted_hashes[start:stop].sort()
    is_run_start = np.ones(len(sorted_hashes) + 1, bool)
    is_run_start[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start)
    return (
        sorted_hashes[starts[:-1]],
        np.diff(starts),
        np.diff(np.searchsorted(starts, offsets)),
    )
