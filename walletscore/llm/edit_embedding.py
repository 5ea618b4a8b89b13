"""Text fingerprints based on a randomised embedding of edit distance into Hamming distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) walks a text from its start. Each
step emits the current character and advances if the random bit for that step and character is set.
All texts use the same random bits. An edit misaligns two walks, but their offset is a random walk,
and once it returns to zero their outputs match again. Few edits thus give a small Hamming distance.

A fingerprint stores a level and, for each of ``WALKS`` walks, one byte at each of ``SAMPLES``
shared random output positions. The level is the lowest whose positions span the text's whole walk.
Each level keeps half the positions of the level below, so texts of any length can be compared.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from walletscore.llm.arrays import lengths_to_offsets, mix64

WALKS = 4
SAMPLES = 128
FINGERPRINT_BYTES = 1 + WALKS * SAMPLES

# A walk averages two steps per character, and takes fewer than three with high probability.
_STEPS_PER_CHARACTER = 3
# The random bits repeat every _PERIOD steps. Characters are mapped to _SYMBOLS non-zero symbols.
_PERIOD = 4096
_SYMBOLS = 251
_CHARACTERS_PER_ROW = 128
_FIRST_STATES = np.arange(WALKS, dtype=np.uint16)[:, None] * _PERIOD


def _random_bits(
    seed: int, high_key: np.ndarray | int, low_key: np.ndarray
) -> np.ndarray:
    keys = (np.asarray(high_key, np.uint64) << 40) + low_key.astype(np.uint64)
    return (mix64(mix64(keys + 1) + np.uint64(seed)) & 1).astype(np.int64)


def level_for_length(num_chars: int) -> int:
    """Return the sampling level for a text of ``num_chars`` characters."""
    return (max(_STEPS_PER_CHARACTER * num_chars - 1, 0) // SAMPLES).bit_length()


class EditEmbedding:
    """CGK embedding whose random bits and sample positions are determined by a seed."""

    def __init__(self, seed: int = 0):
        self._seed = seed
        self._places: dict[int, np.ndarray] = {}

    @cached_property
    def moves_on(self) -> np.ndarray:
        """Random bits that decide whether a walk advances, indexed by symbol, walk and step."""
        states = np.arange(WALKS * _PERIOD).reshape(WALKS, _PERIOD)
        advances = np.array(
            [
                _random_bits(2 * self._seed, symbol, states) == 1
                for symbol in range(_SYMBOLS + 1)
            ]
        )
        advances[:, :, -1] = True
        return advances

    @cached_property
    def _after(self) -> np.ndarray:
        """Transition table from symbol and (walk, step) state to the state after advancing."""
        advance_steps = np.where(
            self.moves_on, np.arange(_PERIOD, dtype=np.uint16), _PERIOD
        )
        next_steps = (
            np.minimum.accumulate(advance_steps[:, :, ::-1], axis=2)[:, :, ::-1] + 1
        )
        return (_FIRST_STATES + next_steps % _PERIOD).ravel()

    def _halves(self, level: int, intervals: np.ndarray) -> np.ndarray:
        """Return, per walk, the index of the sampled half of each interval at this level."""
        walk_keys = level * WALKS + np.arange(WALKS)[:, None]
        return 2 * intervals + _random_bits(2 * self._seed + 1, walk_keys, intervals)

    def places(self, level: int) -> np.ndarray:
        """Return each walk's sample positions, one per interval of ``2 ** level`` steps."""
        if level not in self._places:
            positions = np.tile(np.arange(SAMPLES), (WALKS, 1))
            for current_level in range(level, 0, -1):
                positions = self._halves(current_level, positions)
            self._places[level] = positions
        return self._places[level]

    def _stays(
        self, symbols: np.ndarray, row_offsets: np.ndarray, row_counts: np.ndarray
    ) -> np.ndarray:
        """Count the steps each walk spends on each symbol, vectorised across all texts."""
        order = np.argsort(-row_counts)
        step_counts = np.empty((WALKS, *symbols.shape), np.uint8)
        state = np.tile(_FIRST_STATES, len(row_counts))
        for row in range(row_counts.max(initial=0)):
            active_rows = row_offsets[order[: np.count_nonzero(row_counts > row)]] + row
            states = np.empty(
                (_CHARACTERS_PER_ROW + 1, WALKS, len(active_rows)), np.uint16
            )
            states[0] = state[:, : len(active_rows)]
            table_offsets = np.ascontiguousarray(symbols[active_rows].T) * np.intp(
                WALKS * _PERIOD
            )
            for offset, prev_state, state in zip(
                table_offsets, states[:-1], states[1:], strict=True
            ):
                self._after.take(offset + prev_state, out=state, mode="clip")
            step_counts[:, active_rows] = (
                np.diff(states, axis=0).astype(np.uint8).transpose(1, 2, 0)
            )
        return step_counts.reshape(WALKS, -1)

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return one row of ``FINGERPRINT_BYTES`` per text, zero-padded past each walk's end."""
        strings = [text or "" for text in texts.to_pylist()]
        row_counts = -(-np.array([*map(len, strings)], int) // _CHARACTERS_PER_ROW)
        row_offsets = lengths_to_offsets(row_counts)
        starts = (row_offsets[:-1] * _CHARACTERS_PER_ROW).tolist()
        symbols = np.zeros(row_offsets[-1] * _CHARACTERS_PER_ROW, np.uint8)
        for start, text in zip(starts, strings, strict=True):
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            symbols[start : start + len(text)] = code_points % _SYMBOLS + 1
        step_counts = self._stays(
            symbols.reshape(-1, _CHARACTERS_PER_ROW), row_offsets, row_counts
        )

        fingerprints = np.empty((len(strings), FINGERPRINT_BYTES), np.uint8)
        for start, text, fingerprint in zip(starts, strings, fingerprints, strict=True):
            text_slice = slice(start, start + len(text))
            fingerprint[0] = level = level_for_length(len(text))
            cumulative_steps = step_counts[:, text_slice].cumsum(axis=1, dtype=np.int64)
            char_indices = np.concatenate(
                [*map(np.searchsorted, cumulative_steps, self.places(level) + 1)]
            )
            fingerprint[1:] = np.append(symbols[text_slice], np.uint8(0))[char_indices]
        return fingerprints

    def at_level(self, fingerprints: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Downsample fingerprints to ``levels``, which must not be below their own levels."""
        samples = fingerprints[:, 1:].reshape(-1, WALKS, SAMPLES).copy()
        for level in range(1, int(levels.max(initial=0)) + 1):
            needs_downsampling = (fingerprints[:, 0] < level) & (level <= levels)
            sample_indices = self._halves(level, np.arange(SAMPLES // 2))
            downsampled = np.take_along_axis(
                samples[needs_downsampling], sample_indices[None], axis=2
            )
            samples[needs_downsampling] = np.concatenate(
                [downsampled, np.zeros_like(downsampled)], axis=2
            )
        return samples

    def likeness(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 1 minus the normalised Hamming distance of each pair of fingerprints.

        Positions that are padding in both are ignored. If none remain, the similarity is 1.
        """
        levels = np.maximum(left[:, 0], right[:, 0])
        left_samples = self.at_level(left, levels)
        right_samples = self.at_level(right, levels)
        num_compared = np.count_nonzero(left_samples | right_samples, axis=(1, 2))
        return 1 - np.count_nonzero(
            left_samples != right_samples, axis=(1, 2)
        ) / np.maximum(num_compared, 1)

    def band_keys(
        self, fingerprints: np.ndarray, num_bands: int, band_bits: int
    ) -> np.ndarray:
        """Return LSH band keys for each fingerprint, at its own level and at the next.

        Each key is a hash of ``band_bits`` bits sampled from one walk.
        """
        rng = np.random.default_rng(self._seed)
        # Sample one bit from each equal-width interval, so that every band also covers short texts.
        positions = (
            (np.arange(band_bits) + rng.random((num_bands, band_bits)))
            * SAMPLES
            / band_bits
        ).astype(int)
        masks = rng.integers(1, 256, (num_bands, band_bits), np.uint8)
        weights = rng.integers(0, 2**64, (num_bands, band_bits + 1), np.uint64)
        keys = []
        for levels in (fingerprints[:, 0], fingerprints[:, 0] + 1):
            samples = self.at_level(fingerprints, levels)
            for band in range(num_bands):
                sampled_bits = (
                    np.bitwise_count(
                        samples[:, band % WALKS, positions[band]] & masks[band]
                    )
                    & 1
                )
                keys.append(np.column_stack([sampled_bits, levels + 1]) @ weights[band])
        return np.column_stack(keys).view(np.int64)
