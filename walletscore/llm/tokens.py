"""Encode texts as token ids using a serialised tokenizer from the ``tokenizers`` library."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from walletscore.llm.arrays import to_binary_array, flatten_bytes

# Once the cache is full, uncached words are tokenised again in every batch that contains them.
MAX_CACHED_WORDS = 2_000_000

_TEXTS_PER_CALL = 2000
_WORDS_PER_LINE = 500
_SEPARATOR = "`"
_IDS = pa.list_(pa.uint32())
_PROBE_TEXT = " It's 42,\tNaïve  words.\r\nAnd more "
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?]'


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two elements: its ASCII-lowercased stem and its trailing punctuation.

    A word is split only if its stem is alphabetic and ends in an ASCII letter, since the
    tokenizer's normalisation could turn any other letter into punctuation. All other words are
    left unchanged, with an empty second element.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    can_split = pc.and_(
        pc.utf8_is_alpha(stems), pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    )
    data, offsets = flatten_bytes(pc.if_else(can_split, pc.ascii_lower(words), words))
    lengths = pc.if_else(
        can_split, pc.binary_length(stems), pc.binary_length(words)
    ).to_numpy()
    starts = np.column_stack([offsets[:-1], offsets[:-1] + lengths])
    return to_binary_array(data, np.append(starts, offsets[-1])).cast(pa.string())


class Encoder:
    """Tokenizer wrapper that caches token ids per word when the tokenizer discards whitespace.

    If the tokenizer is also case-insensitive and splits on punctuation, "Word," and "word" share
    a cache entry.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        text_ids, word_ids = (
            self._tokenise(pa.array(texts))
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        return text_ids.flatten().equals(word_ids.flatten())

    @cached_property
    def _reads_stems(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuated = [
            f"{word}{mark}"
            for word in ("The", "it.", "NaÏve")
            for mark in _TRAILING_PUNCTUATION
        ]
        words = pa.array([*added_tokens, *punctuated])
        word_ids, split_ids = map(
            self._tokenise, (words, _split_trailing_punctuation(words))
        )
        return word_ids.flatten().equals(split_ids.flatten())

    @cached_property
    def _separator_ids(self) -> list[int]:
        return self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids

    def _tokenise(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _IDS)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)

    def _tokenise_line(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one delimited string to amortise the tokenizer's per-text overhead.

        Falls back to encoding each word separately if any word produces the separator's token id.
        """
        line = f" {_SEPARATOR} ".join([*words.to_pylist(), ""])
        (encoding,) = self._tokenizer.encode_batch_fast(
            [line], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        separator_idx = np.flatnonzero(ids == self._separator_ids[0])
        if len(separator_idx) != len(words):
            return self._tokenise(words)
        offsets = np.append(0, separator_idx - np.arange(len(words))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_idx))

    def _tokenise_words(self, words: pa.Array) -> pa.ListArray:
        if not len(words) or len(self._separator_ids) != 1:
            return self._tokenise(words)
        lines = (
            words.slice(i, _WORDS_PER_LINE)
            for i in range(0, len(words), _WORDS_PER_LINE)
        )
        return pa.concat_arrays([*map(self._tokenise_line, lines)])

    def _ids_of_distinct(self, words: pa.Array) -> pa.ListArray:
        matches = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._tokenise_words(new_words)])
        if len(self._words) < MAX_CACHED_WORDS and ids.nbytes < 64 * MAX_CACHED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_idx)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if not self._reads_stems:
            return self._ids_of_distinct(words)
        dict_encoded = _split_trailing_punctuation(words).dictionary_encode()
        ids = self._ids_of_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets[::2], ids.values)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        if not self._drops_white_space:
            ids = self._tokenise(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._ids_of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]
