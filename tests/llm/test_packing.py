"""Test that sequence packing round-trips token ids exactly, with low padding overhead."""

import os
from collections import Counter, defaultdict
from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text
from walletscore.llm.packing import HarmonicPacker, Piece, build_padded_sequences
from walletscore.llm.queries import (
    TOKENIZER_FILE,
    packed_pieces,
    pack_training_documents,
)
from walletscore.llm.tokens import Encoder

EDGE_CASE_STRINGS = [
    *"` \n\x0b\x1c\u00a0\u0301İ",
    "ΟΣ",
    "'s",
    "<|endoftext|>",
    "12",
    "ab",
]
EDGE_CASE_STRINGS += [*"J.,)\u030c", "<|ENDOFTEXT|>", "'S"]


def load(filename: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load(TOKENIZER_FILE)

    def encode(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 1], "<u4").tobytes()

    return encode


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request) -> tuple[Tokenizer, Encoder]:
    return (tokenizer := load(request.param)), Encoder(tokenizer.to_str())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer_on_cached_words(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoder_matches_tokenizer_on_uncached_words_and_separators(encoders):
    tokenizer, encoder = encoders
    texts = [generate_text(7, 1500), "a`b ` \u00a0 ``", generate_text(8, 1500)]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoder_matches_tokenizer_on_case_and_punctuation_combinations(encoders):
    tokenizer, encoder = encoders
    text = " ".join(map("".join, product(EDGE_CASE_STRINGS, repeat=3)))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_harmonic_packer_uses_fixed_piece_count_per_size_class():
    rng = Random(0)
    lengths = [1 + int(rng.expovariate(1 / 900)) for _ in range(4000)]
    sequences = list(
        HarmonicPacker().pack(Piece(0, 0, size, 0, bytes(4 * size)) for size in lengths)
    )
    token_counts = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert sum(token_counts) == sum(lengths) and all(
        0.97 * 2048 <= n <= 2048 for n in token_counts[:-1]
    )
    for sequence in sequences[:-12]:
        assert {min(2048 // piece.length, 12) for piece in sequence} == {
            min(len(sequence), 12)
        }


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    rows = [(1, None), (2, ""), (None, "a b"), (3, "a " * 2047), (4, "a " * 2048)]
    rows += [
        (5, generate_text(0, 30_000)),
        (6, generate_text(1, 500)),
        (6, generate_text(1, 500)),
    ]
    pieces_df = pack_training_documents(documents(spark, rows, "row_id ids length"))
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(pieces_df, pad_id=0).collect()
    }
    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        key = piece.doc_id, piece.row_id, piece.doc_tokens
        assert len(reconstructed[key]) == 4 * piece.start
        reconstructed[key] += sequences[piece.sequence_id].ids[4 * piece.offset :][
            : 4 * piece.length
        ]
    assert Counter(
        (doc_id, 4 * size, ids) for (doc_id, _, size), ids in reconstructed.items()
    ) == Counter((doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in rows)
    for sequence in sequences.values():
        num_tokens = sum(sequence.piece_lengths)
        assert len(sequence.ids) == 4 * (
            num_tokens if num_tokens.bit_count() == 1 else 2048
        )


def test_checksums_and_padding_on_sample_corpus(spark, small_book, ids_of):
    rows = pq.read_table(f"{small_book}/documents.parquet").to_pylist()
    ids_by_doc = {row["doc_id"]: ids_of(row["text"]) for row in rows}
    pieces = packed_pieces(spark, small_book).collect()
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
    num_tokens = sum(piece.length for piece in pieces)
    assert 4 * num_tokens == sum(map(len, ids_by_doc.values()))
    assert num_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})
