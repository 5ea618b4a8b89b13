"""Pack tokenised documents into training sequences with Harmonic bin packing.

A piece longer than ``1/(k+1)`` of the capacity and at most ``1/k`` is in size class ``k``, whose
sequences hold exactly ``k`` pieces. The smallest pieces form a final class packed with next-fit.
Sequences are independent, so each task packs its own partition without a shuffle.

Plain Harmonic packing can leave half a sequence empty. A document that would underfill its slot is
therefore split: one piece fills the largest slot it can, and the remainder goes to a later class.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from walletscore.llm.arrays import split_batches_by_size
from walletscore.llm.tables import as_id, text_or_empty
from walletscore.llm.tokens import Encoder

ID_BYTES = 4

_BATCH_BYTES = 6 * 2**20
_PIECES_PER_BATCH = 2000
_INTEGER_COLUMNS = (
    "sequence_id",
    "offset",
    "length",
    "doc_id",
    "row_id",
    "doc_tokens",
    "start",
)
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)

# ``monotonically_increasing_id`` stores a row counter in its low bits and the partition id above.
_COUNTER_BITS = 33


class Piece(NamedTuple):
    """A slice of a document's token ids beginning at ``start``, stored as little-endian uint32."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : stop * ID_BYTES]
        return self._replace(start=self.start + start, ids=ids)


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs sequences of ``capacity`` tokens, filling each slot to at least ``min_fill``."""

    capacity: int = 2048
    classes: int = 12
    min_fill: float = 0.97

    def cut(self, document: Piece) -> Iterator[Piece]:
        """Split a document into pieces that fill their slots well or belong to the final class."""
        offset = 0
        while remaining := document.length - offset:
            size_class = self.capacity // remaining
            meets_min_fill = (
                size_class > 0
                and size_class * remaining >= self.min_fill * self.capacity
            )
            skip_split = meets_min_fill or size_class >= self.classes
            length = remaining if skip_split else self.capacity // (size_class + 1)
            yield document.part(offset, offset + length)
            offset += length

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield sequences as they fill, then repack any incomplete ones with next-fit."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        next_fit = _NextFit(self.capacity)
        for document in documents:
            for piece in self.cut(document):
                size_class = self.capacity // piece.length
                if size_class >= self.classes:
                    yield from next_fit.add(piece)
                    continue
                open_sequences[size_class].append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield open_sequences.pop(size_class)
        for sequence in open_sequences.values():
            for piece in sequence:
                yield from next_fit.add(piece)
        if next_fit.pieces:
            yield next_fit.pieces


class _NextFit:
    """Next-fit packer with one open sequence. Overflowing pieces are split across sequences."""

    def __init__(self, capacity: int):
        self.pieces: list[Piece] = []
        self._capacity = self._room = capacity

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        if piece.length >= self._room:
            yield [*self.pieces, piece.part(0, self._room)]
            piece = piece.part(self._room, piece.length)
            self.pieces, self._room = [], self._capacity
        if piece.length:
            self.pieces.append(piece)
            self._room -= piece.length


def _tokenize_documents(
    encoder: Encoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Piece]:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        keys = zip(
            batch["doc_id"].to_pylist(), batch["row_id"].to_pylist(), strict=True
        )
        for i, (doc_id, row_id) in enumerate(keys):
            token_ids = ids[offsets[i] : offsets[i + 1]].astype("<u4", copy=False)
            yield Piece(
                doc_id, row_id, len(token_ids) + 1, 0, token_ids.tobytes() + end_bytes
            )


def _assign_piece_positions(sequences: Iterable[list[Piece]]) -> Iterator[tuple]:
    for sequence_idx, sequence in enumerate(sequences):
        sequence_id = (
            sequence[0].row_id >> _COUNTER_BITS << _COUNTER_BITS
        ) + sequence_idx
        offset = 0
        for piece in sequence:
            yield sequence_id, offset, piece.length, *piece
            offset += piece.length


def _pack_partition(
    shared: Broadcast,
    end_id: int,
    layout: HarmonicPacker,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Broadcast values live as long as the Python worker, so tasks reuse the encoder's word cache.
    encoder = shared.value.setdefault("encoder", Encoder(shared.value["definition"]))
    rows = _assign_piece_positions(
        layout.pack(_tokenize_documents(encoder, end_id, batches))
    )
    while chunk := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*chunk, strict=True))), schema=_PIECES_SCHEMA
        )
    # Release buffers that Arrow would otherwise retain while the worker runs other tasks.
    pa.default_memory_pool().release_unused()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    layout: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenise each ``(doc_id, text)`` row, append ``end_id``, and pack the tokens into sequences.

    Returns one row per piece: its ``sequence_id`` and ``offset`` in that sequence, its ``length``
    and ``ids`` (little-endian uint32), its document's ``doc_id`` and ``doc_tokens``, and its
    ``start`` in that document. Every token belongs to exactly one piece. At most one sequence per
    task falls below ``min_fill``.

    Null or empty text produces only ``end_id``, and long text spans multiple sequences. Duplicate
    rows and null ids are packed normally and distinguished by ``row_id``. Other columns are
    ignored. Rows are sorted within each partition so that task retries are deterministic.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    return (
        docs.select(as_id("doc_id"), text_or_empty("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("row_id", F.monotonically_increasing_id())
        .mapInArrow(
            partial(_pack_partition, tokenizer_bc, end_id, layout),
            from_arrow_schema(_PIECES_SCHEMA),
        )
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with padded ``ids`` and ``piece_lengths`` for attention masks.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        capacity - F.col("length")
    )
    pad_bytes = F.lit(pad_id.to_bytes(ID_BYTES, "little") * capacity)
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        F.concat(
            token_ids, F.substring(pad_bytes, 1, (pad_length * ID_BYTES).cast("int"))
        ).alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )
