"""Exact substring deduplication across documents using partitioned suffix arrays.

A single suffix array would be many times the size of the corpus and need a global sort. Instead:

1. Texts are split into tiles around anchors, and each anchor's document frequency is computed. A
   tile whose anchor occurs in only one document cannot be part of a shared passage and is pruned.
2. Each block deduplicates its remaining tiles and partitions them by anchor, which co-locates
   identical windows. Tiles with a hot anchor are split into single windows to reduce skew.
3. Each task builds an enhanced suffix array over its tiles, scans it for maximal repeats, and sends
   the occurrences back to their source blocks.

Hashes are used only for partitioning and pruning. Matches always compare the actual bytes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walletscore.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    distinct_per_text,
    flatten_bytes,
    matches,
    concat_ranges,
    runs,
)
from walletscore.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    DocumentBlocks,
    MessageType,
    get_document_frequencies,
    assign_partitions,
)
from walletscore.llm.suffix_array import find_maximal_repeats, padded_spans
from walletscore.llm.tables import stored
from walletscore.llm.tiles import (
    cut_tiles,
    distinct_rows,
    distinct_tiles,
    split_tiles,
    max_tile_bytes,
)
from walletscore.operators.skew import lookup_join

_MAX_DOC_ID = 2**63 - 1
_OCCURRENCES_MESSAGE = MessageType(
    "repeats",
    [("slot", "<u4"), ("length", "<u4"), ("repeat", "<u4"), ("first_doc", "<i8")],
)
_REMOVAL_SCHEMA = (
    "n_bytes long, spans array<struct<start long, stop long>>, kept binary"
)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """``min_bytes`` is the minimum repeat length. The other settings only tune partitioning."""

    min_bytes: int = 50
    common_anchor_docs: int = 200_000
    block_bytes: int = BLOCK_BYTES

    @property
    def tiles(self) -> MessageType:
        text_field = ("text", "u1", (max_tile_bytes(self.min_bytes),))
        int_fields = [
            ("length", "<u4"),
            ("slot", "<u4"),
            ("first_doc", "<i8"),
            ("id_range", "<i8"),
        ]
        return MessageType("tiles", [text_field, *int_fields], by_plane=False)


class _CandidateWindows:
    """A block's candidate duplicate windows, each mapped to a slot in the deduplicated tiles."""

    def __init__(self, search: RepeatSearchConfig, rows: pa.Table, parcels: pa.Table):
        self.width = width = search.min_bytes
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = pc.fill_null(self.rows["doc_id"], _MAX_DOC_ID).to_numpy()
        self.data, self.bounds = flatten_bytes(self.rows["text"])
        tiles = cut_tiles(self.data, self.bounds, width)
        doc_freqs = get_document_frequencies(tiles.keys, parcels)
        tiles = tiles.take(doc_freqs > 1)
        doc_freqs = doc_freqs[doc_freqs > 1]
        unique_idx, inverse_idx = distinct_tiles(self.data, tiles, width)
        is_hot = doc_freqs[unique_idx] > search.common_anchor_docs
        subtiles = split_tiles(self.data, tiles.take(unique_idx), is_hot, width)
        unique_idx, slots = distinct_tiles(self.data, subtiles, width)
        self.tiles = subtiles.take(unique_idx)
        self.slots = slots.astype(np.uint32)[inverse_idx]
        self.positions = concat_ranges(tiles.starts, tiles.windows)
        self.window_counts = np.diff(np.searchsorted(self.positions, self.bounds))

    def per_slot(
        self, reducer: np.ufunc, slots: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the minimum or maximum id for each slot, depending on ``reducer``."""
        result = np.full(
            self.tiles.windows.sum(),
            _MAX_DOC_ID if reducer is np.minimum else ~_MAX_DOC_ID,
        )
        reducer.at(result, slots, ids)
        return result

    def spans_of(self, window_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted windows into maximal byte spans per row and return the starts and stops."""
        is_boundary = np.ones(len(window_starts) + 1, bool)
        is_boundary[1:-1] = np.diff(window_starts) > self.width
        is_boundary[np.searchsorted(window_starts, self.bounds)] = True
        return (
            window_starts[is_boundary[:-1]],
            window_starts[is_boundary[1:]] + self.width,
        )


def _expand_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand byte spans to UTF-8 character boundaries without introducing overlaps."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation[starts]
        stops = stops + is_continuation[stops]
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    return starts, stops


def _compute_anchor_keys(width: int, rows: pa.Table) -> np.ndarray:
    data, offsets = flatten_bytes(rows["text"])
    tiles = cut_tiles(data, offsets, width)
    return distinct_per_text(
        tiles.keys, np.diff(np.searchsorted(tiles.starts, offsets))
    )[0]


def _emit_tiles(
    search: RepeatSearchConfig, parts: int, part: int, rows: pa.Table, parcels: pa.Table
) -> pa.Table:
    block = _CandidateWindows(search, rows, parcels)
    lengths = block.tiles.windows + block.width - 1
    slots = lengths_to_offsets(block.tiles.windows)[:-1]
    texts = padded_spans(
        block.data, block.tiles.starts, lengths, max_tile_bytes(block.width)
    )
    doc_ids = np.repeat(block.ids, block.window_counts)
    min_ids = block.per_slot(np.minimum, block.slots, doc_ids)[slots]
    max_ids = block.per_slot(np.maximum, block.slots, doc_ids)[slots]
    records = search.tiles.records(texts, lengths, slots, min_ids, max_ids - min_ids)
    return search.tiles.send(records, assign_partitions(block.tiles.keys, parts), part)


def _find_repeats(search: RepeatSearchConfig, part: int, parcels: pa.Table) -> pa.Table:
    tiles, senders = search.tiles.receive(parcels)
    unique_idx, inverse_idx = distinct_rows(tiles["text"], tiles["length"])
    min_ids = np.full(len(unique_idx), _MAX_DOC_ID)
    max_ids = np.full(len(unique_idx), ~_MAX_DOC_ID)
    np.minimum.at(min_ids, inverse_idx, tiles["first_doc"])
    np.maximum.at(max_ids, inverse_idx, tiles["first_doc"] + tiles["id_range"])
    # Index at most two copies of a tile, since more copies would produce the same LCP intervals.
    tile_ids = np.repeat(np.arange(len(unique_idx)), 1 + (min_ids < max_ids))
    strings = tiles[unique_idx[tile_ids]]
    repeats = find_maximal_repeats(
        strings["text"], strings["length"].astype(int), search.min_bytes
    )

    matched_tiles, (group_starts, _) = tile_ids[repeats.string], runs(repeats.repeat)
    repeat_min_ids = np.minimum.reduceat(min_ids[matched_tiles], group_starts)[
        repeats.repeat
    ]
    repeat_max_ids = np.maximum.reduceat(max_ids[matched_tiles], group_starts)[
        repeats.repeat
    ]
    is_first_copy = np.diff(tile_ids, prepend=-1)[repeats.string] > 0
    cross_doc_idx = np.flatnonzero((repeat_min_ids < repeat_max_ids) & is_first_copy)
    idx, tile_idx = matches(matched_tiles[cross_doc_idx], inverse_idx)
    idx = cross_doc_idx[idx]
    slots = tiles["slot"][tile_idx] + repeats.offset[idx]
    records = _OCCURRENCES_MESSAGE.records(
        slots, repeats.length[idx], repeats.repeat[idx], repeat_min_ids[idx]
    )
    return _OCCURRENCES_MESSAGE.send(records, senders[tile_idx], part)


def _build_search_messages(
    blocks: DocumentBlocks, search: RepeatSearchConfig
) -> DataFrame:
    """Build the messages each block needs to reconstruct its windows and look up their repeats."""

    def search_partition(part: tuple[pa.Scalar, ...], parcels: pa.Table) -> pa.Table:
        return _find_repeats(search, part[0].as_py(), parcels)

    frequencies = blocks.document_frequencies(
        partial(_compute_anchor_keys, search.min_bytes)
    )
    tiles = blocks.deliver(
        frequencies, partial(_emit_tiles, search, blocks.count), MESSAGE_SCHEMA
    )
    return frequencies.union(
        blocks.by_part(tiles).applyInArrow(search_partition, MESSAGE_SCHEMA)
    )


def _list_occurrences(
    search: RepeatSearchConfig, _: int, rows: pa.Table, parcels: pa.Table
) -> pa.Table:
    block = _CandidateWindows(search, rows, parcels)
    occurrences, senders = _OCCURRENCES_MESSAGE.receive(parcels)
    idx, window_idx = matches(occurrences["slot"], block.slots)
    row_idx = np.searchsorted(block.bounds, block.positions[window_idx], "right") - 1
    return pa.table(
        {
            "group_id": senders[idx].astype(np.int64) << 32
            | occurrences["repeat"][idx],
            "length": occurrences["length"][idx].astype(np.int64),
            "doc_id": block.rows["doc_id"].take(row_idx),
            "start": block.positions[window_idx] - block.bounds[row_idx],
        }
    )


def _remove_later_occurrences(
    search: RepeatSearchConfig,
    whole_characters: bool,
    _: int,
    rows: pa.Table,
    parcels: pa.Table,
) -> pa.Table:
    block = _CandidateWindows(search, rows, parcels)
    occurrences, _ = _OCCURRENCES_MESSAGE.receive(parcels)
    window_counts = occurrences["length"].astype(int) - block.width + 1
    slots = concat_ranges(occurrences["slot"], window_counts)
    min_ids = block.per_slot(
        np.minimum, slots, np.repeat(occurrences["first_doc"], window_counts)
    )
    is_duplicate = min_ids[block.slots] < np.repeat(block.ids, block.window_counts)
    starts, stops = block.spans_of(block.positions[is_duplicate])
    span_offsets = np.searchsorted(starts, block.bounds)
    if whole_characters:
        starts, stops = _expand_to_char_boundaries(block.data, starts, stops)
    deduped_bytes = np.delete(block.data, concat_ranges(starts, stops - starts))
    doc_starts = np.repeat(block.bounds[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    return pa.table(
        {
            "rest": block.rows["rest"],
            "n_bytes": np.diff(block.bounds),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(
                deduped_bytes,
                block.bounds - lengths_to_offsets(stops - starts)[span_offsets],
            ),
        }
    )


def _merge_group_chains(occurrences: DataFrame) -> DataFrame:
    """Return the first ``group_id`` and merged ``length`` of each chain of co-occurring groups."""
    first_occurrences = stored(
        occurrences.groupBy("group_id").agg(
            F.min(F.struct("doc_id", "start")).alias("head")
        )
    )
    fingerprint = F.expr(
        "sum(cast(xxhash64(doc_id, start - head.start) AS decimal(20))) AS layout"
    )
    window_spec = Window.partitionBy("doc_id", "layout").orderBy("start", "group_id")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs = (
        "min_by(group_id, start) AS group_id",
        "max(stop) - min(start) AS length",
    )
    return (
        lookup_join(occurrences, first_occurrences, "group_id", "inner")
        .groupBy("group_id", "length", "head.doc_id", "head.start")
        .agg(fingerprint)
        .withColumn("stop", F.col("start") + F.col("length"))
        .withColumn("apart", F.col("start") > prev_max_stop)
        .withColumn("chain", F.count_if("apart").over(window_spec))
        .groupBy("doc_id", "layout", "chain")
        .agg(*map(F.expr, agg_exprs))
        .select("group_id", "length")
    )


def find_repeat_groups(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Find all occurrences of maximal repeats shared by two or more documents.

    Returns ``group_id``, ``doc_id``, and the ``start`` and ``length`` in UTF-8 bytes. Repeats in
    consecutive tiles are merged when they have the same occurrences. If additional documents share
    only part of a passage, it may be reported as overlapping groups for that part and the text on
    either side. This keeps the output size linear in the input. Nulls and duplicate ids are handled
    as in ``remove_repeats``.
    """
    blocks = DocumentBlocks(docs.select("doc_id", "text"), search.block_bytes)
    schema = "group_id long, length long, doc_id long, start long"
    occurrences = blocks.deliver(
        _build_search_messages(blocks, search),
        partial(_list_occurrences, search),
        schema,
    )
    materialized = stored(occurrences)
    return lookup_join(
        materialized.drop("length"),
        stored(_merge_group_chains(materialized)),
        "group_id",
        "inner",
    )


def remove_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove each occurrence of a repeat that also appears in a document with a smaller ``doc_id``.

    Returns one row per input row: the non-``text`` columns in the struct ``rest`` (to avoid name
    collisions), the original size ``n_bytes``, the removed byte ``spans``, and the ``kept`` bytes.
    Matching runs against the original input, and repeats confined to one document are retained. A
    span may split a multi-byte character unless ``whole_characters`` is set to expand it.

    Null text is treated as empty. Rows with the same id are returned separately and are not
    deduplicated against each other. Null ids sort last. Each text is processed in full by a single
    task, regardless of length.
    """
    blocks = DocumentBlocks(docs, search.block_bytes)
    schema = StructType(
        [blocks.rows.schema["rest"], *StructType.fromDDL(_REMOVAL_SCHEMA)]
    )
    remove_fn = partial(_remove_later_occurrences, search, whole_characters)
    return blocks.deliver(_build_search_messages(blocks, search), remove_fn, schema)


def deduplicate_substrings(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Replace ``text`` with the output of ``remove_repeats``, preserving the other columns.

    Only whole characters are removed, and documents whose text is entirely removed are dropped.
    Null text becomes an empty string. ``n_chars`` is recomputed if present.
    """
    deduped = remove_repeats(docs, search, whole_characters=True)
    retained = deduped.filter("n_bytes = 0 OR length(kept) > 0")
    columns = {name: F.col("rest")[name] for name in docs.columns}
    columns["text"] = F.col("kept").cast("string")
    if "n_chars" in columns:
        columns["n_chars"] = F.length(columns["text"]).cast("long")
    return retained.select(*(column.alias(name) for name, column in columns.items()))
