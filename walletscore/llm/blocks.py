"""Count keys across a corpus without shuffling one row per key.

A text has hundreds of shingles, and a Spark row for each would be many times the text's size.
Instead, documents are hash-partitioned into blocks of a few megabytes, and each block sends each
reducer one message (``parcels`` in the code): a single row of compressed records. Blocks
pre-aggregate their keys, so even a hot key gives its reducer at most one entry per block. Results
are sent back the same way and cogrouped with the blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from walletscore.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    runs,
)
from walletscore.llm.tables import as_id
from walletscore.session import get_parallelism

BLOCK_BYTES = 8 * 2**20

# Estimated per-row overhead in a block, excluding the text.
_ROW_BYTES = 100
# More partitions mean smaller messages. Compress only when their average size exceeds this.
_MIN_COMPRESSION_BYTES = 512
_BLOCKS_PER_TASK = 16
_MIN_WAVES = 4

_MESSAGE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("part", "sender"), pa.int32())
    | {"topic": pa.string(), "packed": pa.bool_(), "records": pa.binary()}
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)


@dataclass(frozen=True)
class MessageType:
    """A message type, defined by its topic name and the NumPy fields of its records.

    ``by_plane`` groups bytes by their position in the record (a byte shuffle), which improves
    compression for numbers but not for text.
    """

    name: str
    fields: list[tuple]
    by_plane: bool = True

    @property
    def _layout(self) -> str:
        return "F" if self.by_plane else "C"

    def records(self, *columns: np.ndarray) -> np.ndarray:
        records = np.empty(len(columns[0]), self.fields)
        for (name, *_), column in zip(self.fields, columns, strict=True):
            records[name] = column
        return records

    def send(
        self, records: np.ndarray, partition_ids: np.ndarray, sender: int
    ) -> pa.Table:
        """Serialise records into one message per non-empty partition, preserving their order."""
        order = np.argsort(partition_ids, kind="stable")
        starts, sizes = runs(partition_ids[order])
        rows = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
        if is_compressed := rows.nbytes > _MIN_COMPRESSION_BYTES * len(sizes):
            compress = zstandard.ZstdCompressor(level=1).compress
            payloads = [
                compress(chunk.tobytes(self._layout))
                for chunk in np.split(rows, starts[1:])
            ]
        else:
            payloads = to_binary_array(
                rows.ravel(), lengths_to_offsets(sizes) * records.itemsize
            )
        headers = (
            pa.repeat(value, len(sizes))
            for value in (np.int32(sender), self.name, is_compressed)
        )
        return pa.table(
            [partition_ids[order[starts]], *headers, payloads], _MESSAGE_ARROW_SCHEMA
        )

    def receive(self, parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Deserialise this topic's messages; return records and their senders, sorted by sender."""
        messages = parcels.filter(pc.equal(parcels["topic"], self.name)).sort_by(
            "sender"
        )
        payloads, is_compressed = (
            messages["records"].combine_chunks(),
            messages["packed"].combine_chunks(),
        )
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = np.dtype(self.fields).itemsize
        decompressed = [
            np.frombuffer(decompress(payload), np.uint8)
            .reshape(-1, record_size, order=self._layout)
            .tobytes()
            for payload in payloads.filter(is_compressed).to_pylist()
        ]
        payloads = pc.replace_with_mask(
            payloads, is_compressed, pa.array(decompressed, payloads.type)
        )
        data, offsets = flatten_bytes(payloads)
        return data.view(self.fields), np.repeat(
            messages["sender"].to_numpy(), np.diff(offsets) // record_size
        )


_COUNTS_MESSAGE = MessageType("counts", [("key", "<u8"), ("documents", "<u4")])
_TOTALS_MESSAGE = MessageType("totals", [("documents", "<i8")])


def assign_partitions(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Range-partition uniformly distributed 64-bit keys. Partition ids preserve key order."""
    return (((keys >> 32) * np.uint64(n_partitions)) >> 32).astype(np.int32)


def _sum_document_counts(part: tuple[pa.Scalar, ...], parcels: pa.Table) -> pa.Table:
    counts, senders = _COUNTS_MESSAGE.receive(parcels)
    _, key_indices = np.unique(counts["key"], return_inverse=True)
    totals = np.bincount(key_indices, counts["documents"])[key_indices]
    return _TOTALS_MESSAGE.send(
        _TOTALS_MESSAGE.records(totals), senders, part[0].as_py()
    )


def get_document_frequencies(keys: np.ndarray, parcels: pa.Table) -> np.ndarray:
    """Return the corpus-wide document frequency of each key.

    Call this from a block's task, passing all of that block's keys.
    """
    totals, _ = _TOTALS_MESSAGE.receive(parcels)
    return totals["documents"][np.unique(keys, return_inverse=True)[1]]


class DocumentBlocks:
    """Documents hash-partitioned into ``count`` blocks.

    Rows have ``part``, ``doc_id``, ``text`` and a ``rest`` struct of the non-text columns. All
    steps of a query plan reuse the same shuffle of the texts.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        text = F.col("text").cast("string")
        self.documents, total_bytes = docs.agg(
            F.count("*"), F.sum(F.octet_length(text))
        ).first()
        total_bytes = (total_bytes or 0) + self.documents * _ROW_BYTES
        self.count = max(
            get_parallelism(docs.sparkSession), ceil(total_bytes / block_bytes)
        )
        self.rows = docs.select(
            F.pmod(F.xxhash64(as_id("doc_id"), text), self.count)
            .cast("int")
            .alias("part"),
            as_id("doc_id"),
            text.alias("text"),
            F.struct("*").dropFields("text").alias("rest"),
        )

    def by_part(self, df: DataFrame) -> GroupedData:
        """Group rows or messages by ``part``. With many groups, each task processes several."""
        n_tasks = max(
            _MIN_WAVES * get_parallelism(df.sparkSession),
            self.count // _BLOCKS_PER_TASK,
        )
        return df.repartitionById(min(n_tasks, self.count), "part").groupBy("part")

    def document_frequencies(
        self, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count documents per key and return the messages for ``get_document_frequencies``.

        ``extract_keys`` must return each of a block's keys once per document that contains it.
        """
        n_partitions = self.count

        def count_keys(part: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
            counts = _COUNTS_MESSAGE.records(
                *np.unique(extract_keys(block), return_counts=True)
            )
            return _COUNTS_MESSAGE.send(
                counts, assign_partitions(counts["key"], n_partitions), part[0].as_py()
            )

        partial_counts = self.by_part(self.rows).applyInArrow(
            count_keys, MESSAGE_SCHEMA
        )
        return self.by_part(partial_counts).applyInArrow(
            _sum_document_counts, MESSAGE_SCHEMA
        )

    def deliver(
        self, parcels: DataFrame, task: Callable, schema: StructType | str
    ) -> DataFrame:
        """Cogroup each block with its messages and apply ``task(part, block, messages)``."""

        def process_block(
            part: tuple[pa.Scalar, ...], block: pa.Table, messages: pa.Table
        ) -> pa.Table:
            return task(part[0].as_py(), block, messages)

        return (
            self.by_part(self.rows)
            .cogroup(self.by_part(parcels))
            .applyInArrow(process_block, schema)
        )
