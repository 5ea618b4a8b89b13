"""Read and write crawls as Zstandard-compressed WARC files on any Hadoop file system."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from walletscore.llm.arrays import split_batches_by_size
from walletscore.llm.tables import as_id, text_or_empty, stored
from walletscore.llm.warc_format import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGIC,
    Record,
    decode_archive,
    encode_record,
    encode_skippable_frame,
)
from walletscore.operators.skew import lookup_join
from walletscore.sources.storage import FileSystem

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "page-id"

# Standard WARC profile for a revisit record whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_DICTIONARY_BYTES = 32 * 2**10
_DICTIONARY_SAMPLES = 256
_BATCH_BYTES = 8 * 2**20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def _as_row(file: str, record: Record) -> dict:
    return record._asdict() | {
        "file": file,
        "record_id": record.headers.get("warc-record-id"),
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "refers_to": record.headers.get("warc-refers-to"),
        "payload_digest": None if record.error else sha1(record.payload).hexdigest(),
    }


def _decode_files(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for file, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for record in decode_archive(content.as_py(), limit):
                rows.append(_as_row(file, record))
                buffered_bytes += len(record.payload or b"") + sum(
                    map(len, record.headers.values())
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 2**29
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into one row per record.

    Each row has its ``file`` and frame ``offset``, ``record_id``, ``record_type``, ``url``,
    ``refers_to``, ``headers`` keyed by lowercase name, the ``payload`` without HTTP headers, and
    the payload's hex SHA-1 as ``payload_digest``. Revisit records have an empty payload.

    Checksums, versions, mandatory fields, lengths and declared digests are validated. A frame that
    fails validation or decompresses beyond ``max_record_bytes`` produces a row with only ``file``,
    ``offset`` and ``error``, and subsequent records are still read. Empty files and directories
    produce no rows. Each compressed file is held in memory and decoded by a single task, and must
    not exceed 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    decode = partial(_decode_files, max_record_bytes)
    return files.select("path", "content").mapInArrow(
        decode, from_arrow_schema(_RECORD_SCHEMA)
    )


def with_originals(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct holding ``columns`` from the record that each revisit refers to.

    The struct is null for other record types and for revisits whose original is not in
    ``records``. The input is scanned three times. Adaptive query execution handles the join skew
    caused by heavily duplicated payloads.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit).drop("original")
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    ).dropDuplicates(["refers_to"])
    revisits = records.where(is_revisit).drop("original")
    referenced = stored(
        originals.join(revisits.select("refers_to").distinct(), "refers_to", "semi")
    )
    return non_revisits.unionByName(
        revisits.join(referenced, "refers_to", "left"), allowMissingColumns=True
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_page(page: dict, date: str) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_FIELD] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original_id"], page["digest"])
    http_headers = _HTTP_HEAD % len(page["payload"])
    return encode_record(
        headers, http_headers if is_revisit else http_headers + page["payload"]
    )


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary on sampled records, or use the first sample if too few."""
    sampled_records = records[:: max(1, len(records) // _DICTIONARY_SAMPLES)]
    samples = [record[:_DICTIONARY_BYTES] for record in sampled_records]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(samples[0])


def _encode_files(
    date: str, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "payload", size):
        records = [_encode_page(page, date) for page in batch.to_pylist()]
        dictionary = _train_dictionary(records)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        dict_frame = encode_skippable_frame(
            DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
        # Spark's text writer appends a newline to each row, which completes this trailing frame.
        trailer_frame = encode_skippable_frame(SKIPPABLE_MAGIC, b"\n")[:-1]
        content = b"".join(
            [dict_frame, *map(compressor.compress, records), trailer_frame]
        )
        yield pa.record_batch({"content": [content]})


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 * 2**20,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is stored in full and the others become revisit records. Each file has its own
    compression dictionary and holds up to ``archive_bytes`` of payload plus one record. Files are
    written through Spark's commit protocol, so task retries do not create duplicates.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and the page id
    header is omitted for a null id. Duplicate rows produce duplicate records, and other columns
    are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        as_id("page_id"),
        text_or_empty("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    originals = stored(
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    files = lookup_join(rows, originals, "digest", "left").mapInArrow(
        partial(_encode_files, date, archive_bytes), "content binary"
    )
    writer = files.select(F.col("content").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(output_dir, compression="none")
    file_system = FileSystem(pages.sparkSession, output_dir)
    for path in file_system.glob(f"{output_dir}/part-*.txt"):
        file_system.move(path, path.removesuffix(".txt") + SUFFIX)
