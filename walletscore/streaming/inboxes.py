"""Streaming readers for inbox (landing) directories, and writers for replaying archived data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from walletscore.sources.requests import UNLIMITED_JSON_OPTIONS
from walletscore.sources.tables import SCHEMAS

_JSON_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_DELIVERY_FOLDER = r"\Adelivered=(-?\d+)_([^/]*)/[^/]+\z"


@dataclass(frozen=True)
class Inbox:
    """Reader and writer for an inbox format. ``write`` partitions its output by ``batch``."""

    read: Callable[[DataStreamReader, str], DataFrame]
    write: Callable[[DataFrame, str], None]


def parquet_inbox(schema: StructType | str) -> Inbox:
    """Create an inbox for Parquet files with the given schema."""
    return Inbox(
        read=lambda reader, folder: reader.schema(schema).parquet(
            folder, recursiveFileLookup=True
        ),
        write=lambda df, folder: df.write.partitionBy("batch").parquet(folder),
    )


def _read_requests(reader: DataStreamReader, folder: str) -> DataFrame:
    """Read JSON Lines envelopes with ``request_id``, ``received_at`` and a string ``body``.

    Any other line is treated as a raw body, received at its file's modification time. Its id is a
    hash of the file path and line text, so it also gets exactly one response.
    """
    lines = reader.text(folder, recursiveFileLookup=True).filter("trim(value) != ''")
    parsed = F.from_json(
        "value", SCHEMAS["score_requests"], UNLIMITED_JSON_OPTIONS | {"timeZone": "UTC"}
    )
    return lines.select("value", "_metadata.*", parsed.alias("sent")).selectExpr(
        "coalesce(sent.request_id, xxhash64(file_path, value)) AS request_id",
        "coalesce(sent.received_at, file_modification_time) AS received_at",
        "if(sent.request_id IS NULL, value, sent.body) AS body",
    )


def _write_requests(requests: DataFrame, folder: str) -> None:
    writer = requests.write.options(**_JSON_TIMES).partitionBy("batch")
    writer.json(folder, ignoreNullFields=False)


def _read_deliveries(reader: DataStreamReader, folder: str) -> DataFrame:
    """Read each ``line`` with its ``file_name``, ``delivered_at`` and file ``block`` offset.

    The delivery time is the file's modification time, unless its parent directory is named
    ``delivered=MICROSECONDS_NAME``, which overrides both the delivery time and the file name.
    """
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    # The regex runs for every line, so match only the last two path segments.
    suffix = "substring_index(file_path, '/', -2)"
    matches = f"{suffix} RLIKE r'{_DELIVERY_FOLDER}'"
    micros, name = (
        f"regexp_extract({suffix}, r'{_DELIVERY_FOLDER}', {group})" for group in (1, 2)
    )
    # The name is encoded three times: by the writer, as a partition value, and as part of a URI.
    decoded_name = f"url_decode(url_decode(url_decode({name})))"
    return lines.select("value", "_metadata.*").selectExpr(
        f"if({matches}, {decoded_name}, url_decode(replace(file_name, '+', '%2B'))) AS file_name",
        f"if({matches}, timestamp_micros(bigint({micros})), file_modification_time) AS delivered_at",
        "file_block_start AS block",
        rf"if({matches}, value, trim(TRAILING '\r' FROM value)) AS line",
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that increases monotonically within each file to a ``CSV_DELIVERIES`` batch.

    The high bits hold the block's start offset in KiB, and the low bits hold the line's index
    within its task. Archived lines already have ids and are returned unchanged.
    """
    if "line_id" in lines.columns:
        return lines
    line_id = (
        F.shiftright("block", 10) * 2**33 + F.monotonically_increasing_id() % 2**33
    )
    return lines.withColumn("line_id", line_id).to(
        StructType.fromDDL(SCHEMAS["txn_feed"])
    )


def _write_deliveries(feed: DataFrame, folder: str) -> None:
    """Write one ordered file per file name. Its lines must share a delivery time and batch."""
    delivery_key = F.expr("unix_micros(delivered_at) || '_' || url_encode(file_name)")
    partitioned_df = feed.withColumn("delivered", delivery_key).repartition("delivered")
    sorted_df = partitioned_df.sortWithinPartitions(
        "batch", "delivered", "line_no", "line_id"
    )
    lines = sorted_df.select("batch", "delivered", "line")
    lines.write.partitionBy("batch", "delivered").text(folder)


JSON_REQUESTS = Inbox(_read_requests, _write_requests)
CSV_DELIVERIES = Inbox(_read_deliveries, _write_deliveries)
