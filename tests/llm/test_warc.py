"""Tests for lossless WARC round trips through Spark and error reporting on synthetic corruption."""

from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from walletscore.llm import warc
from walletscore.llm.warc_format import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGIC,
    decode_archive,
    encode_record,
    encode_skippable_frame,
)

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-01T12:00Z",
}
VALID_RECORD = encode_record(FIELDS, b"hello")
DICTIONARY = zstandard.train_dictionary(
    2000,
    [encode_record(FIELDS, generate_text(seed, 50).encode()) for seed in range(99)],
    k=64,
    d=8,
)
DICTIONARY_FRAME = encode_skippable_frame(DICTIONARY_MAGIC, DICTIONARY.as_bytes())
compress_frame = zstandard.ZstdCompressor(
    dict_data=DICTIONARY, write_checksum=True
).compress


def read_payloads_or_errors(data: bytes) -> list[bytes | str]:
    records = decode_archive(data, 10_000)
    return [
        record.error.partition(":")[0] if record.error else record.payload
        for record in records
    ]


def test_round_trip_preserves_pages_and_resolves_revisits(spark, tmp_path, as_if_huge):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    htmls = [
        None,
        "",
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        "a\r\n\r\nWARC/1.1\r\n",
        generate_text(0, 90_000),
    ]
    htmls += [generate_text(seed, 200) for seed in range(60)]
    urls = [None, "http://é.org/a b\r\nX: 1"]
    rows = [(id, urls[id % 2], html) for id, html in enumerate(htmls)]
    rows += [rows[2], rows[4], (None, "", large_html)]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    warc.write_archives(pages_df, str(tmp_path / "crawl"), NOON, archive_bytes=50_000)

    files = list((tmp_path / "crawl").glob(f"*{warc.SUFFIX}"))
    assert len(files) > 1 and all(
        file.read_bytes()[:4] == DICTIONARY_FRAME[:4] for file in files
    )
    records_df = warc.read_archives(spark, str(tmp_path / "crawl"))
    records = warc.with_originals(records_df, ["payload", "headers"]).collect()
    payloads = Counter(
        (r.headers.get("page-id"), (r.original or r).payload) for r in records
    )
    assert payloads == Counter(
        (None if id is None else str(id), (html or "").encode()) for id, _, html in rows
    )
    revisits = [record for record in records if record.record_type == "revisit"]
    assert Counter(r.headers.get("page-id") for r in revisits) == Counter(
        ["2", "2", "3", None]
    )
    assert {(r.payload, r.original.headers["page-id"]) for r in revisits} == {
        (b"", "4")
    }


def test_empty_table_round_trip_returns_no_records(spark, tmp_path):
    warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "crawl"), NOON
    )
    assert warc.read_archives(spark, str(tmp_path / "crawl")).collect() == []


def test_handles_raw_compressed_or_missing_dictionary():
    compressed_dict_frame = encode_skippable_frame(
        DICTIONARY_MAGIC, zstandard.compress(DICTIONARY.as_bytes())
    )
    extension_frame = encode_skippable_frame(SKIPPABLE_MAGIC + 3, b"index")
    assert (
        read_payloads_or_errors(
            DICTIONARY_FRAME
            + compress_frame(VALID_RECORD)
            + extension_frame
            + compress_frame(VALID_RECORD)
        )
        == [b"hello"] * 2
    )
    assert (
        read_payloads_or_errors(compressed_dict_frame + compress_frame(VALID_RECORD))
        == read_payloads_or_errors(zstandard.compress(VALID_RECORD))
        == [b"hello"]
    )
    assert read_payloads_or_errors(compress_frame(VALID_RECORD)) == ["corrupt frame"]
    assert read_payloads_or_errors(
        encode_skippable_frame(DICTIONARY_MAGIC, DICTIONARY_FRAME[8:30])
    ) == ["unusable dictionary"]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (VALID_RECORD.replace(b"1.1", b"9.9"), "unknown version"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "malformed header line"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "missing warc-date"),
        (VALID_RECORD.replace(b"2025-", b"June "), "malformed warc-date"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "wrong content-length"),
        (VALID_RECORD + VALID_RECORD, "wrong content-length"),
        (VALID_RECORD[:-1], "missing end of record"),
        (
            encode_record(FIELDS | {"WARC-Block-Digest": "sha1:00"}, b""),
            "wrong warc-block-digest",
        ),
        (encode_record(FIELDS, b"x" * 20_000), "record too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(content, error):
    assert read_payloads_or_errors(
        DICTIONARY_FRAME + compress_frame(content) + compress_frame(VALID_RECORD)
    ) == [error, b"hello"]


def test_parses_folded_headers_and_base32_digests():
    digest = f"sha1:{b32encode(sha1(b'x').digest()).decode()}"
    content = encode_record(
        FIELDS | {"Note": "one\r\n\ttwo", "WARC-Payload-Digest": digest}, b"x"
    )
    (record,) = decode_archive(zstandard.compress(content), 10_000)
    assert (record.error, record.headers["note"]) == (None, "one two")


@settings(deadline=None)
@given(st.integers(1, len(compress_frame(VALID_RECORD)) - 1), st.integers(1, 255))
def test_truncated_or_corrupt_frame_never_yields_wrong_payload_or_drops_next_record(
    offset, xor_mask
):
    corrupt_frame = bytearray(compress_frame(VALID_RECORD))
    corrupt_frame[offset] ^= xor_mask
    assert read_payloads_or_errors(
        DICTIONARY_FRAME + compress_frame(VALID_RECORD)[:offset]
    ) == ["truncated frame"]
    results = read_payloads_or_errors(
        DICTIONARY_FRAME + bytes(corrupt_frame) + compress_frame(VALID_RECORD)
    )
    assert results[-1] == b"hello" and all(
        result == b"hello" or isinstance(result, str) for result in results
    )
