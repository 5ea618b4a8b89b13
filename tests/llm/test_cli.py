"""End-to-end CLI test on a synthetic crawl, from WARC archives to training sequences."""

import os
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import zstandard

from tests.llm.corpus import generate_text, replace_word
from walletscore.llm.cli import main
from walletscore.llm.queries import TOKENIZER_FILE
from walletscore.llm.warc import write_archives
from walletscore.llm.warc_format import encode_record

END_ID = 49407


def test_cli_converts_crawl_to_training_sequences(spark, tmp_path):
    def run_cli(command: str, *options: str, **paths: str) -> None:
        main(
            [
                command,
                *options,
                *(f"--{name}={tmp_path / path}" for name, path in paths.items()),
            ]
        )

    def read_rows(table: str) -> list[dict]:
        return pq.read_table(tmp_path / table).to_pylist()

    passage = generate_text(99, 40)
    clean = [generate_text(seed, 150) for seed in range(20)]
    duplicates = [
        replace_word(clean[0], 70, "other"),
        f"{generate_text(30, 110)} {passage}",
    ]
    duplicates.append(f"{passage} {generate_text(31, 110)}")
    spam = [" ".join(["WIN$$$"] * num_words) for num_words in range(40, 50)]
    pages = [
        (f"http://{'aB'[i % 2]}.test/", x)
        for i, x in enumerate(clean + duplicates + spam)
    ]
    pages += [
        ("http://www.a.test/ads/1", generate_text(40, 150)),
        ("http://a.test/empty", ""),
    ]
    rows = [
        (page_id, url, f"<article>{text}</article>")
        for page_id, (url, text) in enumerate(pages)
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "crawl"), datetime(2025, 1, 1, tzinfo=UTC))
    # Synthetic corrupt archive: a non-UTF-8 page followed by bytes that are not a zstd frame.
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2025",
    }
    latin1_frame = zstandard.compress(encode_record(headers, b"<article>WIN$$$ \xe9"))
    (tmp_path / "crawl/other.warc.zst").write_bytes(latin1_frame + b"not a frame")
    (tmp_path / "rules.csv").write_text("verdict,host,path\nblock,a.test,/ads/\n")
    (tmp_path / "weights.csv").write_text("source,weight\na.test,1\nb.test,0\n")

    run_cli("extract", archives="crawl", rules="rules.csv", output="raw")
    raw_docs = read_rows("raw/documents")
    assert sorted(row["text"] for row in raw_docs) == sorted(
        [*clean, *duplicates, *spam, "WIN$$$ \ufffd"]
    )
    assert [row["offset"] for row in read_rows("raw/damaged_records")] == [
        len(latin1_frame)
    ]

    labels_df = spark.read.parquet(str(tmp_path / "raw/documents"))
    labels_df = labels_df.selectExpr("doc_id", "int(text NOT LIKE 'WIN%') AS quality")
    labels_df.write.parquet(str(tmp_path / "labels"))
    run_cli("filter", documents="raw/documents", labels="labels", output="good")
    run_cli("deduplicate", documents="good", output="distinct")
    run_cli("cut-passages", documents="distinct", output="cut")
    assert [len(read_rows(table)) for table in ("good", "distinct", "cut")] == [
        23,
        22,
        22,
    ]
    assert sum(passage in row["text"] for row in read_rows("cut")) == 1
    assert all(row["n_chars"] == len(row["text"]) for row in read_rows("cut"))

    run_cli(
        "mix", "--max-epochs=1", documents="cut", weights="weights.csv", output="mix"
    )
    expected_ids = sorted(
        row["doc_id"] for row in read_rows("cut") if row["source"] == "a.test"
    )
    assert sorted(row["doc_id"] for row in read_rows("mix")) == expected_ids

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    options = (
        f"--tokenizer={tokenizer_path}",
        f"--end-id={END_ID}",
        "--pad-id=0",
        "--capacity=512",
    )
    run_cli("pack", *options, documents="mix", output="sequences")
    sequences = [np.frombuffer(row["ids"], "<u4") for row in read_rows("sequences")]
    assert max(map(len, sequences)) == 512
    assert (
        np.count_nonzero(np.concatenate(sequences) == END_ID) == len(expected_ids) > 0
    )
