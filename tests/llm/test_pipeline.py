"""Test every pipeline stage on a small synthetic corpus with injected spam and duplicates."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import generate_text, replace_word
from walletscore.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, stored

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_chars": pa.int64()}
    | dict.fromkeys(["text", "lang", "source", "size", "part", "score"], pa.string())
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_corpus(data_dir, rows: list[tuple], labels: dict[int, int]) -> str:
    docs = [
        {"doc_id": doc_id, "text": text, "source": ["a", None][(doc_id or 0) % 2]}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table([list(labels), list(labels.values())], LABELS_SCHEMA),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 100 + 3 * doc_id) for doc_id in range(60)}
    spam = {doc_id: "WIN$$$ " * (doc_id - 50) for doc_id in range(100, 130)}
    passage = generate_text(999, 60)
    duplicates = {
        200: clean[0],
        201: replace_word(clean[59], 40, "other"),
        202: f"{generate_text(202, 90)}.{passage}",
        203: f"{passage},{generate_text(203, 90)}",
    }
    rows = [
        *(clean | spam | duplicates).items(),
        (1, clean[1]),
        (None, generate_text(300, 150)),
        (301, None),
    ]
    labels = dict.fromkeys(range(50), 1) | dict.fromkeys(range(100, 125), 0)
    data_dir = write_corpus(tmp_path, rows, labels)

    docs, stage_outputs = read_corpus_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert not stage_outputs or tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = stored(stage(spark, docs, data_dir))
        stage_outputs.append([row for row in docs.collect() if row.doc_id != 301])
    filtered, deduped, substring_deduped, mixed, pieces = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean, *duplicates, 1, None]
    )
    assert Counter(row.doc_id for row in deduped) == Counter([*clean, 202, 203, None])
    expected_texts = clean | {
        202: duplicates[202],
        203: f",{generate_text(203, 90)}",
        None: generate_text(300, 150),
    }
    assert {row.doc_id: row.text for row in substring_deduped} == expected_texts
    assert all(row.n_chars == len(row.text) for row in substring_deduped) and set(
        mixed
    ) <= set(substring_deduped)
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    assert 1.85 < word_counts[None] / word_counts["a"] < 2.15
    packed_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert packed_counts == Counter(row.doc_id for row in mixed)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).collect() == []
