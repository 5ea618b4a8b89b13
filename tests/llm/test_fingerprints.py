"""Test the edit-distance embedding against a reference walk, and clustering on synthetic edits."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from tests.llm.corpus import documents, generate_text
from walletscore.llm.edit_embedding import WALKS, EditEmbedding, level_for_length
from walletscore.llm.fingerprints import cluster_by_edit_distance, fingerprint, likeness

EMBEDDING = EditEmbedding()
TEXTS = [
    None,
    "",
    "a",
    "\0\U0001f600é",
    *(generate_text(n, n) for n in (20, 21, 300, 2000)),
]


def reference_walk_samples(text: str, level: int) -> list[list[int]]:
    samples = []
    for walk, positions in enumerate(EMBEDDING.places(level).tolist()):
        advance_bits, output, cursor = EMBEDDING.moves_on[:, walk], [], 0
        while cursor < len(text):
            symbol = ord(text[cursor]) % (len(advance_bits) - 1) + 1
            cursor += int(advance_bits[symbol, len(output) % advance_bits.shape[1]])
            output.append(symbol)
        samples.append([output[pos] if pos < len(output) else 0 for pos in positions])
    return samples


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["#" + text[pos], "#", ""]) + text[pos + 1 :]
    return text


def test_fingerprints_match_reference_walk_at_native_and_higher_levels():
    fingerprints = EMBEDDING.fingerprints(pa.array(TEXTS))
    coarse_samples = EMBEDDING.at_level(fingerprints, fingerprints[:, 0] + 2)
    for text, native, coarse in zip(
        [text or "" for text in TEXTS], fingerprints, coarse_samples, strict=True
    ):
        level = level_for_length(len(text))
        assert [native[0], native[1:].reshape(WALKS, -1).tolist()] == [
            level,
            reference_walk_samples(text, level),
        ]
        assert coarse.tolist() == reference_walk_samples(text, level + 2)


def test_similarity_decreases_with_edit_count_and_reflects_suffix_changes():
    texts = [generate_text(seed, 100 + 40 * seed) for seed in range(30)]
    rng = Random(0)
    fingerprints = EMBEDDING.fingerprints(pa.array(texts))

    def mean_similarity(edited_texts: list[str]) -> float:
        return EMBEDDING.likeness(
            fingerprints, EMBEDDING.fingerprints(pa.array(edited_texts))
        ).mean()

    means = [
        mean_similarity([apply_random_edits(text, n, rng) for text in texts])
        for n in (0, 2, 16, 300)
    ]
    assert (
        means[0] == 1
        and means[1] > 0.85
        and means[3] < 0.3
        and (np.diff(means) < 0).all()
    )
    suffix_edited_texts = [
        text[: len(text) * 3 // 4] + "#" * (len(text) // 4) for text in texts
    ]
    assert 0.7 < mean_similarity(suffix_edited_texts) < 0.8


def test_similarity_column_treats_null_as_empty_and_matches_identical_texts(spark):
    pairs = [
        (None, ""),
        ("", "some text"),
        (generate_text(0, 30_000),) * 2,
        (generate_text(1, 99), generate_text(2, 99)),
    ]
    df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    actual = df.select(likeness(fingerprint("one"), fingerprint("other"))).collect()
    assert [value for (value,) in actual[:3]] == [1, 0, 1] and actual[3][0] < 0.2


def test_null_fingerprint_is_treated_as_empty_text(spark):
    df = spark.createDataFrame(
        [("", None), ("some text", None)], "text string, missing binary"
    )
    actual = df.coalesce(1).select(likeness(fingerprint("text"), "missing")).collect()
    assert actual == [(1,), (0,)]


def test_clusters_only_near_duplicates(spark):
    rng = Random(0)
    texts = [generate_text(seed, 150 + 10 * seed) for seed in range(40)]
    rows = [
        *enumerate(texts),
        *(
            (100 + doc_id, apply_random_edits(text, 1 + doc_id % 3, rng))
            for doc_id, text in enumerate(texts)
        ),
        *((200 + doc_id, text + "#" * 15) for doc_id, text in enumerate(texts)),
        *[(300, None), (301, ""), (301, ""), (None, texts[0])],
    ]
    classes = cluster_by_edit_distance(
        documents(spark, rows, "node digest bucket")
    ).collect()
    assert Counter(doc_id for doc_id, _ in classes) == Counter(
        doc_id for doc_id, _ in rows
    )
    class_by_doc = dict(classes)
    assert sum(class_by_doc[100 + doc_id] == doc_id for doc_id in range(40)) >= 37
    assert all(
        class_by_doc[doc_id] == doc_id for doc_id in [*range(40), *range(200, 240)]
    )
    assert (class_by_doc[301], class_by_doc[None]) == (300, None)


def test_empty_input_returns_no_classes(spark):
    assert cluster_by_edit_distance(documents(spark, [])).collect() == []
