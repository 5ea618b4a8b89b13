"""Tests for repeat detection and substring deduplication against a brute-force reference."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text
from walletscore.llm.queries import repeated_passages
from walletscore.llm.repeats import (
    RepeatSearchConfig,
    remove_repeats,
    find_repeat_groups,
    deduplicate_substrings,
)
from walletscore.llm.suffix_array import find_maximal_repeats


def brute_force_removals(rows: list[tuple], min_length: int) -> Counter:
    """Return a multiset of the expected (ID, byte length, removed spans, kept bytes) per row."""
    ranked_docs = [
        (float("inf") if id is None else id, id, (text or "").encode())
        for id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, text in sorted(ranked_docs, key=lambda row: row[0]):
        for start in range(len(text) - min_length + 1):
            min_rank_by_window.setdefault(text[start : start + min_length], rank)
    results = Counter()
    for rank, id, text in ranked_docs:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if min_rank_by_window[text[start : start + min_length]] < rank:
                removal_mask[start : start + min_length] = True
        spans = (
            np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        kept_bytes = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        results[id, len(text), tuple(map(tuple, spans)), kept_bytes] += 1
    return results


def collect_removals(docs_df, config: RepeatSearchConfig) -> Counter:
    rows = remove_repeats(docs_df, config).collect()
    return Counter(
        (r.rest.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept) for r in rows
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 200]), max_size=12), max_size=6),
    st.integers(1, 4),
)
def test_finds_all_occurrences_of_every_maximal_repeat(strings, min_length):
    occurrences_by_substring = defaultdict(list)
    for string_idx, string in enumerate(strings):
        padded = [("start", string_idx), *string, ("end", string_idx)]
        for start in range(len(string)):
            for stop in range(start + min_length, len(string) + 1):
                occurrences_by_substring[tuple(string[start:stop])].append(
                    (string_idx, start, padded[start], padded[stop + 1])
                )
    expected = sorted(
        (len(substring), [occ[:2] for occ in occurrences])
        for substring, occurrences in occurrences_by_substring.items()
        if len({occ[2] for occ in occurrences}) > 1
        and len({occ[3] for occ in occurrences}) > 1
    )
    matrix = np.array(
        [string + [0] * (12 - len(string)) for string in strings], np.uint8
    )
    repeats = find_maximal_repeats(
        matrix.reshape(-1, 12), np.array([*map(len, strings)], int), min_length
    )
    groups = groupby(zip(*repeats, strict=True), key=lambda entry: entry[:2])
    assert (
        sorted((key[1], sorted(entry[2:] for entry in group)) for key, group in groups)
        == expected
    )


def test_edge_case_removals_match_brute_force(spark):
    passage = generate_text(0, 80)
    rows = [
        *[
            (5, None),
            (6, ""),
            (-(2**63), "x" * 49),
            (7, "x" * 50),
            (8, "x" * 51),
            (8, "x" * 60),
        ],
        *[
            (9, f"{generate_text(1, 9)} {passage}"),
            (3, passage[100:]),
            (None, passage),
            (None, passage),
        ],
        *[
            (10, generate_text(2, 30) * 3),
            (11, generate_text(3, 30)),
            (11, generate_text(3, 30)),
            (12, "x" * 49),
        ],
        *[
            (13, "é" * 40 + "ä"),
            (14, "ü" + "é" * 40 + "ö"),
            (15, "\0" * 70),
            (16, "a" + "\0" * 55),
        ],
        *[
            (17, generate_text(4, 60_000)),
            (2**63 - 2, generate_text(4, 60_000)[7:-9] + "!" + "x" * 50),
        ],
    ]
    docs_df = documents(spark, rows, "part rest kept spans")
    assert collect_removals(docs_df, RepeatSearchConfig()) == brute_force_removals(
        rows, 50
    )


@pytest.mark.parametrize("common_anchor_docs", [3, 1000])
def test_dense_repeats_match_brute_force_with_and_without_skew_handling(
    spark, common_anchor_docs
):
    rng = Random(0)
    rows = [(id, "".join(rng.choices("ab", k=rng.randrange(90)))) for id in range(150)]
    config = RepeatSearchConfig(13, common_anchor_docs, block_bytes=2000)
    assert collect_removals(documents(spark, rows), config) == brute_force_removals(
        rows, 13
    )


def test_sample_corpus_matches_brute_force(spark, small_book):
    table = pq.read_table(f"{small_book}/documents.parquet", columns=["doc_id", "text"])
    removals = brute_force_removals(
        [tuple(row.values()) for row in table.to_pylist()], 50
    )
    expected = [
        (
            id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for id, n_bytes, spans, kept_bytes in removals
    ]
    assert sorted(map(tuple, repeated_passages(spark, small_book).collect())) == sorted(
        expected
    )


def test_long_passage_occurrences_form_single_group(spark):
    passage = generate_text(0, 200)
    other_passage = generate_text(1, 40)
    n_bytes = len(passage.encode())
    rows = [(1, f"A{passage}B"), (2, f"CC{passage}D{passage}"), (3, passage)]
    rows += [(4, other_passage), (5, other_passage), (6, generate_text(2, 30) * 2)]
    groups = defaultdict(list)
    for row in find_repeat_groups(documents(spark, rows)).collect():
        groups[row.group_id].append((row.doc_id, row.start, row.length))
    assert sorted(map(sorted, groups.values())) == [
        [(1, 1, n_bytes), (2, 2, n_bytes), (2, n_bytes + 3, n_bytes), (3, 0, n_bytes)],
        [(4, 0, len(other_passage.encode())), (5, 0, len(other_passage.encode()))],
    ]


def test_deduplication_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(0, 30)
    rows = [(1, f"{passage}ä"), (2, f"new {passage}ö end"), (3, passage), (4, None)]
    deduped_df = deduplicate_substrings(documents(spark, rows, "kept rest"))
    assert deduped_df.columns == ["doc_id", "text", "kept", "rest"]
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        rows[0],
        (2, "new  end"),
        (4, ""),
    ]
