"""Test weighted MinHash against brute force, plus bucket linking and connected components."""

from collections import Counter
from collections.abc import Iterable
from itertools import combinations, pairwise
from math import log
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text, replace_word
from walletscore.llm.components import connected_components
from walletscore.llm.linking import link_buckets
from walletscore.llm.weighted_minhash import (
    consistent_samples,
    find_duplicate_classes,
    deduplicate_by_class,
)


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_duplicate_classes(texts: dict[int, str]) -> dict[int, int]:
    words_by_doc = {
        doc_id: text.lower().encode().split() for doc_id, text in texts.items()
    }
    term_freq = {
        doc_id: Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for doc_id, words in words_by_doc.items()
    }
    doc_freq = Counter(shingle for counts in term_freq.values() for shingle in counts)
    num_docs = len(texts)
    idf = {
        shingle: 1 + log(num_docs / count) + log(num_docs)
        for shingle, count in doc_freq.items()
    }
    total_weight = {
        doc_id: sum(idf[key] * count for key, count in counts.items())
        for doc_id, counts in term_freq.items()
    }

    def is_similar(left: int, right: int) -> bool:
        shared = term_freq[left].keys() & term_freq[right].keys()
        intersection = sum(
            idf[key] * min(term_freq[left][key], term_freq[right][key])
            for key in shared
        )
        return intersection >= 0.8 * (
            total_weight[left] + total_weight[right] - intersection
        )

    return brute_force_components(
        texts, (pair for pair in combinations(texts, 2) if is_similar(*pair))
    )


@pytest.mark.parametrize("factor", [1.0, 1.3, 4.0])
def test_sample_collision_rate_matches_weighted_jaccard(factor):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 700, np.uint64)
    weights_a, weights_b = np.tile(rng.uniform(0.1, 30, 700).astype(np.float32), (2, 1))
    weights_b[:350] *= factor
    weights_a[:40] = weights_b[-40:] = 0
    samples = [
        consistent_samples((keys[w > 0], w[w > 0]), 4000, 0)
        for w in (weights_a, weights_b)
    ]
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(samples[0] == samples[1]) == pytest.approx(jaccard, abs=0.025)


def test_duplicate_classes_match_brute_force(spark, small_book):
    table = pq.read_table(f"{small_book}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"], strict=True))
    edited_text = generate_text(0, 150)
    rng = Random(0)
    for step in range(12):
        texts[1000 + step] = edited_text = replace_word(
            edited_text, 12 * step, f"drift{step}"
        )
    for copy in range(60):
        texts[2000 + copy] = generate_text(1, 120)
        for edit in range(copy % 5):
            word = f"edit{copy}x{edit}"
            texts[2000 + copy] = replace_word(
                texts[2000 + copy], rng.randrange(120), word
            )
    expected = brute_force_duplicate_classes(texts)
    assert (
        expected[1011] == 1000
        and 1 < len({expected[2000 + copy] for copy in range(60)}) < 40
    )
    assert (
        dict(find_duplicate_classes(documents(spark, list(texts.items()))).collect())
        == expected
    )


def test_clusters_and_deduplicates_edge_case_rows(spark, as_if_huge):
    long_text = generate_text(0, 60_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two Wörds"),
            (5, "two\twÖrds "),
            (6, "two"),
        ],
        *[
            (7, long_text),
            (8, replace_word(long_text, 9, "x")),
            (9, long_text[: len(long_text) // 2]),
        ],
        *[
            (10, generate_text(1, 9)),
            (10, generate_text(1, 9)),
            (None, "two"),
            (None, "two"),
        ],
    ]
    docs = documents(spark, rows, "part node class_id row n id")
    classes_df = find_duplicate_classes(docs)
    doc_ids = [doc_id for doc_id, _ in rows]
    expected = [1, 1, 1, 4, 4, 6, 7, 7, 9, 10, 10, None, None]
    assert Counter(map(tuple, classes_df.collect())) == Counter(
        zip(doc_ids, expected, strict=True)
    )
    deduped_df = deduplicate_by_class(docs, classes_df)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 6, 7, 9, 10, None, None]
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 140)), (500, 500)]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(1)
    )
    assert dict(actual_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_large_bucket_is_fully_linked_without_all_pairs_comparison(spark):
    pair_counts = []

    def verify_candidates(panels_df):
        assert panels_df.groupBy("panel").count().agg(F.max("count")).first()[0] < 300
        pivots_df = panels_df.filter("pivot").selectExpr("panel", "node AS other")
        pairs_df = (
            panels_df.filter("NOT pivot")
            .join(pivots_df, "panel")
            .select("node", "other")
        )
        pair_counts.append(pairs_df.count())
        return pairs_df.filter(
            "(node < 1000 AND other < 1000) OR node + other IN (1500, 2001)"
        )

    members_df = spark.range(1004).selectExpr(
        "7L AS bucket", "id AS node", "0 AS traits"
    )
    actual_df = link_buckets(
        members_df, lambda left, right: F.lit(True), verify_candidates
    )
    assert dict(actual_df.collect()) == dict.fromkeys(range(1, 1004), 0)
    assert sum(pair_counts) < 6000
