"""Tests for M-tree vector search against brute-force pairwise scoring."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from walletscore.llm.mtree import bulk_load, search
from walletscore.llm.vector_search import build_index, quantize, top_inner_products

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def run_vector_search(
    vectors: np.ndarray, query_ids: np.ndarray, page_size: int
) -> tuple[list, int]:
    pages = bulk_load(np.arange(len(vectors)), vectors, page_size)
    assert all(len(page.targets) <= page_size for page in pages)
    traversals = list(search(pages, query_ids, vectors[query_ids], 3))
    matches = [
        match
        for traversal in traversals
        for match in zip(*traversal.matches(), strict=True)
    ]
    return sorted(matches), sum(traversal.products_computed for traversal in traversals)


def brute_force_top_k(vectors: np.ndarray, query_ids: np.ndarray) -> list:
    scores = vectors[query_ids].astype(object) @ vectors.T.astype(object)
    return sorted(
        (query_id, neighbor_id, row[neighbor_id])
        for query_id, row in zip(query_ids, scores, strict=True)
        for neighbor_id in [
            idx for idx in np.argsort(-row, kind="stable") if idx != query_id
        ][:3]
    )


@settings(deadline=None, max_examples=150)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 70), st.integers(0, 3)),
        elements=st.integers(-4, 4),
    ),
    st.sampled_from([1, 300_000_001]),
    st.integers(2, 9),
)
def test_ties_duplicates_and_large_values_match_brute_force(vectors, scale, page_size):
    vectors, query_ids = vectors * scale, np.arange(len(vectors))
    assert run_vector_search(vectors, query_ids, page_size)[0] == brute_force_top_k(
        vectors, query_ids
    )


def test_pruning_skips_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 1, (40, 12))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        np.repeat(centroids, 150, axis=0) + rng.normal(0, 15, (6000, 12))
    ).astype(np.int64)
    query_ids = np.arange(0, 6000, 100)
    matches, n_products = run_vector_search(vectors, query_ids, 32)
    assert matches == brute_force_top_k(vectors, query_ids)
    assert n_products < 0.15 * len(query_ids) * len(vectors)


def test_handles_ragged_and_duplicate_vectors_across_shards_and_blocks(spark):
    rows = [
        *[(0, [1.0, 2.0])] * 2,
        (1, [3.0]),
        (2, []),
        (3, [1.0, 1.0, 5.0]),
        (None, [9.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).coalesce(1)
    vectors_df = quantize(
        embeddings_df.selectExpr("*", "1 AS vector", "2 AS shard"), scale=1
    )
    matches_df = top_inner_products(
        build_index(vectors_df), vectors_df.filter("vec_id < 2"), 5, block_rows=2
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        *[(0, 1, 1, 3), (0, 2, 3, 3), (0, 3, 2, 0)],
        *[(1, 1, 0, 3), (1, 2, 0, 3), (1, 3, 3, 3), (1, 4, 2, 0)],
    ]


def test_empty_table_returns_no_matches(spark):
    vectors_df = quantize(spark.createDataFrame([], EMBEDDINGS_SCHEMA).coalesce(1))
    assert top_inner_products(build_index(vectors_df), vectors_df, 5).collect() == []
