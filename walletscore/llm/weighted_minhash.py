"""Near-duplicate detection using weighted MinHash over TF-IDF word shingles.

Each document is a vector of shingle weights. Two documents are near duplicates if their weighted
Jaccard similarity (the sum of element-wise minima over the sum of maxima) meets a threshold.
Improved consistent weighted sampling (Ioffe, 2010) draws samples whose collision probability equals
that similarity. Documents that collide on an entire LSH band become candidates and are verified
exactly.

Document frequencies are computed over the whole corpus. They also show how much of a document's
weight comes from shingles unique to it. This bounds its similarity to any other document, so most
documents can be pruned before sampling.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from walletscore.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    split_batches_by_size,
    distinct_per_text,
    flatten_bytes,
    mix64,
    hash_shingles,
    hash_spans,
    split_words,
)
from walletscore.llm.blocks import BLOCK_BYTES, DocumentBlocks, get_document_frequencies
from walletscore.llm.linking import assign_document_classes, link_buckets, with_nodes
from walletscore.llm.tables import stored, materialize_result
from walletscore.operators.skew import lookup_join

# Prevents floating-point error in weight sums from rejecting a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6
_TEXT_BYTES_PER_STEP = 2**20
_SHINGLES_PER_STEP = 256

_VECTOR_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "shared": pa.float64(),
        "private": pa.float64(),
    }
)

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """Weighted MinHash and LSH settings.

    With the defaults, the false negative rate is 1 in 2,800 at the threshold and negligible at 0.9.

    A shingle's weight is ``tf * (1 + ln(N / df) + idf_floor * ln N)``. Shingles shared by a large
    cluster of near duplicates have a low IDF, so without the floor the few differing shingles would
    dominate and split the cluster.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 5
    idf_floor: float = 1.0
    seed: int = 0
    block_bytes: int = BLOCK_BYTES

    def weights(
        self, term_freqs: np.ndarray, doc_freqs: np.ndarray, documents: int
    ) -> np.ndarray:
        return term_freqs * (
            1 + np.log(documents / doc_freqs) + self.idf_floor * log(documents)
        )

    def reached_by(self, intersection: Column | np.ndarray, union: Column | np.ndarray):
        return intersection >= (self.threshold - _ROUNDING_TOLERANCE) * union


def count_shingles(rows: pa.Table, shingle_words: int) -> tuple[np.ndarray, ...]:
    """Return ``distinct_per_text`` for the shingles of lowercased, whitespace-separated words."""
    chunks = []
    for batch in split_batches_by_size(
        rows.select(["text"]).to_batches(), "text", _TEXT_BYTES_PER_STEP
    ):
        data, offsets = flatten_bytes(pc.utf8_lower(batch["text"]))
        starts, lengths, word_counts = split_words(data, offsets)
        shingles = hash_shingles(
            hash_spans(data, starts, lengths), word_counts, shingle_words
        )
        chunks.append(distinct_per_text(*shingles))
    return tuple(map(np.concatenate, zip(*chunks, strict=True)))


def _uniforms(hashes: np.ndarray) -> list[np.ndarray]:
    """Derive five uniform variates in (0, 1) from each hash."""
    uint16_view = hashes.view(np.uint16)
    parts = [
        *(uint16_view[:, i::4] for i in range(4)),
        (hashes * GOLDEN_GAMMA).view(np.uint16)[:, 3::4],
    ]
    return [(part + np.float32(0.5)) * np.float32(2**-16) for part in parts]


def consistent_samples(vector: Vector, num_samples: int, seed: int) -> np.ndarray:
    """Return the MinHash signature: a hash of each sample's shingle and quantized log weight."""
    sample_seeds = mix64(
        np.arange(num_samples, dtype=np.uint64) + np.uint64(seed * num_samples + 1)
    )
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(vector[0]), _SHINGLES_PER_STEP):
        shingles, weights = (
            column[start : start + _SHINGLES_PER_STEP] for column in vector
        )
        hashes = mix64(sample_seeds[:, None] ^ shingles)
        r1, r2, c1, c2, beta = _uniforms(hashes)
        r, c = -np.log(r1 * r2), -np.log(c1 * c2)
        t = np.floor(np.log(weights) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = np.arange(num_samples), log_a.argmin(axis=1)
        samples = hashes[min_idx] + t[min_idx].astype(np.int64).view(np.uint64)
        signature = np.where(log_a[min_idx] < min_log_a, samples, signature)
        min_log_a = np.minimum(log_a[min_idx], min_log_a)
    return signature


def _compute_block_weights(
    settings: MinHash, documents: int, _: int, rows: pa.Table, parcels: pa.Table
) -> pa.Table:
    """Return TF-IDF vectors for documents with enough shared weight to have a near duplicate."""
    shingles, term_freqs, shingle_counts = count_shingles(rows, settings.shingle_words)
    doc_freqs = get_document_frequencies(shingles, parcels)
    offsets = lengths_to_offsets(shingle_counts)
    weights = settings.weights(term_freqs, doc_freqs, documents).astype(np.float32)
    total = np.add.reduceat(weights, offsets[:-1], dtype=float)
    shared = np.add.reduceat(weights * (doc_freqs > 1), offsets[:-1], dtype=float)
    vectors, doc_ids = [], rows["doc_id"].to_pylist()
    for row in np.flatnonzero(settings.reached_by(shared, total)):
        buffers = [
            column[offsets[row] : offsets[row + 1]].tobytes()
            for column in (shingles, weights)
        ]
        digest = blake2b(b"".join(buffers), digest_size=16).digest()
        values = (doc_ids[row], digest, *buffers, shared[row], total[row] - shared[row])
        vectors.append(dict(zip(_VECTOR_SCHEMA.names, values, strict=True)))
    return pa.Table.from_pylist(vectors, _VECTOR_SCHEMA)


def _iter_vectors(rows: pa.Table | pa.RecordBatch) -> Iterator[Vector]:
    for shingles, weights in zip(rows["shingles"], rows["weights"], strict=True):
        yield np.frombuffer(shingles.as_buffer(), "<u8"), np.frombuffer(
            weights.as_buffer(), "<f4"
        )


def _compute_lsh_buckets(
    settings: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_samples = settings.bands * settings.band_samples
    for batch in batches:
        vectors = _iter_vectors(batch)
        signatures = np.array(
            [
                consistent_samples(vector, num_samples, settings.seed)
                for vector in vectors
            ],
            "u8",
        )
        buckets = (
            mix64(signatures)
            .reshape(-1, settings.band_samples)
            .sum(axis=1)
            .view(np.int64)
        )
        row_idx = np.repeat(np.arange(len(batch)), settings.bands)
        yield batch.select(["node", "traits"]).take(row_idx).append_column(
            "bucket", pa.array(buckets)
        )


def _verify_candidates(settings: MinHash, candidates: pa.Table) -> pa.Table:
    """Compare each pivot with all members at once and return edges between matching components."""
    members = candidates.filter(pc.invert(candidates["pivot"]))
    pivots = candidates.filter(candidates["pivot"])
    shingles, offsets = flatten_bytes(members["shingles"])
    vocab, vocab_idx = np.unique(shingles.view("<u8"), return_inverse=True)
    weights = flatten_bytes(members["weights"])[0].view("<f4")
    starts = offsets[:-1] // 8
    totals = np.add.reduceat(weights, starts, dtype=float)
    components = np.unique(candidates["component"])
    member_idx = np.searchsorted(components, members["component"])
    labels = components.copy()
    for pivot_idx, (pivot_shingles, pivot_weights) in zip(
        components.searchsorted(pivots["component"]), _iter_vectors(pivots)
    ):
        idx = np.minimum(vocab.searchsorted(pivot_shingles), len(vocab) - 1)
        dense_pivot = np.zeros(len(vocab), np.float32)
        dense_pivot[idx[vocab[idx] == pivot_shingles]] = pivot_weights[
            vocab[idx] == pivot_shingles
        ]
        intersection = np.add.reduceat(
            np.minimum(weights, dense_pivot[vocab_idx]), starts, dtype=float
        )
        is_match = settings.reached_by(
            intersection, totals + pivot_weights.sum(dtype=float) - intersection
        )
        labels[np.isin(labels, labels[member_idx[is_match]])] = labels[pivot_idx]
    return pa.table(
        {
            "node": components[labels != components],
            "other": labels[labels != components],
        }
    )


def _build_duplicate_classes(docs: DataFrame, settings: MinHash) -> DataFrame:
    blocks = DocumentBlocks(
        docs.select("doc_id", "text").dropna(subset="doc_id"), settings.block_bytes
    )
    shingle_words = settings.shingle_words
    doc_freqs = blocks.document_frequencies(
        lambda rows: count_shingles(rows, shingle_words)[0]
    )
    compute_weights = partial(_compute_block_weights, settings, blocks.documents)
    vectors = stored(
        blocks.deliver(doc_freqs, compute_weights, from_arrow_schema(_VECTOR_SCHEMA))
    )
    nodes = stored(with_nodes(vectors))

    def get_vectors(node_ids: DataFrame) -> DataFrame:
        """Return the given nodes' vectors, filtering before any shuffle because rows are wide."""
        distinct_ids = stored(node_ids.select("node").distinct())
        return lookup_join(
            vectors.withColumnRenamed("doc_id", "node"),
            distinct_ids,
            "node",
            "left_semi",
        )

    def can_meet_threshold(left: Column, right: Column) -> Column:
        max_intersection = F.least(left["shared"], right["shared"])
        min_union = (
            F.greatest(left["shared"], right["shared"])
            + left["private"]
            + right["private"]
        )
        return settings.reached_by(max_intersection, min_union)

    def verify_group(candidates: pa.Table) -> pa.Table:
        return _verify_candidates(settings, candidates)

    def find_verified_edges(candidate_groups: DataFrame) -> DataFrame:
        candidates = stored(candidate_groups)
        candidate_vectors = candidates.join(
            get_vectors(candidates).select("node", "shingles", "weights"), "node"
        )
        return candidate_vectors.groupBy("panel").applyInArrow(
            verify_group, "node long, other long"
        )

    unique_vectors = get_vectors(nodes).withColumn(
        "traits", F.struct("private", "shared")
    )
    schema = unique_vectors.select(
        "node", "traits", F.col("node").alias("bucket")
    ).schema
    members = unique_vectors.mapInArrow(partial(_compute_lsh_buckets, settings), schema)
    return assign_document_classes(
        docs, nodes, link_buckets(members, can_meet_threshold, find_verified_edges)
    )


def find_duplicate_classes(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its near-duplicate cluster.

    Clusters are the connected components of near-duplicate pairs. Matching ignores case and the
    type of whitespace. A text shorter than a shingle counts as one shingle, so all null, empty and
    blank texts form one class. Exact duplicates are sampled once, and texts are never truncated.
    Rows that share an id get the smallest of their class ids, and rows with a null id have no
    class. Other columns are ignored.
    """
    return materialize_result(
        partial(_build_duplicate_classes, docs, settings), docs.sparkSession
    )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one row per class, with the smallest id and all columns. Rows with null ids are kept."""
    aggregates = (F.min("class_id").alias("id"), F.count("*").alias("n"))
    duplicates = stored(
        classes.dropna()
        .groupBy("doc_id")
        .agg(*aggregates)
        .where("id != doc_id OR n > 1")
    )
    unique_docs = lookup_join(docs, duplicates.select("doc_id"), "doc_id", "left_anti")
    repeated_ids = duplicates.where("id = doc_id").select("doc_id")
    deduplicated_docs = (
        lookup_join(docs, repeated_ids, "doc_id", "left_semi")
        .select(F.struct("*").alias("row"))
        .groupBy("row.doc_id")
        .agg(F.expr("max_by(row, nvl(row.text, '')) AS row"))
    )
    return deduplicated_docs.select("row.*").unionByName(unique_docs)
