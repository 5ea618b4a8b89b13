"""Edit-distance fingerprints and near-duplicate clustering for documents.

Documents that share an LSH band of bits sampled from their fingerprints are candidate pairs.
Candidates are verified by their exact edit distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.llm.arrays import to_binary_array, split_batches_by_size, flatten_bytes
from walletscore.llm.edit_embedding import FINGERPRINT_BYTES, EditEmbedding
from walletscore.llm.linking import assign_document_classes, link_buckets, with_nodes
from walletscore.llm.tables import as_id, text_or_empty, stored

_BATCH_BYTES = 8 * 2**20


def _to_fingerprint_matrix(fingerprints: pa.Array) -> np.ndarray:
    """Return one row per fingerprint. Nulls become all zeros, the fingerprint of an empty text."""
    return flatten_bytes(fingerprints.fill_null(bytes(FINGERPRINT_BYTES)))[0].reshape(
        -1, FINGERPRINT_BYTES
    )


def fingerprint(text: Column | str, seed: int = 0) -> Column:
    """Compute a deterministic binary fingerprint of the whole text, treating null as empty."""

    @F.arrow_udf("binary")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embedding = EditEmbedding(seed)
        for batch in split_batches_by_size(
            (pa.record_batch({"text": x}) for x in batches), "text", _BATCH_BYTES
        ):
            fingerprints = embedding.fingerprints(batch["text"])
            yield to_binary_array(
                fingerprints.ravel(),
                np.arange(len(fingerprints) + 1) * FINGERPRINT_BYTES,
            )

    return embed(text)


def likeness(left_col: Column | str, right_col: Column | str, seed: int = 0) -> Column:
    """Compute the similarity of two fingerprints, from 0 to 1. Unrelated prose scores about 0.07.

    A null fingerprint, such as one from an outer join, is treated as that of an empty text.
    """

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            EditEmbedding(seed).likeness(
                _to_fingerprint_matrix(left), _to_fingerprint_matrix(right)
            )
        )

    return compare(left_col, right_col)


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int = 8,
    num_bands: int = 24,
    band_bits: int = 192,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its near-duplicate cluster.

    Texts are linked if they share a band and their edit distance is at most ``max_edits``. There
    are no false positives, but recall drops as the distance nears the square root of the length.

    Null and empty texts count as exact duplicates, and exact duplicates are embedded only once.
    Rows that share an id get their minimum ``class_id``, and a null id gets a null ``class_id``.
    Other columns are ignored.
    """

    @F.arrow_udf("array<long>")
    def compute_band_keys(fingerprints: pa.Array) -> pa.Array:
        keys = EditEmbedding(seed).band_keys(
            _to_fingerprint_matrix(fingerprints), num_bands, band_bits
        )
        return pa.array(list(keys), pa.list_(pa.int64()))

    texts = docs.select(as_id("doc_id"), text_or_empty("text")).dropna()
    hashed_docs = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    distinct_texts = stored(
        hashed_docs.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.first("text").alias("text")
        )
    )
    members = distinct_texts.select(
        "node",
        F.length("text").alias("traits"),
        F.explode_outer(compute_band_keys(fingerprint("text", seed))).alias("bucket"),
    )

    def verify_candidates(candidate_groups: DataFrame) -> DataFrame:
        candidates = candidate_groups.join(distinct_texts, "node")
        pivots = candidates.filter("pivot").selectExpr(
            "panel", "component AS other", "text AS theirs"
        )
        pairs = (
            candidates.filter("NOT pivot")
            .join(pivots, "panel")
            .filter("component != other")
        )
        matches = pairs.filter(F.levenshtein("text", "theirs", max_edits) >= 0)
        return matches.select("component", "other")

    components = link_buckets(
        members, lambda left, right: F.abs(left - right) <= max_edits, verify_candidates
    )
    return assign_document_classes(docs, with_nodes(hashed_docs), components)
