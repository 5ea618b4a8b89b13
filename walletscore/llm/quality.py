"""Score text quality with an additive model over surface features.

Features are computed from the full text alone: character class ratios, word and line statistics,
and repetition ratios. Scoring takes a few table lookups and requires no shuffle.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.llm.additive import AdditiveModel, fit_additive_model
from walletscore.llm.arrays import (
    split_batches_by_size,
    distinct_per_text,
    flatten_bytes,
    segment_ids,
    hash_shingles,
    hash_spans,
    split_on_separators,
    split_words,
)
from walletscore.llm.tables import as_id, text_or_empty, stored
from walletscore.operators.skew import broadcast_if_small

QUALITY_THRESHOLD = 0.7

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "letter_share": [*string.ascii_lowercase.encode(), *range(128, 256)],
    "capital_share": [*string.ascii_uppercase.encode()],
    "digit_share": [*string.digits.encode()],
    "space_share": [*string.whitespace.encode()],
    "punctuation_share": [*_PROSE_PUNCTUATION.encode()],
    "symbol_share": [
        ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ],
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_word_share",
    "commonest_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_SHORT_WORD_BYTES = 3
_BATCH_BYTES = 2 * 2**20


def _duplicate_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (counts - distinct_per_text(hashes, counts)[2]) / np.maximum(counts, 1)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Null or empty text produces all zeros."""
    data, offsets = flatten_bytes(texts)
    histograms = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    byte_freqs = histograms / np.maximum(np.diff(offsets), 1)[:, None]
    columns = {
        name: byte_freqs[:, codes].sum(axis=1) for name, codes in _BYTE_CLASSES.items()
    }

    starts, lengths, word_counts = split_words(data, offsets)
    *line_spans, line_counts = split_on_separators(data == ord("\n"), offsets)
    hashes = hash_spans(data, starts, lengths)
    text_idx = segment_ids(word_counts)
    inv_word_counts = 1 / np.maximum(word_counts, 1)
    _, term_freqs, distinct_counts = distinct_per_text(hashes, word_counts)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, segment_ids(distinct_counts), term_freqs - 1)
    short_word_counts = np.bincount(text_idx, lengths <= _SHORT_WORD_BYTES, len(texts))
    columns |= {
        "log_words": np.log1p(word_counts),
        "log_word_length": np.log1p(
            np.bincount(text_idx, lengths, len(texts)) * inv_word_counts
        ),
        "log_words_per_line": np.log1p(word_counts / np.maximum(line_counts, 1)),
        "short_word_share": short_word_counts * inv_word_counts,
        "commonest_word_share": max_repeats * inv_word_counts,
        "repeated_word_share": (word_counts - distinct_counts) * inv_word_counts,
        "repeated_trigram_share": _duplicate_ratio(
            *hash_shingles(hashes, word_counts, 3)
        ),
        "repeated_line_share": _duplicate_ratio(
            hash_spans(data, *line_spans), line_counts
        ),
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _feature_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    yield np.empty((0, len(FEATURES)))
    for batch in split_batches_by_size(
        [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
    ):
        yield extract_text_features(batch["text"])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, seed: int = 0
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` from ``docs.text``, joined on ``doc_id``.

    Samples at most ``max_rows`` labelled documents by a seeded hash of their id, and collects their
    features rather than their text to the driver. Labels other than 0 and 1, null ids, and ids with
    conflicting labels are ignored. Rows are deduplicated by id. With no labels, every text
    scores 0.9.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(np.vstack([*_feature_batches(texts)])), pa.list_(pa.float64())
        )

    texts = docs.select(as_id("doc_id"), text_or_empty("text"))
    sampled_labels = stored(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(as_id("doc_id"))
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_rows)
    )
    train_set = (
        texts.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        train_set["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, train_set["label"].to_numpy())


def quality_score(model: AdditiveModel, text_col: str = "text") -> Column:
    """Return the probability that each text is high quality. Nulls are scored as empty strings."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([*map(model.probabilities, _feature_batches(texts))])
        )

    return score_texts(text_or_empty(text_col))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return rows whose text scores at least ``threshold``, unchanged and including duplicates."""
    return docs.filter(quality_score(model) >= threshold)
