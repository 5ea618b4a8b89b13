"""Tests for the additive model on synthetic effects and the quality classifier on holdout data."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, generate_text
from walletscore.llm.additive import fit_additive_model
from walletscore.llm.quality import (
    FEATURES,
    fit_quality_model,
    filter_by_quality,
    extract_text_features,
)
from walletscore.llm.queries import quality_scores


def test_learns_main_effect_and_interaction_but_not_noise():
    features = np.random.default_rng(0).random((6000, 5))
    in_range = abs(features[:, 0] - 0.5) < 0.4
    labels = (in_range & ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5))).astype(
        float
    )

    def evaluate_accuracy(n_pairs: int) -> float:
        model = fit_additive_model(features[:4000], labels[:4000], n_pairs)
        assert not n_pairs or (1, 3) in model.tables
        assert np.ptp(model.tables.get((4,), 0)) < 0.2 * np.ptp(model.tables[0,])
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    assert evaluate_accuracy(n_pairs=0) < 0.7 and evaluate_accuracy(n_pairs=2) > 0.96


def test_learns_from_few_well_separated_examples():
    features = np.random.default_rng(0).random((24, 3))
    features[:3, 0] += 10
    features[3:6, 1] += 10
    features[6:8, 2] += 10
    model = fit_additive_model(features, (np.arange(24) >= 8).astype(float))
    test_features = np.array([[0.5, 0.5, 0.5], [10.5, 0.5, 0.5], [0.5, 10.5, 0.5]])
    assert (model.probabilities(test_features) >= 0.7).tolist() == [True, False, False]


def test_extracts_features_independently_per_text():
    texts = [None, "", "A b c\nA b c\nlonger, 12#", "x", generate_text(0, 50_000)]
    batch_features = extract_text_features(pa.array(texts))
    per_text_features = [
        extract_text_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert (
        np.allclose(batch_features, per_text_features) and not batch_features[:2].any()
    )
    actual = dict(zip(FEATURES, batch_features[2], strict=True))
    expected = {
        "capital_share": 2 / 23,
        "symbol_share": 1 / 23,
        "short_word_share": 7 / 8,
        "repeated_word_share": 3 / 8,
        "repeated_trigram_share": 1 / 6,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_predicts_holdout_labels(spark, book):
    labels = pq.read_table(f"{book}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"], strict=True))
    rows = quality_scores(spark, book).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in label_by_id]
    assert (
        np.mean([row.predicted == label_by_id[row.doc_id] for row in holdout_rows])
        > 0.93
    )


def test_ignores_invalid_labels_and_leaves_retained_rows_unchanged(spark):
    rows = [
        (id, generate_text(id, 80) if id % 3 else "BUY!! " * (20 + id))
        for id in range(120)
    ]
    docs_df = documents(
        spark,
        [*rows, rows[1], (None, generate_text(0, 80)), (500, None)],
        "label features",
    )
    labels = [(id, int(id % 3 > 0)) for id in range(90)]
    labels += [(None, 0), (91, None), (92, 7), (94, 0), (94, 1), (999, 0), (1, 1)]
    labels = spark.createDataFrame(labels, ["doc_id", "quality"])
    model = fit_quality_model(docs_df, labels, max_rows=70)
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    ids = [row.doc_id for row in filtered_df.collect() if row.text]
    assert ids == [*(id for id in range(120) if id % 3), 1, None]
