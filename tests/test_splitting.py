from collections import Counter

import numpy as np
import pytest

from tests.building import make_df, collect_rows, read_rows
from walletscore.operators import splitting
from walletscore.plans.training import stratified_split


def make_labelled_df(spark, labels):
    return make_df(spark, "account_id bigint, is_high_risk int", enumerate(labels))


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 7, 1: 3}, {0: 1, 1: 1}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({0: 10, 1: 5}, {0: 2, 1: 1}),
        ({1: 11}, {1: 3}),
        ({0: 10**15 + 1, 1: 10**15}, {0: 2 * 10**14 + 1, 1: 2 * 10**14}),
        ({}, {}),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(sizes, quotas):
    assert splitting.holdout_quotas(sizes) == quotas


def test_balanced_weights_match_worked_example(spark):
    train_df = splitting.with_split(make_labelled_df(spark, [0] * 7 + [1] * 3)).filter(
        "split = 'train'"
    )
    weights = (
        splitting.with_balanced_weights(train_df)
        .select("is_high_risk", "weight")
        .collect()
    )
    assert Counter(weights) == {(0, 2 / 3): 6, (1, 2): 2}


@pytest.mark.parametrize(
    ("labels", "message"), [([0, 0, 1], "only one row"), ([0, 0, None], "0 or 1")]
)
def test_split_rejects_single_row_class_and_null_labels(spark, labels, message):
    with pytest.raises(ValueError, match=message):
        splitting.with_split(make_labelled_df(spark, labels))


def test_stratified_split_matches_class_quotas(spark, any_book):
    input_labels = {
        row["account_id"]: row["is_high_risk"]
        for row in read_rows(any_book, "training_rows")
    }
    rows = collect_rows(stratified_split(spark, any_book))
    assert sorted((row["account_id"], row["is_high_risk"]) for row in rows) == sorted(
        input_labels.items()
    )
    quotas = splitting.holdout_quotas(Counter(input_labels.values()))
    assert (
        Counter(row["is_high_risk"] for row in rows if row["split"] == "test") == quotas
    )
    assert all(row["class_test_rows"] == quotas[row["is_high_risk"]] for row in rows)


def test_split_depends_on_seed_not_partitioning_or_id_order(spark):
    labelled_df = make_labelled_df(spark, [i % 3 // 2 for i in range(5000)])

    def get_test_ids(df, seed):
        return {
            row.account_id
            for row in splitting.with_split(df, seed).filter("split = 'test'").collect()
        }

    test_ids = get_test_ids(labelled_df, 42)
    assert test_ids == get_test_ids(
        labelled_df.repartition(3).sortWithinPartitions(-labelled_df.account_id), 42
    )
    assert len(test_ids & get_test_ids(labelled_df, 43)) == pytest.approx(200, abs=50)
    assert np.histogram(list(test_ids), 5, (0, 5000))[0] == pytest.approx(
        [200] * 5, abs=50
    )


def test_folds_differ_by_at_most_one_row_per_class(spark):
    folds_df = splitting.with_folds(make_labelled_df(spark, [0] * 13 + [1] * 6), 5)
    sizes = Counter(folds_df.select("is_high_risk", "fold").collect())
    assert [sizes[0, fold] for fold in range(5)] == [3, 3, 3, 2, 2]
    assert [sizes[1, fold] for fold in range(5)] == [2, 1, 1, 1, 1]
