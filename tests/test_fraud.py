"""Tests for the fraud forest on a synthetic log with fraud in one channel's top 0.5% of values."""

from collections import Counter
from math import ceil, nan
from statistics import fmean

import pytest

from tests.building import make_df, collect_rows, write_tables
from walletscore.jobs.fraud import score_transactions, train_fraud_forest
from walletscore.models.forest import ForestParams
from walletscore.sources.registry import Registry
from walletscore.sources.tables import table_path


def train_and_collect(spark, base_dir, transactions: list[dict]) -> list[dict]:
    log_path = table_path(write_tables(base_dir, txn_log=transactions), "txn_log")
    paths = (log_path, str(base_dir / "registry"), str(base_dir / "out"))
    return collect_rows(train_fraud_forest(spark, *paths, params=ForestParams(30, 6)))


def test_learns_fraud_in_upper_tail_and_scores_new_transactions(spark, tmp_path):
    channels = ["web", "Web", None, "web "]
    transactions = [
        {
            "value": i // 2,
            "channel_id": channels[i // 2 % 4],
            "product_category": f"memo {i}",
        }
        | {"fraud_result": int(i >= 39_800 and i // 2 % 4 == 2)}
        for i in range(40_000)
    ]
    invalid_rows = [
        {"value": nan, "fraud_result": 1},
        {"value": 1},
        {"value": 1, "fraud_result": 2},
    ]
    rows = train_and_collect(spark, tmp_path, transactions + invalid_rows)
    assert Counter(row["value"] for row in rows) == Counter(
        row["value"] for row in transactions
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    fraud_scores = [row["probability"] for row in test_rows if row["fraud_result"]]
    assert (len(test_rows), len(fraud_scores)) == (ceil(len(transactions) / 5), 10)
    expected_ap = fmean(
        fmean(
            row["fraud_result"] for row in test_rows if row["probability"] >= threshold
        )
        for threshold in fraud_scores
    )
    registry = Registry(spark, str(tmp_path / "registry"))
    recorded_ap = registry.table("runs").first().average_precision
    assert (
        rows[0]["average_precision"] == recorded_ap == pytest.approx(expected_ap)
        and expected_ap > 0.7
    )

    new_rows = [
        {"value": 19_999, "channel_id": channel} for channel in (None, "web", "unseen")
    ]
    high_risk, low_risk, unseen = score_transactions(
        make_df(spark, "txn_log", new_rows), registry, 1
    ).collect()
    assert high_risk.probability > low_risk.probability and 0 <= unseen.probability <= 1


@pytest.mark.parametrize("frauds", [0, 1])
def test_rejects_class_with_fewer_than_two_rows(spark, tmp_path, frauds):
    transactions = [{"value": i, "fraud_result": int(i < frauds)} for i in range(9)]
    with pytest.raises(ValueError, match="class 1 has fewer than two rows"):
        train_and_collect(spark, tmp_path, transactions)
