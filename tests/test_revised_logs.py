"""Tests for predictors over a log that still contains superseded rows. All data is synthetic."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.building import at, make_df, to_money, write_tables
from walletscore.operators.features import ACTIVITY_SCHEMA, account_predictors
from walletscore.operators.skew import MIN_HOT_ROWS
from walletscore.sources import storage
from walletscore.sources.tables import table_path
from walletscore.streaming.decisions import DecisionTracker
from walletscore.streaming.inboxes import CSV_DELIVERIES
from walletscore.streaming.replay import replay_with_restart

SCHEMA = f"{ACTIVITY_SCHEMA}, load bigint"
MAX_AMOUNT = Decimal("9999999999999999.99")


@pytest.mark.parametrize("min_hot_rows", [20, 75_000])
def test_predictors_from_revisions_match_the_merged_log(spark, configure, min_hot_rows):
    choice, start = Random(0).choice, at("2025-01-01")
    timestamps = [
        None,
        *(start + timedelta(10 * i, 0, micros) for i in range(8) for micros in (0, 1)),
    ]
    txn_ids = [None, *range(60)]
    account_ids = [None, *[1] * 20, *range(2, 30)]
    amounts = [None, Decimal("0.01"), Decimal("-7.50"), Decimal("1200.00")]
    rows = [
        tuple(map(choice, (txn_ids, account_ids, timestamps, amounts, (0, 0, 1, 2))))
        for _ in range(900)
    ]
    rows += [(txn_id, 40, start, MAX_AMOUNT, 0) for txn_id in range(15)]
    rows += [
        (1, 41, start, MAX_AMOUNT, 0),
        (1, 41, None, None, 1),
        (1, 42, start, None, 0),
    ]
    latest_revisions = {row[:2]: row[4] for row in sorted(rows, key=lambda row: row[4])}
    merged_rows = [
        row for row in rows if row[0] is None or row[4] == latest_revisions[row[:2]]
    ]
    expected = sorted(account_predictors(make_df(spark, SCHEMA, merged_rows)).collect())

    configure(MIN_HOT_ROWS, min_hot_rows)
    actual_df = account_predictors(make_df(spark, SCHEMA, rows), revision="load")
    assert sorted(actual_df.collect()) == expected


def test_predictors_are_empty_when_all_rows_are_retracted(spark):
    rows = [(1, 1, at("2025-01-01"), to_money(5), 0), (1, 1, None, None, 1)]
    assert (
        account_predictors(make_df(spark, SCHEMA, rows), revision="load").collect()
        == []
    )


def test_processing_a_delivery_does_not_copy_account_history(
    spark, odd_book, tmp_path, monkeypatch
):
    history = [
        (txn_id, 1, None, to_money(10), None, at("2025-06-01")) for txn_id in range(100)
    ]
    log_path = table_path(write_tables(tmp_path / "book", txn_log=history), "txn_log")
    feed = [(1, "a.csv", 1, at("2025-06-05"), "7,1,,110,,2025-06-01T00:00:00Z,,,,,,,")]
    original_write = storage.write_table
    written_row_counts = []

    def write_and_count(df, path):
        written_df = original_write(df, path)
        written_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(storage, "write_table", write_and_count)
    tracker = DecisionTracker(spark, odd_book, str(tmp_path / "out"), log_path)
    feed_df = make_df(spark, "txn_feed", feed)
    replay_with_restart(feed_df, "delivered_at", tracker.start, 1, CSV_DELIVERIES)
    assert tracker.read().select("txn_count", "amount_mean").collect() == [(100, 11)]
    assert max(written_row_counts) == 1
