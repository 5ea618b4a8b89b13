import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import at, collect_by_key, make_df, to_money, write_tables
from tests.comparing import assert_same_rows, run_sql
from walletscore.operators import features
from walletscore.operators.features import ACTIVITY_SCHEMA
from walletscore.operators.skew import MIN_HOT_ROWS
from walletscore.operators.windows import TrailingWindow, with_trailing_windows
from walletscore.plans import decisions, features_sql
from walletscore.plans import features as plans

# Transaction ID, account ID, timestamp, amount, and the hand-calculated momentum and velocity.
WORKED_EXAMPLE = [
    (1, 1, "2024-01-01", 100, 100, 1),
    (2, 1, "2024-01-16", -40, 60, 2),
    (3, 1, "2024-01-31", 10, -30, 2),
    (4, 1, "2024-01-31", 5, -25, 3),
    (5, 1, "2024-03-15 12:00", 20, 20, 1),
    (6, 2, "2024-02-01", None, None, 0),
    (7, 2, "2024-02-02", 30, 30, 1),
    (8, 3, "2024-04-01 12:00", 7, 7, 1),
    (9, None, "2024-02-01", 99, None, None),
]


@pytest.fixture
def log(spark):
    rows = [
        (txn_id, account, at(ts), to_money(amount))
        for txn_id, account, ts, amount, *_ in WORKED_EXAMPLE
    ]
    return make_df(
        spark, ACTIVITY_SCHEMA, reversed([*rows, (10, 1, None, to_money(1000))])
    )


def test_window_excludes_lower_bound_and_later_tied_rows(log):
    windows = collect_by_key(features.transaction_windows(log), "transaction_id")
    actual = {
        txn_id: (row["spending_momentum_30d"], row["txn_velocity_30d"])
        for txn_id, row in windows.items()
    }
    assert actual == {row[0]: row[-2:] for row in WORKED_EXAMPLE}


def test_account_features_match_worked_example(log):
    features_df = features.account_feature_rows(log, at("2024-04-01"))
    assert sorted(map(tuple, features_df.collect())) == [
        (1, 5, 95, 19, 25, 3, 16),
        (2, 2, 30, 30, 30, 1, 59),
        (3, 1, 7, 7, 7, 1, -1),
    ]


def test_row_at_cutoff_belongs_to_next_snapshot(log):
    snapshots_df = features.feature_snapshots(log, [date(2024, 2, 1), date(2024, 3, 1)])
    counts = {
        (row.account_id, row.cutoff.month): row.txn_count
        for row in snapshots_df.collect()
    }
    assert counts == {(1, 2): 4, (1, 3): 4, (2, 3): 2}


def test_max_amounts_sum_without_precision_loss(spark):
    max_amount = to_money("9999999999999999.99")
    amounts = [max_amount] * 12 + [-max_amount] * 12 + [to_money("0.01")]
    rows = [
        (txn_id, 1, at("2024-01-01"), amount) for txn_id, amount in enumerate(amounts)
    ]
    windows = collect_by_key(
        with_trailing_windows(make_df(spark, ACTIVITY_SCHEMA, rows)), "transaction_id"
    )
    assert [windows[txn_id]["momentum"] for txn_id in (11, 23, 24)] == [
        12 * max_amount,
        0,
        to_money("0.01"),
    ]


def test_rejects_zero_day_window():
    with pytest.raises(ValueError, match="at least one day"):
        TrailingWindow(0)


def generate_skewed_row(kind: str, txn_id: int, rng: random.Random) -> dict:
    """Generate a hot-account row with a random, midnight or fixed timestamp, or a duplicate row."""
    offsets = {
        "spread": timedelta(seconds=rng.randrange(10**7)),
        "midnights": timedelta(days=rng.choice([0, 1, 7, 8, 30, 31, 60, 90, 97])),
    }
    row = {
        "account_id": 1,
        "ts": at("1969-12-01") + offsets.get(kind, timedelta(days=30)),
    }
    if kind == "copies":
        return row | {"transaction_id": 5, "amount": to_money(3)}
    return row | {
        "transaction_id": rng.choice([None, txn_id]),
        "amount": to_money(rng.choice([None, -2, 9])),
    }


@pytest.mark.parametrize("kind", ["spread", "midnights", "instant", "copies"])
def test_hot_account_features_match_reference_sql(spark, tmp_path, configure, kind):
    rng = random.Random(kind)
    rows = [generate_skewed_row(kind, txn_id, rng) for txn_id in range(900)]
    rows += [generate_skewed_row("midnights", txn_id, rng) for txn_id in range(30)]
    rows += [
        generate_skewed_row("spread", txn_id, rng) | {"account_id": txn_id % 7 // 2}
        for txn_id in range(700)
    ]
    rows += [
        generate_skewed_row(kind, txn_id, rng) | {"account_id": 2}
        for txn_id in range(200)
    ]
    applicants = [(i, row["account_id"], row["ts"]) for i, row in enumerate(rows[::5])]
    dataset = write_tables(tmp_path, txn_log=rows, applicants=applicants)
    configure(MIN_HOT_ROWS, 300)
    for name in (
        "trailing_window_features",
        "account_features_by_width",
        "applicant_features_as_of",
    ):
        expected = run_sql(getattr(features_sql, name.upper()), dataset)
        assert_same_rows(getattr(plans, name)(spark, dataset).toArrow(), expected)


@pytest.mark.parametrize(
    ("hot_time", "hot_id"),
    [("id * 997", "id"), ("0", "id"), ("0", "0")],
    ids=["spread", "instant", "copies"],
)
def test_hot_account_is_split_across_partitions(spark, configure, hot_time, hot_id):
    configure(MIN_HOT_ROWS, 5000)
    configure(("spark.sql.adaptive.coalescePartitions.enabled", "true"), False)
    log_df = spark.range(60_000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS transaction_id",
        "if(id % 3 = 0, -1, id % 2000) AS account_id",
        f"timestamp_seconds(if(id % 3 = 0, {hot_time}, id * 997)) AS ts",
        "1.00 AS amount",
    )
    windowed_df = with_trailing_windows(log_df).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = (
        windowed_df.filter("account_id = -1 AND velocity > 0")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 20_000
    assert max(count for _, count in partition_counts) < 20_000 / 3


@pytest.mark.parametrize(
    ("analysis", "unusable"),
    [
        (plans.trailing_window_features, "ts IS NULL"),
        (plans.account_features, "ts IS NULL OR account_id IS NULL"),
        (decisions.log_to_decisions, "ts IS NULL OR account_id IS NULL"),
    ],
)
def test_quarantines_rows_with_null_window_keys(
    spark, odd_book, written, analysis, unusable
):
    analysis(spark, odd_book)
    quarantined_df = written(
        "*/set_aside" if analysis is decisions.log_to_decisions else "set-aside-*"
    )
    expected = run_sql(
        f"SELECT transaction_id, amount FROM txn_log WHERE {unusable}", odd_book
    )
    assert expected.num_rows
    assert_same_rows(quarantined_df.select(expected.column_names).toArrow(), expected)
