import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_same_rows
from walletscore.operators.running import running_totals, with_row_numbers, with_slices
from walletscore.operators.skew import (
    MAX_BROADCAST_ROWS,
    MIN_HOT_ROWS,
    find_hot_keys,
    lookup_join,
)


def test_running_totals_match_native_window_functions(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice("aaaabc"),
            rng.choice([None, *range(40)]),
            i,
            rng.choice([None, -3, 8]),
            i % 97,
        )
        for i in range(3000)
    ]
    rows += [("only nulls", i, i, None, None) for i in range(900)]
    df = make_df(spark, "key string, step int, no int, total int, peak int", rows)
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last("step"), "no")
    expected_df = df.withColumns(
        {"total": F.sum("total").over(window), "peak": F.max("peak").over(window)}
    )
    actual_df = running_totals(df, ["key"], ["step", "no"], ["total"], ["peak"])
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_row_numbering_handles_empty_and_small_dataframes(spark, count):
    numbered_rows = with_row_numbers(spark.range(count), [], ["id"]).collect()
    assert sorted(map(tuple, numbered_rows)) == [(i, i + 1) for i in range(count)]


def test_duplicate_rows_span_partitions_and_are_numbered_without_gaps(spark):
    df = spark.range(8000).selectExpr("if(id % 2 = 0, 4001, id) AS x")
    partition_id = F.spark_partition_id()
    numbered_rows = (
        with_row_numbers(df, [], ["x"]).withColumn("task", partition_id).collect()
    )
    assert [row.row_no for row in numbered_rows] == list(range(1, 8001))
    assert [row.x for row in numbered_rows] == sorted(row.x for row in numbered_rows)
    assert len({row.task for row in numbered_rows if row.x == 4001}) >= 4


def test_many_slices_stay_balanced_when_multiple_tasks_sort_the_sample(
    spark, monkeypatch
):
    monkeypatch.setattr("walletscore.operators.running.MIN_SLICES", 20_000)
    monkeypatch.setattr("walletscore.operators.running.ROWS_PER_TASK", 200_000)
    sliced_df, num_slices = with_slices(spark.range(2_000_000), ["id"], 2_000_000)
    assert num_slices == pytest.approx(20_000, rel=0.01)
    bounds = sorted(sliced_df.groupBy("_slice").agg(F.min("id"), F.max("id")).collect())
    assert [low for _, low, _ in bounds[1:]] == [high + 1 for _, _, high in bounds[:-1]]
    assert max(high - low for _, low, high in bounds) < 300


@pytest.fixture
def skewed(spark, configure):
    configure(MIN_HOT_ROWS, 500)
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )


def test_find_hot_keys_returns_only_high_frequency_keys(skewed):
    hot_keys = find_hot_keys(skewed, "key")
    assert hot_keys.values == (4,)
    assert hot_keys.rows == pytest.approx(3000, rel=0.2)
    assert find_hot_keys(skewed.filter("false"), "key").values == ()


@pytest.mark.parametrize("limit", [0, 10_000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, configure, how, limit):
    configure(MAX_BROADCAST_ROWS, limit)
    lookup_df = spark.range(0, 9000, 4).selectExpr("id AS key", "-id AS found")
    actual_df = lookup_join(skewed, lookup_df, "key", how)
    assert_same_rows(actual_df.toArrow(), skewed.join(lookup_df, "key", how).toArrow())
