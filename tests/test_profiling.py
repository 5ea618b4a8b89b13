from collections import Counter
from math import isfinite, isnan

import pytest

from tests.building import (
    at,
    collect_by_key,
    make_df,
    to_money,
    collect_rows,
    read_rows,
)
from walletscore.jobs.profile import profile_log
from walletscore.operators import distributions, profiling, sketches
from walletscore.operators.columns import numeric_columns
from walletscore.operators.quantiles import exact_quartiles
from walletscore.operators.signals import summarise_customers
from walletscore.plans import exploration
from walletscore.plans.book import AS_OF, read_log
from walletscore.sources.logs import read_transaction_log


@pytest.fixture
def values(spark):
    return make_df(spark, "x double", [(1,), (2,), (3,), (4,), (100,), (None,)])


def collect_histogram(df):
    bins_df = distributions.histograms(
        df, distributions.compute_value_ranges(df, ["x"])
    )
    return collect_by_key(bins_df, "bin")


def test_statistics_match_known_values(values):
    quartiles = exact_quartiles(values, ["x"])
    assert profiling.describe(quartiles).of(values).first()[1:] == pytest.approx(
        (5, 22, 43.617657, 1, 2, 3, 4, 100)
    )
    assert profiling.shape_moments(["x"]).of(values).first()[2:4] == pytest.approx(
        (2.232396, 4.986866)
    )
    assert distributions.box_plots(values, quartiles).first()[4:] == (-1, 7, 1, 4, 1)
    overview_df = profiling.overview(values.schema).of(values)
    assert profiling.missing_values(overview_df).first() == ("x", 1, 16.67)
    non_empty_bins = {
        bin_no: row["n_values"]
        for bin_no, row in collect_histogram(values).items()
        if row["n_values"]
    }
    assert non_empty_bins == {1: 2, 2: 2, 50: 1}


def test_histogram_bins_include_their_lower_edge(spark):
    df = make_df(spark, "x double", [(i / 10,) for i in range(51)])
    assert [row["n_values"] for _, row in sorted(collect_histogram(df).items())] == [
        1
    ] * 49 + [2]


def test_profiling_handles_a_constant_column(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("0.1D AS x", "id AS y")
    assert profiling.describe(exact_quartiles(df, ["x"])).of(df).first().std == 0
    assert profiling.shape_moments(["x"]).of(df).first()[2:4] == (0, 0)
    assert (
        collect_histogram(df)[26] | {"bin_low": 0.1, "n_values": 1000}
        == collect_histogram(df)[26]
    )
    matrix = {
        (a, b): r for a, b, _, r in profiling.correlations(["x", "y"]).of(df).collect()
    }
    assert matrix == {
        ("x", "x"): None,
        ("x", "y"): None,
        ("y", "x"): None,
        ("y", "y"): 1,
    }


def test_tied_correlations_are_deduplicated_unless_distinct_pairs_is_set(spark):
    df = spark.range(10).selectExpr("id AS a", "-id AS b", "id * id AS c")
    correlations_df = profiling.correlations(df.columns).of(df)
    by_strength = profiling.strongest_correlations(correlations_df).collect()
    by_pair = profiling.strongest_correlations(
        correlations_df, distinct_pairs=True
    ).collect()
    assert [row.col_a + row.col_b for row in sorted(by_strength)] == ["aa", "ac"]
    assert [row.col_a + row.col_b for row in sorted(by_pair)] == ["ab", "ac", "bc"]


def test_log_without_account_ids_is_summarised_by_customer(spark):
    rows = [
        (4, to_money(10), at("2025-06-30")),
        (4, to_money(30), None),
        (None, to_money(1), None),
    ]
    log_df = make_df(
        spark, "customer_id bigint, amount decimal(18,2), ts timestamp", rows
    )
    (summary,) = collect_rows(summarise_customers(log_df, AS_OF))
    assert (
        summary["customer_id"],
        summary["amount_mean"],
        summary["recency_days"],
    ) == (4, 20, 1)
    assert "value_sum" not in summary


def test_profile_job_writes_every_table(spark, odd_book, tmp_path):
    profile_log(read_log(spark, odd_book), str(tmp_path), AS_OF)
    assert {folder.name for folder in tmp_path.iterdir()} == {
        *(
            "overview",
            "preview",
            "missing_values",
            "summary_statistics",
            "skew_kurtosis",
        ),
        *(
            "histograms",
            "log_histograms",
            "top_values",
            "correlations",
            "top_correlations",
        ),
        *("box_plots", "customer_summary", "customer_preview", "digest"),
    }


def test_csv_with_unknown_schema_is_profiled_using_inferred_types(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "CustomerId,BatchId,Amount,Value,fee.pct,TransactionStartTime\n"
        "C_1,7,10.5,ten,1,2025-06-29 23:00:00\n"
        "C_1,8,NA,3,2,2025-06-28T05:00:00+03:00\n"
    )
    log_df = read_transaction_log(spark, str(csv_path))
    assert numeric_columns(log_df) == ["amount", "fee.pct"]
    digest = collect_by_key(
        profile_log(log_df, str(tmp_path / "profile"), AS_OF), "column_name"
    )
    assert (digest["amount"]["missing"], digest["fee.pct"]["median"]) == (1, 1.5)
    assert digest["value"]["mean"] is None
    (summary,) = collect_rows(
        spark.read.parquet(str(tmp_path / "profile" / "customer_summary"))
    )
    assert summary["last_txn"] == at("2025-06-29 23:00")


def get_non_missing_values(rows: list[dict], column: str) -> list:
    values = (row[column] for row in rows if row[column] is not None)
    return [
        value for value in values if not (isinstance(value, float) and isnan(value))
    ]


def test_approx_quartiles_are_within_rank_error_bound(spark, any_book):
    log_rows = read_rows(any_book, "txn_log")
    for row in collect_rows(exploration.approx_quartiles_and_outliers(spark, any_book)):
        values = [
            float(x)
            for x in get_non_missing_values(log_rows, row["column_name"])
            if isfinite(x)
        ]
        assert row["n_values"] == len(values)
        for probability, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            assert (
                sum(x < row[name] for x in values)
                <= (probability + 0.001) * len(values) + 1
            )
            assert (
                sum(x <= row[name] for x in values)
                >= (probability - 0.001) * len(values) - 1
            )
        assert row["outliers"] == sum(
            not row["lower_fence"] <= x <= row["upper_fence"] for x in values
        )


def test_approx_cardinalities_are_within_five_percent(spark, any_book):
    log_rows = read_rows(any_book, "txn_log")
    report = collect_by_key(
        exploration.approx_column_cardinality(spark, any_book), "column_name"
    )
    assert list(report) == list(log_rows[0])
    for column, row in report.items():
        values = get_non_missing_values(log_rows, column)
        assert row["non_missing"] == len(values)
        assert row["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )


def test_all_heavy_hitters_are_found_with_counts_within_tolerance(spark, any_book):
    log_rows = read_rows(any_book, "txn_log")
    report = collect_rows(exploration.approx_frequent_values(spark, any_book))
    for column in (
        "account_id",
        "customer_id",
        "channel_id",
        "product_category",
        "provider_id",
    ):
        counts = Counter(map(str, get_non_missing_values(log_rows, column)))
        reported = {row["item"]: row for row in report if row["column_name"] == column}
        assert {
            item for item, n in counts.items() if n >= 0.01 * counts.total()
        } <= set(reported)
        for item, row in reported.items():
            assert row["n_values"] == counts.total() <= counts[item] / 0.005
            assert row["count_estimate"] == pytest.approx(
                counts[item], abs=0.005 * counts.total()
            )


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    case_expr = "CASE WHEN id >= 100000 THEN NULL WHEN id % 100 = 0 THEN -1 WHEN id % 220 = 1 THEN -2"
    df = (
        spark.range(1_000_000)
        .selectExpr(f"{case_expr} ELSE id END AS x")
        .repartition(8)
    )
    (heavy_hitter,) = sketches.find_heavy_hitters(df, ["x"]).collect()
    assert (heavy_hitter.item, heavy_hitter.n_values) == ("-1", 100_000)
    assert heavy_hitter.count_estimate == pytest.approx(1000, abs=200)
