"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from walletscore.plans import decisions, exploration, features
from walletscore.sources.deliveries import filter_accepted_lines, parse_lines
from walletscore.sources.requests import (
    accepted_requests,
    validate_and_deduplicate_requests,
    validate_bodies,
)
from walletscore.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "analysis",
    [
        features.trailing_window_features,
        features.account_features,
        features.account_features_by_width,
        features.applicant_features_as_of,
        features.velocity_spikes,
    ],
)
def test_window_plans_shuffle_once_sort_once_and_read_four_columns(
    spark, small_book, plan_of, analysis
):
    plan = plan_of(analysis(spark, small_book))
    assert (operators(plan, "Exchange"), operators(plan, "Sort")) == (1, 1)
    assert (
        "<transaction_id:bigint,account_id:bigint,amount:decimal(18,2),ts:timestamp>"
        in plan
    )
    assert "IsNotNull(ts)" in plan


@pytest.mark.usefixtures("as_if_huge")
def test_filtered_plan_size_is_bounded_for_hot_accounts(spark, odd_book, plan_of):
    plan = plan_of(features.velocity_spikes(spark, odd_book))
    assert len(plan) < 200_000
    assert plan.count("shufflepartitionidpassthrough") == 1
    assert not re.search(r"hashpartitioning\(.*_task", plan)


@pytest.mark.parametrize(
    "analysis",
    [
        decisions.applicant_decisions,
        decisions.ranked_contributions,
        decisions.reason_codes,
    ],
)
def test_scoring_has_one_python_udf_operator_and_no_shuffle(
    spark, small_book, plan_of, analysis
):
    plan = plan_of(analysis(spark, small_book))
    assert (operators(plan, "ArrowEvalPython"), operators(plan, "Exchange")) == (1, 0)


def test_filtering_parsed_text_does_not_parse_it_again(spark, small_book, plan_of):
    lines_df = filter_accepted_lines(
        parse_lines(read_table(spark, small_book, "txn_feed"))
    )
    requests_df = accepted_requests(
        validate_bodies(read_table(spark, small_book, "score_requests"))
    )
    assert plan_of(lines_df).count("from_csv(") == 1
    assert plan_of(requests_df).count("from_json(") == 2


def test_top_value_counts_applies_partial_window_limit_before_shuffle(
    spark, small_book, plan_of
):
    assert "row_number(), 20, Partial" in plan_of(
        exploration.top_value_counts(spark, small_book)
    )


def test_only_rejected_bodies_are_shuffled(spark, small_book, plan_of):
    requests_df = validate_and_deduplicate_requests(
        read_table(spark, small_book, "score_requests")
    )
    plan_tree = plan_of(requests_df).partition("\n\n")[0]
    assert plan_tree.count("Exchange") == 1 and plan_tree.index(
        "Exchange"
    ) < plan_tree.index("Generate")
    assert requests_df.filter("accepted AND body IS NOT NULL").isEmpty()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("analysis", "reader", "most"),
    [
        (exploration.log_profile_report, "_log_as_stored", 7),
        (features.account_features, "read_log", 4),
    ],
)
def test_log_scan_count_is_bounded(
    spark, small_book, monkeypatch, analysis, reader, most
):
    scan_count = spark.sparkContext.accumulator(0)
    log_df = read_table(spark, small_book, "txn_log")

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    instrumented_df = log_df.coalesce(1).mapInArrow(count_scans, log_df.schema)
    monkeypatch.setattr(f"{analysis.__module__}.{reader}", lambda *_: instrumented_df)
    analysis(spark, small_book).collect()
    assert 0 < scan_count.value <= most
