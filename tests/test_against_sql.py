"""Check that each analysis with a reference SQL query returns the same rows as that query."""

from importlib import import_module
from inspect import isfunction

import pytest

from tests.comparing import assert_same_rows, run_sql

AREAS = (
    "ingest",
    "exploration",
    "features",
    "labels",
    "training",
    "governance",
    "decisions",
    "streams",
)


def collect_sql_test_cases() -> list:
    cases = []
    for area in AREAS:
        plan_module = import_module(f"walletscore.plans.{area}")
        sql_queries = vars(import_module(f"walletscore.plans.{area}_sql"))
        for name, analysis in vars(plan_module).items():
            if isfunction(analysis) and name.upper() in sql_queries:
                cases.append(pytest.param(analysis, sql_queries[name.upper()], id=name))
    return cases


@pytest.mark.parametrize(("analysis", "sql"), collect_sql_test_cases())
def test_matches_sql_on_sample_data(spark, small_book, analysis, sql):
    assert_same_rows(analysis(spark, small_book).toArrow(), run_sql(sql, small_book))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("analysis", "sql"), collect_sql_test_cases())
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_book, analysis, sql
):
    assert_same_rows(analysis(spark, odd_book).toArrow(), run_sql(sql, odd_book))
