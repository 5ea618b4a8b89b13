"""Data profiling job that writes a transaction log's profile tables and a per-column summary."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walletscore.operators import distributions, profiling
from walletscore.operators.columns import (
    CATEGORY_COLUMNS,
    MONEY_COLUMNS,
    compute_reports,
    numeric_columns,
    present_columns,
)
from walletscore.operators.quantiles import exact_quartiles
from walletscore.operators.signals import summarise_customers
from walletscore.session import run_concurrently
from walletscore.sources.storage import write_tables

ARRIVAL_ORDER = ("loaded_at", "ts", "transaction_id", "account_id", "amount")
SUMMARY_SCHEMA = (
    "column_name string, total_rows bigint, missing bigint, mean double, std double, "
    "median double, skewness double, outliers bigint, top_value string, top_count bigint"
)

# Expressions selected from each profile table to build the summary.
_SUMMARY_EXPRESSIONS = {
    "overview": ("total_rows", "total_rows - non_missing AS missing"),
    "summary_statistics": ("mean", "std", "median"),
    "skew_kurtosis": ("skewness",),
    "box_plots": ("outliers",),
    "top_values": (
        "if(value_rank = 1, category, NULL) AS top_value",
        "if(value_rank = 1, n_rows, NULL) AS top_count",
    ),
}


def _build_statistics_tables(log_df: DataFrame) -> dict[str, DataFrame]:
    """Compute all global aggregates in one pass and the distributions in another.

    Quartiles are computed separately, in parallel with the aggregates.
    """
    numeric_cols = numeric_columns(log_df)
    reports = {"overview": profiling.overview(log_df.schema)}
    if numeric_cols:
        reports["summary_statistics"] = profiling.describe(dict.fromkeys(numeric_cols))
        reports["skew_kurtosis"] = profiling.shape_moments(numeric_cols)
        reports["correlations"] = profiling.correlations(numeric_cols)
    tasks = [
        lambda: compute_reports(log_df, reports),
        lambda: exact_quartiles(log_df, numeric_cols),
    ]
    tables, quartiles = run_concurrently(log_df.sparkSession, tasks)
    tables["missing_values"] = profiling.missing_values(tables["overview"])
    if numeric_cols:
        stats_df = tables["summary_statistics"]
        tables["summary_statistics"] = profiling.with_quartiles(stats_df, quartiles)
        tables["top_correlations"] = profiling.strongest_correlations(
            tables["correlations"]
        )
    if money_quartiles := {
        name: quartiles[name] for name in MONEY_COLUMNS if name in numeric_cols
    }:
        min_max_df = tables["summary_statistics"].select(
            "column_name", "min_value", "max_value"
        )
        ranges = {
            name: (low, high)
            for name, low, high in min_max_df.collect()
            if money_quartiles.get(name)
        }
        tables |= distributions.compute_distributions(log_df, ranges, money_quartiles)
    return tables


def _build_detail_tables(log_df: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """Build the tables that each require a separate pass to sort or group the log."""
    tables = {
        "preview": profiling.preview(
            log_df, present_columns(log_df, ARRIVAL_ORDER) or log_df.columns
        )
    }
    if categorical_cols := present_columns(log_df, CATEGORY_COLUMNS):
        tables["top_values"] = profiling.most_frequent_values(log_df, categorical_cols)
    if present_columns(log_df, ("account_id", "customer_id")):
        # With schema inference, one malformed value can turn a money column into a string column.
        non_numeric_cols = set(MONEY_COLUMNS) - set(numeric_columns(log_df))
        tables["customer_summary"] = summarise_customers(
            log_df.drop(*non_numeric_cols), as_of
        )
    return tables


def _build_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    schema = StructType.fromDDL(SUMMARY_SCHEMA)
    summary_dfs = (
        tables[name].selectExpr("column_name", *exprs).to(schema)
        for name, exprs in _SUMMARY_EXPRESSIONS.items()
        if name in tables
    )
    grouped = reduce(DataFrame.unionByName, summary_dfs).groupBy("column_name")
    return grouped.agg(*(F.max(name).alias(name) for name in schema.names[1:]))


def profile_log(log_df: DataFrame, output_path: str, as_of: datetime) -> DataFrame:
    """Write the log's profile tables and return ``digest``, a summary with one row per column.

    Numeric columns are selected by data type. Tables whose input columns are missing are skipped.
    """
    tasks = [
        lambda: _build_statistics_tables(log_df),
        lambda: write_tables(_build_detail_tables(log_df, as_of), output_path),
    ]
    stats_tables, detail_tables = run_concurrently(log_df.sparkSession, tasks)
    if customers_df := detail_tables.get("customer_summary"):
        stats_tables["customer_preview"] = profiling.preview(
            customers_df, customers_df.columns[:1]
        )
    return write_tables(
        {"digest": _build_summary(stats_tables | detail_tables)} | stats_tables,
        output_path,
    )["digest"]
