"""Query plans for exploratory analysis of the transaction log."""

from pyspark.sql import DataFrame, SparkSession

from walletscore.jobs.profile import ARRIVAL_ORDER, profile_log
from walletscore.operators import distributions, profiling, signals, sketches
from walletscore.operators.columns import (
    CATEGORY_COLUMNS,
    MONEY_COLUMNS,
    numeric_columns,
)
from walletscore.operators.quantiles import exact_quartiles
from walletscore.plans.book import AS_OF, read_log
from walletscore.sources.storage import new_run_folder
from walletscore.sources.tables import table_path


def _log_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log with its Parquet file schema, for reports on the stored columns and types."""
    return spark.read.parquet(table_path(data_dir, "txn_log"))


def log_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling tables for the log and return a per-column summary."""
    return profile_log(
        _log_as_stored(spark, data_dir), new_run_folder(spark, "profile"), AS_OF
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's dimensions and each column's data type and non-missing count."""
    txn_log = _log_as_stored(spark, data_dir)
    return profiling.overview(txn_log.schema).of(txn_log)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    return profiling.missing_values(table_overview(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in deterministic arrival order."""
    return profiling.preview(
        read_log(spark, data_dir).select(*ARRIVAL_ORDER), ARRIVAL_ORDER
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    txn_log = read_log(spark, data_dir)
    return profiling.describe(exact_quartiles(txn_log, numeric_columns(txn_log))).of(
        txn_log
    )


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample skewness and excess kurtosis per numeric column, ranked by skewness."""
    txn_log = read_log(spark, data_dir)
    return profiling.shape_moments(numeric_columns(txn_log)).of(txn_log)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of amount and value with 50 equal-width bins."""
    txn_log = read_log(spark, data_dir)
    return distributions.histograms(
        txn_log, distributions.compute_value_ranges(txn_log, MONEY_COLUMNS)
    )


def shifted_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin log-scale histograms of amount and value, shifted to include credits."""
    txn_log = read_log(spark, data_dir)
    return distributions.log_histograms(
        txn_log, distributions.compute_value_ranges(txn_log, MONEY_COLUMNS)
    )


def shifted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a shifted log transform to amount and value to compress their heavy tails."""
    txn_log = read_log(spark, data_dir)
    ranges = distributions.compute_value_ranges(txn_log, MONEY_COLUMNS)
    min_values = {name: min_value for name, (min_value, _) in ranges.items()}
    scaled_columns = (
        distributions.shifted_log(c, min_values.get(c)).alias(f"log_{c}")
        for c in MONEY_COLUMNS
    )
    return txn_log.select("transaction_id", "account_id", "ts", *scaled_columns)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric columns."""
    txn_log = read_log(spark, data_dir)
    return profiling.correlations(numeric_columns(txn_log)).of(txn_log)


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest distinct absolute correlations."""
    return profiling.strongest_correlations(correlation_matrix(spark, data_dir))


def top_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each categorical column."""
    return profiling.most_frequent_values(read_log(spark, data_dir), CATEGORY_COLUMNS)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, IQR fences, whiskers and outlier counts for amount and value."""
    txn_log = read_log(spark, data_dir)
    return distributions.box_plots(txn_log, exact_quartiles(txn_log, MONEY_COLUMNS))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount or value lies outside the IQR fences."""
    txn_log = read_log(spark, data_dir)
    quartiles = exact_quartiles(txn_log, MONEY_COLUMNS)
    return distributions.find_outliers(
        txn_log, quartiles, ["transaction_id", "account_id", "ts"]
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise amounts, values, transaction count, fraud history and recency per account."""
    return signals.summarise_customers(_log_as_stored(spark, data_dir), AS_OF)


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by channel, product category, provider and pricing strategy."""
    columns = ["channel_id", "product_category", "provider_id", "pricing_strategy"]
    return signals.fraud_rates(read_log(spark, data_dir), columns)


def account_warning_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag past fraud, outlier values and rare channel usage for each account."""
    return signals.warning_flags(read_log(spark, data_dir))


def repeated_txn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs, distinguishing exact duplicates from conflicting rows."""
    return signals.find_duplicate_transactions(read_log(spark, data_dir))


def approx_quartiles_and_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of amount and value, and count values outside the resulting IQR fences."""
    return sketches.estimate_quartiles(read_log(spark, data_dir), MONEY_COLUMNS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return sketches.estimate_cardinalities(read_log(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, customers and categories that appear in at least 1% of rows."""
    columns = [
        "account_id",
        "customer_id",
        "channel_id",
        "product_category",
        "provider_id",
    ]
    return sketches.find_heavy_hitters(read_log(spark, data_dir), columns)
