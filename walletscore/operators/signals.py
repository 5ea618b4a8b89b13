"""Exploratory reports on accounts, fraud and duplicate transactions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from walletscore.functions.numeric import finite_or_null, nan_to_null
from walletscore.functions.temporal import elapsed_days, instant
from walletscore.operators.columns import name_at, values_as_text
from walletscore.operators.distributions import is_outlier
from walletscore.operators.profiling import sample_std
from walletscore.operators.quantiles import exact_quartiles
from walletscore.operators.skew import lookup_join
from walletscore.session import run_concurrently
from walletscore.sources.storage import materialize
from walletscore.vocabulary import ACCOUNT

# A channel is rare if it appears in fewer than 1 in N rows.
RARE_CHANNEL_ONE_IN = 100


def summarise_customers(transactions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate amounts, values, transaction count, fraud history and recency per account.

    Groups by ``customer_id`` if there is no account column. Metrics for missing columns are
    omitted. Rows with a null timestamp are included.
    """
    group_key = ACCOUNT if ACCOUNT in transactions_df.columns else "customer_id"
    decimal_columns = {
        field.name
        for field in transactions_df.schema
        if isinstance(field.dataType, DecimalType)
    }
    metrics = {}
    for name in ("amount", "value"):
        values = F.col(name) if name in decimal_columns else finite_or_null(name)
        total = F.sum(values).cast("double")
        metrics[name] = [
            F.zeroifnull(total).alias(f"{name}_sum"),
            F.try_divide(total, F.count(values)).alias(f"{name}_mean"),
        ]
    metrics["amount"].append(sample_std(finite_or_null("amount")).alias("amount_std"))
    metrics["transaction_id"] = [
        F.count("transaction_id").alias("transaction_id_count")
    ]
    metrics["fraud_result"] = [F.max("fraud_result").alias("fraud_result_max")]
    metrics["ts"] = [F.max("ts").alias("last_txn")]

    agg_exprs = [
        expr
        for name, exprs in metrics.items()
        if name in transactions_df.columns
        for expr in exprs
    ]
    summary_df = (
        transactions_df.filter(F.col(group_key).isNotNull())
        .groupBy(group_key)
        .agg(*agg_exprs)
    )
    if "ts" not in transactions_df.columns:
        return summary_df
    as_of_df = summary_df.withColumn("as_of", instant(as_of))
    return as_of_df.withColumn("recency_days", elapsed_days("last_txn", "as_of")).drop(
        "as_of"
    )


def fraud_rates(transactions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the fraud rate for each value of each column, and its lift over the overall rate."""
    known_outcome_df = transactions_df.filter("fraud_result IN (0, 1)")
    overall_rate = known_outcome_df.agg(F.avg("fraud_result")).scalar()
    return (
        known_outcome_df.select(
            "fraud_result", values_as_text(transactions_df, columns)
        )
        .filter("category IS NOT NULL")
        .groupBy("series", "category")
        .agg(F.count("*").alias("txns"), F.sum("fraud_result").alias("frauds"))
        .select(name_at(columns).alias("column_name"), "category", "txns", "frauds")
        .withColumn("fraud_rate", F.expr("frauds / txns"))
        .withColumn("lift", F.try_divide("fraud_rate", overall_rate))
    )


def _common_channels(transactions_df: DataFrame) -> list[str]:
    """Collect the channels that are not rare. There are at most ``RARE_CHANNEL_ONE_IN``."""
    total_rows = transactions_df.agg(F.count("*")).scalar()
    counts_df = (
        transactions_df.filter("channel_id IS NOT NULL").groupBy("channel_id").count()
    )
    common_df = counts_df.filter(F.col("count") * RARE_CHANNEL_ONE_IN >= total_rows)
    return [row.channel_id for row in common_df.collect()]


def warning_flags(transactions_df: DataFrame) -> DataFrame:
    """Count each account's transactions with fraud, an outlier value or a rare channel."""
    quartiles, common_channels = run_concurrently(
        transactions_df.sparkSession,
        [
            lambda: exact_quartiles(transactions_df, ["value"]),
            lambda: _common_channels(transactions_df),
        ],
    )
    channel = F.col("channel_id")
    flags = {
        "fraud_txns": F.col("fraud_result") == 1,
        "outlier_txns": is_outlier("value", quartiles["value"]),
        "rare_channel_txns": channel.isNotNull() & ~channel.isin(common_channels),
    }
    return (
        transactions_df.filter(f"{ACCOUNT} IS NOT NULL")
        .groupBy(ACCOUNT)
        .agg(
            F.count("*").alias("txns"),
            *(F.count_if(flag).alias(name) for name, flag in flags.items()),
        )
        .withColumn(
            "warnings", F.expr(" + ".join(f"int({name} > 0)" for name in flags))
        )
    )


def find_duplicate_transactions(transactions_df: DataFrame) -> DataFrame:
    """Return transaction IDs loaded more than once, with the number of distinct variants of each.

    Duplicates are detected on the ID column alone, so only those rows are compared in full.
    """
    non_null_id_df = transactions_df.filter("transaction_id IS NOT NULL")
    duplicate_ids_df = (
        non_null_id_df.groupBy("transaction_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    duplicates_df = lookup_join(
        non_null_id_df, materialize(duplicate_ids_df), "transaction_id", "left_semi"
    )
    content_columns = [
        nan_to_null(f).alias(f.name)
        for f in transactions_df.schema
        if f.name != "loaded_at"
    ]
    variants_df = duplicates_df.groupBy(*content_columns).agg(
        F.count("*").alias("n_rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return variants_df.groupBy("transaction_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("variants"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
