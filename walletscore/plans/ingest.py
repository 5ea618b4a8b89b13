"""Query plans for ingesting CSV deliveries and scoring requests into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from walletscore.jobs.ingest import (
    TIME_ORDER,
    export_in_time_order,
    ingest_deliveries,
    ingest_requests,
    merge_deliveries,
)
from walletscore.plans.book import read_log
from walletscore.sources.deliveries import (
    infer_column_types,
    parse_lines,
    rejected_lines,
    restore_delivery_files,
)
from walletscore.sources.storage import new_run_folder, new_scratch_path, write_table
from walletscore.sources.tables import TRANSACTION_COLUMNS, read_table, table_path
from walletscore.vocabulary import REQUEST_FIELDS


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Restore archived deliveries to their original CSV files and return the output path."""
    path = new_scratch_path(spark)
    restore_delivery_files(read_table(spark, data_dir, "txn_feed"), path)
    return path


def txn_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as typed transactions with UTC timestamps, quarantining invalid lines."""
    output_dir = new_run_folder(spark, "ingest")
    return ingest_deliveries(spark, restore_deliveries(spark, data_dir), output_dir)


def txn_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return rejected CSV lines with their reasons so the sender can correct them."""
    rejected = rejected_lines(parse_lines(read_table(spark, data_dir, "txn_feed")))
    return write_table(
        rejected.drop("delivered_at"), new_run_folder(spark, "rejected-lines")
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each delivered file and report the supporting field counts."""
    return infer_column_types(read_table(spark, data_dir, "txn_feed"))


def txn_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected transactions from the feed and return the merged log."""
    log_path = table_path(data_dir, "txn_log")
    feed_path = table_path(data_dir, "txn_feed")
    merged = merge_deliveries(
        spark, log_path, feed_path, new_run_folder(spark, "merged-log")
    )
    return merged.select(*TRANSACTION_COLUMNS, "origin")


def time_ordered_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full log in ascending time order and return the row numbers and sort keys."""
    exported = export_in_time_order(
        read_log(spark, data_dir), new_run_folder(spark, "ordered-log")
    )
    return exported.select("row_no", *TIME_ORDER)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request with its parsed values if valid, or all field errors if not."""
    requests = read_table(spark, data_dir, "score_requests")
    accepted, rejected = ingest_requests(requests, new_run_folder(spark, "requests"))
    all_requests = accepted.unionByName(rejected, allowMissingColumns=True)
    return all_requests.selectExpr(
        "request_id", "errors IS NULL AS accepted", "errors", *REQUEST_FIELDS
    )
