"""Jobs that ingest CSV deliveries and scoring requests, and export the transaction log."""

from pyspark.sql import DataFrame, SparkSession

from walletscore.operators.merging import latest_versions, upsert_transactions
from walletscore.operators.running import with_row_numbers
from walletscore.session import cached
from walletscore.sources.batches import BatchTable
from walletscore.sources.deliveries import (
    REJECTED_LINE_SCHEMA,
    filter_accepted_lines,
    parse_lines,
    read_delivery_files,
    rejected_lines,
)
from walletscore.sources.requests import (
    accepted_requests,
    validate_and_deduplicate_requests,
    rejected_requests,
)
from walletscore.sources.storage import (
    materialize,
    scratch_scope,
    write_table,
    write_tables,
)
from walletscore.sources.tables import SCHEMAS, read_with_schema

TIME_ORDER = ("ts", "transaction_id", "account_id", "amount")


def ingest_deliveries(
    spark: SparkSession, deliveries_path: str, output_path: str
) -> DataFrame:
    """Load CSV files with headers into the ``transactions`` table and return it.

    Invalid lines are written to ``rejected_lines`` with their source file and rejection reason.
    """
    with cached(parse_lines(read_delivery_files(spark, deliveries_path))) as parsed_df:
        write_table(rejected_lines(parsed_df), f"{output_path}/rejected_lines")
        return write_table(
            filter_accepted_lines(parsed_df), f"{output_path}/transactions"
        )


@scratch_scope()
def merge_deliveries(
    spark: SparkSession, log_path: str, feed_path: str, store_path: str
) -> DataFrame:
    """Upsert a feed of raw CSV lines into a stored copy of the log and return the result.

    Each run writes a new snapshot, with ``log_path`` as the base for the first. Snapshots are only
    visible once complete, so retrying an interrupted or finished run is idempotent.
    """
    snapshots = BatchTable(
        spark, f"{store_path}/log", f"{SCHEMAS['txn_log']}, origin string"
    )
    quarantine = BatchTable(spark, f"{store_path}/rejected_lines", REJECTED_LINE_SCHEMA)
    versions = snapshots.batch_numbers()
    log_df = (
        snapshots.read(versions[-1:])
        if versions
        else read_with_schema(spark, "txn_log", log_path)
    )
    next_version = max(versions, default=0) + 1

    with cached(
        parse_lines(read_with_schema(spark, "txn_feed", feed_path))
    ) as parsed_df:
        quarantine.write(next_version, rejected_lines(parsed_df))
        updates_df = materialize(latest_versions(filter_accepted_lines(parsed_df)))
    snapshots.write(next_version, upsert_transactions(log_df, updates_df))
    return snapshots.read([next_version])


def export_in_time_order(log_df: DataFrame, output_path: str) -> DataFrame:
    """Write the log with a ``row_no`` column, ordering file names and rows by ``TIME_ORDER``."""
    return write_table(with_row_numbers(log_df, [], TIME_ORDER), output_path)


@scratch_scope()
def ingest_requests(
    requests: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate raw requests and write them to ``accepted_requests`` and ``rejected_requests``.

    Redelivered requests are exact duplicates, so only one copy is kept.
    """
    validated_df = materialize(validate_and_deduplicate_requests(requests))
    tables = {
        "accepted_requests": accepted_requests(validated_df),
        "rejected_requests": rejected_requests(validated_df),
    }
    accepted_df, rejected_df = write_tables(tables, output_path).values()
    return accepted_df, rejected_df
