"""Query plans for trailing-window and per-account features of the transaction log."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from walletscore.functions.temporal import period_filters
from walletscore.operators import features
from walletscore.operators.incremental import FeatureStore
from walletscore.plans.book import AS_OF, CUTOFFS, read_activity, read_log
from walletscore.session import run_concurrently
from walletscore.sources.snapshots import SnapshotTable
from walletscore.sources.storage import new_run_folder, write_table
from walletscore.sources.tables import read_table

COMPARED_WIDTHS = (7, 30, 90)

# The initial load covers rows loaded before June; each half of June is an incremental load.
LOAD_STARTS = (date(2025, 6, 1), date(2025, 6, 16))


def _plan_with_quarantine(
    rows: DataFrame, build_plan: Callable[[], DataFrame]
) -> DataFrame:
    """Build and return the query plan while concurrently writing ``rows`` to quarantine."""
    quarantine_path = new_run_folder(rows.sparkSession, "set-aside")
    return run_concurrently(
        rows.sparkSession, [build_plan, lambda: write_table(rows, quarantine_path)]
    )[0]


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's trailing 30-day signed sum and count."""
    txn_log = read_log(spark, data_dir)
    activity = txn_log.select(*features.ACTIVITY_COLUMNS)
    return _plan_with_quarantine(
        txn_log.filter("ts IS NULL"), lambda: features.transaction_windows(activity)
    )


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, mean, mean momentum, maximum velocity and recency per account."""
    txn_log = read_log(spark, data_dir)
    invalid_rows = features.invalid_rows(txn_log)
    return _plan_with_quarantine(
        invalid_rows, lambda: features.account_feature_rows(txn_log, AS_OF)
    )


def account_features_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's momentum and velocity over 7-, 30- and 90-day windows."""
    return features.features_by_width(read_log(spark, data_dir), COMPARED_WIDTHS)


def account_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally in three loads, updating only affected accounts."""
    activity = read_activity(spark, data_dir)
    store = FeatureStore(spark, new_run_folder(spark, "feature-store"))
    for load_no, load_filter in enumerate(period_filters("loaded_at", LOAD_STARTS)):
        store.apply_load(load_no, activity.filter(load_filter))
    return store.read(AS_OF)


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot account features as of the start of each month and store them by cutoff."""
    snapshots = SnapshotTable(spark, new_run_folder(spark, "snapshots"))
    snapshots.write(features.feature_snapshots(read_log(spark, data_dir), CUTOFFS))
    return snapshots.read()


def applicant_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for each application from the log instead of the form."""
    applications = read_table(spark, data_dir, "applicants")
    return features.predictors_as_of(applications, read_log(spark, data_dir))


def velocity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest spike for each account whose 30-day velocity rose by at least 300%."""
    return features.find_velocity_spikes(read_log(spark, data_dir))
