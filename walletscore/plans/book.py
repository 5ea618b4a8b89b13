"""The lender's reporting calendar and input readers shared across analyses."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from walletscore.functions.numeric import all_finite
from walletscore.functions.temporal import month_starts
from walletscore.models.forest import Forest
from walletscore.operators.features import ACTIVITY_COLUMNS, account_rfm
from walletscore.operators.scoring import valid_applicants
from walletscore.sources.registry import TABLES, Registry
from walletscore.sources.storage import new_run_folder
from walletscore.sources.tables import read_table
from walletscore.vocabulary import PREDICTORS

# Financial year end (the reference time for recency) and the year's month-end cutoffs.
AS_OF = datetime(2025, 7, 1, tzinfo=UTC)
CUTOFFS = tuple(month_starts(date(2024, 8, 1), AS_OF.date()))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full transaction log."""
    return read_table(spark, data_dir, "txn_log")


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log columns used to compute features, plus ``loaded_at``."""
    return read_log(spark, data_dir).select(*ACTIVITY_COLUMNS, "loaded_at")


def read_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's recency, frequency and monetary value (RFM) as of year end."""
    return account_rfm(read_log(spark, data_dir), AS_OF)


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical labelled accounts whose predictors are all finite."""
    return read_table(spark, data_dir, "training_rows").filter(all_finite(PREDICTORS))


def read_valid_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the applicants that can be scored, filling missing thresholds with the default."""
    return valid_applicants(read_table(spark, data_dir, "applicants"))


def load_champion(spark: SparkSession, data_dir: str) -> Forest:
    """Load the champion model used to serve decisions."""
    return Registry(spark, data_dir).load_champion()[1]


def copy_registry(spark: SparkSession, data_dir: str, *tables: str) -> Registry:
    """Copy the registry, or only the given tables, for an analysis that writes to it."""
    return Registry(spark, data_dir).copy_to(
        new_run_folder(spark, "registry"), tables or TABLES
    )
