"""Reader for transaction logs with arbitrary layouts, such as exports from other systems.

Columns are matched by name, using either the canonical names or the CSV delivery header names.
Any column order, extra columns and string ids are allowed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.functions.temporal import parse_utc
from walletscore.sources.deliveries import HEADER_TO_COLUMN

_CSV_OPTIONS = {"header": True, "inferSchema": True, "escape": '"', "nullValue": "NA"}

# Precision and scale for amounts that are not already decimals.
_AMOUNT_TYPE = "decimal(24,6)"


def conform_log(df: DataFrame) -> DataFrame:
    """Normalize a log to canonical column names, UTC timestamps and decimals for exact sums.

    Unparseable timestamps and amounts become null. A conforming log is returned unchanged.
    """
    log_df = df.withColumnsRenamed(HEADER_TO_COLUMN)
    dtypes = dict(log_df.dtypes)
    if dtypes.get("ts", "timestamp") != "timestamp":
        log_df = log_df.withColumn("ts", parse_utc("ts"))
    if not dtypes.get("amount", "decimal").startswith("decimal"):
        log_df = log_df.withColumn("amount", F.col("amount").try_cast(_AMOUNT_TYPE))
    return log_df


def read_transaction_log(spark: SparkSession, path: str) -> DataFrame:
    """Read and normalize a log from Parquet, or from ``.csv`` with a header and inferred schema."""
    if path.lower().endswith(".csv"):
        return conform_log(spark.read.options(timeZone="UTC", **_CSV_OPTIONS).csv(path))
    return conform_log(spark.read.parquet(path))
