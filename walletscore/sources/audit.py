"""The audit trail: an append-only directory of CSV files with headers and one row per decision.

Batch and streaming jobs append files to the same directory and log the time of each decision.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from walletscore.sources.storage import FileSystem
from walletscore.sources.tables import SCHEMAS
from walletscore.vocabulary import LABEL, REQUEST_FIELDS

AUDIT_SCHEMA = SCHEMAS["audit_log"]
AUDIT_CSV_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def build_audit_columns(logged_at: Column) -> list[Column | str]:
    """Return the audit columns for a served decision: timestamp, request and response."""
    return [logged_at.alias("logged_at"), *REQUEST_FIELDS, LABEL, "probability"]


def append_audit(df: DataFrame, path: str) -> None:
    """Append audit rows as new files without modifying existing ones."""
    df.write.mode("append").options(**AUDIT_CSV_OPTIONS).csv(path)


def audit_decisions(decisions: DataFrame, logged_at: Column, path: str) -> None:
    """Append one audit row for each served decision."""
    append_audit(decisions.select(*build_audit_columns(logged_at)), path)


def read_audit(spark: SparkSession, path: str, schema: str = AUDIT_SCHEMA) -> DataFrame:
    """Read the audit trail, or raise if none exists. Missing fields in truncated rows are null."""
    if FileSystem(spark, path).exists(path):
        audit_df = spark.read.schema(schema).options(**AUDIT_CSV_OPTIONS).csv(path)
        if audit_df.inputFiles():
            return audit_df
    raise FileNotFoundError(f"there is no audit trail in {path}")
