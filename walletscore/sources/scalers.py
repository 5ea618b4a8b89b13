"""Standalone persistence for the fitted means and scales used to standardize new rows."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from walletscore.functions.constants import create_literal_df
from walletscore.models.labeler import SCALER_SCHEMA, Scaler
from walletscore.sources.storage import write_table


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Write the scaler as a single-row table."""
    write_table(create_literal_df(spark, [asdict(scaler)], SCALER_SCHEMA), path)


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a scaler written by ``save_scaler``."""
    return Scaler(*spark.read.schema(SCALER_SCHEMA).parquet(path).first())
