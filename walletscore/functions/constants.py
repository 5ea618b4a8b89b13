"""Helpers for embedding small Python values in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _to_iso_string(value: date) -> str:
    return value.isoformat()


def nested_literal(value: Any, data_type: str | DataType) -> Column:
    """Convert nested lists and dicts to a single literal column.

    Catalyst constant-folds the expression into one object referenced by the generated code, so
    plans that differ only in this constant reuse the same compiled code.
    """
    return F.from_json(F.lit(json.dumps(value, default=_to_iso_string)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame in the JVM without requiring a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )
