"""Helpers for handling missing and non-finite numeric values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _is_finite(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({quote_identifier(name)})) < double('inf')"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.expr(
        f"CASE WHEN {_is_finite(name)} THEN double({quote_identifier(name)}) END"
    )


def all_finite(columns: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    return F.expr(f"coalesce({' AND '.join(map(_is_finite, columns))}, false)")


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null, since both represent a missing value."""
    quoted_name = quote_identifier(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return F.expr(f"CASE WHEN NOT isnan({quoted_name}) THEN {quoted_name} END")
    return F.col(quoted_name)


def unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per finite value ``x``, with its index in ``columns`` as ``series``."""
    values = F.posexplode(F.array(*map(finite_or_null, columns))).alias("series", "x")
    return df.select(values).filter("x IS NOT NULL")


def bin_index(name: str, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of edges strictly below the column's value."""
    comparisons = [
        f"int({quote_identifier(name)} > {float(edge)!r}D)" for edge in edges
    ]
    return F.expr(" + ".join(comparisons) or "0")
