"""Helpers for selecting columns to profile and building per-column reports."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from walletscore.functions.constants import nested_literal
from walletscore.functions.numeric import nan_to_null
from walletscore.session import override_conf
from walletscore.sources.storage import materialize

# Monetary and categorical columns of the transaction log.
MONEY_COLUMNS = ("amount", "value")
CATEGORY_COLUMNS = (
    "channel_id",
    "product_category",
    "currency_code",
    "country_code",
    "provider_id",
    "pricing_strategy",
    "fraud_result",
)

# Correlations alone need 15 buffer fields per pair; whole-stage codegen stops at 100 by default.
_WIDE_AGGREGATE_CONF = {"spark.sql.codegen.maxFields": "1000"}


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of numeric columns, excluding ID columns."""
    names = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in names if not name.endswith(("_id", "Id"))]


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in the DataFrame."""
    return [name for name in columns if name in df.columns]


Measures = Callable[[str], Mapping[str, Column]]


@dataclass(frozen=True, eq=False)
class Report:
    """A small report computed in two steps, so multiple reports can share one scan of the input.

    ``rows`` aggregates to an array of structs, and ``finish`` post-processes the exploded rows.
    """

    rows: Column
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def of(self, df: DataFrame) -> DataFrame:
        return self.finish(df.agg(self.rows.alias("rows")).select(F.inline("rows")))


def compute_reports(
    df: DataFrame, reports: Mapping[str, Report]
) -> dict[str, DataFrame]:
    """Compute all reports from a single eager scan of the input and return them by name."""
    aggregates = [report.rows.alias(name) for name, report in reports.items()]
    with override_conf(df.sparkSession, _WIDE_AGGREGATE_CONF):
        agg_df = materialize(df.agg(*aggregates))
    return {
        name: report.finish(agg_df.select(F.inline(name)))
        for name, report in reports.items()
    }


def aggregate_per_column(columns: Sequence[str], measures: Measures) -> Column:
    """Build an array of structs, each holding a ``column_name`` and its aggregate ``measures``."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(expr.alias(measure) for measure, expr in measures(name).items()),
        )
        for name in columns
    ]
    return F.array(*structs)


def summarise_columns(
    df: DataFrame, columns: Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate each column's ``measures`` in one pass, returning one row per ``column_name``."""
    return Report(aggregate_per_column(columns, measures)).of(df)


def name_at(names: Sequence[str], index_col: str = "series") -> Column:
    """Look up the entry of ``names`` at the index given by ``index_col``."""
    return F.get(nested_literal(list(names), "array<string>"), index_col)


def values_as_text(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a generator that unpivots ``columns`` to ``series`` (index) and string ``category``."""
    values = [nan_to_null(df.schema[name]).cast("string") for name in columns]
    return F.posexplode(F.array(*values).cast("array<string>")).alias(
        "series", "category"
    )


def report_rank(*order_by: Column | str) -> Column:
    """Rank rows from 1 in a single partition. Report size must depend on the schema, not the data."""
    return F.row_number().over(Window.orderBy(*order_by))
