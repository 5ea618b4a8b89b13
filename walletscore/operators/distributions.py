"""Histogram and box plot statistics. Null, NaN and infinite values are skipped."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, fields
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.functions.constants import nested_literal, create_literal_df
from walletscore.functions.numeric import finite_or_null, unpivot_finite_values
from walletscore.operators.columns import name_at, summarise_columns
from walletscore.operators.quantiles import Quartiles, to_decimal_fraction
from walletscore.sources.storage import materialize

BINS = 50

# Added before taking the logarithm of a column that was shifted to start at 0.
LOG_OFFSET = 1e-6

_QUARTILES_SCHEMA = ", ".join(f"{field.name} double" for field in fields(Quartiles))

Ranges = dict[str, tuple[float, float]]
Edges = dict[str, list[float]]


def compute_value_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Return each column's finite minimum and maximum, omitting columns with no finite values."""
    ranges_df = (
        unpivot_finite_values(df, columns).groupBy("series").agg(F.min("x"), F.max("x"))
    )
    return {
        columns[series]: (low, high)
        for series, low, high in sorted(ranges_df.collect())
    }


def _bin_edges(low: float, high: float, bins: int) -> list[float]:
    """Compute equal-width edges exactly, so a decimal value on an edge equals it as a double."""
    first, last = to_decimal_fraction(low), to_decimal_fraction(high)
    if first == last:
        first, last = first - to_decimal_fraction(0.5), last + to_decimal_fraction(0.5)
    return [float(first + (last - first) * i / bins) for i in range(bins + 1)]


def _bin_edges_by_column(ranges: Ranges, bins: int) -> Edges:
    return {name: _bin_edges(low, high, bins) for name, (low, high) in ranges.items()}


def _with_bin(
    values_df: DataFrame, col: str, edges: Edges, bins: int, bin_col: str
) -> DataFrame:
    """Add a bin column to ``unpivot_finite_values`` output. ``edges`` must be in series order."""
    # Estimate the bin by division, then compare with the edges to correct for rounding error.
    estimated_bin = (
        f"int(try_divide({col} - edges[0], edges[{bins}] - edges[0]) * {bins})"
    )
    corrected_bin = (
        f"guess + 1 + int({col} >= edges[guess + 1]) - int({col} < edges[guess])"
    )
    return (
        values_df.withColumn(
            "edges", _lookup_by_series([*edges.values()], "array<double>")
        )
        .withColumn("guess", F.expr(f"least({estimated_bin}, {bins - 1})"))
        .withColumn(bin_col, F.expr(f"greatest(1, least({corrected_bin}, {bins}))"))
    )


def _lookup_by_series(values: list, data_type: str) -> Column:
    return F.get(nested_literal(values, f"array<{data_type}>"), "series")


def _histogram_table(counts_df: DataFrame, edges: Edges) -> DataFrame:
    bin_rows = [
        {
            "series": series,
            "column_name": name,
            "bin": bin_no,
            "bin_low": low,
            "bin_high": high,
        }
        for series, (name, col_edges) in enumerate(edges.items())
        for bin_no, (low, high) in enumerate(
            zip(col_edges, col_edges[1:], strict=False), start=1
        )
    ]
    schema = "series int, column_name string, bin int, bin_low double, bin_high double"
    return (
        create_literal_df(counts_df.sparkSession, bin_rows, schema)
        .join(counts_df, ["series", "bin"], "left")
        .selectExpr(
            "column_name",
            "bin",
            "bin_low",
            "bin_high",
            "coalesce(count, 0) AS n_values",
        )
    )


def histograms(df: DataFrame, ranges: Ranges, bins: int = BINS) -> DataFrame:
    """Count each column's values in equal-width bins over its range, including empty bins.

    Bins are numbered from 1 and cover ``[bin_low, bin_high)``; the last includes its upper edge.
    """
    edges = _bin_edges_by_column(ranges, bins)
    binned_df = _with_bin(
        unpivot_finite_values(df, list(edges)), "x", edges, bins, "bin"
    )
    return _histogram_table(binned_df.groupBy("series", "bin").count(), edges)


def shifted_log(name: str, minimum: Column | float | None) -> Column:
    """Log-transform a column after subtracting its minimum, so negative values are supported."""
    return F.log(1 + (finite_or_null(name) - F.lit(minimum)) + LOG_OFFSET)


def _log_ranges(ranges: Ranges) -> Ranges:
    return {
        name: (log(1 + LOG_OFFSET), log(1 + (high - low) + LOG_OFFSET))
        for name, (low, high) in ranges.items()
    }


def log_histograms(df: DataFrame, ranges: Ranges, bins: int = BINS) -> DataFrame:
    """Compute ``histograms`` on the ``shifted_log`` scale, which suits long-tailed columns."""
    log_df = df.select(
        [shifted_log(name, low).alias(name) for name, (low, _) in ranges.items()]
    )
    return histograms(log_df, _log_ranges(ranges), bins)


def quartiles_literal(quartiles: Quartiles | None) -> Column:
    """Build a struct literal of quartiles and fences, with null fields for an empty column."""
    return nested_literal(asdict(quartiles) if quartiles else {}, _QUARTILES_SCHEMA)


def is_outlier(name: str, quartiles: Quartiles | None) -> Column:
    """Return whether the value is strictly outside the fences, or null if it is not finite."""
    stats = quartiles_literal(quartiles)
    return ~finite_or_null(name).between(stats["lower_fence"], stats["upper_fence"])


def _box_plot_table(summary_df: DataFrame) -> DataFrame:
    return summary_df.selectExpr(
        "column_name",
        "box.*",
        "least(lowest, box.q1) AS lower_whisker",
        "greatest(highest, box.q3) AS upper_whisker",
        "zeroifnull(outliers) AS outliers",
    )


def box_plots(df: DataFrame, quartiles: Mapping[str, Quartiles | None]) -> DataFrame:
    """Return each column's quartiles, fences, whiskers and outlier count.

    Whiskers extend to the most extreme values within the fences, and never end inside the box.
    """

    def build_measures(name: str) -> dict[str, Column]:
        outlier_flag = is_outlier(name, quartiles[name])
        inlier_value = F.when(~outlier_flag, finite_or_null(name))
        return {
            "box": quartiles_literal(quartiles[name]),
            "lowest": F.min(inlier_value),
            "highest": F.max(inlier_value),
            "outliers": F.count_if(outlier_flag),
        }

    return _box_plot_table(summarise_columns(df, list(quartiles), build_measures))


def compute_distributions(
    df: DataFrame,
    ranges: Ranges,
    quartiles: Mapping[str, Quartiles | None],
    bins: int = BINS,
) -> dict[str, DataFrame]:
    """Return ``histograms``, ``log_histograms`` and ``box_plots`` by name, using one eager scan."""
    columns = list(ranges)
    edges = _bin_edges_by_column(ranges, bins)
    log_edges = _bin_edges_by_column(_log_ranges(ranges), bins)
    minimum = _lookup_by_series([low for low, _ in ranges.values()], "double")
    stats = _lookup_by_series(
        [asdict(quartiles[name]) for name in columns], f"struct<{_QUARTILES_SCHEMA}>"
    )
    is_inlier = (
        F.col("x").between(stats["lower_fence"], stats["upper_fence"]).alias("inside")
    )
    values_df = unpivot_finite_values(df, columns).withColumn(
        "log_x", shifted_log("x", minimum)
    )
    binned_df = _with_bin(
        _with_bin(values_df, "x", edges, bins, "even"), "log_x", log_edges, bins, "log"
    )
    aggs = ("count(*) AS n", "min(x) AS low", "max(x) AS high")
    agg_df = materialize(
        binned_df.groupBy("series", "even", "log", is_inlier).agg(*map(F.expr, aggs))
    )

    def count_by_bin(bin_col: str) -> DataFrame:
        return agg_df.groupBy("series", F.col(bin_col).alias("bin")).agg(
            F.sum("n").alias("count")
        )

    def build_measures(name: str) -> dict[str, Column]:
        matches_column = name_at(columns) == name
        return {
            "box": quartiles_literal(quartiles[name]),
            "lowest": F.min(F.when(matches_column & F.col("inside"), F.col("low"))),
            "highest": F.max(F.when(matches_column & F.col("inside"), F.col("high"))),
            "outliers": F.sum(F.when(matches_column & ~F.col("inside"), F.col("n"))),
        }

    return {
        "histograms": _histogram_table(count_by_bin("even"), edges),
        "log_histograms": _histogram_table(count_by_bin("log"), log_edges),
        "box_plots": _box_plot_table(
            summarise_columns(agg_df, list(quartiles), build_measures)
        ),
    }


def find_outliers(
    df: DataFrame, quartiles: Mapping[str, Quartiles | None], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per outlier, with its source row's ``keep_cols`` and its column's fences."""
    candidates = [
        F.struct(
            F.lit(name).alias("column_name"),
            finite_or_null(name).alias("outlier_value"),
            quartiles_literal(stats)["lower_fence"].alias("lower_fence"),
            quartiles_literal(stats)["upper_fence"].alias("upper_fence"),
        )
        for name, stats in quartiles.items()
    ]
    side = F.expr("if(outlier_value < lower_fence, 'low', 'high') AS side")
    return (
        df.select(*keep_cols, F.inline(F.array(*candidates)))
        .filter("outlier_value NOT BETWEEN lower_fence AND upper_fence")
        .select(
            "column_name",
            *keep_cols,
            "outlier_value",
            side,
            "lower_fence",
            "upper_fence",
        )
    )
