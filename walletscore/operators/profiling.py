"""Data profiling: table shape, missing values, summary statistics, top values and correlations.

Statistics ignore null, NaN and infinite values, and include duplicate rows.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from walletscore.functions.numeric import finite_or_null, nan_to_null, quote_identifier
from walletscore.operators.columns import (
    Report,
    name_at,
    aggregate_per_column,
    report_rank,
    values_as_text,
)
from walletscore.operators.distributions import quartiles_literal
from walletscore.operators.quantiles import Quartiles

TOP_K = 20
PREVIEW_ROWS = 5


def overview(schema: StructType) -> Report:
    """Report each column's position, type and non-missing count, along with the table's shape."""

    def column_metrics(name: str) -> dict[str, Column]:
        field = schema[name]
        return {
            "column_no": F.lit(schema.names.index(name) + 1),
            "data_type": F.lit(field.dataType.simpleString()),
            "is_numeric": F.lit(isinstance(field.dataType, NumericType)),
            "non_missing": F.count(nan_to_null(field)),
            "total_rows": F.count("*"),
        }

    total_columns = F.lit(len(schema)).alias("total_columns")
    return Report(
        aggregate_per_column(schema.names, column_metrics),
        lambda df: df.select("*", total_columns),
    )


def missing_values(overview_df: DataFrame) -> DataFrame:
    """Return the count and percentage of nulls and NaNs for ``overview`` columns that have any."""
    return overview_df.filter("non_missing < total_rows").selectExpr(
        "column_name",
        "total_rows - non_missing AS missing_count",
        "bround(100 * (total_rows - non_missing) / total_rows, 2) AS missing_pct",
    )


def preview(
    df: DataFrame, order_by: Sequence[str], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows in ascending order, nulls last, numbered by ``row_no``."""
    sort_keys = [F.asc_nulls_last(quote_identifier(name)) for name in order_by]
    return (
        df.orderBy(*sort_keys)
        .limit(num_rows)
        .select(report_rank(*sort_keys).alias("row_no"), "*")
    )


def _zero_if_constant(values: Column, statistic: Column, min_count: int) -> Column:
    # Merging partial moments adds floating-point error, so detect constants with min == max.
    corrected = F.when(F.min(values) == F.max(values), 0.0).otherwise(statistic)
    return F.when(F.count(values) >= min_count, corrected)


def sample_std(values: Column) -> Column:
    """Return the sample standard deviation: null for under two values, exactly 0 if constant."""
    return _zero_if_constant(values, F.stddev_samp(values), 2)


def describe(quartiles: Mapping[str, Quartiles | None]) -> Report:
    """Report the count, mean, std, min, quartiles and max of each column in ``quartiles``."""

    def column_metrics(name: str) -> dict[str, Column]:
        values = finite_or_null(name)
        return {
            "n_values": F.count(values),
            "mean": F.avg(values),
            "std": sample_std(values),
            "min_value": F.min(values),
            "box": quartiles_literal(quartiles[name]),
            "max_value": F.max(values),
        }

    output_columns = ["column_name", "n_values", "mean", "std", "min_value"]
    output_columns += ["box.q1", "box.median", "box.q3", "max_value"]
    return Report(
        aggregate_per_column(list(quartiles), column_metrics),
        lambda df: df.select(output_columns),
    )


def with_quartiles(
    summary_df: DataFrame, quartiles: Mapping[str, Quartiles | None]
) -> DataFrame:
    """Fill in the quartiles of a ``describe`` result computed before they were available."""
    quartile_structs = F.array(*map(quartiles_literal, quartiles.values()))
    column_quartiles = F.map_from_arrays(F.lit(list(quartiles)), quartile_structs)[
        F.col("column_name")
    ]
    return summary_df.withColumns(
        {name: column_quartiles[name] for name in ("q1", "median", "q3")}
    )


def shape_moments(columns: Sequence[str]) -> Report:
    """Report sample skewness and excess kurtosis (Joanes and Gill's G1, G2), ranked by skewness."""

    def column_metrics(name: str) -> dict[str, Column]:
        values = finite_or_null(name)
        return {
            "n_values": F.count(values),
            "is_constant": F.min(values) == F.max(values),
            "g1": F.skewness(values),
            "g2": F.kurtosis(values),
        }

    skewness_sql = "g1 * sqrt(n * (n - 1)) / (n - 2)"
    kurtosis_sql = "((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))"

    def correct_bias_and_rank(df: DataFrame) -> DataFrame:
        moments_df = df.withColumn("n", F.expr("double(n_values)")).selectExpr(
            "column_name",
            "n_values",
            f"CASE WHEN n >= 3 THEN if(is_constant, 0D, {skewness_sql}) END AS skewness",
            f"CASE WHEN n >= 4 THEN if(is_constant, 0D, {kurtosis_sql}) END AS kurtosis",
        )
        rank = report_rank(F.desc_nulls_last("skewness"), "column_name")
        return moments_df.withColumn("skew_rank", rank)

    return Report(aggregate_per_column(columns, column_metrics), correct_bias_and_rank)


def most_frequent_values(
    df: DataFrame, columns: Sequence[str], top_k: int = TOP_K
) -> DataFrame:
    """Return each column's most frequent values as strings, including null. Ties sort by string.

    Spark applies the top-k limit within each task before shuffling a column's counts to one
    partition, so this is safe for high-cardinality columns.
    """
    rank_window = Window.partitionBy("series").orderBy(
        F.desc("n_rows"), F.asc_nulls_last("category")
    )
    return (
        df.select(values_as_text(df, columns))
        .groupBy("series", "category")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("value_rank", F.row_number().over(rank_window))
        .filter(F.col("value_rank") <= top_k)
        .select(
            name_at(columns).alias("column_name"), "value_rank", "category", "n_rows"
        )
    )


def correlations(columns: Sequence[str]) -> Report:
    """Report Pearson's r for every ordered pair of columns, over the rows where both are finite.

    The result is null if either column is constant on those rows, where Spark's ``corr`` raises.
    """

    def correlate_pair(col_a: str, col_b: str) -> Column:
        a = finite_or_null(col_a)
        b = finite_or_null(col_b)
        a, b = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        r = F.when(both_vary, 1.0 if col_a == col_b else pearson)
        name_fields = F.lit(col_a).alias("a"), F.lit(col_b).alias("b")
        return F.struct(*name_fields, F.count(a).alias("n_pairs"), r.alias("r"))

    def to_symmetric_matrix(df: DataFrame) -> DataFrame:
        pairs_sql = "array_distinct(array(struct(a AS col_a, b AS col_b), struct(b col_a, a col_b)))"
        return df.selectExpr(
            f"inline({pairs_sql})", "n_pairs", "if(abs(r) > 1, signum(r), r) AS r"
        )

    return Report(
        F.array(*starmap(correlate_pair, combinations_with_replacement(columns, 2))),
        to_symmetric_matrix,
    )


def strongest_correlations(
    matrix_df: DataFrame, top_k: int = TOP_K, distinct_pairs: bool = False
) -> DataFrame:
    """Return the largest absolute values of a correlation matrix, rounded to 12 decimal places.

    Rows are deduplicated by value, keeping the alphabetically first pair, so symmetric pairs
    appear once and a single diagonal 1 remains. With ``distinct_pairs``, each pair of different
    columns is listed once instead, even if two pairs have the same absolute correlation.
    """
    abs_corr_df = matrix_df.selectExpr(
        "struct(col_a, col_b) AS pair", "round(abs(r), 12) AS abs_r"
    )
    if distinct_pairs:
        abs_corr_df = abs_corr_df.filter("pair.col_a < pair.col_b")
    else:
        abs_corr_df = abs_corr_df.groupBy("abs_r").agg(F.min("pair").alias("pair"))
    rank = report_rank(F.desc_nulls_last("abs_r"), "pair")
    return abs_corr_df.select(rank.alias("corr_rank"), "pair.*", "abs_r").filter(
        f"corr_rank <= {top_k}"
    )
