"""Profiling with mergeable sketches: one pass, fixed memory per task and no shuffle of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from walletscore.functions.numeric import finite_or_null, nan_to_null
from walletscore.operators.columns import name_at, summarise_columns, values_as_text
from walletscore.operators.distributions import is_outlier, quartiles_literal
from walletscore.operators.quantiles import QUARTILES, Quartiles

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14

# The count error of a frequent-items sketch tracking k items is at most this factor times n / k.
_FREQUENT_ITEMS_ERROR = 3.5

# Sketches are sized to be this many times more accurate than the documented error bound.
_SAFETY_FACTOR = 5

# Partial sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 128


def _group_for_merge(df: DataFrame, *keys: str) -> GroupedData:
    salted_df = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
    return salted_df.groupBy("_group", *keys)


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles within ``rank_error``, with an exact count of values outside the fences."""
    accuracy = round(_SAFETY_FACTOR / rank_error)
    probabilities = [float(p) for p in QUARTILES]
    estimates_df = df.agg(
        *(
            F.percentile_approx(finite_or_null(name), probabilities, accuracy)
            for name in columns
        )
    )
    quartiles = {
        name: Quartiles.of(*estimates) if estimates else None
        for name, estimates in zip(columns, estimates_df.first(), strict=True)
    }

    def column_metrics(name: str) -> dict[str, Column]:
        return {
            "n_values": F.count(finite_or_null(name)),
            "box": quartiles_literal(quartiles[name]),
            "outliers": F.count_if(is_outlier(name, quartiles[name])),
        }

    summary_df = summarise_columns(df, columns, column_metrics)
    return summary_df.select("column_name", "n_values", "box.*", "outliers")


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's non-missing count and a HyperLogLog estimate of its distinct count."""
    partial_aggs = []
    for i, field in enumerate(df.schema):
        value = nan_to_null(field)
        # Hash the values first, because the sketch supports few types and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(value), F.xxhash64(value)), _LOG_REGISTERS
        )
        partial_aggs += [
            F.count(value).alias(f"filled_{i}"),
            sketch.alias(f"sketch_{i}"),
        ]

    def column_metrics(name: str) -> dict[str, Column]:
        i = df.columns.index(name)
        estimate = F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{i}"))
        return {
            "non_missing": F.zeroifnull(F.sum(f"filled_{i}")),
            "distinct_estimate": estimate,
        }

    return summarise_columns(
        _group_for_merge(df).agg(*partial_aggs), df.columns, column_metrics
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return, as strings, the values in roughly ``min_support`` or more of a column's non-null rows.

    The frequency error is at most a fifth of ``min_support``, so every value that reaches the
    threshold is reported, and no value below half of it is.
    """
    max_items_tracked = round(_FREQUENT_ITEMS_ERROR * _SAFETY_FACTOR / min_support)
    values_df = df.select(values_as_text(df, columns)).filter("category IS NOT NULL")
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        _group_for_merge(values_df, "series")
        .agg(
            F.expr(f"approx_top_k_accumulate(category, {max_items_tracked}) sketch"),
            F.expr("count(*) n"),
        )
        .groupBy("series")
        .agg(F.expr(f"{combine_sql} AS sketch"), F.sum("n").alias("n_values"))
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {round(2 / min_support)}))"
        )
        .filter(f"count >= {0.75 * min_support}D * n_values")
        .withColumn("column_name", name_at(columns))
        .selectExpr("column_name", "item", "count AS count_estimate", "n_values")
    )
