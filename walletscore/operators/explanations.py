"""Shapley value reports: per-decision explanations and global feature importance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscore.functions.numeric import bin_index
from walletscore.models.forest import Forest
from walletscore.operators.columns import report_rank, summarise_columns
from walletscore.operators.distributions import quartiles_literal
from walletscore.operators.quantiles import equal_count_edges, exact_quartiles
from walletscore.operators.scoring import (
    contribution_column_name,
    explanation_expr,
    with_explanation,
)
from walletscore.sources.storage import materialize
from walletscore.vocabulary import LABEL, PREDICTORS

RESPONSE_SCHEMA = (
    "request_id bigint, outcome string, errors string, model_version bigint, is_high_risk int, "
    "probability double, threshold_used double, explanation map<string,double>, "
    "reason_1 string, reason_2 string, reason_text string"
)


def rank_contributions(df: DataFrame, key: str) -> DataFrame:
    """Return one row per decision and predictor, ranked most favourable first, then by name."""
    factors = ", ".join(
        f"struct({contribution_column_name(name)} AS influence, '{name}' AS feature)"
        for name in PREDICTORS
    )
    ranked_df = df.selectExpr(
        key, f"posexplode(sort_array(array({factors}))) AS (place, factor)"
    )
    return ranked_df.selectExpr(
        key,
        "factor.feature",
        "factor.influence",
        "place + 1 AS influence_rank",
        "if(factor.influence > 0, 'rejection', 'approval') AS direction",
    )


def with_reasons(decisions_df: DataFrame, count: int = 2) -> DataFrame:
    """Add reason codes and reason text for each denial's top risk-increasing predictors."""
    factors = ", ".join(
        f"struct(-{contribution_column_name(name)} AS relief, '{name}' AS feature)"
        for name in PREDICTORS
    )
    reason_exprs, clauses = [], []
    for rank in range(1, count + 1):
        reason_exprs.append(f"get(reasons, {rank - 1}).feature AS reason_{rank}")
        reason_exprs.append(f"-get(reasons, {rank - 1}).relief AS influence_{rank}")
        points_expr = f"cast(100 * influence_{rank} AS decimal(5,2))"
        clauses.append(
            f"reason_{rank} || ' raised the risk by ' || {points_expr} || ' points'"
        )
    reason_text_expr = f"""CASE
        WHEN reasons IS NULL THEN NULL
        WHEN reason_1 IS NULL THEN 'Denied at the chosen threshold; no factor raised the risk.'
        ELSE 'Denied because ' || concat_ws(' and ', {", ".join(clauses)}) || '.'
    END"""
    risk_factors_expr = f"filter(sort_array(array({factors})), it -> it.relief < 0)"
    return (
        decisions_df.withColumn(
            "reasons", F.expr(f"if({LABEL} = 1, {risk_factors_expr}, NULL)")
        )
        .selectExpr("*", *reason_exprs)
        .withColumn("reason_text", F.expr(reason_text_expr))
        .drop("reasons")
    )


def denial_reasons(decisions_df: DataFrame, key: str, count: int = 2) -> DataFrame:
    """Return the key and reason columns for each denial."""
    non_key_cols = (name for name in decisions_df.columns if name != key)
    return with_reasons(decisions_df.filter(f"{LABEL} = 1"), count).drop(*non_key_cols)


def responses(decisions_df: DataFrame) -> DataFrame:
    """Build each request's response: its decision and explanation, or its validation errors."""
    map_entries = ", ".join(
        f"'{name}', {contribution_column_name(name)}" for name in PREDICTORS
    )
    return with_reasons(decisions_df).selectExpr(
        "request_id",
        "if(errors IS NULL, outcome, 'invalid') AS outcome",
        "errors",
        "if(errors IS NULL, model_version, NULL) AS model_version",
        *(LABEL, "probability", "threshold AS threshold_used"),
        f"if(errors IS NULL, map({map_entries}), NULL) AS explanation",
        *("reason_1", "reason_2", "reason_text"),
    )


def contribution_summary(rows: DataFrame, forest: Forest) -> DataFrame:
    """Rank predictors by mean absolute contribution and summarise their signed contributions."""
    select_exprs = (
        f"{contribution_column_name(name)} AS {name}" for name in forest.predictors
    )
    contributions_df = materialize(
        with_explanation(rows, forest).selectExpr(*select_exprs)
    )
    quartiles = exact_quartiles(contributions_df, forest.predictors)

    def build_measures(name: str) -> dict[str, Column]:
        return {
            "n_rows": F.count(name),
            "mean_abs": F.avg(F.abs(name)),
            "min_value": F.min(name),
            "box": quartiles_literal(quartiles[name]),
            "max_value": F.max(name),
        }

    return (
        summarise_columns(contributions_df, forest.predictors, build_measures)
        .selectExpr(
            *("column_name AS feature", "n_rows", "mean_abs", "min_value"),
            *("box.q1", "box.median", "box.q3", "max_value"),
        )
        .withColumn("importance_rank", report_rank(F.desc("mean_abs"), "feature"))
    )


def contribution_by_decile(rows: DataFrame, forest: Forest) -> DataFrame:
    """Compute each predictor's mean contribution per value decile. Tied values share a decile."""
    edges = equal_count_edges(rows, forest.predictors, 10)
    predictor_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            (bin_index(name, edges[name]) + 1).alias("decile"),
            F.col(name).alias("x"),
            F.col(contribution_column_name(name)).alias("contribution"),
        )
        for name in forest.predictors
    ]
    return (
        with_explanation(rows, forest)
        .select(F.inline(F.array(*predictor_structs)))
        .groupBy("feature", "decile")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("x").alias("min_value"),
            F.max("x").alias("max_value"),
            F.avg("contribution").alias("mean_contribution"),
        )
    )


def importance_by_version(rows: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    """Rank each forest's predictors by mean absolute contribution over all rows.

    All forests share a single pass of grid lookups, which is cheap enough to run without sampling.
    """
    forests_by_prefix = {
        f"forest_{i}_": forest for i, forest in enumerate(forests.values())
    }
    importance_structs = ", ".join(
        f"""struct(
            {version}L AS model_version, '{name}' AS feature, count(*) AS n_rows,
            avg(abs({prefix}{contribution_column_name(name)})) AS mean_abs
        )"""
        for version, prefix in zip(forests, forests_by_prefix, strict=True)
        for name in forests[version].predictors
    )
    rank_window = Window.partitionBy("model_version").orderBy(
        F.desc("mean_abs"), "feature"
    )
    return (
        rows.select(explanation_expr(rows.sparkSession, forests_by_prefix))
        .selectExpr(f"array({importance_structs}) AS importances")
        .select(F.inline("importances"))
        .withColumn("importance_rank", F.row_number().over(rank_window))
    )
