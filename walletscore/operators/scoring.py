"""Forest inference, score explanations and threshold-based decisions.

These are all narrow transformations that also work on streaming DataFrames. Only the predictors are
sent to Python workers, in Arrow batches, where they are looked up in the forest's grids.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.functions.numeric import all_finite
from walletscore.functions.structs import expand_struct
from walletscore.models import grids
from walletscore.models.forest import Forest
from walletscore.vocabulary import (
    ACCOUNT,
    DEFAULT_THRESHOLD,
    LABEL,
    PREDICTORS,
    SERVING_DECIMAL_PLACES,
)

# Pickle the lookup module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(grids)

# Session config key and default. Larger grids are built once per worker instead of broadcast.
MAX_GRID_BYTES = ("spark.walletscore.maxBroadcastGridBytes", str(256 * 2**20))

# Predictors derived from the transaction log are rounded before scoring, so that floating-point
# error from a division never changes the outcome of a tree split.
_DERIVED_DECIMALS = 6

Evaluator = Callable[[Mapping[str, np.ndarray]], np.ndarray]


def contribution_column_name(predictor: str) -> str:
    """Return the name of the column that holds a predictor's Shapley value."""
    return f"contrib_{predictor}"


CONTRIBUTION_COLUMNS = tuple(map(contribution_column_name, PREDICTORS))


def _build_evaluator(spark: SparkSession, forest: Forest, explain: bool) -> Evaluator:
    """Build an executor-side function from predictor arrays to a matrix of scores.

    The first column is the probability, followed by the contributions if ``explain`` is set.
    """
    predictors = forest.predictors
    n_trees = forest.n_trees
    num_outputs = 1 + explain * len(predictors)
    blocks = list(grids.blocks(forest.leaves))
    fits_broadcast = 8 * num_outputs * sum(map(grids.cell_count, blocks)) <= int(
        spark.conf.get(*MAX_GRID_BYTES)
    )
    grids_or_blocks = (
        [grids.build_grid(block, explain) for block in blocks]
        if fits_broadcast
        else blocks
    )
    payload = {
        "edges": grids.cell_edges(forest.leaves),
        "grids" if fits_broadcast else "blocks": grids_or_blocks,
    }
    model_broadcast = spark.sparkContext.broadcast(payload)

    def evaluate(columns: Mapping[str, np.ndarray]) -> np.ndarray:
        features = np.column_stack([columns[name] for name in predictors])
        is_finite = np.isfinite(features).all(axis=1)
        # A broadcast value lives as long as its Python worker, so cache the grids on it.
        if "grids" not in (cache := model_broadcast.value):
            cache["grids"] = [
                grids.build_grid(block, explain) for block in cache["blocks"]
            ]
        result = np.full((len(features), num_outputs), np.nan)
        result[is_finite] = (
            grids.evaluate_grids(cache["grids"], cache["edges"], features[is_finite])
            / n_trees
        )
        return result

    return evaluate


def _apply_evaluator(
    evaluate: Evaluator, input_columns: Sequence[str], output_columns: Sequence[str]
) -> Column:
    """Run an evaluator as an Arrow UDF and expand it to ``output_columns``, with NaN as null."""

    @F.arrow_udf(", ".join(f"{name} double" for name in output_columns))
    def score_forest(*columns: pa.Array) -> pa.Array:
        arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
        result = evaluate(dict(zip(input_columns, arrays, strict=True)))
        fields = [pa.array(values, mask=np.isnan(values)) for values in result.T.copy()]
        return pa.StructArray.from_arrays(fields, output_columns)

    return expand_struct(
        score_forest(*(F.expr(f"double({name})") for name in input_columns))
    )


def _input_columns(forests: Mapping[object, Forest]) -> list[str]:
    return sorted({name for forest in forests.values() for name in forest.predictors})


def _build_combined_evaluator(
    spark: SparkSession, forests: Iterable[Forest], explain: bool
) -> Evaluator:
    evaluators = [_build_evaluator(spark, forest, explain) for forest in forests]
    return lambda columns: np.hstack([evaluate(columns) for evaluate in evaluators])


def probability_expr(spark: SparkSession, forests: Mapping[str, Forest]) -> Column:
    """Broadcast the forests and return an expression with one probability column per name."""
    evaluate = _build_combined_evaluator(spark, forests.values(), explain=False)
    return _apply_evaluator(evaluate, _input_columns(forests), list(forests))


def explanation_expr(spark: SparkSession, forests: Mapping[str, Forest]) -> Column:
    """Like ``probability_expr``, but with contributions. Each key prefixes its forest's columns."""
    output_columns = [
        prefix + name
        for prefix, forest in forests.items()
        for name in ("probability", *map(contribution_column_name, forest.predictors))
    ]
    evaluate = _build_combined_evaluator(spark, forests.values(), explain=True)
    return _apply_evaluator(evaluate, _input_columns(forests), output_columns)


def with_probabilities(rows: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Add each forest's class-1 probability as a column named after its key."""
    return rows.select("*", probability_expr(rows.sparkSession, forests))


def with_probability(rows: DataFrame, forest: Forest) -> DataFrame:
    """Add the forest's class-1 ``probability``, which is null unless all predictors are finite."""
    return with_probabilities(rows, {"probability": forest})


def score_with_each_forest(
    rows: DataFrame, forests: Mapping[int, Forest], id_column: str
) -> DataFrame:
    """Return each row once per forest, with its ID in ``id_column`` and its ``probability``."""
    scored_df = with_probabilities(
        rows, {f"_scored_{i}": forest for i, forest in enumerate(forests.values())}
    )
    stack_args = ", ".join(
        f"{forest_id}L, _scored_{i}" for i, forest_id in enumerate(forests)
    )
    stack_sql = f"stack({len(forests)}, {stack_args}) AS ({id_column}, probability)"
    return scored_df.selectExpr(*rows.columns, stack_sql)


def score_with_matching_forest(
    rows: DataFrame, forests: Mapping[int, Forest], id_column: str
) -> DataFrame:
    """Add ``probability`` from the forest matching each row's ``id_column``, or null if none."""
    spark = rows.sparkSession
    evaluators = {
        forest_id: _build_evaluator(spark, forest, explain=False)
        for forest_id, forest in forests.items()
    }

    def evaluate_by_id(columns: Mapping[str, np.ndarray]) -> np.ndarray:
        result = np.full((len(columns[id_column]), 1), np.nan)
        for forest_id, evaluate in evaluators.items():
            mask = columns[id_column] == forest_id
            if mask.any():
                result[mask] = evaluate(
                    {name: values[mask] for name, values in columns.items()}
                )
        return result

    return rows.select(
        "*",
        _apply_evaluator(
            evaluate_by_id, [id_column, *_input_columns(forests)], ["probability"]
        ),
    )


def with_explanation(rows: DataFrame, forest: Forest) -> DataFrame:
    """Add ``probability``, along with the ``base_value`` and exact contributions that sum to it."""
    explained_df = rows.select("*", explanation_expr(rows.sparkSession, {"": forest}))
    return explained_df.withColumn("base_value", F.lit(forest.base_value))


def with_default_threshold(applicants_df: DataFrame) -> DataFrame:
    """Replace null thresholds with the default and add an ``is_valid`` flag."""
    filled_df = applicants_df.withColumn(
        "threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    )
    return filled_df.withColumn(
        "is_valid", all_finite(PREDICTORS) & F.col("threshold").between(0, 1)
    )


def valid_applicants(applicants_df: DataFrame) -> DataFrame:
    """Keep applicants with finite predictors and a threshold in [0, 1] (defaulted if null)."""
    return with_default_threshold(applicants_df).filter("is_valid").drop("is_valid")


def with_decision(scored_df: DataFrame) -> DataFrame:
    """Add ``is_high_risk`` and ``outcome``, denying rows where ``probability >= threshold``."""
    outcome = F.expr(f"CASE {LABEL} WHEN 1 THEN 'denied' WHEN 0 THEN 'granted' END")
    flagged_df = scored_df.withColumn(LABEL, F.expr("int(probability >= threshold)"))
    return flagged_df.withColumn("outcome", outcome)


def format_for_serving(scored_df: DataFrame) -> DataFrame:
    """Decide using the unrounded probability, then round it and any contributions half to even."""
    score_columns = [
        name
        for name in ("probability", *CONTRIBUTION_COLUMNS)
        if name in scored_df.columns
    ]
    return with_decision(scored_df).withColumns(
        {name: F.bround(name, SERVING_DECIMAL_PLACES) for name in score_columns}
    )


def decide_applications(applicants_df: DataFrame, forest: Forest) -> DataFrame:
    """Grant or deny each valid application at its own threshold, and mark the rest ``invalid``."""
    scored_df = with_probability(with_default_threshold(applicants_df), forest)
    null_if_invalid = {
        name: F.expr(f"if(is_valid, {name}, NULL)")
        for name in ("probability", "threshold")
    }
    return (
        with_decision(scored_df.withColumns(null_if_invalid))
        .fillna("invalid", ["outcome"])
        .drop("is_valid")
    )


def as_requests(
    accounts_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Convert account features to scoring requests, with unrounded values in struct ``derived``."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"a threshold must lie within [0, 1], not at {threshold}")
    rounded_predictors = {
        name: F.expr(f"round(double({name}), {_DERIVED_DECIMALS})")
        for name in PREDICTORS
    }
    requests_df = accounts_df.withColumn("derived", F.struct(*PREDICTORS))
    return requests_df.withColumns(rounded_predictors).withColumn(
        "threshold", F.lit(float(threshold))
    )


def with_version(scored_df: DataFrame, version: int) -> DataFrame:
    """Add the ``model_version`` that scored the rows."""
    return scored_df.withColumn("model_version", F.lit(version).cast("bigint"))


def account_decisions(
    accounts_df: DataFrame,
    explanation: Column,
    version: int,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return a decision for each account, given its features and a forest's ``explanation_expr``.

    An account without amounts has no predictors, so its outcome is ``unscored``.
    """
    decisions_df = format_for_serving(
        as_requests(accounts_df, threshold).select("*", explanation)
    )
    return with_version(decisions_df, version).selectExpr(
        *(
            ACCOUNT,
            "txn_count",
            "derived.*",
            "model_version",
            "threshold",
            "probability",
            LABEL,
        ),
        "coalesce(outcome, 'unscored') AS outcome",
        *CONTRIBUTION_COLUMNS,
    )
