"""Binary classification metrics for DataFrames with ``probability`` and label columns."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscore.functions.constants import create_literal_df
from walletscore.models.forest import Forest
from walletscore.operators.scoring import score_with_each_forest
from walletscore.sources.storage import materialize
from walletscore.vocabulary import LABEL, SERVING_DECIMAL_PLACES

# Decimal places used when comparing stored forests, so floating-point noise does not break ties.
COMPARISON_DECIMALS = 9

_BANDS = 2**14
_BAND = f"int(probability * {_BANDS}) AS band"
_CLASS_COUNTS = (
    f"count_if({LABEL} = 1) AS positives",
    f"count_if({LABEL} = 0) AS negatives",
)

# Use decimals because pair counts overflow bigint (2^63) at a few billion rows.
_POSITIVES_AS_DECIMAL = "cast(positives AS decimal(18,0))"
_AUC = (
    f"try_divide(double(half_wins), double({_POSITIVES_AS_DECIMAL} * (2 * negatives)))"
)


def _count_classes(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Count classes per group and compute ``half_wins``, treating all its pairs as ties."""
    counts_df = scored_df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, _CLASS_COUNTS))
    return counts_df.withColumn(
        "half_wins", F.expr(f"{_POSITIVES_AS_DECIMAL} * negatives")
    )


def _merge_in_order(
    df: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: str
) -> DataFrame:
    """Merge counts for disjoint score ranges. Positives outrank all negatives in lower ranges."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggs = (
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        f"sum(half_wins + {_POSITIVES_AS_DECIMAL} * (2 * beaten)) AS half_wins",
    )
    cumulative_df = df.withColumn(
        "beaten", F.zeroifnull(F.sum("negatives").over(window))
    )
    return cumulative_df.groupBy(*keys).agg(*map(F.expr, (*aggs, *extra_aggs)))


def exact_auc(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and exact ``roc_auc`` per group. Ties count as half.

    The AUC is null if either class is missing. To avoid sorting a whole group in one task, distinct
    probabilities are aggregated within narrow bands first, then across the fixed number of bands.
    """
    counts_df = _count_classes(scored_df, *keys, "probability").selectExpr("*", _BAND)
    bands_df = _merge_in_order(counts_df, [*keys, "band"], "probability")
    totals_df = _merge_in_order(bands_df, keys, "band").fillna(
        0, ["positives", "negatives"]
    )
    return totals_df.selectExpr(*keys, "positives", "negatives", f"{_AUC} AS roc_auc")


def _score_by_version(holdout: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    scored_df = score_with_each_forest(holdout, forests, "model_version")
    # Use rint: Spark's round converts to BigDecimal, which costs more than scoring the row.
    round_expr = (
        f"rint(probability * 1E{COMPARISON_DECIMALS}) / 1E{COMPARISON_DECIMALS}"
    )
    return scored_df.withColumn("probability", F.expr(round_expr))


def _fill_missing_versions(
    metrics_df: DataFrame, forests: Mapping[int, Forest]
) -> DataFrame:
    versions = [{"model_version": version} for version in forests]
    versions_df = create_literal_df(
        metrics_df.sparkSession, versions, "model_version bigint"
    )
    return versions_df.join(metrics_df, "model_version", "left").fillna(
        0, ["positives", "negatives"]
    )


def average_precision(scored_df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return one row: ``n_rows``, ``positives`` and ``average_precision`` (null if no positives).

    Precision at each positive is the fraction of positives among rows scoring at least as high. All
    distinct scores go to one partition; for a forest, its bin grid's cell count bounds their number.
    """
    window = "OVER (ORDER BY probability DESC)"
    return (
        scored_df.groupBy("probability")
        .agg(F.count("*").alias("n"), F.sum(label_col).alias("hits"))
        .selectExpr("n", "hits", f"sum(hits) {window} / sum(n) {window} AS precision")
        .selectExpr(
            "sum(n) AS n_rows",
            "sum(hits) AS positives",
            "try_divide(sum(hits * precision), sum(hits)) AS average_precision",
        )
    )


def evaluate_versions(holdout: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    """Compute ``exact_auc`` for each forest in a single scan of the holdout set."""
    metrics_df = exact_auc(_score_by_version(holdout, forests), ["model_version"])
    return _fill_missing_versions(metrics_df, forests)


def estimate_versions(
    holdout: DataFrame, forests: Mapping[int, Forest], tolerance: float = 0.001
) -> DataFrame:
    """Estimate each forest's ``roc_auc`` within ``tolerance`` from a fixed-size score histogram.

    Pairs in the same band count as ties, so the error is at most half the pairs in bands with more
    than one distinct score. Fall back to exact AUC for forests whose bound exceeds the tolerance.
    """
    bands_df = (
        _score_by_version(holdout, forests)
        .groupBy("model_version", F.expr(_BAND))
        .agg(
            *map(F.expr, _CLASS_COUNTS),
            F.expr("min(probability) < max(probability) AS mixed"),
        )
        .withColumn("half_wins", F.expr(f"{_POSITIVES_AS_DECIMAL} * negatives"))
    )
    ambiguous_pairs_expr = "sum(if(mixed, double(half_wins), 0D)) AS doubtful_pairs"
    estimates_df = materialize(
        _merge_in_order(
            bands_df, ["model_version"], "band", ambiguous_pairs_expr
        ).selectExpr(
            *("model_version", "positives", "negatives", f"{_AUC} AS roc_auc"),
            f"doubtful_pairs <= {2 * tolerance}D * positives * negatives AS is_close",
        )
    )
    auc_df = estimates_df.filter("is_close").drop("is_close")
    fallback_versions = [
        row.model_version for row in estimates_df.filter("NOT is_close").collect()
    ]
    if fallback_versions:
        auc_df = auc_df.unionByName(
            evaluate_versions(holdout, {v: forests[v] for v in fallback_versions})
        )
    return _fill_missing_versions(auc_df, forests)


def roc_points(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC curve, with one point per distinct ``score`` at serving precision."""
    score_expr = (
        f"cast(bround(probability, {SERVING_DECIMAL_PLACES}) AS decimal(5,4)) AS score"
    )
    # Rounding to four decimal places limits this unpartitioned window to 10,001 rows.
    window = "OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING)"
    return (
        _count_classes(scored_df, score_expr)
        .selectExpr(
            "score",
            f"sum(positives) {window} AS true_positives",
            f"sum(negatives) {window} AS false_positives",
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, max(true_positives) OVER ()) AS tpr",
            "try_divide(false_positives, max(false_positives) OVER ()) AS fpr",
        )
    )


def outcomes_by_threshold(scored_df: DataFrame, steps: int = 20) -> DataFrame:
    """Compute approval and error metrics at evenly spaced thresholds from 0 to 1, in one pass."""
    thresholds = [round(Decimal(step) / steps, 2) for step in range(steps + 1)]
    denial_structs = ", ".join(f"""struct(
            cast({threshold} AS decimal(3,2)) AS threshold,
            count_if(probability >= {threshold}D AND {LABEL} = 1) AS denied_high,
            count_if(probability >= {threshold}D AND {LABEL} = 0) AS denied_low
        )""" for threshold in thresholds)
    return (
        scored_df.selectExpr(*_CLASS_COUNTS, f"array({denial_structs}) AS denials")
        .selectExpr("positives", "negatives", "inline(denials)")
        .selectExpr(
            *("threshold", "denied_high", "denied_low"),
            "positives - denied_high AS granted_high",
            "negatives - denied_low AS granted_low",
            "try_divide(granted_high + granted_low, positives + negatives) AS approval_rate",
            "try_divide(denied_high, denied_high + denied_low) AS denial_precision",
            "try_divide(denied_high, positives) AS denial_recall",
        )
    )


def calibration_curve(scored_df: DataFrame, bands: int = 10) -> DataFrame:
    """Compare predicted and observed risk in equal-width probability bands, numbered from 1.

    Balanced class weights inflate minority-class probabilities. The curve shows by how much, and
    therefore the actual high-risk rate that a given threshold corresponds to.
    """
    aggs = (
        "count(*) AS accounts",
        "avg(probability) AS mean_probability",
        f"avg({LABEL}) AS high_risk_rate",
        f"avg(pow(probability - {LABEL}, 2)) AS brier_score",
    )
    band = f"least(int(round(probability * {bands}, {COMPARISON_DECIMALS})) + 1, {bands}) AS band"
    return scored_df.groupBy(F.expr(band)).agg(*map(F.expr, aggs))
