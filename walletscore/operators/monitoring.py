"""Production model monitoring: decision audits, feature drift and input consistency checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from walletscore.functions.numeric import all_finite, bin_index
from walletscore.functions.temporal import utc_date, utc_hour
from walletscore.models.forest import Forest
from walletscore.operators.evaluation import COMPARISON_DECIMALS
from walletscore.operators.features import predictors_as_of
from walletscore.operators.quantiles import equal_count_edges
from walletscore.operators.scoring import (
    as_requests,
    probability_expr,
    score_with_matching_forest,
    with_decision,
    with_probability,
)
from walletscore.vocabulary import (
    DEFAULT_THRESHOLD,
    LABEL,
    PREDICTORS,
    REQUEST_FIELDS,
    SERVING_DECIMAL_PLACES,
)

DRIFT_BINS = 10

# Additive smoothing for bin counts, so empty bins have a non-zero share and the PSI stays finite.
_PSEUDO_COUNT = 0.5

HOURLY_SCHEMA = (
    "hour_start timestamp, requests bigint, rejected bigint, denied bigint, granted bigint, "
    "mean_probability double"
)


def _with_completeness(audit: DataFrame) -> DataFrame:
    return audit.withColumn(
        "is_complete", all_finite([*REQUEST_FIELDS, LABEL, "probability"])
    )


def summarise_daily_decisions(audit: DataFrame) -> DataFrame:
    """Aggregate decisions, denials and threshold overrides per UTC day.

    Incomplete rows are counted but excluded from the other metrics.
    """
    metrics = (
        "count_if(is_complete) AS decisions",
        "count_if(NOT is_complete) AS incomplete",
        f"count_if(is_complete AND {LABEL} = 1) AS denied",
        f"count_if(is_complete AND threshold != {DEFAULT_THRESHOLD}D) AS overrides",
        f"avg(int({LABEL} = 1)) FILTER (WHERE is_complete) AS denial_rate",
        "avg(probability) FILTER (WHERE is_complete) AS mean_probability",
    )
    by_day = _with_completeness(audit).groupBy(utc_date("logged_at").alias("log_date"))
    return by_day.agg(*map(F.expr, metrics))


def summarise_hourly_decisions(validated: DataFrame, forest: Forest) -> DataFrame:
    """Aggregate volume, rejections, outcomes and mean risk per UTC hour of ``received_at``.

    Supports streaming DataFrames.
    """
    metrics = (
        "count(*) AS requests",
        "count_if(NOT accepted) AS rejected",
        "count_if(outcome = 'denied') AS denied",
        "count_if(outcome = 'granted') AS granted",
        "avg(probability) AS mean_probability",
    )
    decisions = with_decision(with_probability(validated, forest))
    return decisions.groupBy(utc_hour("received_at").alias("hour_start")).agg(
        *map(F.expr, metrics)
    )


def active_model_version(history: Sequence[Row]) -> Column:
    """Return the version an alias pointed to at ``logged_at``, or null if not yet assigned."""
    cases = " ".join(
        f"WHEN unix_micros(logged_at) >= {entry.set_at_micros}L THEN {entry.model_version}L"
        for entry in history
    )
    return F.expr(f"CASE {cases} END" if history else "bigint(NULL)")


def with_findings(
    audit: DataFrame, history: Sequence[Row], forests: Mapping[int, Forest]
) -> DataFrame:
    """Add each audit row's champion ``model_version``, ``finding`` and ``replayed_probability``.

    ``history`` lists the champion alias assignments, latest first. The finding is the first match
    among ``incomplete``, ``no_champion``, ``probability`` and ``decision``, or null if none apply.
    """
    logged = (
        _with_completeness(audit)
        .withColumnRenamed("probability", "logged_probability")
        .withColumn("model_version", active_model_version(history))
    )
    # Round so floating-point error cannot push a difference equal to the tolerance above it.
    abs_diff = "round(abs(replayed - logged_probability), 12)"
    finding = f"""CASE
        WHEN NOT is_complete THEN 'incomplete'
        WHEN model_version IS NULL THEN 'no_champion'
        WHEN {abs_diff} > 1E-{SERVING_DECIMAL_PLACES} THEN 'probability'
        WHEN {LABEL} != int(replayed >= threshold) THEN 'decision'
    END"""
    return (
        score_with_matching_forest(logged, forests, "model_version")
        .withColumn("replayed", F.round("probability", COMPARISON_DECIMALS))
        .withColumn("finding", F.expr(finding))
        .withColumn(
            "replayed_probability", F.expr("if(is_complete, probability, NULL)")
        )
        .withColumn("probability", F.col("logged_probability"))
        .select(*audit.columns, "model_version", "finding", "replayed_probability")
    )


def _bin_predictors(
    df: DataFrame, bin_edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    return df.withColumns(
        {name: bin_index(name, edges) for name, edges in bin_edges.items()}
    )


def _bin_shares() -> Column:
    """Build an aggregate over binned rows that maps each predictor to its smoothed bin shares."""
    total = f"(count(*) + {DRIFT_BINS * _PSEUDO_COUNT}D)"
    entries = []
    for name in PREDICTORS:
        counts = (
            f"(count_if({name} = {i}) + {_PSEUDO_COUNT}D)" for i in range(DRIFT_BINS)
        )
        entries.append(
            f"'{name}', array({', '.join(f'{count} / {total}' for count in counts)})"
        )
    return F.expr(f"map({', '.join(entries)}) AS shares")


def population_stability(training: DataFrame, applicants: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per predictor and UTC month of application.

    Bins are the deciles of the training data. A PSI above 0.25 usually indicates significant drift.
    """
    bin_edges = equal_count_edges(training, PREDICTORS, DRIFT_BINS)
    expected = _bin_predictors(training, bin_edges).agg(_bin_shares()).scalar()
    terms = "zip_with(actual, expected[feature], (a, t) -> (a - t) * ln(a / t))"
    return (
        _bin_predictors(applicants.filter("applied_at IS NOT NULL"), bin_edges)
        .groupBy(F.trunc(utc_date("applied_at"), "month").alias("month_start"))
        .agg(F.count("*").alias("n_applicants"), _bin_shares())
        .withColumn("expected", expected)
        .selectExpr("*", "explode(shares) AS (feature, actual)")
        .selectExpr(
            *("feature", "month_start", "n_applicants"),
            f"aggregate({terms}, 0D, (total, term) -> total + term) AS psi",
        )
    )


def find_decision_mismatches(
    applicants: DataFrame, log: DataFrame, forest: Forest
) -> DataFrame:
    """Find valid applicants whose form and transaction history lead to opposite decisions.

    The history is the account's log up to the application time. Applicants with no history cannot
    be checked and are excluded.
    """
    probability = probability_expr(log.sparkSession, {"probability": forest})
    form_scores = applicants.select(
        "applicant_id", "threshold", probability
    ).selectExpr(
        "applicant_id", "threshold AS threshold_used", "probability AS form_probability"
    )
    log_scores = as_requests(predictors_as_of(applicants, log)).select(
        "applicant_id", probability
    )
    finding = (
        "if(form_probability < threshold_used, 'form_understates', 'form_overstates')"
    )
    return (
        form_scores.join(
            log_scores.withColumnRenamed("probability", "log_probability"),
            "applicant_id",
        )
        .filter(
            "(form_probability >= threshold_used) != (log_probability >= threshold_used)"
        )
        .withColumn("finding", F.expr(finding))
    )
