"""Query plans for evaluating registered models and monitoring the champion model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletscore.jobs import governance
from walletscore.operators import evaluation, monitoring
from walletscore.operators.scoring import with_probability
from walletscore.plans.book import (
    copy_registry,
    load_champion,
    read_labelled,
    read_log,
    read_valid_applicants,
)
from walletscore.sources.registry import Registry
from walletscore.sources.tables import read_table


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_probability(
        read_labelled(spark, data_dir), load_champion(spark, data_dir)
    )


def run_metrics_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each registered model's hyperparameters and exact holdout AUC in the run table."""
    registry = copy_registry(spark, data_dir, "model_versions", "forest_trees", "runs")
    run_metrics = governance.record_evaluations(
        read_labelled(spark, data_dir), registry
    )
    hyperparameters = ("n_estimators", "max_depth", "min_samples_leaf")
    return run_metrics.select(
        "model_version", *hyperparameters, "n_rows", "positives", "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's AUC to within 0.001 without ranking the full holdout set."""
    estimate_auc = partial(evaluation.estimate_versions, read_labelled(spark, data_dir))
    estimates = Registry(spark, data_dir).report_on(estimate_auc)
    return estimates.withColumnRenamed("roc_auc", "auc_estimate")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion model's full ROC curve on the holdout set."""
    return evaluation.roc_points(_score_holdout(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate and confusion matrix at each threshold available to loan officers."""
    return evaluation.outcomes_by_threshold(_score_holdout(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion's predicted risk with the observed high-risk rate on the holdout set."""
    return evaluation.calibration_curve(_score_holdout(spark, data_dir))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest model only if its AUC exceeds the champion's on the same holdout set."""
    registry = copy_registry(
        spark, data_dir, "model_versions", "forest_trees", "model_aliases"
    )
    return governance.promote_if_better(read_labelled(spark, data_dir), registry)


def challenger_swap_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicants whose decision would change if the latest model replaced the champion."""
    applicants = read_table(spark, data_dir, "applicants")
    return governance.find_changed_decisions(applicants, Registry(spark, data_dir))


def audit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audited decisions that cannot be reproduced by the champion active at log time."""
    audit_log = read_table(spark, data_dir, "audit_log")
    return governance.replay_audit(audit_log, Registry(spark, data_dir))


def audit_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decision count, denial rate, mean probability and threshold overrides per day."""
    return monitoring.summarise_daily_decisions(
        read_table(spark, data_dir, "audit_log")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of applicants against training data."""
    training = read_labelled(spark, data_dir)
    applicants = read_valid_applicants(spark, data_dir)
    return monitoring.population_stability(training, applicants)


def form_vs_log_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicants whose decision differs between form values and log-derived features."""
    applicants = read_valid_applicants(spark, data_dir)
    txn_log = read_log(spark, data_dir)
    return monitoring.find_decision_mismatches(
        applicants, txn_log, load_champion(spark, data_dir)
    )
