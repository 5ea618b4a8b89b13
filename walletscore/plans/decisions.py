"""Query plans for lending decisions and model explanations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletscore.jobs.score import score_accounts, score_applicants, score_requests
from walletscore.operators import explanations, scoring
from walletscore.operators.scoring import CONTRIBUTION_COLUMNS
from walletscore.plans.book import (
    AS_OF,
    copy_registry,
    load_champion,
    read_labelled,
    read_valid_applicants,
)
from walletscore.sources.audit import append_audit, read_audit
from walletscore.sources.registry import Registry
from walletscore.sources.storage import new_run_folder
from walletscore.sources.tables import read_table, table_path
from walletscore.vocabulary import LABEL, REQUEST_FIELDS


def _explain_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    applicants = read_valid_applicants(spark, data_dir)
    return scoring.with_explanation(applicants, load_champion(spark, data_dir))


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score, explain and audit raw JSON requests using the champion model."""
    requests_path = table_path(data_dir, "score_requests")
    output_dir = new_run_folder(spark, "scoring")
    scored = score_requests(
        spark, requests_path, data_dir, output_dir, f"{output_dir}/audit"
    )
    decisions = scored.select(
        "request_id", *REQUEST_FIELDS, "probability", LABEL, *CONTRIBUTION_COLUMNS
    )
    return decisions.withColumnRenamed("threshold", "threshold_used")


def log_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lending decision and feature contributions for each account in the raw log."""
    log_path = table_path(data_dir, "txn_log")
    output_dir = new_run_folder(spark, "decisions")
    decisions = score_accounts(
        spark, log_path, data_dir, output_dir, f"{output_dir}/audit", AS_OF
    )
    return decisions.drop("txn_count", "threshold", LABEL)


def applicant_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant or deny each application using its own threshold, or mark it as invalid."""
    applicants = read_table(spark, data_dir, "applicants")
    return scoring.decide_applications(
        applicants, load_champion(spark, data_dir)
    ).selectExpr(
        "applicant_id", "probability", "threshold AS threshold_used", LABEL, "outcome"
    )


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score applicants, append the decisions to the CSV audit log and read it back."""
    applicants_path = table_path(data_dir, "applicants")
    output_dir = new_run_folder(spark, "audited-run")
    audit_path = f"{output_dir}/audit"
    append_audit(read_table(spark, data_dir, "audit_log"), audit_path)
    score_applicants(
        spark, applicants_path, data_dir, output_dir, audit_path, AS_OF, explain=False
    )
    return read_audit(spark, audit_path)


def promote_newest_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest model version to champion, then resolve the alias and score applicants."""
    registry = copy_registry(
        spark, data_dir, "model_versions", "forest_trees", "model_aliases"
    )
    registry.set_alias(registry.newest_version())
    alias = registry.resolve()
    forest = registry.load_forest(alias.model_version)
    scored = scoring.with_probability(read_valid_applicants(spark, data_dir), forest)
    return scoring.format_for_serving(scored).selectExpr(
        "applicant_id",
        f"{alias.seq}L AS alias_seq",
        f"{alias.model_version}L AS model_version",
        "probability",
        LABEL,
    )


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each applicant's probability into a base value and exact Shapley values."""
    explained = _explain_applicants(spark, data_dir)
    return explained.select(
        "applicant_id", "base_value", *CONTRIBUTION_COLUMNS, "probability"
    )


def ranked_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each decision's contributions in ascending order and flag those that increase risk."""
    decisions = scoring.format_for_serving(_explain_applicants(spark, data_dir))
    return explanations.rank_contributions(decisions, "applicant_id")


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top reason codes and a human-readable explanation for each denial."""
    decisions = scoring.format_for_serving(_explain_applicants(spark, data_dir))
    return explanations.denial_reasons(decisions, "applicant_id")


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the champion model's features by mean absolute Shapley value on the holdout set."""
    holdout = read_labelled(spark, data_dir)
    return explanations.contribution_summary(holdout, load_champion(spark, data_dir))


def shapley_by_feature_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean Shapley value per decile of its values."""
    holdout = read_labelled(spark, data_dir)
    return explanations.contribution_by_decile(holdout, load_champion(spark, data_dir))


def approx_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature importance for each stored model, for comparison across versions."""
    compute_importance = partial(
        explanations.importance_by_version, read_labelled(spark, data_dir)
    )
    importances = Registry(spark, data_dir).report_on(compute_importance)
    return importances.withColumnRenamed("mean_abs", "mean_abs_estimate")
