"""Model evaluation, champion/challenger promotion and audit replay."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.functions.constants import create_literal_df
from walletscore.models.forest import Forest
from walletscore.operators.evaluation import evaluate_versions
from walletscore.operators.monitoring import active_model_version, with_findings
from walletscore.operators.scoring import valid_applicants, with_probabilities
from walletscore.session import run_concurrently
from walletscore.sources.registry import Registry
from walletscore.vocabulary import LABEL

COMPARISON_SCHEMA = (
    "champion_version bigint, challenger_version bigint, n_rows bigint, champion_auc double, "
    "challenger_auc double, promote boolean"
)


def record_evaluations(holdout_df: DataFrame, registry: Registry) -> DataFrame:
    """Evaluate every registered model on labelled rows and append the results to ``runs``."""
    metrics_df = registry.report_on(partial(evaluate_versions, holdout_df))
    runs_df = registry.table("model_versions").join(metrics_df, "model_version")
    return registry.record_run(
        "evaluate", runs_df.selectExpr("*", "positives + negatives n_rows")
    )


def compare_with_champion(
    get_holdout: Callable[[int], DataFrame], registry: Registry, challenger: int
) -> dict:
    """Compare challenger and champion on the same holdout and return a ``COMPARISON_SCHEMA`` row.

    ``get_holdout`` returns the holdout features for a version's window size in days. Promotion
    requires a strictly higher AUC, unless there is no champion yet.
    """
    lookups = [registry.champion_version, registry.widths]
    champion, window_days = run_concurrently(registry.spark, lookups)
    forests = registry.load_forests({champion, challenger} - {None})
    metrics = {}
    for days in {window_days[version] for version in forests}:
        matching_forests = {
            version: forest
            for version, forest in forests.items()
            if window_days[version] == days
        }
        rows = evaluate_versions(get_holdout(days), matching_forests).collect()
        metrics |= {row.model_version: row for row in rows}
    challenger_auc = metrics[challenger].roc_auc
    champion_auc = None if champion is None else metrics[champion].roc_auc
    return {
        "champion_version": champion,
        "challenger_version": challenger,
        "n_rows": metrics[challenger].positives + metrics[challenger].negatives,
        "champion_auc": champion_auc,
        "challenger_auc": challenger_auc,
        "promote": champion is None
        or (challenger_auc is not None and challenger_auc > champion_auc),
    }


def promote_if_better(holdout_df: DataFrame, registry: Registry) -> DataFrame:
    """Promote the latest version if it outperforms the champion.

    Returns the comparison and the resulting serving version.
    """
    result = compare_with_champion(
        lambda _: holdout_df, registry, registry.newest_version()
    )
    if result["promote"]:
        registry.set_alias(result["challenger_version"])
    result["serving_version"] = registry.resolve().model_version
    return create_literal_df(
        registry.spark, [result], f"{COMPARISON_SCHEMA}, serving_version bigint"
    )


def find_changed_decisions(applicants_df: DataFrame, registry: Registry) -> DataFrame:
    """Return valid applicants whose decision differs between the champion and latest version."""
    versions = {
        "champion_probability": registry.resolve().model_version,
        "challenger_probability": registry.newest_version(),
    }
    forests = registry.load_forests(versions.values())
    forests_by_column = {
        col_name: forests[version] for col_name, version in versions.items()
    }
    return (
        with_probabilities(valid_applicants(applicants_df), forests_by_column)
        .filter(
            "(champion_probability >= threshold) != (challenger_probability >= threshold)"
        )
        .select(
            "applicant_id",
            F.col("threshold").alias("threshold_used"),
            *versions,
            F.expr(
                "if(champion_probability < threshold, 'newly_denied', 'newly_granted') AS swap"
            ),
        )
    )


def replay_audit_trail(audit_df: DataFrame, registry: Registry) -> DataFrame:
    """Replay every audit row against the champion that was active when it was logged."""
    history = registry.alias_history()
    champion_versions = {entry.model_version for entry in history}
    # Rows that predate the first champion need no model; group them with the lowest version.
    version = F.coalesce(
        active_model_version(history), F.lit(min(champion_versions, default=0))
    )

    def replay(forests: dict[int, Forest]) -> DataFrame:
        batch_df = audit_df.filter(~version.isin(*(champion_versions - forests.keys())))
        return with_findings(batch_df, history, forests)

    return registry.report_on(replay, champion_versions)


def replay_audit(audit_df: DataFrame, registry: Registry) -> DataFrame:
    """Return audit rows that the champion active at the time does not reproduce."""
    return (
        replay_audit_trail(audit_df, registry)
        .filter("finding IS NOT NULL")
        .selectExpr(
            *(
                "logged_at",
                "probability AS logged_probability",
                f"{LABEL} AS logged_flag",
            ),
            *("model_version", "finding", "replayed_probability"),
        )
    )
