"""Scoring jobs. Each loads the champion first, so it fails fast if there is none."""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from walletscore.functions.temporal import instant
from walletscore.operators.explanations import responses
from walletscore.operators.features import account_feature_rows, invalid_rows
from walletscore.operators.scoring import (
    account_decisions,
    as_requests,
    format_for_serving,
    explanation_expr,
    valid_applicants,
    with_decision,
    with_explanation,
    with_probability,
    with_version,
)
from walletscore.session import run_concurrently
from walletscore.sources.audit import audit_decisions
from walletscore.sources.logs import read_transaction_log
from walletscore.sources.registry import Registry
from walletscore.sources.requests import (
    accepted_requests,
    validate_and_deduplicate_requests,
    rejected_requests,
)
from walletscore.sources.storage import write_table, write_tables
from walletscore.sources.tables import read_with_schema
from walletscore.vocabulary import ACCOUNT, DEFAULT_THRESHOLD, REQUEST_FIELDS


def serve_requests(
    requests: DataFrame,
    registry_path: str,
    output_path: str,
    audit_path: str,
    logged_at: datetime | None = None,
) -> DataFrame:
    """Validate, score, explain and audit raw JSON requests; return the accepted ones.

    Requests are deduplicated. Responses are written to ``responses`` as JSON, and audit rows record
    the decision time, which defaults to now. Rejected requests are quarantined with their errors;
    they have no values to score, and are not audited.
    """
    spark = requests.sparkSession
    version, forest = Registry(spark, registry_path).load_champion()
    decided_at = instant(logged_at or datetime.now(UTC))
    explained = with_explanation(validate_and_deduplicate_requests(requests), forest)
    decisions = write_table(
        with_version(format_for_serving(explained), version), f"{output_path}/decisions"
    )
    accepted = decisions.filter("accepted")
    write_tasks = [
        lambda: write_table(
            rejected_requests(decisions), f"{output_path}/rejected_requests"
        ),
        lambda: responses(accepted).write.json(f"{output_path}/responses"),
        lambda: audit_decisions(accepted, decided_at, audit_path),
    ]
    run_concurrently(spark, write_tasks)
    return accepted_requests(decisions)


def score_requests(
    spark: SparkSession,
    requests_path: str,
    registry_path: str,
    output_path: str,
    audit_path: str,
    logged_at: datetime | None = None,
) -> DataFrame:
    """Read a table of requests and process it with ``serve_requests``."""
    requests = read_with_schema(spark, "score_requests", requests_path)
    return serve_requests(requests, registry_path, output_path, audit_path, logged_at)


def score_applicants(
    spark: SparkSession,
    applicants_path: str,
    registry_path: str,
    output_path: str,
    audit_path: str,
    logged_at: datetime,
    explain: bool = True,
) -> DataFrame:
    """Score and audit the valid rows of a typed table; return the unrounded ``decisions``."""
    version, forest = Registry(spark, registry_path).load_champion()
    applicants = valid_applicants(
        read_with_schema(spark, "applicants", applicants_path)
    )
    score_fn = with_explanation if explain else with_probability
    scored = score_fn(applicants.select("applicant_id", *REQUEST_FIELDS), forest)
    decisions = with_version(with_decision(scored), version)
    decisions = write_table(decisions, f"{output_path}/decisions")
    audit_decisions(format_for_serving(decisions), instant(logged_at), audit_path)
    return decisions


def score_accounts(
    spark: SparkSession,
    log_path: str,
    registry_path: str,
    output_path: str,
    audit_path: str,
    as_of: datetime,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score, explain and audit each account in the transaction log; return the ``decisions``.

    Features are computed with the champion's window size. Unscored accounts get no audit row.
    """
    registry = Registry(spark, registry_path)
    (version, forest), window_days = run_concurrently(
        spark, [registry.load_champion, registry.widths]
    )
    log = read_transaction_log(spark, log_path)
    accounts = account_feature_rows(log, as_of, window_days[version])
    decisions = account_decisions(
        accounts, explanation_expr(spark, {"": forest}), version, threshold
    )
    tables = write_tables(
        {"decisions": decisions, "set_aside": invalid_rows(log)}, output_path
    )
    scored = as_requests(tables["decisions"].filter("outcome != 'unscored'"), threshold)
    audit_decisions(scored, instant(as_of), audit_path)
    return tables["decisions"]


def score_with_versions(
    spark: SparkSession,
    log_path: str,
    registry_path: str,
    versions: Iterable[int],
    as_of: datetime,
) -> DataFrame:
    """Return predictors and ``probability`` per account and version, using its feature window."""
    registry = Registry(spark, registry_path)
    log = read_transaction_log(spark, log_path)
    window_days, dfs = registry.widths(), []
    for version, forest in registry.load_forests(versions).items():
        requests = as_requests(account_feature_rows(log, as_of, window_days[version]))
        scored = with_version(with_probability(requests, forest), version)
        window_expr = f"{window_days[version]} AS window_days"
        dfs.append(
            scored.selectExpr(
                ACCOUNT, "model_version", window_expr, "derived.*", "probability"
            )
        )
    return reduce(DataFrame.union, dfs)
