"""Run each streaming job on a replay of a stored table, with one stop and restart."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.functions.temporal import instant, period_index
from walletscore.jobs.governance import replay_audit_trail
from walletscore.jobs.score import score_applicants, serve_requests
from walletscore.operators.scoring import contribution_column_name
from walletscore.plans.book import AS_OF, copy_registry, read_activity, read_log
from walletscore.sources.audit import append_audit, read_audit
from walletscore.sources.storage import new_run_folder
from walletscore.sources.tables import read_table, table_path
from walletscore.streaming.decisions import DecisionTracker
from walletscore.streaming.inboxes import CSV_DELIVERIES, JSON_REQUESTS
from walletscore.streaming.replay import StreamReplay, replay_with_restart
from walletscore.streaming.requests import DecisionMonitor, ScoringService
from walletscore.streaming.transactions import (
    AccountRescorer,
    DeliveryLoader,
    LabelTracker,
    WindowTracker,
)
from walletscore.vocabulary import LABEL, PREDICTORS, REQUEST_FIELDS

# Rollout schedule: the champion alias is updated first, and the service restarts later.
PROMOTION_DAY = date(2025, 6, 24)
RESTART_DAY = date(2025, 6, 27)


def _create_replay_service(spark: SparkSession, registry_path: str) -> ScoringService:
    """Create a scoring service for replays that logs ``received_at`` as the decision time."""
    output_dir = new_run_folder(spark, "scoring-service")
    return ScoringService(
        spark, registry_path, output_dir, logged_at=F.col("received_at"), traced=True
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring audit trail, with each accepted request exactly once across a restart."""
    service = _create_replay_service(spark, data_dir)
    replay_with_restart(
        read_table(spark, data_dir, "score_requests"), "received_at", service.start
    )
    return service.read().select(
        "request_id", "logged_at", *REQUEST_FIELDS, LABEL, "probability"
    )


def stream_champion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a new champion mid-stream and return the model version that scored each request."""
    registry = copy_registry(
        spark, data_dir, "model_versions", "forest_trees", "model_aliases"
    )
    service = _create_replay_service(spark, registry.path)
    rollout_phase = period_index("received_at", [PROMOTION_DAY, RESTART_DAY])
    replay = StreamReplay(read_table(spark, data_dir, "score_requests"), rollout_phase)
    with replay.running(service.start) as deliver:
        deliver(0)
        registry.set_alias(registry.newest_version())
        deliver(1)
    with replay.running(service.start) as deliver:
        deliver(2)
    return service.read().select("request_id", "model_version", "probability", LABEL)


def stream_inbox_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per JSON request: a decision with its reasons, or validation errors."""
    service = ScoringService(spark, data_dir, new_run_folder(spark, "scoring-service"))
    requests = read_table(spark, data_dir, "score_requests")
    replay_with_restart(requests, "received_at", service.start, inbox=JSON_REQUESTS)
    return service.responses.read().select(
        *("request_id", "outcome", "errors", "threshold_used", "probability"),
        *(
            F.col("explanation")[name].alias(contribution_column_name(name))
            for name in PREDICTORS
        ),
        *("reason_1", "reason_2", "reason_text"),
    )


def service_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log stream, batch and applicant decisions to one audit trail, then replay every row.

    The streaming run, model promotion, batch run and applicant scoring happen one day apart. The
    stream serves the requests received before ``PROMOTION_DAY``.
    """
    registry = copy_registry(
        spark, data_dir, "model_versions", "forest_trees", "model_aliases"
    )
    output_dir = new_run_folder(spark, "service")
    audit_path = f"{output_dir}/audit"
    days = [AS_OF + timedelta(days=i) for i in range(4)]
    append_audit(read_table(spark, data_dir, "audit_log"), audit_path)

    requests = read_table(spark, data_dir, "score_requests")
    before_promotion = F.col("received_at") < instant(PROMOTION_DAY)
    service = ScoringService(
        spark, registry.path, f"{output_dir}/stream", audit_path, instant(days[0])
    )
    replay_with_restart(requests.filter(before_promotion), "received_at", service.start)
    registry.set_alias(registry.newest_version(), at=days[1])
    serve_requests(
        requests.filter(~before_promotion),
        registry.path,
        f"{output_dir}/batch",
        audit_path,
        days[2],
    )
    applicants_path = table_path(data_dir, "applicants")
    score_applicants(
        spark,
        applicants_path,
        registry.path,
        output_dir,
        audit_path,
        days[3],
        explain=False,
    )
    return replay_audit_trail(read_audit(spark, audit_path), registry).drop(
        "replayed_probability"
    )


def stream_decision_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, rejected requests, denials and mean risk for the scoring stream."""
    monitor = DecisionMonitor(spark, data_dir, new_run_folder(spark, "monitor"))
    replay_with_restart(
        read_table(spark, data_dir, "score_requests"), "received_at", monitor.start
    )
    return monitor.read()


def stream_txn_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV deliveries as they arrive and return the latest version of each transaction."""
    loader = DeliveryLoader(spark, new_run_folder(spark, "loader"))
    replay_with_restart(
        read_table(spark, data_dir, "txn_feed"), "delivered_at", loader.start
    )
    return loader.read()


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's trailing 30-day sum and count, updated for late-arriving data."""
    tracker = WindowTracker(spark, new_run_folder(spark, "windows"))
    replay_with_restart(read_log(spark, data_dir), "loaded_at", tracker.start)
    return tracker.read()


def stream_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's RFM features and proxy label from the stream."""
    tracker = LabelTracker(spark, data_dir, new_run_folder(spark, "labels"), AS_OF)
    replay_with_restart(read_activity(spark, data_dir), "loaded_at", tracker.start)
    return tracker.read()


def stream_account_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each account whenever its predictors change and return the latest scores."""
    rescorer = AccountRescorer(
        spark, data_dir, new_run_folder(spark, "rescoring"), AS_OF
    )
    replay_with_restart(read_activity(spark, data_dir), "loaded_at", rescorer.start)
    return rescorer.read()


def stream_deliveries_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each account's decision and explanation as raw CSV files and corrections arrive."""
    output_dir = new_run_folder(spark, "decision-keeper")
    log_path = table_path(data_dir, "txn_log")
    tracker = DecisionTracker(spark, data_dir, output_dir, log_path)
    feed = read_table(spark, data_dir, "txn_feed")
    file_arrivals = feed.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    feed_with_file_arrival = feed.drop("delivered_at").join(file_arrivals, "file_name")
    replay_with_restart(
        feed_with_file_arrival, "delivered_at", tracker.start, inbox=CSV_DELIVERIES
    )
    return tracker.read()
