"""Command-line interface. Run ``python -m walletscore COMMAND --help`` for each job's usage."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from walletscore.functions.temporal import as_utc, month_starts
from walletscore.jobs import governance, ingest, score
from walletscore.jobs.fraud import score_transactions, train_fraud_forest
from walletscore.jobs.profile import profile_log
from walletscore.jobs.retrain import RetrainingJob
from walletscore.jobs.train import TrainingConfig, train, tune
from walletscore.operators.labeling import N_CLUSTERS, training_table
from walletscore.operators.training import BundlingParams
from walletscore.operators.tuning import N_TRIALS
from walletscore.session import build_session
from walletscore.sources.audit import read_audit
from walletscore.sources.logs import read_transaction_log
from walletscore.sources.registry import MissingModelError, Registry
from walletscore.sources.storage import write_table
from walletscore.sources.tables import SCHEMAS, read_with_schema
from walletscore.streaming import requests, transactions
from walletscore.streaming.decisions import DecisionTracker
from walletscore.streaming.inboxes import CSV_DELIVERIES, JSON_REQUESTS, parquet_inbox
from walletscore.vocabulary import DEFAULT_SEED, DEFAULT_THRESHOLD, WINDOW_DAYS

Arguments = argparse.Namespace

_REQUEST_SOURCES = {
    "parquet": parquet_inbox(SCHEMAS["score_requests"]),
    "json": JSON_REQUESTS,
}
_FEED_SOURCES = {"parquet": parquet_inbox(SCHEMAS["txn_feed"]), "csv": CSV_DELIVERIES}
_LOG_SOURCES = {"parquet": parquet_inbox(SCHEMAS["txn_log"])}

# Streaming job name -> (job class, argument names, sources by format with the default first).
_STREAMS = {
    "score": (requests.ScoringService, "registry output audit", _REQUEST_SOURCES),
    "monitor": (requests.DecisionMonitor, "registry output", _REQUEST_SOURCES),
    "load": (transactions.DeliveryLoader, "output", _FEED_SOURCES),
    "decide": (DecisionTracker, "registry output log", {"csv": CSV_DELIVERIES}),
    "windows": (transactions.WindowTracker, "output window_days", _LOG_SOURCES),
    "labels": (transactions.LabelTracker, "registry output as_of", _LOG_SOURCES),
    "rescore": (transactions.AccountRescorer, "registry output as_of", _LOG_SOURCES),
}

_OPTIONS = {
    "log": {
        "help": "transaction log: Parquet or, except to merge and stream, a .csv path"
    },
    "deliveries": {"help": "headed CSV file, or a folder of them"},
    "feed": {"help": "Parquet table of delivered CSV lines"},
    "requests": {"help": "Parquet table of raw JSON scoring requests"},
    "applicants": {"help": "Parquet table of applicants"},
    "holdout": {"help": "Parquet table of labelled accounts"},
    "registry": {"help": "folder of the model registry"},
    "audit": {"help": "folder of the CSV audit trail"},
    "output": {"help": "folder for the job's tables"},
    "inbox": {"help": "folder in which files arrive"},
    "format": {
        "help": "kind of the files in the inbox",
        "choices": ["parquet", "json", "csv"],
    },
    "since": {
        "help": "first month to retrain at, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "version": {"help": "registered model version", "type": int},
    "job": {"choices": list(_STREAMS)},
    "window-days": {
        "help": "width of the trailing window",
        "type": int,
        "default": WINDOW_DAYS,
    },
    "clusters": {
        "help": "clusters behind the proxy label",
        "type": int,
        "default": N_CLUSTERS,
    },
    "bins": {
        "help": "equal-count bins per predictor",
        "type": int,
        "default": BundlingParams.bins,
    },
    "as-of": {
        "help": "the instant that recency and audit rows refer to, in ISO format (default: now)",
        "type": lambda text: as_utc(datetime.fromisoformat(text)),
    },
    "seed": {"type": int, "default": DEFAULT_SEED},
    "threshold": {"type": float, "default": DEFAULT_THRESHOLD},
    "random-trials": {"type": int, "default": N_TRIALS},
    "guided-trials": {
        "help": "trials chosen from earlier AUCs",
        "type": int,
        "default": 0,
    },
    "batch-bytes": {"help": "most input per batch", "type": int, "default": 64 * 2**30},
    "drain": {"help": "stop once the inbox is worked off", "action": "store_true"},
}


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV deliveries as typed transactions and quarantine invalid lines."""
    return ingest.ingest_deliveries(spark, args.deliveries, args.output)


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert new and corrected transactions into a stored copy of the log."""
    return ingest.merge_deliveries(spark, args.log, args.feed, args.output)


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile a transaction log and write the result tables."""
    return profile_log(read_transaction_log(spark, args.log), args.output, args.as_of)


def _design(args: Arguments) -> TrainingConfig:
    return TrainingConfig(args.window_days, args.clusters, BundlingParams(args.bins))


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Derive proxy labels, then fit and register a random forest."""
    paths = (args.log, args.registry, args.output)
    return train(
        spark, *paths, args.as_of, args.deliveries, args.seed, design=_design(args)
    )


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune hyperparameters and promote the best model to champion."""
    paths = (args.log, args.registry, args.output)
    trials = (args.random_trials, args.guided_trials)
    return tune(
        spark, *paths, args.as_of, args.deliveries, args.seed, *trials, _design(args)
    )


def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain at each unprocessed month start, promoting only if AUC improves."""
    job = RetrainingJob(
        spark, args.registry, args.output, seed=args.seed, design=_design(args)
    )
    return job.run(
        read_transaction_log(spark, args.log), month_starts(args.since, args.as_of)
    )


def _train_fraud(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a transaction-level fraud model and save it to a dedicated registry."""
    return train_fraud_forest(spark, args.log, args.registry, args.output, args.seed)


def _score_fraud(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score transactions with the latest fraud model."""
    log_df = read_transaction_log(spark, args.log)
    registry = Registry(spark, args.registry)
    return write_table(
        score_transactions(log_df, registry, registry.newest_version()), args.output
    )


def _challenge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Promote the latest model if it outperforms the champion on a holdout set."""
    holdout_df = training_table(read_with_schema(spark, "training_rows", args.holdout))
    return governance.promote_if_better(holdout_df, Registry(spark, args.registry))


def _promote(spark: SparkSession, args: Arguments) -> DataFrame:
    """Promote a version to champion (default: latest). Pass an older version to roll back."""
    registry = Registry(spark, args.registry)
    registry.set_alias(
        registry.newest_version() if args.version is None else args.version
    )
    return registry.table("model_aliases").orderBy("seq", ascending=False)


def _score_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate, score, explain and audit raw JSON requests."""
    return score.score_requests(
        spark, args.requests, args.registry, args.output, args.audit
    )


def _score_applicants(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score, explain and audit a typed table of applicants."""
    paths = (args.applicants, args.registry, args.output, args.audit)
    return score.score_applicants(spark, *paths, args.as_of)


def _score_accounts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score every account in the log, then explain and audit each decision."""
    paths = (args.log, args.registry, args.output, args.audit)
    return score.score_accounts(spark, *paths, args.as_of, args.threshold)


def _replay_audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """List audited decisions that the champion active at the time does not reproduce."""
    audit_df = read_audit(spark, args.audit)
    registry = Registry(spark, args.registry)
    return write_table(governance.replay_audit(audit_df, registry), args.output)


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on an input directory."""
    job_class, arg_names, sources = _STREAMS[args.job]
    job_args = {name: getattr(args, name) for name in arg_names.split()}
    if missing := [
        name for name, value in job_args.items() if value is None and name != "audit"
    ]:
        raise SystemExit(f"the {args.job} stream needs --{missing[0]}")
    if not (source := sources.get(args.format or next(iter(sources)))):
        raise SystemExit(f"the {args.job} stream reads {' or '.join(sources)} files")
    job = job_class(spark, *job_args.values())
    reader = spark.readStream.option("maxBytesPerTrigger", args.batch_bytes)
    query = job.start(source.read(reader, args.inbox))
    try:
        if args.drain:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()
    return job.read()


_TRAINING_OPTIONS = "as-of seed window-days clusters bins"
_STREAMING_OPTIONS = "format registry audit log window-days as-of batch-bytes drain"

# Command name -> (handler, required arguments, optional arguments).
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], DataFrame], str, str]
] = {
    "ingest": (_ingest, "deliveries output", ""),
    "merge": (_merge, "log feed output", ""),
    "profile": (_profile, "log output", "as-of"),
    "train": (_train, "registry output", f"log deliveries {_TRAINING_OPTIONS}"),
    "tune": (
        _tune,
        "registry output",
        f"log deliveries {_TRAINING_OPTIONS} random-trials guided-trials",
    ),
    "retrain": (_retrain, "log registry output since", _TRAINING_OPTIONS),
    "train-fraud": (_train_fraud, "log registry output", "seed"),
    "score-fraud": (_score_fraud, "log registry output", ""),
    "challenge": (_challenge, "holdout registry", ""),
    "promote": (_promote, "registry", "version"),
    "score-requests": (_score_requests, "requests registry output audit", ""),
    "score-applicants": (
        _score_applicants,
        "applicants registry output audit",
        "as-of",
    ),
    "score-accounts": (_score_accounts, "log registry output audit", "as-of threshold"),
    "replay-audit": (_replay_audit, "audit registry output", ""),
    "stream": (_stream, "job inbox output", _STREAMING_OPTIONS),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="walletscore")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler, as_of=datetime.now(UTC))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.run(spark, args).show(truncate=40)
    except MissingModelError as error:
        raise SystemExit(str(error)) from error
