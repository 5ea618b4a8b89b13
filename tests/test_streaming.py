from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.building import (
    at,
    collect_by_key,
    make_df,
    to_money,
    collect_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from walletscore.operators.features import transaction_windows
from walletscore.operators.incremental import FeatureStore, WindowStore
from walletscore.plans import streams, streams_sql
from walletscore.plans.book import AS_OF, read_valid_applicants
from walletscore.plans.governance_sql import AUDIT_REPLAY
from walletscore.plans.ingest_sql import TXN_CSV_REJECTS
from walletscore.sources.batches import BatchTable
from walletscore.sources.registry import MissingModelError, Registry
from walletscore.sources.tables import read_table, table_path
from walletscore.streaming.decisions import DecisionTracker
from walletscore.streaming.inboxes import CSV_DELIVERIES
from walletscore.streaming.replay import StreamReplay, replay_with_restart
from walletscore.streaming.requests import DecisionMonitor, ScoringService
from walletscore.streaming.sinks import STATE_STORE_DEFAULTS
from walletscore.streaming.transactions import (
    AccountRescorer,
    DeliveryLoader,
    LabelTracker,
    WindowTracker,
)
from walletscore.vocabulary import REQUEST_FIELDS


def expected_decisions(data_dir: str, version: int | None = None) -> dict[int, dict]:
    """Return all requests by ID, adding the exact probability and risk flag to accepted ones."""
    trees = brute_force.load_forest(
        data_dir, version or brute_force.champion_version(data_dir)
    )
    requests = brute_force.load_validated_requests(data_dir)
    for row in requests.values():
        if row["accepted"]:
            row["exact"] = brute_force.probability(trees, row)
            row["is_high_risk"] = int(row["exact"] >= row["threshold"])
            row |= {
                "logged_at": row["received_at"],
                "probability": round(row["exact"], 4),
            }
    return requests


def expected_audit(data_dir: str) -> dict[int, dict]:
    columns = (
        "request_id",
        "logged_at",
        *REQUEST_FIELDS,
        "is_high_risk",
        "probability",
    )
    accepted = (row for row in expected_decisions(data_dir).values() if row["accepted"])
    return {
        row["request_id"]: {name: row[name] for name in columns} for row in accepted
    }


def assert_hourly_metrics(actual_df, data_dir: str) -> None:
    requests_by_hour = defaultdict(list)
    for row in expected_decisions(data_dir).values():
        requests_by_hour[
            row["received_at"].replace(minute=0, second=0, microsecond=0)
        ].append(row)
    metrics_by_hour = collect_by_key(actual_df, "hour_start")
    assert metrics_by_hour.keys() == requests_by_hour.keys()
    for hour, rows in requests_by_hour.items():
        flag_counts = Counter(row.get("is_high_risk") for row in rows)
        scores = [row["exact"] for row in rows if row["accepted"]]
        mean = pytest.approx(fmean(scores)) if scores else None
        expected = [
            hour,
            len(rows),
            flag_counts[None],
            flag_counts[1],
            flag_counts[0],
            mean,
        ]
        assert list(metrics_by_hour[hour].values()) == expected


def test_service_audits_each_accepted_request_exactly_once(spark, small_book):
    audit_records = collect_by_key(
        streams.stream_scoring(spark, small_book), "request_id"
    )
    assert audit_records == expected_audit(small_book)


def test_each_json_request_gets_one_response_with_reasons(spark, odd_book):
    responses = collect_by_key(
        streams.stream_inbox_replies(spark, odd_book), "request_id"
    )
    trees = brute_force.load_forest(odd_book, brute_force.champion_version(odd_book))
    requests = expected_decisions(odd_book)
    assert responses.keys() == requests.keys()
    for request_id, request in requests.items():
        expected = {
            "request_id": request_id,
            "outcome": "invalid",
            "errors": request["errors"],
        }
        if request["accepted"]:
            contributions = {
                k: round(v, 4)
                for k, v in brute_force.compute_shapley_values(trees, request).items()
            }
            risk_factors = sorted(
                (k for k in contributions if contributions[k] > 0),
                key=lambda k: (-contributions[k], k),
            )
            risk_factors = [name.removeprefix("contrib_") for name in risk_factors]
            expected |= contributions | {
                "threshold_used": request["threshold"],
                "outcome": "granted",
            }
            expected["probability"] = request["probability"]
            if request["is_high_risk"]:
                expected |= dict(
                    zip(["reason_1", "reason_2"], risk_factors), outcome="denied"
                )
        reason_text = responses[request_id].pop("reason_text")
        assert responses[request_id] == dict.fromkeys(responses[request_id]) | expected
        assert bool(reason_text) == (expected["outcome"] == "denied")


def test_audit_trail_includes_all_runs_and_replays_across_promotion(spark, small_book):
    audit_df = streams.service_audit_trail(spark, small_book)
    appended = collect_rows(audit_df.filter(F.col("logged_at") >= F.lit(AS_OF)))
    assert {row["finding"] for row in appended} == {None}
    counts_by_run = Counter(
        (row["logged_at"].day, row["model_version"]) for row in appended
    )
    accepted = expected_audit(small_book).values()
    first_run_count = sum(row["logged_at"] < at("2025-06-24") for row in accepted)
    latest_version = Registry(spark, small_book).newest_version()
    assert counts_by_run == {
        (1, brute_force.champion_version(small_book)): first_run_count,
        (3, latest_version): len(accepted) - first_run_count,
        (4, latest_version): read_valid_applicants(spark, small_book).count(),
    }
    assert (
        audit_df.count()
        == counts_by_run.total() + read_table(spark, small_book, "audit_log").count()
    )
    assert (
        audit_df.filter("finding IS NOT NULL").count()
        == run_sql(AUDIT_REPLAY, small_book).num_rows
    )


def test_monitor_reports_hourly_metrics(spark, small_book):
    assert_hourly_metrics(
        streams.stream_decision_monitor(spark, small_book), small_book
    )


def test_new_champion_is_loaded_only_on_restart(spark, odd_book):
    scored = collect_by_key(
        streams.stream_champion_restart(spark, odd_book), "request_id"
    )
    expected_by_version = {
        version: expected_decisions(odd_book, version) for version in (2, 5)
    }
    assert scored.keys() == expected_audit(odd_book).keys()
    for request_id, row in scored.items():
        version = (
            2
            if expected_by_version[2][request_id]["received_at"] < at("2025-06-27")
            else 5
        )
        expected = expected_by_version[version][request_id] | {"model_version": version}
        assert row == {name: expected[name] for name in row}


def test_service_does_not_start_without_champion(spark, tmp_path):
    requests_df = spark.readStream.format("rate").load()
    with pytest.raises(MissingModelError):
        ScoringService(spark, str(tmp_path / "empty"), str(tmp_path / "out")).start(
            requests_df
        )
    assert not spark.streams.active


@pytest.fixture
def run_roughly(spark, odd_book, monkeypatch):
    """Return a runner that streams a table to a job, by default in two random batches.

    The job crashes in the second batch, right after the `crash_after` write, and is restarted.
    """

    def run(
        job, table: str, crash_after: str, replay: StreamReplay | None = None
    ) -> None:
        original_attempt = BatchTable.attempt

        @contextmanager
        def write_and_crash(self, batch_no):
            with original_attempt(self, batch_no) as folder:
                yield folder
            if self.path.endswith(crash_after):
                raise ConnectionError("crash injected by the test")

        replay = replay or StreamReplay(
            read_table(spark, odd_book, table), F.floor(F.rand(1) * 2)
        )
        with replay.running(job.start) as deliver, monkeypatch.context() as patched:
            deliver(0)
            patched.setattr(BatchTable, "attempt", write_and_crash)
            with pytest.raises(StreamingQueryException, match="crash injected"):
                deliver(1)
        with replay.running(job.start) as deliver:
            deliver(2)

    return run


def test_scoring_recovers_from_crash_and_deduplicates_across_batches(
    spark, odd_book, tmp_path, run_roughly
):
    received_at = F.col("received_at")
    service = ScoringService(
        spark, odd_book, str(tmp_path), logged_at=received_at, traced=True
    )
    run_roughly(service, "score_requests", crash_after="audit")
    expected = expected_audit(odd_book)
    assert (
        collect_by_key(service.read().drop("model_version"), "request_id") == expected
    )
    responses = collect_by_key(service.responses.read(), "request_id")
    assert responses.keys() == brute_force.load_validated_requests(odd_book).keys()
    assert {
        request_id
        for request_id, response in responses.items()
        if response["outcome"] != "invalid"
    } == expected.keys()
    assert all(
        len(responses[request_id]["explanation"]) == 3 for request_id in expected
    )
    rejected = collect_by_key(service.rejected.read(), "request_id")
    assert (
        rejected.keys()
        == brute_force.load_validated_requests(odd_book).keys() - expected.keys()
    )


def test_monitor_recovers_from_crash_with_late_requests(
    spark, odd_book, tmp_path, run_roughly
):
    monitor = DecisionMonitor(spark, odd_book, str(tmp_path))
    run_roughly(monitor, "score_requests", crash_after="hours")
    assert_hourly_metrics(monitor.read(), odd_book)


def test_loader_recovers_from_crash_with_out_of_order_deliveries(
    spark, odd_book, tmp_path, run_roughly
):
    loader = DeliveryLoader(spark, str(tmp_path))
    run_roughly(loader, "txn_feed", crash_after="transactions")
    assert_same_rows(
        loader.read().toArrow(), run_sql(streams_sql.STREAM_TXN_INGEST, odd_book)
    )
    expected_rejects = run_sql(TXN_CSV_REJECTS, odd_book)
    assert_same_rows(
        loader.rejected.read().select(expected_rejects.column_names).toArrow(),
        expected_rejects,
    )


def test_corrections_retract_old_rows_from_totals_and_windows_after_crash(
    spark, odd_book, tmp_path, run_roughly
):
    transactions = [
        (1, 1, 10),
        (1, 1, 10),
        (1, 2, 15),
        (2, 1, 20),
        (3, 3, 30),
        (None, 4, 40),
    ]
    log_rows = [
        (txn_id, account_id, None, to_money(amount), None, at("2025-06-01"))
        for txn_id, account_id, amount in transactions
    ]
    log_path = table_path(write_tables(tmp_path / "book", txn_log=log_rows), "txn_log")
    corrections = [
        *[("b +%é.csv", "2025-06-05", 1, 5, 1), ("b +%é.csv", "2025-06-05", 1, 5, 2)],
        *[("a.csv", "2025-06-05", 1, 6, 3), ("old.csv", "2025-06-02", 1, 7, 4)],
        ("old.csv", "2025-06-02", 3, "", 5),
    ]
    feed_rows = [
        (
            -line_no,
            file,
            line_no,
            at(day),
            f"{txn_id},{account_id},,{amount},,2025-06-01T00:00:00Z,,,,,,,",
        )
        for line_no, (file, day, txn_id, account_id, amount) in enumerate(corrections)
    ] + [(9, "b +%é.csv", 9, at("2025-06-05"), "torn")]
    newest_first = F.expr("int(file_name NOT LIKE 'b%')")
    replay = StreamReplay(
        make_df(spark, "txn_feed", feed_rows), newest_first, CSV_DELIVERIES
    )
    tracker = DecisionTracker(spark, odd_book, str(tmp_path / "out"), log_path)
    run_roughly(tracker, "txn_feed", "log", replay)

    decisions_df = tracker.read().select(
        "account_id", "txn_count", "amount_mean", "max_velocity"
    )
    assert sorted(decisions_df.collect()) == [
        (1, 1, 20, 1),
        (4, 0, 40, 1),
        (5, 1, 2, 1),
    ]
    changed_accounts = [
        collect_by_key(tracker.decisions.changes(batch_no), "account_id").keys()
        for batch_no in range(3)
    ]
    assert changed_accounts == [{1, 2, 3, 4}, {1, 2, 5}, {3}]
    (rejected,) = tracker.rejected.read().collect()
    assert (rejected.file_name, rejected.reason) == ("b +%é.csv", "shape")


def test_window_tracker_recovers_from_crash_with_out_of_order_data(
    spark, odd_book, tmp_path, run_roughly
):
    tracker = WindowTracker(spark, str(tmp_path))
    run_roughly(tracker, "txn_log", crash_after="rows")
    assert_same_rows(
        tracker.read().toArrow(), run_sql(streams_sql.STREAM_WINDOW_FEATURES, odd_book)
    )
    quarantined_count = tracker.store.history.set_aside.read().count()
    assert (
        quarantined_count + tracker.read().count()
        == read_table(spark, odd_book, "txn_log").count()
    )


def test_label_tracker_recovers_from_crash_with_out_of_order_data(
    spark, odd_book, tmp_path, run_roughly
):
    tracker = LabelTracker(spark, odd_book, str(tmp_path), AS_OF)
    run_roughly(tracker, "txn_log", crash_after="totals")
    assert_same_rows(
        tracker.read().toArrow(), run_sql(streams_sql.STREAM_RISK_LABELS, odd_book)
    )
    restarted = LabelTracker(spark, odd_book, str(tmp_path), AS_OF + timedelta(days=9))
    shifted_recency_df = restarted.read().selectExpr(
        "account_id", "recency_days - 9 AS recency_days"
    )
    assert_same_rows(
        shifted_recency_df.toArrow(),
        tracker.read().select(shifted_recency_df.columns).toArrow(),
    )


def test_state_store_uses_rocksdb_and_session_conf_is_unchanged(
    spark, odd_book, tmp_path
):
    tracker = LabelTracker(spark, odd_book, str(tmp_path), AS_OF)
    replay_with_restart(
        read_table(spark, odd_book, "txn_log"), "loaded_at", tracker.start, 1
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_DEFAULTS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_rescorer_recovers_from_crash_with_out_of_order_data(
    spark, odd_book, tmp_path, run_roughly
):
    rescorer = AccountRescorer(spark, odd_book, str(tmp_path), AS_OF)
    run_roughly(rescorer, "txn_log", crash_after="totals")
    assert_same_rows(
        rescorer.read().toArrow(),
        run_sql(streams_sql.STREAM_ACCOUNT_RESCORING, odd_book),
    )


def make_txn_log_df(spark, *rows):
    records = [
        {
            "transaction_id": txn_id,
            "account_id": account_id,
            "ts": at(day),
            "amount": to_money(10),
        }
        for txn_id, account_id, day in rows
    ]
    return make_df(spark, "txn_log", records)


@pytest.fixture
def loads(spark):
    """Return an initial load and a late-arriving row that falls only in transaction 2's window."""
    initial_rows = [
        (1, 1, "2025-01-01"),
        (2, 1, "2025-02-05"),
        (3, 1, "2025-02-09"),
        (4, 2, "2025-01-20"),
    ]
    return [
        make_txn_log_df(spark, *initial_rows),
        make_txn_log_df(spark, (5, 1, "2025-01-10")),
    ]


def test_late_row_rewrites_only_affected_windows(spark, tmp_path, loads):
    store = WindowStore(spark, str(tmp_path))
    for load_no, load_df in enumerate(loads):
        store.apply_load(load_no, load_df)
    changes_df = spark.read.parquet(f"{tmp_path}/windows/batch-1/*/changes/*")
    assert dict(changes_df.select("transaction_id", "txn_velocity_30d").collect()) == {
        2: 2,
        5: 2,
    }


def test_load_is_idempotent_and_upserts_only_affected_accounts(spark, tmp_path, loads):
    store = FeatureStore(spark, str(tmp_path))
    for load_no in (0, 1, 1, 0):
        store.apply_load(load_no, loads[load_no])
    changes_df = spark.read.parquet(f"{tmp_path}/totals/batch-1/*/changes/*")
    assert changes_df.select("account_id").collect() == [(1,)]
    features_df = store.read(AS_OF).select(
        "account_id", "txn_count", "avg_momentum", "last_load"
    )
    assert sorted(features_df.collect()) == [(1, 4, 17.5, 1), (2, 1, 10, 0)]


def test_incremental_loads_do_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path
):
    days = [str(at("2024-01-01").date() + timedelta(days=i)) for i in range(400)]
    initial_rows = [(i, i % 5, days[i]) for i in range(360)]
    incremental_loads = [[(400 + i, i % 2, days[360 + i])] for i in range(25)]
    incremental_loads[12].append((999, 1, days[3]))
    store = WindowStore(spark, str(tmp_path))
    store.apply_load(0, make_txn_log_df(spark, *initial_rows))

    # Intentionally corrupt the mid-year partitions so that any load that reads them fails.
    periods = [at(days[i]).timestamp() // (30 * 86400) for i in range(90, 280)]
    unaffected_files = [
        file
        for period in set(periods)
        for file in tmp_path.rglob(f"part={period:.0f}_*/*.parquet")
    ]
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    for load_no, rows in enumerate(incremental_loads, start=1):
        store.apply_load(load_no, make_txn_log_df(spark, *rows))
    for file, content in original_contents.items():
        file.write_bytes(content)

    full_log_df = make_txn_log_df(
        spark, *initial_rows, *(row for rows in incremental_loads for row in rows)
    )
    expected_df = transaction_windows(full_log_df).select(store.read().columns)
    assert unaffected_files
    assert_same_rows(store.read().toArrow(), expected_df.toArrow())
    assert list(tmp_path.glob("windows/*/*/merged"))
